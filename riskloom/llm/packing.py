"""Pack tokenized documents into training sequences, splitting only those that exceed capacity."""

import zlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from riskloom.llm.bin_packing import BinPattern, plan_bins
from riskloom.llm.prefix_sums import prefix_sums
from riskloom.llm.staging import stored_briefly
from riskloom.llm.texts import iter_chunks
from riskloom.llm.tokenizing import load_encoder

_PIECE_FIELDS = [
    ("doc_id", pa.int64()),
    ("piece", pa.int32()),
    ("start", pa.int64()),
    ("length", pa.int64()),
    ("ids_crc32", pa.int64()),
]


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    eos_id: int = 0,
    keep_ids: bool = True,
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns one row per piece with ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and,
    if ``keep_ids`` is set, ``ids``. The checksum covers the token ids as little-endian int32.

    ``eos_id`` is appended to every document, so null or empty text yields only that token. When a
    document is split, every piece after the first is full. Rows are processed independently,
    including duplicates and rows with a null id. Other columns are ignored.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    schema = pa.schema(_PIECE_FIELDS + [("ids", pa.list_(pa.int32()))] * keep_ids)

    def split_document(doc_id: int, ids: np.ndarray) -> Iterator[dict]:
        first_length = (len(ids) - 1) % capacity + 1
        for piece_index, end in enumerate(range(first_length, len(ids) + 1, capacity)):
            piece_tokens = ids[max(end - capacity, 0) : end]
            yield {
                "doc_id": doc_id,
                "piece": piece_index,
                "start": end - len(piece_tokens),
                "length": len(piece_tokens),
                "ids_crc32": zlib.crc32(piece_tokens),
                "ids": piece_tokens,
            }

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = None
        for batch in iter_chunks(batches, limit=1 << 22):
            encode = encode or load_encoder(tokenizer_bc.value)
            pieces = [
                piece
                for doc_id, text in zip(
                    batch["doc_id"].to_pylist(), batch["text"].to_pylist()
                )
                for piece in split_document(
                    doc_id, np.append(encode(text), eos_id).astype("<i4")
                )
            ]
            yield pa.RecordBatch.from_pylist(pieces, schema)

    texts = docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )
    return texts.mapInArrow(tokenize, from_arrow_schema(schema))


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the output of :func:`tokenize_pieces`.

    A single bin-packing plan is computed from the corpus-wide histogram of piece lengths. Each
    piece is then assigned a slot by its rank in length order, with ties broken by document id and
    piece number. The plan size is bounded by the capacity alone. Empty input returns no rows.
    """
    with stored_briefly(pieces, "pieces") as tokenized:
        length_counts = dict(tokenized.groupBy("length").count().collect())
        if not all(1 <= length <= capacity for length in length_counts):
            raise ValueError(f"pieces must hold 1 to {capacity} tokens")
        ranked = prefix_sums(
            tokenized, ["length", "doc_id", "piece", "ids_crc32"], "length"
        )

    slot_ranges = _build_slot_ranges(
        pieces.sparkSession, plan_bins(length_counts, capacity)
    )
    return (
        ranked.join(F.broadcast(slot_ranges), "length")
        .withColumn("place", F.col("rows_before") - F.col("first_rank"))
        .where("place >= 0 AND place < bins * per_bin")
        .select(
            *pieces.columns,
            F.expr("first_bin + place div per_bin").alias("sequence_id"),
            F.expr("first_offset + place % per_bin * length").alias("offset"),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.flatten(pieces["ids"]).alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )


def _build_slot_ranges(
    spark: SparkSession, patterns: Sequence[BinPattern]
) -> DataFrame:
    """Build a lookup table of slot ranges per bin pattern and piece length, ranked by length."""
    slot_ranges, first_bin = [], 0
    for pattern in patterns:
        offset = 0
        for length, group in groupby(pattern.sizes):
            per_bin = len(list(group))
            slot_ranges.append((length, first_bin, offset, pattern.bins, per_bin))
            offset += length * per_bin
        first_bin += pattern.bins
    names = ("length", "first_bin", "first_offset", "bins", "per_bin")
    columns = dict(
        zip(names, np.array(sorted(slot_ranges), np.int64).reshape(-1, len(names)).T)
    )
    n_slots = columns["bins"] * columns["per_bin"]
    return spark.createDataFrame(
        pa.table(columns | {"first_rank": np.cumsum(n_slots) - n_slots})
    )
