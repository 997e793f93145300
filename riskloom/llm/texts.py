"""Helpers for selecting document text in Spark and processing it as bytes and words in tasks."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import chunk_slices, hash_ranges

# Sized so that the arrays built from one chunk fit in the CPU cache.
CHUNK_BYTES = 1 << 18


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping null ids and treating null text as empty."""
    return docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with at most ``limit`` bytes in ``column``, or one oversized row."""
    for batch in batches:
        for row_slice in chunk_slices(
            pc.binary_length(batch[column]).to_numpy() + 1, limit
        ):
            yield batch[row_slice]


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class Words(NamedTuple):
    """Flattened words of a batch of texts. Text ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray
    endings: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split on ASCII whitespace, lowercase A-Z, and return each word's hash and last two bytes."""
    data, text_offsets = flatten_to_bytes(texts)
    data = data | (((data - 65) < 26).view(np.uint8) << 5)
    is_word_byte = (data != 32) & ((data - 9) > 4)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    last_indices = np.flatnonzero(is_word_byte & ~continues_word[1:])
    endings = (
        data[np.maximum(last_indices - 1, starts)].astype(np.int32) << 8
        | data[last_indices]
    )
    hashes = hash_ranges(data, starts, last_indices + 1 - starts)
    return Words(hashes, endings, np.searchsorted(starts, text_offsets))
