"""Distributed training and document scoring with a hashed maximum-entropy language model.

Tokens are ASCII-lowercased words plus one end-of-text marker per text. Each distinct training token
has a unique id (``symbol``), its frequency rank, used both as a target and in features. One extra
symbol represents out-of-vocabulary tokens. The model is initialized from exact corpus counts with
additive smoothing of 0.5.

The vocabulary is stored in a table keyed by 64-bit hashes. A bounded list of frequent tokens is
broadcast to tasks, and all other symbols are looked up with a join.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import to_list_array, mix64
from riskloom.llm.class_tree import ClassTree
from riskloom.llm.maxent import Design, MaxEnt
from riskloom.llm.prefix_sums import prefix_sums
from riskloom.llm.staging import stored, stored_briefly
from riskloom.llm.texts import flatten_to_bytes, iter_chunks, split_words

SMOOTHING = 0.5
MAX_BROADCAST_TOKENS = 1 << 22
MIXING_ROUNDS = 2

_END_SYMBOL = 0
_TOKENS_PER_COUNT_BATCH = 1 << 21
_ROWS_PER_BLOCK = 1 << 10
# Enough tokens to amortize deserializing all weights per task and, in training, sending them back.
_TOKENS_PER_TASK = 1 << 24


class LanguageModel:
    """Language model of the ``text`` column. The constructor counts and trains on all tokens.

    Training uses iterative parameter mixing. Each round covers one shard of the corpus: every task
    runs gradient steps on its partition, and the updates to each weight row are averaged, weighted
    by how often each task used that row. Weights therefore depend slightly on the input
    partitioning; counts do not.

    A null text is treated as empty and has only the end-of-text marker. Duplicate rows are counted
    each time. With no training data, every token is out of vocabulary.
    """

    def __init__(
        self,
        training_docs: DataFrame,
        design: Design = Design(),
        mixing_rounds: int = MIXING_ROUNDS,
        max_listed_tokens: int = MAX_BROADCAST_TOKENS,
    ):
        sc = training_docs.sparkSession.sparkContext
        texts = training_docs.select(F.coalesce("text", F.lit("")).alias("text"))
        partial_counts = texts.mapInArrow(
            _count_tokens, "token long, ending int, count long"
        )
        counts = partial_counts.groupBy("token", "ending").agg(
            F.sum("count").alias("count")
        )
        with stored_briefly(counts, "token-counts") as counts:
            runs = counts.groupBy("count").agg(F.count("*")).collect()
            self._vocabulary = stored(_rank_tokens(counts), "vocabulary")
        run_counts, run_sizes = np.array([*sorted(runs, reverse=True), (0, 1)]).T
        self.total_tokens = int(run_counts @ run_sizes)
        self.distinct_tokens = int(run_sizes[:-1].sum())

        # Fewer than max_listed_tokens tokens can exceed this count, which bounds the broadcast.
        frequent = self._vocabulary.where(
            F.col("count") > self.total_tokens // max_listed_tokens
        )
        frequent_tokens = (
            frequent.select("symbol", "token").toArrow().sort_by("symbol")["token"]
        )
        # Broadcast plain arrays, because executors cannot import this package's classes.
        self._design = design
        self._listed = sc.broadcast(pd.Index(frequent_tokens.to_numpy()))
        self._runs = sc.broadcast((run_counts + SMOOTHING, run_sizes))

        # Only tasks deserialize the full weight table; the driver works one block at a time.
        tree = tuple(
            ClassTree.from_runs(run_counts + SMOOTHING, run_sizes, design.width)
        )
        block_sizes = (rows.stop - rows.start for rows in _blocks(design))
        blocks = [
            _serialize_weights(np.zeros(size), np.zeros((size, design.width)))
            for size in block_sizes
        ]
        input_partitions = _partition_count(texts)
        for round_idx in range(mixing_rounds):
            shard = texts.where(F.pmod(F.xxhash64("text"), mixing_rounds) == round_idx)
            with stored_briefly(
                self._with_listed_symbols(shard), "symbols"
            ) as partly_encoded:
                self._mix_updates(
                    tree,
                    blocks,
                    self._with_rare_symbols(partly_encoded, input_partitions),
                )
        self._weights = sc.broadcast((tree, blocks))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

        Both scores are log10 probabilities of the whole text: ``base_score`` uses only smoothed
        unigram counts, and ``score`` uses the full model. Duplicate rows and null ids are scored
        normally, empty input produces no rows, and extra columns are ignored.
        """
        text = F.coalesce("text", F.lit(""))
        texts = docs.select(F.col("doc_id").cast("long"), text.alias("text"))
        partly_encoded = stored(self._with_listed_symbols(texts), "symbols")
        return self._with_rare_symbols(
            partly_encoded, _partition_count(texts)
        ).mapInArrow(
            partial(_score_batches, self._runs, self._design, self._weights),
            "doc_id long, n_tokens long, n_known long, base_score double, score double",
        )

    def _with_listed_symbols(self, texts: DataFrame) -> DataFrame:
        """Add a ``row`` id and encode text as ``symbols`` with placeholders for ``rare`` tokens."""
        passthrough_fields = [
            f"{name} {dtype}" for name, dtype in texts.drop("text").dtypes
        ]
        schema = ", ".join([*passthrough_fields, "symbols binary", "rare array<long>"])
        partly_encoded = texts.mapInArrow(
            partial(_encode_frequent_tokens, self._listed), schema
        )
        return partly_encoded.withColumns(
            {
                "row": F.monotonically_increasing_id(),
                "tokens": F.expr("length(symbols) div 4"),
            }
        )

    def _with_rare_symbols(
        self, partly_encoded: DataFrame, input_partitions: int
    ) -> DataFrame:
        """Replace ``rare`` token hashes with their symbols. The input must be materialized.

        The join sorts partitions of roughly the same size as the input's. They are then coalesced,
        so the number of model copies scales with the token count rather than the file count.
        """
        num_tasks = min(input_partitions, _task_count(partly_encoded))
        join_partitions = input_partitions // num_tasks * num_tasks
        # Position and symbol packed into one long are cheaper to collect and sort than a struct.
        symbol = F.coalesce("symbol", F.lit(self.distinct_tokens))
        radix = self.distinct_tokens + 1
        sorted_packed = F.sort_array(F.collect_list("found"))
        rare_symbols = (
            partly_encoded.select("row", F.posexplode("rare").alias("at", "token"))
            .join(self._vocabulary, "token", "left")
            .select("row", (F.col("at").cast("long") * radix + symbol).alias("found"))
            .repartition(join_partitions, "row")
            .groupBy("row")
            .agg(
                F.transform(sorted_packed, lambda packed: packed % radix).alias("rare")
            )
        )
        frequent_symbols = partly_encoded.drop("rare", "tokens").repartition(
            join_partitions, "row"
        )
        return frequent_symbols.join(rare_symbols, "row", "left").coalesce(num_tasks)

    def _mix_updates(
        self, tree: tuple, blocks: list[bytes], encoded_texts: DataFrame
    ) -> None:
        initial_weights = encoded_texts.sparkSession.sparkContext.broadcast(
            (tree, blocks)
        )
        schema = "first_row long, update binary"
        train_partition = partial(_compute_local_updates, self._design, initial_weights)
        updates = encoded_texts.mapInArrow(train_partition, schema)
        averaged = updates.groupBy("first_row").applyInArrow(_average_updates, schema)
        with stored_briefly(averaged, "updates") as staged_updates:
            for first_row, update in staged_updates.toLocalIterator():
                block_idx = first_row // _ROWS_PER_BLOCK
                blocks[block_idx] = _serialize_weights(
                    *map(
                        np.add,
                        _deserialize_weights(blocks[block_idx]),
                        _deserialize_weights(update),
                    )
                )
        initial_weights.destroy()


def _partition_count(df: DataFrame) -> int:
    return max(df.rdd.getNumPartitions(), 1)


def _task_count(partly_encoded: DataFrame) -> int:
    """Return the task count for the total ``tokens``, rounded up to a multiple of the cores."""
    num_cores = partly_encoded.sparkSession.sparkContext.defaultParallelism
    num_tokens = partly_encoded.agg(F.sum("tokens")).first()[0] or 1
    return num_cores * math.ceil(num_tokens / (num_cores * _TOKENS_PER_TASK))


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return token hashes, token suffix hashes and per-text offsets."""
    hashes, suffixes, offsets = split_words(texts)
    tokens = np.insert(hashes.view(np.int64), offsets[1:], _END_SYMBOL)
    suffixes = mix64(np.insert(suffixes.astype(np.uint64), offsets[1:], 0)) >> 40
    return tokens, suffixes.astype(np.int32), offsets + np.arange(len(offsets))


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def aggregate_counts(chunks: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        tokens, suffixes = map(np.concatenate, zip(*chunks))
        codes, uniques = pd.factorize(tokens, size_hint=len(tokens) // 8)
        suffix_by_code = np.empty(len(uniques), suffixes.dtype)
        suffix_by_code[codes] = suffixes
        return pa.record_batch(
            {"token": uniques, "ending": suffix_by_code, "count": np.bincount(codes)}
        )

    buffer = []
    for batch in iter_chunks(batches):
        buffer.append(_tokenize(batch["text"])[:2])
        if sum(len(tokens) for tokens, _ in buffer) >= _TOKENS_PER_COUNT_BATCH:
            yield aggregate_counts(buffer)
            buffer = []
    if buffer:
        yield aggregate_counts(buffer)


def _rank_tokens(counts: DataFrame) -> DataFrame:
    """Assign each token a ``symbol`` by frequency rank, grouping tied tokens by suffix."""
    sort_cols = ["rarity", "ending", "token"]
    ranked = prefix_sums(
        counts.withColumn("rarity", -F.col("count")), sort_cols, "count"
    )
    return ranked.select("token", "count", F.col("rows_before").alias("symbol"))


def _encode_frequent_tokens(
    listed: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_chunks(batches):
        tokens, _, offsets = _tokenize(batch["text"])
        symbols = listed.value.get_indexer(tokens).astype(np.int32)
        rare_idx = np.flatnonzero(symbols < 0)
        buffers = [
            None,
            pa.py_buffer(offsets * symbols.itemsize),
            pa.py_buffer(symbols),
        ]
        packed = pa.Array.from_buffers(pa.large_binary(), len(batch), buffers)
        yield (
            batch.drop_columns("text")
            .append_column("symbols", packed.cast(pa.binary()))
            .append_column(
                "rare", to_list_array(rare_idx.searchsorted(offsets), tokens[rare_idx])
            )
        )


def _resolve_symbols(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's symbols, with rare-token placeholders filled in, and per-text offsets."""
    data, offsets = flatten_to_bytes(batch["symbols"])
    partial_symbols = data.view(np.int32)
    symbols = partial_symbols.astype(np.int64)
    symbols[partial_symbols < 0] = batch["rare"].flatten().to_numpy()
    return symbols, offsets // partial_symbols.itemsize


def _compute_local_updates(
    design: Design, weights: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tree, blocks = weights.value
    model = _deserialize_model(design, tree, blocks)
    for batch in iter_chunks(batches, "symbols"):
        model.learn(*_resolve_symbols(batch))
    for rows, block in zip(_blocks(design), blocks):
        initial_use_counts, initial_weights = _deserialize_weights(block)
        if (use_counts := model.uses[rows] - initial_use_counts).any():
            yield _build_update_batch(
                rows.start, use_counts, model.weights[rows] - initial_weights
            )


def _average_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total_uses = weighted_sum = 0
    for batch in batches:
        for first_row, update in zip(*batch.columns):
            use_counts, delta = _deserialize_weights(update.as_py())
            total_uses = total_uses + use_counts
            weighted_sum = weighted_sum + use_counts[:, None] * delta
    yield _build_update_batch(
        first_row.as_py(), total_uses, weighted_sum / np.maximum(total_uses, 1)[:, None]
    )


def _build_update_batch(
    first_row: int, use_counts: np.ndarray, delta: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        [[first_row], [_serialize_weights(use_counts, delta)]], ["first_row", "update"]
    )


def _blocks(design: Design) -> list[slice]:
    starts = range(0, design.rows, _ROWS_PER_BLOCK)
    return [slice(start, min(start + _ROWS_PER_BLOCK, design.rows)) for start in starts]


def _deserialize_model(design: Design, tree: tuple, blocks: list[bytes]) -> MaxEnt:
    weights = design.new_table()
    use_counts = np.empty(design.rows)
    for rows, block in zip(_blocks(design), blocks):
        use_counts[rows], weights[rows] = _deserialize_weights(block)
    return MaxEnt(design, ClassTree(*tree), weights, use_counts)


def _serialize_weights(use_counts: np.ndarray, weights: np.ndarray) -> bytes:
    """Quantize weights to int8 with per-row absmax scaling, and compress the block for transfer."""
    scales = np.abs(weights).max(axis=1, keepdims=True).astype(np.float32) / 127
    quantized = np.rint(weights / np.where(scales > 0, scales, 1)).astype(np.int8)
    fields = np.int64(len(use_counts)), use_counts, scales, quantized
    return pa.compress(
        b"".join(field.tobytes() for field in fields), "zstd", asbytes=True
    )


def _deserialize_weights(block: bytes) -> tuple[np.ndarray, np.ndarray]:
    with pa.input_stream(pa.py_buffer(block), compression="zstd") as stream:
        num_rows = np.frombuffer(stream.read(8), np.int64).item()
        use_counts = np.frombuffer(stream.read(8 * num_rows))
        scales = np.frombuffer(stream.read(4 * num_rows), np.float32)
        return (
            use_counts,
            np.frombuffer(stream.read(), np.int8).reshape(num_rows, -1)
            * scales[:, None],
        )


def _score_batches(
    runs: Broadcast,
    design: Design,
    weights: Broadcast,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    run_counts, run_sizes = runs.value
    tree = ClassTree(*weights.value[0])
    unigram_log_probs = np.log10(run_counts / (run_counts @ run_sizes))
    scorer = _deserialize_model(design, *weights.value).scorer()
    for batch in iter_chunks(batches, "symbols"):
        symbols, offsets = _resolve_symbols(batch)
        starts = offsets[:-1]
        run_idx = tree.runs_of(symbols)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "n_known": np.add.reduceat(symbols < tree.first_symbols[-1], starts),
                "base_score": np.add.reduceat(unigram_log_probs[run_idx], starts),
                "score": np.add.reduceat(scorer(symbols, offsets), starts) / np.log(10),
            }
        )
