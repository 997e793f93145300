"""Detect and remove documents that contain exact or approximate matches of benchmark passages."""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from riskloom.llm.qgram_search import MatchBudget, QGramIndex, search_all
from riskloom.llm.staging import stored
from riskloom.llm.texts import iter_chunks

# A benchmark is broadcast in blocks of about this many characters, with one corpus scan per block.
BLOCK_CHARS = 1 << 22

# Neither budget subsumes the other: seven clustered edits fail every short window around them.
DEFAULT_BUDGETS = (MatchBudget(), MatchBudget(window=50, edits=4))

_LEAK_SCHEMA = "doc_id long, item_id long, edits long, start long, end long"


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    budgets: Sequence[MatchBudget] = (MatchBudget(),),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return a row for each document and benchmark item (``item_id``, ``text``) sharing a passage.

    A passage matches if it meets any of the ``budgets``, ignoring case, punctuation and whitespace.
    ``edits`` is the edit distance of the best match. ``start`` and ``end`` are character offsets
    spanning all matches, accurate to within the edit budget.

    Null and empty texts never match, and an empty table on either side returns no rows. Each row
    is searched independently and in full, including duplicates and rows with null IDs. Other
    columns are ignored. The corpus is not shuffled.
    """
    spark = docs_df.sparkSession
    texts_df = docs_df.select(F.col("doc_id").cast("long"), "text").filter(
        F.col("text").isNotNull()
    )
    leak_dfs = [
        texts_df.mapInArrow(partial(_find_block_leaks, block, budgets), _LEAK_SCHEMA)
        for block in _broadcast_blocks(benchmark_df, block_chars)
    ]
    return (
        reduce(DataFrame.union, leak_dfs)
        if leak_dfs
        else spark.createDataFrame([], _LEAK_SCHEMA)
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    budgets: Sequence[MatchBudget] = (MatchBudget(),),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Drop the rows that :func:`find_leaks` would match, preserving all columns."""
    for block in _broadcast_blocks(benchmark_df, block_chars):
        docs_df = docs_df.filter(
            _make_is_clean_udf(block, budgets)(F.coalesce("text", F.lit("")))
        )
    return docs_df


def _broadcast_blocks(benchmark_df: DataFrame, block_chars: int) -> Iterator[Broadcast]:
    items_df = (
        benchmark_df.select(F.col("item_id").cast("long"), "text")
        .filter("text != ''")
        .distinct()
    )
    block: list[Row] = []
    num_chars = 0
    for item in stored(items_df, "benchmark").toLocalIterator():
        if block and num_chars + len(item.text) > block_chars:
            yield benchmark_df.sparkSession.sparkContext.broadcast(block)
            block, num_chars = [], 0
        block.append(item)
        num_chars += len(item.text)
    if block:
        yield benchmark_df.sparkSession.sparkContext.broadcast(block)


def _find_block_leaks(
    block: Broadcast, budgets: Sequence[MatchBudget], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    item_ids, patterns = zip(*block.value)
    indexes = [QGramIndex(patterns, budget) for budget in budgets]
    item_ids = pa.array(item_ids, pa.int64())
    for batch in iter_chunks(batches):
        text_indices, pattern_indices, *match_columns = search_all(
            indexes, batch["text"].to_pylist()
        )
        columns = [
            batch["doc_id"].take(text_indices),
            item_ids.take(pattern_indices),
            *match_columns,
        ]
        yield pa.record_batch(columns, ["doc_id", "item_id", "edits", "start", "end"])


def _make_is_clean_udf(block: Broadcast, budgets: Sequence[MatchBudget]):
    def is_clean(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        indexes = [
            QGramIndex([item.text for item in block.value], budget)
            for budget in budgets
        ]
        for batch in iter_chunks(
            pa.record_batch({"text": texts}) for texts in text_batches
        ):
            contaminated_rows = set(
                search_all(indexes, batch["text"].to_pylist()).text.tolist()
            )
            yield pa.array([row not in contaminated_rows for row in range(len(batch))])

    return F.arrow_udf(is_clean, "boolean")
