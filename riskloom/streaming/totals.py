"""Running totals with exact distinct counts, which Spark's streaming aggregates lack.

Keeping a set of values per key would cause skew: all users of an hour, or all devices of a pooled
account, would share one state entry on one task. Instead, each (key, value) pair has its own small
state entry. Pairs are pre-aggregated and evenly distributed, and a batch only counts the new ones.
All other totals are stateless: each batch writes its increments, and the table sums them.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.sources.totals import TotalsTable
from riskloom.streaming.runner import (
    ROCKSDB_STATE_STORE_CONF,
    MicroBatch,
    Progress,
    start_update_stream,
)


def with_batch_time(stream_df: DataFrame) -> DataFrame:
    """Add the ``_batch_time`` column required by :func:`is_new_group`."""
    return stream_df.withColumn("_batch_time", F.current_timestamp())


def is_new_group() -> Column:
    """Return an aggregate that is true if an updated group first appeared in this batch."""
    return F.min("_batch_time") == F.max("_batch_time")


def start_totals_stream(
    stream_df: DataFrame,
    increments: Mapping[str, Column],
    distinct: Mapping[str, str],
    table: TotalsTable,
    progress: Progress,
) -> StreamingQuery:
    """Maintain running totals per ``table.key``, including arbitrarily late data.

    ``increments`` maps output columns to per-row increment expressions. ``distinct`` maps output
    columns to the input column whose distinct non-null values they count.
    """
    counter_structs = (
        F.struct(
            F.lit(name).alias("counter"),
            F.col(source_col).cast("string").alias("value"),
        )
        for name, source_col in distinct.items()
    )
    new_values_df = (
        with_batch_time(
            stream_df.select(table.key, F.inline(F.array(*counter_structs))).dropna(
                subset="value"
            )
        )
        .groupBy(table.key, "counter", "value")
        .agg(is_new_group().alias("is_new"))
        .filter("is_new")
        .selectExpr(
            table.key, *(f"int(counter = '{name}') AS {name}" for name in distinct)
        )
    )
    increment_exprs = {**increments, **dict.fromkeys(distinct, F.lit(0))}
    increments_df = stream_df.select(
        table.key, *(expr.alias(name) for name, expr in increment_exprs.items())
    )

    def write_batch(batch: MicroBatch) -> None:
        table.add(batch.rows, batch.stream_id, batch.load_id)

    combined_df = increments_df.unionByName(new_values_df, allowMissingColumns=True)
    return start_update_stream(
        combined_df, write_batch, progress, ROCKSDB_STATE_STORE_CONF
    )
