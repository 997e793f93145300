"""Skew-tolerant helpers for partitioning, deduplicating, joining and upserting by key."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Keys with fewer rows than this never cause straggler tasks.
_NEVER_BUSY_BELOW = 20_000
# A window can sort this many rows in a few hundred megabytes of memory.
_ROWS_PER_TASK = 200_000
# Keys with more rows than this overload a single task, regardless of their share of the data.
_ALWAYS_BUSY_ABOVE = 500_000


@dataclass(frozen=True)
class BusyKeys:
    """Hot values of ``key`` with too many rows for one task. Affects performance, never results."""

    key: str
    values: tuple = ()
    ordinary_rows: int = 0
    busy_rows: int = 0

    @classmethod
    def count(cls, rows: DataFrame, key: str) -> "BusyKeys":
        """Count rows and detect hot keys that exceed a task's capacity or half a shuffle partition.

        Finds at most two hot keys per partition, or one per 500,000 rows.
        """
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        counts = rows.groupBy(key).count()
        half_partition_rows = counts.agg(F.sum("count") / (2 * num_partitions)).scalar()
        threshold = F.least(half_partition_rows, F.lit(_ALWAYS_BUSY_ABOVE))
        groups = (
            counts.withColumn(
                "_busy",
                F.col("count") > F.greatest(threshold, F.lit(_NEVER_BUSY_BELOW)),
            )
            .groupBy("_busy", F.when(F.col("_busy"), F.col(key)))
            .agg(F.sum("count"))
            .collect()
        )
        hot_key_counts = {value: size for is_hot, value, size in groups if is_hot}
        regular_row_count = sum(size for is_hot, _, size in groups if not is_hot)
        return cls(
            key, tuple(hot_key_counts), regular_row_count, sum(hot_key_counts.values())
        )

    def is_busy(self) -> Column:
        key = F.col(self.key)
        in_hot_keys = key.isin([value for value in self.values if value is not None])
        return (
            key.isNull() | in_hot_keys
            if None in self.values
            else key.isNotNull() & in_hot_keys
        )

    def apply(
        self,
        rows: DataFrame,
        transform_regular: Callable[[DataFrame], DataFrame],
        transform_hot: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Transform rows with regular and hot keys separately, then union the results."""
        if not self.values:
            return transform_regular(rows)
        regular_rows = rows.filter(~self.is_busy())
        hot_rows = rows.filter(self.is_busy())
        return transform_regular(regular_rows).unionByName(transform_hot(hot_rows))


def repartition_by_size(rows: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the estimated ``row_count``.

    By default, Spark caps the task count at the number of shuffle partitions and coalesces them
    by compressed size, which greatly underestimates the memory a window needs.
    """
    if row_count <= _ROWS_PER_TASK:
        return rows.repartition(*keys)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        cores * math.ceil(row_count / (cores * _ROWS_PER_TASK)), *keys
    )


def first_per_key(
    rows: DataFrame, key: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key. Spark also applies the limit pre-shuffle, reducing skew."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return (
        rows.withColumn("_place", row_number)
        .filter(F.col("_place") == 1)
        .drop("_place")
    )


def last_per_key(rows: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    return first_per_key(rows, key, [F.desc(name) for name in order_by])


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``schema``, filling missing columns with null."""
    quoted_cols = {name: f"`{name}`" for name in rows.columns}
    return rows.selectExpr(
        *(
            f"CAST({quoted_cols.get(field.name, 'NULL')} AS {field.dataType.simpleString()})"
            f" AS `{field.name}`"
            for field in schema
        )
    )


def upsert(existing: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Upsert ``updates`` into ``existing`` by ``key``. The result has the schema of ``updates``."""
    return not_replaced(existing, updates, key).unionByName(updates)


def not_replaced(existing: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Return existing rows whose key is not in ``updates``, cast to the schema of ``updates``."""
    update_keys = updates.select(F.col(key).alias("_new_key"))
    unmatched = existing.join(
        update_keys, F.col(key).eqNullSafe(F.col("_new_key")), "left_anti"
    )
    return conform_to_schema(unmatched, updates.schema)


def filter_new_keys(rows: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is not in ``stored``, which may be much larger.

    A plain anti-join would shuffle all stored keys. Semi-joining first lets Spark broadcast the
    incoming keys when there are few enough, so ``stored`` is scanned without a shuffle.
    """
    existing_keys = stored.select(key).join(rows.select(key), key, "left_semi")
    return rows.join(existing_keys, key, "left_anti")


def join_aggregate(
    rows: DataFrame, aggregated: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a DataFrame aggregated by the join key.

    Adaptive query execution only splits a skewed join if both sides come directly from a shuffle,
    which an aggregate on the join key does not. Rebalancing that smaller side adds the shuffle.
    """
    return rows.join(aggregated.hint("rebalance"), key, how)
