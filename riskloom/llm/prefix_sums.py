"""Compute global prefix sums without shuffling the table into a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.staging import shuffle_partitions, stored


def prefix_sums(df: DataFrame, order_by: Sequence[str], weight_col: str) -> DataFrame:
    """Add the exclusive prefix sums ``rows_before`` and ``weight_before``, and ``total_weight``.

    Rows are range-partitioned on ``order_by`` and materialized so that task retries cannot change
    the partition boundaries. Each partition is summed independently and offset by the totals of
    the preceding partitions. Only those totals, one row per partition, pass through a single task
    and are broadcast.
    """
    n_partitions = shuffle_partitions(df.sparkSession)
    partitioned = df.repartitionByRange(n_partitions, *order_by)
    partitioned = stored(
        partitioned.withColumn("part", F.spark_partition_id()), "ranges"
    )

    totals = partitioned.groupBy("part").agg(
        F.count("*").alias("rows"), F.sum(weight_col).alias("weight")
    )
    running_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, 0)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partition_offsets = totals.select(
        "part",
        (F.sum("rows").over(running_window) - F.col("rows")).alias("row_shift"),
        (F.sum("weight").over(running_window) - F.col("weight")).alias("weight_shift"),
        F.sum("weight").over(full_window).alias("total_weight"),
    )

    local_window = (
        Window.partitionBy("part")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.repartitionById(n_partitions, "part")
        .join(F.broadcast(partition_offsets), "part")
        .select(
            *df.columns,
            (F.col("row_shift") + F.row_number().over(local_window) - 1).alias(
                "rows_before"
            ),
            (
                F.col("weight_shift")
                + F.sum(weight_col).over(local_window)
                - F.col(weight_col)
            ).alias("weight_before"),
            "total_weight",
        )
    )
