"""Broker dashboard metrics, computed from sampled topic offsets and consumer lag.

Null and duplicate samples are dropped. Missing samples are not interpolated.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.tiers import higher_is_worse_band
from riskloom.functions.times import HOUR, MINUTE, period_number, period_start
from riskloom.operators.messages import DEAD_LETTER_TOPIC
from riskloom.schemas import LAG_SAMPLE_SCHEMA, OFFSET_SAMPLE_SCHEMA

_SERIES_KEYS = ("topic", "partition_id")


def message_rate(offset_samples: DataFrame) -> DataFrame:
    """Count messages per topic partition and minute from deltas between consecutive offsets.

    Each series is partitioned by hour, so the sort size does not grow with the series length.
    Deltas across hour boundaries come from a second pass over one row per hour.
    """
    offset = F.col("current_offset")
    samples = _clean_offset_samples(offset_samples).withColumn(
        "hour", period_number("sampled_at", HOUR)
    )
    hour_window = Window.partitionBy(*_SERIES_KEYS, "hour").orderBy("sampled_at")
    intra_hour_deltas = samples.select(
        *_SERIES_KEYS,
        "sampled_at",
        _step(F.lag(offset).over(hour_window), offset).alias("step"),
    )

    hourly_offsets = samples.groupBy(*_SERIES_KEYS, "hour").agg(
        F.min("sampled_at").alias("sampled_at"),
        F.min_by(offset, "sampled_at").alias("first_offset"),
        F.max_by(offset, "sampled_at").alias("last_offset"),
    )
    previous_offset = F.lag("last_offset").over(
        Window.partitionBy(*_SERIES_KEYS).orderBy("hour")
    )
    boundary_deltas = hourly_offsets.select(
        *_SERIES_KEYS,
        "sampled_at",
        _step(previous_offset, F.col("first_offset")).alias("step"),
    )

    return (
        intra_hour_deltas.unionByName(boundary_deltas)
        .filter(F.col("step").isNotNull())
        .groupBy(
            *_SERIES_KEYS, period_start("sampled_at", MINUTE).alias("minute_start")
        )
        .agg(F.sum("step").alias("message_count"))
        .withColumn("per_second", F.col("message_count") / MINUTE.total_seconds())
    )


def topic_offsets(offset_samples: DataFrame) -> DataFrame:
    """Sum partition offsets per topic and sample time."""
    return (
        _clean_offset_samples(offset_samples)
        .groupBy("sampled_at", "topic")
        .agg(
            F.sum("current_offset").alias("total_offset"),
            F.count("*").alias("partition_count"),
        )
    )


def active_partitions(offset_samples: DataFrame) -> DataFrame:
    """Count the partitions and topics reporting at each sample time."""
    return (
        topic_offsets(offset_samples)
        .groupBy("sampled_at")
        .agg(
            F.sum("partition_count").alias("partition_count"),
            F.count("*").alias("topic_count"),
        )
    )


def dead_letter_count(
    offset_samples: DataFrame, topic: str = DEAD_LETTER_TOPIC
) -> DataFrame:
    """Return the latest offset per dead-letter partition. Any message sets ``band`` to red."""
    return (
        offset_samples.filter(
            (F.col("topic") == topic) & F.col("current_offset").isNotNull()
        )
        .groupBy("partition_id")
        .agg(
            F.max("sampled_at").alias("sampled_at"),
            F.max_by("current_offset", "sampled_at").alias("message_count"),
        )
        .withColumn(
            "band",
            higher_is_worse_band(F.col("message_count"), yellow_from=1, red_from=1),
        )
    )


def consumer_lag(lag_samples: DataFrame) -> DataFrame:
    """Return the total lag per consumer group, topic and sample time."""
    return (
        _clean_lag_samples(lag_samples)
        .groupBy("sampled_at", "consumer_group", "topic")
        .agg(F.sum("lag_messages").alias("total_lag"))
        .withColumn(
            "band",
            higher_is_worse_band(
                F.col("total_lag"), yellow_from=1_000, red_from=10_000
            ),
        )
    )


def group_partitions(lag_samples: DataFrame) -> DataFrame:
    """Count the partitions with a lag sample per consumer group and sample time."""
    return (
        _clean_lag_samples(lag_samples)
        .groupBy("sampled_at", "consumer_group")
        .agg(F.count("*").alias("partition_count"))
    )


def _step(previous: Column, current: Column) -> Column:
    """Return the offset delta, treating a decrease as a counter reset to zero."""
    return F.when(current < previous, current).otherwise(current - previous)


def _clean_offset_samples(samples: DataFrame) -> DataFrame:
    return (
        samples.filter("current_offset IS NOT NULL")
        .select(*OFFSET_SAMPLE_SCHEMA.names)
        .distinct()
    )


def _clean_lag_samples(samples: DataFrame) -> DataFrame:
    return (
        samples.filter("lag_messages IS NOT NULL")
        .select(*LAG_SAMPLE_SCHEMA.names)
        .distinct()
    )
