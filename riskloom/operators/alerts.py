"""Symptom-based alerts for dead letters, scoring errors and fraud rate spikes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numbers import floor_div
from riskloom.functions.times import HOUR, period_number
from riskloom.operators.predictions import is_error
from riskloom.operators.serving_metrics import five_minute_window


def dead_letter_alerts(dead_letters: DataFrame) -> DataFrame:
    """Return one alert per five-minute window with dead letters. Supports streaming input."""
    windows = dead_letters.groupBy(F.window("kafka_ts", "5 minutes")).agg(
        F.count("*").alias("letter_count"),
        F.min("kafka_ts").alias("first_at"),
        F.max("kafka_ts").alias("last_at"),
    )
    return windows.select(F.col("window.start").alias("window_start"), "*").drop(
        "window"
    )


def error_rate_alerts(calls: DataFrame, limit: float = 0.01) -> DataFrame:
    """Return the five-minute windows in which the scoring error rate exceeds ``limit``."""
    return (
        calls.groupBy(five_minute_window())
        .agg(
            F.count("*").alias("call_count"),
            F.count_if(is_error()).alias("error_count"),
        )
        .withColumn("error_rate", F.col("error_count") / F.col("call_count"))
        .filter(F.col("error_rate") > limit)
    )


def fraud_spike_alerts(
    hourly_fraud: DataFrame, factor: int = 2, baseline_hours: int = 7 * 24
) -> DataFrame:
    """Return the hours whose fraud rate exceeds ``factor`` times the pooled trailing baseline.

    No alert is raised if the baseline window contains no payments.
    """
    # Replicate each hour into the next block so every partition has the baseline rows it needs.
    source_block = floor_div(F.col("hour"), baseline_hours)
    baseline_window = (
        Window.partitionBy("block").orderBy("hour").rangeBetween(-baseline_hours, -1)
    )
    with_baseline = (
        hourly_fraud.withColumn("hour", period_number("hour_bucket", HOUR))
        .withColumn("block", F.explode(F.array(source_block, source_block + 1)))
        .withColumn("baseline_fraud", F.sum("fraud_count").over(baseline_window))
        .withColumn("baseline_count", F.sum("tx_count").over(baseline_window))
        .filter(F.col("block") == source_block)
    )
    # Cross-multiply so that rounding cannot trigger an alert for a rate exactly at the threshold.
    is_spike = F.col("fraud_count").cast("decimal(19,0)") * F.col("baseline_count") > (
        F.col("baseline_fraud").cast("decimal(19,0)") * F.col("tx_count") * factor
    )
    return with_baseline.filter(is_spike).select(
        "hour_bucket",
        "tx_count",
        "fraud_rate",
        (F.col("baseline_fraud") / F.col("baseline_count")).alias("baseline_rate"),
    )
