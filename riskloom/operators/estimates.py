"""Approximate aggregates. Only fixed-size sketches are shuffled, regardless of the row count."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.times import MILLISECOND, utc_date
from riskloom.operators.hourly import hour_bucket
from riskloom.operators.serving_metrics import filter_calls_with_latency

INGEST_TARGET = timedelta(seconds=10)

# 2^14 HyperLogLog buckets give a standard error of 0.8%, and are nearly exact at low cardinality.
_HLL_LG_CONFIG_K = 14

# A percentile's relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000
_PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def hourly_distinct_counts(staged: DataFrame) -> DataFrame:
    """Estimate distinct users and merchants per hour."""
    return staged.groupBy(hour_bucket()).agg(
        F.count("*").alias("tx_count"),
        F.hll_sketch_estimate(_hll_sketch("user_id")).alias("approx_users"),
        F.hll_sketch_estimate(_hll_sketch("merchant_id")).alias("approx_merchants"),
    )


def active_users(staged: DataFrame, days: int = 30) -> DataFrame:
    """Estimate daily and trailing ``days``-day distinct users for each date with payments."""
    daily = staged.groupBy("event_date").agg(
        F.count("*").alias("tx_count"), _hll_sketch("user_id").alias("users")
    )
    is_same_day = F.col("days_later") == 0
    return (
        daily.withColumn("days_later", F.explode(F.lit(list(range(days)))))
        .groupBy(F.date_add("event_date", "days_later").alias("event_date"))
        .agg(
            F.max(F.when(is_same_day, F.col("tx_count"))).alias("tx_count"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("users"))).alias(
                "approx_users_1d"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias(
                f"approx_users_{days}d"
            ),
        )
        .filter(F.col("tx_count").isNotNull())
    )


def daily_latency(calls: DataFrame) -> DataFrame:
    """Estimate daily latency percentiles from the raw timings."""
    return (
        filter_calls_with_latency(calls)
        .groupBy(utc_date("predicted_at").alias("call_date"))
        .agg(
            F.count("*").alias("call_count"),
            *_approx_percentiles(F.col("latency_ms")),
            F.max("latency_ms").alias("max_ms"),
        )
    )


def daily_ingest_delay(
    bronze: DataFrame, target: timedelta = INGEST_TARGET
) -> DataFrame:
    """Compute event-to-bronze delay percentiles and the on-time count per load date."""
    delay = F.unix_millis("loaded_at") - F.col("event_time")
    return bronze.groupBy(utc_date("loaded_at").alias("load_date")).agg(
        F.count("*").alias("tx_count"),
        F.count_if(delay < target // MILLISECOND).alias("on_time_count"),
        *_approx_percentiles(delay.cast("double")),
    )


def _hll_sketch(column: str) -> Column:
    # Hash first so that empty-string ids are counted; the sketch would otherwise skip them.
    hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    return F.hll_sketch_agg(hashed, _HLL_LG_CONFIG_K)


def _approx_percentiles(value: Column) -> list[Column]:
    estimates = F.percentile_approx(
        value, list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(_PERCENTILES)]
