"""Scoring dashboard metrics, computed exactly from the scoring call log."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.tiers import lower_is_worse_band, higher_is_worse_band
from riskloom.functions.times import FIVE_MINUTES, MINUTE, period_start, utc_date
from riskloom.operators.hourly import hour_bucket
from riskloom.operators.keyed import last_per_key
from riskloom.operators.predictions import (
    HTTP_UNPROCESSABLE_ENTITY,
    is_error,
    is_served,
    get_served_calls,
    with_risk_tier,
)

# Inclusive upper bounds of the latency and score histogram buckets.
LATENCY_BOUNDS_MS = (5, 10, 25, 50, 100, 250, 500, 1000)
SCORE_BOUNDS = (0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0)

_DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *\z"


def filter_calls_with_latency(calls: DataFrame) -> DataFrame:
    """Return served calls with a finite, non-negative latency."""
    latency = F.col("latency_ms")
    return calls.filter(is_served() & (latency >= 0) & (latency < math.inf))


def prediction_rate(calls: DataFrame) -> DataFrame:
    """Count predictions per minute, risk tier and feature source."""
    return (
        get_served_calls(calls)
        .groupBy(_minute_window(), "risk_tier", "feature_source")
        .agg(F.count("*").alias("prediction_count"))
    )


def high_risk_rate(calls: DataFrame) -> DataFrame:
    """Count high-risk predictions per minute and feature source."""
    return (
        get_served_calls(calls)
        .groupBy(_minute_window(), "feature_source")
        .agg(F.count_if(F.col("risk_tier") == "high").alias("high_risk_count"))
        .withColumn(
            "band",
            higher_is_worse_band(F.col("high_risk_count"), yellow_from=5, red_from=20),
        )
    )


def prediction_total(calls: DataFrame) -> DataFrame:
    """Count predictions per hour, with a running total.

    The unpartitioned window only processes one row per hour.
    """
    return (
        get_served_calls(calls)
        .groupBy(hour_bucket("predicted_at"))
        .agg(F.count("*").alias("prediction_count"))
        .withColumn(
            "total_so_far",
            F.sum("prediction_count").over(Window.orderBy("hour_bucket")),
        )
    )


def risk_tier_breakdown(calls: DataFrame) -> DataFrame:
    """Compute the count and share of predictions in each risk tier."""
    count = F.col("prediction_count")
    return (
        get_served_calls(calls)
        .groupBy("risk_tier")
        .agg(F.count("*").alias("prediction_count"))
        .withColumn("prediction_share", count / F.sum(count).over(Window.partitionBy()))
    )


def serving_version(calls: DataFrame) -> DataFrame:
    """Return the last model version served each hour, and its gauge value (0 if non-numeric)."""
    versioned = calls.filter(is_served() & F.col("model_version").isNotNull()).select(
        hour_bucket("predicted_at"), "model_version", "predicted_at", "call_id"
    )
    version = F.col("model_version")
    return last_per_key(versioned, "hour_bucket", ["predicted_at", "call_id"]).select(
        "hour_bucket", version, _version_to_gauge(version).alias("version_number")
    )


def _version_to_gauge(version: Column) -> Column:
    return F.when(
        version.rlike(_DECIMAL_PATTERN), version.try_cast("double")
    ).otherwise(0.0)


def build_overview(
    calls: DataFrame, log: DataFrame, version: str | None = None
) -> DataFrame:
    """Summarize traffic, rejections, log entries, cache hits, tiers and version per five minutes.

    Windows with no served calls forward-fill the last served model version, defaulting to
    ``version``. The cumulative aggregates only process one row per window.
    """
    served = is_served()
    served_count = F.col("served_count")
    served_call = F.when(served, F.struct("predicted_at", "call_id", "model_version"))
    tiers = {
        f"{tier}_count": F.col("risk_tier") == tier
        for tier in ("high", "medium", "low")
    }
    windows = (
        with_risk_tier(calls)
        .groupBy(five_minute_window())
        .agg(
            F.count_if(F.col("http_status") == HTTP_UNPROCESSABLE_ENTITY).alias(
                "refused_count"
            ),
            F.count_if(served).alias("served_count"),
            F.count_if(served & (F.col("feature_source") == "cache")).alias("hits"),
            *(
                F.count_if(served & is_tier).alias(name)
                for name, is_tier in tiers.items()
            ),
            F.avg(F.when(served, F.col("fraud_probability"))).alias("mean_probability"),
            F.max(served_call).alias("newest"),
        )
    )
    log_counts = log.groupBy(five_minute_window()).count()
    running_window = Window.orderBy("window_start")
    active_version = F.coalesce(
        F.max("newest").over(running_window)["model_version"], F.lit(version)
    )
    return windows.join(log_counts, "window_start", "left").select(
        "window_start",
        "refused_count",
        served_count,
        F.sum(served_count).over(running_window).alias("served_total"),
        F.coalesce("count", F.lit(0)).alias("logged_count"),
        "hits",
        F.try_divide("hits", served_count).alias("hit_rate"),
        *tiers,
        "mean_probability",
        _version_to_gauge(active_version).alias("version_number"),
    )


def feature_hit_rate(calls: DataFrame) -> DataFrame:
    """Compute the feature store hit rate per five-minute window."""
    source = F.col("feature_source")
    hits = F.col("hits")
    misses = F.col("misses")
    return (
        calls.filter(is_served() & source.isin("cache", "fallback"))
        .groupBy(five_minute_window())
        .agg(
            F.count_if(source == "cache").alias("hits"),
            F.count_if(source == "fallback").alias("misses"),
        )
        .withColumn("hit_rate", hits / (hits + misses))
        .withColumn(
            "band",
            lower_is_worse_band(F.col("hit_rate"), yellow_from=0.5, green_from=0.9),
        )
    )


def score_histogram(calls: DataFrame) -> DataFrame:
    """Build a cumulative histogram of fraud probabilities per five minutes, in steps of 0.1."""
    return (
        get_served_calls(calls)
        .groupBy(five_minute_window())
        .agg(_cumulative_counts("fraud_probability", SCORE_BOUNDS).alias("counts"))
        .select(
            "window_start",
            F.posexplode("counts").alias("bucket_no", "cumulative_count"),
        )
        .select(
            "window_start",
            "bucket_no",
            F.get(F.lit(list(SCORE_BOUNDS)), "bucket_no").alias("upper_bound"),
            "cumulative_count",
            (F.col("cumulative_count") / FIVE_MINUTES.total_seconds()).alias(
                "per_second"
            ),
        )
    )


def score_drift(calls: DataFrame, baseline_days: int = 7) -> DataFrame:
    """Compute the daily population stability index (PSI) of scores against the preceding days.

    PSI compares the proportions in ten equal-width score bins, and detects drift days before any
    fraud is confirmed. A pseudocount of 0.5 per bin keeps the index finite when a bin is empty.
    The index is null for days without a baseline.
    """
    score_bin = F.least(F.floor(F.col("fraud_probability") * 10), F.lit(9))
    daily = (
        get_served_calls(calls)
        .groupBy(utc_date("predicted_at").alias("call_date"), score_bin.alias("tenth"))
        .count()
        .withColumn("days_later", F.explode(F.lit(list(range(baseline_days + 1)))))
    )

    def count_calls(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    def bin_share(period: Column, bin_index: int) -> Column:
        return (count_calls(period & (F.col("tenth") == bin_index)) + 0.5) / (
            count_calls(period) + 5
        )

    is_current = F.col("days_later") == 0
    is_baseline = F.col("days_later") > 0
    shares = [(bin_share(is_current, i), bin_share(is_baseline, i)) for i in range(10)]
    psi = sum(
        (actual - expected) * F.log(actual / expected) for actual, expected in shares
    )
    band = higher_is_worse_band(
        F.col("stability_index"), yellow_from=0.1, red_from=0.25
    )
    return (
        daily.groupBy(F.date_add("call_date", "days_later").alias("call_date"))
        .agg(
            count_calls(is_current).alias("call_count"),
            count_calls(is_baseline).alias("baseline_count"),
            F.when(count_calls(is_baseline) > 0, psi).alias("stability_index"),
        )
        .filter(F.col("call_count") > 0)
        .withColumn("band", F.when(F.col("baseline_count") > 0, band))
    )


def latency_quantiles(
    calls: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute latency percentiles per five minutes by interpolating within histogram buckets."""
    return (
        filter_calls_with_latency(calls)
        .groupBy(five_minute_window())
        .agg(
            F.count("*").alias("call_count"),
            _cumulative_counts("latency_ms", LATENCY_BOUNDS_MS).alias("counts"),
        )
        .withColumn("percentile", F.explode(F.lit(list(percentiles))))
        .select(
            "window_start",
            "percentile",
            "call_count",
            _interpolate_percentile().alias("latency_ms"),
        )
        .withColumn(
            "band",
            higher_is_worse_band(F.col("latency_ms"), yellow_from=100, red_from=500),
        )
    )


def trailing_traffic(calls: DataFrame) -> DataFrame:
    """Aggregate traffic, errors, risk and hit rate over five-minute windows sliding every minute.

    Supports batch and streaming DataFrames.
    """
    served = is_served()
    source = F.col("feature_source")
    hits = F.count_if(served & (source == "cache"))
    lookups = F.count_if(served & source.isin("cache", "fallback"))
    windows = (
        with_risk_tier(calls)
        .groupBy(F.window("predicted_at", "5 minutes", "1 minute"))
        .agg(
            F.count("*").alias("call_count"),
            F.count_if(is_error()).alias("error_count"),
            F.count_if(served).alias("served_count"),
            F.count_if(served & (F.col("risk_tier") == "high")).alias(
                "high_risk_count"
            ),
            F.avg(F.when(served, F.col("fraud_probability"))).alias("mean_probability"),
            F.try_divide(hits, lookups).alias("hit_rate"),
        )
    )
    return windows.select(F.col("window.start").alias("window_start"), "*").drop(
        "window"
    )


def five_minute_window() -> Column:
    return period_start("predicted_at", FIVE_MINUTES).alias("window_start")


def _minute_window() -> Column:
    return period_start("predicted_at", MINUTE).alias("minute_start")


def _cumulative_counts(value_col: str, bounds: Sequence[float]) -> Column:
    return F.array(*(F.count_if(F.col(value_col) <= bound) for bound in bounds))


def _interpolate_percentile() -> Column:
    """Interpolate the latency at ``percentile``, capped at the histogram's highest bound.

    Ranks are scaled by 100 to keep the arithmetic in integers until the final division.
    """
    rank = F.col("percentile") * F.col("call_count")
    candidates = []
    low, low_rank = 0, F.lit(0)
    for index, high in enumerate(LATENCY_BOUNDS_MS):
        high_rank = F.col("counts")[index] * 100
        rank_span = high_rank - low_rank
        value = (rank_span * low + (rank - low_rank) * (high - low)) / rank_span
        candidates.append(F.when((high_rank >= rank) & (rank_span > 0), value))
        low, low_rank = high, high_rank
    return F.coalesce(*candidates, F.lit(float(low)))
