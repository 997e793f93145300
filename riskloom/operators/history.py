"""Compute user features as of multiple past refreshes without rescanning bronze for each one."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions import mergeable
from riskloom.functions.money import mean_amount, stable_stddev, total_amount
from riskloom.functions.tiers import HIGH_AMOUNT
from riskloom.functions.times import MICROSECOND, as_utc, instant, micros_between
from riskloom.operators.silver import stage
from riskloom.operators.velocity import (
    FEATURES,
    LOOKBACK,
    filter_lookback,
    filter_loaded_by,
    user_velocity,
)

# Refresh times are encoded as a bitmask, which must fit in a signed long.
_TIMES_PER_SCAN = 63


def compute_velocity_history(bronze: DataFrame, times: Sequence[datetime]) -> DataFrame:
    """Compute :func:`user_velocity` as of each of ``times``, with one scan per 63 timestamps.

    Each payment gets a bitmask of the refreshes that include it. Payments are pre-aggregated by
    mask, and masks are ORed per device and country, before rows are exploded by refresh time.
    """
    times = sorted({as_utc(time) for time in times})
    if len(times) == 1:
        return user_velocity(filter_loaded_by(bronze, times[0]), times[0])
    if len(times) > _TIMES_PER_SCAN:
        head = times[:_TIMES_PER_SCAN]
        rest = times[_TIMES_PER_SCAN:]
        return compute_velocity_history(bronze, head).unionByName(
            compute_velocity_history(bronze, rest)
        )

    stddev_agg = mergeable.stddev(F.col("amount"))
    partial_agg = F.col("part")
    refresh_times = F.array(*map(instant, times))
    count = F.sum(partial_agg.payments)
    min_amount = F.min(partial_agg.least)
    max_amount = F.max(partial_agg.greatest)
    stddev = stddev_agg.finish(stddev_agg.merged(partial_agg.moments))
    history = (
        _aggregate_by_time_mask(bronze, times, stddev_agg)
        .repartition("user_id")
        .select("*", F.posexplode(refresh_times).alias("bit", "feature_updated_at"))
        .filter(F.bit_get("bits", "bit") == 1)
        .groupBy("feature_updated_at", "user_id")
        .agg(
            count.alias("tx_count_30d"),
            mean_amount(F.sum(partial_agg.total), count).alias("avg_amount_30d"),
            stable_stddev(stddev, min_amount, max_amount).alias("stddev_amount_30d"),
            max_amount.alias("max_amount_30d"),
            F.sum("devices").alias("unique_devices_30d"),
            F.sum("countries").alias("unique_countries_30d"),
            F.sum(partial_agg.international).alias("intl_tx_count_30d"),
            F.sum(partial_agg.high).alias("high_amount_count_30d"),
            F.max(partial_agg.last_tx_at).alias("last_tx_at"),
        )
    )
    return history.select("user_id", *FEATURES, "last_tx_at", "feature_updated_at")


def _aggregate_by_time_mask(
    bronze: DataFrame, times: Sequence[datetime], spread: mergeable.MergeableAggregate
) -> DataFrame:
    """Pre-aggregate payments and count distinct devices and countries per user and time bitmask."""
    amount = F.col("amount")
    time_mask = sum(
        F.shiftleft(is_in_lookback_at(instant(time)).cast("long"), bit)
        for bit, time in enumerate(times)
    )
    partial_agg = F.struct(
        F.count("*").alias("payments"),
        total_amount().alias("total"),
        spread.merged(spread.state).alias("moments"),
        F.min(amount).alias("least"),
        F.max(amount).alias("greatest"),
        F.count_if("is_international").alias("international"),
        F.count_if(amount > HIGH_AMOUNT).alias("high"),
        F.max("event_at").alias("last_tx_at"),
    )
    grouping_cols = ("part_bits", "device_id", "country")
    return (
        _stage_lookback_range(bronze, times)
        .withColumns({"bits": time_mask, "part_bits": time_mask})
        .groupingSets(
            [("user_id", column) for column in grouping_cols], "user_id", *grouping_cols
        )
        .agg(
            F.bit_or("bits").alias("bits"),
            F.when(F.col("part_bits").isNotNull(), partial_agg).alias("part"),
        )
        .groupBy("user_id", "bits")
        .agg(
            F.count("device_id").alias("devices"),
            F.count("country").alias("countries"),
            F.any_value("part", True).alias("part"),
        )
    )


def is_in_lookback_at(refresh_time: Column) -> Column:
    """Return whether a staged payment was loaded and within the lookback at ``refresh_time``."""
    age_micros = micros_between("event_at", refresh_time)
    return (F.col("loaded_at") <= refresh_time) & (
        age_micros <= LOOKBACK // MICROSECOND
    )


def compute_incremental_drift(
    bronze: DataFrame, refresh_times: Sequence[datetime]
) -> DataFrame:
    """Measure drift between an incremental feature table and a full rebuild at each refresh.

    An incremental refresh only rewrites users with payments after the table's watermark, so it
    misses late-arriving payments and never expires inactive users. The table itself is not built:
    once the watermarks are known, users are independent and one aggregation replays every refresh.
    """
    times = sorted({as_utc(time) for time in refresh_times})
    staged = _stage_lookback_range(bronze, times)
    lookback_filters = [is_in_lookback_at(instant(time)) for time in times]
    watermarks = _get_refresh_watermarks(staged, times, lookback_filters)

    def build_refresh_stats(in_lookback: Column, watermark: datetime | None) -> Column:
        is_new = (
            in_lookback
            if watermark is None
            else in_lookback & (F.col("event_at") > instant(watermark))
        )
        return F.struct(
            F.count_if(in_lookback).alias("actual"), F.bool_or(is_new).alias("written")
        )

    user_stats = staged.groupBy("user_id").agg(
        F.array(*map(build_refresh_stats, lookback_filters, watermarks)).alias("seen")
    )
    stored, summaries = F.lit(0), []
    for index, time in enumerate(times):
        actual = F.col("seen")[index].actual
        is_written = F.col("seen")[index].written
        stored = F.when(is_written, actual).otherwise(stored)
        summaries.append(
            F.struct(
                instant(time).alias("refresh_at"),
                F.count_if(is_written).alias("written_users"),
                F.count_if(stored > 0).alias("stored_users"),
                F.count_if((actual > 0) & (stored == 0)).alias("missing_users"),
                F.count_if((actual == 0) & (stored > 0)).alias("lapsed_users"),
                F.count_if((actual > 0) & (stored > 0) & (actual != stored)).alias(
                    "stale_users"
                ),
            )
        )
    return user_stats.agg(F.array(*summaries).alias("summaries")).select(
        F.inline_outer("summaries")
    )


def _get_refresh_watermarks(
    staged: DataFrame, times: Sequence[datetime], lookback_filters: Sequence[Column]
) -> list[datetime | None]:
    """Return each refresh's starting watermark: the time of the last refresh that wrote rows."""
    max_event_times = staged.agg(
        *(
            F.max(F.when(condition, F.unix_seconds("event_at")))
            for condition in lookback_filters
        )
    )
    watermarks, watermark = [], None
    for time, max_event_seconds in zip(times, max_event_times.first()):
        watermarks.append(watermark)
        if max_event_seconds is not None and (
            watermark is None or max_event_seconds > watermark.timestamp()
        ):
            watermark = time
    return watermarks


def _stage_lookback_range(bronze: DataFrame, times: Sequence[datetime]) -> DataFrame:
    return stage(filter_lookback(filter_loaded_by(bronze, times[-1]), times[0]))
