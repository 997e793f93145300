"""Reporting tables for the business, fraud and operations dashboards."""

from datetime import datetime, timedelta
from typing import get_args

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.money import mean_amount, total_amount
from riskloom.functions.numbers import ratio_or_zero
from riskloom.functions.times import DAY, MICROSECOND, MILLISECOND, instant, utc_date
from riskloom.operators.feedback import with_fraud_flag
from riskloom.operators.ranking import rank_top_n
from riskloom.operators.risk_rules import RiskRules, ShareMode

LATE_ARRIVAL_THRESHOLD = timedelta(minutes=10)


def transaction_overview(hourly: DataFrame) -> DataFrame:
    """Roll up hourly metrics into daily volume, amount and international share."""
    count = F.sum("tx_count")
    total = total_amount("total_amount")
    intl_count = F.sum("intl_count")
    return hourly.groupBy(utc_date("hour_bucket").alias("event_date")).agg(
        count.alias("tx_count"),
        total.alias("total_amount"),
        mean_amount(total, count).alias("avg_amount"),
        intl_count.alias("intl_count"),
        (intl_count / count).alias("intl_share"),
        F.sum("high_risk_count").alias("high_risk_count"),
    )


def risk_tier_summary(profiles: DataFrame) -> DataFrame:
    """Summarize user counts and activity for each of the three rule-based tiers."""
    user_count = F.count("*")
    return profiles.groupBy("risk_tier").agg(
        user_count.alias("user_count"),
        (user_count / F.sum(user_count).over(Window.partitionBy())).alias("user_share"),
        F.sum("tx_count_30d").alias("tx_count"),
        F.sum("intl_tx_count_30d").alias("intl_tx_count"),
        F.sum("high_amount_count_30d").alias("high_amount_count"),
        F.max("max_amount_30d").alias("max_amount"),
    )


def risk_feed(profiles: DataFrame, count: int = 100) -> DataFrame:
    """Return the most recently active high-risk users."""
    high_risk = profiles.filter(F.col("risk_tier") == "high")
    return rank_top_n(
        high_risk, count, [F.desc("last_tx_at"), "user_id"], "feed_rank"
    ).select("user_id", "feed_rank", "last_tx_at", "tx_count_30d", "max_amount_30d")


def count_tier_transitions(
    history: DataFrame, start: datetime, end: datetime, interval: timedelta = DAY
) -> DataFrame:
    """Count users per tier transition between consecutive refreshes.

    ``history`` contains refreshes spaced ``interval`` apart. Users with no profile in a refresh
    count as ``inactive``. The refresh at ``start`` has no predecessor and is only a baseline.
    """
    refresh_micros = F.unix_micros("feature_updated_at")
    tier = F.col("risk_tier")
    is_previous = F.col("is_previous")
    compared_at = F.timestamp_micros(
        refresh_micros + is_previous.cast("long") * (interval // MICROSECOND)
    )
    return (
        history.withColumn("is_previous", F.explode(F.lit([False, True])))
        .filter(compared_at.between(instant(start + interval), instant(end)))
        .groupBy(compared_at.alias("refresh_at"), "user_id")
        .agg(
            F.max(F.when(is_previous, tier)).alias("previous_tier"),
            F.max(F.when(~is_previous, tier)).alias("risk_tier"),
        )
        .fillna("inactive", ["previous_tier", "risk_tier"])
        .groupBy("refresh_at", "previous_tier", "risk_tier")
        .agg(F.count("*").alias("user_count"))
    )


def rule_tier_precision(labelled_features: DataFrame) -> DataFrame:
    """Compute user-level fraud precision and recall per rule-based tier, for both share modes."""
    tiers = [
        F.struct(
            F.lit(mode).alias("share_mode"), RiskRules(mode).tier().alias("risk_tier")
        )
        for mode in get_args(ShareMode)
    ]
    fraud_users = F.count_if(F.col("label") == 1)
    total_fraud_users = F.sum(fraud_users).over(Window.partitionBy("share_mode"))
    return (
        labelled_features.select("label", F.inline(F.array(*tiers)))
        .groupBy("share_mode", "risk_tier")
        .agg(
            F.count("*").alias("user_count"),
            fraud_users.alias("fraud_users"),
            (fraud_users / F.count("*")).alias("precision_score"),
            ratio_or_zero(fraud_users, total_fraud_users).alias("recall_score"),
        )
    )


def merchant_risk_exposure(enriched: DataFrame, labels: DataFrame) -> DataFrame:
    """Aggregate payment counts, amounts and confirmed fraud by merchant category and risk tier."""
    return (
        with_fraud_flag(enriched, labels)
        .groupBy("merchant_category", "merchant_risk_tier")
        .agg(
            F.count("*").alias("tx_count"),
            total_amount().alias("total_amount"),
            F.count_if("is_high_risk_international").alias("high_risk_intl_count"),
            F.count_if("is_fraud").alias("fraud_count"),
        )
        .withColumn("fraud_rate", F.col("fraud_count") / F.col("tx_count"))
    )


def late_arrivals(
    bronze: DataFrame, threshold: timedelta = LATE_ARRIVAL_THRESHOLD
) -> DataFrame:
    """Count payments that reached the broker late and report the maximum delay per event date."""
    delay_ms = F.unix_millis("kafka_ts") - F.col("event_time")
    return bronze.groupBy("event_date").agg(
        F.count("*").alias("tx_count"),
        F.count_if(delay_ms > threshold // MILLISECOND).alias("late_count"),
        F.count_if(utc_date("kafka_ts") > F.col("event_date")).alias("later_day_count"),
        F.max(delay_ms).alias("max_delay_ms"),
    )


def with_merchant_id_counts(merchants: DataFrame) -> DataFrame:
    """Add ``id_rows``, the row count per merchant ID. Values above 1 indicate duplicates."""
    counts = merchants.groupBy(F.col("merchant_id").alias("_id")).agg(
        F.count("*").alias("id_rows")
    )
    return merchants.join(counts, F.col("merchant_id").eqNullSafe(F.col("_id"))).drop(
        "_id"
    )
