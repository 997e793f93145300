"""Audits that reconcile stored features and served predictions with payment data."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from riskloom.functions.money import TOTAL_TYPE, mean_amount
from riskloom.functions.tiers import HIGH_AMOUNT
from riskloom.functions.times import MICROSECOND, MINUTE, instant
from riskloom.operators import feature_store
from riskloom.operators.keyed import BusyKeys, last_per_key
from riskloom.operators.predictions import is_served, get_served_calls
from riskloom.operators.velocity import FEATURES, LOOKBACK
from riskloom.operators.windows import running_totals


def train_serve_skew(
    features: DataFrame, store: DataFrame, as_of: datetime, tolerance: float = 0.005
) -> DataFrame:
    """Measure per-feature skew between unexpired online store entries and current values."""
    unexpired = store.filter(feature_store.is_unexpired(instant(as_of)))
    online = feature_store.parse_stored_features(unexpired).filter("readable")
    joined = features.join(
        online.select("user_id", F.struct(*FEATURES).alias("stored")), "user_id"
    )

    def compare_feature(name: str) -> Column:
        stored = F.col("stored")[name]
        current = F.coalesce(F.col(name).cast("double"), F.lit(0.0))
        difference = F.abs(stored - current)
        return F.struct(
            F.lit(name).alias("feature_name"),
            F.count("*").alias("compared_users"),
            F.count_if(difference > tolerance).alias("differing_users"),
            F.avg(stored).alias("stored_mean"),
            F.avg(current).alias("current_mean"),
            F.max(difference).alias("max_difference"),
        )

    summary = joined.agg(F.array(*map(compare_feature, FEATURES)).alias("comparisons"))
    return summary.select(F.inline_outer("comparisons"))


def scoring_coverage(staged: DataFrame, calls: DataFrame) -> DataFrame:
    """Count scored, failed-only and unsent transactions by their earliest event date."""
    transactions = staged.groupBy("transaction_id").agg(
        F.min("event_date").alias("event_date")
    )
    outcomes = calls.groupBy("transaction_id").agg(
        (F.count_if(is_served()) > 0).alias("scored")
    )
    is_scored = F.col("scored")
    return (
        transactions.join(outcomes, "transaction_id", "left")
        .groupBy("event_date")
        .agg(
            F.count("*").alias("id_count"),
            F.count_if(is_scored).alias("scored_count"),
            F.count_if(~is_scored).alias("failed_count"),
            F.count_if(is_scored.isNull()).alias("unsent_count"),
        )
        .withColumn("coverage", F.col("scored_count") / F.col("id_count"))
    )


def features_at_prediction(log: DataFrame, staged: DataFrame) -> DataFrame:
    """Add the user's point-in-time 30-day features to each logged prediction.

    A payment counts from its load time until it leaves the lookback window. Treating these two
    events as deltas in a running total avoids joining each prediction to all the user's payments.
    """
    amount, sign = F.col("amount"), F.col("sign")
    expires_at = F.timestamp_micros(
        F.unix_micros("event_at") + (LOOKBACK // MICROSECOND + 1)
    )
    contributions = {
        "tx_count_30d": sign,
        "intl_tx_count_30d": F.when(F.col("is_international"), sign),
        "high_amount_count_30d": F.when(amount > HIGH_AMOUNT, sign),
        "sum_amount_30d": F.when(sign > 0, amount).otherwise(-amount).cast(TOTAL_TYPE),
    }
    # Deltas after the last prediction have no effect; those before the first are clamped to it.
    min_ts, max_ts = (
        F.timestamp_micros(F.lit(micros)) for micros in _time_span(log, "predicted_at")
    )
    effective_at = F.when(sign > 0, F.col("loaded_at")).otherwise(expires_at)
    deltas = (
        staged.filter(F.greatest("loaded_at", min_ts) < expires_at)
        .withColumn("sign", F.explode(F.lit([1, -1])))
        .filter(effective_at <= max_ts)
        .withColumns(
            {"predicted_at": F.greatest(effective_at, min_ts), **contributions}
        )
    )
    hot_keys = BusyKeys.count(
        staged.select("user_id").union(log.select("user_id")), "user_id"
    )
    totals = running_totals(
        log, deltas, hot_keys, "predicted_at", list(contributions), MINUTE
    )
    mean = mean_amount(F.col("sum_amount_30d"), F.col("tx_count_30d"))
    return totals.withColumn("avg_amount_30d", mean).drop("sum_amount_30d")


def _time_span(df: DataFrame, time_col: str) -> Row:
    return df.agg(
        F.min(F.unix_micros(time_col)), F.max(F.unix_micros(time_col))
    ).first()


def tier_agreement(profiles: DataFrame, calls: DataFrame) -> DataFrame:
    """Count users by rule-based tier and latest model tier. Returns at most twelve rows."""
    predictions = get_served_calls(calls).select(
        "user_id", F.col("risk_tier").alias("model_tier"), "predicted_at", "call_id"
    )
    latest = last_per_key(predictions, "user_id", ["predicted_at", "call_id"])
    user_count = F.col("user_count")
    return (
        profiles.select("user_id", F.col("risk_tier").alias("rule_tier"))
        .join(latest, "user_id", "left")
        .groupBy(
            "rule_tier", F.coalesce("model_tier", F.lit("unscored")).alias("model_tier")
        )
        .agg(F.count("*").alias("user_count"))
        .withColumn(
            "share_of_rule_tier",
            user_count / F.sum(user_count).over(Window.partitionBy("rule_tier")),
        )
    )
