"""Payment metrics per hour of event time."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.money import mean_amount, total_amount
from riskloom.functions.tiers import HIGH_AMOUNT
from riskloom.functions.times import EPOCH, HOUR, SECOND, as_utc, instant, period_start
from riskloom.operators.feedback import with_fraud_labels
from riskloom.operators.ranking import rank_top_n
from riskloom.operators.silver import stage
from riskloom.operators.velocity import filter_paid_since


def hour_bucket(time: str = "event_at") -> Column:
    return period_start(time, HOUR).alias("hour_bucket")


def hourly_metrics(staged: DataFrame) -> DataFrame:
    """Volume, amounts, users, merchants and risk counts of every hour that has payments.

    Fraud is confirmed days after an hour is built, so ``fraud_rate`` is a placeholder of 0.
    :func:`labelled_fraud_rate` gives the real figure.
    """
    return (
        staged.groupBy(hour_bucket())
        .agg(*_metric_aggregations())
        .withColumn("fraud_rate", F.lit(0.0))
    )


def with_mean_amount(totals: DataFrame) -> DataFrame:
    return totals.withColumn(
        "avg_amount", mean_amount(F.col("total_amount"), F.col("tx_count"))
    )


def get_latest_hours(hourly: DataFrame, as_of: datetime, count: int = 24) -> DataFrame:
    """The newest rows of an hourly table that began before ``as_of``, newest first."""
    begun = hourly.filter(F.col("hour_bucket") < instant(as_of)).drop("fraud_rate")
    return rank_top_n(begun, count, [F.desc("hour_bucket")], "recency_rank")


def latest_hours(bronze: DataFrame, as_of: datetime, count: int = 24) -> DataFrame:
    """:func:`newest_hours` straight from bronze, reading only the dates that hold them.

    The oldest wanted hour is sought in ever longer periods, which runs a job when this is called.
    """
    period = count * HOUR
    while (start := as_utc(as_of) - period) > EPOCH:
        hours = stage(filter_paid_since(bronze, start)).select(hour_bucket()).distinct()
        found = (
            get_latest_hours(hours, as_of, count)
            .select(F.unix_seconds("hour_bucket"))
            .collect()
        )
        if len(found) == count:
            bronze = filter_paid_since(bronze, EPOCH + min(found)[0] * SECOND)
            break
        period *= 8
    return get_latest_hours(hourly_metrics(stage(bronze)), as_of, count)


def labelled_fraud_rate(staged: DataFrame, labels: DataFrame) -> DataFrame:
    """Confirmed fraud per hour. Payments without a verdict count as sound."""
    return (
        with_fraud_labels(staged.select("transaction_id", hour_bucket()), labels)
        .groupBy("hour_bucket")
        .agg(
            F.count("*").alias("tx_count"),
            F.count("is_fraud").alias("labelled_count"),
            F.count_if("is_fraud").alias("fraud_count"),
        )
        .withColumn("fraud_rate", F.col("fraud_count") / F.col("tx_count"))
    )


def _metric_aggregations() -> list[Column]:
    count = F.count("*")
    return [
        count.alias("tx_count"),
        total_amount().alias("total_amount"),
        mean_amount(total_amount(), count).alias("avg_amount"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("merchant_id").alias("unique_merchants"),
        F.count_if("is_international").alias("intl_count"),
        F.count_if(F.col("amount") > HIGH_AMOUNT).alias("high_risk_count"),
    ]
