"""Per-user 30-day velocity features, used by rules and models."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.money import mean_amount, stable_stddev, total_amount
from riskloom.functions.tiers import HIGH_AMOUNT
from riskloom.functions.times import EPOCH, SECOND, as_utc, instant
from riskloom.operators.silver import stage

LOOKBACK = timedelta(days=30)

FEATURES = (
    "tx_count_30d",
    "avg_amount_30d",
    "stddev_amount_30d",
    "max_amount_30d",
    "unique_devices_30d",
    "unique_countries_30d",
    "intl_tx_count_30d",
    "high_amount_count_30d",
)


def filter_lookback(bronze: DataFrame, as_of: datetime) -> DataFrame:
    """Return payments from the 30 days before ``as_of``, plus any dated after it."""
    return filter_paid_since(bronze, as_utc(as_of) - LOOKBACK)


def filter_paid_since(bronze: DataFrame, start: datetime) -> DataFrame:
    """Return payments whose event time, truncated to the second, is at or after ``start``.

    Both predicates use stored columns, which allows partition pruning and row group skipping.
    """
    start = as_utc(start)
    first_second = -((EPOCH - start) // SECOND)
    return bronze.filter(
        (F.col("event_date") >= start.date())
        & (F.col("event_time") >= first_second * 1000)
    )


def filter_loaded_by(bronze: DataFrame, as_of: datetime) -> DataFrame:
    """Return bronze rows loaded at or before ``as_of``."""
    return bronze.filter(F.col("loaded_at") <= instant(as_of))


def user_velocity(bronze: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the velocity features and last payment time for each user in the lookback window.

    Distinct counts shuffle on (user, value) first, so a pooled account with a huge number of
    devices is distributed across the cluster. ``collect_set`` would send it to a single task.
    """
    amount, count = F.col("amount"), F.count("*")
    stddev = stable_stddev(F.stddev_samp(amount), F.min(amount), F.max(amount))
    return (
        stage(filter_lookback(bronze, as_of))
        .groupBy("user_id")
        .agg(
            count.alias("tx_count_30d"),
            mean_amount(total_amount(), count).alias("avg_amount_30d"),
            stddev.alias("stddev_amount_30d"),
            F.max(amount).alias("max_amount_30d"),
            F.count_distinct("device_id").alias("unique_devices_30d"),
            F.count_distinct("country").alias("unique_countries_30d"),
            F.count_if("is_international").alias("intl_tx_count_30d"),
            F.count_if(amount > HIGH_AMOUNT).alias("high_amount_count_30d"),
            F.max("event_at").alias("last_tx_at"),
            instant(as_of).alias("feature_updated_at"),
        )
    )
