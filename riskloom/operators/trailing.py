"""Per-payment features: user and merchant aggregates over trailing windows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import mergeable
from riskloom.functions.money import TOTAL_TYPE, mean_amount, stable_stddev
from riskloom.operators.windows import rolling_distinct, rolling_window


def with_user_amount_stats(staged: DataFrame, days: int = 30) -> DataFrame:
    """Add the user's trailing payment count and amount sum, mean, min, max and stddev."""
    amount = F.col("amount")
    measures = {
        "_count": mergeable.count(),
        "_total": mergeable.exact_sum(amount.cast(TOTAL_TYPE)),
        "_least": mergeable.minimum(amount),
        "_greatest": mergeable.maximum(amount),
        "_spread": mergeable.stddev(amount),
    }
    count, total, min_amount, max_amount, stddev = map(F.col, measures)
    return rolling_window(staged, "user_id", days, measures).select(
        *staged.columns,
        count.alias(f"tx_count_{days}d"),
        total.alias(f"sum_amount_{days}d"),
        mean_amount(total, count).alias(f"avg_amount_{days}d"),
        min_amount.alias(f"min_amount_{days}d"),
        max_amount.alias(f"max_amount_{days}d"),
        stable_stddev(stddev, min_amount, max_amount).alias(f"stddev_amount_{days}d"),
    )


def with_user_distinct_counts(staged: DataFrame, days: int = 30) -> DataFrame:
    """Add the user's distinct device and country counts over the trailing window."""
    distinct_cols = {
        f"unique_devices_{days}d": "device_id",
        f"unique_countries_{days}d": "country",
    }
    return rolling_distinct(staged, "user_id", days, distinct_cols)


def with_merchant_volume(staged: DataFrame, days: int = 7) -> DataFrame:
    """Add the merchant's trailing payment count and total amount."""
    measures = {
        f"tx_count_{days}d": mergeable.count(),
        f"sum_amount_{days}d": mergeable.exact_sum(F.col("amount").cast(TOTAL_TYPE)),
    }
    return rolling_window(staged, "merchant_id", days, measures)
