"""Stratified train/test split and balanced class weights."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numbers import truncating_div, deterministic_uniform

TEST_SHARE = Fraction(1, 5)

_NUM_BUCKETS = 4096


def stratified_split(
    users: DataFrame,
    strata: Sequence[str] = ("label",),
    test_share: Fraction = TEST_SHARE,
    seed: int = 42,
) -> DataFrame:
    """Add ``is_test``, true for a random ``test_share`` of each stratum, rounded up to whole rows.

    Rows with the lowest random values form the test set. Ranking a whole stratum would skew nearly
    all users into one task, so values are ranked within range buckets. Each bucket's quota is the
    stratum's test count minus the rows in lower buckets. Strata must be low-cardinality and
    non-null, because the quotas are broadcast-joined with one row per stratum and bucket.
    """
    bucketed = users.withColumn(
        "_draw", deterministic_uniform("user_id", f"split-{seed}")
    ).withColumn("_slice", F.floor(F.col("_draw") * _NUM_BUCKETS))
    stratum_window = Window.partitionBy(*strata)
    size = F.col("count")
    preceding_count = F.sum(size).over(stratum_window.orderBy("_slice")) - size
    quota = _test_count(F.sum(size).over(stratum_window), test_share) - preceding_count
    keys = [*strata, "_slice"]
    quotas = bucketed.groupBy(*keys).count().select(*keys, quota.alias("_quota"))

    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("_draw", "user_id"))
    return bucketed.join(F.broadcast(quotas), keys, "left").select(
        *users.columns, (rank <= F.col("_quota")).alias("is_test")
    )


def class_weights(users: DataFrame, test_share: Fraction = TEST_SHARE) -> DataFrame:
    """Compute per-label weights that give each class equal total weight in the training set."""
    count = F.count("*")
    train_count = F.col("train_count")
    global_window = Window.partitionBy()
    num_classes = F.count_if(train_count > 0).over(global_window)
    total_train_count = F.sum(train_count).over(global_window)
    return (
        users.groupBy("label")
        .agg(
            count.alias("user_count"),
            (count - _test_count(count, test_share)).alias("train_count"),
        )
        .withColumn(
            "class_weight", F.try_divide(total_train_count, num_classes * train_count)
        )
    )


def _test_count(size: Column, share: Fraction) -> Column:
    return truncating_div(
        size * share.numerator + (share.denominator - 1), share.denominator
    )
