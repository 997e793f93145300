"""Exact classification metrics for rows with a ``fraud_probability`` and a 0/1 ``label``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numbers import ratio_or_zero

METRICS = ("auc_roc", "precision_score", "recall_score")

DECISION_THRESHOLD = 0.5

# Scores are aggregated hierarchically: into 2^24 equal-width ranges, then 2^12, then one.
_RANGE_COUNTS = (2**24, 2**12, 0)

_PAIR_COUNT_TYPE = "decimal(38,0)"


def compute_metrics(scored: DataFrame) -> dict[str, float | None]:
    """Compute ROC AUC, precision and recall over all rows."""
    metrics = confusion_matrix(scored).withColumn(
        "auc_roc", roc_auc(scored).select("auc_roc").scalar()
    )
    return metrics.select(*METRICS).first().asDict()


def confusion_matrix(
    scored: DataFrame, by: Sequence[str] = (), threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute the confusion matrix, precision and recall, flagging scores above ``threshold``."""
    is_flagged = F.col("fraud_probability") > threshold
    is_positive = F.col("label") == 1
    true_positives = F.count_if(is_flagged & is_positive)
    return scored.groupBy(*by).agg(
        true_positives.alias("true_positives"),
        F.count_if(is_flagged & ~is_positive).alias("false_positives"),
        F.count_if(~is_flagged & is_positive).alias("false_negatives"),
        F.count_if(~is_flagged & ~is_positive).alias("true_negatives"),
        ratio_or_zero(true_positives, F.count_if(is_flagged)).alias("precision_score"),
        ratio_or_zero(true_positives, F.count_if(is_positive)).alias("recall_score"),
    )


def roc_auc(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ROC AUC: the fraction of concordant positive-negative pairs, with ties counting half.

    Each score range is summarized by its counts of positives, negatives and concordant pairs.
    Adjacent ranges merge exactly, so no group needs a full sort and there is no binning error.
    The result is null unless both classes are present.
    """
    is_positive = F.col("label") == 1
    score = F.col("score")
    range_stats = (
        scored.groupBy(*by, F.col("fraud_probability").alias("score"))
        .agg(
            F.count_if(is_positive).alias("positives"),
            F.count_if(~is_positive).alias("negatives"),
        )
        .withColumn("half_wins", _count_pairs(F.col("negatives")))
    )
    for range_count in _RANGE_COUNTS:
        range_window = Window.partitionBy(*by, "range").orderBy(score)
        negatives_below = F.sum("negatives").over(range_window) - F.col("negatives")
        range_stats = (
            range_stats.withColumn("range", F.floor(score * range_count))
            .withColumn(
                "half_wins", F.col("half_wins") + _count_pairs(negatives_below * 2)
            )
            .groupBy(*by, "range")
            .agg(
                F.min(score).alias("score"),
                *(
                    F.sum(name).alias(name)
                    for name in ("positives", "negatives", "half_wins")
                ),
            )
        )
    auc = F.try_divide(
        F.col("half_wins").cast("double"), _count_pairs(F.col("negatives") * 2)
    )
    return range_stats.select(*by, "positives", "negatives", auc.alias("auc_roc"))


def _count_pairs(negatives: Column) -> Column:
    """Count positive-negative pairs as a decimal, since billions of rows would overflow a long."""
    return (F.col("positives").cast("decimal(19,0)") * negatives).cast(_PAIR_COUNT_TYPE)
