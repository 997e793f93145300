"""Model version lifecycle: None, then Staging, then Production, then Archived."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNSTAGED, STAGING, PRODUCTION, ARCHIVED = STAGES = (
    "None",
    "Staging",
    "Production",
    "Archived",
)

MIN_AUC = 0.90


def passes_gate(min_auc: float = MIN_AUC) -> Column:
    """Return whether AUC meets the threshold. Excludes NaN, which Spark sorts above any number."""
    auc = F.col("auc_roc")
    return ((auc >= min_auc) & ~F.isnan(auc)).eqNullSafe(True)


def apply_gate(versions: DataFrame, min_auc: float = MIN_AUC) -> DataFrame:
    """Move unstaged versions that pass the AUC gate to Staging, leaving all others unchanged."""
    return _transition_stage(
        versions, passes_gate(min_auc) & (F.col("model_stage") == UNSTAGED), STAGING
    )


def promote_latest(versions: DataFrame) -> DataFrame:
    """Promote each model's latest Staging version to Production."""
    latest = versions.groupBy("model_name").agg(
        latest_version_in(STAGING).alias("_newest")
    )
    is_latest = (F.col("model_stage") == STAGING) & (
        F.col("version_no") == F.col("_newest")
    )
    promoted = _transition_stage(
        versions.join(latest, "model_name"), is_latest, PRODUCTION
    )
    return promoted.select(versions.columns)


def serving_summary(versions: DataFrame) -> DataFrame:
    """Return each model's latest Staging and Production versions and Production version count."""
    return versions.groupBy("model_name").agg(
        latest_version_in(STAGING).alias("staging_version"),
        F.coalesce(
            latest_version_in(PRODUCTION).cast("string"), F.lit("unknown")
        ).alias("serving_version"),
        F.count_if(F.col("model_stage") == PRODUCTION).alias("production_count"),
    )


def latest_version_in(stage: str) -> Column:
    """Return an aggregate expression for the highest version number in a stage."""
    return F.max(F.when(F.col("model_stage") == stage, F.col("version_no")))


def _transition_stage(versions: DataFrame, condition: Column, stage: str) -> DataFrame:
    return versions.withColumn(
        "model_stage", F.when(condition, stage).otherwise(F.col("model_stage"))
    )
