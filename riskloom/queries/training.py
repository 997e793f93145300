"""Training queries: model inputs, labels, train/test split, training runs and model promotion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.models import inputs, labels, split, stages
from riskloom.models.registry import ModelRegistry
from riskloom.plans.backtest import run_weekly_backtest
from riskloom.plans.lakehouse import Lakehouse
from riskloom.plans.training import TrainingJob
from riskloom.queries.common import (
    FEATURES_SQL,
    IS_FRAUD_SQL,
    NOW,
    NOW_SQL,
    STAGED_SQL,
    bronze_payments,
    current_features,
)
from riskloom.session import materialize
from riskloom.sources.files import read_table


def _seeded_uniform_sql(seed: str) -> str:
    return f"('0x' || md5('{seed}:' || user_id)[:13])::BIGINT / pow(16, 13)"


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight model inputs for each recently active user."""
    return inputs.feature_vectors(current_features(spark, data_dir))


FEATURE_VECTORS_SQL = f"""
WITH {FEATURES_SQL}
SELECT user_id,
    coalesce(COLUMNS('^(tx_count|(avg|stddev|max)_amount|unique_.*)_30d$'), 0)::DOUBLE,
    intl_tx_count_30d / tx_count_30d AS intl_tx_ratio_30d,
    high_amount_count_30d / tx_count_30d AS high_amount_ratio_30d
FROM features
"""


def heuristic_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three risk signals and their weighted score for each recently active user."""
    scored = labels.with_heuristic_score(current_features(spark, data_dir))
    return scored.select(
        "user_id", *labels.SIGNAL_WEIGHTS, "risk_score", "label_probability"
    )


HEURISTIC_RISK_SCORES_SQL = f"""
WITH {FEATURES_SQL}
SELECT user_id, unique_devices_30d > 3 AS many_devices,
    2 * intl_tx_count_30d > tx_count_30d AS mostly_international,
    10 * high_amount_count_30d > 3 * tx_count_30d AS often_high_amount,
    (3 * many_devices::INT + 4 * mostly_international::INT + 3 * often_high_amount::INT) / 10
        AS risk_score,
    risk_score * 0.4 AS label_probability
FROM features
"""


def weak_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weak fraud labels sampled deterministically from the heuristic score."""
    labelled = labels.with_weak_label(current_features(spark, data_dir))
    return labelled.select("user_id", "risk_score", "label_probability", "label")


WEAK_LABELS_SQL = f"""
SELECT user_id, risk_score, label_probability, ({_seeded_uniform_sql("42")} < label_probability)::INT AS label
FROM ({HEURISTIC_RISK_SCORES_SQL})
"""


def labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    features = current_features(spark, data_dir)
    fraud_labels = read_table(spark, data_dir, "fraud_labels")
    return labels.with_confirmed_label(
        features, bronze_payments(spark, data_dir), fraud_labels, NOW
    )


CONFIRMED_LABELS_SQL = f"""{STAGED_SQL},
labelled AS (
    SELECT user_id, max({IS_FRAUD_SQL}::INT) AS label
    FROM staged WHERE event_at >= {NOW_SQL} - INTERVAL 30 DAYS GROUP BY user_id
)"""


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split users 80/20 into train and test sets, stratified by confirmed label."""
    users = labelled_features(spark, data_dir).select("user_id", "label")
    return split.stratified_split(materialize(users, "labelled-users"))


STRATIFIED_SPLIT_SQL = f"""
WITH {CONFIRMED_LABELS_SQL}
SELECT user_id, label,
    row_number() OVER (PARTITION BY label ORDER BY {_seeded_uniform_sql("split-42")}, user_id)
        <= (count(*) OVER (PARTITION BY label) + 4) // 5 AS is_test
FROM labelled
"""


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class weights that balance the confirmed fraud labels in the training set."""
    return split.class_weights(labelled_features(spark, data_dir))


CLASS_WEIGHTS_SQL = f"""
WITH {CONFIRMED_LABELS_SQL},
classes AS (
    SELECT label, count(*) AS user_count, user_count - (user_count + 4) // 5 AS train_count
    FROM labelled GROUP BY label
)
SELECT *,
    (SELECT avg(train_count) FROM classes WHERE train_count > 0) / nullif(train_count, 0)
        AS class_weight
FROM classes
"""


def weekly_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run weekly training on heuristic labels and return each user's score with the run results."""
    job = TrainingJob(Lakehouse.scratch(spark, "weekly").models, NOW)
    return job.results(job.weekly(current_features(spark, data_dir)))


def train_confirmed_model(registry: ModelRegistry, data_dir: str) -> str:
    """Train a model on the confirmed fraud labels in ``data_dir`` and return the run ID."""
    spark = registry.spark
    return TrainingJob(registry, NOW).on_confirmed_labels(
        current_features(spark, data_dir),
        bronze_payments(spark, data_dir),
        read_table(spark, data_dir, "fraud_labels"),
    )


def train_on_confirmed_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the random forest on confirmed labels and return user scores with holdout metrics."""
    registry = Lakehouse.scratch(spark, "confirmed").models
    run_id = train_confirmed_model(registry, data_dir)
    return TrainingJob(registry, NOW).results(run_id).drop("model_stage")


def weekly_retraining_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each Monday's training and promotion, evaluating models on the following week."""
    fraud_labels = read_table(spark, data_dir, "fraud_labels")
    return run_weekly_backtest(bronze_payments(spark, data_dir), fraud_labels, NOW)


def _copy_registry(versions: DataFrame) -> ModelRegistry:
    registry = Lakehouse.scratch(versions.sparkSession, "registry").models
    registry.table.replace(versions)
    return registry


def promotion_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the AUC gate to the registry and return each version's stage before and after."""
    before = read_table(spark, data_dir, "model_versions")
    registry = _copy_registry(before)
    registry.apply_gate()
    after = registry.versions().select(
        "run_id", F.col("model_stage").alias("stage_after")
    )
    return before.join(after, "run_id").select(
        "model_name",
        "version_no",
        "run_id",
        stages.passes_gate().alias("passes_gate"),
        F.col("model_stage").alias("stage_before"),
        "stage_after",
    )


PROMOTION_GATE_SQL = """
SELECT model_name, version_no, run_id,
    coalesce(auc_roc >= 0.9::DOUBLE AND NOT isnan(auc_roc), false) AS passes_gate,
    model_stage AS stage_before,
    if(passes_gate AND model_stage = 'None', 'Staging', model_stage) AS stage_after
FROM model_versions
"""


def production_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote each model's latest Staging version and return serving versions before and after."""
    versions = read_table(spark, data_dir, "model_versions")
    registry = _copy_registry(versions)
    registry.promote()
    before = stages.serving_summary(versions)
    after = stages.serving_summary(registry.versions())
    return before.join(after, "model_name").select(
        "model_name",
        before.staging_version.alias("promoted_version"),
        before.serving_version.alias("serving_before"),
        after.serving_version.alias("serving_after"),
        after.production_count,
    )


PRODUCTION_PROMOTION_SQL = """
WITH models AS (
    SELECT model_name,
        max(version_no) FILTER (model_stage = 'Staging') AS staged,
        max(version_no) FILTER (model_stage = 'Production') AS serving,
        count(*) FILTER (model_stage = 'Production') AS in_production
    FROM model_versions GROUP BY model_name
)
SELECT model_name, staged AS promoted_version,
    coalesce(serving::VARCHAR, 'unknown') AS serving_before,
    coalesce(greatest(serving, staged)::VARCHAR, 'unknown') AS serving_after,
    in_production + (staged IS NOT NULL)::INT AS production_count
FROM models
"""
