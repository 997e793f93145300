"""Queries for request scoring, prediction logging and serving audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.times import DAY, WEEK, instant
from riskloom.models import evaluation, stages
from riskloom.models.inputs import model_inputs
from riskloom.operators import audits, messages, predictions, serving_metrics
from riskloom.operators.feedback import with_fraud_flag
from riskloom.operators.risk_rules import risk_profiles
from riskloom.plans.chain import run_scoring_pipeline
from riskloom.plans.lakehouse import Lakehouse
from riskloom.plans.scoring import Scorer, log_calls
from riskloom.plans.training import TrainingJob
from riskloom.queries.common import (
    CALLS_SQL,
    IS_FRAUD_SQL,
    NOW,
    PREDICTION_LOG_SQL,
    PROFILES_SQL,
    STAGED_SQL,
    bronze_payments,
    current_features,
    mean_amount_sql,
    staged_payments,
    drain_progress,
)
from riskloom.queries.training import train_confirmed_model
from riskloom.session import materialize
from riskloom.sources.files import read_table, stream_table, iter_ordered_streams
from riskloom.streaming.scoring import start_scoring_stream

_MAX_REQUESTS_PER_BATCH = 20_000_000

_RESPONSE_COLUMNS = (
    "user_id",
    "fraud_probability",
    "risk_tier",
    "model_version",
    "feature_source",
)


def prepare_scoring_lakehouse(spark: SparkSession, data_dir: str) -> Lakehouse:
    """Create a scratch lakehouse with a feature store and a confirmed-fraud model in Production."""
    lake = Lakehouse.scratch(spark, "scoring")
    lake.feature_store.replace(read_table(spark, data_dir, "feature_cache"))
    lake.models.set_stage(
        train_confirmed_model(lake.models, data_dir), stages.PRODUCTION
    )
    return lake


def score_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and log the requests with the production model, and return the responses."""
    lake = prepare_scoring_lakehouse(spark, data_dir)
    scorer = Scorer.of(lake, lake.models.load())
    scored = scorer.score(read_table(spark, data_dir, "score_requests"))
    return predictions.round_for_display(
        scored.select("request_id", "transaction_id", *_RESPONSE_COLUMNS)
    )


def score_and_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the requests and return five-minute metrics from the logged calls and predictions."""
    lake = prepare_scoring_lakehouse(spark, data_dir)
    model = lake.models.load()
    Scorer.of(lake, model).score(read_table(spark, data_dir, "score_requests"))
    return serving_metrics.build_overview(
        lake.calls.read(), lake.predictions.read(), model.version
    )


def stream_score_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the requests in micro-batches ordered by request ID and return the prediction log."""
    lake = prepare_scoring_lakehouse(spark, data_dir)
    scorer = Scorer.of(lake, lake.models.load())
    requests = read_table(spark, data_dir, "score_requests")
    rows_per_batch = min(_MAX_REQUESTS_PER_BATCH, requests.count() // 3 + 1)
    for stream in iter_ordered_streams(requests, "request_id", rows_per_batch):
        start_scoring_stream(
            stream, scorer, drain_progress(lake, "scoring")
        ).awaitTermination()
    return lake.predictions.read().select(
        "transaction_id", "request_id", *_RESPONSE_COLUMNS, "predicted_at"
    )


def ingest_to_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the payment history, run the full pipeline and join the scores to rule-based tiers."""
    lake = Lakehouse.scratch(spark, "chain")
    lake.bronze.append(bronze_payments(spark, data_dir), "history")
    scored = run_scoring_pipeline(
        lake,
        stream_table(spark, data_dir, "raw_messages").filter(
            F.col("topic") == messages.JSON_TOPIC
        ),
        "json",
        read_table(spark, data_dir, "merchants"),
        read_table(spark, data_dir, "fraud_labels"),
        read_table(spark, data_dir, "score_requests"),
        NOW,
    )
    profiles = lake.risk_profiles.read().withColumnRenamed("risk_tier", "rule_tier")
    return scored.join(profiles, "user_id", "left").select(
        "request_id",
        "user_id",
        "feature_source",
        "tx_count_30d",
        "rule_tier",
        "fraud_probability",
        F.col("risk_tier").alias("model_tier"),
    )


_LOG_COLUMNS = (
    "transaction_id",
    "user_id",
    "fraud_probability",
    "model_version",
    "latency_ms",
    "predicted_at",
)


def prediction_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction log after two overlapping loads: calls over a week old, then all."""
    log_table = Lakehouse.scratch(spark, "prediction-log").predictions
    calls = read_table(spark, data_dir, "serving_log")
    log_calls(calls.filter(F.col("predicted_at") < instant(NOW - WEEK)), log_table)
    log_calls(calls, log_table)
    return log_table.read().select(*_LOG_COLUMNS)


PREDICTION_LOG_APPEND_SQL = f"""
WITH {PREDICTION_LOG_SQL} SELECT {", ".join(_LOG_COLUMNS)} FROM prediction_log
"""


def probability_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return served calls in response format, with a risk tier and rounded values."""
    served = predictions.get_served_calls(read_table(spark, data_dir, "serving_log"))
    return predictions.round_for_display(served).select(
        "call_id",
        "transaction_id",
        "fraud_probability",
        "risk_tier",
        "model_version",
        "latency_ms",
        "feature_source",
    )


def _round_half_even_sql(column: str, places: int) -> str:
    scaled = f"{column}::VARCHAR::DECIMAL(38, 20) * {10**places}"
    rounded = f"if(abs({scaled} % 2) = 0.5, trunc({scaled}), round({scaled}))"
    return f"if(abs({column}) < 1e13, {rounded}::DOUBLE / {10**places}, {column}) AS {column}"


PROBABILITY_TIERS_SQL = f"""
WITH {CALLS_SQL}
SELECT call_id, transaction_id, {_round_half_even_sql("fraud_probability", 4)}, risk_tier, model_version,
    {_round_half_even_sql("latency_ms", 2)}, feature_source
FROM served
"""


def _labelled_log(spark: SparkSession, data_dir: str) -> DataFrame:
    prediction_log = predictions.deduplicate_predictions(
        read_table(spark, data_dir, "serving_log")
    )
    labelled = with_fraud_flag(
        prediction_log, read_table(spark, data_dir, "fraud_labels")
    )
    return labelled.withColumn("label", F.col("is_fraud").cast("int"))


_LABELLED_LOG_SQL = f"""{PREDICTION_LOG_SQL},
labelled AS (SELECT *, {IS_FRAUD_SQL} AS positive FROM prediction_log)"""


def roc_auc_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC against confirmed fraud labels per served model version."""
    return evaluation.roc_auc(_labelled_log(spark, data_dir), by=["model_version"])


ROC_AUC_BY_VERSION_SQL = f"""
WITH {_LABELLED_LOG_SQL},
ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS middle_rank FROM labelled
    WINDOW by_score AS (PARTITION BY model_version ORDER BY fraud_probability)
)
SELECT model_version,
    count(*) FILTER (positive) AS positives, count(*) FILTER (NOT positive) AS negatives,
    (sum(middle_rank) FILTER (positive) - positives * (positives + 1) / 2)
        / nullif(positives * negatives, 0) AS auc_roc
FROM ranked GROUP BY model_version
"""


def precision_recall_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, precision and recall per served model version."""
    return evaluation.confusion_matrix(
        _labelled_log(spark, data_dir), by=["model_version"]
    )


PRECISION_RECALL_BY_VERSION_SQL = f"""
WITH {_LABELLED_LOG_SQL}
SELECT model_version,
    count(*) FILTER (flagged AND positive) AS true_positives,
    count(*) FILTER (flagged AND NOT positive) AS false_positives,
    count(*) FILTER (NOT flagged AND positive) AS false_negatives,
    count(*) FILTER (NOT flagged AND NOT positive) AS true_negatives,
    coalesce(avg(positive::INT) FILTER (flagged), 0) AS precision_score,
    coalesce(avg(flagged::INT) FILTER (positive), 0) AS recall_score
FROM (SELECT *, fraud_probability > 0.5 AS flagged FROM labelled) GROUP BY model_version
"""


def scoring_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions per day that were scored, had only failed calls, or were never sent."""
    calls = read_table(spark, data_dir, "serving_log")
    return audits.scoring_coverage(staged_payments(spark, data_dir), calls)


SCORING_COVERAGE_AUDIT_SQL = f"""
WITH {STAGED_SQL}, {CALLS_SQL},
ids AS (
    SELECT event_date,
        EXISTS (FROM served WHERE served.transaction_id = paid.transaction_id) AS scored,
        EXISTS (FROM calls WHERE calls.transaction_id = paid.transaction_id) AS sent
    FROM (SELECT transaction_id, min(event_date) AS event_date FROM staged GROUP BY ALL) AS paid
)
SELECT event_date, count(*) AS id_count, count(*) FILTER (scored) AS scored_count,
    count(*) FILTER (sent AND NOT scored) AS failed_count,
    count(*) FILTER (NOT sent) AS unsent_count, scored_count / id_count AS coverage
FROM ids GROUP BY event_date
"""


def prediction_feature_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged prediction with the user's point-in-time 30-day features."""
    prediction_log = predictions.deduplicate_predictions(
        read_table(spark, data_dir, "serving_log")
    )
    entries = prediction_log.select(
        "transaction_id", "user_id", "predicted_at", "fraud_probability"
    )
    return audits.features_at_prediction(
        materialize(entries, "prediction-log"), staged_payments(spark, data_dir)
    )


PREDICTION_FEATURE_AUDIT_SQL = f"""
WITH {STAGED_SQL}, {PREDICTION_LOG_SQL}
SELECT entry.transaction_id, entry.user_id, predicted_at, fraud_probability,
    count(amount) AS tx_count_30d, count(*) FILTER (is_international) AS intl_tx_count_30d,
    count(*) FILTER (amount > 2000) AS high_amount_count_30d,
    {mean_amount_sql(count="count(amount)")} AS avg_amount_30d
FROM prediction_log AS entry LEFT JOIN staged ON entry.user_id = staged.user_id
    AND loaded_at <= predicted_at AND event_at >= predicted_at - INTERVAL 30 DAYS
GROUP BY 1, 2, 3, 4
"""


def retrain_from_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on point-in-time features for logged predictions, holding out the last three days.

    Return each prediction's inputs and new score, with the holdout AUC of new and served scores.
    """
    job = TrainingJob(Lakehouse.scratch(spark, "retraining").models, NOW)
    run_id = job.on_prediction_log(
        predictions.deduplicate_predictions(read_table(spark, data_dir, "serving_log")),
        bronze_payments(spark, data_dir),
        read_table(spark, data_dir, "fraud_labels"),
        test_from=NOW - 3 * DAY,
    )
    job.registry.apply_gate(run_id=run_id)
    return job.results(run_id).select(
        "transaction_id",
        *(expr.alias(name) for name, expr in model_inputs().items()),
        "label",
        "is_test",
        "fraud_probability",
        "auc_roc",
        F.lit(job.served_auc(run_id)).cast("double").alias("served_auc"),
    )


INPUTS_AT_PREDICTION_SQL = f"""
WITH {STAGED_SQL}, {_LABELLED_LOG_SQL}
SELECT entry.transaction_id, count(amount)::DOUBLE AS tx_count_30d,
    coalesce({mean_amount_sql(count="count(amount)")}, 0)::DOUBLE AS avg_amount_30d,
    coalesce(stddev_samp(amount), 0) AS stddev_amount_30d,
    coalesce(max(amount), 0)::DOUBLE AS max_amount_30d,
    if(tx_count_30d = 0, 1, count(DISTINCT device_id))::DOUBLE AS unique_devices_30d,
    if(tx_count_30d = 0, 1, count(DISTINCT country))::DOUBLE AS unique_countries_30d,
    count(*) FILTER (is_international) / greatest(tx_count_30d, 1) AS intl_tx_ratio_30d,
    count(*) FILTER (amount > 2000) / greatest(tx_count_30d, 1) AS high_amount_ratio_30d,
    positive::INTEGER AS label, predicted_at >= '2024-01-29' AS is_test
FROM labelled AS entry LEFT JOIN staged ON entry.user_id = staged.user_id
    AND loaded_at <= predicted_at AND event_at >= predicted_at - INTERVAL 30 DAYS
GROUP BY entry.transaction_id, positive, predicted_at
"""


def rule_vs_model_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate users by rule-based tier and the tier of their latest model score."""
    profiles = risk_profiles(current_features(spark, data_dir))
    return audits.tier_agreement(profiles, read_table(spark, data_dir, "serving_log"))


RULE_VS_MODEL_TIERS_SQL = f"""
WITH {PROFILES_SQL}, {CALLS_SQL},
latest AS (
    SELECT DISTINCT ON (user_id) user_id, risk_tier FROM served
    ORDER BY predicted_at DESC, call_id DESC
)
SELECT profiles.risk_tier AS rule_tier, coalesce(latest.risk_tier, 'unscored') AS model_tier,
    count(*) AS user_count,
    user_count / sum(user_count) OVER (PARTITION BY rule_tier) AS share_of_rule_tier
FROM profiles LEFT JOIN latest USING (user_id) GROUP BY 1, 2
"""
