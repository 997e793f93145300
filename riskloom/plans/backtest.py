"""Walk-forward backtest of weekly retraining, measuring the serving model on historical data."""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.times import MICROSECOND, WEEK, instant, period_start
from riskloom.models import evaluation, forest, stages
from riskloom.models.forest import ForestParams
from riskloom.models.split import stratified_split
from riskloom.operators.feature_store import FALLBACK_FEATURES
from riskloom.operators.feedback import filter_confirmed_fraud
from riskloom.operators.history import is_in_lookback_at, compute_velocity_history
from riskloom.operators.silver import stage
from riskloom.operators.velocity import FEATURES
from riskloom.session import run_in_parallel, materialize

# Training runs on Mondays at 03:00 UTC, and the epoch fell on a Thursday.
_TRAINING_EPOCH_OFFSET = timedelta(days=4, hours=3)

_USER_WEEK_KEYS = ["trained_at", "user_id"]

_REPORT_SCHEMA = """
    trained_at timestamp, train_size bigint, test_size bigint, version_no bigint, auc_roc double,
    promoted boolean, serving_version bigint, paying_users bigint, fraud_users bigint,
    candidate_auc_roc double, serving_auc_roc double, serving_precision_score double,
    serving_recall_score double
"""


@dataclass(frozen=True)
class _WeeklyRun:
    """A weekly training run. No model is fitted unless the training set contains both classes."""

    trained_at: datetime
    train_size: int
    test_size: int
    model: RandomForestClassificationModel | None = None
    auc_roc: float | None = None


def run_weekly_backtest(
    bronze: DataFrame,
    feedback: DataFrame,
    as_of: datetime,
    min_auc: float = stages.MIN_AUC,
    params: ForestParams = ForestParams(),
) -> DataFrame:
    """Return one report row per Monday up to ``as_of`` that follows a week with loaded payments.

    Each model is trained only on payments loaded and fraud confirmed by its training time, and is
    promoted if its held-out AUC is at least ``min_auc``. The serving model then scores every user
    who pays in the following week, using Monday's features, and is evaluated against all fraud in
    that week, regardless of when it was confirmed. ``candidate_auc_roc`` evaluates the newly
    trained model in the same way, which shows the effect of the promotion threshold.
    """
    spark = bronze.sparkSession
    times = _get_training_times(bronze, as_of)
    if not times:
        return spark.createDataFrame([], _REPORT_SCHEMA)
    split, payers = _build_train_and_eval_sets(bronze, feedback, times, params)
    runs = run_in_parallel(
        spark, *(partial(_train, time, split, params) for time in times)
    )

    fitted_times = [run.trained_at for run in runs if run.model]
    version_of = {time: version for version, time in enumerate(fitted_times, start=1)}
    serving, eval_tasks = None, []
    for run in runs:
        serving = run if run.model and run.auc_roc >= min_auc else serving
        eval_tasks.append(partial(_evaluate_run, run, serving, version_of, payers))
    return spark.createDataFrame(run_in_parallel(spark, *eval_tasks), _REPORT_SCHEMA)


def _last_training_time(time_col: str) -> Column:
    offset = _TRAINING_EPOCH_OFFSET // MICROSECOND
    shifted = period_start(F.timestamp_micros(F.unix_micros(time_col) - offset), WEEK)
    return F.timestamp_micros(F.unix_micros(shifted) + offset).alias("trained_at")


def _get_training_times(bronze: DataFrame, as_of: datetime) -> list[datetime]:
    next_training = F.unix_seconds(_last_training_time("loaded_at")) + int(
        WEEK.total_seconds()
    )
    schedule = bronze.select(next_training.alias("second")).distinct()
    schedule = schedule.filter(F.col("second") <= F.unix_seconds(instant(as_of)))
    return sorted(datetime.fromtimestamp(row.second, UTC) for row in schedule.collect())


def _build_train_and_eval_sets(
    bronze: DataFrame, feedback: DataFrame, times: list[datetime], params: ForestParams
) -> tuple[DataFrame, DataFrame]:
    """Build the train/test split and evaluation set (next week's payers) for all weeks at once."""
    staged = stage(bronze)
    trained_at = F.col("trained_at")
    cutoffs = [instant(time) for time in times]
    frauds = filter_confirmed_fraud(staged, feedback).select(
        "user_id", "event_at", "loaded_at", "confirmed_at"
    )
    frauds = materialize(frauds, "frauds")

    known_frauds = frauds.withColumn("trained_at", F.explode(F.array(*cutoffs))).filter(
        is_in_lookback_at(trained_at) & (F.col("confirmed_at") <= trained_at)
    )
    features = compute_velocity_history(bronze, times).withColumnRenamed(
        "feature_updated_at", "trained_at"
    )
    examples = _with_labels(features.select(*_USER_WEEK_KEYS, *FEATURES), known_frauds)
    examples = materialize(examples, "examples")
    split = stratified_split(examples, ["trained_at", "label"], seed=params.seed)

    payers = staged.select(_last_training_time("event_at"), "user_id").filter(
        trained_at.isin(cutoffs)
    )
    payers = (
        _with_labels(
            payers.distinct(), frauds.select(_last_training_time("event_at"), "user_id")
        )
        .join(examples.drop("label"), _USER_WEEK_KEYS, "left")
        .withColumns(
            {
                name: F.coalesce(name, F.lit(value))
                for name, value in FALLBACK_FEATURES.items()
            }
        )
    )
    return materialize(split, "split"), materialize(payers, "payers")


def _with_labels(users: DataFrame, frauds: DataFrame) -> DataFrame:
    positives = frauds.select(*_USER_WEEK_KEYS).distinct().withColumn("label", F.lit(1))
    return users.join(positives, _USER_WEEK_KEYS, "left").fillna({"label": 0})


def _filter_week(all_weeks: DataFrame, trained_at: datetime) -> DataFrame:
    return all_weeks.filter(F.col("trained_at") == instant(trained_at))


def _train(trained_at: datetime, split: DataFrame, params: ForestParams) -> _WeeklyRun:
    users = _filter_week(split, trained_at)
    is_test = F.col("is_test")
    train_size, test_size, num_classes = users.agg(
        F.count_if(~is_test),
        F.count_if(is_test),
        F.count_distinct(F.when(~is_test, F.col("label"))),
    ).first()
    if num_classes < 2:
        return _WeeklyRun(trained_at, train_size, test_size)
    model = forest.fit(users, params)
    test_auc = evaluation.roc_auc(forest.with_probability(users.filter(is_test), model))
    return _WeeklyRun(
        trained_at, train_size, test_size, model, test_auc.first().auc_roc
    )


def _evaluate_run(
    run: _WeeklyRun,
    serving: _WeeklyRun | None,
    version_of: dict[datetime, int],
    payers: DataFrame,
) -> dict[str, object]:
    """Evaluate the candidate and serving models on users who paid in the week after training."""
    users = _filter_week(payers, run.trained_at)

    def evaluate_model(weekly_run: _WeeklyRun | None) -> dict[str, float | None]:
        if weekly_run is None or weekly_run.model is None:
            return {}
        return evaluation.compute_metrics(
            forest.with_probability(users, weekly_run.model)
        )

    candidate_metrics = evaluate_model(run)
    serving_metrics = candidate_metrics if serving is run else evaluate_model(serving)
    paying_users, fraud_users = users.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    return {
        "trained_at": run.trained_at,
        "train_size": run.train_size,
        "test_size": run.test_size,
        "version_no": version_of.get(run.trained_at),
        "auc_roc": run.auc_roc,
        "promoted": serving is run,
        "serving_version": serving and version_of[serving.trained_at],
        "paying_users": paying_users,
        "fraud_users": fraud_users,
        "candidate_auc_roc": candidate_metrics.get("auc_roc"),
        **{f"serving_{name}": value for name, value in serving_metrics.items()},
    }
