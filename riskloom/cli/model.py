"""Commands that train, release and serve the fraud model."""

from argparse import ArgumentParser, Namespace
from typing import get_args

from pyspark.sql import functions as F

from riskloom import schemas
from riskloom.cli import arguments
from riskloom.models import stages
from riskloom.models.forest import ForestParams
from riskloom.models.registry import DEFAULT_MODEL, ModelRegistry
from riskloom.operators.messages import RAW_TOPIC
from riskloom.operators.predictions import round_for_display
from riskloom.plans import scoring
from riskloom.plans.backtest import run_weekly_backtest
from riskloom.plans.chain import run_scoring_pipeline
from riskloom.plans.lakehouse import Lakehouse
from riskloom.plans.training import TrainingJob
from riskloom.sources.files import read_files, read_merchant_csv, stream_files
from riskloom.sources.tables import AppendTable
from riskloom.streaming.scoring import start_scoring_stream


def add_commands(commands: arguments.Commands) -> None:
    command = commands.add(train)
    command.add_argument(
        "--labels", help="Parquet files of fraud feedback (default: heuristic)"
    )
    command.add_argument("--model-name", default=DEFAULT_MODEL)
    command.add_argument("--min-auc", type=float, default=stages.MIN_AUC)
    _add_training_args(command)

    command = commands.add(retrain)
    command.add_argument(
        "--labels", required=True, help="Parquet files of fraud feedback"
    )
    command.add_argument(
        "--test-from", required=True, type=arguments.moment, help="ISO 8601"
    )
    command.add_argument(
        "--log", help="the prediction log's folder (default: inside the lake)"
    )
    command.add_argument("--model-name", default=DEFAULT_MODEL)
    command.add_argument("--min-auc", type=float, default=stages.MIN_AUC)
    _add_training_args(command)

    command = commands.add(promote)
    command.add_argument("--min-auc", type=float, default=stages.MIN_AUC)

    command = commands.add(set_stage)
    command.add_argument("run_id")
    command.add_argument("stage", choices=stages.STAGES)

    command = commands.add(backtest)
    command.add_argument(
        "--labels", required=True, help="Parquet files of fraud feedback"
    )
    command.add_argument("--min-auc", type=float, default=stages.MIN_AUC)
    _add_training_args(command)

    command = commands.add(score)
    command.add_argument(
        "--requests", required=True, help="Parquet files of scoring requests"
    )
    command.add_argument(
        "--responses", help="a new folder for the responses, as Parquet"
    )
    _add_serving_args(command)

    command = commands.add(score_stream)
    arguments.add_stream_source(command)
    _add_serving_args(command)

    command = commands.add(log_calls)
    command.add_argument(
        "--calls", required=True, help="Parquet files of scoring-service calls"
    )

    command = commands.add(run_all)
    command.add_argument(
        "--messages", required=True, help="Parquet files of broker messages"
    )
    command.add_argument("--topic", default=RAW_TOPIC)
    command.add_argument("--merchants", required=True, help="the merchant list as CSV")
    command.add_argument(
        "--labels", required=True, help="Parquet files of fraud feedback"
    )
    command.add_argument(
        "--requests", required=True, help="Parquet files of scoring requests"
    )
    arguments.add_payload_format(command)
    _add_training_args(command)


def train(lake: Lakehouse, args: Namespace) -> None:
    """Train on gold features, register the version and release it if it meets the AUC threshold."""
    job = TrainingJob(lake.models, args.as_of, args.model_name, _forest_params(args))
    if args.labels is None:
        run_id = job.weekly(lake.features.read(), args.min_auc)
    else:
        labels = read_files(lake.spark, args.labels, schemas.FRAUD_LABEL_SCHEMA)
        run_id = job.on_confirmed_labels(
            lake.features.read(), lake.bronze.read(), labels
        )
        job.release(run_id, args.min_auc)
    run = lake.models.find_run(run_id)
    print(
        f"{run_id}: version {run.version_no}, AUC {run.auc_roc}, stage {run.model_stage}"
    )


def retrain(lake: Lakehouse, args: Namespace) -> None:
    """Retrain on the prediction log, compare with the served scores and apply the AUC gate."""
    job = TrainingJob(lake.models, args.as_of, args.model_name, _forest_params(args))
    labels = read_files(lake.spark, args.labels, schemas.FRAUD_LABEL_SCHEMA)
    predictions = _get_prediction_log(lake, args).read()
    run_id = job.on_prediction_log(
        predictions, lake.bronze.read(), labels, args.test_from
    )
    lake.models.apply_gate(args.min_auc, run_id)
    run = lake.models.find_run(run_id)
    served_auc = job.served_auc(run_id)
    print(
        f"{run_id}: AUC {run.auc_roc} against {served_auc} as served, stage {run.model_stage}"
    )


def promote(lake: Lakehouse, args: Namespace) -> None:
    """Stage versions that meet the AUC threshold and promote the latest per model to Production."""
    lake.models.apply_gate(args.min_auc)
    lake.models.promote()
    stages.serving_summary(lake.models.versions()).orderBy("model_name").show(
        truncate=False
    )


def set_stage(lake: Lakehouse, args: Namespace) -> None:
    """Manually set the stage of a run's model version."""
    lake.models.set_stage(args.run_id, args.stage)


def backtest(lake: Lakehouse, args: Namespace) -> None:
    """Backtest weekly retraining on historical bronze data."""
    labels = read_files(lake.spark, args.labels, schemas.FRAUD_LABEL_SCHEMA)
    results = run_weekly_backtest(
        lake.bronze.read(), labels, args.as_of, args.min_auc, _forest_params(args)
    )
    results.show(results.count(), truncate=False)


def score(lake: Lakehouse, args: Namespace) -> None:
    """Score a batch of requests with the Production model and log the predictions."""
    requests = read_files(lake.spark, args.requests, schemas.SCORE_REQUEST_SCHEMA)
    scored = _build_scorer(lake, args).score(requests)
    if args.responses is not None:
        round_for_display(scored).write.parquet(args.responses)


def score_stream(lake: Lakehouse, args: Namespace) -> None:
    """Score a stream of requests, logging each transaction once."""
    requests, config = arguments.source(
        lake, args, schemas.SCORE_REQUEST_SCHEMA, "scoring"
    )
    start_scoring_stream(requests, _build_scorer(lake, args), config).awaitTermination()


def log_calls(lake: Lakehouse, args: Namespace) -> None:
    """Append responses from an online scoring service to the prediction log."""
    scoring.log_calls(
        read_files(lake.spark, args.calls, schemas.SERVING_CALL_SCHEMA),
        lake.predictions,
    )


def run_all(lake: Lakehouse, args: Namespace) -> None:
    """Ingest messages, refresh gold, export features, train a model and score requests."""
    spark = lake.spark
    scored = run_scoring_pipeline(
        lake,
        stream_files(spark, args.messages, schemas.MESSAGE_SCHEMA).filter(
            F.col("topic") == args.topic
        ),
        args.payload_format,
        read_merchant_csv(spark, args.merchants),
        read_files(spark, args.labels, schemas.FRAUD_LABEL_SCHEMA),
        read_files(spark, args.requests, schemas.SCORE_REQUEST_SCHEMA),
        args.as_of,
        _forest_params(args),
    )
    print(f"scored {scored.count()} requests")


def _add_training_args(command: ArgumentParser) -> None:
    command.add_argument("--trees", type=int, default=ForestParams.trees)
    command.add_argument("--depth", type=int, default=ForestParams.depth)
    command.add_argument("--seed", type=int, default=ForestParams.seed)
    arguments.add_as_of(command)


def _forest_params(args: Namespace) -> ForestParams:
    return ForestParams(args.trees, args.depth, args.seed)


def _add_serving_args(command: ArgumentParser) -> None:
    command.add_argument("--model-name", default=DEFAULT_MODEL)
    command.add_argument(
        "--models", help="the registry's folder (default: inside the lake)"
    )
    command.add_argument(
        "--store", help="the feature store's folder (default: inside the lake)"
    )
    command.add_argument(
        "--log", help="the prediction log's folder (default: inside the lake)"
    )
    command.add_argument(
        "--calls", help="the folder of all calls (default: inside the lake)"
    )
    command.add_argument(
        "--on-store-error",
        choices=get_args(scoring.StoreErrorPolicy),
        default="fail",
        help="whether an unreadable store stops the job, or gives default features and a warning",
    )


def _build_scorer(lake: Lakehouse, args: Namespace) -> scoring.Scorer:
    registry = ModelRegistry(lake.spark, args.models) if args.models else lake.models
    return scoring.Scorer(
        registry.load(args.model_name),
        lake.feature_store.at(args.store) if args.store else lake.feature_store,
        lake.calls.at(args.calls) if args.calls else lake.calls,
        _get_prediction_log(lake, args),
        lake.refused_requests,
        args.on_store_error,
    )


def _get_prediction_log(lake: Lakehouse, args: Namespace) -> AppendTable:
    return lake.predictions.at(args.log) if args.log else lake.predictions
