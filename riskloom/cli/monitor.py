"""Commands that publish dashboards or update live tables from a stream."""

from argparse import Namespace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom import schemas
from riskloom.cli import arguments
from riskloom.operators.messages import decode_payments
from riskloom.plans.dashboards import REPORTS, LakeView, publish_reports
from riskloom.plans.lakehouse import Lakehouse
from riskloom.sources.files import read_files
from riskloom.sources.kafka import Topic
from riskloom.streaming import live_tables
from riskloom.streaming.ingest import start_enrichment_stream
from riskloom.streaming.runner import Progress


def add_commands(commands: arguments.Commands) -> None:
    command = commands.add(report)
    command.add_argument(
        "--only", nargs="+", choices=REPORTS, default=(), help="default: all"
    )
    command.add_argument(
        "--labels", help="Parquet files of fraud feedback, for the spike alert"
    )
    command.add_argument(
        "--rows", type=int, default=20, help="how many rows of each to show"
    )
    arguments.add_as_of(command)

    command = commands.add(enrich_stream)
    arguments.add_stream_source(command)
    arguments.add_payload_format(command)
    command.add_argument("--to", help=arguments.SINK_HELP)

    command = commands.add(watch_hours)
    arguments.add_stream_source(command)
    arguments.add_payload_format(command)

    command = commands.add(watch_users)
    arguments.add_stream_source(command)
    arguments.add_payload_format(command)
    arguments.add_as_of(command)

    arguments.add_stream_source(commands.add(watch_serving))
    arguments.add_stream_source(commands.add(watch_dead_letters))


def report(lake: Lakehouse, args: Namespace) -> None:
    """Publish and display dashboards, alerts and audits for the lakehouse tables."""
    labels = args.labels and read_files(
        lake.spark, args.labels, schemas.FRAUD_LABEL_SCHEMA
    )
    for name, df in publish_reports(
        LakeView(lake, args.as_of, labels), args.only
    ).items():
        print(name)
        df.show(args.rows, truncate=False)


def enrich_stream(lake: Lakehouse, args: Namespace) -> None:
    """Stage, enrich and publish a stream of payments."""
    payments, config = _read_payment_stream(lake, args, "enrich")
    sink = arguments.resolve_sink(args.to, lake.enriched_stream)
    start_enrichment_stream(
        payments, lake.merchants.read, sink, config
    ).awaitTermination()


def watch_hours(lake: Lakehouse, args: Namespace) -> None:
    """Continuously update the hourly payment metrics."""
    payments, config = _read_payment_stream(lake, args, "hours")
    query = live_tables.start_hourly_metrics_stream(
        payments, lake.live_hourly_metrics, config
    )
    query.awaitTermination()


def watch_users(lake: Lakehouse, args: Namespace) -> None:
    """Continuously update each user's payment counts and risk tier."""
    payments, config = _read_payment_stream(lake, args, "users")
    query = live_tables.start_user_risk_stream(
        payments, lake.live_user_risk, config, args.as_of
    )
    query.awaitTermination()


def watch_serving(lake: Lakehouse, args: Namespace) -> None:
    """Continuously update the scoring service's trailing five-minute metrics."""
    calls, config = arguments.source(lake, args, schemas.SERVING_CALL_SCHEMA, "serving")
    live_tables.start_serving_metrics_stream(
        calls, lake.live_serving_metrics, config
    ).awaitTermination()


def watch_dead_letters(lake: Lakehouse, args: Namespace) -> None:
    """Write an alert for each five-minute window that contains dead letters."""
    dead_letters, config = arguments.source(
        lake, args, schemas.DEAD_LETTER_SCHEMA, "dead-letters"
    )
    query = live_tables.start_dead_letter_alerts_stream(
        dead_letters, lake.live_dead_letter_alerts, config
    )
    query.awaitTermination()


def _read_payment_stream(
    lake: Lakehouse, args: Namespace, stream_name: str
) -> tuple[DataFrame, Progress]:
    """Stream decoded payments from a directory such as bronze, or decode framed Kafka messages."""
    if Topic.from_url(args.source) is None:
        return arguments.source(lake, args, schemas.RAW_PAYMENT, stream_name)
    messages, config = arguments.source(lake, args, schemas.MESSAGE_SCHEMA, stream_name)
    payments = decode_payments(messages, args.payload_format)
    return payments.withColumn("loaded_at", F.current_timestamp()), config
