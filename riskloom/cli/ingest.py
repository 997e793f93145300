"""Commands for bronze payment ingestion and table maintenance."""

from argparse import Namespace

from pyspark.sql import functions as F

from riskloom import schemas
from riskloom.cli import arguments
from riskloom.operators.messages import RAW_TOPIC, decode_payments
from riskloom.plans import compaction
from riskloom.plans import ingest as jobs
from riskloom.plans.chain import run_hourly_pipeline
from riskloom.plans.dashboards import REPORTS
from riskloom.plans.lakehouse import Lakehouse
from riskloom.sources.files import read_files
from riskloom.sources.following import list_deletable_dirs
from riskloom.sources.kafka import Topic
from riskloom.sources.tables import AppendTable
from riskloom.sources.totals import TotalsTable
from riskloom.streaming.ingest import start_ingest_stream


def add_commands(commands: arguments.Commands) -> None:
    command = commands.add(publish)
    command.add_argument("--feed", required=True, help="Parquet files of feed lines")
    command.add_argument(
        "--load-id", required=True, help="a name that makes a retry add nothing"
    )
    command.add_argument(
        "--to", help="a folder, or kafka://host:port (default: inside the lake)"
    )
    arguments.add_payload_format(command)
    arguments.add_avro_schema(command)

    command = commands.add(ingest)
    arguments.add_stream_source(command)
    arguments.add_payload_format(command)
    arguments.add_avro_schema(command)
    command.add_argument(
        "--topic", default=RAW_TOPIC, help="the topic to take from a folder"
    )
    command.add_argument(
        "--with-channel", action="store_true", help="also keep JSON's channel"
    )
    command.add_argument("--dead-letters", help=arguments.SINK_HELP)

    command = commands.add(carry_feed)
    command.add_argument("--feed", required=True, help="Parquet files of feed lines")
    command.add_argument(
        "--load-id", required=True, help="a name that makes a retry add nothing"
    )
    arguments.add_avro_schema(command)
    arguments.add_as_of(command)

    command = commands.add(backfill)
    command.add_argument(
        "--payments", required=True, help="Parquet files of decoded payments"
    )
    command.add_argument(
        "--load-id", required=True, help="a name that makes a retry add nothing"
    )
    arguments.add_as_of(command)

    command = commands.add(replay)
    command.add_argument(
        "--letters", help="Parquet files of dead letters (default: the lake's)"
    )
    arguments.add_as_of(command)

    command = commands.add(compact)
    command.add_argument("--rows-per-file", type=int, default=compaction.ROWS_PER_FILE)

    commands.add(list_obsolete)


def publish(lake: Lakehouse, args: Namespace) -> None:
    """Validate a feed against the event contract and publish it keyed by user."""
    feed = read_files(lake.spark, args.feed, schemas.FEED_LINE)
    sink = arguments.resolve_sink(args.to, lake.messages)
    jobs.publish(feed, sink, args.load_id, args.payload_format, args.avro_schema)


def ingest(lake: Lakehouse, args: Namespace) -> None:
    """Stream broker messages into bronze, routing invalid records to the dead-letter sink."""
    stream_name = f"ingest-{args.payload_format}"
    messages, config = arguments.source(lake, args, schemas.MESSAGE_SCHEMA, stream_name)
    if Topic.from_url(args.source) is None:
        messages = messages.filter(F.col("topic") == args.topic)
    schema = schemas.PAYMENT_WITH_CHANNEL if args.with_channel else schemas.PAYMENT
    payments = decode_payments(messages, args.payload_format, schema, args.avro_schema)
    dead_letter_sink = arguments.resolve_sink(args.dead_letters, lake.dead_letters)
    start_ingest_stream(
        payments, lake.bronze, dead_letter_sink, config
    ).awaitTermination()


def carry_feed(lake: Lakehouse, args: Namespace) -> None:
    """Publish a feed, ingest it and refresh the hourly gold table in a single run."""
    feed = read_files(lake.spark, args.feed, schemas.FEED_LINE)
    run_hourly_pipeline(lake, feed, args.load_id, args.as_of, args.avro_schema)


def backfill(lake: Lakehouse, args: Namespace) -> None:
    """Load historical payments into bronze, routing invalid records to the dead-letter table."""
    payments = read_files(lake.spark, args.payments, schemas.RAW_PAYMENT).drop(
        "loaded_at"
    )
    jobs.ingest_payments(
        payments, lake.bronze, lake.dead_letters, args.load_id, args.as_of
    )


def replay(lake: Lakehouse, args: Namespace) -> None:
    """Revalidate dead letters and load the valid records into bronze."""
    if args.letters is None:
        dead_letters = lake.dead_letters.read()
    else:
        dead_letters = read_files(lake.spark, args.letters, schemas.DEAD_LETTER_SCHEMA)
    jobs.replay_dead_letters(
        dead_letters, lake.bronze, lake.unrecovered_letters, args.as_of
    )


def compact(lake: Lakehouse, args: Namespace) -> None:
    """Compact small files in bronze and the other append-only tables."""
    for name, table in lake.tables().items():
        if isinstance(table, AppendTable):
            print(
                f"{name}: {compaction.compact(table, args.rows_per_file)} partitions rewritten"
            )
        elif isinstance(table, TotalsTable):
            print(f"{name}: {table.fold()} loads of increments folded")


def list_obsolete(lake: Lakehouse, args: Namespace) -> None:
    """List directories no longer needed by any table or stream consumer, for retention cleanup."""
    for table in [
        *lake.tables().values(),
        lake.models.table,
        *map(lake.report, REPORTS),
    ]:
        is_streamable = isinstance(table, AppendTable)
        for directory in (
            list_deletable_dirs(table) if is_streamable else table.obsolete_folders()
        ):
            print(directory)
