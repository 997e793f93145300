"""Shared CLI arguments and helpers that resolve them to sources and sinks."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import datetime, timedelta
from pathlib import Path
from typing import get_args

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from riskloom.functions.times import as_utc, utc_now
from riskloom.operators.keyed import conform_to_schema
from riskloom.operators.messages import PayloadFormat
from riskloom.operators.risk_rules import ShareMode
from riskloom.plans.lakehouse import Lakehouse
from riskloom.sources.delta import DeltaTable
from riskloom.sources.files import FILES_PER_BATCH, stream_files
from riskloom.sources.following import follow_table
from riskloom.sources.kafka import MESSAGES_PER_BATCH, Topic
from riskloom.sources.tables import AppendTable, Sink, is_append_table
from riskloom.streaming.runner import TRIGGER_INTERVAL, Progress

SINK_HELP = (
    "a folder, delta:<path> or kafka://host:port/topic (default: inside the lake)"
)


class Commands:
    """Registers subcommands, using each handler's name and docstring as the name and help text."""

    def __init__(self, parser: ArgumentParser):
        self._parsers = parser.add_subparsers(
            dest="command", metavar="command", required=True
        )

    def add(self, handler: Callable[[Lakehouse, Namespace], None]) -> ArgumentParser:
        name = handler.__name__.replace("_", "-")
        command = self._parsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler, intl_share="integer")
        command.add_argument(
            "--lake", required=True, help="root folder of the stored tables"
        )
        command.add_argument(
            "--bronze", help="a folder or delta:<path> (default: inside the lake)"
        )
        command.add_argument(
            "--file-format", choices=("parquet", "orc"), default="parquet"
        )
        return command


def add_as_of(command: ArgumentParser) -> None:
    command.add_argument(
        "--as-of",
        type=moment,
        default=utc_now(),
        help="the current time (ISO 8601; default: now)",
    )


def add_payload_format(command: ArgumentParser) -> None:
    command.add_argument(
        "--payload-format", choices=get_args(PayloadFormat), default="avro"
    )


def add_avro_schema(command: ArgumentParser) -> None:
    command.add_argument(
        "--avro-schema",
        type=lambda path: Path(path).read_text("utf-8"),
        help="an .avsc file of the payment record (default: the standard 13 fields)",
    )


def add_share_mode(command: ArgumentParser) -> None:
    command.add_argument(
        "--intl-share",
        choices=get_args(ShareMode),
        default="integer",
        help="how the risk rules divide international by all payments",
    )


def add_stream_source(command: ArgumentParser) -> None:
    command.add_argument(
        "--source", required=True, help="a folder, a table or kafka://host/topic"
    )
    command.add_argument(
        "--progress", help="progress folder (default: inside the lake)"
    )
    command.add_argument(
        "--batch-size", type=int, help="most files or messages in one batch"
    )
    command.add_argument(
        "--starting-offsets",
        default=Topic.starting_offsets,
        help="of a first run on a topic",
    )
    command.add_argument(
        "--skip-expired",
        action="store_true",
        help="go on if unread messages have expired",
    )
    trigger_group = command.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--interval",
        type=seconds,
        default=TRIGGER_INTERVAL,
        help="seconds between batches",
    )
    trigger_group.add_argument(
        "--drain", action="store_true", help="stop when no input is waiting"
    )


def moment(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def source(
    lake: Lakehouse, args: Namespace, schema: StructType, stream_name: str
) -> tuple[DataFrame, Progress]:
    """Return the streaming DataFrame for ``--source`` and its checkpoint and trigger config."""
    checkpoint_dir = args.progress or lake.progress_folder(stream_name)
    config = Progress(checkpoint_dir, None if args.drain else args.interval)
    if topic := Topic.from_url(args.source):
        topic = Topic(
            topic.servers, topic.name, args.starting_offsets, not args.skip_expired
        )
        return (
            topic.stream(lake.spark, schema, args.batch_size or MESSAGES_PER_BATCH),
            config,
        )
    files_per_batch = args.batch_size or FILES_PER_BATCH
    if table := _append_table_at(lake, args.source, schema):
        return (
            conform_to_schema(
                follow_table(table, checkpoint_dir, files_per_batch), schema
            ),
            config,
        )
    return stream_files(lake.spark, args.source, schema, files_per_batch), config


def _append_table_at(
    lake: Lakehouse, path: str, schema: StructType
) -> AppendTable | None:
    table = AppendTable(lake.spark, path, schema, file_format=lake.file_format)
    for lake_table in lake.tables().values():
        if isinstance(lake_table, AppendTable) and lake_table.folder.is_same(
            table.folder
        ):
            return lake_table
    return table if is_append_table(table.folder) else None


def resolve_sink(location: str | None, default: AppendTable) -> Sink:
    """Return the sink at ``location``, or ``default`` if no location is given."""
    if location is None:
        return default
    delta_table = DeltaTable.from_url(location, *default.partition_columns)
    return delta_table or Topic.from_url(location) or default.at(location)
