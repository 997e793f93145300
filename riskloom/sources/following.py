"""Read an append table as a stream with exactly-once delivery.

A consumer starts from a snapshot of the table, including compacted history, and then reads each
newly committed load. The initial snapshot is recorded in its checkpoint directory, so after a
restart it can still skip files that would produce duplicate rows.
"""

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.sources.files import FILES_PER_BATCH, create_file_stream_reader
from riskloom.sources.folder import Folder
from riskloom.sources.tables import REWRITES, AppendTable

# Matches the parent of each _SUCCESS marker directory, so only committed attempts are read.
_COMMITTED_ATTEMPTS_GLOB = r"load_id=*/attempt=*/_SUCCES[S]/\.\."

_CONSUMERS_DIR = "_followers"
_INITIAL_SNAPSHOT_NAME = "table-at-start"


def follow_table(
    table: AppendTable, checkpoint_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the table's rows for the single query that checkpoints to ``checkpoint_dir``."""
    checkpoint = Folder(table.spark, checkpoint_dir)
    if not checkpoint.exists(_INITIAL_SNAPSHOT_NAME):
        uri = checkpoint.qualified_path()
        table.folder.note(
            f"{_CONSUMERS_DIR}/{hashlib.sha256(uri.encode()).hexdigest()}", [uri]
        )
        latest_rewrite, replaced = table.newest_rewrite()
        checkpoint.note(
            _INITIAL_SNAPSHOT_NAME,
            [latest_rewrite, *filter(table.folder.exists, sorted(replaced))],
        )

    schema = table.schema
    path = F.col("_metadata.file_path")
    data_schema = StructType(
        [field for field in schema if field.name not in table.partition_columns]
    )
    reader = create_file_stream_reader(table.spark, data_schema, files_per_batch)
    df = reader.load(table.folder.uri(_COMMITTED_ATTEMPTS_GLOB), table.file_format)
    partition_value = F.substring_index(_extract_relative_dir(path), "=", -1)
    partition_cols = {
        field.name: partition_value.try_cast(field.dataType)
        for field in {*schema} - {*data_schema}
    }
    return (
        df.filter(_should_read_file(path, checkpoint))
        .withColumns(partition_cols)
        .select(*schema.names)
    )


def list_deletable_dirs(table: AppendTable) -> list[str]:
    """Return the table's obsolete directories, excluding any that a consumer has yet to read.

    A consumer's unread directories are retained for as long as its checkpoint directory exists.
    """
    consumers = Folder(table.spark, table.folder.uri(_CONSUMERS_DIR))
    checkpoints = (
        Folder(table.spark, *consumers.read_lines(name)) for name in consumers.names()
    )
    obsolete_dirs = table.obsolete_folders()
    for checkpoint in checkpoints:
        if obsolete_dirs and checkpoint.exists(_INITIAL_SNAPSHOT_NAME):
            unread_dirs = _list_unread_dirs(table, checkpoint)
            retained_dirs = {
                table.folder.uri(name)
                for path in unread_dirs
                for name in (path, path.split("/")[0])
            }
            obsolete_dirs = [
                folder for folder in obsolete_dirs if folder not in retained_dirs
            ]
    return obsolete_dirs


def _list_unread_dirs(table: AppendTable, checkpoint: Folder) -> list[str]:
    spark, path = table.spark, F.col("path")
    files_df = spark.read.load(
        table.folder.uri(_COMMITTED_ATTEMPTS_GLOB),
        "binaryFile",
        recursiveFileLookup=True,
    )
    unread_df = files_df.filter(_should_read_file(path, checkpoint)).select(
        _extract_relative_path(path).alias("path")
    )
    if committed_batch_ids := Folder(spark, checkpoint.uri("commits")).names():
        source_log_df = spark.read.json(
            checkpoint.uri("sources/*"), "path string, batchId long"
        )
        processed_df = source_log_df.filter(
            F.col("batchId") <= max(map(int, committed_batch_ids))
        )
        unread_df = unread_df.subtract(
            processed_df.select(_extract_relative_path(path))
        )
    return [
        folder
        for (folder,) in unread_df.select(_extract_relative_dir(path))
        .distinct()
        .collect()
    ]


def _should_read_file(path: Column, checkpoint: Folder) -> Column:
    snapshot_rewrite, *replaced = checkpoint.read_lines(_INITIAL_SNAPSHOT_NAME) or [""]
    folder = _extract_relative_dir(path)
    load_dir = F.substring_index(folder, "/", 1)
    is_later_rewrite = load_dir.startswith(f"load_id={REWRITES}") & (
        load_dir > snapshot_rewrite
    )
    return ~(is_later_rewrite | load_dir.isin(replaced) | folder.isin(replaced))


def _extract_relative_path(path: Column) -> Column:
    return F.regexp_extract(path, "load_id=[^/]+/attempt=.+", 0)


def _extract_relative_dir(path: Column) -> Column:
    return F.regexp_replace(_extract_relative_path(path), "/[^/]+$", "")
