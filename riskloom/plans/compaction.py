"""Compaction of the small files produced by frequent appends."""

import math
from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from riskloom.sources.tables import AppendTable

ROWS_PER_FILE = 2_000_000


def count_files_and_rows(
    table: AppendTable, folders: Sequence[str] | None = None
) -> DataFrame:
    """Count the data files and rows in each non-empty table folder, reading only file footers."""
    folders = table.folders() if folders is None else folders
    path = F.col("_metadata.file_path") if folders else F.lit("")
    files = table.scan(folders, table.schema).groupBy(
        *table.partition_columns, path.alias("path")
    )
    folder = F.regexp_extract("path", r"(load_id=[^/]+/attempt=.+)/[^/]+$", 1)
    return (
        files.count()
        .groupBy(*table.partition_columns, folder.alias("folder"))
        .agg(F.count("*").alias("file_count"), F.sum("count").alias("row_count"))
    )


def compact(table: AppendTable, rows_per_file: int = ROWS_PER_FILE) -> int:
    """Compact each partition's small files, and return the number of partitions rewritten.

    Folders averaging at least half of ``rows_per_file`` are skipped, so a few late payments never
    trigger a rewrite of a large partition. Files are replaced atomically, and concurrent appends
    are safe.
    """
    folders = table.folders()
    folder_stats = (
        count_files_and_rows(table, folders)
        .withColumn("partition", _partition_name(table))
        .collect()
    )
    undersized: dict[str, list[Row]] = defaultdict(list)
    for stats in folder_stats:
        if stats.row_count < stats.file_count * rows_per_file / 2:
            undersized[stats.partition].append(stats)
    # In an unpartitioned table, an empty batch still writes a file.
    for empty_folder in set(folders) - {stats.folder for stats in folder_stats}:
        undersized[""].append(Row(folder=empty_folder, file_count=1, row_count=0))

    target_file_counts, source_folders = {}, []
    for partition, candidates in undersized.items():
        target_count = max(
            math.ceil(sum(stats.row_count for stats in candidates) / rows_per_file), 1
        )
        if target_count < sum(stats.file_count for stats in candidates):
            target_file_counts[partition] = target_count
            source_folders += [stats.folder for stats in candidates]
    if source_folders:
        table.rewrite(
            source_folders,
            _repartition_for_compaction(table, source_folders, target_file_counts),
        )
    return len(target_file_counts)


def _repartition_for_compaction(
    table: AppendTable, folders: list[str], target_file_counts: dict[str, int]
) -> DataFrame:
    """Read all columns from ``folders`` and repartition to one task per target output file."""
    counts = list(target_file_counts.values())
    partition_index = (
        F.array_position(F.lit(list(target_file_counts)), _partition_name(table)).cast(
            "int"
        )
        - 1
    )
    # Sharding by source file is deterministic, and stays balanced however similar the rows are.
    shard = F.pmod(F.xxhash64("_metadata.file_path"), F.lit(counts)[partition_index])
    task_id = F.lit([0, *accumulate(counts)])[partition_index] + shard
    return (
        table.scan(folders)
        .withColumn("_task", task_id.cast("int"))
        .repartitionById(sum(counts), "_task")
        .drop("_task", *table.LAYOUT_COLUMNS)
    )


def _partition_name(table: AppendTable) -> Column:
    return F.concat_ws(
        "/", *(F.col(name).cast("string") for name in table.partition_columns)
    )
