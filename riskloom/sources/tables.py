"""Two table layouts that make plain Spark writes atomic and safe to retry.

Every write goes to its own directory and is committed by a ``_SUCCESS`` marker. No data is
overwritten, renamed or deleted, so readers never see partial writes, an interrupted job leaves
the table unchanged, and object stores need no atomic rename. ``obsolete_folders`` lists the
directories that a retention policy may delete.
"""

import hashlib
import json
import re
import time
import uuid
from collections.abc import Callable, Iterable, Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from riskloom.operators.keyed import (
    filter_new_keys,
    conform_to_schema,
    last_per_key,
    not_replaced,
    upsert,
)
from riskloom.sources import catalog
from riskloom.sources.folder import Folder, is_hidden

STREAM_LOADS = "stream-"
REWRITES = "rewrite-"

_SUCCESS = "_SUCCESS"
_REPLACES = "_REPLACES"
_ADDED_COLUMNS = "_columns"
_LOAD_ID = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")


class Sink(Protocol):
    """A destination for loads identified by ``load_id``, such as an append table or Kafka topic."""

    def append(self, rows: DataFrame, load_id: str) -> None: ...


class AppendTable:
    """A table whose appends are idempotent by ``load_id``.

    Files are stored under ``load_id=<name>/attempt=<n>/[<partition column>=<value>/]``. Different
    loads may be written concurrently, and later loads may add columns.

    Rebalancing a load coalesces a small partition into one file and splits a large one. Disable it
    to avoid the shuffle when the input is already split into well-sized tasks.
    """

    LAYOUT_COLUMNS = ("load_id", "attempt")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
        file_format: str = "parquet",
        rebalance: bool = True,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.partition_columns = [partition_by] if partition_by else []
        self.file_format = file_format
        self._declared = schema
        self._rebalance = rebalance
        self._added = Folder(spark, self.folder.uri(_ADDED_COLUMNS))

    @property
    def schema(self) -> StructType:
        """The declared columns, followed by those added through schema evolution."""
        added_fields = (self._added.read_lines(name)[0] for name in self._added.names())
        return StructType(
            [
                *self._declared,
                *(StructField.fromJson(json.loads(f)) for f in added_fields),
            ]
        )

    def at(self, path: str) -> "AppendTable":
        """Return a table with the same configuration at ``path``."""
        options = (
            next(iter(self.partition_columns), None),
            self.file_format,
            self._rebalance,
        )
        return AppendTable(self.spark, path, self._declared, *options)

    def append(self, rows: DataFrame, load_id: str, rebalance: bool = True) -> None:
        """Append ``rows``, unless ``load_id`` is already committed."""
        if not _LOAD_ID.fullmatch(load_id) or load_id.startswith(REWRITES):
            raise ValueError(f"{load_id!r} cannot be the name of a load")
        if not self._has_load(load_id):
            self._note_added_columns(rows.schema)
            if rebalance and self._rebalance:
                rows = rows.hint("rebalance", *self.partition_columns)
            self._write(rows, _new_attempt_path(load_id))
        catalog.sync_registered_tables(self, load_id)

    def append_absent(self, rows: DataFrame, key: str, load_prefix: str = "") -> None:
        """Append rows whose key is not yet in the table. Calls must not run concurrently.

        Only rewrites and loads matching ``load_prefix`` are scanned for existing keys, so a given
        key must always be written under the same prefix.
        """
        scan_dirs = self.folders(
            lambda load_id: load_id.startswith((load_prefix, REWRITES))
        )
        existing_keys_df = self.read(StructType([rows.schema[key]]), scan_dirs)
        self.append(
            filter_new_keys(rows, existing_keys_df, key),
            load_prefix + _generate_write_id(),
        )

    def rewrite(self, folders: Sequence[str], rows: DataFrame) -> None:
        """Atomically replace ``folders`` with ``rows``. Rewrites must not run concurrently."""
        # Record fully replaced or empty loads at load level, so readers never list them again.
        target_dirs, replaced = set(folders), set()
        for load, dirs in self._folders_by_load().items():
            replaced |= (
                {load}
                if target_dirs.issuperset(dirs)
                else target_dirs.intersection(dirs)
            )
        # Only the latest micro-batch can be replayed, so deleted streaming loads need no tracking.
        existing_loads = set(self.folder.names())
        replaced |= {
            name
            for name in self._replaced()
            if _get_load_partition(name) in existing_loads
            or not name.startswith(f"load_id={STREAM_LOADS}")
        }
        attempt = _new_attempt_path(
            REWRITES + _next_sequence_number(existing_loads, f"load_id={REWRITES}")
        )
        self.folder.write_lines(f"{attempt}/{_REPLACES}", sorted(replaced))
        self._write(rows, attempt)
        catalog.sync_registered_tables(self)

    def read(
        self, schema: StructType | None = None, folders: Sequence[str] | None = None
    ) -> DataFrame:
        """Read all columns, or only those in ``schema``. Columns missing from a load are null."""
        schema = schema or self.schema
        folders = self.folders() if folders is None else folders
        return conform_to_schema(self.scan(folders, schema), schema)

    def read_load(self, load_id: str) -> DataFrame:
        """Read one load as originally written. It stays readable until its files are deleted."""
        return self.read(folders=list(self._complete_attempts([f"load_id={load_id}"])))

    def scan(
        self, folders: Sequence[str], schema: StructType | None = None
    ) -> DataFrame:
        """Read ``folders``, including the layout columns that identify each row's directory."""
        if not folders:
            schema = schema or self.schema
            missing_cols = (
                name for name in self.partition_columns if name not in schema.names
            )
            fields = [
                *schema,
                *(StructField(name, StringType()) for name in missing_cols),
            ]
            return conform_to_schema(self.spark.range(0), StructType(fields)).limit(0)
        reader = self.spark.read.format(self.file_format)
        reader = reader.schema(schema) if schema else reader.option("mergeSchema", True)
        paths = [self.folder.uri(folder) for folder in folders]
        return reader.option("basePath", self.folder.path).load(paths)

    def folders(
        self, load_filter: Callable[[str], bool] = lambda load_id: True
    ) -> list[str]:
        """Return the table's active leaf directories, optionally filtered by load ID."""
        return [
            folder
            for dirs in self._folders_by_load(load_filter).values()
            for folder in dirs
        ]

    def obsolete_folders(self) -> list[str]:
        """Return the directories that rewrites have replaced."""
        replaced = sorted(self._replaced())
        return [self.folder.uri(name) for name in replaced if self.folder.exists(name)]

    def newest_rewrite(self) -> tuple[str, set[str]]:
        """Return the latest committed rewrite, if any, and the cumulative set of replaced paths."""
        rewrites = [
            load
            for load in self.folder.names()
            if load.startswith(f"load_id={REWRITES}")
        ]
        for load in reversed(rewrites):
            for attempt in self._complete_attempts([load]):
                return load, set(self.folder.read_lines(f"{attempt}/{_REPLACES}"))
        return "", set()

    def _note_added_columns(self, incoming_schema: StructType) -> None:
        """Record new columns as metadata, so readers discover them without opening data files."""
        known_cols = {
            name.lower() for name in [*self.schema.names, *self.partition_columns]
        }
        for field in incoming_schema.toNullable():
            if (name := field.name.lower()) not in known_cols:
                self._added.note(
                    hashlib.sha256(name.encode()).hexdigest(), [field.json()]
                )

    def _folders_by_load(
        self, load_filter: Callable[[str], bool] = lambda load_id: True
    ) -> dict[str, list[str]]:
        replaced = self._replaced()
        loads = [
            load
            for load in self.folder.names()
            if load not in replaced and load_filter(load.removeprefix("load_id="))
        ]
        dirs_by_load = {}
        for attempt, names in self._complete_attempts(loads).items():
            dirs = (
                [f"{attempt}/{name}" for name in names]
                if self.partition_columns
                else [attempt]
            )
            dirs_by_load[_get_load_partition(attempt)] = [
                folder for folder in dirs if folder not in replaced
            ]
        return dirs_by_load

    def _has_load(self, load_id: str) -> bool:
        load = f"load_id={load_id}"
        if self.folder.exists(load) and self._complete_attempts([load]):
            return True
        return not load_id.startswith(STREAM_LOADS) and load in self._replaced()

    def _replaced(self) -> set[str]:
        return self.newest_rewrite()[1]

    def _complete_attempts(self, loads: Sequence[str]) -> dict[str, list[str]]:
        """Map each load's first committed attempt, if any, to its non-hidden entry names."""
        entries = [
            path.rsplit("/", 1)
            for path in self.folder.contents(self.folder.contents(loads))
        ]
        first_attempt_by_load = {
            _get_load_partition(attempt): attempt
            for attempt, name in reversed(entries)
            if name == _SUCCESS
        }
        names_by_attempt = {
            attempt: [] for attempt in sorted(first_attempt_by_load.values())
        }
        for attempt, name in entries:
            if attempt in names_by_attempt and not is_hidden(name):
                names_by_attempt[attempt].append(name)
        return names_by_attempt

    def _write(self, rows: DataFrame, attempt: str) -> None:
        writer = _create_writer(rows, self.file_format, mark_success=False)
        writer.partitionBy(*self.partition_columns).save(self.folder.uri(attempt))
        # The marker is a directory because the streaming source's glob cannot traverse a file.
        self.folder.make_folder(f"{attempt}/{_SUCCESS}")


class SnapshotTable:
    """A single-writer table that supports full overwrites and upserts by ``key``.

    Each write creates a directory ``version=<number>-<n>-<kind>`` with either a full snapshot or
    only changed rows. Reads merge the latest full snapshot with all later changes.
    """

    # Compact into a full snapshot after this many change versions, to bound the cost of reads.
    MAX_PENDING_CHANGES = 20

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.key = key
        self.file_format = file_format
        # Versions are immutable, so caching the schema avoids a schema inference job.
        self._known_schema: dict[str, StructType] = {}

    def at(self, path: str) -> "SnapshotTable":
        """Return a table with the same configuration at ``path``."""
        return SnapshotTable(self.spark, path, self.key, self.file_format)

    def exists(self) -> bool:
        return bool(self.folders())

    def read(self) -> DataFrame:
        folders = self.folders()
        if not folders:
            raise FileNotFoundError(f"nothing has been written to {self.folder.path}")
        snapshot_path, *change_paths = (self.folder.uri(folder) for folder in folders)
        snapshot_df = self.spark.read.load(
            snapshot_path, self.file_format, self._known_schema.get(snapshot_path)
        )
        self._known_schema = {snapshot_path: snapshot_df.schema}
        if not change_paths:
            return snapshot_df
        changes_df = self.spark.read.load(
            change_paths,
            self.file_format,
            snapshot_df.schema,
            basePath=self.folder.path,
        )
        return upsert(
            snapshot_df,
            last_per_key(changes_df, self.key, ["version"]).drop("version"),
            self.key,
        )

    def replace(self, rows: DataFrame) -> None:
        self._complete(self._next_version("full"), rows)

    def upsert(self, rows: DataFrame, retain: Column | None = None) -> None:
        """Upsert ``rows`` by key and write the result as a full snapshot.

        The table adopts the schema of ``rows``: existing rows lose dropped columns and get null
        in new ones. If ``retain`` is given, only existing rows matching that predicate are kept.
        """
        if not self.exists():
            self.replace(rows)
            return
        # Write the incoming rows first, so looking up their keys doesn't recompute them.
        existing_df = self.read()
        path = self._next_version("full")
        _create_writer(rows, self.file_format, mark_success=False).save(path)
        updates_df = self.spark.read.load(path, self.file_format, rows.schema)
        retained_df = existing_df if retain is None else existing_df.filter(retain)
        self._complete(path, not_replaced(retained_df, updates_df, self.key))

    def patch(self, rows: DataFrame) -> None:
        """Upsert a small batch matching the table's schema, writing only the changed rows.

        Writes a full snapshot instead if none exists yet or compaction is due.
        """
        if 0 < len(self.folders()) <= self.MAX_PENDING_CHANGES:
            _create_writer(rows.hint("rebalance"), self.file_format).save(
                self._next_version("changes")
            )
        else:
            self.upsert(rows)

    def folders(self) -> list[str]:
        """Return the directories of the latest full snapshot and all later changes, in order."""
        active_versions = []
        for name in reversed(self.folder.names()):
            if self.folder.exists(f"{name}/{_SUCCESS}"):
                active_versions.insert(0, name)
                if name.endswith("-full"):
                    break
        return active_versions

    def obsolete_folders(self) -> list[str]:
        """Return the version directories older than the latest full snapshot."""
        snapshot_version = min(self.folders(), default="")
        return [
            self.folder.uri(name)
            for name in self.folder.names()
            if name < snapshot_version
        ]

    def _next_version(self, kind: str) -> str:
        version = _next_sequence_number(self.folder.names(), "version=")
        return self.folder.uri(f"version={version}-{_generate_write_id()}-{kind}")

    def _complete(self, snapshot_path: str, rows: DataFrame) -> None:
        _create_writer(rows, self.file_format).save(snapshot_path)
        self._known_schema = {snapshot_path: rows.schema}


def is_append_table(folder: Folder) -> bool:
    """Return whether ``folder`` contains an append table."""
    return any(name.startswith("load_id=") for name in folder.names())


def _create_writer(
    rows: DataFrame, file_format: str, mark_success: bool = True
) -> DataFrameWriter:
    writer = rows.write.format(file_format).mode("append")
    return writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", mark_success
    )


def _next_sequence_number(names: Iterable[str], prefix: str) -> str:
    """Return the next sequence number for ``prefix``. Unlike a timestamp, it is monotonic."""
    existing_numbers = (
        name.removeprefix(prefix)[:10] for name in names if name.startswith(prefix)
    )
    return f"{int(max(existing_numbers, default=0)) + 1:010d}"


def _generate_write_id() -> str:
    """Return a unique ID that includes the write's start timestamp."""
    return f"t{time.time_ns()}{uuid.uuid4().hex[:6]}"


def _new_attempt_path(load_id: str) -> str:
    return f"load_id={load_id}/attempt={_generate_write_id()}"


def _get_load_partition(folder: str) -> str:
    return folder.partition("/")[0]
