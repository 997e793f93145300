"""Register directories as SQL tables. No data is copied, and date filters prune partitions."""

from collections.abc import Sequence
from typing import TYPE_CHECKING
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from riskloom.sources.folder import Folder

if TYPE_CHECKING:
    from riskloom.sources.tables import AppendTable

_REGISTRATIONS_DIR = "_registered"
_PARTITIONS_PER_STATEMENT = 1_000


def register_external_table(
    spark: SparkSession, table_name: str, path: str, file_format: str = "parquet"
) -> None:
    """Register a directory and all its partitions as the external table ``table_name``."""
    _drop_external_table(spark, table_name)
    spark.catalog.createTable(table_name, path, file_format, mergeSchema="true")
    if any(column.isPartition for column in spark.catalog.listColumns(table_name)):
        spark.catalog.recoverPartitions(table_name)


def register_table(table: "AppendTable", table_name: str) -> None:
    """Register the committed loads of ``table`` as the external table ``table_name``.

    The registration is stored with the table, so later loads and rewrites by any job using this
    catalog also become visible.
    """
    spark = table.spark
    layout_fields = [
        StructField(column, StringType()) for column in table.LAYOUT_COLUMNS
    ]
    columns_ddl = StructType([*table.schema, *layout_fields]).toDDL()
    partition_columns = ", ".join([*table.LAYOUT_COLUMNS, *table.partition_columns])
    _drop_external_table(spark, table_name)
    spark.sql(
        f"CREATE TABLE {table_name} ({columns_ddl}) USING {table.file_format} "
        f"PARTITIONED BY ({partition_columns}) LOCATION {_quote_sql_literal(table.folder.qualified_path())}"
    )
    table.folder.note(
        f"{_REGISTRATIONS_DIR}/as-{quote(table_name, safe='')}", [table_name]
    )
    _add_partitions(spark, table_name, table.folders())


def sync_registered_tables(table: "AppendTable", load_id: str | None = None) -> None:
    """Sync the table's catalog entries with one new load, or fully if ``load_id`` is omitted."""
    spark = table.spark
    registrations = Folder(table.spark, table.folder.uri(_REGISTRATIONS_DIR))
    for table_name in (
        registrations.read_lines(entry)[0] for entry in registrations.names()
    ):
        if _get_table_location(spark, table_name) != table.folder.qualified_path():
            continue
        if load_id and set(table.schema.names) <= set(spark.table(table_name).columns):
            _add_partitions(
                spark, table_name, table.folders(lambda load: load == load_id)
            )
        else:
            register_table(table, table_name)


def _get_table_location(spark: SparkSession, table_name: str) -> str | None:
    if not spark.catalog.tableExists(table_name):
        return None
    details = {
        row[0]: row[1] for row in spark.sql(f"DESCRIBE EXTENDED {table_name}").collect()
    }
    return (
        Folder(spark, details["Location"]).qualified_path()
        if "Location" in details
        else None
    )


def _add_partitions(
    spark: SparkSession, table_name: str, folders: Sequence[str]
) -> None:
    partitions = [_build_partition_clause(folder) for folder in folders]
    for start in range(0, len(partitions), _PARTITIONS_PER_STATEMENT):
        clauses = " ".join(partitions[start : start + _PARTITIONS_PER_STATEMENT])
        spark.sql(f"ALTER TABLE {table_name} ADD IF NOT EXISTS {clauses}")


def _drop_external_table(spark: SparkSession, table_name: str) -> None:
    """Drop the table if it exists. Reject managed tables, as dropping one deletes its data."""
    if spark.catalog.tableExists(table_name):
        if spark.catalog.getTable(table_name).tableType != "EXTERNAL":
            raise ValueError(f"{table_name} exists and is not an external table")
        spark.sql(f"DROP TABLE {table_name}")


def _build_partition_clause(folder: str) -> str:
    pairs = (segment.split("=", 1) for segment in folder.split("/"))
    spec = ", ".join(
        f"{column} = {_quote_sql_literal(unquote(value))}" for column, value in pairs
    )
    return f"PARTITION ({spec})"


def _quote_sql_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
