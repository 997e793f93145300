"""Batch and streaming readers for file-based input tables, always with an explicit schema."""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from riskloom import schemas
from riskloom.session import new_scratch_dir
from riskloom.sources.folder import Folder
from riskloom.sources.tables import is_append_table

INPUT_TABLES = {
    "raw_transactions": schemas.RAW_PAYMENT,
    "merchants": schemas.MERCHANT_SCHEMA,
    "payment_feed": schemas.FEED_LINE,
    "raw_messages": schemas.MESSAGE_SCHEMA,
    "dead_letters": schemas.DEAD_LETTER_SCHEMA,
    "fraud_labels": schemas.FRAUD_LABEL_SCHEMA,
    "feature_cache": schemas.FEATURE_ENTRY_SCHEMA,
    "score_requests": schemas.SCORE_REQUEST_SCHEMA,
    "serving_log": schemas.SERVING_CALL_SCHEMA,
    "model_versions": schemas.MODEL_VERSION_SCHEMA,
    "offset_samples": schemas.OFFSET_SAMPLE_SCHEMA,
    "lag_samples": schemas.LAG_SAMPLE_SCHEMA,
}

FILES_PER_BATCH = 1_000

# Standard CSV: quotes are escaped by doubling, and backslashes and whitespace are preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return read_files(spark, _get_table_path(data_dir, name), INPUT_TABLES[name])


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Read the same input as :func:`read_table`, but as a stream."""
    return stream_files(
        spark, _get_table_path(data_dir, name), INPUT_TABLES[name], files_per_batch
    )


def read_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the Parquet files at or below ``path``."""
    return spark.read.schema(schema).parquet(path)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files at or below ``path``, oldest first, in bounded micro-batches."""
    folder = Folder(spark, path)
    if folder.is_file():
        # The file stream source accepts a single file only as a glob pattern.
        parent, separator, file_name = path.rpartition("/")
        path = f"{parent}{separator}{{{file_name}}}"
    elif is_append_table(folder):
        raise ValueError(
            f"{path} also holds unfinished and replaced files; use follow_table"
        )
    return create_file_stream_reader(spark, schema, files_per_batch).parquet(path)


def iter_ordered_streams(
    df: DataFrame, order_by: str, rows_per_batch: int
) -> Iterator[DataFrame]:
    """Replay unordered data in ascending ``order_by`` ranges of about ``rows_per_batch`` rows.

    Yields one stream per range. When run to completion in sequence with the same checkpoint
    directory, they behave as a single stream with one range per micro-batch.
    """
    spark = df.sparkSession
    scratch_dir = new_scratch_dir(df.sparkSession, "ordered")
    num_ranges = max(math.ceil(df.count() / rows_per_batch), 1)
    ranged_df = df.repartitionByRange(num_ranges, order_by).withColumn(
        "range", F.spark_partition_id()
    )
    ranged_df.write.partitionBy("range").parquet(scratch_dir)
    for range_id in range(num_ranges):
        yield create_file_stream_reader(spark, df.schema, None).parquet(
            f"{scratch_dir}/range={{{range_id}}}"
        )


def create_file_stream_reader(
    spark: SparkSession, schema: StructType, files_per_batch: int | None
) -> DataStreamReader:
    # The default maxFileAge silently skips files moved in with a timestamp over a week old.
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    return (
        reader
        if files_per_batch is None
        else reader.options(maxFilesPerTrigger=files_per_batch)
    )


def read_merchant_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the merchant CSV. Empty fields become null; a bad header or malformed row fails."""
    merchants_df = spark.read.options(**_CSV_OPTIONS).csv(
        path,
        schemas.MERCHANT_SCHEMA,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
    )
    return merchants_df.withColumns(
        {name: F.nullif(name, F.lit("")) for name in merchants_df.columns}
    )


def write_merchant_csv(merchants_df: DataFrame, path: str) -> None:
    """Export merchants to a new directory for editing, in :func:`read_merchant_csv` format."""
    merchants_df.select(*schemas.MERCHANT_SCHEMA.names).write.options(
        **_CSV_OPTIONS
    ).csv(path, quoteAll=True)


def _get_table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"
