"""Materialize intermediate results in shared storage so that they survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from riskloom.session import new_scratch_dir

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet directory and read them back, cleaning up shuffle files.

    Spark would otherwise keep each step's shuffle files until its next garbage collection.
    """
    spark = rows.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, True)
    try:
        rows.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` in a shared scratch directory that is retained for downstream reads."""
    return write_table(rows, new_scratch_dir(rows.sparkSession, purpose))


@contextmanager
def stored_briefly(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` like :func:`stored`, but delete the table when the context exits."""
    scratch_dir = new_scratch_dir(rows.sparkSession, purpose)
    try:
        yield write_table(rows, scratch_dir)
    finally:
        _delete_folder(rows.sparkSession, scratch_dir)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _delete_folder(spark: SparkSession, scratch_dir: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
    path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(
        path, True
    )
