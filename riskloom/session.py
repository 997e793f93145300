"""Spark session configuration and shared scratch storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_MAX_PARALLEL_JOBS = 4

_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Operators use epoch values, so the time zone only affects display and ad-hoc SQL.
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Keep the last value for duplicate keys in payment metadata.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Recording a call site for every column expression slows the planning of each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "riskloom", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Set master and resources via ``spark-submit`` or ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**_SPARK_CONF, **(conf or {})}).getOrCreate()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that all executors can access and that survives their loss."""
    return f"{_get_scratch_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to a scratch directory and read them back to truncate the lineage."""
    spark = rows.sparkSession
    path = new_scratch_dir(spark, prefix)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[int]:
    """Persist ``rows`` within the context and yield the count. Lost partitions are recomputed."""
    try:
        yield rows.persist().count()
    finally:
        rows.unpersist()


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so straggler tasks don't idle the cluster."""
    with ThreadPoolExecutor(_MAX_PARALLEL_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return f"file:{Path(_get_local_scratch_root().name).as_posix()}"


@cache
def _get_local_scratch_root() -> tempfile.TemporaryDirectory:
    """Return the process-wide temporary directory, which is deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="riskloom-", ignore_cleanup_errors=True)
