"""Helpers for starting streaming queries that write through ``foreachBatch``."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.times import MILLISECOND
from riskloom.session import cached
from riskloom.sources.tables import STREAM_LOADS

TRIGGER_INTERVAL = timedelta(seconds=10)

# State grows with users or transactions, so keep it on executor disk rather than on the heap.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Spark disables AQE for stateful streams, but the per-batch joins and writes rely on it.
_AQE_CONF = {"spark.sql.adaptive.enabled": "true"}


@dataclass(frozen=True)
class Progress:
    """Checkpoint location and trigger interval for a streaming query.

    If ``interval`` is None, the query processes all available input and then stops.
    """

    folder: str
    interval: timedelta | None = TRIGGER_INTERVAL


@dataclass(frozen=True)
class MicroBatch:
    rows: DataFrame
    stream_id: str
    """Unique to a checkpoint location and stable across restarts from it."""
    number: int

    @property
    def load_id(self) -> str:
        """Idempotency key that lets sinks detect a batch replayed after a restart."""
        return f"{self.stream_id}-{self.number:010d}"


def start_append_stream(
    stream_df: DataFrame, write_batch: Callable[[MicroBatch], None], config: Progress
) -> StreamingQuery:
    """Start a stateless append-mode query that calls ``write_batch`` for each micro-batch."""
    return _start(stream_df, write_batch, config, "append")


def start_update_stream(
    aggregated_df: DataFrame,
    write_batch: Callable[[MicroBatch], None],
    config: Progress,
    default_conf: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start an update-mode query that passes each batch's updated groups to ``write_batch``.

    ``default_conf`` applies to this query only, and only for keys not already set on the session.
    """

    def materialize_and_write(packed_batch: MicroBatch) -> None:
        batch = replace(packed_batch, rows=packed_batch.rows.select("group.*"))
        # Materializing the batch commits its state exactly once, even if the sinks read it twice
        # or skip it because it was already written.
        with cached(batch.rows) as row_count, _override_conf(
            batch.rows.sparkSession, _AQE_CONF
        ):
            # An empty first batch still creates the table.
            if row_count > 0 or batch.number == 0:
                write_batch(batch)

    spark = aggregated_df.sparkSession
    missing_conf = {
        key: value
        for key, value in (default_conf or {}).items()
        if not spark.conf.get(key, None)
    }
    # Pack the columns into a struct to drop the batch's partitioning metadata. Otherwise a
    # self-join can miss the cached batch and update the state a second time.
    packed_df = aggregated_df.select(F.struct("*").alias("group"))
    with _override_conf(spark, missing_conf):
        return _start(packed_df, materialize_and_write, config, "update")


def _start(
    df: DataFrame,
    write_batch: Callable[[MicroBatch], None],
    config: Progress,
    output_mode: str,
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_batch(MicroBatch(batch_df, STREAM_LOADS + query_id, batch_id))

    writer = df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    if config.interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{config.interval // MILLISECOND} milliseconds"
        )
    return writer.start(checkpointLocation=config.folder)


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
