"""Scoring a stream of requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.operators.keyed import filter_new_keys
from riskloom.operators.predictions import is_complete_request
from riskloom.plans.scoring import Scorer, as_predictions
from riskloom.session import run_in_parallel
from riskloom.streaming.runner import (
    ROCKSDB_STATE_STORE_CONF,
    MicroBatch,
    Progress,
    start_update_stream,
)
from riskloom.streaming.totals import is_new_group, with_batch_time


def start_scoring_stream(
    requests_df: DataFrame, scorer: Scorer, config: Progress
) -> StreamingQuery:
    """Record every call, and log a prediction for the first complete request of each transaction.

    The feature store is reloaded for each batch, so an export or repair takes effect without a
    restart. Streaming state tracks logged transactions to deduplicate retries, however late they
    arrive. The prediction log is partitioned by writer, so a batch only scans the output of other
    jobs, even after compaction.
    """
    prediction_log = scorer.log

    def write_batch(batch: MicroBatch) -> None:
        incoming_df = batch.rows.filter("_first IS NULL").drop("_first")
        with scorer.answering(incoming_df) as calls_df:
            scorer.calls.append(calls_df, batch.load_id)

        # Read back the recorded calls so a replayed batch logs the original scores, not new ones.
        first_ids_df = batch.rows.select(F.col("_first").alias("request_id")).dropna()
        predictions_df = as_predictions(scorer.calls.read_load(batch.load_id))
        new_df = first_ids_df.join(predictions_df, "request_id").dropDuplicates(
            ["transaction_id"]
        )
        own_partition = f"/writer={batch.stream_id}"
        load_paths = prediction_log.folders(
            lambda load_id: not load_id.startswith(batch.stream_id)
        )
        if other_writer_paths := [
            path for path in load_paths if not path.endswith(own_partition)
        ]:
            new_df = filter_new_keys(
                new_df,
                prediction_log.read(folders=other_writer_paths),
                "transaction_id",
            )
        run_in_parallel(
            batch.rows.sparkSession,
            lambda: scorer.refused.append(
                incoming_df.filter(~is_complete_request()), batch.load_id
            ),
            lambda: prediction_log.append(
                new_df.withColumn("writer", F.lit(batch.stream_id)), batch.load_id
            ),
        )

    combined_df = requests_df.unionByName(
        _get_first_request_ids(requests_df), allowMissingColumns=True
    )
    return start_update_stream(
        combined_df, write_batch, config, ROCKSDB_STATE_STORE_CONF
    )


def _get_first_request_ids(requests_df: DataFrame) -> DataFrame:
    """Return the id of each transaction's first complete request in a ``_first`` column.

    ``dropDuplicates`` would keep an arbitrary row of a batch instead of the lowest request id.
    """
    return (
        with_batch_time(requests_df.filter(is_complete_request()))
        .groupBy("transaction_id")
        .agg(F.min("request_id").alias("_first"), is_new_group().alias("is_new"))
        .filter("is_new AND _first IS NOT NULL")
        .select("_first")
    )
