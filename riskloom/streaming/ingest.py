"""Streams that ingest and enrich payments. They are stateless, so late data is never dropped."""

from collections.abc import Callable
from contextlib import nullcontext
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.times import utc_now
from riskloom.operators import quality
from riskloom.operators.silver import enrich, stage
from riskloom.plans.ingest import ingest_payments
from riskloom.session import cached
from riskloom.sources.tables import Sink
from riskloom.streaming.runner import MicroBatch, Progress, start_append_stream


def start_ingest_stream(
    payments_df: DataFrame,
    bronze_sink: Sink,
    dead_letter_sink: Sink,
    config: Progress,
    clock: Callable[[], datetime] = utc_now,
    extra_rules: quality.Rules | None = None,
) -> StreamingQuery:
    """Validate a payment stream, routing valid rows to bronze and the rest to the dead-letter sink.

    Decode Kafka messages with :func:`riskloom.operators.messages.decode_payments` first.
    """

    def write_batch(batch: MicroBatch) -> None:
        # Cache only to avoid decoding twice; plain columns are cheaper to read again than to cache.
        with cached(batch.rows) if "decoded" in payments_df.columns else nullcontext():
            ingest_payments(
                batch.rows,
                bronze_sink,
                dead_letter_sink,
                batch.load_id,
                clock(),
                extra_rules,
            )

    return start_append_stream(payments_df, write_batch, config)


def start_copy_stream(df: DataFrame, sink: Sink, config: Progress) -> StreamingQuery:
    """Write a stream to ``sink`` unchanged, e.g. to replicate a table or publish it to a topic."""
    return start_append_stream(
        df, lambda batch: sink.append(batch.rows, batch.load_id), config
    )


def start_enrichment_stream(
    payments_df: DataFrame,
    load_merchants: Callable[[], DataFrame],
    sink: Sink,
    config: Progress,
) -> StreamingQuery:
    """Stage and enrich valid payments, then publish them keyed by ``user_id``.

    ``load_merchants`` is called for every micro-batch, so updates take effect without a restart.
    """

    def write_batch(batch: MicroBatch) -> None:
        enriched_df = enrich(batch.rows, load_merchants())
        sink.append(enriched_df.withColumn("msg_key", F.col("user_id")), batch.load_id)

    return start_append_stream(
        stage(quality.as_bronze(payments_df)), write_batch, config
    )
