"""Payment ingestion: publish messages, load them into bronze and replay dead letters."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators import dead_letters, event_contract, messages, quality
from riskloom.operators.keyed import conform_to_schema
from riskloom.schemas import DEAD_LETTER_WITH_REASON_SCHEMA, PAYMENT
from riskloom.session import run_in_parallel, materialize
from riskloom.sources.tables import AppendTable, Sink

REPLAY_LOAD_PREFIX = "replay-"


def publish(
    feed: DataFrame,
    sink: Sink,
    load_id: str,
    payload_format: messages.PayloadFormat = "avro",
    avro_schema: str | None = None,
) -> None:
    """Publish records that match the event contract to the raw topic and dead-letter the rest."""
    sink.append(event_contract.to_messages(feed, payload_format, avro_schema), load_id)


def ingest_payments(
    payments: DataFrame,
    bronze_sink: Sink,
    dead_letter_sink: Sink,
    load_id: str,
    loaded_at: datetime,
    extra_rules: quality.Rules | None = None,
) -> None:
    """Write valid payments to bronze and invalid ones to the dead-letter sink.

    Used for both backfills and streaming micro-batches. Both sinks are idempotent on ``load_id``,
    so a retry performs only the writes that are missing.
    """
    valid_df, invalid_df = quality.validate_payments(payments, extra_rules)
    bronze_df = quality.with_load_metadata(
        valid_df.drop(*messages.DECODING_COLUMNS), loaded_at
    )
    run_in_parallel(
        payments.sparkSession,
        lambda: bronze_sink.append(bronze_df, load_id),
        lambda: dead_letter_sink.append(
            dead_letters.to_dead_letters(invalid_df), load_id
        ),
    )


def replay_dead_letters(
    dead_letter_df: DataFrame,
    bronze_table: AppendTable,
    unrecovered_table: AppendTable,
    loaded_at: datetime,
    repair_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Revalidate dead letters and append the valid records to bronze.

    Invalid records are written to ``unrecovered_table`` with their original payload.
    ``repair_fn`` may correct the payment columns before validation. It also receives the
    ``raw_value`` of undecodable messages and should set ``decoded`` for those it can parse. Writes
    are idempotent on ``letter_id``, so replays may overlap, and rerunning with an improved
    ``repair_fn`` recovers only the records that are still missing.
    """
    conformed_df = conform_to_schema(dead_letter_df, DEAD_LETTER_WITH_REASON_SCHEMA)
    keyed_df = conformed_df.withColumn("letter_id", dead_letters.letter_id())
    parsed_df = messages.parse_json_records(keyed_df, F.col("msg_value"))
    parsed_df = materialize(
        repair_fn(parsed_df) if repair_fn else parsed_df, "replayed-letters"
    )
    valid_df, invalid_df = quality.validate_payments(
        parsed_df, {"readable": F.col("decoded")}
    )

    topic = F.coalesce("topic", F.lit(messages.DEAD_LETTER_TOPIC)).alias("topic")
    lineage_cols = topic, "partition_id", "msg_offset", "kafka_ts", "letter_id"
    recovered_df = quality.with_load_metadata(
        valid_df.select(*PAYMENT.names, *lineage_cols), loaded_at
    )
    outcome = F.when(F.col("decoded"), "rejected").otherwise("unreadable")
    unrecovered_df = invalid_df.select(
        *keyed_df.columns, outcome.alias("outcome"), "failed_rules"
    )
    run_in_parallel(
        dead_letter_df.sparkSession,
        lambda: bronze_table.append_absent(
            recovered_df, "letter_id", REPLAY_LOAD_PREFIX
        ),
        lambda: unrecovered_table.append_absent(unrecovered_df, "letter_id"),
    )
