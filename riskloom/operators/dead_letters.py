"""Dead letters: rejected records, preserved in full for inspection and replay."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.times import utc_date
from riskloom.operators.keyed import conform_to_schema
from riskloom.operators.messages import DECODING_COLUMNS, parse_json_records
from riskloom.operators.quality import with_validation_result
from riskloom.schemas import DEAD_LETTER_SCHEMA, DEAD_LETTER_WITH_REASON_SCHEMA, PAYMENT

UNDECODABLE = "undecodable"

_JSON_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def to_dead_letters(invalid: DataFrame) -> DataFrame:
    """Serialize rows that failed validation as JSON dead letters, keyed by transaction id.

    Messages that were not ``decoded`` keep their original bytes in ``raw_value`` instead.
    """
    if "decoded" not in invalid.columns:
        invalid = invalid.withColumn("decoded", F.lit(True))
    payload = F.struct(*invalid.drop("failed_rules", *DECODING_COLUMNS).columns)
    dead_letters = invalid.withColumns(
        {
            "msg_key": F.col("transaction_id"),
            "msg_value": F.when(
                F.col("decoded"), F.to_json(payload, _JSON_TIMESTAMP_OPTIONS)
            ),
            "reason": F.when(F.col("decoded"), F.col("failed_rules")).otherwise(
                UNDECODABLE
            ),
        }
    )
    return conform_to_schema(dead_letters, DEAD_LETTER_WITH_REASON_SCHEMA)


def restore_payments(dead_letters: DataFrame) -> DataFrame:
    """Add payment fields parsed from quality gate dead letters, preserving NaN and infinities."""
    return (
        dead_letters.withColumn("_payment", F.from_json("msg_value", PAYMENT))
        .select("*", "_payment.*")
        .drop("_payment")
    )


def daily_failure_reasons(dead_letters: DataFrame) -> DataFrame:
    """Count dead letters per day and reason, to help diagnose a spike before replaying.

    The reason is ``unreadable``, the failed rules, or ``sound`` if the record passes validation.
    """
    reason = (
        F.when(~F.col("decoded"), "unreadable")
        .when(F.col("is_valid"), "sound")
        .otherwise(F.col("failed_rules"))
    )
    return (
        with_validation_result(parse_json_records(dead_letters, F.col("msg_value")))
        .groupBy(utc_date("kafka_ts").alias("arrival_date"), reason.alias("reason"))
        .agg(
            F.count("*").alias("letter_count"),
            F.min("kafka_ts").alias("first_at"),
            F.max("kafka_ts").alias("last_at"),
        )
    )


def letter_id() -> Column:
    """Return a SHA-256 hash that identifies a dead letter, even if it has no topic offset."""
    return F.sha2(
        F.to_json(
            F.struct(*DEAD_LETTER_SCHEMA.names, "topic", "raw_value"),
            _JSON_TIMESTAMP_OPTIONS,
        ),
        256,
    )
