"""Queries upstream of bronze: publishing, decoding, validation and dead-letter handling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.text import format_map
from riskloom.operators import dead_letters, event_contract, messages, quality
from riskloom.plans import ingest
from riskloom.plans.lakehouse import Lakehouse
from riskloom.queries.common import (
    EVENT_DATE_SQL,
    IS_VALID_SQL,
    NOW,
    json_fields_sql,
    json_object_sql,
    utc_sql,
)
from riskloom.schemas import MESSAGE_SCHEMA, PAYMENT
from riskloom.session import new_scratch_dir
from riskloom.sources.files import read_table
from riskloom.sources.tables import AppendTable

_VALIDATED_FIELDS = ("transaction_id", "user_id", "amount", "event_time")


def metadata_size() -> Column:
    return F.array_size(F.map_keys("metadata")).alias("metadata_size")


def publish_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the payment feed as Avro messages, and describe the message stored for each line."""
    message_table = AppendTable(spark, new_scratch_dir(spark, "topics"), MESSAGE_SCHEMA)
    ingest.publish(
        read_table(spark, data_dir, "payment_feed"), message_table, "feed", "avro"
    )
    is_raw_topic = F.col("topic") == messages.RAW_TOPIC
    published = message_table.read().withColumn(
        "msg_value", F.when(is_raw_topic, F.col("msg_value"))
    )
    return messages.decode(published, "avro").select(
        F.col("msg_offset").alias("line_id"),
        "topic",
        F.col("partition_id").cast("int"),
        F.col("msg_key").cast("string"),
        "transaction_id",
        "amount",
        "event_time",
    )


_FEED_SQL = f"""
feed AS (
    SELECT line_id, doc, {json_fields_sql()}
    FROM (SELECT line_id, {json_object_sql("json_text")} AS doc FROM payment_feed)
),
fields AS (
    SELECT line_id, doc, device_type, unnest({PAYMENT.names}) AS field_name,
        unnest([{", ".join(f"{name} IS NOT NULL" for name in PAYMENT.names)}]) AS fits
    FROM feed WHERE doc IS NOT NULL
),
violations AS (
    SELECT line_id, field_name, CASE
        WHEN field_name = 'metadata' AND json_type(doc, '$.metadata') IS NULL THEN NULL
        WHEN coalesce(json_type(doc, '$.' || field_name), 'NULL') = 'NULL' THEN 'missing'
        WHEN NOT fits THEN 'wrong_type'
        WHEN field_name = 'device_type' AND device_type NOT IN ('mobile', 'web', 'atm', 'pos')
            THEN 'bad_value' END AS problem
    FROM fields WHERE problem IS NOT NULL
    UNION ALL
    SELECT line_id, 'record', 'malformed' FROM feed WHERE doc IS NULL
)"""

# partition_id is omitted because any key-to-partition assignment is valid.
PUBLISHED_MESSAGES_SQL = f"""
WITH {_FEED_SQL},
judged AS (SELECT *, line_id NOT IN (SELECT line_id FROM violations) AS conforms FROM feed)
SELECT line_id, if(conforms, 'transactions.raw', 'transactions.dlq') AS topic, user_id AS msg_key,
    if(conforms, transaction_id, NULL) AS transaction_id, if(conforms, amount, NULL) AS amount,
    if(conforms, event_time, NULL) AS event_time
FROM judged
"""


def contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count event contract violations in the payment feed by field and violation type."""
    return event_contract.violation_counts(read_table(spark, data_dir, "payment_feed"))


CONTRACT_VIOLATIONS_SQL = f"""
WITH {_FEED_SQL}
SELECT field_name, problem, count(*) AS line_count, min(line_id) AS first_line_id
FROM violations GROUP BY ALL
"""


def read_json_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_messages").filter(
        F.col("topic") == messages.JSON_TOPIC
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the JSON topic into typed payment columns, flagging undecodable messages."""
    return messages.decode(read_json_topic(spark, data_dir), "json").select(
        "partition_id",
        "msg_offset",
        "kafka_ts",
        messages.schema_id("msg_value").alias("schema_id"),
        "decoded",
        *(name for name in PAYMENT.names if name != "metadata"),
        format_map("metadata").alias("metadata_text"),
    )


JSON_MESSAGES_SQL = f"""
json_messages AS (
    SELECT partition_id, msg_offset, msg_value, {utc_sql("kafka_ts")} AS kafka_ts,
        {json_object_sql("payload")} AS doc
    FROM (SELECT *, try(decode(msg_value[6:])) AS payload FROM raw_messages)
    WHERE topic = 'transactions.json'
)"""

DECODE_MESSAGES_SQL = f"""
WITH {JSON_MESSAGES_SQL},
decoded AS (
    SELECT partition_id, msg_offset, kafka_ts,
        CASE WHEN octet_length(msg_value) >= 5 THEN ('0x' || hex(msg_value[2:5]))::BIGINT END
            AS schema_id,
        doc IS NOT NULL AS decoded, {json_fields_sql()}
    FROM json_messages
)
SELECT * EXCLUDE (metadata), CASE WHEN metadata IS NOT NULL THEN coalesce(array_to_string(
    [name || '=' || metadata[name] FOR name IN list_sort(map_keys(metadata))], ';'), '')
    END AS metadata_text
FROM decoded
"""


def quality_rule_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the payments that fail each quality rule, per arrival date."""
    return quality.count_daily_rule_failures(
        read_table(spark, data_dir, "raw_transactions")
    )


_RULE_NAMES_SQL = (
    "['amount_positive', 'user_id_not_null', 'tx_id_not_null', 'valid_event_time']"
)

_RULE_FAILURES_SQL = """[
    (amount > 0 AND amount < 1e16) IS NOT TRUE, user_id IS NULL, transaction_id IS NULL,
    (event_time > 0 AND event_time < 253402300800000) IS NOT TRUE]"""

QUALITY_RULE_FAILURES_SQL = f"""
SELECT arrival_date, rule_name, count(*) AS checked_count,
    count(*) FILTER (failed) AS failed_count, failed_count / checked_count AS failed_share
FROM (
    SELECT {utc_sql("kafka_ts")}::DATE AS arrival_date, unnest({_RULE_NAMES_SQL}) AS rule_name,
        unnest({_RULE_FAILURES_SQL}) AS failed
    FROM raw_transactions
)
GROUP BY arrival_date, rule_name
"""


def quality_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's validation result and any quality rules it failed."""
    validated = quality.with_validation_result(
        read_table(spark, data_dir, "raw_transactions")
    )
    return validated.select(*_VALIDATED_FIELDS, "kafka_ts", "is_valid", "failed_rules")


QUALITY_SPLIT_SQL = f"""
SELECT transaction_id, user_id, amount, event_time, {utc_sql("kafka_ts")} AS kafka_ts,
    {IS_VALID_SQL} AS is_valid,
    coalesce(array_to_string(list_where({_RULE_NAMES_SQL}, {_RULE_FAILURES_SQL}), ','), '')
        AS failed_rules
FROM raw_transactions
"""


def dead_letter_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected payments to the dead-letter table, then read and deserialize them."""
    sink = Lakehouse.scratch(spark, "dead-letters").dead_letters
    payments = read_table(spark, data_dir, "raw_transactions").drop("loaded_at")
    sink.append(
        dead_letters.to_dead_letters(quality.validate_payments(payments).invalid),
        "rejected",
    )
    return dead_letters.restore_payments(sink.read()).select(
        "msg_key",
        "msg_value",
        "user_id",
        "amount",
        "merchant_name",
        "event_time",
        metadata_size(),
    )


# msg_value is omitted because its exact JSON formatting is unspecified.
REJECTED_PAYMENTS_SQL = f"""
SELECT transaction_id AS msg_key, user_id, amount, merchant_name, event_time,
    cardinality(metadata)::INTEGER AS metadata_size
FROM raw_transactions WHERE NOT {IS_VALID_SQL}
"""


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the dead letters, then read each message's outcome from the output tables."""
    lake = Lakehouse.scratch(spark, "replay")
    dlq_messages = read_table(spark, data_dir, "dead_letters")
    ingest.replay_dead_letters(dlq_messages, lake.bronze, lake.unrecovered_letters, NOW)
    recovered = lake.bronze.read().withColumn("outcome", F.lit("recovered"))
    unrecovered = messages.parse_json_records(
        lake.unrecovered_letters.read(), F.col("msg_value")
    )
    return recovered.unionByName(unrecovered, allowMissingColumns=True).select(
        "partition_id", "msg_offset", "outcome", *_VALIDATED_FIELDS, "event_date"
    )


_LETTERS_SQL = f"""
letters AS (
    SELECT partition_id, msg_offset, {utc_sql("kafka_ts")} AS kafka_ts, doc, {json_fields_sql()}
    FROM (SELECT *, {json_object_sql("msg_value")} AS doc FROM dead_letters)
)"""

DEAD_LETTER_REPLAY_SQL = f"""
WITH {_LETTERS_SQL}
SELECT partition_id, msg_offset,
    CASE WHEN doc IS NULL THEN 'unreadable' WHEN {IS_VALID_SQL} THEN 'recovered'
        ELSE 'rejected' END AS outcome,
    transaction_id, user_id, amount, event_time,
    CASE WHEN outcome = 'recovered' THEN {EVENT_DATE_SQL} END AS event_date
FROM letters
"""


def dead_letter_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dead letters by day and failure reason, including those a replay would recover."""
    return dead_letters.daily_failure_reasons(
        read_table(spark, data_dir, "dead_letters")
    )


DEAD_LETTER_REASONS_SQL = f"""
WITH {_LETTERS_SQL}
SELECT kafka_ts::DATE AS arrival_date,
    CASE WHEN doc IS NULL THEN 'unreadable' WHEN {IS_VALID_SQL} THEN 'sound'
        ELSE array_to_string(list_where({_RULE_NAMES_SQL}, {_RULE_FAILURES_SQL}), ',')
    END AS reason,
    count(*) AS letter_count, min(kafka_ts) AS first_at, max(kafka_ts) AS last_at
FROM letters GROUP BY 1, 2
"""
