"""Queries that ingest payments into the bronze table and read from it."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.money import to_amount, total_amount
from riskloom.functions.times import DAY, WEEK, instant
from riskloom.operators import dead_letters, messages, reports
from riskloom.plans.ingest import ingest_payments
from riskloom.plans.lakehouse import Lakehouse
from riskloom.queries.common import (
    AMOUNT_SQL,
    EVENT_DATE_SQL,
    IS_VALID_SQL,
    NOW,
    PAYMENTS_SQL,
    STAGED_SQL,
    bronze_payments,
    json_fields_sql,
    drain_progress,
)
from riskloom.queries.intake import JSON_MESSAGES_SQL, read_json_topic, metadata_size
from riskloom.schemas import PAYMENT, PAYMENT_WITH_CHANNEL
from riskloom.sources import catalog
from riskloom.sources.files import read_table, stream_table
from riskloom.streaming.ingest import start_ingest_stream


def bronze_ingest_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream and validate the Avro topic, then read each message's outcome from the sinks."""
    return _ingest_topic(spark, data_dir, messages.RAW_TOPIC, "avro")


def bronze_ingest_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream and validate the JSON topic, then read each message's outcome from the sinks."""
    return _ingest_topic(spark, data_dir, messages.JSON_TOPIC, "json")


BRONZE_INGEST_JSON_SQL = f"""
WITH {JSON_MESSAGES_SQL}
SELECT partition_id, msg_offset,
    CASE WHEN doc IS NULL THEN 'undecodable' WHEN {IS_VALID_SQL} THEN 'bronze'
        ELSE 'rejected' END AS outcome,
    transaction_id, user_id, amount, merchant_name, device_type, event_time, is_international,
    cardinality(metadata)::INTEGER AS metadata_size,
    CASE WHEN outcome = 'bronze' THEN {EVENT_DATE_SQL} END AS event_date
FROM (SELECT *, {json_fields_sql()} FROM json_messages)
"""


def _ingest_topic(
    spark: SparkSession,
    data_dir: str,
    topic: str,
    payload_format: messages.PayloadFormat,
) -> DataFrame:
    lake = Lakehouse.scratch(spark, "ingest")
    stream = stream_table(spark, data_dir, "raw_messages").filter(
        F.col("topic") == topic
    )
    payments = messages.decode_payments(stream, payload_format)
    config = drain_progress(lake, "ingest")
    start_ingest_stream(
        payments, lake.bronze, lake.dead_letters, config, lambda: NOW
    ).awaitTermination()

    is_undecodable = F.col("reason") == dead_letters.UNDECODABLE
    ingested = lake.bronze.read().withColumn("outcome", F.lit("bronze"))
    rejected = dead_letters.restore_payments(lake.dead_letters.read()).withColumn(
        "outcome", F.when(is_undecodable, "undecodable").otherwise("rejected")
    )
    return ingested.unionByName(rejected, allowMissingColumns=True).select(
        "partition_id",
        "msg_offset",
        "outcome",
        "transaction_id",
        "user_id",
        "amount",
        "merchant_name",
        "device_type",
        "event_time",
        "is_international",
        metadata_size(),
        "event_date",
    )


def stream_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream payments into bronze, partitioned by event date, and count late arrivals."""
    lake = Lakehouse.scratch(spark, "late-arrivals")
    payments = stream_table(spark, data_dir, "raw_transactions")
    config = drain_progress(lake, "ingest")
    start_ingest_stream(
        payments, lake.bronze, lake.dead_letters, config, lambda: NOW
    ).awaitTermination()
    return reports.late_arrivals(lake.bronze.read())


STREAM_LATE_ARRIVALS_SQL = f"""
WITH {PAYMENTS_SQL}
SELECT event_date, count(*) AS tx_count, count(*) FILTER (delay > 600000) AS late_count,
    count(*) FILTER (kafka_ts::DATE > event_date) AS later_day_count, max(delay) AS max_delay_ms
FROM (SELECT *, epoch_us(kafka_ts) // 1000 - event_time AS delay FROM payments)
GROUP BY event_date
"""


def bronze_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill bronze as of a week ago and now, retry the last load, and summarize by date."""
    lake = Lakehouse.scratch(spark, "backfill")
    payments = read_table(spark, data_dir, "raw_transactions").drop("loaded_at")
    is_older = F.col("kafka_ts") < instant(NOW - WEEK)
    ingest_payments(
        payments.filter(is_older), lake.bronze, lake.dead_letters, "older", NOW - WEEK
    )
    for _ in range(2):
        ingest_payments(
            payments.filter(~is_older), lake.bronze, lake.dead_letters, "last-week", NOW
        )
    return (
        lake.bronze.read()
        .groupBy("event_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("transaction_id").alias("id_count"),
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )


BRONZE_BACKFILL_SQL = f"""
WITH {PAYMENTS_SQL},
stamped AS (
    SELECT *, if(kafka_ts < '2024-01-25', '2024-01-25', '2024-02-01')::TIMESTAMP AS stamp
    FROM payments
)
SELECT event_date, count(*) AS row_count, count(DISTINCT transaction_id) AS id_count,
    min(event_time) AS first_event_time, max(event_time) AS last_event_time,
    min(stamp) AS first_loaded_at, max(stamp) AS last_loaded_at
FROM stamped GROUP BY event_date
"""


def bronze_schema_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest JSON across the schema change adding ``channel``; return daily totals per channel."""
    lake = Lakehouse.scratch(spark, "schema-merge")
    is_old_schema = F.col("kafka_ts") < instant(NOW - 3 * DAY)
    for load_id, period_filter, schema in (
        ("without-channel", is_old_schema, PAYMENT),
        ("with-channel", ~is_old_schema, PAYMENT_WITH_CHANNEL),
    ):
        payments = messages.decode_payments(
            read_json_topic(spark, data_dir).filter(period_filter), "json", schema
        )
        ingest_payments(payments, lake.bronze, lake.dead_letters, load_id, NOW)
    merged = lake.bronze.read()
    channel = (
        F.col("channel") if "channel" in merged.columns else F.lit(None).cast("string")
    )
    return (
        merged.withColumn("amount", to_amount())
        .groupBy("event_date", channel.alias("channel"))
        .agg(F.count("*").alias("tx_count"), total_amount().alias("total_amount"))
    )


BRONZE_SCHEMA_MERGE_SQL = f"""
WITH {JSON_MESSAGES_SQL}
SELECT {EVENT_DATE_SQL} AS event_date, if(kafka_ts < '2024-01-29', NULL, channel) AS channel,
    count(*) AS tx_count, sum({AMOUNT_SQL}) AS total_amount
FROM (SELECT kafka_ts, {json_fields_sql(PAYMENT_WITH_CHANNEL)} FROM json_messages)
WHERE {IS_VALID_SQL}
GROUP BY 1, 2
"""


def bronze_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register bronze as a SQL table, and aggregate the last seven days by date and currency."""
    bronze = Lakehouse.scratch(spark, "table-scan").bronze
    bronze.append(bronze_payments(spark, data_dir), "history")
    table_name = f"bronze_transactions_{uuid.uuid4().hex}"
    catalog.register_table(bronze, table_name)
    return spark.sql(
        """
        SELECT event_date, CAST(upper(currency COLLATE UNICODE) AS STRING) AS currency,
            count(*) AS tx_count, sum(CAST(amount AS DECIMAL(38, 2))) AS total_amount,
            count(DISTINCT user_id) AS unique_users
        FROM IDENTIFIER(:table)
        WHERE event_date BETWEEN :first AND :last
        GROUP BY ALL
        """,
        {"table": table_name, "first": (NOW - WEEK).date(), "last": (NOW - DAY).date()},
    )


BRONZE_TABLE_SCAN_SQL = f"""
WITH {STAGED_SQL}
SELECT event_date, currency, count(*) AS tx_count, sum(amount) AS total_amount,
    count(DISTINCT user_id) AS unique_users
FROM staged WHERE event_date BETWEEN '2024-01-25' AND '2024-01-31' GROUP BY ALL
"""
