"""Hourly gold aggregates and the jobs that refresh them."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.times import DAY, instant
from riskloom.operators import estimates, hourly
from riskloom.operators.messages import DEAD_LETTER_TOPIC
from riskloom.operators.velocity import filter_loaded_by
from riskloom.plans import gold
from riskloom.plans.chain import run_hourly_pipeline
from riskloom.plans.lakehouse import Lakehouse
from riskloom.queries.common import (
    IS_FRAUD_SQL,
    NOW,
    NOW_SQL,
    STAGED_SQL,
    bronze_payments,
    mean_amount_sql,
    staged_payments,
    drain_progress,
)
from riskloom.session import new_scratch_dir
from riskloom.sources import catalog
from riskloom.sources.files import read_table, stream_table
from riskloom.streaming.live_tables import start_hourly_metrics_stream

_METRICS_SQL = f"""
    date_trunc('hour', event_at) AS hour_bucket, count(*) AS tx_count, sum(amount) AS total_amount,
    {mean_amount_sql()} AS avg_amount,
    count(DISTINCT user_id) AS unique_users, count(DISTINCT merchant_id) AS unique_merchants,
    count(*) FILTER (is_international) AS intl_count,
    count(*) FILTER (amount > 2000) AS high_risk_count"""


def hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, amounts, users, merchants and risk counts per hour over all history."""
    return hourly.hourly_metrics(staged_payments(spark, data_dir))


HOURLY_METRICS_SQL = f"""
WITH {STAGED_SQL} SELECT {_METRICS_SQL}, 0::DOUBLE AS fraud_rate FROM staged GROUP BY hour_bucket
"""


def latest_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics for the latest 24 hourly buckets, most recent first."""
    return hourly.latest_hours(bronze_payments(spark, data_dir), NOW)


LATEST_HOURS_SQL = f"""
WITH {STAGED_SQL}
SELECT *, (row_number() OVER (ORDER BY hour_bucket DESC))::INTEGER AS recency_rank
FROM (SELECT {_METRICS_SQL} FROM staged GROUP BY hour_bucket)
WHERE hour_bucket < {NOW_SQL} QUALIFY recency_rank <= 24
"""

_EARLIER_REFRESH = datetime(2024, 1, 25, 12, 30, tzinfo=UTC)


def hourly_metrics_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert into a week-old hourly table, and mark each hour inserted, updated or unchanged."""
    table = Lakehouse.scratch(spark, "hourly").hourly_metrics
    bronze = bronze_payments(spark, data_dir)
    gold.refresh_hourly_metrics(filter_loaded_by(bronze, _EARLIER_REFRESH), table)
    previous_counts = table.read().select(
        "hour_bucket", F.col("tx_count").alias("count_before")
    )
    gold.refresh_hourly_metrics(bronze, table)
    change_kind = (
        F.when(F.col("count_before").isNull(), "inserted")
        .when(F.col("count_before") == F.col("tx_count"), "unchanged")
        .otherwise("updated")
    )
    return (
        table.read()
        .join(previous_counts, "hour_bucket", "left")
        .withColumn("change_kind", change_kind)
        .drop("fraud_rate", "count_before")
    )


HOURLY_METRICS_UPSERT_SQL = f"""
WITH {STAGED_SQL}
SELECT {_METRICS_SQL},
    CASE WHEN max(loaded_at) <= '2024-01-25 12:30:00' THEN 'unchanged'
        WHEN min(loaded_at) > '2024-01-25 12:30:00' THEN 'inserted'
        ELSE 'updated' END AS change_kind
FROM staged GROUP BY hour_bucket
"""


def stream_hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly streaming aggregation to completion, and return the stored metrics."""
    lake = Lakehouse.scratch(spark, "live-hourly")
    payments = stream_table(spark, data_dir, "raw_transactions")
    config = drain_progress(lake, "hourly")
    start_hourly_metrics_stream(
        payments, lake.live_hourly_metrics, config
    ).awaitTermination()
    return lake.live_hourly_metrics.read().select(
        "hour_bucket",
        "tx_count",
        "total_amount",
        "avg_amount",
        "unique_users",
        "unique_merchants",
        "intl_count",
        "high_risk_count",
    )


STREAM_HOURLY_METRICS_SQL = f"""
WITH {STAGED_SQL} SELECT {_METRICS_SQL} FROM staged GROUP BY hour_bucket
"""


def labelled_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confirmed fraud rate per hour."""
    labels = read_table(spark, data_dir, "fraud_labels")
    return hourly.labelled_fraud_rate(staged_payments(spark, data_dir), labels)


FRAUD_RATES_SQL = f"""{STAGED_SQL},
fraud_rates AS (
    SELECT hour_bucket, count(*) AS tx_count, count(*) FILTER (is_labelled) AS labelled_count,
        count(*) FILTER (is_fraud) AS fraud_count, fraud_count / tx_count AS fraud_rate
    FROM (
        SELECT date_trunc('hour', event_at) AS hour_bucket, {IS_FRAUD_SQL} AS is_fraud,
            transaction_id IN (
                SELECT transaction_id FROM fraud_labels WHERE fraud_labels.is_fraud IS NOT NULL
            ) AS is_labelled
        FROM staged
    )
    GROUP BY hour_bucket
)"""

LABELLED_FRAUD_RATE_SQL = f"WITH {FRAUD_RATES_SQL} SELECT * FROM fraud_rates"


def hourly_distincts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users and merchants per hour."""
    return estimates.hourly_distinct_counts(staged_payments(spark, data_dir))


def feed_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly gold table and dead-letter counts after each of two feed batches.

    Bronze is stored separately from gold, and is registered as a SQL table while still empty.
    """
    lake = Lakehouse(
        spark, new_scratch_dir(spark, "gold"), bronze=new_scratch_dir(spark, "bronze")
    )
    catalog.register_table(lake.bronze, f"bronze_transactions_{uuid.uuid4().hex}")
    feed = read_table(spark, data_dir, "payment_feed")
    is_first_batch = F.col("received_at") < instant(NOW - DAY)

    def process_batch(
        batch_number: int, batch: DataFrame, as_of: datetime
    ) -> DataFrame:
        run_hourly_pipeline(lake, batch, f"delivery-{batch_number}", as_of)
        dlq_messages = lake.messages.read().filter(F.col("topic") == DEAD_LETTER_TOPIC)
        metrics = lake.hourly_metrics.read().drop("fraud_rate")
        return metrics.select(
            F.lit(batch_number).alias("round_no"),
            "*",
            F.lit(dlq_messages.count()).cast("long").alias("refused_count"),
            F.lit(lake.dead_letters.read().count())
            .cast("long")
            .alias("rejected_count"),
        )

    first_snapshot = process_batch(1, feed.filter(is_first_batch), NOW - DAY)
    return first_snapshot.unionByName(
        process_batch(2, feed.filter(~is_first_batch), NOW)
    )
