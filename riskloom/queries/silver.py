"""Silver-layer payment queries: staging, enrichment and rolling window aggregates."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import trailing
from riskloom.operators.silver import enrich
from riskloom.plans.lakehouse import Lakehouse
from riskloom.queries.common import (
    STAGED_SQL,
    mean_amount_sql,
    staged_payments,
    drain_progress,
)
from riskloom.sources.files import read_table, stream_table
from riskloom.streaming.ingest import start_enrichment_stream


def stage_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid payments with their columns cast and normalized."""
    return staged_payments(spark, data_dir)


STAGE_TRANSACTIONS_SQL = f"WITH {STAGED_SQL} SELECT * FROM staged"


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich staged payments with merchant details, an amount tier and the high-risk flag."""
    return enrich(
        staged_payments(spark, data_dir), read_table(spark, data_dir, "merchants")
    )


ENRICHED_SQL = f"""{STAGED_SQL},
enriched AS (
    SELECT staged.*,
        coalesce(category, 'unknown') AS merchant_category,
        coalesce(risk_tier, 'medium') AS merchant_risk_tier,
        if(amount > 2000, 'high', if(amount > 500, 'medium', 'low')) AS amount_risk_tier,
        is_international IS TRUE AND amount > 500 AS is_high_risk_international
    FROM staged LEFT JOIN merchants USING (merchant_id)
)"""

ENRICH_TRANSACTIONS_SQL = f"WITH {ENRICHED_SQL} SELECT * FROM enriched"

_STREAMED_COLUMNS = (
    "transaction_id",
    "user_id",
    "merchant_id",
    "amount",
    "currency",
    "event_at",
    "merchant_category",
    "merchant_risk_tier",
    "amount_risk_tier",
    "is_high_risk_international",
)


def stream_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the payment enrichment stream and return the main columns from its sink."""
    lake = Lakehouse.scratch(spark, "enrich")
    start_enrichment_stream(
        stream_table(spark, data_dir, "raw_transactions"),
        lambda: read_table(spark, data_dir, "merchants"),
        lake.enriched_stream,
        drain_progress(lake, "enrich"),
    ).awaitTermination()
    return lake.enriched_stream.read().select(*_STREAMED_COLUMNS)


STREAM_ENRICH_SQL = (
    f"WITH {ENRICHED_SQL} SELECT {', '.join(_STREAMED_COLUMNS)} FROM enriched"
)


def rolling_user_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment with its user's rolling 30-day count and amount statistics."""
    payments = staged_payments(spark, data_dir)
    return trailing.with_user_amount_stats(
        payments.select("transaction_id", "user_id", "event_at", "amount")
    )


ROLLING_USER_AMOUNTS_SQL = f"""
WITH {STAGED_SQL}
SELECT transaction_id, user_id, event_at, amount,
    count(*) OVER frame AS tx_count_30d,
    sum(amount) OVER frame AS sum_amount_30d,
    {mean_amount_sql("sum_amount_30d", "tx_count_30d")} AS avg_amount_30d,
    min(amount) OVER frame AS min_amount_30d,
    max(amount) OVER frame AS max_amount_30d,
    stddev_samp(amount) OVER frame AS stddev_amount_30d
FROM staged
WINDOW frame AS (PARTITION BY user_id ORDER BY event_at RANGE INTERVAL 30 DAYS PRECEDING)
"""


def rolling_user_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment with its user's rolling 30-day distinct device and country counts."""
    return trailing.with_user_distinct_counts(staged_payments(spark, data_dir)).select(
        "transaction_id",
        "user_id",
        "event_at",
        "unique_devices_30d",
        "unique_countries_30d",
    )


ROLLING_USER_SPREAD_SQL = f"""
WITH {STAGED_SQL}
SELECT transaction_id, user_id, event_at,
    count(DISTINCT device_id) OVER frame AS unique_devices_30d,
    count(DISTINCT country) OVER frame AS unique_countries_30d
FROM staged
WINDOW frame AS (PARTITION BY user_id ORDER BY event_at RANGE INTERVAL 30 DAYS PRECEDING)
"""


def rolling_merchant_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment with its merchant's rolling 7-day count and total amount."""
    payments = staged_payments(spark, data_dir)
    return trailing.with_merchant_volume(
        payments.select("transaction_id", "merchant_id", "event_at", "amount")
    )


ROLLING_MERCHANT_VOLUME_SQL = f"""
WITH {STAGED_SQL}
SELECT transaction_id, merchant_id, event_at, amount,
    count(*) OVER frame AS tx_count_7d, sum(amount) OVER frame AS sum_amount_7d
FROM staged
WINDOW frame AS (PARTITION BY merchant_id ORDER BY event_at RANGE INTERVAL 7 DAYS PRECEDING)
"""
