"""Data quality assertions on source payments, staged payments and hourly fraud rates."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import checks, quality
from riskloom.queries.common import (
    NOW,
    NOW_SQL,
    STAGED_SQL,
    bronze_payments,
    staged_payments,
    utc_sql,
)
from riskloom.queries.hours import FRAUD_RATES_SQL, labelled_fraud_rate
from riskloom.sources.files import read_table

_BAD_CURRENCY_SQL = "currency NOT IN ('USD', 'NGN', 'GBP', 'EUR')"
_BAD_DEVICE_SQL = "device_type NOT IN ('mobile', 'web', 'atm', 'pos')"
_IN_FUTURE_SQL = f"event_at > {NOW_SQL} + INTERVAL 1 HOUR"


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source payments with a null transaction id, user id, amount or event time."""
    source_df = read_table(spark, data_dir, "raw_transactions")
    required_cols = checks.REQUIRED_IN_SOURCE
    return checks.find_null_values(
        source_df.select(*required_cols, "kafka_ts"), required_cols
    )


CHECK_NOT_NULL_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, transaction_id, user_id, amount, event_time,
        {utc_sql("kafka_ts")} AS kafka_ts
    FROM raw_transactions WHERE {name} IS NULL""" for name in checks.REQUIRED_IN_SOURCE)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate transaction ids in the staged payments."""
    return checks.find_duplicate_values(
        staged_payments(spark, data_dir), "transaction_id"
    )


_REPEATED_IDS_SQL = """
SELECT transaction_id AS unique_field, count(*) AS n_records
FROM staged GROUP BY ALL HAVING n_records > 1"""

CHECK_UNIQUE_SQL = f"WITH {STAGED_SQL} {_REPEATED_IDS_SQL}"


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return currencies and device types in the staged payments that are not accepted values."""
    return checks.find_unaccepted_values(staged_payments(spark, data_dir))


CHECK_ACCEPTED_VALUES_SQL = f"""
WITH {STAGED_SQL}
SELECT 'currency' AS column_name, currency AS value_field, count(*) AS n_records
FROM staged WHERE {_BAD_CURRENCY_SQL} GROUP BY currency
UNION ALL
SELECT 'device_type', device_type, count(*) FROM staged WHERE {_BAD_DEVICE_SQL} GROUP BY device_type
"""


def check_future_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged payments with an event time more than an hour in the future."""
    return checks.find_future_events(staged_payments(spark, data_dir), NOW)


CHECK_FUTURE_EVENTS_SQL = f"""
WITH {STAGED_SQL}
SELECT transaction_id, event_at, {NOW_SQL} AS checked_at FROM staged WHERE {_IN_FUTURE_SQL}
"""


def check_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours with a confirmed fraud rate above 50%."""
    return checks.find_implausible_fraud_rates(labelled_fraud_rate(spark, data_dir))


CHECK_FRAUD_RATE_SQL = f"""
WITH {FRAUD_RATES_SQL} SELECT hour_bucket, fraud_rate FROM fraud_rates WHERE fraud_rate > 0.5
"""


def check_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether bronze is empty, stale or fresh enough for a refresh."""
    return checks.freshness(bronze_payments(spark, data_dir), NOW)


CHECK_FRESHNESS_SQL = f"""
WITH {STAGED_SQL}
SELECT max(loaded_at) AS last_loaded_at,
    (epoch_us({NOW_SQL}) - epoch_us(last_loaded_at)) / 1e6 AS age_seconds,
    if(age_seconds IS NULL, 'empty', if(age_seconds > 300, 'stale', 'fresh')) AS freshness
FROM staged
"""


def data_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure count for each of the 13 assertions."""
    return checks.assertion_report(
        read_table(spark, data_dir, "raw_transactions"),
        labelled_fraud_rate(spark, data_dir),
        NOW,
        admitted=quality.passes_rules(),
    )


def _null_counts_sql(prefix: str, table: str, columns: tuple[str, ...]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{prefix}_{name}', count(*) - count({name}) FROM {table}"
        for name in columns
    )


STAGED_FAILURES_SQL = f"""
SELECT 'unique_transaction_id' AS check_name, count(*) AS failures FROM ({_REPEATED_IDS_SQL})
UNION ALL SELECT 'accepted_currency', count(DISTINCT currency) FROM staged WHERE {_BAD_CURRENCY_SQL}
UNION ALL
SELECT 'accepted_device_type', count(DISTINCT device_type) FROM staged WHERE {_BAD_DEVICE_SQL}
UNION ALL SELECT 'no_future_events', count(*) FROM staged WHERE {_IN_FUTURE_SQL}
UNION ALL {_null_counts_sql("staged_null", "staged", checks.REQUIRED_IN_STAGED)}"""

DATA_TEST_REPORT_SQL = f"""
WITH {FRAUD_RATES_SQL}
SELECT *, failures > 0 AS should_warn, failures > 0 AS should_error
FROM (
    {STAGED_FAILURES_SQL}
    UNION ALL {_null_counts_sql("source_null", "raw_transactions", checks.REQUIRED_IN_SOURCE)}
    UNION ALL SELECT 'fraud_rate_reasonable', count(*) FROM fraud_rates WHERE fraud_rate > 0.5
)
"""
