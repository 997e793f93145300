"""Tests comparing sketch-based approximate aggregates with exact results."""

import math

import pytest
from pyspark.sql import functions as F

from riskloom.operators import estimates
from riskloom.queries.broker_dashboard import ingest_delay_approx
from riskloom.queries.business_dashboard import active_users_approx
from riskloom.queries.common import CALLS_SQL, PAYMENTS_SQL
from riskloom.queries.hours import HOURLY_METRICS_SQL, hourly_distincts_approx
from riskloom.queries.serving_dashboard import latency_quantiles_approx
from tests.builders import NOW
from tests.comparing import records, run_sql


def _pair_with_exact_results(approx_df, sql, data_dir):
    key = approx_df.columns[0]
    approx_rows, exact_rows = (
        sorted(rows, key=lambda row: row[key])
        for rows in (records(approx_df), run_sql(sql, data_dir))
    )
    assert [row[key] for row in approx_rows] == [row[key] for row in exact_rows] != []
    return zip(approx_rows, exact_rows)


def _assert_percentiles(row, sorted_values):
    count = len(sorted_values)
    for column, quantile in {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}.items():
        min_rank = max(math.floor((quantile - 0.005) * count), 1)
        max_rank = min(math.ceil((quantile + 0.005) * count) + 1, count)
        assert sorted_values[min_rank - 1] <= row[column] <= sorted_values[max_rank - 1]


def test_hourly_distinct_counts(spark, data_dir):
    for row, exact in _pair_with_exact_results(
        hourly_distincts_approx(spark, data_dir), HOURLY_METRICS_SQL, data_dir
    ):
        assert row["tx_count"] == exact["tx_count"]
        assert row["approx_users"] == pytest.approx(exact["unique_users"], rel=0.03)
        assert row["approx_merchants"] == pytest.approx(
            exact["unique_merchants"], rel=0.03
        )


def test_hourly_distinct_counts_within_tolerance_at_high_cardinality(spark):
    payments = spark.range(600_000).select(
        F.lit(NOW).alias("event_at"),
        (F.col("id") % 400_000).cast("string").alias("user_id"),
        F.lit(None).cast("string").alias("merchant_id"),
    )
    counts = estimates.hourly_distinct_counts(payments).first()
    assert counts.approx_users == pytest.approx(400_000, rel=0.03)
    assert counts.approx_merchants == 0


def test_active_users(spark, data_dir):
    sql = f"""
    WITH {PAYMENTS_SQL}
    SELECT event_date, count(*) AS tx_count, count(DISTINCT user_id) AS today, (
        SELECT count(DISTINCT user_id) FROM payments AS other
        WHERE payments.event_date - other.event_date BETWEEN 0 AND 29
    ) AS lately
    FROM payments GROUP BY event_date"""
    for row, exact in _pair_with_exact_results(
        active_users_approx(spark, data_dir), sql, data_dir
    ):
        assert row["tx_count"] == exact["tx_count"]
        assert row["approx_users_1d"] == pytest.approx(exact["today"], rel=0.03)
        assert row["approx_users_30d"] == pytest.approx(exact["lately"], rel=0.03)


def test_daily_latency(spark, data_dir):
    sql = f"""
    WITH {CALLS_SQL}
    SELECT predicted_at::DATE AS call_date, list_sort(list(latency_ms)) AS timings
    FROM served WHERE isfinite(latency_ms) AND latency_ms >= 0 GROUP BY ALL"""
    for row, exact in _pair_with_exact_results(
        latency_quantiles_approx(spark, data_dir), sql, data_dir
    ):
        assert (row["call_count"], row["max_ms"]) == (
            len(exact["timings"]),
            exact["timings"][-1],
        )
        _assert_percentiles(row, exact["timings"])


def test_daily_ingest_delay(spark, data_dir):
    sql = f"""
    WITH {PAYMENTS_SQL}
    SELECT loaded_at::DATE AS load_date,
        list_sort(list(epoch_us(loaded_at) // 1000 - event_time)) AS delays
    FROM payments GROUP BY ALL"""
    for row, exact in _pair_with_exact_results(
        ingest_delay_approx(spark, data_dir), sql, data_dir
    ):
        assert row["tx_count"] == len(exact["delays"])
        assert row["on_time_count"] == sum(delay < 10_000 for delay in exact["delays"])
        _assert_percentiles(row, exact["delays"])
