"""Tests for reports and audits on small inputs with hand-calculated expected results."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from riskloom import schemas
from riskloom.operators import (
    audits,
    broker_metrics,
    dead_letters,
    reports,
    serving_metrics,
)
from riskloom.operators.history import compute_incremental_drift
from riskloom.operators.known_features import with_point_in_time_features
from riskloom.queries.business_dashboard import risk_tier_changes
from tests.builders import (
    NOW,
    make_ingested_payment,
    at,
    bronze,
    make_serving_call,
    make_feature_entry,
    features,
    create_df,
    epoch_millis,
    naive_timestamp,
    staged,
    write_parquet,
)
from tests.comparing import records


def _collect_sorted_rows(df, *columns) -> list[tuple]:
    return sorted(tuple(row.values()) for row in records(df.select(*columns or "*")))


def _make_user_payment(user_id: str, days: float, **overrides) -> dict:
    timestamps = {"event_time": epoch_millis(days=days), "loaded_at": at(days=days)}
    return {"user_id": user_id, **timestamps, **overrides}


def test_tier_changes_compare_first_day_with_previous_day(spark, tmp_path):
    payments = [_make_user_payment("steady", -20), _make_user_payment("lapsing", -36.5)]
    payments += [_make_user_payment("new", -0.5, is_international=True)]
    path = tmp_path / "raw_transactions.parquet"
    write_parquet(
        path,
        schemas.RAW_PAYMENT,
        [make_ingested_payment(**overrides) for overrides in payments],
    )
    unchanged = [(naive_timestamp(days=-days), "low", "low", 1) for days in range(7)]
    transitions = [
        (naive_timestamp(days=-6), "low", "inactive", 1),
        (naive_timestamp(), "inactive", "high", 1),
    ]
    assert _collect_sorted_rows(risk_tier_changes(spark, str(tmp_path))) == sorted(
        unchanged + transitions
    )


def test_rule_tier_precision(spark):
    users = features(spark, {"intl_tx_count_30d": 6}, {"intl_tx_count_30d": 10}, {}, {})
    labelled = users.withColumn("label", F.col("user_id").isin("u0", "u2").cast("int"))
    assert _collect_sorted_rows(reports.rule_tier_precision(labelled)) == [
        ("fractional", "high", 2, 1, 0.5, 0.5),
        ("fractional", "low", 2, 1, 0.5, 0.5),
        ("integer", "high", 1, 0, 0.0, 0.0),
        ("integer", "low", 3, 2, 2 / 3, 1.0),
    ]


def test_dead_letter_reasons_split_at_midnight(spark):
    valid_json = '{"transaction_id": "t", "user_id": "u", "amount": 1, "event_time": 1}'
    payloads = [
        (valid_json, -1),
        (valid_json, 0),
        (valid_json, 5),
        (valid_json.replace(": 1,", ": 0,"), 0),
        ("{", 0),
    ]
    rows = [
        {"msg_value": payload, "kafka_ts": at(seconds=second)}
        for payload, second in payloads
    ]
    reasons = dead_letters.daily_failure_reasons(
        create_df(spark, schemas.DEAD_LETTER_SCHEMA, rows)
    )
    assert _collect_sorted_rows(reasons, "arrival_date", "reason", "letter_count") == [
        (date(2024, 1, 31), "sound", 1),
        (date(2024, 2, 1), "amount_positive", 1),
        (date(2024, 2, 1), "sound", 2),
        (date(2024, 2, 1), "unreadable", 1),
    ]


def test_score_drift_between_single_calls_one_week_apart(spark):
    scores = [(-15, 0.9), (-7, 0.05), (0, 1.0)]
    rows = [
        make_serving_call(predicted_at=at(days=days), fraud_probability=score)
        for days, score in scores
    ]
    drift = _collect_sorted_rows(
        serving_metrics.score_drift(create_df(spark, schemas.SERVING_CALL_SCHEMA, rows))
    )
    # Two score bins swap the proportions 1.5/6 and 0.5/6.
    expected_drift = (1, 1, pytest.approx(math.log(3) / 3), "red")
    assert [row[1:] for row in drift] == [(1, 0, None, None)] * 2 + [expected_drift]


def test_offset_metrics_handle_hour_boundary_duplicates_nulls_and_resets(spark):
    series = [(-15, 100), (0, 130), (0, 130), (15, None), (30, 135), (60, 4)]
    rows = [
        (at(seconds=second), "transactions.dlq", 0, offset) for second, offset in series
    ]
    rows += [(NOW, "transactions.dlq", 1, 0), (NOW, "raw", 0, 7)]
    samples = create_df(spark, schemas.OFFSET_SAMPLE_SCHEMA, rows)
    rates = _collect_sorted_rows(
        broker_metrics.message_rate(samples), "minute_start", "message_count"
    )
    assert rates == [(naive_timestamp(), 35), (naive_timestamp(minutes=1), 4)]
    latest = _collect_sorted_rows(
        broker_metrics.dead_letter_count(samples), "message_count", "band"
    )
    assert latest == [(0, "green"), (4, "red")]
    assert (naive_timestamp(), "transactions.dlq", 130, 2) in _collect_sorted_rows(
        broker_metrics.topic_offsets(samples)
    )
    assert (naive_timestamp(), 3, 2) in _collect_sorted_rows(
        broker_metrics.active_partitions(samples)
    )


def test_lag_band_lower_bounds_are_inclusive(spark):
    lags = [("a", 0, 999), ("a", 0, 999), ("a", 1, None)]
    lags += [("b", 0, 999), ("b", 1, 1), ("c", 0, 10_000)]
    rows = [(NOW, group, "raw", partition, lag) for group, partition, lag in lags]
    samples = create_df(spark, schemas.LAG_SAMPLE_SCHEMA, rows)
    bands = _collect_sorted_rows(
        broker_metrics.consumer_lag(samples), "total_lag", "band"
    )
    assert bands == [(999, "green"), (1_000, "yellow"), (10_000, "red")]
    counts = _collect_sorted_rows(
        broker_metrics.group_partitions(samples), "consumer_group", "partition_count"
    )
    assert counts == [("a", 1), ("b", 2), ("c", 1)]


def test_incremental_table_misses_late_arrivals_and_retains_inactive_users(spark):
    late_arrival = {"loaded_at": at(hours=-1)}
    payments = [
        _make_user_payment("lapsed", -30.5),
        _make_user_payment("stale", -5),
        _make_user_payment("stale", -2, **late_arrival),
    ]
    payments += [
        _make_user_payment("missed", -2, **late_arrival),
        _make_user_payment("fresh", -0.5),
    ]
    drift = compute_incremental_drift(bronze(spark, *payments), [at(days=-1), NOW])
    assert _collect_sorted_rows(drift) == [
        (naive_timestamp(days=-1), 2, 2, 0, 0, 0),
        (naive_timestamp(), 1, 3, 1, 1, 1),
    ]


def test_train_serve_skew_compares_only_unexpired_entries(spark):
    entries = [
        make_feature_entry("u0", tx_count_30d=10.004),
        make_feature_entry("u1", tx_count_30d=4),
        make_feature_entry("u2", NOW),
    ]
    store = create_df(spark, schemas.FEATURE_ENTRY_SCHEMA, entries)
    skew = audits.train_serve_skew(features(spark, {}, {}, {}, {}), store, NOW)
    tx_count_skew = skew.filter("feature_name = 'tx_count_30d'").first()
    assert tx_count_skew[1:] == pytest.approx((2, 1, 7.002, 10, 6))


def test_scoring_coverage_counts_each_transaction_once_on_earliest_date(spark):
    transactions = [("retried", -2), ("retried", -1), ("failed", -2), ("unsent", -2)]
    payments = staged(
        spark,
        *(
            _make_user_payment("ada", days, transaction_id=tx_id)
            for tx_id, days in transactions
        ),
    )
    calls = [("retried", 500), ("retried", 200), ("failed", 503), ("unknown", 200)]
    rows = [
        make_serving_call(transaction_id=tx_id, http_status=status)
        for tx_id, status in calls
    ]
    coverage = audits.scoring_coverage(
        payments, create_df(spark, schemas.SERVING_CALL_SCHEMA, rows)
    )
    assert _collect_sorted_rows(coverage) == [(date(2024, 1, 30), 3, 1, 1, 1, 1 / 3)]


def test_point_in_time_features_include_payment_from_load_until_30_days_old(spark):
    expiring_payment = _make_user_payment(
        "ada", -30, loaded_at=at(microseconds=-70), amount=9e15 + 2, device_id="d2"
    )
    payments = staged(
        spark, _make_user_payment("ada", -3, amount=9e15), expiring_payment
    )
    offsets = [-(4 * 86_400 * 10**6), -71, -70, 0, 1]
    rows = [(offset, "ada", at(microseconds=offset)) for offset in offsets]
    lookups = create_df(spark, "offset long, user_id string, time timestamp", rows)
    result = with_point_in_time_features(lookups, payments, "time").drop(
        "user_id", "time"
    )
    no_payments = (0, 0, 0, 0, 1, 1, 0, 0)
    one_payment = (1, 9e15, 0, 9e15, 1, 1, 0, 1)
    both_payments = (2, 9e15 + 1, pytest.approx(math.sqrt(2)), 9e15 + 2, 2, 1, 0, 2)
    assert [row[1:] for row in _collect_sorted_rows(result)] == [
        no_payments,
        one_payment,
        both_payments,
        both_payments,
        one_payment,
    ]
