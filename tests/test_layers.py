"""Boundary tests for the thresholds in staging, features, risk tiers, assertions and alerts."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from riskloom import schemas
from riskloom.operators import (
    alerts,
    checks,
    history,
    predictions,
    serving_metrics,
    velocity,
)
from riskloom.operators.risk_rules import RiskRules, risk_profiles
from riskloom.operators.silver import enrich
from riskloom.queries.common import bronze_payments
from tests.builders import (
    NOW,
    at,
    bronze,
    make_serving_call,
    collect_column,
    features,
    create_df,
    epoch_millis,
    naive_timestamp,
    staged,
)
from tests.comparing import assert_same_rows, records


def test_staging_casts_and_normalizes_columns(spark):
    raw = {
        "amount": 0.004,
        "currency": "usd ",
        "merchant_name": "\tCAFÉ ",
        "event_time": 1700000000999,
    }
    [row] = records(staged(spark, raw))
    assert (row["amount"], row["currency"], row["merchant_name"]) == (
        Decimal("0.00"),
        "USD ",
        "café",
    )
    assert row["event_at"] == datetime(2023, 11, 14, 22, 13, 20)
    assert row["event_date"] == date(2023, 11, 14)


def test_enrichment_tiers_and_defaults(spark):
    merchants = create_df(
        spark,
        schemas.MERCHANT_SCHEMA,
        [("m1", "Listed", "fuel", "low"), (None, "", "x", "x")],
    )
    payments = staged(
        spark,
        {"amount": 500.004, "is_international": True},
        {"amount": 500.005, "is_international": True},
        {"amount": 2000, "is_international": None, "merchant_id": None},
        {"amount": 2000.01, "merchant_id": "unlisted"},
    )
    rows = enrich(payments, merchants).orderBy("amount").collect()
    assert [row[-4:] for row in rows] == [
        ("fuel", "low", "low", False),
        ("fuel", "low", "medium", True),
        ("unknown", "medium", "medium", False),
        ("unknown", "medium", "high", False),
    ]


def test_lookback_window_has_only_a_lower_bound(spark):
    payments = bronze(
        spark,
        {"event_time": epoch_millis(days=-30, milliseconds=-1), "amount": 99},
        {"event_time": epoch_millis(days=-30), "amount": 0.01},
        {
            "event_time": epoch_millis(days=400),
            "amount": 0.02,
            "device_id": None,
            "country": "de",
        },
        {"user_id": "once"},
    )
    repeat_user, single_tx_user = (
        velocity.user_velocity(payments, NOW).orderBy("user_id").collect()
    )
    assert (repeat_user.tx_count_30d, repeat_user.avg_amount_30d) == (
        2,
        Decimal("0.02"),
    )
    assert (repeat_user.unique_devices_30d, repeat_user.unique_countries_30d) == (1, 1)
    assert single_tx_user.stddev_amount_30d is None


def test_velocity_history_matches_individual_snapshots(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(history, "_TIMES_PER_SCAN", 2)
    payments = bronze_payments(spark, awkward_dir)
    snapshot_times = [NOW, at(days=-7), at(days=-1, seconds=0.5)]
    history_df = history.compute_velocity_history(payments, snapshot_times).cache()
    for as_of in snapshot_times:
        snapshot_df = velocity.user_velocity(
            velocity.filter_loaded_by(payments, as_of), as_of
        )
        assert_same_rows(
            history_df.filter(F.col("feature_updated_at") == as_of), snapshot_df
        )


@pytest.mark.parametrize(
    ("feature", "values", "integer", "fractional"),
    [
        ("unique_countries_30d", [3, 4], "low high", "low high"),
        (
            "unique_devices_30d",
            [2, 3, 5, 6],
            "low medium medium high",
            "low medium medium high",
        ),
        (
            "high_amount_count_30d",
            [2, 3, 5, 6],
            "low medium medium high",
            "low medium medium high",
        ),
        (
            "intl_tx_count_30d",
            [2, 3, 5, 6, 10],
            "low low low low high",
            "low medium medium high high",
        ),
        ("tx_count_30d", [0], "low", "low"),
    ],
)
def test_risk_rules(spark, feature, values, integer, fractional):
    users = features(spark, *({feature: value} for value in values))
    assert collect_column(risk_profiles(users), "risk_tier") == integer.split()
    assert (
        collect_column(risk_profiles(users, RiskRules("fractional")), "risk_tier")
        == fractional.split()
    )


def test_risk_tier_is_assigned_before_score_is_rounded(spark):
    calls = [
        make_serving_call(fraud_probability=value)
        for value in (0.4, 0.7, 0.70004, 0.12345)
    ]
    served = predictions.get_served_calls(
        create_df(spark, schemas.SERVING_CALL_SCHEMA, calls)
    )
    assert predictions.round_for_display(served).select(
        "fraud_probability", "risk_tier"
    ).collect() == [
        (0.4, "low"),
        (0.7, "medium"),
        (0.7, "high"),
        (0.1234, "low"),
    ]


def test_freshness(spark):
    def check_freshness(*overrides):
        return checks.freshness(bronze(spark, *overrides), NOW).first()[1:]

    assert check_freshness() == (None, "empty")
    assert check_freshness({"loaded_at": at(seconds=-300)}) == (300, "fresh")
    assert check_freshness({"loaded_at": at(seconds=-300.5)}) == (300.5, "stale")


def test_assertion_report_counts_failures_for_builtin_and_custom_checks(spark):
    overrides = (
        {"currency": None, "event_time": epoch_millis(hours=1, milliseconds=999)},
        {"currency": "chf", "event_time": epoch_millis(hours=1, seconds=1)},
        {"currency": "CHF", "transaction_id": "t2"},
    )
    payments = staged(spark, *overrides)
    hourly_metrics = create_df(
        spark, "hour_bucket timestamp, fraud_rate double", [(NOW, 0.5), (NOW, 0.51)]
    )
    custom_checks = {
        "small_amounts": payments.filter("amount < 30"),
        "none": payments.limit(0),
    }
    report = checks.assertion_report(
        bronze(spark, *overrides), hourly_metrics, NOW, custom_checks
    ).collect()
    assert len(report) == 15
    assert {row.check_name: row.failures for row in report if row.should_error} == {
        "accepted_currency": 1,
        "no_future_events": 1,
        "unique_transaction_id": 1,
        "fraud_rate_reasonable": 1,
        "small_amounts": 3,
    }


def test_latency_quantiles_are_interpolated_within_bucket_and_capped(spark):
    latencies = [3.0] * 25 + [80.0] * 50 + [400.0] * 20 + [9000.0] * 5
    calls = create_df(
        spark,
        schemas.SERVING_CALL_SCHEMA,
        [make_serving_call(latency_ms=value) for value in latencies],
    )
    assert [row[1:] for row in serving_metrics.latency_quantiles(calls).collect()] == [
        (50, 100, 75, "green"),
        (95, 100, 500, "red"),
        (99, 100, 1000, "red"),
    ]


def test_error_rate_alert_fires_only_above_one_percent(spark):
    at_threshold = [
        make_serving_call(http_status=status) for status in [500, 422] + [200] * 98
    ]
    above_threshold = [
        make_serving_call(http_status=status, predicted_at=NOW)
        for status in [503] + [200] * 98
    ]
    fired_alerts = records(
        alerts.error_rate_alerts(
            create_df(
                spark, schemas.SERVING_CALL_SCHEMA, at_threshold + above_threshold
            )
        )
    )
    assert [alert["window_start"] for alert in fired_alerts] == [naive_timestamp()]


@pytest.mark.parametrize(
    ("hours_before", "fraud_now", "is_raised"),
    [(168, 2, False), (168, 3, True), (169, 3, False)],
)
def test_fraud_spike_alert_fires_above_twice_168_hour_baseline(
    spark, hours_before, fraud_now, is_raised
):
    hourly_metrics = create_df(
        spark,
        "hour_bucket timestamp, tx_count long, fraud_count long, fraud_rate double",
        [
            (at(hours=-hours_before), 30, 1, 1 / 30),
            (NOW, 30, fraud_now, fraud_now / 30),
        ],
    )
    assert alerts.fraud_spike_alerts(hourly_metrics).count() == is_raised
