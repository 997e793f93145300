"""Tests that point-in-time features match a brute-force scan, whichever users are hot keys."""

import statistics
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest

from riskloom.operators import known_features
from riskloom.operators.feature_store import FALLBACK_FEATURES
from tests.builders import at, create_df
from tests.comparing import assert_same_records, records

_LOOKUP_SCHEMA = "id int, user_id string, asked_at timestamp"
_PAYMENT_SCHEMA = (
    "user_id string, event_at timestamp, loaded_at timestamp, amount decimal(18,2),"
    " is_international boolean, device_id string, country string"
)


def _generate_lookups_and_payments() -> tuple[list[dict], list[dict]]:
    rng = Random(0)
    user_ids = ["pool"] * 6 + ["a", "b", "c", "", None]
    payments = [
        {
            "user_id": (user_id := rng.choice(user_ids)),
            "event_at": at(days=(day_offset := -rng.randrange(70))),
            "loaded_at": at(days=day_offset + rng.choice([0, 0, 1, 30, 31])),
            "amount": Decimal(rng.randrange(1, 400_000)) / 100
            + (user_id == "c") * 9 * 10**15,
            "is_international": rng.choice([None, False, True]),
            "device_id": rng.choice([None, "", "d1", "d2", "d3"]),
            "country": rng.choice([None, "DE", "FR"]),
        }
        for _ in range(150)
    ]
    lookups = [
        {
            "id": days_ago,
            "user_id": rng.choice([*user_ids, "new"]),
            "asked_at": at(days=-days_ago),
        }
        for days_ago in range(-10, 60)
    ]
    return lookups + lookups[:10], payments


def _expected_features(lookup: dict, payments: list[dict]) -> dict:
    keys = {"id": lookup["id"], "user_id": lookup["user_id"]}
    window_payments = [
        payment
        for payment in payments
        if payment["user_id"] == lookup["user_id"]
        and payment["loaded_at"]
        <= lookup["asked_at"]
        <= payment["event_at"] + timedelta(days=30)
    ]
    if not window_payments:
        return keys | FALLBACK_FEATURES
    amounts = [payment["amount"] for payment in window_payments]
    features = {
        "tx_count_30d": len(window_payments),
        "avg_amount_30d": statistics.mean(amounts).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        ),
        "stddev_amount_30d": (
            statistics.stdev(amounts) if len(window_payments) > 1 else 0
        ),
        "max_amount_30d": max(amounts),
        "unique_devices_30d": len(
            {payment["device_id"] for payment in window_payments} - {None}
        ),
        "unique_countries_30d": len(
            {payment["country"] for payment in window_payments} - {None}
        ),
        "intl_tx_count_30d": sum(
            bool(payment["is_international"]) for payment in window_payments
        ),
        "high_amount_count_30d": sum(amount > 2000 for amount in amounts),
    }
    return keys | {name: float(value) for name, value in features.items()}


@pytest.mark.parametrize(
    ("max_paired_rows", "heavy"),
    [(60, {"pool", None}), (known_features.MAX_PAIRED_ROWS, {None})],
    ids=["pool is heavy", "pool is paired"],
)
def test_running_totals_are_used_only_for_hot_keys(
    spark, monkeypatch, max_paired_rows, heavy
):
    running_total_users = set()
    original_running_totals = known_features.running_totals

    def spy_running_totals(df, deltas_df, *args):
        running_total_users.update(
            row.user_id for row in deltas_df.select("user_id").collect()
        )
        return original_running_totals(df, deltas_df, *args)

    monkeypatch.setattr(known_features, "running_totals", spy_running_totals)
    lookups, payments = _generate_lookups_and_payments()
    lookups_df = create_df(spark, _LOOKUP_SCHEMA, lookups)
    payments_df = create_df(spark, _PAYMENT_SCHEMA, payments)
    actual = known_features.with_point_in_time_features(
        lookups_df, payments_df, "asked_at", max_paired_rows
    )
    assert running_total_users == heavy
    expected = [_expected_features(lookup, payments) for lookup in lookups]
    assert_same_records(records(actual.drop("asked_at")), expected)
