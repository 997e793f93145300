import json
from datetime import timedelta

import pytest

from riskloom import schemas
from riskloom.operators import checks, feature_store
from riskloom.operators.hourly import hourly_metrics
from riskloom.operators.velocity import FEATURES
from riskloom.plans import gold
from riskloom.plans.assertions import run_assertions
from riskloom.plans.refresh import StaleBronzeError, RefreshOutcome, refresh
from tests.builders import (
    NOW,
    at,
    bronze,
    collect_column,
    make_feature_entry,
    create_df,
    epoch_millis,
    make_score_request,
    naive_timestamp,
    staged,
)
from tests.comparing import assert_same_rows, records

VALID_PAYMENT_OVERRIDES = (
    {},
    {"transaction_id": "t2", "user_id": "bo", "amount": 3000, "is_international": True},
)


@pytest.fixture
def merchants(spark):
    return create_df(
        spark, schemas.MERCHANT_SCHEMA, [("m1", "Listed twice", "fuel", "low")] * 2
    )


def test_successful_refresh_builds_all_layers_and_exports_features(
    spark, lake, merchants
):
    assert refresh(
        lake, bronze(spark, *VALID_PAYMENT_OVERRIDES), merchants, NOW
    ) == RefreshOutcome([], 2)
    tiers_df = spark.sql(
        "SELECT user_id, risk_tier, tx_count_30d FROM gold_risk_profiles"
    )
    assert sorted(tiers_df.collect()) == [("ada", "low", 1), ("bo", "high", 1)]
    assert spark.table("silver_enriched").count() == 4
    assert collect_column(lake.hourly_metrics.read(), "tx_count") == [2]
    assert collect_column(lake.assertion_report.read(), "failures") == [0] * 13
    assert lake.feature_store.read().count() == 2


def test_refresh_is_idempotent_when_retried_after_failure(
    spark, lake, merchants, monkeypatch
):
    refresh(lake, bronze(spark, *VALID_PAYMENT_OVERRIDES), merchants, NOW)
    snapshots = {
        name: table.read() for name, table in lake.tables().items() if table.folders()
    }

    def fail_upsert(df, retain):
        raise ConnectionError("the job was stopped")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(lake.risk_profiles, "upsert", fail_upsert)
        refresh(lake, bronze(spark, *VALID_PAYMENT_OVERRIDES), merchants, NOW)
    refresh(lake, bronze(spark, *VALID_PAYMENT_OVERRIDES), merchants, NOW)
    for name, expected_df in snapshots.items():
        assert_same_rows(lake.tables()[name].read(), expected_df)


def test_inactive_user_expires_from_gold_and_feature_store(spark, lake, merchants):
    later_payment = {
        "transaction_id": "t3",
        "event_time": epoch_millis(days=39),
        "loaded_at": at(days=40),
    }
    refresh(lake, bronze(spark, *VALID_PAYMENT_OVERRIDES), merchants, NOW)
    refresh(
        lake,
        bronze(spark, *VALID_PAYMENT_OVERRIDES, later_payment),
        merchants,
        at(days=40),
    )
    for table in (lake.features, lake.risk_profiles):
        assert table.read().select("user_id", "tx_count_30d").collect() == [("ada", 1)]
    inactive_user_request = make_score_request(1, user_id="bo", received_at=at(days=40))
    requests_df = create_df(
        spark, schemas.SCORE_REQUEST_SCHEMA, [inactive_user_request]
    )
    features_df = feature_store.lookup_features(requests_df, lake.feature_store.read())
    assert collect_column(features_df, "feature_source") == ["fallback"]


def test_assertions_cover_full_history_but_recompute_only_changed_dates(
    spark, lake, monkeypatch
):
    hourly_df = hourly_metrics(staged(spark))
    checked_ids = []

    def get_failure_counts(overrides, as_of):
        run_assertions(lake, bronze(spark, *overrides), hourly_df, as_of)
        report = lake.assertion_report.read().collect()
        return {row.check_name: row.failures for row in report if row.should_error}

    def spy_row_tallies(source_df, *args, original=checks.row_tallies):
        checked_ids.append(sorted(collect_column(source_df, "transaction_id")))
        return original(source_df, *args)

    monkeypatch.setattr(checks, "row_tallies", spy_row_tallies)
    history = [
        {
            "transaction_id": "old",
            "event_time": epoch_millis(days=-9),
            "currency": "xxx",
        },
        {"transaction_id": "early", "event_time": epoch_millis(hours=5)},
    ]
    duplicate = {
        "transaction_id": "old",
        "event_time": epoch_millis(days=-2),
        "currency": "XXX",
    }
    assert get_failure_counts(history, NOW) == {
        "accepted_currency": 1,
        "no_future_events": 1,
    }
    for _ in range(2):
        failure_counts = get_failure_counts([*history, duplicate], at(days=3))
        assert failure_counts == {"accepted_currency": 1, "unique_transaction_id": 1}
    assert checked_ids == [["early", "old"]] * 2


def test_failed_assertions_block_export_but_not_gold_refresh(spark, lake, merchants):
    outcome = refresh(lake, bronze(spark, {}, {}), merchants, NOW)
    assert outcome == RefreshOutcome(["unique_transaction_id"], None)
    assert lake.features.exists() and not lake.feature_store.exists()


@pytest.mark.parametrize(
    "changes", [(), ({"loaded_at": at(minutes=-6)},)], ids=["empty", "stale"]
)
def test_refresh_writes_nothing_when_bronze_is_empty_or_stale(
    spark, lake, merchants, changes
):
    with pytest.raises(StaleBronzeError):
        refresh(lake, bronze(spark, *changes), merchants, NOW)
    assert not any(table.folders() for table in lake.tables().values())


@pytest.mark.parametrize(
    "limit", [gold.MAX_BROADCAST_BYTES, -1], ids=["broadcast", "too many"]
)
def test_incremental_refresh_updates_only_users_with_new_payments(
    spark, lake, monkeypatch, limit
):
    monkeypatch.setattr(gold, "MAX_BROADCAST_BYTES", limit)
    old_payment = {"event_time": epoch_millis(days=-3), "loaded_at": at(days=-3)}
    payments_df = bronze(
        spark,
        old_payment,
        {"event_time": epoch_millis(days=-1, seconds=1)},
        old_payment | {"user_id": "late"},
        {"user_id": "late", "event_time": epoch_millis(days=-1)},
    )
    for as_of in (at(days=-9), at(days=-1), NOW, NOW):
        gold.refresh_changed_users(payments_df, lake.features, as_of)
    stored_rows = records(lake.features.read().orderBy("user_id"))
    assert [
        (row["tx_count_30d"], row["feature_updated_at"]) for row in stored_rows
    ] == [
        (2, naive_timestamp()),
        (1, naive_timestamp(days=-1)),
    ]


def test_hourly_refresh_includes_late_payments_regardless_of_load_time(spark, lake):
    initial_payments = [
        {"event_time": epoch_millis(days=-5)},
        {"event_time": epoch_millis(days=-2)},
    ]
    late_payment = {
        "event_time": epoch_millis(days=-5),
        "user_id": "bo",
        "loaded_at": at(days=-4),
    }
    gold.refresh_hourly_metrics(bronze(spark, *initial_payments), lake.hourly_metrics)
    gold.refresh_hourly_metrics(
        bronze(spark, *initial_payments, late_payment, {}), lake.hourly_metrics
    )
    assert_same_rows(
        lake.hourly_metrics.read(),
        hourly_metrics(staged(spark, *initial_payments, late_payment, {})),
    )

    versions = lake.hourly_metrics.folders()
    gold.refresh_hourly_metrics(
        bronze(spark, *initial_payments, late_payment, {}), lake.hourly_metrics
    )
    assert lake.hourly_metrics.folders() == versions


def test_profile_history_append_is_idempotent(spark, lake):
    payments_df = bronze(
        spark, {"event_time": epoch_millis(days=-9), "loaded_at": at(days=-9)}
    )
    for days in ([-2, 0], [0], [-2, -1, 0], [-1]):
        gold.append_profile_history(
            payments_df, lake.profile_history, [at(days=day) for day in days]
        )
    update_times = sorted(
        row["feature_updated_at"] for row in records(lake.profile_history.read())
    )
    assert update_times == [
        naive_timestamp(days=-2),
        naive_timestamp(days=-1),
        naive_timestamp(),
    ]


def test_export_upserts_entries_and_drops_expired_ones(spark, lake):
    initial_entries = [
        make_feature_entry("ada"),
        make_feature_entry("kept", at(seconds=1)),
        make_feature_entry("expired", NOW),
    ]
    lake.feature_store.replace(
        create_df(spark, schemas.FEATURE_ENTRY_SCHEMA, initial_entries)
    )
    gold.refresh_changed_users(bronze(spark, {}), lake.features, NOW)
    for _ in range(2):
        assert (
            gold.export_features(
                lake.features, lake.feature_store, NOW, timedelta(hours=1)
            )
            == 1
        )
    updated, unchanged = records(lake.feature_store.read().orderBy("cache_key"))
    assert (updated["cache_key"], updated["expires_at"]) == (
        "user_features:ada",
        naive_timestamp(hours=1),
    )
    assert json.loads(updated["cache_value"]) == dict(
        zip(FEATURES, [1, 25, 0, 25, 1, 1, 0, 0])
    )
    assert unchanged["cache_value"] == initial_entries[1]["cache_value"]


def test_lookup_distinguishes_null_feature_from_missing_user(spark):
    entries = [
        make_feature_entry("stored", unique_devices_30d=None),
        make_feature_entry("expired", at(minutes=1)),
    ]
    users = ["stored", "expired", "missing"]
    requests_df = create_df(
        spark,
        schemas.SCORE_REQUEST_SCHEMA,
        [make_score_request(1, user_id=user) for user in users],
    )

    def get_features_by_user(store_df):
        rows = feature_store.lookup_features(requests_df, store_df).collect()
        return {
            row.user_id: (row.feature_source, *(row[name] for name in FEATURES))
            for row in rows
        }

    fallbacks = dict.fromkeys(users, ("fallback", 0, 0, 0, 0, 1, 1, 0, 0))
    assert get_features_by_user(None) == fallbacks
    assert get_features_by_user(
        create_df(spark, schemas.FEATURE_ENTRY_SCHEMA, entries)
    ) == fallbacks | {"stored": ("cache", 1, 1, 1, 1, 0, 1, 1, 1)}
