"""Refresh the gold tables and the online feature store."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.times import EPOCH, MICROSECOND, as_utc, instant, utc_date
from riskloom.operators import feature_store, velocity
from riskloom.operators.history import compute_velocity_history
from riskloom.operators.hourly import hourly_metrics
from riskloom.operators.keyed import upsert
from riskloom.operators.risk_rules import RiskRules, risk_profiles
from riskloom.operators.silver import stage
from riskloom.sources.tables import AppendTable, SnapshotTable

MAX_BROADCAST_BYTES = 64 * 2**20

_BYTES_PER_HASHED_ROW = 64


def refresh_users(
    bronze: DataFrame,
    features_table: SnapshotTable,
    profiles_table: SnapshotTable,
    as_of: datetime,
    rules: RiskRules = RiskRules(),
) -> None:
    """Upsert features and risk profiles for users active in the lookback window; drop the rest."""
    is_active = F.col("last_tx_at") >= instant(as_utc(as_of) - velocity.LOOKBACK)
    features_table.upsert(velocity.user_velocity(bronze, as_of), retain=is_active)
    profiles_table.upsert(risk_profiles(features_table.read(), rules), retain=is_active)


def refresh_changed_users(
    bronze: DataFrame, features_table: SnapshotTable, as_of: datetime
) -> None:
    """Incrementally upsert features for users with payments since the last refresh.

    Late-arriving payments do not trigger an update and inactive users keep stale values.
    :func:`riskloom.operators.history.compute_incremental_drift` measures the resulting drift.
    """
    payments = velocity.filter_loaded_by(bronze, as_of)
    high_water_mark = _get_last_refresh_time(features_table)
    if high_water_mark is None:
        features_table.upsert(velocity.user_velocity(payments, as_of))
        return
    # If the changed users fit in a broadcast, aggregate only their payments. Otherwise,
    # aggregating all users is cheaper than shuffling the payments for a join.
    changed_users = (
        velocity.filter_paid_since(payments, high_water_mark)
        .select("user_id")
        .distinct()
    )
    if _estimate_bytes(changed_users, "user_id") <= MAX_BROADCAST_BYTES:
        payments = payments.join(F.broadcast(changed_users), "user_id", "left_semi")
    current_features = velocity.user_velocity(payments, as_of)
    features_table.upsert(
        current_features.filter(F.col("last_tx_at") > instant(high_water_mark))
    )


def _get_last_refresh_time(features_table: SnapshotTable) -> datetime | None:
    if not features_table.exists():
        return None
    micros = (
        features_table.read().agg(F.max(F.unix_micros("feature_updated_at"))).first()[0]
    )
    return None if micros is None else EPOCH + micros * MICROSECOND


def _estimate_bytes(keys: DataFrame, key_col: str) -> int:
    return (
        keys.agg(F.sum(F.octet_length(key_col) + _BYTES_PER_HASHED_ROW)).first()[0] or 0
    )


def refresh_hourly_metrics(bronze: DataFrame, hourly_table: SnapshotTable) -> None:
    """Recompute hourly metrics for the date partitions that have new payments.

    Bronze is append-only, so a date is stale when its row count exceeds its stored ``tx_count``
    total. Counting reads only file footers, and unlike a high-water mark it cannot miss a load
    that was still being written during the last refresh.
    """
    if hourly_table.exists():
        stored_by_date = hourly_table.read().groupBy(
            utc_date("hour_bucket").alias("event_date")
        )
        mismatched_counts = (
            bronze.groupBy("event_date")
            .count()
            .subtract(stored_by_date.agg(F.sum("tx_count")))
        )
        stale_dates = [row.event_date for row in mismatched_counts.collect()]
        if not stale_dates:
            return
        bronze = bronze.filter(F.col("event_date").isin(stale_dates))
    hourly_table.upsert(hourly_metrics(stage(bronze)))


def append_profile_history(
    bronze: DataFrame,
    history_table: AppendTable,
    refresh_times: Sequence[datetime],
    rules: RiskRules = RiskRules(),
) -> None:
    """Append the risk profiles as of each refresh time missing from the history table.

    All missing refreshes are backfilled in a single scan of bronze.
    """
    times_by_micros = {
        (as_utc(time) - EPOCH) // MICROSECOND: time for time in refresh_times
    }
    refreshed_at = F.col("feature_updated_at")
    existing_profiles = history_table.read().filter(
        refreshed_at.isin([instant(time) for time in refresh_times])
    )
    existing_refreshes = (
        existing_profiles.select(F.unix_micros(refreshed_at)).distinct().collect()
    )
    missing_micros = sorted(
        times_by_micros.keys() - {micros for (micros,) in existing_refreshes}
    )
    if missing_micros:
        features = compute_velocity_history(
            bronze, [times_by_micros[micros] for micros in missing_micros]
        )
        history_table.append(
            risk_profiles(features, rules),
            f"refresh-{missing_micros[0]}-{missing_micros[-1]}",
        )


def export_features(
    features_table: SnapshotTable,
    store: SnapshotTable,
    as_of: datetime,
    time_to_live: timedelta = feature_store.TIME_TO_LIVE,
) -> int:
    """Upsert all user features into the store, drop expired entries, and return the user count."""
    features = features_table.read()
    entries = feature_store.to_store_entries(features, as_of, time_to_live)
    if store.exists():
        unexpired_entries = store.read().filter(
            feature_store.is_unexpired(instant(as_of))
        )
        entries = upsert(unexpired_entries, entries, "cache_key")
    store.replace(entries)
    return features.count()
