"""Gold-layer user queries: features, risk profiles and their refresh jobs."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.history import compute_incremental_drift
from riskloom.operators.risk_rules import RiskRules, intl_share, risk_profiles
from riskloom.plans import gold
from riskloom.plans.lakehouse import Lakehouse
from riskloom.queries.common import (
    FEATURES_SQL,
    NOW,
    PROFILES_SQL,
    STAGED_SQL,
    bronze_payments,
    current_features,
    last_midnights,
    past_velocity_sql,
    rule_tier_sql,
    drain_progress,
)
from riskloom.sources.files import stream_table
from riskloom.streaming.live_tables import start_user_risk_stream


def user_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 30-day velocity features for each recently active user."""
    return current_features(spark, data_dir)


USER_VELOCITY_SQL = f"WITH {FEATURES_SQL} SELECT * FROM features"


def user_risk_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recently active user's rule-based risk tier and underlying features."""
    return risk_profiles(current_features(spark, data_dir))


USER_RISK_PROFILES_SQL = f"WITH {PROFILES_SQL} SELECT * FROM profiles"


def user_risk_fractional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each user's risk tier under fractional and integer-truncated international ratios."""
    return current_features(spark, data_dir).select(
        "user_id",
        "tx_count_30d",
        intl_share().alias("intl_ratio"),
        RiskRules(share="fractional").tier().alias("risk_tier"),
        RiskRules(share="integer").tier().alias("integer_tier"),
    )


USER_RISK_FRACTIONAL_SQL = f"""
WITH {FEATURES_SQL}
SELECT user_id, tx_count_30d, intl_tx_count_30d / tx_count_30d AS intl_ratio,
    {rule_tier_sql("intl_ratio")} AS risk_tier, {rule_tier_sql()} AS integer_tier
FROM features
"""


def _incremental_tables_sql(num_refreshes: int) -> str:
    """Build CTEs per daily refresh n: rebuild_n (full), written_n (upserts), stored_n (result)."""
    ctes = [f"stored_0 AS (SELECT * FROM ({past_velocity_sql(NOW)}) WHERE false)"]
    for n, refresh_at in enumerate(last_midnights(num_refreshes), start=1):
        ctes.append(f"""
        rebuild_{n} AS MATERIALIZED ({past_velocity_sql(refresh_at)}),
        written_{n} AS MATERIALIZED (
            SELECT * FROM rebuild_{n}
            WHERE coalesce(last_tx_at > (SELECT max(feature_updated_at) FROM stored_{n - 1}), true)
        ),
        stored_{n} AS MATERIALIZED (
            SELECT * FROM written_{n}
            UNION ALL SELECT * FROM stored_{n - 1} ANTI JOIN written_{n} USING (user_id)
        )""")
    return ", ".join(ctes)


def user_features_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature table after incremental refreshes as of yesterday and now."""
    feature_table = Lakehouse.scratch(spark, "incremental").features
    for refresh_at in last_midnights(2):
        gold.refresh_changed_users(
            bronze_payments(spark, data_dir), feature_table, refresh_at
        )
    return feature_table.read()


USER_FEATURES_INCREMENTAL_SQL = (
    f"WITH {STAGED_SQL}, {_incremental_tables_sql(2)} FROM stored_2"
)


def feature_refresh_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay eight daily incremental feature refreshes and measure drift from a full rebuild."""
    return compute_incremental_drift(
        bronze_payments(spark, data_dir), last_midnights(8)
    )


_DRIFT_ROWS_SQL = " UNION ALL ".join(
    f"""
    SELECT TIMESTAMP '{refresh_at:%Y-%m-%d}' AS refresh_at,
        (SELECT count(*) FROM written_{n}) AS written_users,
        count(kept.user_id) AS stored_users,
        count(*) FILTER (kept.user_id IS NULL) AS missing_users,
        count(*) FILTER (rebuilt.user_id IS NULL) AS lapsed_users,
        count(*) FILTER (kept.tx_count_30d <> rebuilt.tx_count_30d) AS stale_users
    FROM stored_{n} AS kept FULL JOIN rebuild_{n} AS rebuilt ON kept.user_id = rebuilt.user_id"""
    for n, refresh_at in enumerate(last_midnights(8), start=1)
)

FEATURE_REFRESH_REPLAY_SQL = (
    f"WITH {STAGED_SQL}, {_incremental_tables_sql(8)} {_DRIFT_ROWS_SQL}"
)


def risk_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seven days of daily user risk tiers by backfilling six days, then appending today."""
    history = Lakehouse.scratch(spark, "profile-history").profile_history
    bronze = bronze_payments(spark, data_dir)
    snapshot_times = last_midnights(7)
    gold.append_profile_history(bronze, history, snapshot_times[:-1])
    gold.append_profile_history(bronze, history, snapshot_times)
    return history.read().select(
        "feature_updated_at", "user_id", "tx_count_30d", "risk_tier"
    )


RISK_PROFILE_HISTORY_SQL = f"""
WITH {STAGED_SQL}
SELECT feature_updated_at, user_id, tx_count_30d, {rule_tier_sql()} AS risk_tier
FROM ({" UNION ALL ".join(map(past_velocity_sql, last_midnights(7)))})
"""

_STREAMED_COLUMNS = (
    "user_id",
    "tx_count_30d",
    "intl_tx_count_30d",
    "high_amount_count_30d",
    "unique_devices_30d",
    "unique_countries_30d",
    "last_tx_at",
    "risk_tier",
)


def stream_user_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the payments and return each user's final counts and risk tier."""
    lake = Lakehouse.scratch(spark, "user-risk")
    payments = stream_table(spark, data_dir, "raw_transactions")
    progress = drain_progress(lake, "user-risk")
    start_user_risk_stream(
        payments, lake.live_user_risk, progress, NOW
    ).awaitTermination()
    return lake.live_user_risk.read().select(*_STREAMED_COLUMNS)


STREAM_USER_RISK_SQL = (
    f"WITH {PROFILES_SQL} SELECT {', '.join(_STREAMED_COLUMNS)} FROM profiles"
)
