"""Reports and alerts for business and fraud analysts."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.functions.times import WEEK
from riskloom.operators import alerts, estimates, reports
from riskloom.operators.history import compute_velocity_history
from riskloom.operators.keyed import conform_to_schema
from riskloom.operators.risk_rules import risk_profiles
from riskloom.operators.velocity import filter_loaded_by
from riskloom.plans.dashboards import LakeView, publish_reports
from riskloom.plans.lakehouse import Lakehouse
from riskloom.plans.refresh import refresh
from riskloom.queries.common import (
    IS_FRAUD_SQL,
    NOW,
    NOW_SQL,
    PROFILES_SQL,
    STAGED_SQL,
    bronze_payments,
    last_midnights,
    mean_amount_sql,
    past_velocity_sql,
    rule_tier_sql,
    staged_payments,
)
from riskloom.queries.hours import FRAUD_RATES_SQL, hourly_metrics, labelled_fraud_rate
from riskloom.queries.silver import ENRICHED_SQL, enrich_transactions
from riskloom.queries.training import CONFIRMED_LABELS_SQL, labelled_features
from riskloom.queries.users import USER_RISK_FRACTIONAL_SQL, user_risk_profiles
from riskloom.sources.files import read_table


def transaction_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily payment volume, amount and international share."""
    return reports.transaction_overview(hourly_metrics(spark, data_dir))


TRANSACTION_OVERVIEW_SQL = f"""
WITH {STAGED_SQL}
SELECT event_date, count(*) AS tx_count, sum(amount) AS total_amount,
    {mean_amount_sql()} AS avg_amount, count(*) FILTER (is_international) AS intl_count,
    intl_count / tx_count AS intl_share, count(*) FILTER (amount > 2000) AS high_risk_count
FROM staged GROUP BY event_date
"""


def active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct paying users per day and over the trailing 30 days."""
    return estimates.active_users(staged_payments(spark, data_dir))


def risk_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize user counts and activity per rule-based risk tier."""
    return reports.risk_tier_summary(user_risk_profiles(spark, data_dir))


RISK_TIER_SUMMARY_SQL = f"""
WITH {PROFILES_SQL}
SELECT risk_tier, count(*) AS user_count, count(*) / (SELECT count(*) FROM profiles) AS user_share,
    sum(tx_count_30d)::BIGINT AS tx_count, sum(intl_tx_count_30d)::BIGINT AS intl_tx_count,
    sum(high_amount_count_30d)::BIGINT AS high_amount_count, max(max_amount_30d) AS max_amount
FROM profiles GROUP BY risk_tier
"""


def risk_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recently active high-risk users."""
    return reports.risk_feed(user_risk_profiles(spark, data_dir))


RISK_FEED_SQL = f"""
WITH {PROFILES_SQL}
SELECT user_id, (row_number() OVER (ORDER BY last_tx_at DESC, user_id))::INTEGER AS feed_rank,
    last_tx_at, tx_count_30d, max_amount_30d
FROM profiles WHERE risk_tier = 'high' QUALIFY feed_rank <= 100
"""


def risk_tier_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per risk tier transition at each daily refresh of the last week."""
    refresh_times = last_midnights(8)
    snapshots = compute_velocity_history(
        bronze_payments(spark, data_dir), refresh_times
    )
    return reports.count_tier_transitions(
        risk_profiles(snapshots), refresh_times[0], refresh_times[-1]
    )


RISK_TIER_CHANGES_SQL = f"""
WITH {STAGED_SQL},
history AS (
    SELECT feature_updated_at AS refresh_at, user_id, {rule_tier_sql()} AS risk_tier
    FROM ({" UNION ALL ".join(map(past_velocity_sql, last_midnights(8)))})
)
SELECT refresh_at, coalesce(previous_tier, 'inactive') AS previous_tier,
    coalesce(risk_tier, 'inactive') AS risk_tier, count(*) AS user_count
FROM history FULL JOIN (
    SELECT refresh_at + INTERVAL 1 DAY AS refresh_at, user_id, risk_tier AS previous_tier
    FROM history
) USING (refresh_at, user_id)
WHERE refresh_at BETWEEN {NOW_SQL} - INTERVAL 6 DAYS AND {NOW_SQL}
GROUP BY 1, 2, 3
"""

_DASHBOARD_ITEMS = {
    "transaction_overview": (
        "'overview' AS dashboard",
        "event_date AS item",
        "total_amount AS amount",
    ),
    "risk_tier_summary": (
        "'tiers' AS dashboard",
        "risk_tier AS item",
        "max_amount AS amount",
    ),
    "risk_feed": (
        "'feed' AS dashboard",
        "user_id AS item",
        "max_amount_30d AS amount",
        "tx_count_30d AS tx_count",
    ),
}

_DASHBOARD_SCHEMA = """as_of timestamp, dashboard string, item string, tx_count bigint,
    amount decimal(38,2), user_count bigint, feed_rank int, last_tx_at timestamp"""


def gold_dashboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three business dashboards from gold tables refreshed as of a week ago and now."""
    lake = Lakehouse.scratch(spark, "dashboards")
    merchants = read_table(spark, data_dir, "merchants")
    schema = StructType.fromDDL(_DASHBOARD_SCHEMA)
    dashboards = []
    for as_of in (NOW - WEEK, NOW):
        bronze_snapshot = filter_loaded_by(bronze_payments(spark, data_dir), as_of)
        refresh(lake, bronze_snapshot, merchants, as_of, checks_only_warn=True)
        for name, report in publish_reports(
            LakeView(lake, as_of), list(_DASHBOARD_ITEMS)
        ).items():
            dashboards.append(
                conform_to_schema(
                    report.selectExpr("*", *_DASHBOARD_ITEMS[name]), schema
                )
            )
    return reduce(DataFrame.union, dashboards)


def _dashboards_sql(refresh_time: datetime) -> str:
    as_of = f"TIMESTAMP '{refresh_time:%Y-%m-%d}'"
    return f"""(
    WITH profiles AS (SELECT *, {rule_tier_sql()} AS risk_tier FROM ({past_velocity_sql(refresh_time)}))
    SELECT {as_of} AS as_of, 'overview' AS dashboard, event_date::VARCHAR AS item,
        count(*) AS tx_count, sum(amount) AS amount, NULL::BIGINT AS user_count,
        NULL::INTEGER AS feed_rank, NULL::TIMESTAMP AS last_tx_at
    FROM staged WHERE loaded_at <= {as_of} GROUP BY event_date
    UNION ALL
    SELECT {as_of}, 'tiers', risk_tier, sum(tx_count_30d)::BIGINT, max(max_amount_30d), count(*),
        NULL, NULL
    FROM profiles GROUP BY risk_tier
    UNION ALL
    SELECT {as_of}, 'feed', user_id, tx_count_30d, max_amount_30d, NULL,
        (row_number() OVER (ORDER BY last_tx_at DESC, user_id))::INTEGER AS place, last_tx_at
    FROM profiles WHERE risk_tier = 'high' QUALIFY place <= 100)"""


GOLD_DASHBOARDS_SQL = f"""
WITH {STAGED_SQL} FROM {_dashboards_sql(NOW - WEEK)} UNION ALL FROM {_dashboards_sql(NOW)}
"""


def rule_tier_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule-based tier's precision and recall for users with confirmed fraud."""
    return reports.rule_tier_precision(labelled_features(spark, data_dir))


RULE_TIER_PRECISION_SQL = f"""
WITH {CONFIRMED_LABELS_SQL},
tiered AS (
    SELECT label, unnest(['fractional', 'integer']) AS share_mode,
        unnest([risk_tier, integer_tier]) AS tier
    FROM ({USER_RISK_FRACTIONAL_SQL}) JOIN labelled USING (user_id)
)
SELECT share_mode, tier AS risk_tier, count(*) AS user_count, sum(label)::BIGINT AS fraud_users,
    avg(label) AS precision_score,
    fraud_users / greatest((SELECT sum(label) FROM labelled), 1) AS recall_score
FROM tiered GROUP BY 1, 2
"""


def merchant_risk_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payment counts, amounts and confirmed fraud by merchant category and risk tier."""
    labels = read_table(spark, data_dir, "fraud_labels")
    return reports.merchant_risk_exposure(enrich_transactions(spark, data_dir), labels)


MERCHANT_RISK_EXPOSURE_SQL = f"""
WITH {ENRICHED_SQL}
SELECT merchant_category, merchant_risk_tier, count(*) AS tx_count, sum(amount) AS total_amount,
    count(*) FILTER (is_high_risk_international) AS high_risk_intl_count,
    count(*) FILTER (confirmed) AS fraud_count, fraud_count / tx_count AS fraud_rate
FROM (SELECT *, {IS_FRAUD_SQL} AS confirmed FROM enriched) GROUP BY 1, 2
"""


def alert_fraud_spike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours whose confirmed fraud rate exceeds twice the prior seven-day baseline."""
    return alerts.fraud_spike_alerts(labelled_fraud_rate(spark, data_dir))


ALERT_FRAUD_SPIKE_SQL = f"""
WITH {FRAUD_RATES_SQL}
SELECT hour_bucket, tx_count, fraud_rate,
    sum(fraud_count) OVER baseline / sum(tx_count) OVER baseline AS baseline_rate
FROM fraud_rates
WINDOW baseline AS (
    ORDER BY hour_bucket RANGE BETWEEN INTERVAL 168 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING
)
QUALIFY fraud_count * sum(tx_count) OVER baseline > 2 * tx_count * sum(fraud_count) OVER baseline
"""
