"""Streams that incrementally update metrics tables.

Windows never expire, so each row is aggregated into its event-time window however late or early
its timestamp is. The trade-off is unbounded state growth.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.money import TOTAL_TYPE
from riskloom.functions.tiers import HIGH_AMOUNT
from riskloom.operators import alerts, quality, serving_metrics
from riskloom.operators.hourly import hour_bucket
from riskloom.operators.silver import stage
from riskloom.operators.velocity import filter_lookback
from riskloom.sources.tables import SnapshotTable
from riskloom.sources.totals import TotalsTable
from riskloom.streaming.runner import Progress, start_update_stream
from riskloom.streaming.totals import start_totals_stream


def start_hourly_metrics_stream(
    payments_df: DataFrame, table: TotalsTable, config: Progress
) -> StreamingQuery:
    """Maintain hourly payment metrics in ``table``, keyed by ``hour_bucket``."""
    return start_totals_stream(
        stage(quality.as_bronze(payments_df)).withColumn("hour_bucket", hour_bucket()),
        increments={
            "tx_count": F.lit(1),
            "total_amount": F.col("amount").cast(TOTAL_TYPE),
            "intl_count": _to_indicator(F.col("is_international")),
            "high_risk_count": _to_indicator(F.col("amount") > HIGH_AMOUNT),
        },
        distinct={"unique_users": "user_id", "unique_merchants": "merchant_id"},
        table=table,
        progress=config,
    )


def start_user_risk_stream(
    payments_df: DataFrame, table: TotalsTable, config: Progress, as_of: datetime
) -> StreamingQuery:
    """Maintain activity counts in ``table``, keyed by ``user_id``. The tier is derived on read.

    The lookback window has a fixed start 30 days before ``as_of``, so payments are added as they
    arrive but never expire. The gold profiles remain the source of truth for the sliding 30-day
    window.
    """
    return start_totals_stream(
        stage(filter_lookback(quality.as_bronze(payments_df), as_of)),
        increments={
            "tx_count_30d": F.lit(1),
            "intl_tx_count_30d": _to_indicator(F.col("is_international")),
            "high_amount_count_30d": _to_indicator(F.col("amount") > HIGH_AMOUNT),
            "last_tx_at": F.col("event_at"),
        },
        distinct={"unique_devices_30d": "device_id", "unique_countries_30d": "country"},
        table=table,
        progress=config,
    )


def start_serving_metrics_stream(
    calls_df: DataFrame, table: SnapshotTable, config: Progress
) -> StreamingQuery:
    """Maintain trailing five-minute serving metrics in ``table``. State is one row per minute."""
    metrics_df = serving_metrics.trailing_traffic(calls_df)
    return start_update_stream(
        metrics_df, lambda batch: table.patch(batch.rows), config
    )


def start_dead_letter_alerts_stream(
    dead_letters_df: DataFrame, table: SnapshotTable, config: Progress
) -> StreamingQuery:
    """Maintain one alert in ``table`` for each five-minute window that contains dead letters."""
    alerts_df = alerts.dead_letter_alerts(dead_letters_df)
    return start_update_stream(alerts_df, lambda batch: table.patch(batch.rows), config)


def _to_indicator(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(0)
