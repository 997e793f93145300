"""Dashboard panels and alerts for the Kafka broker and ingestion."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import broker_metrics, estimates
from riskloom.plans.lakehouse import Lakehouse
from riskloom.queries.common import bronze_payments, drain_progress, utc_sql
from riskloom.sources.files import read_table, stream_table
from riskloom.streaming.live_tables import start_dead_letter_alerts_stream

_OFFSETS_SQL = f"""
offsets AS (
    SELECT DISTINCT * REPLACE ({utc_sql("sampled_at")} AS sampled_at)
    FROM offset_samples WHERE current_offset IS NOT NULL
)"""

_LAGS_SQL = f"""
lags AS (
    SELECT DISTINCT * REPLACE ({utc_sql("sampled_at")} AS sampled_at)
    FROM lag_samples WHERE lag_messages IS NOT NULL
)"""


def message_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages per second by topic partition and minute, handling offset resets."""
    return broker_metrics.message_rate(read_table(spark, data_dir, "offset_samples"))


MESSAGE_RATE_SQL = f"""
WITH {_OFFSETS_SQL},
steps AS (
    SELECT *, current_offset
        - lag(current_offset) OVER (PARTITION BY topic, partition_id ORDER BY sampled_at) AS step
    FROM offsets
)
SELECT topic, partition_id, date_trunc('minute', sampled_at) AS minute_start,
    sum(if(step < 0, current_offset, step))::BIGINT AS message_count,
    message_count / 60 AS per_second
FROM steps WHERE step IS NOT NULL GROUP BY 1, 2, 3
"""


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total lag per consumer group and topic over time, with severity bands."""
    return broker_metrics.consumer_lag(read_table(spark, data_dir, "lag_samples"))


CONSUMER_LAG_SQL = f"""
WITH {_LAGS_SQL}
SELECT sampled_at, consumer_group, topic, sum(lag_messages)::BIGINT AS total_lag,
    if(total_lag >= 10000, 'red', if(total_lag >= 1000, 'yellow', 'green')) AS band
FROM lags GROUP BY 1, 2, 3
"""


def dead_letter_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest message count for each partition of the dead-letter topic."""
    return broker_metrics.dead_letter_count(
        read_table(spark, data_dir, "offset_samples")
    )


DEAD_LETTER_COUNT_SQL = f"""
WITH {_OFFSETS_SQL}
SELECT DISTINCT ON (partition_id) partition_id, sampled_at, current_offset AS message_count,
    if(current_offset >= 1, 'red', 'green') AS band
FROM offsets WHERE topic = 'transactions.dlq' ORDER BY sampled_at DESC
"""


def active_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the partitions and topics that report offsets at each sample time."""
    return broker_metrics.active_partitions(
        read_table(spark, data_dir, "offset_samples")
    )


ACTIVE_PARTITIONS_SQL = f"""
WITH {_OFFSETS_SQL}
SELECT sampled_at, count(*) AS partition_count, count(DISTINCT topic) AS topic_count
FROM offsets GROUP BY ALL
"""


def group_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the partitions that report lag, per consumer group and sample time."""
    return broker_metrics.group_partitions(read_table(spark, data_dir, "lag_samples"))


GROUP_PARTITIONS_SQL = f"""
WITH {_LAGS_SQL}
SELECT sampled_at, consumer_group, count(*) AS partition_count FROM lags GROUP BY ALL
"""


def topic_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum of partition offsets per topic over time."""
    return broker_metrics.topic_offsets(read_table(spark, data_dir, "offset_samples"))


TOPIC_OFFSETS_SQL = f"""
WITH {_OFFSETS_SQL}
SELECT sampled_at, topic, sum(current_offset)::BIGINT AS total_offset, count(*) AS partition_count
FROM offsets GROUP BY ALL
"""


def alert_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the dead letters as a stream and return the stored alerts per five-minute window."""
    lake = Lakehouse.scratch(spark, "dead-letter-alerts")
    dead_letter_stream = stream_table(spark, data_dir, "dead_letters")
    progress = drain_progress(lake, "dead-letter-alerts")
    start_dead_letter_alerts_stream(
        dead_letter_stream, lake.live_dead_letter_alerts, progress
    ).awaitTermination()
    return lake.live_dead_letter_alerts.read()


ALERT_DEAD_LETTERS_SQL = f"""
SELECT time_bucket(INTERVAL 5 MINUTES, arrived_at) AS window_start, count(*) AS letter_count,
    min(arrived_at) AS first_at, max(arrived_at) AS last_at
FROM (SELECT {utc_sql("kafka_ts")} AS arrived_at FROM dead_letters) GROUP BY ALL
"""


def ingest_delay_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate daily percentiles of event-to-bronze latency, with on-time counts."""
    return estimates.daily_ingest_delay(bronze_payments(spark, data_dir))
