"""Dashboard and alert queries for the scoring service."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import alerts, estimates, serving_metrics
from riskloom.plans.lakehouse import Lakehouse
from riskloom.queries.common import CALLS_SQL, IS_SERVED_SQL, drain_progress
from riskloom.sources.files import read_table, stream_table
from riskloom.streaming.live_tables import start_serving_metrics_stream

_MINUTE_SQL = "date_trunc('minute', predicted_at) AS minute_start"
_WINDOW_SQL = "time_bucket(INTERVAL 5 MINUTES, predicted_at) AS window_start"
_HOUR_SQL = "date_trunc('hour', predicted_at) AS hour_bucket"


def _read_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "serving_log")


def prediction_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions by minute, risk tier and feature source."""
    return serving_metrics.prediction_rate(_read_calls(spark, data_dir))


PREDICTION_RATE_SQL = f"""
WITH {CALLS_SQL}
SELECT {_MINUTE_SQL}, risk_tier, feature_source, count(*) AS prediction_count
FROM served GROUP BY ALL
"""


def latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 latency per five-minute window from histogram buckets."""
    return serving_metrics.latency_quantiles(_read_calls(spark, data_dir))


LATENCY_QUANTILES_SQL = f"""
WITH {CALLS_SQL},
timed AS (
    SELECT {_WINDOW_SQL}, latency_ms, unnest([0, 5, 10, 25, 50, 100, 250, 500]) AS low,
        unnest([5, 10, 25, 50, 100, 250, 500, 1000]) AS high
    FROM served WHERE isfinite(latency_ms) AND latency_ms >= 0
),
buckets AS (
    SELECT window_start, low, high, count(*) AS call_count,
        count(*) FILTER (low > 0 AND latency_ms <= low) AS below,
        count(*) FILTER (latency_ms <= high) AS reached
    FROM timed GROUP BY ALL
)
SELECT window_start, percentile, call_count,
    coalesce(
        arg_min(
            low + (high - low) * (percentile * call_count / 100 - below) / (reached - below), high
        ) FILTER (100 * reached >= percentile * call_count),
        1000
    ) AS latency_ms,
    if(latency_ms >= 500, 'red', if(latency_ms >= 100, 'yellow', 'green')) AS band
FROM (SELECT *, unnest([50, 95, 99]) AS percentile FROM buckets)
GROUP BY window_start, percentile, call_count
"""


def latency_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily latency percentiles without histogram bucketing or capping."""
    return estimates.daily_latency(_read_calls(spark, data_dir))


def serving_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last model version served in each hour."""
    return serving_metrics.serving_version(_read_calls(spark, data_dir))


SERVING_VERSION_SQL = rf"""
WITH {CALLS_SQL}
SELECT DISTINCT ON (hour_bucket) {_HOUR_SQL}, model_version,
    if(regexp_full_match(model_version, ' *[+-]?(\d+\.?\d*|\.\d+) *'), model_version::DOUBLE, 0)
        AS version_number
FROM served WHERE model_version IS NOT NULL ORDER BY predicted_at DESC, call_id DESC
"""


def feature_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feature store hit rate per five-minute window."""
    return serving_metrics.feature_hit_rate(_read_calls(spark, data_dir))


FEATURE_HIT_RATE_SQL = f"""
WITH {CALLS_SQL}
SELECT {_WINDOW_SQL}, count(*) FILTER (feature_source = 'cache') AS hits,
    count(*) FILTER (feature_source = 'fallback') AS misses, hits / (hits + misses) AS hit_rate,
    if(hits >= 9 * misses, 'green', if(hits >= misses, 'yellow', 'red')) AS band
FROM served GROUP BY window_start HAVING hits + misses > 0
"""


def prediction_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions per hour, with a running total."""
    return serving_metrics.prediction_total(_read_calls(spark, data_dir))


PREDICTION_TOTAL_SQL = f"""
WITH {CALLS_SQL}
SELECT *, (sum(prediction_count) OVER (ORDER BY hour_bucket))::BIGINT AS total_so_far
FROM (SELECT {_HOUR_SQL}, count(*) AS prediction_count FROM served GROUP BY ALL)
"""


def high_risk_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count high-risk predictions by minute and feature source, with severity bands."""
    return serving_metrics.high_risk_rate(_read_calls(spark, data_dir))


HIGH_RISK_RATE_SQL = f"""
WITH {CALLS_SQL}
SELECT {_MINUTE_SQL}, feature_source, count(*) FILTER (risk_tier = 'high') AS high_risk_count,
    if(high_risk_count >= 20, 'red', if(high_risk_count >= 5, 'yellow', 'green')) AS band
FROM served GROUP BY 1, 2
"""


def risk_tier_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of served predictions per risk tier."""
    return serving_metrics.risk_tier_breakdown(_read_calls(spark, data_dir))


RISK_TIER_BREAKDOWN_SQL = f"""
WITH {CALLS_SQL}
SELECT risk_tier, count(*) AS prediction_count,
    count(*) / (SELECT count(*) FROM served) AS prediction_share
FROM served GROUP BY risk_tier
"""


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cumulative histogram of fraud probabilities per five-minute window."""
    return serving_metrics.score_histogram(_read_calls(spark, data_dir))


SCORE_HISTOGRAM_SQL = f"""
WITH {CALLS_SQL}
SELECT {_WINDOW_SQL}, bucket_no, bucket_no / 10 AS upper_bound,
    count(*) FILTER (fraud_probability <= bucket_no / 10) AS cumulative_count,
    cumulative_count / 300 AS per_second
FROM (SELECT *, unnest(range(11))::INT AS bucket_no FROM served) GROUP BY 1, 2
"""


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index (PSI) of daily scores against the prior seven days."""
    return serving_metrics.score_drift(_read_calls(spark, data_dir))


SCORE_DRIFT_SQL = f"""
WITH {CALLS_SQL},
tenths AS (
    SELECT predicted_at::DATE AS call_date, tenth, count(*) AS call_count,
        count(*) FILTER (least(floor(fraud_probability * 10), 9) = tenth) AS in_tenth
    FROM (SELECT *, unnest(range(10)) AS tenth FROM served) GROUP BY 1, 2
),
shares AS (
    SELECT call_date, call_count, sum(call_count) OVER baseline AS earlier,
        (in_tenth + 0.5) / (call_count + 5) AS current_share,
        (sum(in_tenth) OVER baseline + 0.5) / (earlier + 5) AS earlier_share
    FROM tenths
    WINDOW baseline AS (
        PARTITION BY tenth ORDER BY call_date
        RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
SELECT call_date, call_count, coalesce(earlier, 0)::BIGINT AS baseline_count,
    sum((current_share - earlier_share) * ln(current_share / earlier_share)) AS stability_index,
    CASE WHEN stability_index >= 0.25 THEN 'red' WHEN stability_index >= 0.1 THEN 'yellow'
        WHEN stability_index >= 0 THEN 'green' END AS band
FROM shares GROUP BY 1, 2, 3
"""


def alert_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-minute windows in which the scoring error rate exceeds 1%."""
    return alerts.error_rate_alerts(_read_calls(spark, data_dir))


ALERT_ERROR_RATE_SQL = f"""
WITH {CALLS_SQL}
SELECT {_WINDOW_SQL}, count(*) AS call_count, count(*) FILTER (http_status >= 500) AS error_count,
    error_count / call_count AS error_rate
FROM calls GROUP BY window_start HAVING 100 * error_count > call_count
"""


def stream_serving_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the scoring calls and return metrics over five-minute windows sliding every minute."""
    lake = Lakehouse.scratch(spark, "serving-metrics")
    calls = stream_table(spark, data_dir, "serving_log")
    progress = drain_progress(lake, "serving-metrics")
    start_serving_metrics_stream(
        calls, lake.live_serving_metrics, progress
    ).awaitTermination()
    return lake.live_serving_metrics.read()


STREAM_SERVING_METRICS_SQL = f"""
WITH {CALLS_SQL},
windowed AS (
    SELECT *, {IS_SERVED_SQL} AS answered,
        date_trunc('minute', predicted_at) - to_minutes(unnest(range(5))) AS window_start
    FROM calls
)
SELECT window_start, count(*) AS call_count, count(*) FILTER (http_status >= 500) AS error_count,
    count(*) FILTER (answered) AS served_count,
    count(*) FILTER (answered AND fraud_probability > 0.7) AS high_risk_count,
    avg(fraud_probability) FILTER (answered) AS mean_probability,
    avg((feature_source = 'cache')::INT)
        FILTER (answered AND feature_source IN ('cache', 'fallback')) AS hit_rate
FROM windowed GROUP BY window_start
"""
