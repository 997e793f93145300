"""Queries that write, read and audit the online feature store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.times import instant
from riskloom.operators import audits, feature_store
from riskloom.operators.predictions import REQUEST_FIELDS, is_complete_request
from riskloom.operators.velocity import FEATURES
from riskloom.plans import gold
from riskloom.plans.lakehouse import Lakehouse
from riskloom.queries.common import (
    FEATURES_SQL,
    NOW,
    NOW_SQL,
    current_features,
    json_object_sql,
    utc_sql,
)
from riskloom.schemas import FEATURE_ENTRY_SCHEMA
from riskloom.session import run_in_parallel
from riskloom.sources.files import read_table


def _stored_number_sql(name: str) -> str:
    return rf"""CASE
        WHEN doc IS NULL THEN NULL
        WHEN regexp_full_match(doc ->> '$.{name}', '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
            THEN (doc ->> '$.{name}')::DOUBLE
        ELSE 0 END AS {name}"""


_STORED_SQL = f"""
stored AS (
    SELECT cache_key[15:] AS user_id, {utc_sql("expires_at")} AS expires_at,
        doc IS NOT NULL AS readable, {", ".join(map(_stored_number_sql, FEATURES))}
    FROM (SELECT *, {json_object_sql("cache_value")} AS doc FROM feature_cache)
    WHERE starts_with(cache_key, 'user_features:')
)"""


def feature_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the gold features to the existing feature store, and return all of its entries."""
    lake = Lakehouse.scratch(spark, "export")
    run_in_parallel(
        spark,
        lambda: lake.features.replace(current_features(spark, data_dir)),
        lambda: lake.feature_store.replace(
            read_table(spark, data_dir, "feature_cache")
        ),
    )
    gold.export_features(lake.features, lake.feature_store, NOW)
    is_refreshed = F.col("written_at").eqNullSafe(instant(NOW))
    new_value = F.when(is_refreshed, F.col("cache_value"))
    return feature_store.with_parsed_features(
        lake.feature_store.read(), new_value
    ).select(*FEATURE_ENTRY_SCHEMA.names, is_refreshed.alias("refreshed"), *FEATURES)


# cache_value is omitted because its exact JSON formatting is unspecified.
STORE_AFTER_EXPORT_SQL = f"""
WITH {FEATURES_SQL},
exported AS (
    SELECT 'user_features:' || user_id AS cache_key, {NOW_SQL} + INTERVAL 1 DAY AS expires_at,
        true AS refreshed,
        {", ".join(f"coalesce({name}, 0)::DOUBLE AS {name}" for name in FEATURES)}
    FROM features
)
SELECT * FROM exported
UNION ALL BY NAME
SELECT cache_key, {utc_sql("expires_at")} AS expires_at, false AS refreshed
FROM feature_cache ANTI JOIN exported USING (cache_key)
WHERE coalesce({utc_sql("expires_at")} > {NOW_SQL}, true)
"""


def parse_cached_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each user entry in the feature store into eight numeric features."""
    return feature_store.parse_stored_features(
        read_table(spark, data_dir, "feature_cache")
    )


PARSE_CACHED_FEATURES_SQL = f"WITH {_STORED_SQL} SELECT * FROM stored"


def feature_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 unexpired user keys in the feature store, with their remaining TTL."""
    return feature_store.list_unexpired_keys(
        read_table(spark, data_dir, "feature_cache"), NOW
    )


FEATURE_KEYS_SQL = f"""
SELECT cache_key, (row_number() OVER (ORDER BY cache_key))::INTEGER AS key_rank,
    (epoch_us(expires_at) - epoch_us({NOW_SQL})) // 1000000 AS ttl_seconds
FROM feature_cache
WHERE starts_with(cache_key, 'user_features:')
    AND coalesce({utc_sql("expires_at")} > {NOW_SQL}, true)
QUALIFY key_rank <= 20
"""


def feature_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up features for each complete scoring request, using defaults on a cache miss."""
    requests = read_table(spark, data_dir, "score_requests").filter(
        is_complete_request()
    )
    enriched = feature_store.lookup_features(
        requests, read_table(spark, data_dir, "feature_cache")
    )
    return enriched.select("request_id", "user_id", "feature_source", *FEATURES)


_WITH_FALLBACK_SQL = ", ".join(
    f"coalesce({name}, {int(name.startswith('unique_'))}) AS {name}"
    for name in FEATURES
)

FEATURE_LOOKUP_SQL = f"""
WITH {_STORED_SQL},
requests AS (
    SELECT * FROM score_requests
    WHERE {" AND ".join(f"{name} IS NOT NULL" for name in REQUEST_FIELDS)}
)
SELECT request_id, requests.user_id, if(readable, 'cache', 'fallback') AS feature_source,
    {_WITH_FALLBACK_SQL}
FROM requests LEFT JOIN stored ON requests.user_id = stored.user_id AND readable
    AND coalesce(expires_at > {utc_sql("received_at")}, true)
"""


def train_serve_skew_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-serving skew per feature by comparing stored and recomputed values."""
    store = read_table(spark, data_dir, "feature_cache")
    return audits.train_serve_skew(current_features(spark, data_dir), store, NOW)


TRAIN_SERVE_SKEW_AUDIT_SQL = f"WITH {FEATURES_SQL}, {_STORED_SQL}" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS feature_name, count(*) AS compared_users,
        count(*) FILTER (abs(served - fresh) > 0.005) AS differing_users,
        avg(served) AS stored_mean, avg(fresh) AS current_mean,
        max(abs(served - fresh)) AS max_difference
    FROM (
        SELECT stored.{name} AS served, coalesce(features.{name}, 0)::DOUBLE AS fresh
        FROM features JOIN stored USING (user_id)
        WHERE readable AND coalesce(expires_at > {NOW_SQL}, true)
    )""" for name in FEATURES
)
