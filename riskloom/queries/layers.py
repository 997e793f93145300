"""Queries for the end-to-end refresh job and the lakehouse layers it publishes."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.risk_rules import risk_profiles
from riskloom.plans.lakehouse import Lakehouse
from riskloom.plans.refresh import StaleBronzeError, build_layers, refresh
from riskloom.queries.assertions import STAGED_FAILURES_SQL
from riskloom.queries.common import (
    FEATURES_SQL,
    NOW,
    NOW_SQL,
    bronze_payments,
    current_features,
    rule_tier_sql,
    velocity_sql,
)
from riskloom.queries.silver import ENRICHED_SQL
from riskloom.sources.files import read_table


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the refresh, and return each user's gold row and whether the features were exported.

    If bronze is stale, nothing is written and the result is empty.
    """
    lake = Lakehouse.scratch(spark, "refresh")
    merchants = read_table(spark, data_dir, "merchants")
    try:
        result = refresh(lake, bronze_payments(spark, data_dir), merchants, NOW)
    except StaleBronzeError:
        empty_features = current_features(spark, data_dir).limit(0)
        return _gold_rows(empty_features, risk_profiles(empty_features), exported=False)
    exported = result.exported_users is not None
    return _gold_rows(lake.features.read(), lake.risk_profiles.read(), exported)


def _gold_rows(features: DataFrame, profiles: DataFrame, exported: bool) -> DataFrame:
    tiers = profiles.select("user_id", "risk_tier")
    return features.join(tiers, "user_id").withColumn("exported", F.lit(exported))


GOLD_REFRESH_SQL = f"""
WITH {FEATURES_SQL}
SELECT *, {rule_tier_sql()} AS risk_tier,
    (SELECT sum(failures) = 0 FROM ({STAGED_FAILURES_SQL})) AS exported
FROM features
WHERE (SELECT max(loaded_at) FROM staged) >= {NOW_SQL} - INTERVAL 300 SECONDS
"""


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the bronze, silver and gold relations, and query each by name for its row count."""
    lake = Lakehouse.scratch(spark, "layers")
    merchants = read_table(spark, data_dir, "merchants")

    def count_rows(table_name: str) -> DataFrame:
        layer, _, relation = table_name.partition("_")
        return spark.table(table_name).agg(
            F.lit(layer).alias("layer_name"),
            F.lit(relation).alias("relation_name"),
            F.count("*").alias("row_count"),
        )

    table_names = build_layers(lake, bronze_payments(spark, data_dir), merchants, NOW)
    return reduce(DataFrame.unionByName, map(count_rows, table_names))


LAYER_ROW_COUNTS_SQL = f"""
WITH {ENRICHED_SQL}, features AS ({velocity_sql()})
SELECT 'bronze' AS layer_name, 'transactions' AS relation_name, count(*) AS row_count FROM payments
UNION ALL SELECT 'silver', 'staged', count(*) FROM staged
UNION ALL SELECT 'silver', 'enriched', count(*) FROM enriched
UNION ALL SELECT 'silver', 'velocity', count(*) FROM features
UNION ALL SELECT 'gold', 'features', count(*) FROM features
UNION ALL SELECT 'gold', 'risk_profiles', count(*) FROM features
UNION ALL SELECT 'gold', 'hourly_metrics', count(DISTINCT date_trunc('hour', event_at)) FROM staged
"""
