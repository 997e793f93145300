"""Tests for physical plan properties that affect scalability."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from riskloom import session
from riskloom.functions import mergeable
from riskloom.functions.times import DAY
from riskloom.operators import checks, feature_store, feedback, hourly
from riskloom.operators.keyed import BusyKeys, filter_new_keys
from riskloom.operators.silver import enrich
from riskloom.operators.velocity import user_velocity
from riskloom.operators.windows import rolling_window, running_totals
from riskloom.queries import intake, online_store, scoring, silver, users
from tests.builders import NOW, bronze, epoch_millis


def _get_final_plan(df) -> str:
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return execution.executedPlan().toString().partition("== Initial Plan ==")[0]


@pytest.fixture
def verbose(spark):
    verbose_session = spark.newSession()
    verbose_session.conf.set("spark.sql.maxMetadataStringLength", 5_000)
    return verbose_session


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with a third of its rows on one key, using low AQE skew thresholds."""
    skew_session = spark.newSession()
    skew_session.conf.set("spark.sql.shuffle.partitions", 40)
    skew_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    skew_session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    skew_session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    key = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string"))
    return skew_session.range(0, 90_000, numPartitions=8).select(
        *(key.alias(name) for name in ("transaction_id", "user_id", "merchant_id")),
        *(F.lit(NOW).alias(name) for name in ("received_at", "labelled_at")),
        *(F.lit(True).alias(name) for name in ("is_fraud", "is_international")),
        F.timestamp_seconds(F.col("id") % 3).alias("event_at"),
        F.col("id").alias("amount"),
        F.sha2(F.col("id").cast("string"), 256).alias("note"),
    )


def test_profiles_use_predicate_pushdown_and_column_pruning(verbose, sample_dir):
    plan = _get_final_plan(users.user_risk_profiles(verbose, sample_dir))
    assert plan.count("FileScan") == 1
    assert "GreaterThan(amount,0.0)" in plan
    assert f"GreaterThanOrEqual(event_time,{epoch_millis(days=-30)})" in plan
    assert not re.search("merchant_name|metadata|city|Python", plan)


def test_lookback_prunes_bronze_partitions(spark, lake):
    lake.bronze.append(bronze(spark, {}), "load")
    plan = _get_final_plan(user_velocity(lake.bronze.read(), NOW))
    assert re.search(r"PartitionFilters: \[[^\]]*event_date#\d+ >= 2024-01-02", plan)


def test_latest_hours_uses_single_pruned_scan(spark, lake):
    lake.bronze.append(
        bronze(spark, *({"event_time": epoch_millis(days=-n)} for n in (1, 3, 20))), "a"
    )
    latest_df = hourly.latest_hours(lake.bronze.read(), NOW, count=2)
    plan = _get_final_plan(latest_df)
    assert plan.count("FileScan") == 1
    assert re.search(r"PartitionFilters: \[[^\]]*event_date#\d+ >= 2024-01-29", plan)
    assert (
        latest_df.count() == 2
        and hourly.latest_hours(lake.bronze.read(), NOW).count() == 3
    )


def test_row_level_assertions_share_single_scan(spark, lake):
    lake.bronze.append(bronze(spark, {}), "load")
    assert (
        _get_final_plan(checks.row_tallies(lake.bronze.read(), NOW)).count("FileScan")
        == 1
    )


def test_small_merchant_table_is_broadcast_without_shuffle(spark, sample_dir):
    plan = _get_final_plan(silver.enrich_transactions(spark, sample_dir))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize(
    "query",
    [
        intake.contract_violations,
        intake.decode_messages,
        online_store.train_serve_skew_audit,
    ],
)
def test_json_is_parsed_once(spark, sample_dir, query):
    assert _get_final_plan(query(spark, sample_dir)).count("from_json") == 1


def test_filter_new_keys_uses_broadcast_semi_join_for_small_batch(spark):
    log_df = spark.range(5_000_000).select(
        F.col("id").cast("string").alias("transaction_id")
    )
    incoming_df = bronze(spark, {"transaction_id": "7"}, {"transaction_id": "new"})
    new_df = filter_new_keys(incoming_df, log_df, "transaction_id")
    assert re.search("BroadcastHashJoin .*LeftSemi", _get_final_plan(new_df))
    assert [row.transaction_id for row in new_df.collect()] == ["new"]


def test_retries_are_deduplicated_before_shuffle(spark, sample_dir):
    plan = _get_final_plan(scoring.precision_recall_by_version(spark, sample_dir))
    assert re.search("WindowGroupLimit .*Partial", plan)


def test_label_join_handles_skew_from_duplicate_payments(skewed):
    flagged_df = feedback.with_fraud_flag(skewed.drop("is_fraud"), skewed)
    assert "skew=true" in _get_final_plan(flagged_df)


def test_feature_lookup_uses_skew_join_for_hot_user(skewed):
    store_df = skewed.select(
        feature_store.cache_key("note").alias("cache_key"),
        F.lit("{}").alias("cache_value"),
        F.col("event_at").alias("expires_at"),
    )
    assert "skew=true" in _get_final_plan(
        feature_store.lookup_features(skewed, store_df)
    )


def test_enrich_uses_skew_join_when_merchants_cannot_be_broadcast(skewed):
    merchants_df = skewed.selectExpr(
        "note AS merchant_id", "'a' AS category", "'low' AS risk_tier"
    )
    assert "skew=true" in _get_final_plan(enrich(skewed, merchants_df))


def test_rolling_window_uses_skew_join_for_single_second_burst(skewed):
    assert "skew=true" in _get_final_plan(
        rolling_window(skewed, "user_id", 7, {"n": mergeable.count()})
    )


def test_hot_key_preaggregation_reuses_exchange(skewed):
    hot_keys = BusyKeys("user_id", ("hot",))
    totals_df = running_totals(
        skewed.drop("amount"), skewed, hot_keys, "event_at", ["amount"], DAY
    )
    rolling_df = rolling_window(
        skewed, "user_id", 7, {"n": mergeable.count()}, busy=hot_keys
    )
    assert all(
        "ReusedExchange" in _get_final_plan(df) for df in (totals_df, rolling_df)
    )


def test_materialize_writes_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(session.CHECKPOINT_DIR_KEY)
    assert all(
        checkpoint_dir in path
        for path in session.materialize(spark.range(3), "test").inputFiles()
    )


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.new_scratch_dir(SimpleNamespace(conf={}, sparkContext=context), "test")
