import math
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from riskloom.models import evaluation, forest, inputs, labels, split, stages
from riskloom.models.forest import ForestParams, NoTrainingData
from riskloom.models.registry import NoServingModel
from riskloom.plans.backtest import run_weekly_backtest
from riskloom.plans.training import TrainingJob
from riskloom.queries import training as queries
from riskloom.schemas import FRAUD_LABEL_SCHEMA
from tests.builders import (
    NOW,
    at,
    bronze,
    collect_column,
    features,
    create_df,
    epoch_millis,
    naive_timestamp,
)
from tests.comparing import assert_same_rows, records

SMALL_FOREST_PARAMS = ForestParams(trees=12, depth=3)
HIGH_RISK_FEATURES = {
    "unique_devices_30d": 9,
    "intl_tx_count_30d": 9,
    "high_amount_count_30d": 9,
}


def _pairwise_auc(rows) -> float:
    positives = [row.fraud_probability for row in rows if row.label]
    negatives = [row.fraud_probability for row in rows if not row.label]
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / (len(positives) * len(negatives))


def test_feature_vectors_compute_ratios_and_fill_missing_values(spark):
    users = features(
        spark,
        {"intl_tx_count_30d": 4, "high_amount_count_30d": 3},
        {"tx_count_30d": 0, "stddev_amount_30d": None, "avg_amount_30d": math.nan},
    )
    assert inputs.feature_vectors(users).collect() == [
        ("u0", 10, 50, 5, 80, 1, 1, 0.4, 0.3),
        ("u1", 0, 0, 0, 80, 1, 1, 0, 0),
    ]


def test_weak_label_rate_matches_label_probability(spark):
    boundary_features = {
        "unique_devices_30d": 3,
        "intl_tx_count_30d": 5,
        "high_amount_count_30d": 3,
    }
    labelled = labels.with_weak_label(
        features(spark, *[boundary_features, HIGH_RISK_FEATURES] * 2000)
    )
    positive_counts = dict(labelled.groupBy("label_probability").sum("label").collect())
    assert positive_counts.keys() == {0, 0.4}
    assert positive_counts[0] == 0 and 700 < positive_counts[0.4] < 900


def test_stratified_split_is_exact_uniform_and_independent_of_row_order(spark):
    id_col = F.col("id")
    users = spark.range(30_003).select(
        F.format_string("u%06d", id_col).alias("user_id"),
        (id_col % 10 == 0).cast("int").alias("label"),
    )
    test_rows = split.stratified_split(users).filter("is_test").collect()
    assert Counter(row.label for row in test_rows) == {0: 5401, 1: 601}
    counts_by_prefix = Counter(
        row.user_id[:4] for row in test_rows if row.user_id < "u030"
    )
    assert all(150 < count < 250 for count in counts_by_prefix.values())
    assert set(
        split.stratified_split(users.repartition(5)).filter("is_test").collect()
    ) == set(test_rows)


def test_auc_is_exact_for_tied_and_nearly_equal_scores(spark):
    rng = Random(5)
    scores = [0.0, 1.0, 0.5, math.nextafter(0.5, 1), 1e-300, 2e-300, 2**-12, 2**-24]
    rows = [
        (group, rng.choice([*scores, rng.random()]), rng.randrange(2))
        for group in ["a", None] * 300
    ]
    scored = create_df(
        spark, "g string, fraud_probability double, label int", [*rows, ("one", 0.2, 1)]
    )
    actual = {row.g: row.auc_roc for row in evaluation.roc_auc(scored, ["g"]).collect()}
    expected = {
        g: _pairwise_auc([row for row in scored.collect() if row.g == g])
        for g in ("a", None)
    }
    assert actual == pytest.approx(expected | {"one": None}, abs=1e-12)


def test_precision_and_recall_are_zero_when_denominator_is_zero(spark):
    scored = create_df(spark, "fraud_probability double, label int", [(0.5, 0)])
    assert evaluation.compute_metrics(scored) == {
        "auc_roc": None,
        "precision_score": 0,
        "recall_score": 0,
    }


def test_forest_fit_ignores_test_rows_and_row_order(spark):
    users = labels.with_weak_label(
        features(spark, *[{}, HIGH_RISK_FEATURES, {"unique_devices_30d": 4}] * 60)
    )
    examples = split.stratified_split(users).cache()
    perturbed = examples.repartition(3).withColumn(
        "tx_count_30d", F.when(F.col("is_test"), 999).otherwise(F.col("tx_count_30d"))
    )
    expected, actual = (
        forest.with_probability(users, forest.fit(df, SMALL_FOREST_PARAMS))
        for df in (examples, perturbed)
    )
    assert_same_rows(expected, actual)


def test_large_training_set_is_sorted_deterministically_by_feature_locality(
    spark, monkeypatch
):
    monkeypatch.setattr(forest, "_LARGE_SET", 10)
    users = labels.with_weak_label(features(spark, *[{}, HIGH_RISK_FEATURES] * 60))
    sorted_users = forest.sort_by_feature_locality(users.coalesce(1), "user_id")
    assert sorted_users.columns == users.columns
    assert_same_rows(sorted_users, users)
    device_counts = [row.unique_devices_30d for row in sorted_users.collect()]
    assert (
        sum(prev != curr for prev, curr in zip(device_counts, device_counts[1:])) == 1
    )

    examples = users.withColumn("is_test", F.lit(False))
    expected, actual = (
        forest.with_probability(users, forest.fit(df, SMALL_FOREST_PARAMS))
        for df in (examples, examples.repartition(3))
    )
    assert_same_rows(expected, actual)


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_model_predicts_probability_equal_to_label(spark, label):
    examples = split.stratified_split(
        features(spark, {}, HIGH_RISK_FEATURES).withColumn("label", F.lit(label))
    )
    scored = forest.with_probability(examples, forest.fit(examples))
    assert collect_column(scored, "fraud_probability") == [label, label]


def test_weekly_models_are_versioned_promoted_by_auc_and_reloadable(spark, lake):
    users = features(spark, *[{}, {}, {}, HIGH_RISK_FEATURES] * 100)
    with pytest.raises(NoServingModel):
        lake.models.load()

    passing_job = TrainingJob(lake.models, at(days=-7), params=SMALL_FOREST_PARAMS)
    run_id = passing_job.weekly(users, min_auc=0.7)
    assert passing_job.weekly(users, min_auc=0.7) == run_id
    TrainingJob(lake.models, NOW, params=SMALL_FOREST_PARAMS).weekly(
        users, min_auc=0.999
    )

    first, second = lake.models.versions().orderBy("version_no").collect()
    assert (first.version_no, first.model_stage) == (1, stages.PRODUCTION)
    assert (second.version_no, second.model_stage) == (2, stages.UNSTAGED)
    assert first.train_size + first.test_size == 400 and '"trees": 12' in first.params

    serving_model = lake.models.load()
    assert serving_model.version == "1"
    training_scores = passing_job.results(run_id).select("user_id", "fraud_probability")
    assert_same_rows(
        forest.with_probability(users, serving_model.model), training_scores
    )


def test_weekly_run_skips_fitting_without_both_classes(spark, lake):
    job = TrainingJob(lake.models, NOW)
    run_id = job.weekly(features(spark, {}, {}, {}))
    assert {row[3:] for row in job.results(run_id).collect()} == {
        (None, None, None, None, "None")
    }
    lake.models.set_stage(run_id, stages.PRODUCTION)
    with pytest.raises(NoServingModel):
        lake.models.load()


def test_training_raises_on_empty_input(spark, lake):
    job = TrainingJob(lake.models, NOW)
    empty_labels = create_df(spark, FRAUD_LABEL_SCHEMA, [])
    with pytest.raises(NoTrainingData):
        job.weekly(features(spark))
    with pytest.raises(NoTrainingData):
        job.on_confirmed_labels(features(spark, {}), bronze(spark), empty_labels)
    assert lake.models.versions().count() == 0


@pytest.mark.parametrize(
    ("query", "least_auc"),
    [(queries.weekly_model_training, 0.75), (queries.train_on_confirmed_labels, 0.83)],
)
def test_holdout_metrics(spark, large_sample_dir, query, least_auc):
    rows = query(spark, large_sample_dir).collect()
    test_rows = [row for row in rows if row.is_test]
    for label, count in Counter(row.label for row in rows).items():
        assert sum(row.label == label for row in test_rows) == math.ceil(count / 5)
    assert all(0 <= row.fraud_probability <= 1 for row in rows)

    flagged_labels = [row.label for row in test_rows if row.fraud_probability > 0.5]
    metrics = rows[0]
    assert metrics.auc_roc == pytest.approx(_pairwise_auc(test_rows))
    assert metrics.precision_score == pytest.approx(
        sum(flagged_labels) / len(flagged_labels)
    )
    assert metrics.recall_score == pytest.approx(
        sum(flagged_labels) / sum(row.label for row in test_rows)
    )
    assert metrics.auc_roc >= least_auc


def test_backtest_does_not_leak_future_data_into_training(spark):
    payments, fraud_labels = [], []
    for days_ago in (23, 16, 9, 2):
        for user_index in range(60):
            tx_id = f"{days_ago}-{user_index}"
            is_fraud = user_index < 20
            timestamps = {
                "event_time": epoch_millis(days=-days_ago),
                "loaded_at": at(days=-days_ago),
            }
            amount = 3000 if is_fraud else 20
            payments.append(
                {
                    "transaction_id": tx_id,
                    "user_id": f"u{user_index}",
                    "amount": amount,
                    **timestamps,
                }
            )
            fraud_labels.append((tx_id, is_fraud, "analyst", at(days=7 - days_ago)))
    # Just before the last Monday, fraud is confirmed for half of the users who appear legitimate.
    fraud_labels += [
        (f"23-{user_index}", True, "analyst", at(days=-4))
        for user_index in range(20, 40)
    ]

    weekly_results = records(
        run_weekly_backtest(
            bronze(spark, *payments),
            create_df(spark, FRAUD_LABEL_SCHEMA, fraud_labels),
            NOW,
            0.99,
            SMALL_FOREST_PARAMS,
        )
    )
    assert [row["trained_at"] for row in weekly_results] == [
        naive_timestamp(days=-d, hours=3) for d in (17, 10, 3)
    ]
    result_columns = (
        "version_no",
        "promoted",
        "serving_version",
        "serving_auc_roc",
        "fraud_users",
    )
    assert [
        tuple(row[column] for column in result_columns) for row in weekly_results
    ] == [
        (None, False, None, None, 20),
        (1, True, 1, 1, 20),
        (2, False, 1, 1, 20),
    ]
