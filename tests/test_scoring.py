import statistics
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from riskloom import schemas
from riskloom.models import forest, split
from riskloom.models.forest import ForestParams
from riskloom.models.serving import ServingModel
from riskloom.operators import serving_metrics
from riskloom.plans import compaction
from riskloom.plans.scoring import Scorer
from riskloom.queries import scoring as queries
from riskloom.queries.common import PROFILES_SQL, json_fields_sql
from riskloom.queries.intake import JSON_MESSAGES_SQL
from riskloom.queries.online_store import FEATURE_LOOKUP_SQL
from riskloom.sources.files import stream_files, iter_ordered_streams
from riskloom.streaming.runner import Progress
from riskloom.streaming.scoring import start_scoring_stream
from tests.builders import (
    at,
    collect_column,
    corrupt_files,
    append_input_file,
    make_feature_entry,
    features,
    create_df,
    make_score_request,
)
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    assert_state_updated_once,
    run_sql,
)

REQUESTS = [
    make_score_request(1, transaction_id="a", amount=None),
    make_score_request(3, transaction_id="a", user_id="calm"),
    make_score_request(2, transaction_id="a", user_id="wild"),
    make_score_request(4, transaction_id="b", user_id="stranger", amount=9e9),
    make_score_request(5, transaction_id=None),
    make_score_request(6, transaction_id="b", user_id="wild", received_at=at(days=90)),
    make_score_request(7, transaction_id="c", user_id="calm", received_at=at(days=-90)),
    make_score_request(8, transaction_id=None),
]


@pytest.fixture(scope="module")
def model(spark):
    """Train a model that predicts fraud for users with a high device count."""
    users_df = features(spark, *[{}, {"unique_devices_30d": 9}] * 20)
    labelled_df = users_df.withColumn(
        "label", (F.col("unique_devices_30d") > 3).cast("int")
    )
    return ServingModel(
        forest.fit(split.stratified_split(labelled_df), ForestParams(trees=30)), "4"
    )


@pytest.fixture
def store(spark, lake):
    entries = [
        make_feature_entry("calm"),
        make_feature_entry("wild", unique_devices_30d=9),
    ]
    lake.feature_store.replace(create_df(spark, schemas.FEATURE_ENTRY_SCHEMA, entries))
    return lake.feature_store


def _score(spark, lake, model, requests, log_table=None):
    requests_df = create_df(spark, schemas.SCORE_REQUEST_SCHEMA, requests)
    return replace(Scorer.of(lake, model), log=log_table or lake.predictions).score(
        requests_df
    )


def _start(spark, lake, model, input_dir, interval=None, on_store_error="fail"):
    stream = stream_files(
        spark, str(input_dir), schemas.SCORE_REQUEST_SCHEMA, files_per_batch=1
    )
    config = Progress(lake.progress_folder("scoring"), interval)
    return start_scoring_stream(stream, Scorer.of(lake, model, on_store_error), config)


def test_retries_are_scored_but_logged_once(spark, lake, model, store):
    scores = {
        row.request_id: row for row in _score(spark, lake, model, REQUESTS).collect()
    }
    assert sorted(scores) == [2, 3, 4, 6, 7]
    assert (
        scores[2].fraud_probability
        == scores[6].fraud_probability
        > scores[3].fraud_probability
    )
    assert (scores[4].feature_source, scores[4].model_version) == ("fallback", "4")

    _score(spark, lake, model, [*REQUESTS, make_score_request(0, transaction_id="a")])
    assert sorted(collect_column(lake.predictions.read(), "request_id")) == [2, 4, 7]
    assert sorted(collect_column(lake.refused_requests.read(), "request_id")) == [
        1,
        5,
        8,
    ]


def test_missing_feature_store_uses_fallback_for_all_requests(spark, lake, model):
    scored_df = _score(spark, lake, model, REQUESTS)
    assert collect_column(
        scored_df.select("feature_source", "fraud_probability").distinct(),
        "feature_source",
    ) == ["fallback"]


def test_stream_log_matches_batch_log_after_crash_recovery(
    spark, lake, model, store, tmp_path, monkeypatch
):
    input_dir = tmp_path / "inbox"
    for batch in (REQUESTS[:4], REQUESTS[4:6], REQUESTS[6:]):
        append_input_file(input_dir, schemas.SCORE_REQUEST_SCHEMA, batch)

    def append_and_crash(df, load_id, append=lake.predictions.append):
        append(df, load_id)
        raise ConnectionError("the job was stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(lake.predictions, "append", append_and_crash)
        _start(spark, lake, model, input_dir).awaitTermination()
    _start(spark, lake, model, input_dir).awaitTermination()
    assert sorted(collect_column(lake.refused_requests.read(), "request_id")) == [
        1,
        5,
        8,
    ]

    batch_log = lake.predictions.at(str(tmp_path / "batch-log"))
    _score(spark, lake, model, REQUESTS, batch_log)
    assert_same_rows(lake.predictions.read(), batch_log.read())


def test_stream_picks_up_feature_updates_and_external_log_writes(
    spark, lake, model, tmp_path
):
    input_dir = tmp_path / "inbox"
    append_input_file(input_dir, schemas.SCORE_REQUEST_SCHEMA, [make_score_request(1)])
    query = _start(spark, lake, model, input_dir, interval=timedelta(milliseconds=100))
    try:
        query.processAllAvailable()
        lake.feature_store.replace(
            create_df(spark, schemas.FEATURE_ENTRY_SCHEMA, [make_feature_entry("ada")])
        )
        _score(spark, lake, model, [make_score_request(2, transaction_id="by-batch")])
        append_input_file(
            input_dir,
            schemas.SCORE_REQUEST_SCHEMA,
            [make_score_request(3, transaction_id="by-batch"), make_score_request(4)],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_state_updated_once(query)
    logged_df = lake.predictions.read().select("request_id", "feature_source")
    assert sorted(logged_df.collect()) == [(1, "fallback"), (2, "cache"), (4, "cache")]


def test_dashboard_metrics_match_scoring_output_after_rerun(spark, lake, model, store):
    for _ in range(2):
        _score(spark, lake, model, REQUESTS)
    overview_df = serving_metrics.build_overview(
        lake.calls.read(), lake.predictions.read()
    )
    counts_df = overview_df.orderBy("window_start").drop(
        "window_start", "mean_probability"
    )
    assert counts_df.collect() == [
        (0, 1, 1, 1, 1, 1.0, 0, 0, 1, 4.0),
        (1, 3, 4, 2, 2, 2 / 3, 1, 0, 2, 4.0),
        (2, 0, 4, 0, 0, None, 0, 0, 0, 4.0),
        (0, 1, 5, 0, 1, 1.0, 1, 0, 0, 4.0),
    ]
    assert (
        sum(
            collect_column(
                serving_metrics.prediction_rate(lake.calls.read()), "prediction_count"
            )
        )
        == 5
    )


@pytest.mark.parametrize("rows_per_batch", [3, 100])
def test_unordered_input_produces_same_log_for_any_batch_size(
    spark, lake, model, rows_per_batch
):
    requests_df = create_df(
        spark, schemas.SCORE_REQUEST_SCHEMA, REQUESTS[::-1]
    ).repartition(3)
    config = Progress(lake.progress_folder("scoring"), interval=None)
    for stream in iter_ordered_streams(requests_df, "request_id", rows_per_batch):
        start_scoring_stream(stream, Scorer.of(lake, model), config).awaitTermination()
    assert sorted(collect_column(lake.predictions.read(), "request_id")) == [2, 4, 7]
    assert len(lake.calls.folders()) == -(-len(REQUESTS) // rows_per_batch)


def test_stream_does_not_reread_own_log_after_compaction(spark, lake, model, tmp_path):
    input_dir = tmp_path / "inbox"
    for request_id in (1, 2):
        append_input_file(
            input_dir, schemas.SCORE_REQUEST_SCHEMA, [make_score_request(request_id)]
        )
    _start(spark, lake, model, input_dir).awaitTermination()
    assert compaction.compact(lake.predictions) == 1
    corrupt_files(lake.predictions.folder.path)

    append_input_file(
        input_dir,
        schemas.SCORE_REQUEST_SCHEMA,
        [make_score_request(3), make_score_request(4, transaction_id="t1")],
    )
    _start(spark, lake, model, input_dir).awaitTermination()
    latest_load_df = lake.predictions.read(folders=lake.predictions.folders()[-1:])
    assert collect_column(latest_load_df, "request_id") == [3]


def test_corrupt_store_fails_or_falls_back_per_config(
    spark, lake, model, store, tmp_path, caplog
):
    input_dir = tmp_path / "inbox"
    corrupt_files(store.folder.path)
    append_input_file(
        input_dir, schemas.SCORE_REQUEST_SCHEMA, [make_score_request(1, user_id="wild")]
    )
    with pytest.raises(StreamingQueryException):
        _start(spark, lake, model, input_dir).awaitTermination()
    _start(spark, lake, model, input_dir, on_store_error="fallback").awaitTermination()
    assert "the store failed" in caplog.text

    store.replace(
        create_df(
            spark,
            schemas.FEATURE_ENTRY_SCHEMA,
            [make_feature_entry("wild", unique_devices_30d=9)],
        )
    )
    append_input_file(
        input_dir, schemas.SCORE_REQUEST_SCHEMA, [make_score_request(2, user_id="wild")]
    )
    _start(spark, lake, model, input_dir, on_store_error="fallback").awaitTermination()
    calls_df = lake.calls.read().select(
        "store_failed", "feature_source", "unique_devices_30d"
    )
    assert sorted(calls_df.collect()) == [(False, "cache", 9), (True, "fallback", 1)]
    assert lake.predictions.read().count() == 2


def test_retraining_uses_point_in_time_features(spark, data_dir):
    retrained_df = queries.retrain_from_prediction_log(spark, data_dir)
    inputs_df = retrained_df.drop("fraud_probability", "auc_roc", "served_auc")
    assert_matches_sql(inputs_df, queries.INPUTS_AT_PREDICTION_SQL, data_dir)

    test_rows = retrained_df.filter("is_test").collect()
    positive_scores, negative_scores = (
        [row.fraud_probability for row in test_rows if row.label == label]
        for label in (1, 0)
    )
    concordance = [
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    ]
    assert test_rows[0].auc_roc == pytest.approx(statistics.fmean(concordance))


def test_sample_request_scores_are_consistent_with_features(spark, sample_dir):
    features_by_request = {
        row.pop("request_id"): row for row in run_sql(FEATURE_LOOKUP_SQL, sample_dir)
    }
    responses = queries.score_transactions(spark, sample_dir).collect()
    assert sorted(row.request_id for row in responses) == sorted(features_by_request)

    score_by_features = {}
    scores_by_device_flag = {True: [], False: []}
    first_responses = {}
    for row in sorted(responses):
        user_id, source, *values = features_by_request[row.request_id].values()
        assert (row.user_id, row.feature_source, row.model_version) == (
            user_id,
            source,
            "1",
        )
        assert (
            score_by_features.setdefault(tuple(values), row.fraud_probability)
            == row.fraud_probability
        )
        scores_by_device_flag[values[4] > 3].append(row.fraud_probability)
        first_responses.setdefault(row.transaction_id, row)
    assert statistics.mean(scores_by_device_flag[True]) > statistics.mean(
        scores_by_device_flag[False]
    )

    streamed_rows = queries.stream_score_transactions(spark, sample_dir).collect()
    assert len(streamed_rows) == len(first_responses)
    for row in streamed_rows:
        expected = first_responses[row.transaction_id]
        assert (row.request_id, row.risk_tier) == (
            expected.request_id,
            expected.risk_tier,
        )
        assert row.fraud_probability == pytest.approx(
            expected.fraud_probability, abs=5.1e-5
        )


def test_end_to_end_scoring_uses_history_and_new_messages(spark, sample_dir):
    scored_df = queries.ingest_to_scores(spark, sample_dir).cache()
    expected_sql = f"""
    WITH {JSON_MESSAGES_SQL},
    both_sources AS (
        FROM raw_transactions UNION ALL BY NAME SELECT {json_fields_sql()} FROM json_messages
    )
    FROM (
        WITH raw_transactions AS (FROM both_sources), {PROFILES_SQL}
        SELECT request_id, user_id, if(risk_tier IS NULL, 'fallback', 'cache') AS feature_source,
            tx_count_30d, risk_tier AS rule_tier
        FROM (FROM score_requests WHERE COLUMNS(*) IS NOT NULL) LEFT JOIN profiles USING (user_id)
    )"""
    assert_matches_sql(
        scored_df.drop("fraud_probability", "model_tier"), expected_sql, sample_dir
    )
    for row in scored_df.collect():
        assert 0 <= row.fraud_probability <= 1
        tier_index = (row.fraud_probability > 0.4) + (row.fraud_probability > 0.7)
        assert row.model_tier == ("low", "medium", "high")[tier_index]
