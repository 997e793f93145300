"""Check that streaming matches batch output with out-of-order input, micro-batches and crashes."""

import shutil
from datetime import timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import functions as F

from riskloom import schemas
from riskloom.operators import alerts, messages, quality, serving_metrics
from riskloom.plans import compaction
from riskloom.queries import hours, silver, users
from riskloom.sources.files import INPUT_TABLES, read_table, stream_files
from riskloom.sources.following import follow_table, list_deletable_dirs
from riskloom.streaming import live_tables
from riskloom.streaming.ingest import (
    start_copy_stream,
    start_enrichment_stream,
    start_ingest_stream,
)
from riskloom.streaming.runner import Progress
from tests.builders import (
    NOW,
    make_ingested_payment,
    simulate_interrupted_write,
    bronze,
    collect_column,
    corrupt_files,
    append_input_file,
    epoch_millis,
)
from tests.comparing import assert_same_rows, assert_state_updated_once


@pytest.fixture
def run_with_a_crash(spark, tmp_path, awkward_dir, monkeypatch):
    """Return a runner that streams a table in random order as four micro-batches.

    The second batch crashes after the sink write but before the checkpoint commit.
    """

    def run(table_name, start_query, sink, write_method):
        rows = pq.read_table(Path(awkward_dir, f"{table_name}.parquet")).to_pylist()
        Random(3).shuffle(rows)
        input_dir = tmp_path / "inbox"
        schema = INPUT_TABLES[table_name]

        def process_available():
            stream = stream_files(spark, str(input_dir), schema, files_per_batch=1)
            query = start_query(
                stream, Progress(str(tmp_path / "progress"), interval=None)
            )
            query.awaitTermination()
            assert_state_updated_once(query)
            return [progress.batchId for progress in query.recentProgress]

        def write_and_crash(*args, write=getattr(sink, write_method)):
            write(*args)
            raise ConnectionError("the job was stopped")

        append_input_file(input_dir, schema, rows[0::4])
        process_available()
        append_input_file(input_dir, schema, rows[1::4])
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(sink, write_method, write_and_crash)
            process_available()
        append_input_file(input_dir, schema, rows[2::4])
        append_input_file(input_dir, schema, rows[3::4])
        assert process_available() == [1, 2, 3]

    return run


@pytest.mark.parametrize(
    ("topic", "payload_format"),
    [("transactions.raw", "avro"), ("transactions.json", "json")],
)
def test_messages_are_ingested_exactly_once(
    spark, lake, awkward_dir, run_with_a_crash, topic, payload_format
):
    def decode_topic(df):
        return messages.decode_payments(
            df.filter(F.col("topic") == topic), payload_format
        )

    def start_query(stream, config):
        return start_ingest_stream(
            decode_topic(stream), lake.bronze, lake.dead_letters, config, lambda: NOW
        )

    run_with_a_crash("raw_messages", start_query, lake.bronze, "append")
    valid_df, invalid_df = quality.validate_payments(
        decode_topic(read_table(spark, awkward_dir, "raw_messages"))
    )
    assert_same_rows(quality.with_load_metadata(valid_df, NOW), lake.bronze.read())
    assert_same_rows(
        lake.dead_letters.read(), invalid_df.select("partition_id", "msg_offset")
    )


def test_enrichment_stream_matches_batch(spark, lake, awkward_dir, run_with_a_crash):
    def start_query(stream, config):
        merchants_df = read_table(spark, awkward_dir, "merchants")
        return start_enrichment_stream(
            stream, lambda: merchants_df, lake.enriched_stream, config
        )

    run_with_a_crash("raw_transactions", start_query, lake.enriched_stream, "append")
    expected_df = silver.enrich_transactions(spark, awkward_dir).withColumn(
        "msg_key", F.col("user_id")
    )
    assert_same_rows(lake.enriched_stream.read(), expected_df)


def test_hourly_metrics_stream_matches_batch(
    spark, lake, awkward_dir, run_with_a_crash
):
    table = lake.live_hourly_metrics

    def start_query(stream, config):
        return live_tables.start_hourly_metrics_stream(stream, table, config)

    run_with_a_crash("raw_transactions", start_query, table, "add")
    assert_same_rows(
        table.read(), hours.hourly_metrics(spark, awkward_dir).drop("fraud_rate")
    )


def test_user_risk_stream_matches_batch(spark, lake, awkward_dir, run_with_a_crash):
    table = lake.live_user_risk

    def start_query(stream, config):
        return live_tables.start_user_risk_stream(stream, table, config, NOW)

    run_with_a_crash("raw_transactions", start_query, table, "add")
    assert_same_rows(users.user_risk_profiles(spark, awkward_dir), table.read())


def test_serving_metrics_stream_matches_batch(
    spark, lake, awkward_dir, run_with_a_crash
):
    table = lake.live_serving_metrics

    def start_query(stream, config):
        return live_tables.start_serving_metrics_stream(stream, table, config)

    run_with_a_crash("serving_log", start_query, table, "patch")
    calls_df = read_table(spark, awkward_dir, "serving_log")
    assert_same_rows(table.read(), serving_metrics.trailing_traffic(calls_df))


def test_dead_letter_alerts_stream_matches_batch(
    spark, lake, awkward_dir, run_with_a_crash
):
    table = lake.live_dead_letter_alerts

    def start_query(stream, config):
        return live_tables.start_dead_letter_alerts_stream(stream, table, config)

    run_with_a_crash("dead_letters", start_query, table, "patch")
    dead_letters_df = read_table(spark, awkward_dir, "dead_letters")
    assert_same_rows(table.read(), alerts.dead_letter_alerts(dead_letters_df))


def test_running_stream_picks_up_new_input(spark, lake, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    config = Progress(str(tmp_path / "progress"), timedelta(milliseconds=100))
    stream = stream_files(spark, str(input_dir), schemas.RAW_PAYMENT)
    query = start_ingest_stream(stream, lake.bronze, lake.dead_letters, config)
    try:
        for expected_count in (1, 2):
            append_input_file(input_dir, schemas.RAW_PAYMENT, [make_ingested_payment()])
            query.processAllAvailable()
            assert lake.bronze.read().count() == expected_count
    finally:
        query.stop()


def test_missing_source_path_raises(spark, tmp_path):
    with pytest.raises(AnalysisException):
        stream_files(spark, str(tmp_path / "mistyped"), schemas.RAW_PAYMENT)


def test_two_streams_can_share_a_sink(spark, lake, tmp_path):
    for name in ("east", "west"):
        append_input_file(
            tmp_path / name, schemas.RAW_PAYMENT, [make_ingested_payment(city=name)]
        )
        stream = stream_files(spark, str(tmp_path / name), schemas.RAW_PAYMENT)
        config = Progress(lake.progress_folder(name), interval=None)
        start_ingest_stream(
            stream, lake.bronze, lake.dead_letters, config
        ).awaitTermination()
    assert sorted(collect_column(lake.bronze.read(), "city")) == ["east", "west"]


def test_existing_and_new_consumers_read_each_row_exactly_once(spark, lake):
    def assert_caught_up(consumer_name):
        config = Progress(lake.progress_folder(consumer_name), interval=None)
        sink = lake.bronze.at(f"{lake.root}/{consumer_name}")
        stream = follow_table(lake.bronze, config.folder, files_per_batch=2)
        start_copy_stream(stream, sink, config).awaitTermination()
        assert_same_rows(sink.read(), lake.bronze.read())

    assert_caught_up("slow")
    lake.bronze.append(
        bronze(spark, {}, {}, {"event_time": epoch_millis(days=-9)}), "a"
    )
    lake.bronze.append(bronze(spark, {"user_id": "bo"}), "b")
    simulate_interrupted_write(lake.bronze.folder.path)
    assert_caught_up("running")
    lake.bronze.append(bronze(spark, {"user_id": "bo"}), "b")
    compaction.compact(lake.bronze)
    assert_caught_up("running")
    assert_caught_up("before-retirement")

    assert list_deletable_dirs(lake.bronze) == []
    assert_caught_up("slow")
    for folder in list_deletable_dirs(lake.bronze):
        shutil.rmtree(folder)
    assert lake.bronze.obsolete_folders() == []
    lake.bronze.append(bronze(spark, {"user_id": "cy"}), "c")
    assert_caught_up("after-retirement")
    compaction.compact(lake.bronze)
    for consumer_name in ("running", "before-retirement", "after-retirement"):
        assert_caught_up(consumer_name)
    assert lake.bronze.read().count() == 5


def test_stream_files_rejects_table_directory(spark, lake):
    lake.bronze.append(bronze(spark, {}), "a")
    with pytest.raises(ValueError, match="follow_table"):
        stream_files(spark, lake.bronze.folder.path, schemas.RAW_PAYMENT)


def test_live_totals_survive_compaction_and_checkpoint_reset_without_reading_sink(
    spark, lake
):
    table = lake.live_hourly_metrics

    def append_and_process(stream_name, *load_ids):
        for load_id in load_ids:
            lake.bronze.append(bronze(spark, {"user_id": load_id[0]}), load_id)
        config = Progress(lake.progress_folder(stream_name), interval=None)
        stream = follow_table(lake.bronze, config.folder, files_per_batch=1)
        live_tables.start_hourly_metrics_stream(
            stream, table, config
        ).awaitTermination()

    def read_counts():
        return table.read().select("tx_count", "unique_users").collect()

    append_and_process("first", "ada", "bo")
    assert (read_counts(), table.fold(), read_counts(), len(table.folders())) == (
        [(2, 2)],
        2,
        [(2, 2)],
        1,
    )
    compaction.compact(lake.bronze)
    append_and_process("first", "again")
    assert read_counts() == [(3, 2)]
    corrupt_files(table.folder.path)
    append_and_process("first", "cy")
    append_and_process("afresh")
    assert read_counts() == [(4, 3)]


def test_hourly_metrics_include_future_dated_and_late_events(spark, lake, tmp_path):
    input_dir = tmp_path / "inbox"
    for hours_ago in ([9, 9, 9, -5000], [1], [9, 2]):
        append_input_file(
            input_dir,
            schemas.RAW_PAYMENT,
            [
                make_ingested_payment(event_time=epoch_millis(hours=-n))
                for n in hours_ago
            ],
        )
    live_tables.start_hourly_metrics_stream(
        stream_files(spark, str(input_dir), schemas.RAW_PAYMENT, files_per_batch=1),
        lake.live_hourly_metrics,
        Progress(lake.progress_folder("hours"), interval=None),
    ).awaitTermination()
    metrics_df = lake.live_hourly_metrics.read().orderBy("hour_bucket")
    assert metrics_df.select("tx_count", "unique_users").collect() == [
        (4, 1),
        (1, 1),
        (1, 1),
        (1, 1),
    ]
