"""End-to-end tests that invoke the CLI commands as a scheduler would."""

import pytest

from riskloom.cli import main
from riskloom.plans.dashboards import REPORTS
from riskloom.queries.__main__ import main as run_query
from riskloom.sources.files import read_table, write_merchant_csv
from tests.builders import bronze, collect_column, corrupt_files

AS_OF_ARGS = ("--as-of", "2024-02-01T00:00:00")
SMALL_FOREST_ARGS = ("--trees", "5", "--depth", "3")


@pytest.fixture
def run(spark, lake):
    original_timezone = spark.conf.get("spark.sql.session.timeZone")
    yield lambda command, *options: main([command, "--lake", lake.root, *options])
    spark.conf.set("spark.sql.session.timeZone", original_timezone)


@pytest.fixture
def table(sample_dir):
    return lambda name: f"{sample_dir}/{name}.parquet"


@pytest.fixture
def merchant_csv(spark, sample_dir, tmp_path):
    write_merchant_csv(
        read_table(spark, sample_dir, "merchants"), str(tmp_path / "merchants")
    )
    return str(tmp_path / "merchants")


def test_jobs_requiring_data_fail_on_empty_lake(run, table, merchant_csv):
    assert run("check-freshness") == 1
    assert run("refresh", "--merchants", merchant_csv) == 1
    assert run("export-features") == 1
    assert run("train") == 1
    assert run("score", "--requests", table("score_requests")) == 1
    assert run("compact") == run("list-obsolete") == 0


def test_ingests_feed_and_compacts_bronze(spark, run, lake, table, capsys):
    assert run("publish", "--feed", table("payment_feed"), "--load-id", "feed") == 0
    assert run("ingest", "--source", lake.messages.folder.path, "--drain") == 0
    published_count = lake.messages.read().filter("topic = 'transactions.raw'").count()
    assert (
        lake.bronze.read().count() + lake.dead_letters.read().count()
        == published_count
        > 0
    )
    assert run("check-freshness") == 0

    assert run("replay") == run("replay", "--letters", table("dead_letters")) == 0
    bronze_count = lake.bronze.read().count()
    assert run("compact") == run("list-obsolete") == 0
    assert "load_id=stream-" in capsys.readouterr().out
    assert run("register-bronze", "--name", "from_cli") == 0
    assert spark.table("from_cli").count() == bronze_count


def test_populates_online_store_from_clean_bronze(
    spark, run, lake, merchant_csv, capsys
):
    lake.bronze.append(bronze(spark, {}), "clean")
    assert run("refresh", "--merchants", merchant_csv, *AS_OF_ARGS) == 0
    assert (
        run("check-data", *AS_OF_ARGS) == run("refresh-changed-users", *AS_OF_ARGS) == 0
    )
    assert run("export-features", "--expiry", "60", *AS_OF_ARGS) == 0
    assert run("extend-history", "2024-02-01", "2024-02-02") == 0
    assert lake.profile_history.read().count() == 2
    capsys.readouterr()
    assert run("sql", "SELECT user_id || risk_tier FROM gold_risk_profiles") == 0
    assert "adalow" in capsys.readouterr().out

    stream_args = ("--source", lake.bronze.folder.path, "--drain")
    assert run("enrich-stream", *stream_args) == run("watch-hours", *stream_args) == 0
    assert run("watch-users", *stream_args, *AS_OF_ARGS) == 0
    for sink in (lake.enriched_stream, lake.live_hourly_metrics, lake.live_user_risk):
        assert sink.read().count() == 1


def test_builds_gold_and_dashboards_from_external_bronze_path(
    spark, run, lake, table, merchant_csv, tmp_path
):
    bronze_args = ("--bronze", str(tmp_path / "bronze"), *AS_OF_ARGS)
    for _ in range(2):
        assert (
            run(
                "carry-feed",
                "--feed",
                table("payment_feed"),
                "--load-id",
                "a",
                *bronze_args,
            )
            == 0
        )
    run("refresh", "--merchants", merchant_csv, *bronze_args)
    assert not lake.bronze.folders()

    corrupt_files(str(tmp_path / "bronze"))
    assert (
        run("report", "--only", "transaction_overview", "risk_feed", *bronze_args) == 0
    )
    tx_count = sum(
        collect_column(lake.report("transaction_overview").read(), "tx_count")
    )
    rejected_count = lake.messages.read().filter("topic = 'transactions.dlq'").count()
    feed_count = spark.read.parquet(table("payment_feed")).count()
    assert tx_count + rejected_count + lake.dead_letters.read().count() == feed_count


def test_monitors_serving_log_and_dead_letters(spark, run, lake, table, tmp_path):
    assert run("watch-serving", "--source", table("serving_log"), "--drain") == 0
    assert run("watch-dead-letters", "--source", table("dead_letters"), "--drain") == 0
    assert run("log-calls", "--calls", table("serving_log")) == 0
    for sink in (
        lake.live_serving_metrics,
        lake.live_dead_letter_alerts,
        lake.predictions,
    ):
        assert not sink.read().isEmpty()
    assert (
        run("sql", "SELECT * FROM predictions", "--output", str(tmp_path / "copy")) == 0
    )
    assert (
        spark.read.parquet(str(tmp_path / "copy")).count()
        == lake.predictions.read().count()
    )


@pytest.mark.usefixtures("run")
def test_runs_predefined_query_by_name(sample_dir, capsys):
    run_query(["assertions.check_freshness", sample_dir])
    assert "|fresh " in capsys.readouterr().out
    with pytest.raises(SystemExit):
        run_query(["assertions.no_such_query", sample_dir])


def test_backfill_training_and_scoring_end_to_end(
    spark, run, lake, table, merchant_csv, tmp_path
):
    label_args = ("--labels", table("fraud_labels"))
    requests_path = table("score_requests")
    assert (
        run(
            "backfill",
            "--payments",
            table("raw_transactions"),
            "--load-id",
            "all",
            *AS_OF_ARGS,
        )
        == 0
    )
    assert run("refresh", "--merchants", merchant_csv, *AS_OF_ARGS) == 1
    assert run("check-data", *label_args, *AS_OF_ARGS) == 1

    assert (
        run("train", *label_args, "--min-auc", "0.999", *SMALL_FOREST_ARGS, *AS_OF_ARGS)
        == 0
    )
    assert run("score", "--requests", requests_path) == 1
    assert run("promote", "--min-auc", "0.5") == 0
    assert (
        run(
            "score",
            "--requests",
            requests_path,
            "--responses",
            str(tmp_path / "responses"),
        )
        == 0
    )
    responses_df = spark.read.parquet(str(tmp_path / "responses"))
    assert run("score-stream", "--source", requests_path, "--drain") == 0
    logged_ids = collect_column(lake.predictions.read(), "transaction_id")
    assert sorted(logged_ids) == sorted(
        set(collect_column(responses_df, "transaction_id"))
    )

    assert (
        run("export-features", *AS_OF_ARGS)
        == run("report", *label_args, "--as-of", "2024-02-02")
        == 0
    )
    assert all(lake.report(name).exists() for name in REPORTS)
    assert sum(
        collect_column(lake.report("scoring_overview").read(), "logged_count")
    ) == len(logged_ids)
    retrain_args = ("--test-from", "2024-02-01T03:00", "--model-name", "from_log")
    production_run_id = lake.models.versions().first().run_id
    assert run("retrain", *label_args, *retrain_args, *SMALL_FOREST_ARGS) == 0

    assert run("set-stage", production_run_id, "Archived") == 0
    assert run("score", "--requests", requests_path) == 1
    assert (
        run("backtest", *label_args, *SMALL_FOREST_ARGS, "--as-of", "2024-02-06") == 0
    )


def test_run_all_is_idempotent(run, lake, table, merchant_csv):
    def run_and_count_rows():
        input_args = ("--messages", table("raw_messages"), "--merchants", merchant_csv)
        input_args += (
            "--labels",
            table("fraud_labels"),
            "--requests",
            table("score_requests"),
        )
        assert run("run-all", *input_args, *SMALL_FOREST_ARGS, *AS_OF_ARGS) == 0
        tables = [*lake.tables().values(), lake.models.table]
        return [
            lake_table.read().count() for lake_table in tables if lake_table.folders()
        ]

    initial_counts = run_and_count_rows()
    assert len(initial_counts) == 14 and all(initial_counts)
    assert run_and_count_rows() == initial_counts
