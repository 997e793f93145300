import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from riskloom import schemas
from riskloom.plans import compaction
from riskloom.plans.lakehouse import Lakehouse
from riskloom.plans.refresh import publish_layers
from riskloom.sources import catalog, tables
from riskloom.sources.files import read_merchant_csv, write_merchant_csv
from riskloom.sources.tables import SnapshotTable
from tests.builders import (
    NOW,
    simulate_interrupted_write,
    bronze,
    collect_column,
    create_df,
    epoch_millis,
)
from tests.comparing import assert_same_rows

TWO_DAY_PAYMENT_OVERRIDES = (
    {"event_time": epoch_millis(days=-1)},
    {"event_time": epoch_millis(days=-2)},
)


def _list_data_files(table) -> set[str]:
    return set(table.read().inputFiles())


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_append_is_idempotent_per_load_id(spark, tmp_path, file_format):
    table = Lakehouse(spark, str(tmp_path), file_format).bronze
    assert table.read().count() == 0
    table.append(bronze(spark), "empty")
    for load_id in ("a", "a", "b"):
        table.append(bronze(spark, *TWO_DAY_PAYMENT_OVERRIDES), load_id)
    assert table.read().count() == 4
    assert table.read().columns == schemas.BRONZE.names


def test_interrupted_load_is_not_visible_until_retried(spark, lake):
    lake.bronze.append(bronze(spark, *TWO_DAY_PAYMENT_OVERRIDES), "a")
    simulate_interrupted_write(lake.bronze.folder.path)
    assert lake.bronze.read().count() == 0
    lake.bronze.append(bronze(spark, *TWO_DAY_PAYMENT_OVERRIDES), "a")
    assert lake.bronze.read().count() == 2


@pytest.mark.parametrize("load_id", ["", "../up", "a/b", "_hidden", "rewrite-1"])
def test_append_rejects_unsafe_load_ids(spark, lake, load_id):
    with pytest.raises(ValueError):
        lake.bronze.append(bronze(spark, {}), load_id)


def test_append_supports_additive_schema_evolution(spark, lake):
    lake.bronze.append(bronze(spark, {}), "old")
    old_files = _list_data_files(lake.bronze)
    lake.bronze.append(bronze(spark, {}).withColumn("channel", F.lit("app")), "new")
    assert old_files < _list_data_files(lake.bronze)
    assert set(collect_column(lake.bronze.read(), "channel")) == {None, "app"}


def test_all_readers_see_new_loads_and_columns_before_and_after_compaction(spark, lake):
    def publish_and_read_channels():
        publish_layers(lake, lake.bronze.read(), NOW)
        dfs = [
            lake.bronze.read(),
            spark.table("bronze_transactions"),
            spark.table("growing"),
        ]
        return [sorted(collect_column(df.fillna("-"), "channel")) for df in dfs]

    lake.bronze.append(bronze(spark, {}), "a")
    catalog.register_table(lake.bronze, "growing")
    other_writer = Lakehouse(spark, lake.root).bronze
    other_writer.append(bronze(spark, {}).withColumn("channel", F.lit("app")), "b")
    assert publish_and_read_channels() == [["-", "app"]] * 3
    other_writer.append(bronze(spark, {}), "c")
    assert publish_and_read_channels() == [["-", "-", "app"]] * 3
    compaction.compact(other_writer)
    for folder in lake.bronze.obsolete_folders():
        shutil.rmtree(folder)
    assert publish_and_read_channels() == [["-", "-", "app"]] * 3


def test_compaction_preserves_rows_and_columns_after_interruption(spark, lake):
    table = lake.bronze
    table.append(
        bronze(
            spark, *TWO_DAY_PAYMENT_OVERRIDES, {"event_time": epoch_millis(days=-9)}
        ),
        "a",
    )
    table.append(bronze(spark, *TWO_DAY_PAYMENT_OVERRIDES), "b")
    table.append(
        bronze(spark, *TWO_DAY_PAYMENT_OVERRIDES).withColumn("channel", F.lit("app")),
        "c",
    )
    expected_df = table.read()

    compaction.compact(table)
    simulate_interrupted_write(table.folder.path)
    assert len(_list_data_files(table)) == 7

    assert compaction.compact(table) == 2
    assert compaction.compact(table) == 0
    assert len(_list_data_files(table)) == 3
    assert_same_rows(table.read(), expected_df)


def test_append_stays_idempotent_after_obsolete_files_are_deleted(spark, lake):
    table = lake.bronze
    for load_id in "abc":
        table.append(bronze(spark, *TWO_DAY_PAYMENT_OVERRIDES), load_id)
        compaction.compact(table)
    for folder in table.obsolete_folders():
        shutil.rmtree(folder)
    assert table.obsolete_folders() == []
    table.append(bronze(spark, *TWO_DAY_PAYMENT_OVERRIDES), "a")
    assert table.read().count() == 6
    assert len(list(Path(table.folder.path).rglob("part-*"))) == 2


@pytest.mark.parametrize("name", ["bronze", "enriched_stream"])
def test_compaction_marks_empty_loads_obsolete(spark, lake, name):
    table = lake.tables()[name]
    for load_id, overrides in {"a": [{}], "b": [], "c": [{}], "d": []}.items():
        table.append(bronze(spark, *overrides).drop("amount"), load_id)
    compaction.compact(table)
    assert sorted(folder[-1] for folder in table.obsolete_folders()) == list("abcd")
    assert (table.read().count(), len(_list_data_files(table))) == (2, 1)


def test_compaction_tolerates_non_monotonic_clock(spark, lake, monkeypatch):
    timestamps = iter(range(999, 0, -1))
    monkeypatch.setattr(
        tables, "time", SimpleNamespace(time_ns=lambda: next(timestamps))
    )
    for load_id in "abc":
        lake.bronze.append(bronze(spark, {}), load_id)
        compaction.compact(lake.bronze)
    assert lake.bronze.read().count() == 3


def test_compaction_splits_large_partitions_and_skips_full_files(spark, lake):
    lake.bronze.append(bronze(spark, *[{}] * 10), "full")
    full_files = _list_data_files(lake.bronze)
    lake.bronze.append(
        bronze(spark, *[{}] * 24).repartition(24), "crumbs", rebalance=False
    )
    compaction.compact(lake.bronze, rows_per_file=8)
    assert full_files < _list_data_files(lake.bronze)
    assert 1 < len(_list_data_files(lake.bronze) - full_files) <= 3
    assert lake.bronze.read().count() == 34


@pytest.fixture
def keyed(spark, tmp_path):
    return SnapshotTable(spark, str(tmp_path / "keyed"), "k")


def test_upsert_replaces_by_key_and_adopts_new_schema(spark, keyed):
    with pytest.raises(FileNotFoundError):
        keyed.read()
    keyed.upsert(
        create_df(
            spark, "k string, v int, gone int", [("a", 1, 1), ("b", 1, 1), (None, 1, 1)]
        )
    )
    for _ in range(2):
        keyed.upsert(
            create_df(
                spark, "k string, added string, v int", [("b", "x", 2), (None, "x", 2)]
            )
        )
    assert keyed.read().columns == ["k", "added", "v"]
    assert set(keyed.read().collect()) == {
        ("a", None, 1),
        ("b", "x", 2),
        (None, "x", 2),
    }


def test_interrupted_upsert_preserves_previous_snapshot(spark, keyed):
    for value in (1, 2):
        keyed.upsert(create_df(spark, "k string, v int", [("a", value)]))
    simulate_interrupted_write(keyed.folder.path)
    assert collect_column(keyed.read(), "v") == [1]
    keyed.upsert(create_df(spark, "k string, v int", [("b", 3)]))
    assert set(keyed.read().collect()) == {("a", 1), ("b", 3)}


def test_upsert_is_not_visible_until_unchanged_rows_are_written(
    spark, keyed, monkeypatch
):
    keyed.upsert(create_df(spark, "k string, v int", [("a", 1)]))

    def simulate_crash(*args):
        raise ConnectionError("the job was stopped")

    monkeypatch.setattr(tables, "not_replaced", simulate_crash)
    with pytest.raises(ConnectionError):
        keyed.upsert(create_df(spark, "k string, v int", [("b", 2)]))
    assert keyed.read().collect() == [("a", 1)]


def test_patches_are_compacted_when_pending_limit_is_exceeded(spark, keyed):
    keyed.MAX_PENDING_CHANGES = 2
    expected, folder_counts = {}, []
    for value, key in enumerate("abbca"):
        keyed.patch(create_df(spark, "k string, v int", [(key, value)]))
        expected[key] = value
        assert sorted(keyed.read().collect()) == sorted(expected.items())
        folder_counts.append(len(keyed.folders()))
    assert folder_counts == [1, 2, 3, 1, 2]
    assert len(keyed.obsolete_folders()) == 3


def test_registered_table_reads_only_committed_loads_and_prunes_partitions(spark, lake):
    for load_id in ("a", "b", "stopped"):
        lake.bronze.append(bronze(spark, *TWO_DAY_PAYMENT_OVERRIDES), load_id)
        catalog.register_table(lake.bronze, "registered")
    simulate_interrupted_write(lake.bronze.folder.path)
    catalog.register_table(lake.bronze, "registered")
    assert spark.table("registered").count() == 4

    for path in Path(lake.bronze.folder.path).rglob("event_date=2024-01-30/part-*"):
        path.write_text("deliberately unreadable")
    filtered_df = spark.sql(
        "SELECT amount FROM registered WHERE event_date >= '2024-01-31'"
    )
    assert collect_column(filtered_df, "amount") == [25, 25]


def test_registers_partitioned_directory_as_external_table(spark, tmp_path):
    bronze(spark, *TWO_DAY_PAYMENT_OVERRIDES).write.partitionBy("event_date").parquet(
        str(tmp_path / "plain")
    )
    catalog.register_external_table(spark, "plain", str(tmp_path / "plain"))
    assert set(collect_column(spark.table("plain"), "event_date")) == {
        date(2024, 1, 30),
        date(2024, 1, 31),
    }


def test_register_table_does_not_replace_managed_table(spark, lake):
    spark.range(3).write.saveAsTable("managed")
    with pytest.raises(ValueError):
        catalog.register_table(lake.bronze, "managed")
    assert spark.table("managed").count() == 3


def test_merchant_csv_round_trips_special_characters(spark, tmp_path):
    texts = [
        ' a, "b" ',
        "back\\slash\\",
        '\\"',
        "two\nlines",
        "dos\r\nline",
        "mac\rline",
        "#商店",
        '""',
    ]
    merchants_df = create_df(
        spark,
        schemas.MERCHANT_SCHEMA,
        [(text,) * 4 for text in [*texts, " ", "", None]],
    )
    write_merchant_csv(merchants_df, str(tmp_path / "list"))
    loaded_df = read_merchant_csv(spark, str(tmp_path / "list"))
    assert_same_rows(loaded_df, merchants_df.replace("", None))


def test_merchant_csv_with_mismatched_header_is_rejected(spark, tmp_path):
    (tmp_path / "list.csv").write_text(
        "merchant_name,merchant_id,category,risk_tier\na,b,c,d\n"
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_merchant_csv(spark, str(tmp_path / "list.csv")).collect()
