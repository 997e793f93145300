"""Test rolling windows against a brute-force reference, with and without hot keys."""

import operator
import statistics
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from riskloom.functions import mergeable
from riskloom.functions.times import MINUTE
from riskloom.operators import keyed
from riskloom.operators.keyed import BusyKeys
from riskloom.operators.windows import rolling_distinct, rolling_window, running_totals
from tests.builders import at, create_df
from tests.comparing import assert_same_records, records

_SCHEMA = "id int, k string, event_at timestamp, x double, tag string"

parametrize_hot_keys = pytest.mark.parametrize(
    "busy",
    [BusyKeys("k"), BusyKeys("k", ("a",)), BusyKeys("k", ("a", "", None))],
    ids=repr,
)


def _generate_events(seed: int, count: int = 400) -> list[dict]:
    rng = Random(seed)
    return [
        {
            "id": event_id,
            "k": rng.choice(["a", "a", "a", "", None, f"rare{event_id % 40}"]),
            "event_at": at(
                days=-rng.randrange(12), seconds=rng.choice([-1, 0, 0, 1, 40_000])
            ),
            "x": rng.choice([None, 1e6, 1e6 + 0.25, 1e6 + rng.randrange(99)]),
            "tag": rng.choice([None, "", f"v{rng.randrange(30)}"]),
        }
        for event_id in range(count)
    ]


def _iter_window_frames(rows: list[dict], days: int):
    for row in rows:
        start, end = row["event_at"] - timedelta(days=days), row["event_at"]
        yield row, [
            r for r in rows if r["k"] == row["k"] and start <= r["event_at"] <= end
        ]


@parametrize_hot_keys
@pytest.mark.parametrize("days", [1, 3])
def test_rolling_aggregates(spark, busy, days):
    rows, x = _generate_events(days), F.col("x")
    aggregates = {
        "n": mergeable.count(),
        "total": mergeable.total(x),
        "least": mergeable.minimum(x),
        "greatest": mergeable.maximum(x),
        "mean": mergeable.mean(x),
        "spread": mergeable.stddev(x),
        "any_untagged": mergeable.associative_aggregate(
            F.col("tag").isNull(), F.bool_or, operator.or_
        ),
    }
    expected = []
    for row, window_rows in _iter_window_frames(rows, days):
        values = [event["x"] for event in window_rows if event["x"] is not None]
        expected.append(
            {
                "id": row["id"],
                "n": len(window_rows),
                "total": sum(values) if values else None,
                "least": min(values, default=None),
                "greatest": max(values, default=None),
                "mean": statistics.mean(values) if values else None,
                "spread": statistics.stdev(values) if len(values) > 1 else None,
                "any_untagged": any(event["tag"] is None for event in window_rows),
            }
        )
    events_df = create_df(spark, _SCHEMA, rows)
    result_df = rolling_window(events_df, "k", days, aggregates, busy=busy)
    assert result_df.columns == [*events_df.columns, *aggregates]
    assert_same_records(records(result_df.select("id", *aggregates)), expected)


@parametrize_hot_keys
def test_rolling_exact_sums(spark, busy):
    rows = _generate_events(5)
    aggregates = {"n": mergeable.count(), "total": mergeable.exact_sum(F.floor("x"))}
    expected = [
        {
            "id": row["id"],
            "n": len(window_rows),
            "total": sum(int(event["x"] or 0) for event in window_rows),
        }
        for row, window_rows in _iter_window_frames(rows, 3)
    ]
    result_df = rolling_window(
        create_df(spark, _SCHEMA, rows), "k", 3, aggregates, busy=busy
    )
    assert_same_records(records(result_df.select("id", *aggregates)), expected)


@parametrize_hot_keys
@pytest.mark.parametrize("days", [1, 3])
def test_rolling_distinct_counts(spark, busy, days):
    rows = _generate_events(days)
    distinct_cols = {"tags": "tag", "values": "x"}
    expected = [
        {"id": row["id"]}
        | {
            output_col: len({event[source_col] for event in window_rows} - {None})
            for output_col, source_col in distinct_cols.items()
        }
        for row, window_rows in _iter_window_frames(rows, days)
    ]
    result_df = rolling_distinct(
        create_df(spark, _SCHEMA, rows), "k", days, distinct_cols, busy=busy
    )
    assert_same_records(records(result_df.select("id", *distinct_cols)), expected)


@parametrize_hot_keys
def test_running_totals(spark, busy):
    query_rows = _generate_events(1, 150)
    deltas = _generate_events(2)

    def compute_expected_total(row: dict) -> float:
        deltas_as_of = [
            d for d in deltas if d["k"] == row["k"] and d["event_at"] <= row["event_at"]
        ]
        return float(sum(delta["x"] or 0 for delta in deltas_as_of))

    query_df = create_df(spark, _SCHEMA, query_rows).drop("x")
    result_df = running_totals(
        query_df, create_df(spark, _SCHEMA, deltas), busy, "event_at", ["x"], MINUTE
    )
    expected = [
        {"id": row["id"], "x": compute_expected_total(row)} for row in query_rows
    ]
    assert_same_records(records(result_df.select("id", "x")), expected)


def test_detects_hot_keys_only_above_minimum_row_count(spark):
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, "pool").when(row_id % 3 == 1, row_id.cast("string"))
    assert set(
        BusyKeys.count(spark.range(90_000).withColumn("k", key), "k").values
    ) == {"pool", None}
    assert BusyKeys.count(spark.range(900).withColumn("k", key), "k").values == ()


def test_key_above_absolute_threshold_is_hot_regardless_of_row_share(
    spark, monkeypatch
):
    monkeypatch.setattr(keyed, "_ALWAYS_BUSY_ABOVE", 25_000)
    key = F.when(F.col("id") >= 30_000, F.col("id") % 100)
    df = spark.range(1_000_000).withColumn("k", key)
    assert BusyKeys.count(df, "k") == BusyKeys("k", (None,), 970_000, 30_000)


def test_partition_size_stays_bounded_as_row_count_grows(spark, monkeypatch):
    monkeypatch.setattr(keyed, "_ROWS_PER_TASK", 500)
    for row_count in 6_000, 24_000:
        events_df = spark.range(row_count).selectExpr(
            "id", "id div 3 AS k", "timestamp(id) AS event_at"
        )
        result_df = rolling_window(
            events_df, "k", 30, {"least": mergeable.minimum(F.col("id"))}
        )
        partition_counts_df = result_df.groupBy(F.spark_partition_id()).agg(
            F.count_if(F.expr("least = 3 * k"))
        )
        partition_sizes = [
            correct_count for _, correct_count in partition_counts_df.collect()
        ]
        assert sum(partition_sizes) == row_count and max(partition_sizes) < 750
