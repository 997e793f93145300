import random
from collections import Counter

import pytest

from riskloom.llm.queries import balanced_shards, read_table
from riskloom.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import documents, with_conflicting_columns


def brute_force_shard_assignments(rows, num_shards: int) -> list[tuple]:
    doc_sizes = [(doc_id, len((text or "").encode()) + 1) for doc_id, text in rows]
    total_size = sum(size for _, size in doc_sizes)
    offset = 0
    shard_counts = Counter()
    assignments = []
    for doc_id, size in sorted(
        doc_sizes, key=lambda row: (row[0] is not None, row[0] or 0, row[1])
    ):
        shard = (2 * offset + size) * num_shards // (2 * total_size)
        assignments.append((doc_id, size, shard, shard_counts[shard]))
        offset += size
        shard_counts[shard] += 1
    return assignments


def collect_shard_assignments(sharded_df) -> list[tuple]:
    return (
        sharded_df.orderBy("shard", "slot")
        .select("doc_id", "size", "shard", "slot")
        .collect()
    )


@pytest.mark.parametrize("shards", [1, 5, 1_000])
def test_assignments_match_brute_force_on_edge_cases(spark, shards):
    rng = random.Random(shards)
    rows = [(rng.randint(-50, 50), "é" * rng.randint(0, 40)) for _ in range(300)]
    rows += [
        (None, None),
        (None, "a"),
        (7, "same"),
        (7, "same"),
        (2**63 - 1, "x" * 9_000),
    ]
    sharded_df = assign_shards(with_conflicting_columns(documents(spark, rows)), shards)
    assert collect_shard_assignments(sharded_df) == brute_force_shard_assignments(
        rows, shards
    )


def test_empty_input(spark):
    assert assign_shards(documents(spark, []), 8).collect() == []


def test_balances_sample_corpus_without_python_udfs(spark, sample_dir):
    sharded_df = balanced_shards(spark, sample_dir)
    rows = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    assert collect_shard_assignments(sharded_df) == brute_force_shard_assignments(
        rows, 8
    )
    sizes = [size for _, size in sharded_df.groupBy("shard").sum("size").collect()]
    assert len(sizes) == 8 and max(sizes) < 1.05 * min(sizes)
    assert "Python" not in sharded_df._jdf.queryExecution().executedPlan().toString()


def test_written_shards_contain_document_text(spark, tmp_path):
    write_shards(documents(spark, list("abcdef")), 3, str(tmp_path / "shards"))
    shard_df = spark.read.parquet(str(tmp_path / "shards" / "shard=1")).select(
        "slot", "text"
    )
    assert sorted(shard_df.collect()) == [(0, "c"), (1, "d")]
