import random
import re

import pytest

from corpus_pipeline import decontaminate
from riskloom.llm import qgram_search
from riskloom.llm.decontamination import drop_contaminated, find_leaks
from riskloom.llm.qgram_search import MatchBudget, QGramIndex
from riskloom.llm.queries import benchmark_leaks, read_table
from tests.llm.corpora import documents, generate_text, with_conflicting_columns

BENCHMARK_ITEM_SCHEMA = "item_id long, text string"


def folded(text: str) -> str:
    return " ".join(re.findall(r"[^\W_]+", text.lower()))


def substring_edit_distance(pattern: str, text: str) -> int:
    costs = [0] * (len(text) + 1)
    for prefix_len, pattern_char in enumerate(pattern, 1):
        prev_costs, costs = costs, [prefix_len]
        for i, text_char in enumerate(text):
            costs.append(
                min(
                    prev_costs[i] + (pattern_char != text_char),
                    prev_costs[i + 1] + 1,
                    costs[i] + 1,
                )
            )
    return min(costs)


def brute_force_matches(texts, patterns, budget):
    for pattern_idx, pattern in enumerate(map(folded, patterns)):
        size = min(len(pattern), budget.window)
        max_edits = min(size * budget.edits // budget.window, size // budget.q - 1)
        windows = [
            pattern[start : start + size] for start in range(len(pattern) - size + 1)
        ]
        for text_idx, text in enumerate(map(folded, texts)):
            edits = min(substring_edit_distance(window, text) for window in windows)
            if len(pattern) >= budget.min_chars and edits <= max_edits:
                yield text_idx, pattern_idx, edits


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    for _ in range(num_edits):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", "a", "Ü"]) + text[pos + rng.randint(0, 1) :]
    return text


@pytest.mark.parametrize("seed", range(12))
def test_qgram_search_matches_brute_force(seed, monkeypatch):
    monkeypatch.setattr(qgram_search, "_HITS_AT_ONCE", [40, 10_000][seed % 2])
    rng = random.Random(seed)
    budget = MatchBudget(16, 3, [3, 4, 2][seed % 3], 8)

    def generate_noise(max_chars):
        return "".join(rng.choices("abcdü ,", k=rng.randint(0, max_chars)))

    patterns = [generate_noise(32) for _ in range(6)]
    excerpts = (rng.choice(patterns)[rng.randint(0, 9) :] for _ in range(40))
    texts = [
        generate_noise(8)
        + apply_random_edits(text, rng.randint(0, 6), rng)
        + generate_noise(8)
        for text in excerpts
    ]
    matches = QGramIndex(patterns, budget).search(texts)
    assert list(zip(*matches[:3])) == sorted(
        brute_force_matches(texts, patterns, budget)
    )


@pytest.mark.parametrize("block_chars", [100, 10_000])
def test_detects_edited_and_reformatted_passages_and_keeps_edge_case_rows(
    spark, block_chars
):
    item = generate_text("item", 40)
    other_item = generate_text("other", 30)
    items = [(1, item), (1, item), (2, other_item), (3, None), (4, ""), (5, "ba")]
    benchmark_df = spark.createDataFrame(items, BENCHMARK_ITEM_SCHEMA)
    long_text = generate_text("long", 60_000)
    texts = [
        f"Über. {item}",
        item.upper().replace(" ", ",\n"),
        apply_random_edits(item, 10, random.Random(0)),
        f"{long_text} {other_item[:90]}",
        item[:50],
        item[50:100],
        None,
        "",
        (None, other_item),
        (6, None),
    ]
    docs_df = with_conflicting_columns(documents(spark, texts, partitions=1))
    leaks = find_leaks(docs_df, benchmark_df, block_chars=block_chars).collect()
    assert {leak[:2] for leak in leaks} == {(0, 1), (1, 1), (2, 1), (3, 2), (None, 2)}
    assert [leak[2:] for leak in leaks if leak.doc_id == 0] == [(0, 6, 6 + len(item))]
    clean_df = drop_contaminated(docs_df, benchmark_df, block_chars=block_chars)
    assert clean_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [4, 5, 6, 6, 7]


def test_detects_short_quotes_and_heavily_edited_passages(spark, tmp_path):
    item = generate_text("item", 40)
    # Synthetic passage with seven characters overwritten in the middle.
    edited_text = f"{item[:36]}{'0' * 7}{item[43:80]}9"
    docs_df = documents(
        spark, [f"1234 {item[60:110]} 5678", item[:46], edited_text, item, item[:40]]
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], BENCHMARK_ITEM_SCHEMA).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    leaks = benchmark_leaks(spark, str(tmp_path)).collect()
    assert sorted((leak.doc_id, leak.edits) for leak in leaks) == [
        (0, 0),
        (1, 4),
        (2, 7),
        (3, 0),
    ]
    assert [
        row.doc_id for row in decontaminate(spark, docs_df, str(tmp_path)).collect()
    ] == [4]


def test_empty_tables(spark):
    docs_df = documents(spark, [generate_text(1, 30)])
    benchmark_df = spark.createDataFrame([(1, "?")], BENCHMARK_ITEM_SCHEMA)
    assert find_leaks(docs_df.limit(0), benchmark_df).collect() == []
    assert find_leaks(docs_df, benchmark_df.limit(0)).collect() == []
    assert drop_contaminated(docs_df, benchmark_df).count() == 1


def test_detects_all_verbatim_leaks_in_sample_with_few_extra_matches(spark, sample_dir):
    items = read_table(spark, sample_dir, "benchmark").collect()
    docs = read_table(spark, sample_dir, "documents").collect()
    verbatim = {
        (doc.doc_id, item.item_id)
        for doc in docs
        for item in items
        if item.text in doc.text
    }
    detected = {leak[:2] for leak in benchmark_leaks(spark, sample_dir).collect()}
    assert verbatim and verbatim <= detected and len(detected) <= 1.2 * len(verbatim)
