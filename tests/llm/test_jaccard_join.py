import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from riskloom.llm.components import connected_components
from riskloom.llm.jaccard_join import ShingleJoin, drop_near_duplicates
from riskloom.llm.queries import read_table
from tests.llm.corpora import documents, generate_text, with_conflicting_columns


def shingles(text, size) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - size + 1, 1)) if words else ()
    return frozenset(tuple(words[start : start + size]) for start in starts)


def assert_matches_brute_force(docs_df, shingle_size=5, threshold_pct=80, **options):
    shingle_sets = {
        row.doc_id: shingles(row.text, shingle_size) for row in docs_df.collect()
    }
    ids_by_set, expected_pairs, labels = (
        defaultdict(list),
        set(),
        {doc_id: doc_id for doc_id in shingle_sets},
    )
    for doc_id in sorted(shingle_sets):
        ids_by_set[shingle_sets[doc_id]].append(doc_id)
    for low_id, high_id in combinations(sorted(shingle_sets), 2):
        overlap = len(shingle_sets[low_id] & shingle_sets[high_id])
        union_size = len(shingle_sets[low_id]) + len(shingle_sets[high_id]) - overlap
        if overlap and 100 * overlap >= threshold_pct * union_size:
            merged = labels[low_id], labels[high_id]
            labels = {
                key: min(merged) if label in merged else label
                for key, label in labels.items()
            }
            if (low_id, high_id) == (
                ids_by_set[shingle_sets[low_id]][0],
                ids_by_set[shingle_sets[high_id]][0],
            ):
                expected_pairs.add((low_id, high_id, overlap, union_size))

    join = ShingleJoin(docs_df, shingle_size, threshold_pct, **options)
    assert sorted(join.classes().collect()) == [
        (i, len(shingle_sets[i]), labels[i]) for i in sorted(shingle_sets)
    ]
    assert sorted(join.pairs().collect()) == sorted(expected_pairs)
    return expected_pairs


def generate_variants(
    text: str, count: int, max_edits: int, rng: random.Random
) -> list[str]:
    variants = []
    for _ in range(count):
        words = text.split()
        for _ in range(rng.randint(0, max_edits)):
            replacement = rng.choice(["", "x", generate_text(rng.random(), 1)])
            words[rng.randrange(len(words))] = replacement
        variants.append(" ".join(words))
    return variants


def test_handles_edge_case_texts_transitive_matches_and_threshold_boundary(spark):
    words = generate_text("chain", 200).split()
    long_text = generate_text("long", 70_000)
    texts = [None, None, "", " \t\n", "One two", "one\x0bTWO", "one two one", "É", "é"]
    texts += [" ".join(words[start : start + 54]) for start in range(0, 60, 5)]
    texts += [" ".join(words[130 : 130 + length]) for length in (24, 20, 16)]
    texts += [
        long_text,
        f"{long_text} {generate_text('more', 9000)}",
        (-(2**63), long_text),
        (4, "One two"),
    ]
    pairs = assert_matches_brute_force(
        with_conflicting_columns(documents(spark, texts))
    )
    assert (21, 22, 16, 20) in pairs


@pytest.mark.parametrize(("words", "percent"), [(5, 80), (1, 55)])
def test_splitting_large_groups_into_blocks_preserves_pairs(spark, words, percent):
    rng = random.Random(words)
    texts = generate_variants(generate_text(1, 90), 150, 3, rng) + generate_variants(
        generate_text(2, 12), 100, 6, rng
    )
    rng.shuffle(texts)
    assert_matches_brute_force(documents(spark, texts), words, percent, block_sets=8)


def test_matches_brute_force_on_sample_corpus(spark, sample_dir):
    assert assert_matches_brute_force(read_table(spark, sample_dir, "documents"))


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 100)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (8, None),
        (9, None),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (7, "one text"), (7, "another")])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == [
        3,
        7,
        8,
        9,
        None,
    ]


def test_discarded_text_of_duplicate_id_does_not_prevent_match(spark):
    docs_df = documents(spark, [(1, generate_text(1, 300)), (1, generate_text(2, 300))])
    selected_text = docs_df.orderBy(F.xxhash64("text")).first().text
    clusters_df = ShingleJoin(
        docs_df.union(documents(spark, [(2, f"{selected_text} more")]))
    ).classes()
    assert sorted(clusters_df.collect()) == [(1, 296, 1), (2, 297, 1)]


def test_empty_corpus(spark):
    assert ShingleJoin(documents(spark, [])).classes().collect() == []


def test_long_chain_forms_single_connected_component(spark):
    nodes = random.Random(0).sample(range(200), 200)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])] + [(900, 800)]
    components_df = connected_components(
        spark.createDataFrame(edges, "high long, low long")
    )
    assert sorted(components_df.collect()) == [
        *((node, 0) for node in range(1, 200)),
        (900, 800),
    ]
