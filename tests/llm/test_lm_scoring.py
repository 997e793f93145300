import math
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from riskloom.llm.lm_scoring import LanguageModel
from riskloom.llm.maxent import Design, MaxEnt
from riskloom.llm.queries import language_model_scores, read_table
from tests.llm.corpora import (
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

SMALL_MODEL_CONFIG = Design(width=6, row_bits=10)
NUM_SYMBOLS = SMALL_MODEL_CONFIG.width**2


def tokens(text) -> list:
    return [*(text or "").encode().lower().split(), None]


def expected_base_metrics(train_counts, text) -> tuple:
    total = train_counts.total() + 0.5 * (len(train_counts) + 1)
    counts = [train_counts[token] for token in tokens(text)]
    score = sum(math.log10((count + 0.5) / total) for count in counts)
    return len(counts), sum(count > 0 for count in counts), pytest.approx(score)


def test_learns_skip_gram_feature_and_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    first, noise = rng.integers(0, NUM_SYMBOLS, (2, 30_000))
    model = MaxEnt.from_counts(SMALL_MODEL_CONFIG, np.ones(NUM_SYMBOLS))
    model.learn(np.stack([first, noise, first], axis=1).ravel(), 3 * np.arange(30_001))

    sequences = np.array([(7, 20, last) for last in range(NUM_SYMBOLS)]).ravel()
    probs = np.exp(model.log_probabilities(sequences, 3 * np.arange(NUM_SYMBOLS + 1)))[
        2::3
    ]
    assert probs.sum() == pytest.approx(1, abs=1e-5)
    assert probs[7] > 0.8


@pytest.mark.parametrize("spread", [1, 1000])
def test_probabilities_are_positive_and_normalized_with_random_weights(spread):
    rng = np.random.default_rng(0)
    model = MaxEnt.from_counts(
        SMALL_MODEL_CONFIG, 10 ** rng.uniform(0, 13, NUM_SYMBOLS)
    )
    model.weights[:] = rng.normal(0, spread, model.weights.shape)
    sequences = np.array([(3, 7, 20, last) for last in range(NUM_SYMBOLS)]).ravel()
    log_probs = model.log_probabilities(sequences, 4 * np.arange(NUM_SYMBOLS + 1))
    assert np.isfinite(log_probs).all()
    assert np.exp(log_probs[3::4]).sum() == pytest.approx(1, abs=1e-5)


@pytest.mark.parametrize("max_listed_tokens", [50, 1 << 20])
def test_token_counts_are_exact_with_lookup_or_join(spark, max_listed_tokens):
    train_texts = [None, "", "A a\x0c É é", "A a", "A a", generate_text("long", 60_000)]
    eval_texts = [*train_texts, "never seen a", (None, "a"), (2, train_texts[2])]
    model = LanguageModel(
        documents(spark, train_texts),
        SMALL_MODEL_CONFIG,
        max_listed_tokens=max_listed_tokens,
    )
    docs = documents(spark, eval_texts)
    rows = model.score(with_conflicting_columns(docs)).collect()
    texts = dict(docs.collect())
    counts = Counter(token for text in train_texts for token in tokens(text))
    assert len(rows) == len(eval_texts)
    for row in rows:
        assert (
            row[1:4] == expected_base_metrics(counts, texts[row.doc_id])
            and row.score < 0
        )


def test_word_order_affects_model_score_but_not_unigram_baseline(spark):
    train_texts = [f"the cat sat on mat {i}" for i in range(600)]
    model = LanguageModel(documents(spark, train_texts), SMALL_MODEL_CONFIG)
    rows = collect_by_id(
        model.score(documents(spark, ["the cat sat on mat 1", "1 on cat mat sat the"]))
    )
    assert rows[0].base_score == pytest.approx(rows[1].base_score)
    assert rows[0].score > rows[0].base_score + 3 and rows[1].score < rows[1].base_score


@pytest.mark.parametrize("max_listed_tokens", [50, 1 << 20])
def test_distinguishes_rare_words_with_same_suffix(spark, max_listed_tokens):
    frequent_words = " ".join(f"word{i}" for i in range(1_100))
    bigrams = ["baking rising", "sailing drifting"]
    train_df = documents(spark, [frequent_words] * 30 + bigrams * 20)
    model = LanguageModel(train_df, max_listed_tokens=max_listed_tokens)
    rows = collect_by_id(
        model.score(documents(spark, [*bigrams, "baking drifting", "sailing rising"]))
    )
    assert len({row.base_score for row in rows.values()}) == 1
    for seen_id, swapped_id in (0, 2), (1, 3):
        assert rows[seen_id].score > rows[swapped_id].score + math.log10(2)


def test_large_vocabulary_initializes_from_counts_and_stays_normalized():
    counts = np.array([1e6, 900.5, 40.5, 1.5, 0.5])
    sizes = np.array([1, 7, 300, 50_000, 1])
    model = MaxEnt.from_counts(SMALL_MODEL_CONFIG, counts, sizes)
    symbols = np.arange(sizes.sum())
    offsets = np.arange(len(symbols) + 1)
    unigram_probs = np.repeat(counts, sizes) / (counts @ sizes)
    assert np.allclose(
        model.log_probabilities(symbols, offsets), np.log(unigram_probs), atol=1e-5
    )
    assert len(model.tree.shares) < 100

    model.weights[:] = np.random.default_rng(0).normal(0, 1, model.weights.shape)
    assert np.exp(model.log_probabilities(symbols, offsets)).sum() == pytest.approx(
        1, abs=1e-5
    )


def test_model_replica_count_depends_on_tokens_not_input_partitions(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    partition_counts = []
    mix_updates = LanguageModel._mix_updates

    def spy_mix_updates(model, tree, blocks, texts):
        partition_counts.append(texts.rdd.getNumPartitions())
        mix_updates(model, tree, blocks, texts)

    monkeypatch.setattr(LanguageModel, "_mix_updates", spy_mix_updates)
    docs = documents(
        spark, [f"the cat sat on mat {i}" for i in range(200)]
    ).repartition(3 * cores)
    scores_df = LanguageModel(docs, SMALL_MODEL_CONFIG, mixing_rounds=1).score(docs)
    assert partition_counts == [cores] and scores_df.rdd.getNumPartitions() == cores
    assert sorted(row[:3] for row in scores_df.collect()) == [
        (i, 7, 7) for i in range(200)
    ]


@pytest.mark.parametrize("width", [5, 6])
def test_training_step_accumulates_gradients_for_unique_and_shared_rows(width):
    rng = np.random.default_rng(0)
    config = Design(width=width, row_bits=10)
    model = MaxEnt.from_counts(config, np.ones(width**2))
    model.weights[:] = rng.normal(0, 1, model.weights.shape)
    symbols = rng.integers(0, width**2, 900)
    offsets = np.array([0, 900])
    [(_, _, nodes, rows, targets)] = model._batches(symbols, offsets)

    scores = model.tree.shares[nodes] * np.exp(model.weights[rows].sum(axis=0))
    gradient = np.eye(width)[targets] - scores / scores.sum(axis=1, keepdims=True)
    use_counts = np.bincount(rows.ravel(), minlength=config.rows)
    expected = model.weights.astype(float)
    np.add.at(
        expected,
        rows,
        gradient / (config.stiffness + config.stiffening * use_counts[rows, None]),
    )
    model.learn(symbols, offsets)
    assert {1, 2} < set(use_counts) and (model.uses == use_counts).all()
    assert np.allclose(model.weights, expected, atol=1e-5)


def test_rare_symbols_in_large_vocabulary_initialize_from_counts():
    counts = np.array([1e6, 40.5, 2.5, 1.5, 0.5])
    sizes = np.array([1, 300, 90_000, 600_001, 1])
    model = MaxEnt.from_counts(SMALL_MODEL_CONFIG, counts, sizes)
    symbols = np.arange(sizes.sum())[::-97]
    unigram_probs = np.repeat(counts, sizes)[symbols] / (counts @ sizes)
    log_probs = model.log_probabilities(symbols, np.arange(len(symbols) + 1))
    assert np.allclose(log_probs, np.log(unigram_probs), atol=1e-5)


def test_empty_training_set_and_empty_input(spark):
    model = LanguageModel(documents(spark, []), SMALL_MODEL_CONFIG)
    assert model.score(documents(spark, [])).collect() == []
    assert model.score(documents(spark, ["a b"])).first()[1:4] == (
        3,
        0,
        pytest.approx(0),
    )


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    held_out = {doc_id for doc_id in texts if crc32(str(doc_id).encode()) % 5 == 1}
    counts = Counter(
        token for i in texts.keys() - held_out for token in tokens(texts[i])
    )
    rows = collect_by_id(language_model_scores(spark, sample_dir))
    assert {doc_id for doc_id, row in rows.items() if row.held_out} == held_out
    for doc_id in held_out:
        row = rows[doc_id]
        assert (row.n_tokens, row.n_known, row.base_score) == expected_base_metrics(
            counts, texts[doc_id]
        )
        assert row.train_tokens == counts.total()
    gain = sum(rows[i].score - rows[i].base_score for i in held_out)
    assert gain / sum(rows[i].n_tokens for i in held_out) > 0.25
