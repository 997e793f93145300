import os
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskloom.llm.bin_packing import best_fit_decreasing, plan_bins, reduce_by_dominance
from riskloom.llm.packing import assemble_sequences, pack_pieces, tokenize_pieces
from riskloom.llm.queries import TOKENIZER_FILE, packed_sequences
from riskloom.llm.tokenizing import load_encoder
from tests.llm.corpora import documents, generate_text, with_conflicting_columns

BIN_CAPACITY = 30


def tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def both_encoders(name: str = TOKENIZER_FILE):
    reference_tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encode = load_encoder(Path(tokenizer_path(name)).read_text("utf-8"))
    return (
        encode,
        lambda text: reference_tokenizer.encode(text, add_special_tokens=False).ids,
    )


def brute_force_min_bins(sizes: list[int], loads: tuple[int, ...] = ()) -> int:
    if not sizes:
        return len(loads)
    feasible_bins = {
        load: i for i, load in enumerate((*loads, 0)) if load + sizes[0] <= BIN_CAPACITY
    }
    candidates = (
        loads[:i] + (load + sizes[0],) + loads[i + 1 :]
        for load, i in feasible_bins.items()
    )
    return min(brute_force_min_bins(sizes[1:], new_loads) for new_loads in candidates)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(5, 17) | st.integers(1, BIN_CAPACITY), max_size=8))
def test_dominance_reduction_preserves_optimal_bin_count(sizes):
    fixed, remaining = reduce_by_dominance(Counter(sizes), BIN_CAPACITY)
    remaining = list(Counter(remaining).elements())
    assert sum(pattern.bins for pattern in fixed) + brute_force_min_bins(
        remaining
    ) == brute_force_min_bins(sizes)


def test_reduction_fixes_only_dominant_pairs_and_triples():
    assert reduce_by_dominance({20: 10**12, 10: 10**12}, BIN_CAPACITY) == (
        [((20, 10), 10**12)],
        {},
    )
    assert reduce_by_dominance({13: 1, 9: 1, 8: 1}, BIN_CAPACITY) == (
        [((13, 9, 8), 1)],
        {},
    )
    assert reduce_by_dominance({4: 9, 3: 9}, BIN_CAPACITY) == ([], {3: 9, 4: 9})


@given(st.lists(st.integers(1, BIN_CAPACITY), max_size=80))
def test_histogram_packing_matches_per_item_packing(sizes):
    loads = []
    for size in sorted(sizes, reverse=True):
        if best_load := max(
            (load for load in loads if load + size <= BIN_CAPACITY), default=0
        ):
            loads.remove(best_load)
        loads.append(best_load + size)
    patterns = best_fit_decreasing(Counter(sizes), BIN_CAPACITY)
    assert sorted(
        sum(item_sizes) for item_sizes, bins in patterns for _ in range(bins)
    ) == sorted(loads)
    plan = plan_bins(Counter(sizes), BIN_CAPACITY)
    assert sorted(
        size for item_sizes, bins in plan for size in item_sizes * bins
    ) == sorted(sizes)


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
@settings(deadline=None)
@given(
    st.lists(st.text() | st.sampled_from([" ", "\n", "\xa0", "'ll", "<|endoftext|>"]))
)
def test_token_ids_match_tokenizers_library(name, parts):
    encode, reference_encode = both_encoders(name)
    assert encode("".join(parts)).tolist() == reference_encode("".join(parts))


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [
        None,
        "",
        " a" * 63,
        " a" * 64,
        generate_text("long", 3_000),
        (None, "no id"),
    ]
    texts += [generate_text(i % 40, i % 25) for i in range(200)] + [(999, "twice")] * 2
    docs = documents(spark, texts)
    pieces_df = tokenize_pieces(with_conflicting_columns(docs), tokenizer_path(), 64)
    packed_df = pack_pieces(pieces_df, 64)
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    assert max(map(len, sequences.values())) == 64

    reconstructed = defaultdict(list)
    expected = defaultdict(list)
    for row in packed_df.orderBy("piece").collect():
        ids = sequences[row.sequence_id][row.offset : row.offset + row.length]
        assert crc32(np.array(ids, "<u4")) == row.ids_crc32
        assert row.piece == 0 or (row.length, row.start) == (
            64,
            len(reconstructed[row.doc_id]),
        )
        reconstructed[row.doc_id] += ids
    for doc_id, text in docs.collect():
        expected[doc_id] += [*both_encoders()[1](text or ""), 0]
    assert reconstructed == expected
    assert (
        packed_df.select("sequence_id", "offset").distinct().count()
        == packed_df.count()
    )


def test_empty_input(spark):
    assert pack_pieces(
        tokenize_pieces(documents(spark, []), tokenizer_path(), 8), 8
    ).isEmpty()


def test_packing_efficiency_on_sample_corpus(spark, sample_dir):
    rows = (
        packed_sequences(spark, sample_dir)
        .groupBy("sequence_id")
        .sum("length")
        .collect()
    )
    lengths = [length for _, length in rows]
    assert max(lengths) <= 2048 and sum(lengths) > 0.99 * 2048 * len(lengths)
