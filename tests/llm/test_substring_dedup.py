import os
import random
import re
from zlib import crc32

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.arrays import lengths_to_offsets
from riskloom.llm.collection_bwt import END, build_index
from riskloom.llm.queries import read_table
from riskloom.llm.substring_dedup import drop_repeated_passages, remove_repeats
from tests.llm.corpora import documents, generate_text, with_conflicting_columns


def brute_force_dedup(texts: dict, min_length: int) -> dict:
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if (window := data[start : start + min_length]) in seen:
                duplicate_mask[start : start + min_length] = b"\1" * min_length
            seen.add(window)
        deduped = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id] = (
            len(data),
            [match.span() for match in re.finditer(b"\1+", duplicate_mask)],
            deduped,
        )
    return results


def assert_matches_brute_force(docs, min_length, **options):
    rows = remove_repeats(docs, min_length, **options).collect()
    actual = {
        row.doc_id: (row.n_bytes, list(map(tuple, row.removed)), row.kept)
        for row in rows
    }
    assert actual == brute_force_dedup(
        dict(docs.select("doc_id", "text").collect()), min_length
    )
    assert len(rows) == docs.count()


@settings(deadline=None, max_examples=150)
@given(
    strings=st.lists(
        st.lists(st.sampled_from(b"\0ab\xff"), max_size=12).map(bytes), max_size=9
    ),
    block_rows=st.sampled_from([1, 3, 7, 1000]),
)
def test_index_matches_naive_suffix_sort(tmp_path_factory, strings, block_rows):
    scratch_dir = tmp_path_factory.mktemp("tape")
    data = np.frombuffer(b"".join(strings), np.uint8)
    offsets = lengths_to_offsets(np.array(list(map(len, strings)), int))
    index = build_index(data, offsets, str(scratch_dir), block_rows)

    longest_first = sorted(range(len(strings)), key=lambda i: -len(strings[i]))
    suffixes = [(i, pos) for i in longest_first for pos in range(len(strings[i]) + 1)]
    suffixes.sort(key=lambda suffix: strings[suffix[0]][suffix[1] :])
    texts = [strings[i][pos:] for i, pos in suffixes]
    assert index.bwt.tolist() == [
        strings[i][pos - 1] if pos else END for i, pos in suffixes
    ]
    common_prefixes = map(os.path.commonprefix, zip([b"", *texts], texts))
    assert index.lcp.tolist() == list(map(len, common_prefixes))
    positions = [
        (i, pos) for i, string in enumerate(strings) for pos in range(len(string))
    ]
    assert [suffixes[row] for row in index.rows] == positions
    assert not list(scratch_dir.iterdir())


def test_edge_cases_and_min_length_boundary(spark):
    passage = generate_text("passage", 60)
    long_text = generate_text("long", 12_000)
    texts = [
        (-5, None),
        (1, ""),
        (2**62, f"last {passage}"),
        (3, f"{generate_text(3, 30)}{passage}"),
        (4, f"<{passage[:99]}>"),
        (5, f"<{passage[7:107]}>"),
        (6, "a" * 100),
        (7, "b" * 101),
        (8, "é" * 40_000),
        (9, f"{long_text}|{long_text[32_700:33_000]}"),
        (10, f"{passage[:100]}{passage[200:300]}"),
        (11, generate_text(11, 50)),
        (11, generate_text(11, 50)),
        (12, generate_text(11, 50)),
        (12, generate_text(11, 50)),
        (13, "short"),
        (14, "short"),
    ]
    assert_matches_brute_force(with_conflicting_columns(documents(spark, texts)), 100)


def test_skewed_anchors_are_resolved_in_later_passes(spark):
    rng = random.Random(1)
    common = generate_text("common", 12)
    texts = [
        generate_text(i, rng.randint(0, 6)) + common + generate_text(-i, 4)
        for i in range(300)
    ]
    texts += ["".join(rng.choices("ab", [9, 1], k=150)) for _ in range(60)]
    assert_matches_brute_force(documents(spark, texts), 24, crowded_bytes=400)


def test_matches_brute_force_on_sample_corpus(spark, sample_dir):
    assert_matches_brute_force(read_table(spark, sample_dir, "documents"), 100)


def test_preserves_valid_utf8_and_drops_fully_duplicated_documents(spark):
    passage = generate_text("passage", 30)
    # é and è share a leading UTF-8 byte, so the duplicate span ends mid-character.
    texts = [
        (0, f"{passage}é"),
        (1, f"x{passage}èy"),
        (2, passage),
        (3, None),
        (None, passage),
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    deduped_df = drop_repeated_passages(docs)
    assert deduped_df.columns == docs.columns
    assert set(map(tuple, deduped_df.select("doc_id", "text").collect())) == {
        texts[0],
        (1, "xy"),
        *texts[3:],
    }


def test_distinct_texts_with_same_id_are_separate_documents(spark):
    passage = generate_text("passage", 30)
    texts = sorted(
        [f"<{passage}>", f"{generate_text(1, 90)}[{passage}]"],
        key=lambda t: crc32(t.encode()),
    )
    rows = remove_repeats(documents(spark, [(7, text) for text in texts])).collect()
    assert {row.kept.decode() for row in rows} == {
        texts[0],
        texts[1].replace(passage, ""),
    }


def test_deduplicates_text_sharing_id_with_exact_duplicate(spark):
    duplicate_text = generate_text("copied", 30)
    passage = generate_text("passage", 30)
    texts = [
        (1, duplicate_text),
        (2, duplicate_text),
        (2, f"<{passage}|{passage}>"),
        (3, f"[{passage}]"),
    ]
    rows = remove_repeats(documents(spark, texts)).collect()
    actual = sorted((row.doc_id, row.kept.decode()) for row in rows)
    assert actual == [(1, duplicate_text), (2, ""), (2, f"<{passage}|>"), (3, "[]")]


def test_empty_input(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
