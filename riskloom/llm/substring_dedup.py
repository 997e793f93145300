"""Exact substring deduplication using suffix sorting over many small collections.

A *window* is a substring of ``min_length`` bytes. It is a repeat if the same bytes occur earlier,
in a document with a smaller id or at a lower offset in the same document. In a collection's sorted
suffixes, equal windows form runs with a common prefix of ``min_length`` bytes, and all but the
earliest occurrence are repeats.

A single corpus-wide index cannot be distributed across a cluster, so the text is partitioned into
collections such that equal windows are always compared:

1. A window's *anchor* (its minimizer) is the minimum hash of its shorter substrings. Equal windows
   have the same anchor, and adjacent windows usually do too.
2. Text whose anchor occurs only once cannot repeat and is filtered out.
3. The remaining text is routed to a collection keyed by one text block that contains its anchor.
   The anchors of a duplicated passage select the same block, so the passage is shuffled intact.
4. Each collection repeats step 2 with longer anchors, which filters out the text around the edits
   in near-duplicates. The suffixes of the remaining text are sorted.
5. Skewed anchors are salted across several collections. The first occurrences from each collection
   are compared in another pass with longer anchors, until no anchor is skewed.

Hashes only determine where text is compared. Collisions affect performance but not correctness.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    GOLDEN_GAMMA,
    sliding_uint64,
    mix64,
    lengths_to_offsets,
    segment_ids,
    run_offsets,
    spread,
)
from riskloom.llm.collection_bwt import build_index
from riskloom.llm.staging import shuffle_partitions, stored, stored_briefly
from riskloom.llm.texts import flatten_to_bytes, iter_chunks, select_texts
from riskloom.session import new_scratch_dir

MIN_LENGTH = 100

# Maximum bytes that one anchor may route to a single collection before it is salted.
SKEW_THRESHOLD_BYTES = 1 << 15

_OFFSET_BITS = 31
_SLICE_WINDOWS = 1 << 15
_BLOCK_BYTES = 1 << 10
_COLLECTION_BYTES = 1 << 21
# Within a collection, anchors are shorter than a window by 1 / _SLACK_DIVISOR of its length.
_SLACK_DIVISOR = 16


def find_repeated_spans(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    scratch_dir: str | None = None,
    crowded_bytes: int = SKEW_THRESHOLD_BYTES,
) -> DataFrame:
    """Return each row as a ``doc`` struct, with its maximal repeated byte spans in ``removed``.

    Spans are sorted ``(start, end)`` ranges. Windows never cross document boundaries and are
    matched against the original input. Null, empty and short texts have no spans, nor do rows with
    a null id. Duplicate rows count once. Different texts that share an id are treated as separate
    documents, ordered by CRC-32.

    Tasks spill partial Burrows-Wheeler transforms to ``scratch_dir`` (under the shared directory by
    default) and delete them afterwards. This writes about 200 bytes per byte sorted.
    """
    if min_length < 8 or crowded_bytes < 8 * min_length:
        raise ValueError(
            "windows need 8 bytes or more, and collections room for 8 windows"
        )
    scratch_dir = scratch_dir or new_scratch_dir(docs.sparkSession, "transforms")
    data = F.col("text").cast("binary")
    texts = select_texts(docs).select(
        "doc_id", _base_offset(data).alias("origin"), data.alias("data")
    )
    texts = texts.filter(F.length("data") >= min_length)
    duplicate_docs = stored(_find_duplicate_documents(texts), "copies")
    slices = _slice_texts(texts, min_length)
    duplicate_keys = duplicate_docs.select("doc_id", F.col("start").alias("origin"))
    candidates = _slice_texts(
        texts.join(duplicate_keys, ["doc_id", "origin"], "left_anti"), min_length
    )

    span_dfs = [duplicate_docs]
    slack = min(min_length // 2, min_length - 8)
    group_key = _block()
    while True:
        anchors = candidates.mapInArrow(
            partial(_anchor_runs, min_length, slack),
            "anchor long, doc_id long, base long, at int, windows int",
        )
        with stored_briefly(anchors, "anchors") as runs:
            anchor_groups = stored(
                _assign_anchor_groups(runs, group_key, min_length, slack), "homes"
            )
            routes = stored(_route_runs(runs, anchor_groups, crowded_bytes), "routes")
        pass_result = stored(
            _sort_suffixes(slices, routes, min_length, scratch_dir), "repeats"
        )
        span_dfs.append(pass_result.filter("data IS NULL").drop("data"))
        unresolved = pass_result.filter("data IS NOT NULL")
        if unresolved.isEmpty():
            break
        candidates = slices = unresolved.select(
            "doc_id", F.col("start").alias("base"), "data"
        )
        # Group by anchor so the many hot anchors at a common passage's edge don't share one block.
        slack, group_key = slack // 8, F.col("anchor")

    spans = _merge_spans(reduce(DataFrame.unionByName, span_dfs))
    keyed_docs = docs.select(
        "doc_id", _base_offset(data).alias("origin"), F.struct("*").alias("doc")
    )
    joined = keyed_docs.join(spans, ["doc_id", "origin"], "left")
    return joined.select("doc", F.coalesce("removed", F.array()).alias("removed"))


def remove_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, **options
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the maximal ``removed`` spans and ``kept`` bytes per row.

    See :func:`find_repeated_spans`. Null text is treated as empty. Empty input returns no rows.
    """
    docs_with_spans = find_repeated_spans(
        docs.select("doc_id", "text"), min_length, **options
    )
    data = F.coalesce("doc.text", F.lit("")).cast("binary")
    return docs_with_spans.select("doc.doc_id", data.alias("data"), "removed").select(
        "doc_id",
        F.length("data").cast("long").alias("n_bytes"),
        "removed",
        F.arrow_udf(_kept_bytes, "binary")("data", "removed").alias("kept"),
    )


def drop_repeated_passages(
    docs: DataFrame, min_length: int = MIN_LENGTH, **options
) -> DataFrame:
    """Remove repeated spans from ``text`` and drop documents that become empty.

    Partially removed characters are dropped entirely, so the text stays valid UTF-8. Documents
    without repeats, including those with a null text or id, and all other columns are unchanged.
    """
    # Marked nondeterministic only to stop the filter below from evaluating the UDF a second time.
    deduped_text = F.arrow_udf(_kept_text, "string").asNondeterministic()(
        "doc.text", "removed"
    )
    return (
        find_repeated_spans(docs, min_length, **options)
        .withColumn("kept", deduped_text)
        .filter("size(removed) = 0 OR kept != ''")
        .select(F.col("doc").withField("text", F.col("kept")).alias("doc"))
        .select("doc.*")
    )


def _base_offset(data: Column) -> Column:
    """Derive a text's base offset from its CRC-32 to distinguish texts that share an id."""
    return F.shiftleft(F.crc32(data), _OFFSET_BITS)


def _find_duplicate_documents(texts: DataFrame) -> DataFrame:
    """Find exact duplicates of earlier documents, which can skip suffix sorting."""
    digests = texts.select(
        "doc_id",
        F.col("origin").alias("start"),
        (F.col("origin") + F.length("data")).alias("end"),
        F.unhex(F.sha2("data", 256)).alias("digest"),
    )
    digests = stored(digests, "digests")
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")
    )
    originals = stored(groups.filter("n > 1"), "originals")
    return (
        digests.join(originals, "digest")
        .filter("doc_id > first")
        .select("doc_id", "start", "end")
    )


def _slice_texts(texts: DataFrame, min_length: int) -> DataFrame:
    """Split texts into overlapping slices of bounded size, with each window in exactly one."""
    offset = F.explode(
        F.sequence(F.lit(0), F.length("data") - min_length, F.lit(_SLICE_WINDOWS))
    )
    slice_data = F.substring("data", F.col("at") + 1, _SLICE_WINDOWS + min_length - 1)
    base = F.col("origin") + F.col("at")
    return texts.withColumn("at", offset).select(
        "doc_id", base.alias("base"), slice_data.alias("data")
    )


def _anchor_runs(
    min_length: int, slack: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield runs of consecutive windows that share an anchor of ``min_length - slack`` bytes."""
    anchor_length = min_length - slack
    for batch in iter_chunks(batches, "data", 1 << 17):
        data, offsets = flatten_to_bytes(batch["data"])
        word_hashes = mix64(sliding_uint64(data).copy())
        num_hashes = len(data) - anchor_length + 1
        hashes = word_hashes[anchor_length - 8 :][:num_hashes].copy()
        for word_offset in range(0, anchor_length - 8, 8):
            hashes *= GOLDEN_GAMMA
            hashes += word_hashes[word_offset:][:num_hashes]
        rolling_min, width = hashes, 1
        while width <= slack:
            step = min(width, slack + 1 - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step

        start_limits = offsets[1:] - min_length + 1
        bounds = np.sort(
            np.concatenate([run_offsets(rolling_min), offsets[:-1], start_limits])
        )
        # In periodic text a run spans several occurrences of its anchor. Split it to count twice.
        recurrences = (
            np.flatnonzero(hashes[: len(rolling_min) - 1] == rolling_min[1:]) + 1
        )
        split_points = recurrences[
            run_offsets(np.searchsorted(bounds, recurrences))[:-1]
        ]
        bounds = np.sort(np.append(bounds, split_points))
        starts = bounds[:-1]
        window_counts = np.diff(bounds)
        row_ids = np.searchsorted(offsets, starts, "right") - 1
        is_valid = (starts < start_limits[row_ids]) & (window_counts > 0)
        starts = starts[is_valid]
        row_ids = row_ids[is_valid]
        yield pa.record_batch(
            {
                "anchor": rolling_min[starts].view(np.int64),
                "doc_id": batch["doc_id"].take(row_ids),
                "base": batch["base"].take(row_ids),
                "at": (starts - offsets[row_ids]).astype(np.int32),
                "windows": window_counts[is_valid].astype(np.int32),
            }
        )


def _block() -> Column:
    """Return a key for a run's document and block. Colliding blocks just share a collection."""
    return F.shiftleft("doc_id", 12).bitwiseXOR(
        F.expr(f"(base + at) div {_BLOCK_BYTES}")
    )


def _assign_anchor_groups(
    runs: DataFrame, group_key: Column, min_length: int, slack: int
) -> DataFrame:
    """Return the minimum ``group_key`` and total bytes of each anchor that occurs repeatedly."""
    totals = runs.groupBy("anchor").agg(
        F.min(group_key).alias("place"),
        F.sum(F.col("windows") + (min_length - 1)).alias("bytes"),
    )
    # One occurrence of an anchor covers at most this many bytes, and two always cover more.
    return totals.filter(F.col("bytes") > min_length + slack)


def _route_runs(
    runs: DataFrame, anchor_groups: DataFrame, crowded_bytes: int
) -> DataFrame:
    """Collect each slice's candidate runs with their partition keys, salting skewed anchors."""
    # Round up to a power of four so a passage's anchors usually agree and it is not split.
    num_salts = F.pow(
        4, F.ceil(F.log(4.0, F.greatest(F.col("bytes") / crowded_bytes, F.lit(1))))
    )
    salt = F.pmod(F.xxhash64(_block()), num_salts.cast("long"))
    route = F.struct(
        "at",
        "windows",
        F.xxhash64("place", salt).alias("home"),
        (num_salts > 1).alias("crowded"),
    )
    routes = F.sort_array(F.collect_set(route)).alias("routes")
    return runs.join(anchor_groups, "anchor").groupBy("doc_id", "base").agg(routes)


def _sort_suffixes(
    slices: DataFrame, routes: DataFrame, min_length: int, scratch_dir: str
) -> DataFrame:
    """Return byte ranges of repeats (null ``data``) and unresolved skewed text (with ``data``)."""
    passages = slices.join(routes, ["doc_id", "base"]).mapInArrow(
        partial(_extract_passages, min_length),
        "home long, crowded boolean, doc_id long, start long, data binary",
    )
    return (
        passages.repartition(shuffle_partitions(slices.sparkSession), "home")
        .sortWithinPartitions("home")
        .mapInArrow(
            lambda batches: (
                _find_collection_repeats(c, min_length, scratch_dir)
                for c in _batch_into_collections(batches)
            ),
            "doc_id long, start long, end long, data binary",
        )
    )


def _extract_passages(
    min_length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract the bytes of routed runs, merging adjacent runs with the same destination."""
    for batch in iter_chunks(batches, "data"):
        data, offsets = flatten_to_bytes(batch["data"])
        row_ids = segment_ids(batch["routes"].value_lengths().to_numpy())
        starts, window_counts, partition_keys, is_skewed = map(
            np.asarray, batch["routes"].flatten().flatten()
        )
        window_offsets = lengths_to_offsets(window_counts)
        bounds = run_offsets(
            row_ids, partition_keys, is_skewed, starts - window_offsets[:-1]
        )
        first_runs = bounds[:-1]
        lengths = np.diff(window_offsets[bounds]) + min_length - 1
        yield pa.record_batch(
            {
                "home": partition_keys[first_runs],
                "crowded": is_skewed[first_runs],
                "doc_id": batch["doc_id"].take(row_ids[first_runs]),
                "start": batch["base"].to_numpy()[row_ids[first_runs]]
                + starts[first_runs],
                "data": _slice_bytes(
                    data, offsets[row_ids[first_runs]] + starts[first_runs], lengths
                ),
            }
        )


def _batch_into_collections(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Group passages sorted by the ``home`` key into collections, never splitting a key."""
    buffer, buffer_bytes = [], 0
    for batch in iter_chunks(batches, "data"):
        buffer_bytes += batch.nbytes
        last_key_start = int(run_offsets(batch["home"].to_numpy())[-2])
        if buffer_bytes >= _COLLECTION_BYTES and last_key_start:
            yield pa.concat_batches([*buffer, batch[:last_key_start]])
            buffer = []
            buffer_bytes = 0
            batch = batch[last_key_start:]
        buffer.append(batch)
    if buffer:
        yield pa.concat_batches(buffer)


def _find_collection_repeats(
    passages: pa.RecordBatch, min_length: int, scratch_dir: str
) -> pa.RecordBatch:
    """Find the repeated windows in one collection."""
    passages = passages.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    distinct_rows = run_offsets(
        passages["doc_id"].to_numpy(), passages["start"].to_numpy()
    )[:-1]
    passages = passages.take(distinct_rows)
    data, offsets = flatten_to_bytes(passages["data"])
    window_counts = np.diff(offsets) - min_length + 1

    passage_ids = segment_ids(window_counts)
    is_repeat = np.zeros(window_counts.sum(), bool)
    if (may_repeat := _has_shared_anchor(passages["data"], min_length)).any():
        bounds = run_offsets(passage_ids, may_repeat)
        first_windows = bounds[:-1]
        lengths = np.diff(bounds) + min_length - 1
        starts = first_windows + passage_ids[first_windows] * (min_length - 1)
        is_candidate = may_repeat[first_windows]
        candidates = _slice_bytes(data, starts[is_candidate], lengths[is_candidate])
        is_repeat[may_repeat] = _repeated_windows(candidates, min_length, scratch_dir)

    bounds = run_offsets(passage_ids, is_repeat)
    first_windows = bounds[:-1]
    lengths = np.diff(bounds) + min_length - 1
    should_emit = (
        is_repeat[first_windows]
        | np.asarray(passages["crowded"])[passage_ids[first_windows]]
    )
    first_windows = first_windows[should_emit]
    lengths = lengths[should_emit]
    passage_ids = passage_ids[first_windows]
    is_repeat = is_repeat[first_windows]
    relative_starts = first_windows - lengths_to_offsets(window_counts)[passage_ids]
    span_starts = passages["start"].to_numpy()[passage_ids] + relative_starts
    unresolved = _slice_bytes(
        data, offsets[passage_ids] + relative_starts, lengths * ~is_repeat
    )
    return pa.record_batch(
        {
            "doc_id": passages["doc_id"].take(passage_ids),
            "start": span_starts,
            "end": span_starts + lengths,
            "data": pc.if_else(is_repeat, None, unresolved),
        }
    )


def _has_shared_anchor(passages: pa.Array, min_length: int) -> np.ndarray:
    """Flag windows whose anchor occurs more than once, using longer anchors than for routing."""
    slack = min(min_length // _SLACK_DIVISOR, min_length - 8)
    passage_ids = np.arange(len(passages))
    batch = pa.record_batch(
        {"doc_id": passage_ids, "base": passage_ids, "data": passages}
    )
    runs = pa.concat_batches(list(_anchor_runs(min_length, slack, [batch])))
    anchor_ids = runs["anchor"].dictionary_encode().indices
    window_counts = runs["windows"].to_numpy()
    bytes_per_anchor = np.bincount(anchor_ids, window_counts + (min_length - 1))
    return np.repeat(bytes_per_anchor[anchor_ids] > min_length + slack, window_counts)


def _repeated_windows(
    passages: pa.Array, min_length: int, scratch_dir: str
) -> np.ndarray:
    """Flag windows that have an earlier occurrence in their run of sorted suffixes."""
    data, offsets = flatten_to_bytes(passages)
    starts, window_counts = _split_passages(data, offsets, min_length)
    strings = _slice_bytes(
        data, starts, window_counts + min_length - 1
    ).dictionary_encode()
    symbols, string_offsets = flatten_to_bytes(strings.dictionary)
    index = build_index(symbols, string_offsets, scratch_dir)

    suffix_run_ids = np.cumsum(index.lcp < min_length, dtype=np.int32)
    run_ids = suffix_run_ids[
        index.rows[spread(string_offsets[strings.indices.to_numpy()], window_counts)]
    ]
    window_ids = np.arange(len(run_ids), dtype=np.int32)
    first_occurrence = np.full(suffix_run_ids[-1] + 1, len(run_ids), np.int32)
    np.minimum.at(first_occurrence, run_ids, window_ids)
    return first_occurrence[run_ids] < window_ids


def _split_passages(
    data: np.ndarray, offsets: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split passages into overlapping chunks and return their start offsets and window counts.

    Each round of index construction copies all rows, so chunks of about two window lengths are
    cheapest. Boundaries are content-defined, so duplicates yield equal chunks that can share rows.
    """
    window_counts = np.diff(offsets) - min_length + 1
    max_windows = min_length + min_length // 4
    positions = spread(offsets[:-1], window_counts)
    is_boundary = mix64(sliding_uint64(data)[positions]) < 2**64 // max_windows
    is_boundary &= np.repeat(window_counts > max_windows, window_counts)
    bounds = np.union1d(lengths_to_offsets(window_counts), np.flatnonzero(is_boundary))
    chunk_counts = -(-np.diff(bounds) // max_windows)
    first_windows = (
        np.repeat(bounds[:-1], chunk_counts) + spread(0, chunk_counts) * max_windows
    )
    return positions[first_windows], np.diff(first_windows, append=len(positions))


def _slice_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    parts = [data[start:end].tobytes() for start, end in zip(starts, starts + lengths)]
    return pa.array(parts, pa.binary())


def _merge_spans(repeats: DataFrame) -> DataFrame:
    origin = F.col("start").bitwiseAND(-1 << _OFFSET_BITS)
    span = F.struct(
        (F.col("start") - origin).alias("start"), (F.col("end") - origin).alias("end")
    )
    spans = F.sort_array(F.collect_list(span)).alias("spans")
    # No window belongs to two different spans, so sorting by start also sorts by end.
    starts = "filter(spans.start, (start, i) -> i = 0 OR start > spans[i - 1].end)"
    ends = (
        "filter(spans.end, (end, i) -> i + 1 = size(spans) OR end < spans[i + 1].start)"
    )
    removed = (
        f"zip_with({starts}, {ends}, (start, end) -> struct(start, end)) AS removed"
    )
    spans_by_doc = repeats.groupBy("doc_id", origin.alias("origin")).agg(spans)
    return spans_by_doc.selectExpr("doc_id", "origin", removed)


def _kept_parts(texts: pa.Array, removed: pa.Array) -> Iterator[list[bytes]]:
    for text, spans in zip(texts.cast(pa.large_binary()), removed.to_pylist()):
        data = text.as_py() or b""
        bounds = [0, *(offset for span in spans for offset in span.values()), len(data)]
        yield [data[start:end] for start, end in zip(bounds[::2], bounds[1::2])]


def _kept_bytes(texts: pa.Array, removed: pa.Array) -> pa.Array:
    return pa.array(map(b"".join, _kept_parts(texts, removed)), pa.binary())


def _kept_text(texts: pa.Array, removed: pa.Array) -> pa.Array:
    has_repeats = pc.greater(removed.value_lengths(), 0)
    parts_per_text = _kept_parts(texts.filter(has_repeats), removed.filter(has_repeats))
    deduped = [
        "".join(part.decode(errors="ignore") for part in parts)
        for parts in parts_per_text
    ]
    return pc.replace_with_mask(texts, has_repeats, pa.array(deduped, texts.type))
