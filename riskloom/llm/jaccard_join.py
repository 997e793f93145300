"""Exact Jaccard self-join on word shingles, and near-duplicate clustering based on it.

1. Identical sets are deduplicated to one representative.
2. A set is pruned if too many of its shingles occur in no other set. A hash-based sample of about
   a quarter of all shingles is enough to prove that for most documents.
3. The remaining sets are sorted rarest shingle first. Shingles that occur in exactly the same sets
   are merged into one weighted token, which reduces a pair of near duplicates to a few tokens.
4. Prefix filtering: two similar sets share a token early in that order. Each set is shuffled to
   the bucket (``home``) of each prefix token, and each bucket is self-joined using a prefix tree.
5. Large buckets are split into blocks, so no task holds more than one pair of blocks (a ``tile``).

Shingles are compared by 64-bit hashes, and whole sets by 128-bit digests.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    mix64,
    lengths_to_offsets,
    segment_ids,
    run_offsets,
    spread,
)
from riskloom.llm.components import connected_components
from riskloom.llm.prefix_tree import WeightedSets
from riskloom.llm.staging import shuffle_partitions, stored, stored_briefly
from riskloom.llm.texts import iter_chunks, select_texts, split_words

SHINGLE_WORDS = 5
PERCENT = 80
BLOCK_SETS = 128

_BLOCK_TOKENS = 1 << 17
_SHINGLE_SET_SCHEMA = (
    "doc_id long, checksum long, size long, digest array<long>, shingles array<long>"
)


class ShingleJoin:
    """Jaccard self-join over a table of documents. The constructor eagerly runs steps 1 to 3.

    Texts are split on ASCII whitespace and ASCII letters are lowercased. A text with fewer than
    ``words`` words has one shingle; a null or blank text has none and matches nothing.
    Two sets are similar if their intersection is at least ``percent`` percent of their union.

    Input is deduplicated by id: if an id has several different texts, the one with the smallest
    XXH64 hash is used. Rows with a null id and extra columns are ignored. Empty input produces
    empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        words: int = SHINGLE_WORDS,
        percent: int = PERCENT,
        block_sets: int = BLOCK_SETS,
    ):
        if words < 1 or not 0 < percent <= 100:
            raise ValueError(
                "shingles need a word, and the threshold is from 1 to 100 percent"
            )
        self._words = words
        self._percent = percent
        self._block_sets = block_sets
        texts = select_texts(docs).withColumn("checksum", F.xxhash64("text"))
        sample_fraction = min(1.0, 1.3 * (100 - percent) / 100)
        with stored_briefly(
            self._sets(texts, sample_fraction), "sampled-shingles"
        ) as sampled_sets:
            self._members = stored(_members(sampled_sets), "members")
            candidates = stored(self._not_ruled_out(sampled_sets), "undecided")
        # Build a shuffle hash join on the narrow side to avoid sorting all texts.
        candidate_texts = texts.join(
            candidates.hint("shuffle_hash"), ["doc_id", "checksum"]
        ).distinct()
        with stored_briefly(
            self._sets(candidate_texts, 1.0), "shingles"
        ) as shingle_sets:
            self._ordered = stored(self._in_global_order(shingle_sets), "ordered-sets")

    def membership(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``representative`` (min id with the same set)."""
        return self._members.select(
            "doc_id", F.col("size").alias("n_shingles"), "representative"
        )

    def pairs(self) -> DataFrame:
        """Return all similar representative pairs: ``low``, ``high``, ``intersection``, ``union``.

        Output is quadratic in the size of a near-duplicate group. :meth:`classes` avoids that cost.
        """
        bucketed = self._sent().withColumn("settled", F.lit(False))
        return self._join(self._all_tiles(bucketed), spanning=False)

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (min id in the component).

        Large buckets are first joined only within blocks, under two different hash partitionings,
        which is enough to connect a group of near duplicates in linear time. Only the sets outside
        a bucket's largest component are then compared with all its blocks, so no edge is missed.
        """
        bucketed = self._sent()
        buckets = stored(
            bucketed.groupBy("home").agg(self._blocks(F.lit(True)).alias("blocks")),
            "homes",
        )
        bucketed = bucketed.join(buckets, "home")
        block_ids = (
            F.pmod(F.xxhash64("doc_id", F.lit(salt)), "blocks") for salt in (1, 2)
        )
        second_block = F.when(F.col("blocks") > 1, F.col("blocks") + next(block_ids))
        blocked = bucketed.withColumn(
            "block", F.explode(F.array_compact(F.array(next(block_ids), second_block)))
        )
        tiles = blocked.withColumn("tile", F.array("block", "block"))
        roots = connected_components(self._join(tiles, spanning=True))

        large_buckets = _with_root(bucketed.filter("blocks > 1"), roots, "doc_id")
        large_buckets = stored(large_buckets.drop("blocks"), "large-homes")
        component_sizes = large_buckets.groupBy("home", "root").count()
        largest_components = component_sizes.groupBy("home").agg(
            F.max(F.struct("count", "root"))["root"].alias("main"),
            F.count("*").alias("roots"),
        )
        largest_components = stored(
            largest_components.filter("roots > 1"), "main-components"
        )
        if not largest_components.isEmpty():
            split_buckets = large_buckets.join(largest_components, "home").withColumn(
                "settled", F.expr("root = main")
            )
            extra_edges = self._join(
                self._all_tiles(stored(split_buckets, "split-homes")), spanning=True
            )
            roots = connected_components(roots.unionByName(extra_edges))

        labelled = _with_root(self.membership(), roots, "representative")
        return labelled.select(
            "doc_id", "n_shingles", F.col("root").alias("component_id")
        )

    def _sets(self, texts: DataFrame, share: float) -> DataFrame:
        return texts.mapInArrow(
            partial(_build_shingle_sets, self._words, share), _SHINGLE_SET_SCHEMA
        )

    def _not_ruled_out(self, sampled_sets: DataFrame) -> DataFrame:
        """Return the representatives left after pruning sets with too many unique shingles.

        A shingle is unique to a set if it occurs in no more rows than that set does.
        """
        shingles = sampled_sets.select("doc_id", F.explode("shingles").alias("shingle"))
        shingle_counts = shingles.groupBy("shingle").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("rows")
        )
        unique_counts = shingle_counts.groupBy("doc_id", "rows").agg(
            F.count("*").alias("own")
        )
        representatives = self._members.filter("doc_id = representative AND size > 0")
        max_overlap = F.col("size") - F.coalesce("own", F.lit(0))
        return (
            representatives.join(unique_counts, ["doc_id", "rows"], "left")
            .filter(100 * max_overlap >= self._percent * F.col("size"))
            .select("doc_id", "checksum")
        )

    def _in_global_order(self, shingle_sets: DataFrame) -> DataFrame:
        """Return each set's sorted shared ``tokens`` and its prefix tokens' buckets (``homes``)."""
        shingles = shingle_sets.select(
            "doc_id", "size", F.explode("shingles").alias("shingle")
        )
        postings = shingles.groupBy("shingle").agg(
            F.count("*").alias("sets"),
            F.bit_xor(F.xxhash64("doc_id")).alias("signature"),
            F.min("doc_id").alias("home"),
        )
        with_postings = shingles.join(
            stored(postings.filter("sets > 1"), "postings"), "shingle"
        )
        tokens = with_postings.groupBy(
            "doc_id", "size", "sets", "signature", "home"
        ).agg(F.count("*").alias("weight"))
        token = F.struct("sets", "signature", "home", "weight")
        suffix_weight = F.sum("weight").over(
            Window.partitionBy("doc_id").orderBy(token.desc())
        )
        prefix_bucket = F.when(
            100 * suffix_weight >= self._percent * F.col("size"), F.col("home")
        )
        return (
            tokens.withColumn("leading", prefix_bucket)
            .groupBy("doc_id", "size")
            .agg(
                F.sort_array(F.collect_list(token)).alias("tokens"),
                F.collect_set("leading").alias("homes"),
            )
            .filter("size(homes) > 0")
        )

    def _sent(self) -> DataFrame:
        return self._ordered.select(
            F.explode("homes").alias("home"), "doc_id", "size", "tokens"
        )

    def _blocks(self, condition: Column) -> Column:
        """Return the number of blocks needed for a bucket's sets that match ``condition``."""
        set_cost = F.greatest(
            F.size("tokens"), F.lit(_BLOCK_TOKENS // self._block_sets)
        )
        return F.ceil(F.sum(F.when(condition, set_cost).otherwise(0)) / _BLOCK_TOKENS)

    def _all_tiles(self, bucketed: DataFrame) -> DataFrame:
        """Build a tile for every pair of blocks in a bucket, unless both hold ``settled`` sets."""
        block_counts = bucketed.groupBy("home").agg(
            self._blocks(~F.col("settled")).alias("open"),
            self._blocks(F.col("settled")).alias("closed"),
        )
        block_expr = "if(settled, open + pmod(xxhash64(doc_id), closed), pmod(xxhash64(doc_id), open))"
        return (
            bucketed.join(stored(block_counts, "blocks"), "home")
            .withColumn("block", F.expr(block_expr))
            .withColumn(
                "other",
                F.expr("explode(sequence(0, open + if(settled, 0, closed) - 1))"),
            )
            .withColumn("tile", F.sort_array(F.array("block", "other")))
        )

    def _join(self, tiles: DataFrame, spanning: bool) -> DataFrame:
        percent = self._percent

        def join_tile(tile: pa.Table) -> pa.Table:
            pairs = _find_similar_pairs(tile, percent)
            return _spanning_edges(pairs) if spanning else pairs

        schema = "low long, high long" + (
            "" if spanning else ", intersection long, union long"
        )
        return (
            tiles.select("home", "tile", "block", "doc_id", "size", "tokens")
            .repartition(shuffle_partitions(tiles.sparkSession), "home", "tile")
            .groupBy("home", "tile")
            .applyInArrow(join_tile, schema)
        )


def drop_near_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT
) -> DataFrame:
    """Keep one full row for the smallest id in each cluster, plus all rows with a null id."""
    clusters = ShingleJoin(docs, words, percent).classes()
    duplicate_ids = stored(
        clusters.filter("doc_id != component_id").select("doc_id"), "duplicates"
    )
    checksum = F.xxhash64(F.coalesce("text", F.lit("")))
    keyed_docs = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", checksum.alias("checksum"), F.struct("*").alias("doc")
    )
    retained_by_id = keyed_docs.join(duplicate_ids, "doc_id", "left_anti").groupBy(
        "doc_id"
    )
    deduplicated = retained_by_id.agg(F.min_by("doc", "checksum").alias("doc")).select(
        "doc.*"
    )
    return deduplicated.union(docs.filter("doc_id IS NULL"))


def _members(shingle_sets: DataFrame) -> DataFrame:
    """Map each id to its set's representative and row count (null if the id's texts conflict)."""
    deduplicated = shingle_sets.groupBy("doc_id").agg(
        F.min(F.struct("checksum", "size", "digest")).alias("set"),
        F.when(F.min("checksum") == F.max("checksum"), F.count("*")).alias("rows"),
    )
    docs = stored(deduplicated.select("doc_id", "rows", "set.*"), "digests")
    by_digest = docs.filter("size > 0").groupBy("digest")
    digest_stats = by_digest.agg(
        F.min("doc_id").alias("first"),
        F.count("*").alias("ids"),
        F.sum("rows").alias("all_rows"),
    )
    return docs.join(
        stored(digest_stats.filter("ids > 1"), "equal-sets"), "digest", "left"
    ).selectExpr(
        "doc_id",
        "checksum",
        "size",
        "coalesce(first, doc_id) AS representative",
        "if(rows IS NULL, NULL, coalesce(all_rows, rows)) AS rows",
    )


def _with_root(df: DataFrame, roots: DataFrame, node_col: str) -> DataFrame:
    joined = df.join(roots.withColumnRenamed("high", node_col), node_col, "left")
    return joined.withColumn("root", F.coalesce("low", node_col)).drop("low")


def _build_shingle_sets(
    words: int, share: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's set size, digest and shingles in the lowest ``share`` of the hash range."""
    for batch in iter_chunks(batches):
        word_hashes, _, word_offsets = split_words(batch["text"])
        word_counts = np.diff(word_offsets)
        shingle_counts = np.maximum(word_counts - words + 1, word_counts > 0)
        # Zero-pad each text so that a short text still produces one shingle.
        starts = word_offsets[:-1] + words * np.arange(len(batch))
        padded = np.zeros(len(word_hashes) + words * (len(batch) + 1), np.uint64)
        padded[spread(starts, word_counts)] = word_hashes
        rolling_hashes = padded[:-words].copy()
        for shift in range(1, words):
            rolling_hashes *= GOLDEN_GAMMA
            rolling_hashes += padded[shift : shift - words]
        shingles = mix64(rolling_hashes[spread(starts, shingle_counts)])

        for doc_shingles in np.split(
            shingles, lengths_to_offsets(shingle_counts)[1:-1]
        ):
            doc_shingles.sort()
        distinct_idx = run_offsets(segment_ids(shingle_counts), shingles)[:-1]
        shingles = shingles[distinct_idx]
        offsets = np.searchsorted(distinct_idx, lengths_to_offsets(shingle_counts))
        cumsums = np.cumulative_sum(
            np.stack([shingles, mix64(shingles)]), axis=1, include_initial=True
        )
        digests = np.diff(cumsums[:, offsets]).T.ravel().view(np.int64)
        sample_idx = np.flatnonzero(shingles >> 32 < share * 2**32)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "checksum": batch["checksum"],
                "size": np.diff(offsets),
                "digest": to_list_array(2 * np.arange(len(offsets)), digests),
                "shingles": to_list_array(
                    sample_idx.searchsorted(offsets),
                    shingles[sample_idx].view(np.int64),
                ),
            }
        )


def _find_similar_pairs(tile: pa.Table, percent: int) -> pa.Table:
    """Find similar pairs between a tile's two blocks, which may be the same block."""
    tile = tile.sort_by("block").combine_chunks().to_batches()[0]
    ids, sizes, blocks = (tile[name].to_numpy() for name in ("doc_id", "size", "block"))
    doc_freqs, signatures, buckets, weights = map(
        np.asarray, tile["tokens"].flatten().flatten()
    )
    order = np.lexsort((signatures, doc_freqs))
    run_bounds = run_offsets(doc_freqs[order], signatures[order])
    token_ids = np.empty(len(order), np.int64)
    first_idx = order[run_bounds[:-1]]
    token_ids[order] = segment_ids(np.diff(run_bounds))
    token_lists = to_list_array(
        lengths_to_offsets(tile["tokens"].value_lengths().to_numpy()), token_ids
    )
    sets = WeightedSets(
        [tokens.values.to_numpy().tolist() for tokens in token_lists],
        sizes,
        weights[first_idx],
    )

    probe_side, build_side = (
        np.flatnonzero(blocks == block) for block in tile["tile"][0].as_py()
    )
    in_bucket = buckets[first_idx] == tile["home"][0].as_py()
    matches = sets.join(sets.tree(build_side.tolist()), probe_side, percent, in_bucket)
    match_arrays = [np.stack(np.broadcast_arrays(*match)) for match in matches]
    left, right, overlap = np.concatenate(
        [np.zeros((3, 0), np.int64), *match_arrays], axis=1
    )
    return pa.table(
        {
            "low": np.minimum(ids[left], ids[right]),
            "high": np.maximum(ids[left], ids[right]),
            "intersection": overlap,
            "union": sizes[left] + sizes[right] - overlap,
        }
    )


def _spanning_edges(pairs: pa.Table) -> pa.Table:
    """Reduce ``pairs`` to one edge from each non-root id to the smallest id in its component."""
    ids, edges = np.unique(
        [pairs["low"].to_numpy(), pairs["high"].to_numpy()], return_inverse=True
    )
    roots = np.arange(len(ids))
    while (roots[edges[0]] != roots[edges[1]]).any():
        np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
        roots = roots[roots]
    is_non_root = ids[roots] < ids
    return pa.table({"low": ids[roots][is_non_root], "high": ids[is_non_root]})
