"""Extract the main text of web pages using a style tree for each host.

The trees are built by aggregation and scored in subtrees no larger than a page, so no single task
has to hold all of a host's pages or nodes.
"""

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from riskloom.llm.arrays import chunk_slices
from riskloom.llm.page_tree import Page
from riskloom.llm.staging import stored, stored_briefly
from riskloom.llm.style_tree import THRESHOLD, SiteNode, branch_importance, prune
from riskloom.llm.texts import iter_chunks

_NODES_PER_CHUNK = 1 << 14
_HOST_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_NUMBER_PATTERN = re.compile(rb"[0-9]+")
_ITEM_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("key", "parent", "style", "feature", "chars")]
)
_OUTLINE_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in ("site", "page", "story")),
        ("items", pa.list_(_ITEM_TYPE)),
    ]
)
_IMPORTANCE_SCHEMA = pa.schema(
    [("site", pa.int64()), ("key", pa.int64()), ("importance", pa.float64())]
)


def extract_main_text(pages_df: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Extract main text from ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    in document order with a blank line. Null or empty HTML produces empty text. A page without a
    host is pruned using only its own markup. Duplicate pages count once in the tree, but every row
    is returned, including those with null IDs. Empty input returns no rows. Other columns are ignored.
    """
    host = F.nullif(F.regexp_extract("url", _HOST_PATTERN, 1), F.lit(""))
    site = F.when(host.isNotNull(), F.xxhash64(F.lower(host)))
    keyed_pages_df = pages_df.select(
        "page_id",
        "url",
        site.alias("site"),
        F.coalesce("html", F.lit("")).alias("html"),
    ).withColumn("page", F.xxhash64("html"))
    templates_df = detect_page_templates(keyed_pages_df.where("site IS NOT NULL"))
    main_text_udf = F.arrow_udf(
        lambda *columns: _extract_text_batch(threshold, *columns), "string"
    )
    return (
        keyed_pages_df.join(templates_df, ["site", "page"], "left")
        .select(
            "page_id", "url", main_text_udf("site", "html", "importance").alias("text")
        )
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def detect_page_templates(pages_df: DataFrame) -> DataFrame:
    """Return a key-to-``importance`` map of low-scoring branches for each ``site`` and ``page``."""
    outlines_df = pages_df.select("site", "page", "html").mapInArrow(
        _build_outline_batches, from_arrow_schema(_OUTLINE_SCHEMA)
    )
    with stored_briefly(outlines_df, "outlines") as outlines_df:
        with stored_briefly(_find_recurring_nodes(outlines_df), "nodes") as nodes_df:
            low_importance_df = stored(
                _compute_importance(nodes_df, outlines_df).where("importance < 0.5"),
                "importance",
            )
        importance_map = F.map_from_entries(
            F.sort_array(F.collect_set(F.struct("key", "importance")))
        )
        matched_df = _explode_keys("page", outlines_df).join(
            low_importance_df, ["site", "key"]
        )
        return stored(
            matched_df.groupBy("site", "page").agg(importance_map.alias("importance")),
            "templates",
        )


def _find_recurring_nodes(outlines_df: DataFrame) -> DataFrame:
    """Return statistics and a representative ``story`` for each node on multiple distinct pages."""
    items_df = _deduplicate_outlines(outlines_df).select(
        "site", "story", F.inline("items")
    )
    item_stats_df = items_df.groupBy("site", "key", "parent", "style", "feature").agg(
        F.count("*").alias("pages"),
        F.sum("chars").alias("chars"),
        F.min("story").alias("story"),
    )
    agg_exprs = {
        "parent": "max(parent)",
        "story": "min(story)",
        "pages": "sum(nvl2(style, pages, 0))",
        "styles": "count(style)",
        "style_logs": "sum(nvl2(style, pages * ln(pages), 0))",
        "feature_chars": "sum(nvl2(feature, chars, 0))",
        "feature_logs": "sum(nvl2(feature, chars * ln(pages), 0))",
        "chars": "sum(nvl2(style, chars, 0))",
    }
    aggregates = (F.expr(expr).alias(name) for name, expr in agg_exprs.items())
    return item_stats_df.groupBy("site", "key").agg(*aggregates).where("pages > 1")


def _compute_importance(nodes_df: DataFrame, outlines_df: DataFrame) -> DataFrame:
    """Compute each node's branch importance in a fixed number of steps, regardless of tree depth.

    A page that contains a node also contains all its ancestors. It is therefore enough to score
    each ``story`` referenced in ``nodes_df`` independently and take each node's maximum score.
    """
    child_chars_df = nodes_df.groupBy("site", F.col("parent").alias("key")).agg(
        F.sum("chars").alias("recurring_chars")
    )
    node_stats_df = (
        nodes_df.drop("story")
        .join(child_chars_df, ["site", "key"], "left")
        .fillna(0, "recurring_chars")
    )
    subtrees_df = (
        _explode_keys(
            "story",
            _deduplicate_outlines(
                outlines_df.join(nodes_df, ["site", "story"], "left_semi")
            ),
        )
        .join(node_stats_df, ["site", "key"])
        .groupBy("site", "story")
        .agg(F.collect_set(F.struct(*SiteNode._fields)).alias("nodes"))
    )
    scored_df = subtrees_df.mapInArrow(
        _compute_importance_batches, from_arrow_schema(_IMPORTANCE_SCHEMA)
    )
    return scored_df.groupBy("site", "key").agg(F.max("importance").alias("importance"))


def _deduplicate_outlines(outlines_df: DataFrame) -> DataFrame:
    """Keep one outline per ``site`` and content hash (``story``)."""
    return outlines_df.groupBy("site", "story").agg(F.min("items").alias("items"))


def _explode_keys(id_column: str, outlines_df: DataFrame) -> DataFrame:
    return outlines_df.select(
        "site", id_column, F.explode(F.array_distinct("items.key")).alias("key")
    )


def _build_outline_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in iter_chunks(batches, "html", 1 << 20):
        rows = [
            row | _build_outline(row["site"], row["html"]) for row in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(rows, _OUTLINE_SCHEMA)


def _build_outline(site: int, html: str) -> dict:
    """Return a page's distinct styles and features, and a hash of its non-boilerplate text."""
    page = Page(str(site), html)
    char_counts: dict[tuple, int] = {}
    styles: dict[int, tuple] = {}
    for element in page.elements:
        if element.key not in styles:
            style = _hash("\n".join(element.children).encode())
            styles[element.key] = (
                element.key,
                element.parent and element.parent.key,
                style,
                None,
            )
        char_counts[styles[element.key]] = (
            char_counts.get(styles[element.key], 0) + element.chars
        )

    boilerplate = prune(page, {})
    content_hasher = xxhash.xxh3_64()
    for element, block in page.blocks():
        item = (
            element.key,
            None,
            None,
            _hash(_NUMBER_PATTERN.sub(b"0", data := block.encode())),
        )
        char_counts[item] = char_counts.get(item, 0) + len(block)
        if element not in boilerplate:
            content_hasher.update(data)
    items = [(*item, count) for item, count in char_counts.items()]
    return {"story": content_hasher.intdigest() >> 1, "items": items}


def _hash(data: bytes) -> int:
    return xxhash.xxh3_64_intdigest(data) >> 1


def _compute_importance_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_slices(
            batch["nodes"].value_lengths().to_numpy(), _NODES_PER_CHUNK
        ):
            rows = [
                {"site": subtree["site"], "key": key, "importance": importance}
                for subtree in batch[chunk].to_pylist()
                for key, importance in branch_importance(
                    [SiteNode(**n) for n in subtree["nodes"]]
                ).items()
            ]
            yield pa.RecordBatch.from_pylist(rows, _IMPORTANCE_SCHEMA)


def _extract_text_batch(threshold: float, *columns: pa.Array) -> pa.Array:
    texts = []
    for site, html, importance in zip(*columns):
        page = Page(str(site.as_py()), html.as_py())
        pruned = prune(page, dict(importance.as_py() or ()), threshold)
        texts.append("\n\n".join(block for _, block in page.blocks(pruned)))
    return pa.array(texts, pa.string())
