import html
import math
import random
import re

import pytest

from riskloom.llm.html_extraction import extract_main_text
from riskloom.llm.page_tree import Page
from riskloom.llm.queries import main_texts, read_table
from riskloom.llm.style_tree import SiteNode, branch_importance, prune
from tests.llm.corpora import collect_by_id, generate_text, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"


def extract_single_page_blocks(markup: str) -> list[str]:
    page = Page("", markup)
    return [block for _, block in page.blocks(prune(page, {}))]


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("", []),
        ("a < b &amp;lt; c&#233;\n\t d", ["a < b &lt; cé d"]),
        (
            "<P>one<br>two<p>th<b>ree<ul><li>4<li>5</ul>6<hr>7",
            ["one two", "three", *"4567"],
        ),
        ("<b><p>one</b> two</p></div>three", ["one two", "three"]),
        ("<script>'</p>'</script><!-- <p>no --><p title='a>b'>yes<style>p{}", ["yes"]),
        (
            "<title>no</title><svg/><p>yes<span class=ad>no</span>!<p hidden>no",
            ["yes!"],
        ),
        (
            "<div><a href=/>Home</a> | <a href=/a>About</a></div><p><a href=/>yes</a>",
            ["yes"],
        ),
        (
            "<header><h1>Site</h1></header><p>The story<div id=comments><p>First!",
            ["The story"],
        ),
        (
            "<form><article><header><h1>A</h1></header>B</article><p>no</form>",
            ["A", "B"],
        ),
        (
            "<div class=has-sidebar><h1>Title</h1>Text<aside>no</aside></div>",
            ["Title", "Text"],
        ),
        (
            "<header><h1>Site</h1></header><article class=has-comments><h1>A</h1>B",
            ["A", "B"],
        ),
        (
            "<div class=post-header><h1>A</h1></div><p>The story<article>C",
            ["A", "The story", "C"],
        ),
        (
            "<h1>A</h1><p>B<div class=comments><article>A long opinion</article></div>",
            ["A", "B"],
        ),
        ("<div>" * 20_000 + "deep" + "<a b='" * 20_000, ["deep"]),
    ],
    ids=lambda value: str(value)[:30],
)
def test_extracts_blocks_from_single_page(markup, blocks):
    assert extract_single_page_blocks(markup) == blocks


def test_node_importance_is_based_on_entropy():
    # Four pages in two styles, each with one shared block and one unique block.
    node = SiteNode(1, None, 4, 2, 4 * math.log(2), 80, 40 * math.log(4), 80)
    assert node.presentation_importance == pytest.approx(0.5)
    assert node.content_importance == pytest.approx((3 * 0.5 + 0.4) / 4)


def test_learns_template_per_host_without_semantic_markup(spark):
    def make_article(i):
        return [generate_text(f"{i} {j}", 30) for j in range(1 + i % 4)] + [
            "Said in every story."
        ]

    def make_page(i):
        paragraphs = "".join(f"<p>{text}" for text in make_article(i))
        return (
            f"<div>{generate_text('motto', 9)}</div><div><div>{paragraphs}</div>"
            f"<div><p>{generate_text('side', 200)}</div></div><div>Seen {i} times</div>"
        )

    rows = [
        (i, f"https://{'a' if i % 2 else 'A'}.example:8080/{i}", make_page(i))
        for i in range(12)
    ]
    rows += [
        (20, "http://b.example/", make_page(0)),
        (21, None, make_page(1)),
        (22, None, make_page(2)),
    ]
    rows += [(30 + i, "http://copies.example/", make_page(3)) for i in range(9)]
    actual = collect_by_id(
        extract_main_text(spark.createDataFrame(rows, PAGE_SCHEMA)), "page_id"
    )
    assert [actual[i].text for i in range(12)] == [
        "\n\n".join(make_article(i)) for i in range(12)
    ]
    assert all(
        actual[i].text.startswith(generate_text("motto", 9)) for i in (20, 21, 22, 30)
    )


def test_learns_template_for_small_section_of_large_host(spark):
    sidebar = f"<div class=extras><div><p>{generate_text('side', 60)}</div></div>"
    section_pages = [
        f"<div class=recipe><p>{generate_text(i, 40)}</div>{sidebar}" for i in range(6)
    ]
    other_pages = [f"<div><p>{generate_text(i, 40)}</div>" for i in range(6, 1_000)]
    rows = [
        (i, f"https://a.example/{i}", page)
        for i, page in enumerate(section_pages + other_pages)
    ]
    actual = collect_by_id(
        extract_main_text(spark.createDataFrame(rows, PAGE_SCHEMA)), "page_id"
    )
    assert [actual[i].text for i in range(1_000)] == [
        generate_text(i, 40) for i in range(1_000)
    ]


def test_per_path_scores_match_full_tree_scores():
    rng, paths = random.Random(0), {None: []}
    for key in range(300):
        parent = rng.randrange(key) if key else None
        num_styles = rng.randint(1, 4)
        log_terms = [rng.random() * math.log(4) for _ in range(2)]
        node = SiteNode(
            key,
            parent,
            4,
            num_styles,
            4 * log_terms[0],
            80,
            80 * log_terms[1],
            200,
            120,
        )
        paths[key] = [*paths[parent], node]
    path_scores = [branch_importance(path) for path in paths.values()]
    tree_scores = branch_importance([paths[key][-1] for key in range(300)])
    assert tree_scores == {
        key: max(scores.get(key, 0) for scores in path_scores) for key in range(300)
    }


def test_handles_edge_case_rows(spark):
    long_text = generate_text("long", 200_000)
    rows = [
        (1, "", None),
        (1, "", None),
        (None, "x.example", "<p>𝔘"),
        (3, "x.example", long_text),
    ]
    pages_df = with_conflicting_columns(spark.createDataFrame(rows, PAGE_SCHEMA))
    actual = extract_main_text(
        pages_df.selectExpr("*", "1 AS text", "2 AS site")
    ).collect()
    expected = [
        (None, "x.example", "𝔘", 1),
        (3, "x.example", long_text, len(long_text)),
    ]
    assert (
        sorted(actual, key=lambda row: row.n_chars) == [(1, "", "", 0)] * 2 + expected
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    actual = collect_by_id(main_texts(spark, sample_dir), "page_id")
    for page in read_table(spark, sample_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        assert actual[page.page_id].text == "\n\n".join(filter(None, blocks))
