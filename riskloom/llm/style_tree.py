"""Score the importance of each DOM subtree using a site style tree.

The style tree merges the DOM trees of all pages on a host (Yi, Liu and Li, "Eliminating noisy
information in web pages for data mining", 2003). Nodes whose text or layout varies across pages are
treated as content. Nodes that stay the same belong to the site template.

Variation alone cannot distinguish an article from reader comments or rotating ads, and a host may
have only one page. Site-level importance is therefore weighted by each subtree's own markup.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from riskloom.llm.page_tree import Element, Page

THRESHOLD = 0.25

# Decay factor applied to the weight of a node's content for each additional style.
_ATTENUATION = 0.9
# Prior used to smooth content importance. It has the weight of one page.
_PRIOR = 0.4
_ARTICLE_WEIGHT = 2.0


class SiteNode(NamedTuple):
    """Statistics for one element, aggregated over the ``pages`` that contain it.

    A style is a layout of child elements, and a feature is a block of the element's own text. Each
    ``*_logs`` field sums the log of an item's page frequency over all occurrences. Features are
    weighted by character count. ``chars`` includes all descendants, and ``recurring_chars`` is the
    part of ``chars`` in children that appear on more than one page.
    """

    key: int
    parent: int | None
    pages: int
    styles: int
    style_logs: float
    feature_chars: int
    feature_logs: float
    chars: int
    recurring_chars: int = 0

    @property
    def presentation_importance(self) -> float:
        """Normalized style entropy: 0 if all pages share one style, 1 if all styles differ."""
        return 1 - self.style_logs / (self.pages * math.log(self.pages))

    @property
    def content_importance(self) -> float:
        """One minus the mean feature entropy across pages, smoothed with the prior."""
        observed = 1 - self.feature_logs / (self.feature_chars * math.log(self.pages))
        return (observed * (self.pages - 1) + _PRIOR) / self.pages


def branch_importance(nodes: Sequence[SiteNode]) -> dict[int, float]:
    """Return the maximum importance in each subtree, given recurring nodes and all their ancestors.

    Each score is blended with the presentation importance of the enclosing nodes. Text in elements
    that appear on only one page has full importance.

    Each score comes from a single path down the tree. The tree can therefore be scored in parts:
    if they cover all nodes, a node's maximum across parts equals its score in the full tree.
    """
    children_by_parent = defaultdict(list)
    for node in nodes:
        children_by_parent[node.parent].append(node)
    bfs_order = list(children_by_parent[None])
    for node in bfs_order:
        bfs_order += children_by_parent[node.key]

    importance: dict[int, float] = {}
    for node in reversed(bfs_order):
        children, weight = children_by_parent[node.key], _ATTENUATION ** (
            node.styles - 1
        )
        for child in children:
            blended = (1 - weight) * node.presentation_importance + weight * importance[
                child.key
            ]
            importance[child.key] = max(importance[child.key], blended)
        single_page_chars = node.chars - node.feature_chars - node.recurring_chars
        importance[node.key] = max(
            node.content_importance if node.feature_chars else 0.0,
            float(single_page_chars > node.chars / 10),
            *(importance[child.key] for child in children),
        )
    return importance


def prune(
    page: Page, importance: Mapping[int, float], threshold: float = THRESHOLD
) -> frozenset[Element]:
    """Return the elements in subtrees whose weighted importance is below ``threshold``."""
    boilerplate = _find_boilerplate(page)
    pruned = set()
    for element in page.elements[1:]:
        if element in boilerplate:
            weight = 0.0
        elif _overlaps_article(element):
            weight = _ARTICLE_WEIGHT
        elif element.tag == "p" or element.chars - element.link_chars > 100:
            weight = 1.0
        else:
            weight = 1 - element.link_chars / max(element.chars, 1)
        if (
            element.parent in pruned
            or weight * importance.get(element.key, 1.0) < threshold
        ):
            pruned.add(element)
    return frozenset(pruned)


def _find_boilerplate(page: Page) -> set[Element]:
    """Return the elements that the page's own markup identifies as boilerplate."""
    root, *elements = page.elements
    marked: set[Element] = set()
    for element in elements:
        if element.parent in marked or (
            element.marks and not _wraps_article(element, root)
        ):
            marked.add(element)

    # If article elements contain a title or most of the text, the rest is boilerplate too.
    unmarked_chars = root.chars - sum(e.chars for e in marked if e.parent not in marked)
    articles = [
        e
        for e in elements
        if e.in_article and not e.parent.in_article and e not in marked
    ]
    if (
        any(e.titles for e in articles)
        or 2 * sum(e.chars for e in articles) > unmarked_chars
    ):
        return marked | {
            element for element in elements if not _overlaps_article(element)
        }
    return marked


def _wraps_article(element: Element, root: Element) -> bool:
    """Check for an article or its wrapper, where markers like "has-sidebar" should be ignored."""
    if element.titles and element.articles:
        return True
    has_landmark = element.titles > 0 if root.titles else element.articles > 0
    has_most_text = (
        2 * (element.chars - element.link_chars) > root.chars - root.link_chars
    )
    return (
        has_landmark
        and has_most_text
        and element.tag in ("div", "form", "article", "main")
    )


def _overlaps_article(element: Element) -> bool:
    return bool(element.in_article or element.articles or element.titles)
