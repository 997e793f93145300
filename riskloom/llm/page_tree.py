"""Parse an HTML page into a tree of block elements, keeping its text in document order.

Like a browser, the parser tolerates malformed HTML: it closes unclosed elements and ignores
unmatched end tags. It runs in linear time on any input.
"""

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import xxhash

_ATTRIBUTES_PATTERN = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|template|iframe|svg)(?=[\s>]){_ATTRIBUTES_PATTERN}(?<!/)>
        .*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*)({_ATTRIBUTES_PATTERN})(?:>|\Z)
      | [!?][^>]*>?
    )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_DIGITS_PATTERN = re.compile(r"\d+")

# HTML tag categories that determine the tree structure.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_LAYOUT_TAGS = frozenset("div section table td ul ol".split())
_BLOCK_TAGS = (
    _HEADING_TAGS
    | _LAYOUT_TAGS
    | frozenset(
        """address article aside blockquote caption center dd details dialog dl dt fieldset figcaption
    figure footer form header hgroup legend li main menu nav p pre summary tbody tfoot th thead
    tr""".split()
    )
)
_IMPLIED_END_TAGS = {
    **dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS),
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
    "li": {"li"},
}

# Tags and class/id/role keywords that indicate boilerplate around the main content.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright footer header masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo related replies reply share sidebar
    social sponsor sponsored subscribe toolbar widget""".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())


class Element:
    """A node in the page tree. ``key`` is a path hash that identifies it across a site's pages.

    The ``chars``, ``link_chars``, ``titles`` and ``articles`` counts include all descendants.
    """

    __slots__ = "parent tag key marks in_article children chars link_chars titles articles".split()

    def __init__(
        self, parent: "Element | None", tag: str, signature: str, markers: frozenset
    ):
        self.parent, self.tag = parent, tag
        self.children: dict[str, int] = {}
        self.chars = self.link_chars = 0
        self.titles = int(tag == "h1")
        self.articles = int(tag in ("article", "main"))
        self.in_article = bool(self.articles or (parent and parent.in_article))
        # A header inside an article contains its title, so it is not boilerplate.
        self.marks = markers - {"header"} if self.in_article else markers
        if parent:
            ordinal = parent.children[signature] = parent.children.get(signature, 0) + 1
            # Unnamed containers differ only by position; a container's paragraphs share one key.
            signature = (
                f"{signature} {min(ordinal, 8)}" if tag in _LAYOUT_TAGS else signature
            )
        self.key = (
            xxhash.xxh3_64_intdigest(signature.encode(), parent.key if parent else 0)
            >> 1
        )


class Page:
    """A parsed page. ``elements`` lists parents before children, starting at the ``site`` root."""

    def __init__(self, site: str, markup: str):
        self.elements = [Element(None, "", site, frozenset())]
        self._pieces: list[tuple[int, Element, str]] = []
        self._block = 0
        self._open = [("", self.elements[0], 0)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        parts = _MARKUP_PATTERN.split(markup)
        self._add_text(parts[0])
        for end_slash, tag, attributes, text in zip(
            *(parts[group::5] for group in range(2, 6))
        ):
            if end_slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        for element in reversed(self.elements[1:]):
            element.parent.chars += element.chars
            element.parent.link_chars += element.link_chars
            element.parent.titles += element.titles
            element.parent.articles += element.articles

    def blocks(
        self, pruned: frozenset[Element] = frozenset()
    ) -> Iterator[tuple[Element, str]]:
        """Yield each block's starting element and text, skipping text in ``pruned`` elements."""
        retained = (fragment for fragment in self._pieces if fragment[1] not in pruned)
        for _, fragments in groupby(retained, lambda fragment: fragment[0]):
            _, elements, texts = zip(*fragments)
            if block := " ".join("".join(texts).split()):
                yield elements[0], block

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS:
            self._block += tag == "hr"
            self._add_text(" " * (tag == "br"))
            return
        if tag in ("html", "head", "body"):
            return
        if is_block := tag in _BLOCK_TAGS:
            self._block += 1
            implied_ends = _IMPLIED_END_TAGS.get(tag, ())
            while (
                open_tag := self._open[self._open[-1][2]][0]
            ) == "p" or open_tag in implied_ends:
                self._close_from(self._open[-1][2])
        _, element, block_depth = self._open[-1]
        signature, markers = _parse_presentation(tag, attributes)
        if is_block or markers:
            element = Element(element, tag, signature, markers)
            self.elements.append(element)
        self._depths[tag].append(len(self._open))
        self._open.append((tag, element, len(self._open) if is_block else block_depth))

    def _end(self, tag: str) -> None:
        self._block += tag in _BLOCK_TAGS
        if not self._depths[tag]:
            return
        depth = self._depths[tag][-1]
        if (
            tag in _BLOCK_TAGS
            or depth > self._open[-1][2]
            or self._open[depth][1].tag == tag
        ):
            self._close_from(depth)
        else:
            # Closing an inline formatting tag inside a nested block leaves that block open.
            self._open[self._depths[tag].pop()] = ("", *self._open[depth][1:])

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            if tag := self._open.pop()[0]:
                self._depths[tag].pop()

    def _add_text(self, markup: str) -> None:
        text = html.unescape(markup)
        element = self._open[-1][1]
        self._pieces.append((self._block, element, text))
        n_chars = len(text.strip())
        element.chars += n_chars
        if self._depths["a"]:
            element.link_chars += n_chars


def _parse_presentation(tag: str, attributes: str) -> tuple[str, frozenset]:
    """Return an element's page-independent signature and its boilerplate markers."""
    markers = _BOILERPLATE_TAGS & {tag}
    if not attributes:
        return tag, markers
    attrs = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    identifiers = " ".join(
        attrs[name] for name in ("class", "id", "role") if name in attrs
    )
    if "hidden" in attrs or "display:none" in attrs.get("style", "").replace(" ", ""):
        markers |= {"hidden"}
    if not identifiers:
        return tag, markers
    words = re.findall("[a-z]+", identifiers)
    markers |= _BOILERPLATE_WORDS.intersection(words)
    if not _ARTICLE_WORDS.isdisjoint(words):
        markers -= {"header"}
    return f"{tag} {_DIGITS_PATTERN.sub('', identifiers)}", markers
