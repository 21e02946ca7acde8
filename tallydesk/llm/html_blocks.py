"""Parse an HTML page into text blocks and the container elements that group them."""

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from itertools import accumulate
from typing import NamedTuple

PLAIN, MAIN, ARTICLE = range(3)
# Boilerplate marks inferred from markup. SUSPECT: the class or id only contains a boilerplate
# keyword. _UNLESS_WRAPPING: a form or boilerplate-named element that may turn out to be a page
# wrapper. FURNITURE: definite boilerplate.
UNMARKED, SUSPECT, _UNLESS_WRAPPING, FURNITURE = range(4)

# Tag categories for text extraction: void elements, elements not rendered as prose, containers,
# block-level elements and site boilerplate.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = set(
    "button canvas iframe noscript script select style svg template textarea title".split()
)
_CONTAINER_TAGS = set("article body center div main section td".split())
_BLOCK_TAGS = _CONTAINER_TAGS | set(
    "address aside blockquote br caption dd details dialog dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html li menu nav ol p pre summary table th tr ul".split()
)
_SUBHEADING_TAGS = ("h2", "h3", "h4", "h5", "h6")
_BOILERPLATE_TAGS = set("aside dialog footer header menu nav".split())
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
# Keywords in class names and ids that commonly indicate ads, user comments and other boilerplate.
_ADVERT_NAMES = frozenset(
    "ad ads advert adverts advertisement promo sponsor sponsored".split()
)
_COMMENT_NAMES = {"comment", "commentlist", "comments"}
_NON_REPEATING_BOILERPLATE_NAMES = _ADVERT_NAMES | _COMMENT_NAMES
_BOILERPLATE_NAMES = _NON_REPEATING_BOILERPLATE_NAMES | set(
    "banner breadcrumb breadcrumbs consent cookie cookies footer masthead menu nav navbar "
    "navigation newsletter notice pagination popup related share sidebar social subscribe".split()
)
# Neutral qualifiers that only describe the position, scope or part of a boilerplate element.
_LAYOUT_NAMES = set(
    "area articles bar block body bottom box buttons container form global inline inner item items "
    "left links list main page post posts primary reader right secondary section site slot stories "
    "text thread top unit user widget wrap wrapper".split()
)
# Matches a tag (capturing slash, name and attributes), comment or declaration, even if truncated.
_MARKUP = re.compile(
    r"""<(?:
        (/?) ([A-Za-z][^\s/>]*+) ((?: [^>=]++ | =\s*+ (?: "[^"]*+" | '[^']*+' )?+ )*+) >?
        | !-- (?: -?> | .*? (?: --!?> | \Z ) )
        | [!?/] [^>]*+ >? )""",
    re.VERBOSE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RELEVANT_ATTRIBUTE = re.compile("class|hidden|id|role|style", re.IGNORECASE)
_SELF_CLOSING = re.compile(r"""(?<![^\s"'])/\Z""")
# End-tag patterns for raw text elements, whose content is not parsed as markup.
_RAW_TEXT_END = {
    tag: re.compile(rf"(?i)</{tag}[\s/>]") for tag in ("script", "style", "textarea")
}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LONG_NUMERIC_CHARREF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_DISPLAY_NONE = re.compile(r"display\s*:\s*none", re.IGNORECASE)


class Block(NamedTuple):
    """A block of ``text``, the ``tags`` since the previous block, and markup-derived features."""

    tags: str
    text: str
    mark: int
    is_headline: bool
    is_subheading: bool
    is_links: bool


class Container(NamedTuple):
    """An element that contains the blocks in the index range ``[first, stop)``."""

    first: int
    stop: int
    kind: int


class _Element(NamedTuple):
    tag: str
    first_block: int
    kind: int = PLAIN
    mark: int = UNMARKED
    is_unseen: bool = False
    is_in_body: bool = False
    mains_before: int = 0
    stories_before: int = 0


def parse_blocks(html: str) -> tuple[list[Block], list[Container]]:
    """Return a page's blocks, in order, and containers. Malformed HTML is parsed best-effort."""
    parser = _BlockParser()
    parser.read(html)
    parser.close_through("")
    return parser.marked_blocks(), [
        *parser.boxes,
        Container(0, len(parser.blocks), PLAIN),
    ]


@lru_cache(maxsize=4_096)
def _classify_by_name(names: str, telling: frozenset[str]) -> int:
    """Return the boilerplate mark implied by an element's class names or id.

    A name counts as boilerplate only if it has a keyword from ``telling`` and consists entirely of
    boilerplate and layout words, like "site-footer". A partial match such as "share-price" or
    "related-work" is inconclusive and is marked ``SUSPECT``.
    """
    mark = UNMARKED
    for name in names.split():
        words = set(map(str.lower, _NAME_WORD.findall(name)))
        if words & telling and not words - _BOILERPLATE_NAMES - _LAYOUT_NAMES:
            mark = max(mark, FURNITURE if words & _COMMENT_NAMES else _UNLESS_WRAPPING)
        elif words & _BOILERPLATE_NAMES:
            mark = max(mark, SUSPECT)
    return mark


class _BlockParser:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.boxes: list[Container] = []
        self._stack = [_Element("", 0)]
        self._open = defaultdict(int, {"": 1})
        self._tags: list[str] = []
        self._text: list[str] = []
        self._marked: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self._linked = self._mains = self._stories = 0

    def marked_blocks(self) -> list[Block]:
        """Return the blocks, each with the strongest boilerplate mark among its ancestors.

        A candidate page wrapper counts as boilerplate unless it contains most of the text that is
        not already definite boilerplate.
        """
        block_depths = zip(self.blocks, self._within(self._marked[FURNITURE]))
        offsets = list(
            accumulate(
                (len(b.text) * (not depth) for b, depth in block_depths), initial=0
            )
        )
        for start, stop in self._marked[_UNLESS_WRAPPING]:
            if 2 * (offsets[stop] - offsets[start]) <= offsets[-1]:
                self._marked[FURNITURE].append((start, stop))
        depths = (self._within(self._marked[mark]) for mark in (SUSPECT, FURNITURE))
        return [
            (
                block._replace(mark=FURNITURE if definite else SUSPECT)
                if definite or suspect
                else block
            )
            for block, suspect, definite in zip(self.blocks, *depths)
        ]

    def _within(self, extents: list[tuple[int, int]]) -> Iterator[int]:
        """Count how many of the ranges in ``extents`` cover each block."""
        deltas = [0] * (len(self.blocks) + 1)
        for start, stop in extents:
            deltas[start], deltas[stop] = deltas[start] + 1, deltas[stop] - 1
        return accumulate(deltas)

    def read(self, html: str) -> None:
        """Tokenize the page and process its tags and text in order."""
        position = 0
        while markup := _MARKUP.search(html, position):
            if position < markup.start():
                self._add_text(html[position : markup.start()])
            position, (closing_slash, tag, attributes) = markup.end(), markup.groups()
            if not tag:
                continue
            tag = tag.lower()
            if not closing_slash:
                self._start(tag, attributes)
            if (
                closing_slash
                or attributes.endswith("/")
                and _SELF_CLOSING.search(attributes)
            ):
                self.close_through(tag)
                self._tags.append(f"</{tag}>")
            elif tag in _RAW_TEXT_END:
                end_tag = _RAW_TEXT_END[tag].search(html, position)
                position = end_tag.start() if end_tag else len(html)
        self._add_text(html[position:])

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS and not self._stack[-1].is_unseen:
            self._end_block()
        if tag in _BLOCK_TAGS and tag != "br" and self._open["p"]:
            self.close_through("p")
        if tag == self._stack[-1].tag and tag in ("li", "dd", "dt", "td", "th"):
            self.close_through(tag)
        self._tags.append(f"<{tag}>")
        if tag not in _VOID_TAGS:
            matches = (
                _ATTRIBUTE.findall(attributes)
                if _RELEVANT_ATTRIBUTE.search(attributes)
                else ()
            )
            self._stack.append(
                self._element(tag, {n.lower(): "".join(v) for n, *v in matches})
            )
            self._open[tag] += 1

    def _add_text(self, text: str) -> None:
        if not self._stack[-1].is_unseen:
            # Truncate long numeric character references, as int() rejects thousands of digits.
            text = (
                unescape(_LONG_NUMERIC_CHARREF.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._text.append(text)
            self._linked += len(text.strip()) if self._open["a"] else 0

    def close_through(self, tag: str) -> None:
        """Close the innermost open ``tag``, if any, along with its open descendants."""
        target_depth = self._open[tag] - 1
        while 0 <= target_depth < self._open[tag]:
            element = self._stack.pop()
            if (
                element.tag in _BLOCK_TAGS or not self._stack
            ) and not element.is_unseen:
                self._end_block()
            self._open[element.tag] -= 1
            if element.first_block < len(self.blocks):
                self._note_extent(element)

    def _note_extent(self, element: _Element) -> None:
        """Record a closed element's block range if it is a container or has a boilerplate mark.

        Ancestors of a main element are never boilerplate. A ``SUSPECT`` mark is also dropped if
        the element contains an article or ``h1``.
        """
        extent = (element.first_block, len(self.blocks))
        mark = element.mark
        if element.tag in _CONTAINER_TAGS:
            self.boxes.append(Container(*extent, element.kind))
        has_article = self._stories > element.stories_before
        if (
            mark
            and self._mains == element.mains_before
            and not (mark == SUSPECT and has_article)
        ):
            # Some sites wrap the whole page, including its menus, in a single form.
            has_boilerplate = any(
                start >= extent[0] for start, _ in self._marked[FURNITURE][-1:]
            )
            may_wrap_page = has_article or element.tag == "form" and has_boilerplate
            is_boilerplate = mark == _UNLESS_WRAPPING and not may_wrap_page
            self._marked[FURNITURE if is_boilerplate else mark].append(extent)

    def _end_block(self) -> None:
        if self._text and (text := " ".join("".join(self._text).split())):
            is_subheading = any(map(self._open.get, _SUBHEADING_TAGS))
            features = self._open["h1"] > 0, is_subheading, 2 * self._linked > len(text)
            tags, self._tags = " ".join(self._tags), []
            self.blocks.append(Block(tags, text, UNMARKED, *features))
        self._text, self._linked = [], 0

    def _element(self, tag: str, attributes: dict[str, str]) -> _Element:
        parent = self._stack[-1]
        role = attributes.get("role", "")
        kind = (
            ARTICLE
            if "article" in (tag, role)
            else MAIN if "main" in (tag, role) else PLAIN
        )
        mark = _UNLESS_WRAPPING if tag == "form" else UNMARKED
        # A header inside an article or main element holds the headline, so it is not boilerplate.
        if tag in _BOILERPLATE_TAGS and not (tag == "header" and parent.is_in_body):
            mark = FURNITURE
        is_hidden = parent.is_unseen or tag in _NON_CONTENT_TAGS
        if attributes and tag not in ("html", "body", "main"):
            # Only ad keywords are conclusive for inline elements. Inside an article or main
            # element, ids are often generated from headings, so fewer keywords apply to them.
            class_keywords = _BOILERPLATE_NAMES if tag in _BLOCK_TAGS else _ADVERT_NAMES
            id_keywords = (
                class_keywords & _NON_REPEATING_BOILERPLATE_NAMES
                if parent.is_in_body
                else class_keywords
            )
            mark = max(
                FURNITURE if role in _BOILERPLATE_ROLES else mark,
                _classify_by_name(attributes.get("class", ""), class_keywords),
                _classify_by_name(attributes.get("id", ""), id_keywords),
            )
            is_hidden |= "hidden" in attributes or (
                mark > SUSPECT and tag not in _BLOCK_TAGS
            )
            is_hidden |= bool(_DISPLAY_NONE.search(attributes.get("style", "")))
        is_in_body = parent.is_in_body or kind != PLAIN
        counts_before = (self._mains, self._stories)
        self._mains += kind == MAIN
        self._stories += kind == ARTICLE or tag == "h1"
        return _Element(
            tag, len(self.blocks), kind, mark, is_hidden, is_in_body, *counts_before
        )
