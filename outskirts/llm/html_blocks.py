"""Parse a web page into text blocks and their enclosing elements.

Malformed markup is parsed on a best-effort basis. Run time is linear in page size regardless of nesting depth.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

from outskirts.llm.html_names import (
    BOILERPLATE_WEIGHT,
    BOILERPLATE_TAG_WEIGHT,
    ElementScorer,
)

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Tags that divide a page into regions, followed by tags that only structure the text within a region.
REGION_TAGS = frozenset(
    "article aside center details dialog div footer form header main menu nav section".split()
)
_TEXT_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dl dt fieldset figcaption figure hgroup legend li ol p pre summary table tbody "
    "td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# <input> types that accept typed text.
_TEXT_INPUT_TYPES = frozenset("email password search tel text url".split())
# Each start tag closes the nearest open element in the first set, unless one in the second set is open inside it.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """A block element, or an inline element marked as boilerplate, spanning the blocks from ``start`` to ``stop``.

    ``weight`` is the content weight derived from the element's own markup, or 0 if it is hidden. ``path`` is an id
    shared by all elements with the same sequence of tags and classes from the root. ``has_field`` is set on the
    innermost region that contains a text input.
    """

    tag: str
    classes: str = ""
    parent: "Element | None" = field(default=None, repr=False)
    depth: int = 0
    start: int = 0
    stop: int = 0
    weight: float = 1.0
    is_header: bool = False
    in_main: bool = False
    has_field: bool = False
    path: int = 0

    @property
    def n_blocks(self) -> int:
        return self.stop - self.start

    def holds(self, other: "Element") -> bool:
        """Return whether ``other``, which must contain text, is this element or one of its descendants."""
        return (
            self.start <= other.start
            and other.stop <= self.stop
            and self.depth <= other.depth
        )


class Block(NamedTuple):
    """The text between two block boundaries, with its link count and number of link text characters."""

    element: Element
    text: str
    n_links: int
    linked: int


@dataclass(slots=True)
class _BlockBuffer:
    """Accumulates the block currently being parsed."""

    parts: list[str] = field(default_factory=list)
    n_links: int = 0
    linked: int = 0
    after_break: bool = False


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.elements = [Element("body")]
        self.blocks = []
        self._names = ElementScorer()
        # The stack of open elements, root first, and the depths at which each tag is open.
        self._open = self.elements[:]
        self._depths = defaultdict(list)
        self._run = _BlockBuffer()
        self._in_link = False
        self._in_code = False
        self._link_start: int | None = None
        # Per open inline element: the buffer to resume when it closes, and the count of plain same-name tags inside it.
        self._interrupted: dict[Element, _BlockBuffer] = {}
        self._namesakes = Counter()
        self._unseen_tag = None
        self._open_unseen = Counter()

    def _end_block(self) -> None:
        buffer, self._run = self._run, _BlockBuffer()
        if text := " ".join("".join(buffer.parts).split()):
            # A link may have been opened before the block.
            n_links = buffer.n_links or min(buffer.linked, 1)
            self.blocks.append(
                Block(self._open[-1], text, n_links, min(buffer.linked, len(text)))
            )

    def close_from(self, depth: int) -> None:
        """Close all open elements at ``depth`` or deeper."""
        while len(self._open) > depth:
            self._end_block()
            element = self._open.pop()
            element.stop, self._in_link = len(self.blocks), False
            del self._depths[element.tag][-1:]
            self._run = self._interrupted.pop(element, self._run)

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            (depths[-1] for tag in tags if (depths := self._depths.get(tag))), default=0
        )

    def _close(self, tags: Iterable[str], scope_tags: Iterable[str] = ()) -> None:
        if (depth := self._innermost(tags)) and depth > self._innermost(scope_tags):
            self.close_from(depth)

    def _push(self, tag: str, attributes: dict[str, str | None]) -> Element:
        parent = self._open[-1]
        element = Element(
            tag,
            attributes.get("class") or "",
            parent,
            len(self._open),
            len(self.blocks),
        )
        element.in_main = (
            parent.in_main
            or tag in ("article", "main")
            or attributes.get("role") == "main"
        )
        element.weight = self._names.weight(
            tag, attributes, has_anchor=tag in HEADING_TAGS or tag == "section"
        )
        self.elements.append(element)
        self._open.append(element)
        self._depths[tag].append(element.depth)
        return element

    def _open_block(
        self, tag: str, attributes: dict[str, str | None], hidden: bool
    ) -> None:
        self._close(("p",))
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        self._end_block()
        element = self._push(tag, attributes)
        scorer = self._names
        element.is_header = tag not in HEADING_TAGS and scorer.is_header(
            tag, attributes
        )
        if hidden:
            element.weight = 0.0
        elif tag == "article" and len(self._depths[tag]) > 1:
            # The HTML standard uses nested <article> elements for comments on an article.
            element.weight *= BOILERPLATE_WEIGHT
        elif element.is_header and not element.in_main:
            if not scorer.is_story(element.classes) and not scorer.is_story(
                element.parent.classes
            ):
                element.weight *= (
                    BOILERPLATE_TAG_WEIGHT if tag == "header" else BOILERPLATE_WEIGHT
                )

    def _open_inline(self, tag: str, attributes: dict[str, str | None]) -> None:
        # Inside code, names such as "comment" are for syntax highlighting and do not indicate boilerplate.
        should_score = (attributes or "-" in tag) and not self._in_code
        if (
            should_score
            and self._names.weight(tag, attributes, has_anchor=True)
            <= BOILERPLATE_WEIGHT
        ):
            self._interrupted[self._push(tag, attributes)], self._run = (
                self._run,
                _BlockBuffer(),
            )
        elif depths := self._depths.get(tag):
            self._namesakes[self._open[depths[-1]]] += 1
        if tag == "a":
            self._in_link = "href" in attributes
            self._link_start = len(self.blocks) if self._in_link else None
            self._run.n_links += self._in_link

    def _end_link(self) -> None:
        """Mark any additional blocks inside the link as link text. An unclosed link covers only its first block."""
        if self._link_start is not None:
            for i in range(self._link_start + 1, len(self.blocks)):
                self.blocks[i] = self.blocks[i]._replace(
                    n_links=1, linked=len(self.blocks[i].text)
                )
        self._in_link, self._link_start = False, None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._unseen_tag:
            self._open_unseen[tag] += 1
            return
        attributes = dict(attrs)
        hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        self._in_code |= tag in ("code", "pre")
        if (
            tag == "textarea"
            or tag == "input"
            and (attributes.get("type") or "text").lower() in _TEXT_INPUT_TYPES
        ):
            self._open[self._innermost(REGION_TAGS)].has_field = True
        if tag in _TEXT_BLOCK_TAGS or tag in REGION_TAGS:
            self._open_block(tag, attributes, hidden)
        elif tag == "hr" or tag == "br" and self._run.after_break:
            self._end_block()
        elif tag == "br":
            self._run.parts.append(" ")
            self._run.after_break = True
        elif tag in _VOID_TAGS or tag in ("html", "body"):
            return
        elif tag in _SKIPPED_TAGS or hidden:
            self._unseen_tag, self._open_unseen = tag, Counter([tag])
        else:
            self._open_inline(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        self._in_code &= tag not in ("code", "pre")
        if self._unseen_tag and self._open_unseen[tag]:
            self._open_unseen[tag] -= 1
            if not self._open_unseen[self._unseen_tag]:
                self._unseen_tag = None
        elif tag in _TEXT_BLOCK_TAGS or tag in REGION_TAGS:
            # This also closes any skipped or hidden element left open inside the block.
            self._unseen_tag = None
            self._close(HEADING_TAGS if tag in HEADING_TAGS else (tag,))
            self._end_block()
        elif depths := self._depths.get(tag):
            self._namesakes[self._open[depths[-1]]] -= 1
            if self._namesakes[self._open[depths[-1]]] < 0:
                self.close_from(depths[-1])
        if tag == "a":
            self._end_link()

    def handle_data(self, data: str) -> None:
        if not self._unseen_tag:
            self._run.parts.append(data)
            self._run.after_break &= data.isspace()
            if self._in_link:
                self._run.linked += len(data.strip())


def _assign_path_ids(elements: list[Element]) -> None:
    path_ids: dict[tuple, int] = {}
    for i, element in enumerate(elements[1:]):
        # Containers without a class would all share a path, so distinguish multi-block ones by position.
        is_anonymous = (
            element.tag in ("article", "div", "td")
            and not element.classes
            and element.n_blocks > 1
        )
        path_key = (
            element.parent.path,
            element.tag,
            i if is_anonymous else element.classes,
            element.weight,
        )
        element.path = path_ids.setdefault(path_key, len(path_ids) + 1)


def parse_blocks(html: str) -> tuple[list[Element], list[Block]]:
    """Return a page's elements (parents first) and its text blocks in document order.

    Character references are decoded and whitespace is collapsed to single spaces. A single ``<br>`` counts as
    whitespace, and two in a row end a block.
    """
    parser = _BlockParser()
    # Browsers treat "<![" as the start of a comment, but some versions of html.parser raise an error on it.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    parser.close_from(0)
    _assign_path_ids(parser.elements)
    return parser.elements, parser.blocks
