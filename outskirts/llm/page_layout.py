"""Page layout heuristics that map text blocks to their headings and detect navigation menus and comment threads."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate, groupby

from outskirts.llm.html_blocks import HEADING_TAGS, REGION_TAGS, Block, Element

# Weight given to text under each heading level.
TITLE_WEIGHTS = {"h1": 5.0, "h2": 3.5, "h3": 2.5, "h4": 2.0, "h5": 2.0, "h6": 2.0}
# Up to this much text around a heading is treated as a byline, so the article body is in an ancestor element.
BYLINE_CHARACTERS = 80
# Up to this much text around an input field is treated as the form's prompt and labels.
FORM_CHARACTERS = 300
MIN_RECORDS = 3


class PageLayout:
    """A page's text blocks and the elements that contain them, with parents ordered before their children."""

    def __init__(self, elements: list[Element], blocks: list[Block]):
        self.has_main = any(element.in_main for element in elements)
        self.elements = [element for element in elements if element.n_blocks]
        self.blocks = blocks
        # Exclude h1 and h2 from the link counts because titles often link to their own page.
        link_mask = [block.element.tag not in ("h1", "h2") for block in blocks]
        self._length = self._total(len(block.text) for block in blocks)
        self._linked = self._total(
            block.linked * include for block, include in zip(blocks, link_mask)
        )
        self._n_links = self._total(
            block.n_links * include for block, include in zip(blocks, link_mask)
        )
        body_length = self._total(
            len(block.text) * (block.element.tag not in HEADING_TAGS)
            for block in blocks
        )
        # Map each element to its scope: the outermost element that a heading inside it applies to.
        self._scope = {}
        for element in self.elements:
            is_wrapper = element.is_header or body_length(element) <= BYLINE_CHARACTERS
            inherits_scope = (
                element.parent
                and is_wrapper
                and element.weight == 1
                and element.tag != "article"
            )
            self._scope[element] = (
                self._scope[element.parent] if inherits_scope else element
            )

    @staticmethod
    def _total(values: Iterable[int]) -> Callable[[Element], int]:
        """Return a function that sums per-block values over an element's blocks."""
        prefix_sums = list(accumulate(values, initial=0))
        return lambda element: prefix_sums[element.stop] - prefix_sums[element.start]

    def is_menu(self, element: Element) -> bool:
        """Return whether the element has multiple links that make up at least two thirds of its text."""
        return self._n_links(element) > 1 and 3 * self._linked(
            element
        ) >= 2 * self._length(element)

    def is_form(self, element: Element) -> bool:
        """Return whether the element has an input field and at most ``FORM_CHARACTERS`` characters of text."""
        return element.has_field and self._length(element) <= FORM_CHARACTERS

    def buttons_from(self, block_index: int) -> set[Element]:
        """Return the regions from ``block_index`` onward that contain only a single link block, as is typical of ads."""
        links = (
            block.element
            for block in self.blocks[block_index:]
            if block.linked == len(block.text)
        )
        return {
            element
            for element in links
            if element.tag in REGION_TAGS and element.n_blocks == 1
        }

    def header_of(self, container: Element, block_index: int) -> Element | None:
        """Return the container's header that holds the last heading before ``block_index``.

        Return None if there is no such header, or if it could be the site header.
        """
        headings = (
            block.element
            for block in reversed(self.blocks[:block_index])
            if block.element.tag in HEADING_TAGS
        )
        element = next(headings, None)
        while element and element.parent is not container:
            element = element.parent
        return (
            element
            if element
            and element.is_header
            and container.parent
            and self._n_links(element) <= 1
            else None
        )

    def chapters(self) -> Iterator[tuple[int, int]]:
        """Yield the ``(start, stop)`` block range of each heading's section.

        A section ends at the next heading of equal or higher rank, or at the end of the heading's scope.
        """
        section_stops = dict.fromkeys(HEADING_TAGS, len(self.blocks))
        for block_index in reversed(range(len(self.blocks))):
            if (heading := self.blocks[block_index].element).tag in HEADING_TAGS:
                yield block_index, min(
                    section_stops[heading.tag], self._scope[heading].stop
                )
                section_stops.update(
                    {tag: block_index for tag in HEADING_TAGS if tag >= heading.tag}
                )

    def title_weights(self) -> Iterator[float]:
        """Yield the weight of the heading each block falls under, or 1 for headings and blocks without one."""
        heading_stack: list[Element] = []
        for block_index, (element, *_) in enumerate(self.blocks):
            while heading_stack and self._scope[heading_stack[-1]].stop <= block_index:
                heading_stack.pop()
            yield (
                TITLE_WEIGHTS[heading_stack[-1].tag]
                if heading_stack and element.tag not in HEADING_TAGS
                else 1.0
            )
            if element.tag in HEADING_TAGS:
                heading_stack.append(element)

    def story_around(self, container: Element, block_index: int) -> Element:
        """Return the container's enclosing <article>, or else the scope of its top heading up to ``block_index``.

        A heading scoped to the whole page may be the site name, so it has the lowest priority.
        """
        if articles := [
            element
            for element in self.elements
            if element.tag == "article" and element.holds(container)
        ]:
            return articles[-1]
        headings = [
            block.element
            for block in self.blocks[: block_index + 1]
            if block.element.tag in HEADING_TAGS
        ]
        scopes = [
            (self._scope[heading], heading.tag)
            for heading in headings
            if self._scope[heading].holds(container)
        ]
        root = self.elements[0]
        return (
            min(
                scopes, key=lambda entry: (entry[0] is root, entry[1], -entry[0].depth)
            )[0]
            if scopes
            else root
        )

    def records_from(self, block_index: int) -> set[Element]:
        """Return repeated sibling containers, such as comments, from ``block_index`` onward, excluding sections.

        Articles also contain lists, so list items only qualify if they all share a link, such as "Reply".
        """
        children = defaultdict(list)
        for element in self.elements:
            if element.start >= block_index:
                children[element.parent].append(element)

        def get_record_key(element: Element) -> list[str] | None:
            is_section = self.blocks[element.start].element.tag in ("h1", "h2", "h3")
            is_record = (
                element.tag == "div" or element.tag == "li" and element.n_blocks > 1
            )
            return (
                [element.tag, *element.classes.split()[:1]]
                if is_record and not is_section
                else None
            )

        def get_edge_links(element: Element) -> set[str]:
            edge_blocks = self.blocks[element.start], self.blocks[element.stop - 1]
            return {
                block.text
                for block in edge_blocks
                if 2 * block.linked > len(block.text)
            }

        def is_thread(run: list[Element]) -> bool:
            return len(run) >= MIN_RECORDS and (
                run[0].tag == "div" or bool(set.intersection(*map(get_edge_links, run)))
            )

        runs = (
            list(run)
            for siblings in children.values()
            for key, run in groupby(siblings, get_record_key)
            if key is not None
        )
        return {element for run in filter(is_thread, runs) for element in run}
