"""Extract the main text of web pages using tag-path ratios.

Based on Wu, Li, Hu and Wu, "Web News Extraction via Path Ratios" (2013). Article blocks share a few tag paths and are
long and rich in punctuation, while boilerplate is spread over many paths with little text or punctuation. Text and
punctuation are therefore summed per path, and the ratios are smoothed so that headings, lists and captions inherit
from adjacent paragraphs. The two ratios are then combined, and a threshold selects the content to keep.

Element names, links and headings only weight the ratios. The path that scores highest after weighting is treated as
the article, which overrides any boilerplate names on its ancestors.
"""

import math
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import accumulate, compress

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from outskirts.llm.html_blocks import HEADING_TAGS, REGION_TAGS, Element, parse_blocks
from outskirts.llm.html_names import BOILERPLATE_WEIGHT
from outskirts.llm.page_layout import PageLayout
from outskirts.llm.tasks import apply_text_udf

# Decay factor applied when a ratio propagates to neighboring blocks, and again for each nested region.
SMOOTHING = 0.95
THRESHOLD = 0.4
# Caps on block length and blocks per parent. Larger values are no stronger evidence of an article.
FULL_BLOCK_CHARACTERS = 500
FULL_PARENT_BLOCKS = 4
# Minimum weighted ratio for a path under a boilerplate name to be eligible. With no eligible path, there is no article.
OVERRIDE_RATIO = 3.0
_PUNCTUATION = re.compile("[.,;:!?…。，、；：！？،؟।]")


@dataclass(eq=False)
class TagPath:
    """A tag path's block indices (``places``), ``characters`` and punctuation (``marks``) totals, and ``parents``."""

    element: Element
    container: Element | None = None
    places: list[int] = field(default_factory=list)
    parents: set[Element] = field(default_factory=set)
    characters: float = 0.0
    marks: float = 0.0
    title_weight: float = 1.0

    def ratios(self) -> tuple[float, float]:
        """Return the text and punctuation per block, scaled by the square root of the number of blocks per parent."""
        n_blocks = len(self.places)
        scale = (
            math.sqrt(min(n_blocks / len(self.parents), FULL_PARENT_BLOCKS)) / n_blocks
        )
        return scale * self.characters, scale * self.marks


def build_tag_paths(layout: PageLayout) -> dict[int, TagPath]:
    """Group text blocks by tag path. Each path's ``container`` is the smallest region enclosing all its blocks."""
    regions = {}
    for element in layout.elements:
        parent = element.parent
        regions[element] = (
            element
            if not parent or element.tag in REGION_TAGS or element.tag == "td"
            else regions[parent]
        )

    paths: dict[int, TagPath] = {}
    for index, ((element, text, _, link_chars), title_weight) in enumerate(
        zip(layout.blocks, layout.title_weights())
    ):
        path = paths.setdefault(element.path, TagPath(element))
        scale = min(1, FULL_BLOCK_CHARACTERS / len(text))
        path.places.append(index)
        path.parents.add(element if regions[element] is element else element.parent)
        path.characters += scale * (len(text) - link_chars + 1)
        path.marks += scale * len(_PUNCTUATION.findall(text)) + 0.5
        path.title_weight = max(path.title_weight, title_weight)

    ancestors: list[Element] = []
    for element in layout.elements:
        ancestors[element.depth :] = [element]
        if (path := paths.get(element.path)) and layout.blocks[
            path.places[-1]
        ].element is element:
            path.container = regions[
                ancestors[
                    bisect_right(ancestors, path.places[0], key=lambda e: e.start) - 1
                ]
            ]
    return paths


def _propagate_weights(
    layout: PageLayout, weight_fn: Callable[[Element], float]
) -> dict[Element, float]:
    """Return the cumulative product of weights from the root down to each element."""
    weights = {None: 1.0}
    for element in layout.elements:
        weights[element] = weights[element.parent] * weight_fn(element)
    return weights


def _markup_weight(layout: PageLayout, element: Element) -> float:
    return element.weight * (
        BOILERPLATE_WEIGHT if layout.is_menu(element) or layout.is_form(element) else 1
    )


def _find_best_path(layout: PageLayout, paths: dict[int, TagPath]) -> TagPath | None:
    """Return the eligible path with the highest weighted ratio, if any. Ties go to the first."""
    weights = _propagate_weights(
        layout, lambda element: _markup_weight(layout, element)
    )
    scores = {}
    name_weights = _propagate_weights(layout, lambda element: element.weight)
    for path in paths.values():
        outside_main = layout.has_main and not path.element.in_main
        ratio = (
            math.sqrt(math.prod(path.ratios()))
            * path.title_weight
            * (BOILERPLATE_WEIGHT if outside_main else 1)
        )
        if (
            name_weights[path.element] > BOILERPLATE_WEIGHT
            or name_weights[path.element] * ratio >= OVERRIDE_RATIO
        ):
            scores[path] = weights[path.element] * ratio
    return max(scores, key=scores.get, default=None)


def _reweight_around_article(
    layout: PageLayout, best_path: TagPath
) -> dict[Element, float]:
    """Recompute weights once the article is located, penalizing content outside it, buttons and repeated records."""
    first = best_path.places[0]
    last = best_path.places[-1]
    article = layout.story_around(best_path.container, first)
    header = layout.header_of(best_path.container, first)
    # Single-block records that follow a lone paragraph may be the rest of the article, so they are not penalized.
    records = {
        element
        for element in layout.records_from(last + 1)
        if len(best_path.places) > 1 or element.n_blocks > 1
    }
    penalized = records | layout.buttons_from(first + 1)
    exempt_paths = {
        element.path
        for element in layout.elements
        if element.holds(best_path.element) or element is header
    }

    def get_weight(element: Element) -> float:
        if element.path in exempt_paths and (
            element.holds(best_path.element) or not layout.is_menu(element)
        ):
            return 1.0
        return _markup_weight(layout, element) * (
            BOILERPLATE_WEIGHT if element in penalized else 1
        )

    weights = _propagate_weights(layout, get_weight)
    return {
        element: weights[element]
        * (1 if article.holds(element) else BOILERPLATE_WEIGHT)
        for element in layout.elements
    }


def _smooth_ratios(
    layout: PageLayout, paths: dict[int, TagPath], ratios: dict[int, float]
) -> list[float]:
    """Raise each block's ratio toward the best in its container, and each heading's toward that of the next block."""
    inherited = defaultdict(float)
    for path_id, ratio in ratios.items():
        inherited[paths[path_id].container] = max(
            inherited[paths[path_id].container], SMOOTHING * ratio
        )
    outside_articles = _propagate_weights(
        layout, lambda element: element.tag != "article"
    )
    for element in reversed(layout.elements[1:]):
        # A <section>, or any element inside an <article>, propagates its ratio up to its parent.
        if element.tag == "section" or not outside_articles[element.parent]:
            inherited[element.parent] = max(
                inherited[element.parent], inherited[element]
            )
    for element in layout.elements[1:]:
        inherited[element] = max(
            inherited[element],
            inherited[element.parent]
            * (SMOOTHING if element.tag in REGION_TAGS else 1),
        )

    smoothed, next_ratio = [], 0.0
    for element, *_ in reversed(layout.blocks):
        next_ratio = max(
            ratios[element.path],
            inherited[element],
            SMOOTHING * next_ratio * (element.tag in HEADING_TAGS),
        )
        smoothed.append(next_ratio)
    return smoothed[::-1]


def _drop_orphan_headings(
    layout: PageLayout, keep_mask: list[bool], first_block: int
) -> list[bool]:
    """Drop headings after the article's first block whose content has all been dropped."""
    kept_counts = list(accumulate(keep_mask, initial=0))
    sections = (
        (index, stop)
        for index, stop in layout.chapters()
        if first_block < index < stop - 1
    )
    orphans = {
        index for index, stop in sections if kept_counts[stop] == kept_counts[index + 1]
    }
    return [is_kept and index not in orphans for index, is_kept in enumerate(keep_mask)]


def extract_page_text(html: str, threshold: float = THRESHOLD) -> str:
    """Return the blocks whose combined ratio is at least ``threshold`` times the best path's, joined by blank lines."""
    layout = PageLayout(*parse_blocks(html))
    paths = build_tag_paths(layout)
    if not (best_path := _find_best_path(layout, paths)):
        return ""
    weights = _reweight_around_article(layout, best_path)

    def normalize_ratios(index: int) -> dict[int, float]:
        best = best_path.ratios()[index]
        return {
            path_id: min(1, weights[path.element] * path.ratios()[index] / best)
            for path_id, path in paths.items()
        }

    text_ratios, punct_ratios = (
        _smooth_ratios(layout, paths, normalize_ratios(index)) for index in (0, 1)
    )
    combined = (
        math.sqrt(text_ratio * punct_ratio)
        for text_ratio, punct_ratio in zip(text_ratios, punct_ratios)
    )
    scores = (
        weights[block.element] * ratio for block, ratio in zip(layout.blocks, combined)
    )
    keep_mask = _drop_orphan_headings(
        layout,
        [score > 0 and score >= threshold for score in scores],
        best_path.places[0],
    )
    return "\n\n".join(block.text for block in compress(layout.blocks, keep_mask))


def main_text(column: str = "html", threshold: float = THRESHOLD) -> Column:
    """Extract article text from an HTML column, dropping menus, headers, footers, sidebars, ads, forms and comments."""
    if not 0 <= threshold <= 1:
        raise ValueError(f"threshold must be from 0 to 1, got {threshold!r}")

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html, threshold) for html in pages.to_pylist()],
            pa.string(),
        )

    return apply_text_udf(extract_batch, pa.string(), column)


def extract_main_text(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Replace the ``html`` column with the extracted main ``text``, overwriting any existing ``text`` column.

    The text is empty for null pages and pages without an article. Rows are processed independently, so duplicates are
    preserved, other columns pass through, and no shuffle is needed even when the data is heavily skewed by site.
    """
    return pages.withColumn("text", main_text("html", threshold)).drop("html")
