"""Score an element from its tag, names, role and label. The weight is a prior that the element's text can override."""

import re
from functools import lru_cache

# Weights for a boilerplate tag, a boilerplate name, and an ambiguous name that may refer to a topic instead.
BOILERPLATE_TAG_WEIGHT = 0.02
BOILERPLATE_WEIGHT = 0.25
AMBIGUOUS_WEIGHT = 0.75

_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
# ARIA roles for forms, dialogs and groups of controls.
_CONTROL_ROLES = frozenset(
    "alertdialog dialog form menubar search tablist toolbar".split()
)
# Keywords that indicate boilerplate, keywords that can also be topics, and keywords that only describe layout.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts breadcrumb breadcrumbs comment comments complementary contentinfo cookie "
    "cookies footer masthead modal nav navbar newsletter pagination popup promo replies sidebar sponsor sponsored "
    "subscribe".split()
)
_AMBIGUOUS_WORDS = frozenset(
    "alert banner consent copyright menu navigation notice related share social".split()
)
_ARTICLE_WORDS = frozenset("article articles entry post posts stories story".split())
_LAYOUT_WORDS = _ARTICLE_WORDS | frozenset(
    "area bar block bottom box button buttons container content icons left links list main media page panel right "
    "section site this tools top widget wrap wrapper".split()
)
# Class names with these prefixes describe a state or a topic, e.g. "has-sidebar".
_QUALIFIERS = frozenset("category has is no tag with without".split())
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def _words(name: str) -> set[str]:
    words = [word.lower() for word in _NAME_TOKEN_PATTERN.findall(name)]
    return set(words) if words and words[0] not in _QUALIFIERS else set()


def _name_weight(name: str, is_anchor: bool) -> float:
    words = _words(name)
    if words >= {"site", "header"}:
        return BOILERPLATE_WEIGHT
    if not words & _BOILERPLATE_WORDS and not words & _AMBIGUOUS_WORDS:
        return 1.0
    only_keywords = not words - _BOILERPLATE_WORDS - _AMBIGUOUS_WORDS - _LAYOUT_WORDS
    return (
        BOILERPLATE_WEIGHT
        if only_keywords or words & _BOILERPLATE_WORDS and not is_anchor
        else AMBIGUOUS_WEIGHT
    )


class ElementScorer:
    """Scores the elements of a single page, caching the result for each name."""

    def __init__(self):
        self._name_weight = lru_cache(_name_weight)
        self._words = lru_cache(_words)

    def weight(
        self, tag: str, attributes: dict[str, str | None], has_anchor: bool = False
    ) -> float:
        """Return the minimum weight over an element's tag and names. A custom element's tag also counts as a name.

        Labels and anchor ids are scored more leniently because they may repeat arbitrary title text.
        """
        is_non_content = (
            tag == "form"
            or attributes.get("role") in _CONTROL_ROLES
            or attributes.get("aria-hidden") == "true"
        )
        weight = (
            BOILERPLATE_TAG_WEIGHT
            if tag in _BOILERPLATE_TAGS
            else BOILERPLATE_WEIGHT if is_non_content else 1.0
        )
        if "-" in tag:
            weight = min(weight, self._name_weight(tag, False))
        if label := attributes.get("aria-label"):
            weight = min(weight, self._name_weight(label, True))
        for key in ("class", "id", "role", "itemprop"):
            for name in (attributes.get(key) or "").split():
                weight = min(
                    weight, self._name_weight(name, has_anchor and key == "id")
                )
        return weight

    def is_header(self, tag: str, attributes: dict[str, str | None]) -> bool:
        return tag == "header" or any(
            "header" in self._words(attributes.get(key) or "")
            for key in ("class", "id")
        )

    def is_story(self, classes: str) -> bool:
        return bool(self._words(classes) & _ARTICLE_WORDS)
