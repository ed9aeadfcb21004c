"""Detect page boilerplate, such as menus and adverts, from HTML markup."""

import re
from collections import Counter
from collections.abc import Collection, Sequence

from foldwise.llm.kernels.markup import BLOCK_TAGS, HEADINGS, Element

# Boilerplate markers: tags, ARIA roles, and words in a class or id.
BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer form header label menu nav object select svg template
    video""".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts aside banner breadcrumb
    breadcrumbs comment commentlist comments consent cookie cookies copyright disclaimer discussion
    disqus foot footer gdpr header masthead menu modal nav navbar navigation newsletter notice
    notification pager pagination popup promo rail recommended related replies reply respond
    responses share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar
    widget widgets""".split()
)
# Markers of a site-wide header, whose headline is the site name.
SITE_HEADER_MARKERS = frozenset("banner header masthead nav navbar topbar".split())
ARTICLE_WORDS = frozenset("article entry post story".split())
# Classes with these prefixes describe a layout or topic: "has-sidebar" is not itself a sidebar.
DESCRIPTIVE_PREFIXES = ("has-", "no-", "with-", "without-", "tag-", "category-")
# A block with at least this link count and link density is treated as a menu.
MENU_MIN_LINKS = 3
MENU_LINK_DENSITY = 0.7

_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_GENERATED_PART = re.compile(r"(?<![a-zA-Z])[a-zA-Z]*+\d++[a-zA-Z][a-zA-Z\d]*|\d+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def normalize_attribute_names(element: Element, attribute: str) -> list[str]:
    """Return the names in an attribute, replacing page-specific numbers and hashes with ``#``."""
    names = element.attributes.get(attribute, "").split()
    filtered_names = (
        name for name in names if not name.startswith(DESCRIPTIVE_PREFIXES)
    )
    return [_GENERATED_PART.sub("#", name) for name in filtered_names]


def extract_hints(element: Element) -> set[str]:
    """Return the lowercased words in an element's class and id."""
    if "class" not in element.attributes and "id" not in element.attributes:
        return set()
    names = " ".join(
        normalize_attribute_names(element, "class")
        + normalize_attribute_names(element, "id")
    )
    return {part.lower() for part in _NAME_PART.findall(names)}


def _marks(element: Element, is_in_article: bool) -> frozenset[str]:
    """Return an element's boilerplate markers. Article headers do not count as boilerplate."""
    attributes = element.attributes
    words = extract_hints(element)
    markers = BOILERPLATE_TAGS & {element.tag} | BOILERPLATE_WORDS & words
    markers |= BOILERPLATE_ROLES & {attributes.get("role")}
    if "hidden" in attributes or _HIDING_STYLE.search(attributes.get("style", "")):
        markers |= {"hidden"}
    if is_in_article or element.tag in HEADINGS or words & ARTICLE_WORDS:
        markers -= {"header"}
    return markers


def _with_descendants(
    elements: Sequence[Element], selected: set[Element]
) -> set[Element]:
    for element in elements if selected else ():
        if element.parent in selected:
            selected.add(element)
    return selected


def _with_ancestors(
    elements: Sequence[Element], selected: set[Element]
) -> set[Element]:
    for element in reversed(elements) if selected else ():
        if element in selected:
            selected.add(element.parent)
    return selected


def _filter_by_tag(elements: Sequence[Element], tags: Collection[str]) -> set[Element]:
    return {element for element in elements if element.tag in tags}


def _find_marked_boilerplate(elements: Sequence[Element]) -> set[Element]:
    """Return elements with boilerplate markers, excluding code and page-level wrappers.

    A wrapper contains ``main``, or the headline plus either an article or most of the text.
    """
    in_article = _with_descendants(
        elements, _filter_by_tag(elements, ("article", "main"))
    )
    in_code = _with_descendants(elements, _filter_by_tag(elements, ("pre", "code")))
    has_main, has_headline, has_article = (
        _with_ancestors(elements, _filter_by_tag(elements, (tag,)))
        for tag in ("main", "h1", "article")
    )
    non_link_chars = Counter()
    for element in reversed(elements):
        non_link_chars[element] += element.chars - element.link_chars
        non_link_chars[element.parent] += non_link_chars[element]

    def is_boilerplate(element: Element) -> bool:
        markers = _marks(element, element in in_article)
        if not markers or element in in_code or element in has_main:
            return False
        has_primary_content = (
            element in has_article or 2 * non_link_chars[element] > non_link_chars[None]
        )
        return not (
            has_primary_content
            and element in has_headline
            and markers.isdisjoint(SITE_HEADER_MARKERS)
        )

    candidates = (
        node for node in elements if node.attributes or node.tag in BOILERPLATE_TAGS
    )
    return set(filter(is_boilerplate, candidates))


def find_boilerplate(elements: Sequence[Element]) -> set[Element]:
    """Return elements marked as boilerplate or detected as menus, plus their descendants."""
    boilerplate = _find_marked_boilerplate(elements)
    totals = {
        element: [element.chars, element.link_chars, element.links]
        for element in elements
    }
    for element in reversed(elements[1:]):
        chars, link_chars, links = element_totals = totals[element]
        if links >= MENU_MIN_LINKS and link_chars >= MENU_LINK_DENSITY * chars:
            if element.tag in BLOCK_TAGS:
                boilerplate.add(element)
        if element not in boilerplate:
            totals[element.parent] = [
                *map(sum, zip(totals[element.parent], element_totals))
            ]
    return _with_descendants(elements, boilerplate)
