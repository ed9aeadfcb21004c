"""Score a page's container elements and extract the text of the selected one."""

from collections import defaultdict
from collections.abc import Mapping

import pyarrow as pa
from xxhash import xxh3_64_digest

from foldwise.llm.kernels.furniture import (
    ARTICLE_WORDS,
    find_boilerplate,
    normalize_attribute_names,
    extract_hints,
)
from foldwise.llm.kernels.markup import BLOCK_TAGS, HEADINGS, TextBlock, Element, Page

CONTAINER_TAGS = frozenset("article body center div form main section td".split())
CONTENT_WORDS = ARTICLE_WORDS | frozenset("body content main prose text".split())

# Fraction of a nested container's score that propagates to its parent.
INHERITED_SCORE_WEIGHT = 0.4
LINK_DISCOUNT = 0.9
ARTICLE_BONUS = 3.0
# Applied once for a content hint in the tag, class or id, and again for containing the headline.
HINT_BONUS = 1.5
# Paths include only the innermost containers, to bound their length.
MAX_PATH_SEGMENTS = 8
MAX_SEGMENT_CLASSES = 3


def _format_path_segment(element: Element) -> str:
    names = normalize_attribute_names(element, "class") or normalize_attribute_names(
        element, "id"
    )
    return ".".join([element.tag, *sorted(set(names))[:MAX_SEGMENT_CLASSES]])


def _final_score(
    container: Element, local_score: float, subtree_score: float, has_headline: bool
) -> float:
    """Apply score bonuses. A container marked as an article counts all its text at any depth."""
    is_article = (
        container.tag == "article"
        or container.attributes.get("itemprop") == "articleBody"
    )
    has_content_hint = container.tag == "main" or not CONTENT_WORDS.isdisjoint(
        extract_hints(container)
    )
    return HINT_BONUS ** (has_content_hint + has_headline) * (
        ARTICLE_BONUS * subtree_score if is_article else local_score
    )


def _is_title(block: TextBlock, next_block: TextBlock, container: Element) -> bool:
    """Return whether a block preceding a container's text is its heading, not the site's."""
    heading = block.owner
    if heading.tag not in HEADINGS or next_block.owner.tag == "h1":
        return False
    is_sibling = heading.parent is container.parent
    return is_sibling or (
        heading.tag in ("h1", "h2") and next_block.owner.tag not in HEADINGS
    )


class PageLayout:
    """A page with boilerplate removed and a score for each container that holds text.

    A container's score is the character count of its own blocks, discounted for link text, plus a
    fraction of its nested containers' scores. This favours the innermost container around a body
    of text.
    """

    def __init__(self, source: str):
        page = Page(source)
        self._furniture = find_boilerplate(page.elements)
        self._elements = [
            element for element in page.elements if element not in self._furniture
        ]
        self._blocks = [
            block for block in page.blocks if block.owner not in self._furniture
        ]
        self._scores = self._score_containers()
        self._paths: dict[Element | None, tuple[str, ...]] = {None: ()}
        for element in self._elements:
            path = self._paths[element.parent]
            if element in self._scores:
                path = (*path[1 - MAX_PATH_SEGMENTS :], _format_path_segment(element))
            self._paths[element] = path

    def _score_containers(self) -> dict[Element, float]:
        local_scores = defaultdict(float)
        subtree_scores = defaultdict(float)
        scores = {}
        has_blocks, has_headline = set(), set()
        for element in reversed(self._elements):
            parent = element.parent
            own_score = element.chars - LINK_DISCOUNT * element.link_chars
            local_score = local_scores[element] + own_score
            subtree_score = subtree_scores[element] + own_score
            subtree_scores[parent] += subtree_score
            if element.tag in BLOCK_TAGS or element in has_blocks:
                has_blocks.add(parent)
            is_text_only = not element.attributes and element not in has_blocks
            # Treat a div with no attributes or nested blocks as a paragraph.
            if element.tag not in CONTAINER_TAGS or (
                element.tag == "div" and is_text_only
            ):
                local_scores[parent] += local_score
                if element.tag == "h1" or element in has_headline:
                    has_headline.add(parent)
            elif subtree_score:
                local_scores[parent] += INHERITED_SCORE_WEIGHT * local_score
                scores[element] = _final_score(
                    element, local_score, subtree_score, element in has_headline
                )
        return scores

    def path(self, container: Element) -> str:
        """Return a container's normalized path of tags and classes."""
        return "/".join(self._paths[container])

    def best(self, votes_by_path: Mapping[str, int]) -> Element | None:
        """Return the container with the highest vote-weighted score, breaking ties by score."""

        def ranking_key(container: Element) -> tuple[float, float]:
            score = self._scores[container]
            return votes_by_path.get(self.path(container), 0) * score, score

        return max(self._scores, key=ranking_key, default=None)

    def blocks(self, container: Element) -> list[TextBlock]:
        """Return the blocks of a container and its matching siblings, plus leading headings."""

        def sibling_key(element: Element) -> tuple:
            return element.parent, element.tag, element.attributes.get("class")

        include_siblings = container.tag == "section" or "class" in container.attributes
        selected = {container}
        container_key = sibling_key(container)
        for element in self._elements:
            if element.parent in selected or (
                include_siblings and sibling_key(element) == container_key
            ):
                selected.add(element)
        indices = [
            index for index, block in enumerate(self._blocks) if block.owner in selected
        ]
        start = indices[0]
        while start and _is_title(
            self._blocks[start - 1], self._blocks[start], container
        ):
            start -= 1
        return [self._blocks[index] for index in (*range(start, indices[0]), *indices)]

    def raw_texts(self, container: Element) -> list[str]:
        """Return the text of each block from :meth:`blocks`, preserving whitespace."""
        return [
            "".join(
                text for element, text in block.pieces if element not in self._furniture
            )
            for block in self.blocks(container)
        ]


def ballots(sources: pa.Array) -> list[pa.Array]:
    """Return the path and text digest of each page's highest-scoring container."""
    paths, digests = [], []
    for source in sources.to_pylist():
        layout = PageLayout(source)
        container = layout.best({})
        paths.append(container and layout.path(container))
        digests.append(
            container and xxh3_64_digest("".join(layout.raw_texts(container)).encode())
        )
    return [pa.array(paths, pa.string()), pa.array(digests, pa.binary())]


def main_texts(pages: pa.StructArray) -> list[pa.Array]:
    """Return each page's main text and selected path, given its host's consensus paths."""
    texts, paths = [], []
    for source, votes in zip(*(column.to_pylist() for column in pages.flatten())):
        layout = PageLayout(source)
        container = layout.best(dict(votes or ()))
        blocks = (
            (" ".join(raw.split()) for raw in layout.raw_texts(container))
            if container
            else ()
        )
        texts.append("\n\n".join(filter(None, blocks)))
        paths.append(container and layout.path(container))
    return [pa.array(texts, pa.string()), pa.array(paths, pa.string())]
