"""Parse an HTML page into text blocks and their enclosing elements in linear time."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
PAGE_TAGS = frozenset("html head body".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADINGS, HEADINGS),
}

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:-->|\Z))
       | (script|style|title|textarea|noscript|iframe)(?=[\s/>])(?:[^>]*/>|.*?(?:</\1[^>]*>?|\Z))
       | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
       | [!?/][^>]*>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_SELF_CLOSING = ('"/', "'/", " /")
# Python's integer string conversion limit rejects numbers with thousands of digits.
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element with counts of the characters and links it directly contains."""

    tag: str
    attributes: dict[str, str]
    parent: "Element | None"
    block_parent: "Element | None" = None
    chars: int = 0
    link_chars: int = 0
    links: int = 0


@dataclass(slots=True)
class TextBlock:
    """Text between block boundaries: its block element and ``(element, text)`` fragments."""

    owner: Element
    pieces: list[tuple[Element, str]] = field(default_factory=list)


def _parse_attributes(source: str) -> dict[str, str]:
    return {
        name.lower(): "".join(values) for name, *values in _ATTRIBUTE.findall(source)
    }


def _unescape_html(text: str) -> str:
    return (
        html.unescape(_OVERSIZED_CHAR_REF.sub("\ufffd", text)) if "&" in text else text
    )


class Page:
    """A parsed page with its ``elements`` (parents first) and ``blocks`` in document order.

    As in a browser, missing end tags are implied and unmatched ones are ignored. Comments, scripts,
    styles and the title are discarded.
    """

    def __init__(self, source: str):
        self.elements = [Element("body", {}, None)]
        self.blocks: list[TextBlock] = []
        self._current = self._owner = self.elements[0]
        self._open_tags = Counter()
        self._block = None
        self._after_break = False
        parts = _MARKUP.split(source)
        self._text(parts[0])
        for is_end_tag, tag, attributes, text in zip(
            *(parts[start::5] for start in range(2, 6))
        ):
            if tag and (tag := tag.lower()) not in PAGE_TAGS:
                if tag == "br":
                    self._line_break()
                elif is_end_tag:
                    self._end(tag)
                else:
                    self._start(tag, attributes)
            if text:
                self._text(text)

    def _text(self, text: str) -> None:
        text = _unescape_html(text)
        n_chars = len(text.strip())
        if self._block is None:
            if not n_chars:
                return
            self._block = TextBlock(self._owner)
            self.blocks.append(self._block)
        self._block.pieces.append((self._current, text))
        self._current.chars += n_chars
        if self._open_tags["a"]:
            self._current.link_chars += n_chars
        self._after_break &= not n_chars

    def _line_break(self) -> None:
        """Treat one line break as whitespace and two consecutive ones as a block boundary."""
        if self._after_break:
            self._block = None
        self._text(" ")
        self._after_break = True

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block:
            self._block = None
            while self._owner.tag == "p" or self._owner.tag in IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._end(self._owner.tag)
        elif tag == "a":
            self._end(tag)
            self._current.links += 1
        if tag in VOID_TAGS or f" {attributes}".endswith(_SELF_CLOSING):
            return
        self._current = Element(
            tag, _parse_attributes(attributes), self._current, self._owner
        )
        self.elements.append(self._current)
        self._open_tags[tag] += 1
        if is_block:
            self._owner = self._current

    def _end(self, tag: str) -> None:
        if tag in HEADINGS and self._owner.tag in HEADINGS:
            tag = self._owner.tag
        if tag == "p":
            self._block = None
        is_open = self._open_tags[tag] > 0
        while is_open:
            closed = self._current
            self._open_tags[closed.tag] -= 1
            if closed is self._owner:
                self._block = None
            self._current, self._owner = closed.parent, closed.block_parent
            is_open = closed.tag != tag
