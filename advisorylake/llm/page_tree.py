"""Web pages as trees of block elements with their texts."""

from __future__ import annotations

import re
from functools import lru_cache
from html.parser import HTMLParser

# Elements that start and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol option p pre search section summary "
    "table tbody td tfoot th thead tr ul".split()
)
# Elements whose contents are never text of the page.
UNSEEN = frozenset(
    "audio button canvas datalist iframe map math noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)
# Elements without contents or end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# What the start of an element ends without an end tag, and the elements that such an end doesn't cross.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "tbody": {"thead", "tbody", "tr", "td", "th"}, "tfoot": {"tbody", "tr", "td", "th"}}
FENCES = frozenset("ul ol menu dl table body article section div".split())
# What deeper elements hold is read as part of the one at this depth.
MAX_DEPTH = 100

_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_DIGITS = re.compile(r"\d+")
_HIDING = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@lru_cache(maxsize=4096)
def _named(tag: str, names: str) -> tuple[str, frozenset[str]]:
    """What elements of a template have in common, and the words that name them."""
    return f"{tag}.{_DIGITS.sub('0', ' '.join(names.split()))}"[:80], frozenset(w.lower() for w in _WORDS.findall(names))


class Text:
    """A block's text with white space as single spaces, and how much of it is link text."""

    __slots__ = ("text", "linked")

    def __init__(self, text: str, linked: int):
        self.text, self.linked = text, linked


class Element:
    """A block element: its tag, the words of its class, id and role, and its elements and texts in order."""

    __slots__ = ("tag", "key", "words", "hidden", "kids")

    def __init__(self, tag: str, attributes: dict[str, str | None]):
        self.tag = tag
        names = " ".join(attributes.get(a) or "" for a in ("class", "id", "role")) if attributes else ""
        self.key, self.words = _named(tag, names)
        self.hidden = bool(attributes) and (
            "hidden" in attributes or attributes.get("aria-hidden") == "true"
            or bool(_HIDING.search(attributes.get("style") or ""))
        )
        self.kids: list[Element | Text] = []


class PageReader(HTMLParser):
    """Builds the tree of one page; never fails on broken markup."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("body", {})
        self.open = [self.root]
        self.parts: list[str] = []
        self.linked = self.links = 0
        self.unseen: list[str] = []

    def updatepos(self, i: int, j: int) -> int:
        """Skip the count of lines, which nothing here asks for."""
        return j

    def end_block(self) -> None:
        if not self.parts:
            return
        text = " ".join("".join(self.parts).split())
        if text:
            self.open[-1].kids.append(Text(text, min(self.linked, len(text))))
        self.parts, self.linked = [], 0

    def end_element(self, tags: set[str], fences: frozenset[str] = frozenset()) -> None:
        """Close the innermost open element of ``tags`` with all inside it, unless a fence lies between."""
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag in tags:
                del self.open[at:]
                return
            if self.open[at].tag in fences:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.unseen:
            if tag == self.unseen[-1]:
                self.unseen.append(tag)
            return
        if tag in UNSEEN:
            self.unseen.append(tag)
        elif tag == "br":
            self.parts.append(" ")
        elif tag == "a":
            self.links += 1
        elif tag in BLOCKS:
            self.end_block()
            self.end_element({"p"}, FENCES)
            if tag in ENDS:
                self.end_element(ENDS[tag], FENCES)
            if tag == "body" or tag in VOID:
                return
            element = Element(tag, dict(attrs))
            if len(self.open) > MAX_DEPTH:
                element.kids = self.open[-1].kids
            else:
                self.open[-1].kids.append(element)
            self.open.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # Only elements without contents can close themselves; for others the slash means nothing.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.unseen:
            if tag == self.unseen[-1]:
                self.unseen.pop()
        elif tag == "a":
            self.links = max(self.links - 1, 0)
        elif tag in BLOCKS:
            self.end_block()
            self.end_element({tag})

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)


def read_page(html: str) -> Element:
    """The tree of a page; null bytes and unfinished markup are read as far as they go."""
    reader = PageReader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    return reader.root
