"""Wrappers: the common markup of a host's pages as an expression without alternatives.

A page is a stream of tags and texts. Streams of the same host are aligned one
after the other. Where two differ, the difference becomes an optional part, a
repeated group, or a text slot; there are no alternatives. The result tells
which texts are the template's and which are a page's own.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections import defaultdict
from hashlib import blake2b

from advisorylake.llm.page_tree import Element, Text

TEXT = "#"
# Longest run of elements looked for as a repeated group.
GROUP_LENGTH = 3
# Texts that a slot remembers: those that the most pages share.
SLOT_TEXTS = 32
# A wrapper beyond this many parts forgets those seen on the fewest pages.
MAX_PARTS = 600


class Part:
    """One element, text slot or repeated group of a wrapper, with what the pages had there."""

    __slots__ = ("key", "kids", "optional", "repeated", "pages", "chars", "linked", "texts")

    def __init__(self, key: str, kids: list[Part], pages: int = 1):
        self.key, self.kids, self.pages = key, kids, pages
        self.optional = self.repeated = False
        self.chars = self.linked = 0
        self.texts: dict[str, int] = {}


def text_digest(text: str) -> str:
    return blake2b(text.encode("utf-8", "surrogatepass"), digest_size=6).hexdigest()


def expression(element: Element) -> Part:
    """One page's element as a wrapper of its own, repeated neighbours folded."""
    kids = []
    for kid in element.kids:
        if isinstance(kid, Text):
            part = Part(TEXT, [])
            part.chars, part.linked, part.texts = len(kid.text), kid.linked, {text_digest(kid.text): 1}
        else:
            part = expression(kid)
        kids.append(part)
    whole = Part(element.key, fold(kids))
    whole.chars, whole.linked = sum(k.chars for k in kids), sum(k.linked for k in kids)
    return whole


def alike(a: Part, b: Part) -> bool:
    """Whether two parts have the same tag and mostly the same parts inside."""
    if a.key != b.key:
        return False
    if len(a.kids) == len(b.kids) and all(x.key == y.key for x, y in zip(a.kids, b.kids)):
        return True
    mine, other = {k.key for k in a.kids}, {k.key for k in b.kids}
    return 2 * len(mine & other) >= len(mine | other)


def fold(parts: list[Part]) -> list[Part]:
    """Neighbours that repeat become one repeated part, or one repeated group of up to GROUP_LENGTH."""
    for length in range(1, GROUP_LENGTH + 1):
        if len(parts) < 2 * length:
            break
        out: list[Part] = []
        at = 0
        while at < len(parts):
            unit = parts[at:at + length]
            end = at + length
            while len(unit) == length and _repeats(unit, parts[end:end + length]):
                unit = [merge(a, b, same_page=True) for a, b in zip(unit, parts[end:end + length])]
                end += length
            if end == at + length:
                out.append(parts[at])
                at += 1
                continue
            if length > 1:
                group = Part(f"({' '.join(p.key for p in unit)})", unit)
                group.chars, group.linked = sum(p.chars for p in unit), sum(p.linked for p in unit)
                unit = [group]
            unit[0].repeated = True
            out += unit
            at = end
        parts = out
    return parts


def _repeats(unit: list[Part], following: list[Part]) -> bool:
    return len(unit) == len(following) and all(map(alike, unit, following))


def merge(a: Part, b: Part, same_page: bool = False) -> Part:
    """The part that covers both; counts add up over pages, but not within one."""
    out = Part(a.key, align(a.kids, b.kids, same_page), max(a.pages, b.pages) if same_page else a.pages + b.pages)
    out.optional, out.repeated = a.optional or b.optional, a.repeated or b.repeated
    out.chars, out.linked = a.chars + b.chars, a.linked + b.linked
    out.texts = dict(a.texts)
    for text, pages in b.texts.items():
        known = out.texts.get(text, 0)
        out.texts[text] = max(known, pages) if same_page else known + pages
    if not same_page and len(out.texts) > SLOT_TEXTS:
        out.texts = dict(sorted(out.texts.items(), key=lambda item: (-item[1], item[0]))[:SLOT_TEXTS])
    return out


def align(left: list[Part], right: list[Part], same_page: bool = False) -> list[Part]:
    """Both lists as one: like parts merged in order, and what only one has made optional."""
    where: list[dict[str, list[int]]] = []

    def next_like(part: Part, side: int, start: int) -> int | None:
        if not where:
            for parts in (left, right):
                where.append(defaultdict(list))
                for at, p in enumerate(parts):
                    where[-1][p.key].append(at)
        places, parts = where[side].get(part.key, []), (left, right)[side]
        return next((at for at in places[bisect_left(places, start):] if alike(parts[at], part)), None)

    out: list[Part] = []
    i = j = 0
    while i < len(left) and j < len(right):
        a, b = left[i], right[j]
        if alike(a, b):
            out.append(merge(a, b, same_page))
            i, j = i + 1, j + 1
        elif turn := _single(a, right[j:j + len(a.kids)]):
            out.append(merge(a, turn, same_page))
            i, j = i + 1, j + len(a.kids)
        elif turn := _single(b, left[i:i + len(b.kids)]):
            out.append(merge(turn, b, same_page))
            i, j = i + len(b.kids), j + 1
        else:
            # Search both ways for the nearer place where the streams meet again.
            in_left, in_right = next_like(b, 0, i + 1), next_like(a, 1, j + 1)
            if in_left is not None and (in_right is None or in_left - i <= in_right - j):
                out += _optional(left[i:in_left])
                i = in_left
            elif in_right is not None:
                out += _optional(right[j:in_right])
                j = in_right
            else:
                out += _optional([a, b])
                i, j = i + 1, j + 1
    return out + _optional(left[i:] + right[j:])


def _single(group: Part, parts: list[Part]) -> Part | None:
    """``parts`` as one turn of the repeated ``group``, if they are that."""
    if not group.key.startswith("(") or not _repeats(group.kids, parts):
        return None
    turn = Part(group.key, parts, max(p.pages for p in parts))
    turn.chars, turn.linked = sum(p.chars for p in parts), sum(p.linked for p in parts)
    return turn


def _optional(parts: list[Part]) -> list[Part]:
    for part in parts:
        part.optional = True
    return parts


def trimmed(wrapper: Part) -> Part:
    """``wrapper`` without the parts seen on the fewest pages, if it has more than MAX_PARTS."""
    def all_parts(part: Part):
        for kid in part.kids:
            yield kid
            yield from all_parts(kid)

    def keep(part: Part, least: int) -> None:
        part.kids = [k for k in part.kids if k.pages >= least]
        for kid in part.kids:
            keep(kid, least)

    pages = sorted((p.pages for p in all_parts(wrapper)), reverse=True)
    if len(pages) > MAX_PARTS:
        keep(wrapper, pages[MAX_PARTS] + 1)
    return wrapper


def dumps(part: Part) -> str:
    def plain(p: Part) -> list:
        return [p.key, p.optional, p.repeated, p.pages, p.chars, p.linked, p.texts, [plain(k) for k in p.kids]]

    return json.dumps(plain(part), separators=(",", ":"))


def loads(text: str) -> Part:
    def part(row: list) -> Part:
        key, optional, repeated, pages, chars, linked, texts, kids = row
        out = Part(key, [part(k) for k in kids], pages)
        out.optional, out.repeated, out.chars, out.linked, out.texts = optional, repeated, chars, linked, texts
        return out

    return part(json.loads(text))


def pattern(part: Part) -> str:
    """The wrapper in the notation of regular expressions, for people to read."""
    inner = " ".join(map(pattern, part.kids))
    text = part.key if part.key == TEXT else inner if part.key.startswith("(") else f"<{part.key.rstrip('.')}> {inner} </>"
    mark = {(False, False): "", (True, False): "?", (False, True): "+", (True, True): "*"}[part.optional, part.repeated]
    return f"({text}){mark}" if mark else text


def places(part: Part | None, kids: list) -> list[Part | None]:
    """The wrapper's part for each of an element's ``kids``; None where it has none."""
    if part is None:
        return [None] * len(kids)
    slots = [p for k in part.kids for p in (k.kids if k.key.startswith("(") else [k])]
    by_key = defaultdict(list)
    for at, slot in enumerate(slots):
        by_key[slot.key].append(at)
    out, now = [], 0
    for kid in kids:
        found = by_key.get(TEXT if isinstance(kid, Text) else kid.key)
        if not found:
            out.append(None)
            continue
        if len(found) > 1 and isinstance(kid, Element):
            inside = {TEXT if isinstance(k, Text) else k.key for k in kid.kids}
            shared = lambda at: len(inside & {k.key for k in slots[at].kids})
            now = max(found, key=lambda at: (shared(at), at >= now, -at))
        else:
            now = next((at for at in found if at >= now), found[-1])
        out.append(slots[now])
    return out
