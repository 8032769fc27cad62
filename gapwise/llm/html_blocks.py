"""The text blocks of an HTML page, each with the elements around it.

Pages from the web are often not well formed, so this never fails: unclosed elements end where a browser would end
them for the purpose of reading text, stray signs are text, and an unfinished comment or script runs to the end.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

MARKUP = re.compile(r"""<(?:(!--)|[!?][^>]*>|(/?)([a-zA-Z][^\s/<>]*)((?:[^<>"']++|"[^"<]*"|'[^'<]*'|["'])*+)>)""")
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
LETTERS = re.compile(r"[a-z]+")

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base col embed hr img input link meta param source track".split())
UNSEEN = frozenset("script style title noscript template svg textarea iframe object".split())
#: How many of the nearest names around a block describe it.
NAMES = 48


@dataclass
class Block:
    text: str
    names: tuple[str, ...]
    element: str
    linked: int


def names_of(element: str, attributes: str) -> list[str]:
    """The element's name, and the words of its class, id and role."""
    words = [element]
    for found in NAMED.findall(attributes):
        words += ["." + w for w in LETTERS.findall("".join(found).lower())]
    return words


def blocks(page: str) -> list[Block]:
    """Blocks with text in page order: references decoded, white space runs turned into one space, ends trimmed."""
    out: list[Block] = []
    around: list[tuple[str, tuple[str, ...]]] = [("", ())]
    counts: dict[str, int] = {}
    pieces: list[str] = []
    linked, in_link, at, absent = 0, False, 0, set()

    def finish() -> None:
        nonlocal linked
        if pieces:
            text = " ".join("".join(pieces).split())
            if text:
                out.append(Block(text, around[-1][1], around[-1][0], min(linked, len(text))))
            pieces.clear()
        linked = 0

    def close(element: str) -> None:
        while True:
            last = around.pop()[0]
            counts[last] -= 1
            if last == element:
                return

    def take(text: str) -> None:
        nonlocal linked
        if text:
            text = unescape(text) if "&" in text else text
            pieces.append(text)
            linked += len(text) * in_link

    while found := MARKUP.search(page, at):
        take(page[at : found.start()])
        at = found.end()
        comment, closing, element, attributes = found.groups()
        if comment:
            end = page.find("-->", at)
            at = len(page) if end < 0 else end + 3
            continue
        if element is None:
            continue
        element = element.lower()
        if element == "br":
            pieces.append(" ")
        elif element in INLINE:
            in_link = not closing if element == "a" else in_link
        elif element in UNSEEN and not closing:
            end = None if element in absent else re.compile(f"</{element}", re.I).search(page, at)
            if end:
                at = end.start()
            elif element in ("script", "style"):
                at = len(page)
            else:
                absent.add(element)
        elif closing:
            if counts.get(element):
                finish()
                close(element)
        elif element not in UNSEEN:
            finish()
            if element not in VOID:
                if counts.get("p"):
                    close("p")
                names = around[-1][1]
                new = [n for n in names_of(element, attributes) if n not in names]
                around.append((element, (*names, *new)[-NAMES:] if new else names))
                counts[element] = counts.get(element, 0) + 1
    take(page[at:])
    finish()
    return out
