"""Read HTML into text blocks, noting which elements each block lies in.

A forgiving single pass: unclosed and stray tags are tolerated, scripts and
styles are skipped to their end tags, comments vanish, character references
are decoded, and white space inside a block becomes one space.
"""

from __future__ import annotations

import html
import re
from typing import NamedTuple

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*+)>""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "xmp"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that run on within a line of text; every other element begins and ends a block.
_INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup td th time tt u var wbr".split()
)
#: Elements whose next sibling of the same kind closes them when they were left open.
_CLOSED_BY_NEXT = {"p", "li", "dt", "dd", "tr", "option"}


class Element(NamedTuple):
    """An element with its place in the page: the text pieces from ``first`` up to ``last`` are inside it."""

    name: str
    marks: str
    first: int
    last: int
    depth: int


class Page(NamedTuple):
    """Text ``pieces`` in page order, the block number of each, and every element that was opened."""

    pieces: list[str]
    blocks: list[int]
    elements: list[Element]


def read_page(source: str) -> Page:
    """Pieces of visible text and the elements around them; ``marks`` holds class, id and role in lower case."""
    pieces, blocks, elements, stack = [], [], [], []
    at = block = 0

    def text_until(end: int) -> None:
        if end > at:
            pieces.append(html.unescape(source[at:end]))
            blocks.append(block)

    def close(index: int) -> None:
        for name, marks, first in reversed(stack[index:]):
            elements.append(Element(name, marks, first, len(pieces), index))
        del stack[index:]

    while found := _TAG.search(source, at):
        text_until(found.start())
        at = found.end()
        if not found[2]:
            continue
        name = found[2].lower()
        if name not in _INLINE:
            block += 1
        elif name in ("br", "td", "th"):
            pieces.append(" ")
            blocks.append(block)
        if found[1]:
            index = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if index is not None:
                close(index)
            continue
        if name in _RAW and not found[3].endswith("/"):
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(source, at)
            at = end.end() if end else len(source)
        elif name not in _VOID:
            if name in _CLOSED_BY_NEXT:
                index = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] not in _INLINE), None)
                if index is not None and stack[index][0] == name:
                    close(index)
            named = {k.lower(): a or b or c for k, a, b, c in _ATTRIBUTE.findall(found[3])} if "=" in found[3] else {}
            stack.append((name, " ".join(named[k] for k in ("class", "id", "role") if k in named).lower(), len(pieces)))
    text_until(len(source))
    close(0)
    return Page(pieces, blocks, elements)


def block_texts(page: Page, keep: list[bool] | None = None) -> list[tuple[int, str]]:
    """(first piece, text) of each block that has text, from the pieces to ``keep`` (all by default)."""
    found: list[tuple[int, int, list[str]]] = []
    for i, (piece, block) in enumerate(zip(page.pieces, page.blocks)):
        if keep is None or keep[i]:
            if not found or found[-1][1] != block:
                found.append((i, block, []))
            found[-1][2].append(piece)
    texts = ((i, " ".join("".join(parts).split())) for i, _, parts in found)
    return [(i, text) for i, text in texts if text]


def plain_text(source: str) -> str:
    """All visible text of a page, one line per block."""
    return "\n".join(text for _, text in block_texts(read_page(source)))
