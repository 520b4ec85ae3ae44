"""Splitting a web page into its leaf blocks of text, each with the elements around it."""

from __future__ import annotations

import html
import re
from typing import NamedTuple

#: Elements that run within a line of text and don't end a block.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
#: Elements without content or end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose end tag may be missing: an element of the second set ends an open one.
ENDED_BY = {
    "p": frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()),
    "li": frozenset(["li"]),
    "dt": frozenset(["dt", "dd"]),
    "dd": frozenset(["dt", "dd"]),
    "tr": frozenset(["tr"]),
    "td": frozenset(["td", "th", "tr"]),
    "th": frozenset(["td", "th", "tr"]),
    "option": frozenset(["option"]),
    "head": frozenset(["body"]),
}

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|title|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^'\">]|\"[^\"]*\"|'[^']*')*+|[^>]*)>"
    r"|<[!?][^>]*>",
    re.S | re.I,
)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)


class Block(NamedTuple):
    """``path``: the open elements from the outside in, each as its tag and its class, id and role words."""

    path: tuple[str, ...]
    text: str
    link_share: float


def split_blocks(page: str) -> list[Block]:
    """The page's non-empty blocks in order, with references decoded and white space made single blanks."""
    blocks: list[Block] = []
    stack: list[tuple[str, str]] = []
    texts: list[str] = []
    linked = in_link = at = 0

    def close() -> None:
        nonlocal linked
        if texts and (text := " ".join(html.unescape("".join(texts)).split())):
            blocks.append(Block(tuple(e[1] for e in stack if e[0] not in INLINE), text, min(1.0, linked / len(text))))
        texts.clear()
        linked = 0

    for tag in _TAG.finditer(page):
        if at < tag.start():
            texts.append(page[at : tag.start()])
            linked += (tag.start() - at) * (in_link > 0)
        at = tag.end()
        name = tag[3] and tag[3].lower()
        if not name:
            continue
        if name not in INLINE:
            close()
        if tag[2]:
            if any(e[0] == name for e in stack):
                while (ended := stack.pop()[0]) != name:
                    in_link -= ended == "a"
                in_link -= name == "a"
            continue
        if name in VOID:
            continue
        if name not in INLINE:
            while (i := next((i for i, e in enumerate(stack) if name in ENDED_BY.get(e[0], ())), None)) is not None and not any(
                e[0] in ("ul", "ol", "table", "dl", "div") for e in stack[i + 1 :]
            ):
                in_link -= sum(e[0] == "a" for e in stack[i:])
                del stack[i:]
        names = " ".join(v.strip("\"'") for v in _NAMES.findall(tag[4])).lower() if tag[4] else ""
        stack.append((name, f"{name} {names}".rstrip()))
        in_link += name == "a"
    texts.append(page[at:])
    linked += (len(page) - at) * (in_link > 0)
    close()
    return blocks
