"""Training pages for the block labeller: known texts set into many page layouts.

Pages that mark their article with HTML's own elements tell which of their texts are
content. Those texts are set anew into layouts that call their parts by other names, so
that the labeller also learns pages without such elements. If no page marks its article,
the layouts are filled with the pages' sentences and short texts.
"""

from __future__ import annotations

import random

from ratewise.llm.page_blocks import Block, split_blocks

#: Elements and name words that hold content, and those that hold everything else.
CONTENT_ELEMENTS = frozenset(["article", "main"])
CONTENT_NAMES = "article content post entry story text body main page-content post-body entry-content article-body blog news detail markdown prose".split()
OTHER_ELEMENTS = frozenset("nav header footer aside form button select label dialog menu".split())
OTHER_NAMES = {
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs tabs toc links pagination".split(),
    "header": "header masthead topbar banner branding site-header logo hero".split(),
    "footer": "footer site-footer copyright legal bottom colophon imprint".split(),
    "sidebar": "sidebar aside widget widgets related recommended popular trending archive".split(),
    "notice": "notice cookie cookies consent gdpr alert message popup modal disclaimer".split(),
    "advert": "ad ads advert advertisement adverts sponsor sponsored promo promotion adsense".split(),
    "form": "form search login signup newsletter subscribe contact register".split(),
    "comments": "comments comment comment-list replies reply discussion disqus respond reader-comments".split(),
    "share": "share social sharing follow tags meta author byline".split(),
}
#: The HTML element that fits each kind, and whether its texts are mostly links.
KINDS = {
    "menu": ("nav", True), "header": ("header", True), "footer": ("footer", False), "sidebar": ("aside", True), "notice": ("div", False),
    "advert": ("div", False), "form": ("form", False), "comments": ("section", False), "share": ("div", True),
}
#: Names that say nothing about what an element holds.
PLAIN_NAMES = ["", "", "", "row", "container", "wrapper", "col", "inner", "box", "block", "clearfix", "section", "group", "grid", "left", "x1"]
#: Words that make a text a likely sentence.
SENTENCE_WORDS = 8
ALL_OTHER_NAMES = frozenset(name for names in OTHER_NAMES.values() for name in names)


def marked_content(block: Block) -> bool:
    """Whether a page's own elements say that a block belongs to its article."""
    words = [element.split() for element in block.path]
    inside = [i for i, w in enumerate(words) if w[0] in CONTENT_ELEMENTS]
    other = (w[0] in OTHER_ELEMENTS - {"header"} or ALL_OTHER_NAMES & set(w[1:]) for w in words)
    return bool(inside) and not any(other)


def _element(rng: random.Random, tag: str, names: list[str]) -> str:
    return f"{tag} {rng.choice(names)}".rstrip()


def _section(rng: random.Random, kind: str, texts: list[str], outer: tuple[str, ...]) -> list[tuple[Block, bool]]:
    element, links = KINDS[kind]
    named = rng.random() < 0.7 or element in ("div", "section")
    top = _element(rng, rng.choice([element, "div", "section"]) if named else element, OTHER_NAMES[kind] if named else [""])
    path = (*outer, top, *([_element(rng, "div", PLAIN_NAMES)] if rng.random() < 0.4 else []))
    if kind == "comments" and rng.random() < 0.5:
        path = (*path, _element(rng, rng.choice(["div", "li", "article"]), ["comment", "reply", ""]))
    rows = []
    for _ in range(rng.randint(1, 7) if kind in ("menu", "comments", "sidebar", "form") else rng.randint(1, 2)):
        text = rng.choice(texts)
        if links or rng.random() < 0.3:
            text = " ".join(text.split()[: rng.randint(1, 9)])
        leaf = rng.choice([("ul", "li"), ("li",), ("div",), ("h1",) if kind == "header" else ("li",)] if links else [("p",), ("div",), (), ("label",) if kind == "form" else ("p",)])
        rows.append((Block((*path, *leaf), text, 1.0 if links and rng.random() < 0.9 else 0.0), False))
    return rows


def lay_out(rng: random.Random, content: list[str], others: list[str]) -> list[tuple[Block, bool]]:
    """One page with the given content texts, as blocks with their labels."""
    outer = ("html", "body", *(_element(rng, "div", PLAIN_NAMES) for _ in range(rng.randint(0, 2))))
    holder = rng.choice(["article", "article", "main", "div", "section"])
    held = _element(rng, holder, CONTENT_NAMES if holder in ("div", "section") or rng.random() < 0.3 else [""])
    inner = (*outer, held, *([_element(rng, "div", [*PLAIN_NAMES, *CONTENT_NAMES])] if rng.random() < 0.3 else []))
    kinds = list(KINDS)
    any_texts = others + content
    page = [row for kind in rng.sample(kinds, rng.randint(1, 4)) for row in _section(rng, kind, any_texts, outer)]
    title = " ".join(content[0].split()[: rng.randint(2, 12)])
    above = ["header"] if rng.random() < 0.2 else []
    page.append((Block((*inner, *above, rng.choice(["h1", "h2"])), title, 0.0), True))
    if rng.random() < 0.2:
        content = content + [" ".join(content[-1].split()[:2])] * rng.randint(1, 12)
    for text in content:
        if rng.random() < 0.15:
            text = " ".join(text.split()[: rng.randint(1, 5)])
        leaf = rng.choice([("p",)] * 8 + [("h2",), ("blockquote",), ("ul", "li"), ("div",)])
        page.append((Block((*inner, *leaf), text, rng.choice([0.0, 0.0, 0.0, 0.2])), True))
        if rng.random() < 0.04:
            page += _section(rng, rng.choice(["advert", "share", "sidebar", "form"]), any_texts, inner)
    if rng.random() < 0.6:
        page += _section(rng, "comments", any_texts, rng.choice([inner, inner, outer]))
    return page + [row for kind in rng.sample(kinds, rng.randint(1, 4)) for row in _section(rng, kind, any_texts, outer)]


def training_pages(pages: list[str], layouts: int, seed: int = 1) -> list[list[tuple[Block, bool]]]:
    """The marked pages as they are, and ``layouts`` pages made of their texts.

    Without any marked page, the layouts alone tell content from the rest: texts of at least
    ``SENTENCE_WORDS`` words that are mostly no links fill their content.
    """
    rng = random.Random(seed)
    marked = [[(block, marked_content(block)) for block in split_blocks(page)] for page in pages]
    marked = [page for page in marked if any(label for _, label in page)]
    texts = marked or [[(b, len(b.text.split()) >= SENTENCE_WORDS and b.link_share < 0.5) for b in split_blocks(page)] for page in pages]
    others = [block.text for page in texts for block, label in page if not label] or ["-"]
    contents = [found for page in texts if (found := [block.text for block, label in page if label])]
    if not contents:
        return []
    made = []
    for _ in range(layouts):
        content = rng.choice(contents)
        made.append(lay_out(rng, content[: rng.randint(1, 30)], others))
    return marked + made
