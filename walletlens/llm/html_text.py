"""Main text of web pages, found by boosted trees over the nodes of the document tree.

Every block element and every block of text is a node with features of its
subtree, attributes, depth and siblings. The trees give each node's chance of
holding main text. Decoding picks the most likely choice for the whole page in
which a node is kept only if everything around it is kept.

Pages carry no labels, so the trees learn from layouts composed of text blocks
of a sample of the pages: articles surrounded and interrupted by menus,
adverts, notices, forms and comments in many markups, where the right answer is
known.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlens.llm.trees import BoostedTrees, fit_trees

#: Elements that start a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer"
    " form h1 h2 h3 h4 h5 h6 head header hgroup hr html iframe legend li main menu nav object ol optgroup option p pre"
    " search section select summary table tbody td tfoot th thead tr ul".split()
)
_VOID = frozenset(["hr"])
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|template|noscript|svg|button)\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>"
    r"|<[!?/][^>]*+>",
    re.S | re.I,
)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Nodes:
    """Nodes of many pages in document order; ``end`` is the first node after a node's subtree."""

    parent: list[int] = field(default_factory=list)
    end: list[int] = field(default_factory=list)
    depth: list[int] = field(default_factory=list)
    place: list[int] = field(default_factory=list)
    tag: list[str] = field(default_factory=list)
    names: list[tuple[str, ...]] = field(default_factory=list)
    linked: list[int] = field(default_factory=list)
    text: list[str] = field(default_factory=list)


def parse(page: str | None, nodes: Nodes) -> None:
    """Append the page's nodes. Unclosed elements end with the one around them; null is an empty page."""
    page = page if isinstance(page, str) else ""
    open_: list[int] = []
    children = [0]
    parts: list[str] = []
    linked, in_link = 0, False

    def add(tag: str, names: tuple[str, ...], text: str, links: int) -> int:
        nodes.parent.append(open_[-1] if open_ else -1)
        nodes.depth.append(len(open_))
        nodes.place.append(children[-1])
        children[-1] += 1
        nodes.tag.append(tag)
        nodes.names.append(names)
        nodes.text.append(text)
        nodes.linked.append(links)
        nodes.end.append(len(nodes.tag))
        return len(nodes.tag) - 1

    def flush() -> None:
        nonlocal linked
        if parts:
            text = "".join(parts)
            text = " ".join((html.unescape(text) if "&" in text else text).split())
            if text:
                add("#text", (), text, min(linked, len(text)))
            parts.clear()
        linked = 0

    def close(count: int) -> None:
        for node in open_[len(open_) - count :]:
            nodes.end[node] = len(nodes.tag)
        del open_[len(open_) - count :], children[len(children) - count :]

    at = 0
    for m in _MARKUP.finditer(page):
        if m.start() > at:
            parts.append(page[at : m.start()])
            if in_link:
                linked += m.start() - at
        at = m.end()
        name = (m[3] or m[6] or "").lower()
        if not name:
            continue
        closing = bool(m[2] or m[5])
        if name not in BLOCKS:
            if name == "a":
                in_link = not closing
            elif name in ("br", "img"):
                parts.append(" ")
            continue
        flush()
        tags = [nodes.tag[i] for i in open_]
        if closing:
            if name in tags:
                close(tags[::-1].index(name) + 1)
            continue
        # A paragraph ends where a block starts; items and cells end at the next one.
        if "p" in tags:
            close(tags[::-1].index("p") + 1)
        elif tags and tags[-1] == name and name in ("li", "dt", "dd", "tr", "td", "th", "option"):
            close(1)
        attributes = m[4] or m[7] or ""
        names = tuple(p.lower() for x in _NAMED.findall(attributes) for p in _PART.findall(x)) if "=" in attributes else ()
        node = add(name, names, "", 0)
        if name not in _VOID:
            open_.append(node)
            children.append(0)
    if at < len(page):
        parts.append(page[at:])
    flush()
    close(len(open_))


@dataclass
class PageModel:
    """What tags and attribute words say about main text (log-odds), and the trees on top."""

    tags: dict[str, float]
    names: dict[str, float]
    trees: BoostedTrees | None = None

    def features(self, nodes: Nodes) -> np.ndarray:
        size = len(nodes.tag)
        if not size:
            return np.zeros((0, 17))
        parent, end = np.array(nodes.parent, np.int64), np.array(nodes.end, np.int64)
        span = lambda values: (lambda sums: sums[end] - sums[:-1])(np.concatenate([[0], np.cumsum(values)]))
        length = np.fromiter(map(len, nodes.text), np.int64, size)
        chars, links, inner = span(length), span(nodes.linked), span(np.ones(size))
        blocks = span(length > 0)
        tag = np.fromiter((self.tags.get(t, 0.0) for t in nodes.tag), float, size)
        known = [[self.names.get(n, 0.0) for n in names] if names else (0.0,) for names in nodes.names]
        low, high = np.fromiter(map(min, known), float, size), np.fromiter(map(max, known), float, size)
        place, depth = np.array(nodes.place), np.array(nodes.depth)
        root = parent < 0
        siblings = np.bincount(parent[~root], minlength=size)
        of_parent = lambda values, default: np.where(root, default, np.asarray(values)[parent])
        # The worst and best attribute and tag seen on the way down from the root.
        worst, best = np.minimum(low, tag).tolist(), np.maximum(high, tag).tolist()
        for i, p in enumerate(nodes.parent):
            if p >= 0:
                worst[i] = min(worst[i], worst[p])
                best[i] = max(best[i], best[p])
        ends = np.fromiter((t[-1:] in ".!?…。" and t != "" for t in nodes.text), float, size)
        columns = [
            tag, low, high, worst, best, of_parent(tag, 0), of_parent(low, 0), of_parent(high, 0), depth, place,
            of_parent(siblings, 1), np.log1p(chars), chars / np.maximum(blocks, 1), chars / inner, links / np.maximum(chars, 1),
            chars / np.maximum(of_parent(chars, 1), 1), span(ends) / np.maximum(blocks, 1),
        ]
        return np.stack([np.asarray(c, float) for c in columns], axis=1)

    def extract(self, pages: pd.Series) -> list[str]:
        """The main text of each page, one line per block."""
        nodes, first = Nodes(), [0]
        for page in pages:
            parse(page, nodes)
            first.append(len(nodes.tag))
        keep = decode(self.trees.log_odds(self.features(nodes)), nodes.parent)
        return ["\n".join(nodes.text[i] for i in range(a, b) if keep[i] and nodes.text[i]) for a, b in zip(first, first[1:], strict=False)]


def decode(odds: np.ndarray, parent: list[int]) -> list[bool]:
    """The most likely choice of nodes in which every kept node's parent is kept."""
    # Worth of keeping a node, its subtree chosen at best, against dropping all of it.
    worth = odds.tolist()
    for i in range(len(parent) - 1, -1, -1):
        if worth[i] > 0 and parent[i] >= 0:
            worth[parent[i]] += worth[i]
    keep = [w > 0 for w in worth]
    for i, p in enumerate(parent):
        if p >= 0 and not keep[p]:
            keep[i] = False
    return keep


#: Attribute words that sites give to the article and to what surrounds it.
ARTICLE_NAMES = (
    "content article post entry story main body text page-content article-body post-content entry-content story-body"
    " main-content articleText blog-post news-text"
).split()
CLUTTER_NAMES = {
    "menu": "nav navbar menu main-menu breadcrumb breadcrumbs pagination tabs toc links navigation".split(),
    "side": "sidebar side widget related recommended popular trending more-stories aside rail".split(),
    "top": "header site-header masthead topbar banner logo top branding".split(),
    "bottom": "footer site-footer copyright legal bottom credits imprint colophon".split(),
    "advert": "ad ads advert advertisement sponsored promo promotion banner-ad adsense sponsor".split(),
    "notice": "cookie cookie-notice consent gdpr notice alert popup modal overlay disclaimer newsletter subscribe paywall".split(),
    "comments": "comments comment comment-list commentlist discussion replies reply respond disqus".split(),
    "share": "share social sharing share-buttons follow tags meta byline author-box".split(),
    "form": "form login search search-form signup contact-form register".split(),
}
_OWN_TAG = {"menu": "nav", "side": "aside", "top": "header", "bottom": "footer", "comments": "section", "form": "form"}
_MARK = "\x02"


def compose_page(blocks: list[str], rng: random.Random) -> str:
    """A page made of the given texts; those of the article begin with a mark."""
    pick = lambda: html.escape(rng.choice(blocks), quote=False)
    short = lambda: " ".join(pick().split()[: rng.randint(1, 4)])
    named = lambda name: rng.choice((f' class="{name}"', f' id="{name}"', f' class="box {name}"'))

    def clutter(kind: str) -> str:
        name, tag = rng.choice(CLUTTER_NAMES[kind]), "div"
        attributes = named(name)
        if kind in _OWN_TAG and rng.random() < 0.6:
            tag = _OWN_TAG[kind]
            attributes = attributes if rng.random() < 0.4 or tag == "section" else ""
        if kind in ("menu", "share") or (kind in ("side", "bottom", "top") and rng.random() < 0.5):
            body = "<ul>" + "".join(f'<li><a href="/x">{short()}</a></li>' for _ in range(rng.randint(2, 9))) + "</ul>"
        elif kind == "comments":
            body = "".join(f'<div class="comment"><p>{pick()}</p></div>' for _ in range(rng.randint(1, 5)))
        elif kind == "form":
            body = f"<label>{short()}</label><input><p>{short()}</p>"
        else:
            body = rng.choice(("{}", "<p>{}</p>", "<p>{}</p><p>{}</p>", "<div><span>{}</span></div>")).replace("{}", pick())
        return f"<{tag}{attributes}>{body}</{tag}>"

    parts = [f"<h1>{_MARK}{short()}</h1>"] if rng.random() < 0.8 else []
    if parts and rng.random() < 0.15:
        parts = [f"<header>{parts[0]}</header>"]
    for _ in range(rng.choice((1, 2, 3, 5, 8, 13))):
        form = rng.choice(("<p>{}</p>",) * 8 + ("<p><b>{}<br>", "<h2>{}</h2>", "<blockquote><p>{}</p></blockquote>", "<ul><li>{}</li></ul>", "<div>{}</div>"))
        parts.append(form.replace("{}", _MARK + (short() if "h2" in form else pick())))
        if rng.random() < 0.06:
            parts.append(clutter(rng.choice(("advert", "side", "share", "notice"))))
    if rng.random() < 0.2:
        parts.append(clutter("comments"))
    tag = rng.choice(("article", "article", "main", "div", "div", "section"))
    attributes = named(rng.choice(ARTICLE_NAMES)) if rng.random() < (0.9 if tag in ("div", "section") else 0.3) else ""
    page = f"<{tag}{attributes}>{''.join(parts)}</{tag}>"
    around = lambda kinds, chance: "".join(clutter(k) for k in kinds if rng.random() < chance)
    page = around(("notice", "top", "menu", "advert", "form"), 0.45) + page + around(("side", "comments", "advert", "share", "bottom", "notice"), 0.45)
    for _ in range(rng.choice((0, 0, 1, 2))):
        page = f"<div{named(rng.choice(('wrapper', 'container', 'page', 'row', 'layout')))}>{page}</div>"
    return f"<html><head><title>{short()}</title></head><body>{page}</body></html>"


def fit(blocks: list[str], layouts: int = 1500, seed: int = 7) -> PageModel:
    """Fit to ``layouts`` pages composed of the given text blocks."""
    rng, nodes = random.Random(seed), Nodes()
    blocks = [b for b in blocks if b and _MARK not in b] or ["text"]
    for _ in range(layouts):
        parse(compose_page(blocks, rng), nodes)
    main = np.fromiter((_MARK in t for t in nodes.text), np.int64, len(nodes.text))
    nodes.text = [t.replace(_MARK, "") for t in nodes.text]
    sums = np.concatenate([[0], np.cumsum(main)])
    y = (sums[np.array(nodes.end)] > sums[:-1]).astype(float)

    def leaning(words: Iterator[tuple[str, float]]) -> dict[str, float]:
        seen: dict[str, list[float]] = {}
        for word, label in words:
            seen.setdefault(word, [1.0, 1.0])[int(label)] += 1
        return {w: float(np.log(b / a)) for w, (a, b) in seen.items()}

    model = PageModel(
        leaning((t, v) for t, v in zip(nodes.tag, y, strict=True)),
        leaning((n, v) for names, v in zip(nodes.names, y, strict=True) for n in set(names)),
    )
    model.trees = fit_trees(model.features(nodes), y)
    return model


def train(pages: DataFrame, max_pages: int = 500) -> PageModel:
    """Fit with text blocks of at most ``max_pages`` rows of ``pages`` (page_id, html), chosen by a hash of their id."""
    ids = pages.select("page_id").orderBy(F.xxhash64(F.lit("sample"), "page_id"), "page_id").limit(max_pages)

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for page in batch["html"]:
                nodes = Nodes()
                parse(page, nodes)
                # A block's first 2,000 characters are enough for a layout.
                yield pd.DataFrame({"text": [t[:2000] for t in nodes.text if t][:50]}, dtype=object)

    # At most max_pages ids are broadcast.
    rows = pages.select("page_id", "html").join(F.broadcast(ids), "page_id").select("html").mapInPandas(blocks, "text string")
    return fit(sorted(r[0] for r in rows.collect()))


def extract_text(pages: DataFrame, model: PageModel) -> DataFrame:
    """page_id, url and text of every row of ``pages`` (page_id, url, html); text is empty where a page has none."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.iloc[at : at + 200]
                yield pd.DataFrame({"page_id": part["page_id"], "url": part["url"], "text": model.extract(part["html"])})

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInPandas(scan, "page_id long, url string, text string")
