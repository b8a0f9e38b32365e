"""Main text of web pages, chosen node by node.

Boosted trees score every block of a page's element tree from its shape: text and
link density of the subtree, words in its attributes, depth and siblings. Decoding
is hierarchical: a block can only be kept if its parent is, and dropping one drops
all below it, so the best consistent choice for the whole tree is taken.

The trees are fitted on pages composed here from common layouts, whose main text is
therefore known. No labelled pages are needed and the fit takes the same time for
any number of pages.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import cache, partial
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from eventide.llm.boosting import BoostedTrees
from eventide.llm.common import column_type
from eventide.session import ship_code
from eventide.sources.tables import read_table

#: Elements whose content is never text of the page.
HIDDEN = "script|style|template|noscript|title|textarea|select|svg|iframe|object"
#: What follows a tag's name. It ends before the next tag, so an unclosed one is read once.
REST = r"""(?:[^<>"']++|"[^"]*"|'[^']*')*+"""
TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<({HIDDEN})\b{REST}>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][^\s/<>]*)({REST})>"""
    r"|<(/?)([a-zA-Z][^\s/<>]*)([^<>]*)>|<[!?/][^<>]*>", re.S | re.I)
ATTRIBUTES = re.compile(r"""\b(?:class|id|role|aria-label|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Kinds of blocks, by the number the trees see.
KINDS = {tag: kind for kind, tags in enumerate((
    "div section center table tbody thead tfoot tr details", "html body", "article main", "h1 h2 h3 h4 h5 h6 hgroup",
    "p pre blockquote figcaption td th dd dt address figure summary", "ul ol li dl dir",
    "nav footer aside form menu fieldset dialog button label", "header")) for tag in tags.split()}
#: Blocks that are never part of an article.
NEVER = frozenset("nav footer aside form menu dialog button".split())
MAIN_WORDS = frozenset("article articlebody content main post entry story body text prose page".split())
SIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner sponsor sponsored promo menu nav navigation navbar breadcrumb breadcrumbs "
    "sidebar aside widget header masthead footer foot copyright legal comment comments reply replies discussion disqus cookie "
    "cookies consent notice gdpr alert popup modal overlay newsletter subscribe signup login search form share sharing social "
    "related recommended more tags pagination pager toolbar meta".split())
PAGES_TO_FIT = 500


def parse(html: str) -> tuple[list[list], list[tuple[int, int, str]]]:
    """Blocks as ``[parent, kind, main words, side words, tag, own text, link text, stops]`` in page order,
    and pieces of text as ``(block, paragraph, text)``."""
    nodes: list[list] = [[-1, 1, 0, 0, "", 0, 0, 0]]
    pieces: list[tuple[int, int, str]] = []
    stack: list[tuple[str, int]] = [("", 0)]
    links = paragraph = at = 0

    def add(text: str) -> None:
        text = unescape(text)
        size = len(text.strip())
        node = nodes[stack[-1][1]]
        node[5] += size
        node[6] += size if links else 0
        node[7] += text.count(". ") + text.count(".") + text.count(",") if size else 0
        pieces.append((stack[-1][1], paragraph, text))

    def close(depth: int) -> None:
        nonlocal links
        links -= sum(tag == "a" for tag, _ in stack[depth:])
        del stack[depth:]

    for token in TOKEN.finditer(html):
        if token.start() > at:
            add(html[at:token.start()])
        at = token.end()
        tag = (token[3] or token[6] or "").lower()
        if not tag:
            continue
        block = tag in KINDS
        if token[2] or token[5]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == tag:
                    close(depth)
                    break
                if not block and stack[depth][0] in KINDS:
                    break
            paragraph += block
            continue
        if tag in VOID:
            if tag == "br":
                pieces.append((stack[-1][1], paragraph, " "))
            paragraph += tag == "hr"
            continue
        if block:
            paragraph += 1
            ends = {"li": ("li",), "dd": ("dd", "dt"), "dt": ("dd", "dt"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th")}
            for depth in range(len(stack) - 1, 0, -1):
                above = stack[depth][0]
                if above == "p" or above in ends.get(tag, ()):
                    close(depth)
                    break
                if above in KINDS:
                    break
        words = [w for found in ATTRIBUTES.findall(token[4] or token[7] or "") for w in re.split(r"[^a-z]+", re.sub(
            r"([a-z])([A-Z])", r"\1 \2", found).lower())] if token[4] or token[7] else ()
        side = sum(w in SIDE_WORDS for w in words)
        if block or side:
            nodes.append([stack[-1][1], KINDS.get(tag, 0), sum(w in MAIN_WORDS for w in words), side, tag, 0, 0, 0])
            stack.append((tag, len(nodes) - 1))
        else:
            stack.append((tag, stack[-1][1]))
        links += tag == "a"
    if at < len(html):
        add(html[at:])
    return nodes, pieces


def shape(nodes: list[list]) -> np.ndarray:
    """One row of features per block."""
    n = len(nodes)
    parent = np.array([x[0] for x in nodes])
    own = np.array([[x[5], x[6], x[7], 1] for x in nodes], float)
    depth, before, sibling = np.zeros(n), np.zeros(n), np.zeros(n)
    passed = np.cumsum(own[:, 0]) - own[:, 0]
    children = np.zeros(n)
    for i in range(1, n):
        p = parent[i]
        depth[i], sibling[i] = depth[p] + 1, children[p]
        children[p] += 1
    total = own.copy()
    for i in range(n - 1, 0, -1):
        total[parent[i]] += total[i]
    up = np.maximum(parent, 0)
    text, page = total[:, 0], max(total[0, 0], 1)
    return np.stack([
        [x[1] for x in nodes], [x[2] for x in nodes], [x[3] for x in nodes], np.log1p(text), text / page,
        total[:, 1] / np.maximum(text, 1), text / total[:, 3], depth, children[up], sibling / np.maximum(children[up], 1),
        text / np.maximum(text[up], 1), total[:, 2] / np.maximum(text, 1), passed / page, np.log1p(own[:, 0])], 1)


def decode(nodes: list[list], margins: np.ndarray) -> np.ndarray:
    """The best choice in which every kept block has a kept parent."""
    margins = np.clip(margins, -6, 6).tolist()
    keep, drop = margins[:], [-m for m in margins]
    for i in range(len(nodes) - 1, 0, -1):
        if nodes[i][4] in NEVER:
            keep[i] = -np.inf
        keep[nodes[i][0]] += max(keep[i], drop[i])
        drop[nodes[i][0]] += drop[i]
    kept = np.zeros(len(nodes), bool)
    kept[0] = True
    for i in range(1, len(nodes)):
        kept[i] = kept[nodes[i][0]] and keep[i] > drop[i]
    return kept


def _layout(draw: random.Random, pool: list[str]) -> list[tuple[str, bool]]:
    """A page as pieces of markup, each with whether its text belongs to the article."""
    def words(low: int, high: int) -> str:
        return " ".join(draw.choices(pool, k=draw.randint(low, high)))

    def sentences(low: int, high: int) -> str:
        return " ".join(words(draw.choice((1, 4)), 18).capitalize() + draw.choice((".", ".", "?", ", " + words(2, 8) + ".")) for _ in range(draw.randint(low, high)))

    def links(n: int) -> str:
        return "<ul>" + "".join(f'<li><a href="#">{words(1, 4)}</a></li>' for _ in range(n)) + "</ul>"

    def side(names: str) -> str:
        attribute = draw.choice(("class", "id"))
        inside = draw.choice((sentences(1, 3), f"<p>{sentences(1, 5)}</p>", links(draw.randint(2, 12)),
                              f"<h3>{words(1, 3)}</h3>{links(draw.randint(2, 8))}",
                              "".join(f"<div><b>{words(1, 2)}</b><p>{sentences(1, 4)}</p></div>" for _ in range(draw.randint(1, 6)))))
        return f'<div {attribute}="{draw.choice(names.split())}">{inside}</div>'

    def paragraphs(low: int, high: int) -> Iterator[tuple[str, bool]]:
        for _ in range(draw.randint(low, high)):
            kind = draw.random()
            if kind < 0.08:
                yield f"<h2>{words(1, 7)}</h2>", True
            elif kind < 0.14:
                yield "<ul>" + "".join(f"<li>{words(2, 20)}</li>" for _ in range(draw.randint(2, 6))) + "</ul>", True
            elif kind < 0.2:
                yield f"<blockquote>{sentences(1, 3)}</blockquote>", True
            elif kind < 0.28:
                yield side("ad advert promo related share newsletter sponsored"), False
            else:
                yield f"<p>{sentences(1, draw.choice((1, 1, 4, 12)))}</p>", True

    top = [(f"<nav>{links(draw.randint(3, 10))}</nav>", False), (f"<header><a>{words(1, 3)}</a></header>", False),
           (side("menu navbar header masthead breadcrumb"), False), (side("ad banner cookie-notice consent alert"), False)]
    end = [(f"<footer>{sentences(1, 3)}</footer>", False), (side("footer copyright legal related"), False),
           (side("comments comment-list discussion"), False), (f"<aside>{sentences(1, 4)}{links(3)}</aside>", False),
           (f"<form>{words(1, 6)}<button>{words(1, 2)}</button></form>", False), (side("sidebar widget newsletter"), False)]
    tag = draw.choice(("article", "article", "article", "main", "section", 'div class="content"', 'div id="main"', 'div class="post"', "div"))
    body = [(f"<{tag}>", True), (f"<h1>{words(2, 12)}</h1>", True), *paragraphs(1, draw.choice((1, 2, 14)))]
    if draw.random() < 0.15:
        # A few words that say what the heading says.
        heading = words(1, 3)
        body[1:] = [(f"<h1>{heading}</h1>", True), (f"<p>{heading}</p>", True)]
    if draw.random() < 0.25:
        body.append((side("comments share tags related"), False))
    body.append((f"</{tag.split()[0]}>", True))
    wrap = draw.random() < 0.3
    chosen = [x for x in top if draw.random() < 0.5] + [("<div>", True)] * wrap + body
    return chosen + [("</div>", True)] * wrap + [x for x in end if draw.random() < 0.5]


@cache
def fitted() -> BoostedTrees:
    """Trees fitted on composed pages; the same on every call."""
    draw, rows, labels = random.Random(7), [], []
    pool = ["".join(draw.choices("aeinorstlu", k=draw.randint(2, 9))) for _ in range(2000)]
    for _ in range(PAGES_TO_FIT):
        parts = [("<html><body>", True), *_layout(draw, pool)]
        nodes, _ = parse("".join(text for text, _ in parts))
        wanted = [True]
        for text, main in parts:
            wanted += [main] * (len(parse(text)[0]) - 1)
        rows.append(shape(nodes))
        labels += wanted
    return BoostedTrees().fit(np.concatenate(rows), np.array(labels, float))


def main_text(pages: list[str], trees: BoostedTrees) -> list[str]:
    parsed = [parse(html) for html in pages]
    margins = trees.margins(np.concatenate([shape(nodes) for nodes, _ in parsed]))
    texts, first = [], 0
    for nodes, pieces in parsed:
        kept = decode(nodes, margins[first:first + len(nodes)]).tolist()
        first += len(nodes)
        blocks: dict[int, list[str]] = {}
        for node, paragraph, text in pieces:
            if kept[node]:
                blocks.setdefault(paragraph, []).append(text)
        lines = (" ".join("".join(parts).split()) for parts in blocks.values())
        texts.append("\n".join(line for line in lines if line))
    return texts


def extract(pages: DataFrame, keys: list[str], html_col: str = "html") -> DataFrame:
    """The columns in ``keys`` and ``text`` for every row.

    Character references are decoded, white space inside a block becomes one space and
    blocks are joined by a line feed in page order. Null and empty pages, and pages
    without main text, give an empty text.
    """
    spark = pages.sparkSession
    ship_code(spark)
    shared = spark.sparkContext.broadcast(fitted())
    schema = ", ".join(f"`{k}` {column_type(pages, k)}" for k in keys)
    return pages.select(*keys, html_col).mapInArrow(partial(_extract, shared=shared), f"{schema}, text string")


def _extract(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, batch.num_rows, 200):
            part = batch.slice(i, 200)
            html = [x.as_py() or "" for x in part.column(part.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(main_text(html, shared.value), pa.string())],
                                             [*part.schema.names[:-1], "text"])


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all pages and its length in code points."""
    return extract(read_table(spark, data_dir, "pages"), ["page_id", "url"]).selectExpr(
        "page_id", "url", "text", "cast(length(text) as long) n_chars")
