"""Extract the main text of web pages: keep the article, leave out everything around it.

A page is read into a tree of elements.  Boosted trees give each element the odds of being
part of the article from its own and its ancestors' attribute tokens, its text and link
density, its depth and its place among its siblings.  The elements to keep are then chosen
together: an element can only stay if its parent stays, and the choice with the best total
odds wins, so an article is never kept inside a dropped sidebar.

The trees are fitted on generated page layouts whose parts are known, so no page has to be
labelled by hand.

Results by case: null and empty pages, and pages without an article, give an empty text;
broken markup is read as browsers do in the common cases (open elements end with their
parent); a table without rows gives no rows; repeated rows are read one by one.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from campaignlens.llm.boosting import BoostedTrees, fit_trees
from campaignlens.tables import read_table

PAGES_AT_ONCE = 100
# A tag without an end is text; the pattern never goes back over what it has read, nor past the next tag's start.
TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/<>]*+)((?:\"[^\"]*\"|'[^']*'|[^'\"<>])*+)>|<[!?][^>]*(?:>|\Z)", re.S)
ATTRIBUTE = re.compile(r"(?:class|id|role|aria-label|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
SETTING = re.compile(r"([^\s=\"'/]++)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"']+))?")
NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe svg".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr br".split()
)
PARAGRAPH_ENDS = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
HOLDS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table"}, "th": {"table"}, "option": {"select"}}

# Attribute words of page parts; the names of the groups are only for reading.
TOKENS = {
    "article": "article content main post entry story body text prose blog page",
    "navigation": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toc tabs skip links",
    "frame": "header footer masthead banner top bottom logo copyright legal site",
    "side": "sidebar aside side rail widget related recommended popular trending more tags widgets",
    "advert": "ad ads advert adverts advertisement sponsor sponsored promo promotion banner outbrain",
    "notice": "cookie cookies consent notice gdpr alert popup modal overlay privacy message toast",
    "comment": "comment comments reply replies discussion disqus respond thread reader",
    "form": "form search newsletter subscribe signup login subscription register share sharing social follow",
}
WORDS = {word: i for i, words in enumerate(TOKENS.values()) for word in words.split()}
TAG_GROUPS = (
    "article main", "nav menu", "header", "footer", "aside", "form button select fieldset input dialog", "p blockquote pre",
    "h1 h2 h3 h4 h5 h6", "ul ol dl", "li dt dd", "table tr td th tbody thead caption", "div section body", "figure figcaption",
)
GROUP_OF = {tag: i for i, tags in enumerate(TAG_GROUPS) for tag in tags.split()}


@dataclass
class Element:
    """An element that starts a block, with the blocks of text and the elements it holds, in order."""

    tag: str
    tokens: list[int]
    parent: Element | None = None
    parts: list = field(default_factory=list)
    links: int = 0


def is_hidden(attributes: str) -> bool:
    """Whether an element has the attribute ``hidden`` or a style that does not show it."""
    lowered = attributes.lower()
    if "hidden" not in lowered and "none" not in lowered:
        return False
    return any(name == "hidden" or name == "style" and NOT_SHOWN.search(value) for name, value in SETTING.findall(lowered))


def after_element(html: str, tag: str, at: int) -> int | None:
    """Where the element that begins before ``at`` ends, or None if it does not."""
    depth = 1
    for m in re.compile(rf"<(/?){re.escape(tag)}(?=[\s/>])[^<>]*>", re.I).finditer(html, at):
        depth += -1 if m[1] else 1
        if not depth:
            return m.end()
    return None


def read_tree(html: str) -> Element:
    """The elements of a page that are shown; inline markup is dropped and its text joined to the block around it."""
    root = Element("html", [])
    here, text, at, linked = root, [], 0, False
    opened, endless = Counter(), set()

    def flush() -> None:
        block = " ".join("".join(text).split())
        if block:
            here.parts.append(block)
        text.clear()

    def add(raw: str) -> None:
        if raw:
            plain = unescape(raw) if "&" in raw else raw
            text.append(plain)
            if linked:
                here.links += len(plain.strip())

    def close(tags: frozenset | set, stop: frozenset | set) -> None:
        nonlocal here
        if not any(opened[tag] for tag in tags):
            return
        node = here
        while node.parent is not None and node.tag not in stop:
            if node.tag in tags:
                flush()
                while here is not node.parent:
                    opened[here.tag] -= 1
                    here = here.parent
                return
            node = node.parent

    while (m := TAG.search(html, at)) is not None:
        add(html[at : m.start()])
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if tag in RAW and not m[1]:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif tag == "br":
            text.append(" ")
        elif tag in INLINE and tag not in VOID and not m[1] and tag not in endless and is_hidden(m[3]):
            end = after_element(html, tag, at)
            if end is None:
                endless.add(tag)
            at = end or at
        elif tag == "a":
            linked = not m[1]
        elif tag in INLINE or tag in RAW:
            continue
        elif m[1]:
            close({tag}, {"table"} if tag not in ("table", "div", "body", "article", "main", "section", "html") else set())
        else:
            if tag in PARAGRAPH_ENDS:
                close({"p"}, PARAGRAPH_ENDS - {"p"})
            if tag in ENDS:
                close(ENDS[tag], HOLDS[tag])
            flush()
            linked = False
            if tag in VOID or tag in ("html", "head"):
                continue
            words = re.findall(r"[a-z]+", " ".join("".join(x) for x in ATTRIBUTE.findall(m[3])).lower()) if m[3] else []
            tokens = [WORDS[w] for w in words if w in WORDS]
            node = Element(tag, tokens, here)
            if tag == "body" or not is_hidden(m[3]):
                here.parts.append(node)
            here = node
            opened[tag] += 1
    add(html[at:])
    flush()
    return root


def in_page_order(root: Element) -> list[Element]:
    """All elements, each before those that it holds."""
    found, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        found.append(node)
        waiting += [x for x in reversed(node.parts) if isinstance(x, Element)]
    return found


def element_features(nodes: list[Element]) -> np.ndarray:
    """A row for each element, in page order."""
    place = {id(n): i for i, n in enumerate(nodes)}
    own, groups = len(TAG_GROUPS), len(TOKENS)
    size, links, blocks, count, stops = np.zeros((5, len(nodes)))
    tags, marks, depth, rank, among = np.zeros((len(nodes), own)), np.zeros((len(nodes), groups)), *np.zeros((3, len(nodes)))
    above_tags, above_marks = np.zeros_like(tags), np.zeros_like(marks)
    for i, node in enumerate(nodes):
        texts = [x for x in node.parts if isinstance(x, str)]
        size[i], blocks[i], links[i], count[i] = sum(map(len, texts)), len(texts), node.links, 1
        stops[i] = sum(x.count(".") + x.count(",") for x in texts)
        if node.tag in GROUP_OF:
            tags[i, GROUP_OF[node.tag]] = 1
        marks[i, node.tokens] = 1
        inner = [x for x in node.parts if isinstance(x, Element)]
        for k, child in enumerate(inner):
            rank[place[id(child)]], among[place[id(child)]] = k / len(inner), len(inner)
        if node.parent is not None:
            p = place[id(node.parent)]
            depth[i] = depth[p] + 1
            above_tags[i], above_marks[i] = np.maximum(above_tags[p], tags[p]), np.maximum(above_marks[p], marks[p])
    own_size = size.copy()
    for i in range(len(nodes) - 1, 0, -1):
        p = place[id(nodes[i].parent)]
        for values in (size, links, blocks, count, stops):
            values[p] += values[i]
    whole = max(size[0], 1)
    numbers = [
        np.log1p(size), np.log1p(own_size), size / whole, links / np.maximum(size, 1), size / count, size / np.maximum(blocks, 1),
        stops / np.maximum(size, 1) * 100, np.minimum(depth, 12), rank, np.minimum(among, 30),
    ]
    return np.column_stack([*numbers, tags, marks, above_tags, above_marks])


def choose_elements(nodes: list[Element], odds: np.ndarray) -> np.ndarray:
    """The elements to keep: the set with the largest total odds in which every parent is kept too."""
    place = {id(n): i for i, n in enumerate(nodes)}
    total = odds.copy()
    for i in range(len(nodes) - 1, 0, -1):
        total[place[id(nodes[i].parent)]] += max(total[i], 0)
    keep = total > 0
    for i in range(1, len(nodes)):
        keep[i] &= keep[place[id(nodes[i].parent)]]
    return keep


def generated_page(rng: random.Random) -> tuple[str, list[str]]:
    """A page of a random layout and the blocks of its article."""
    wanted: list[str] = []

    def words(low: int, high: int) -> str:
        made = ["".join(rng.choices("aeioulnrstdmchpg", k=rng.randint(2, 9))) for _ in range(rng.randint(low, high))]
        return " ".join(w + rng.choice([",", ".", "", "", "", "", ""]) for w in made).capitalize()

    def element(tag: str, inside: str, tokens: str = "", always: bool = False) -> str:
        named = f' {rng.choice(["class", "class", "id"])}="{rng.choice(tokens.split())}"' if tokens and (always or rng.random() < 0.8) else ""
        return f"<{tag}{named}>{inside}</{tag}>"

    def keep(text: str) -> str:
        wanted.append(" ".join(text.split()))
        return text

    def link_list(n: int) -> str:
        return element("ul", "".join(f"<li><a href='/x'>{words(1, 4)}</a></li>" for _ in range(n)))

    def part(tag: str, kind: str, inside: str) -> str:
        plain = rng.random() < 0.5
        return element("div" if plain else tag, inside, TOKENS[kind], always=plain)

    def around() -> list[str]:
        made = [
            part("nav", "navigation", link_list(rng.randint(3, 12))),
            part("header", "frame", rng.choice([words(1, 6), f"<h1>{words(1, 4)}</h1>", f"<p>{words(3, 12)}</p>"])),
            part("aside", "side", f"<h3>{words(1, 3)}</h3>" + rng.choice([link_list(5), f"<p>{words(5, 40)}</p>"])),
            part("div", "advert", rng.choice([words(3, 25), f"<p>{words(5, 40)}</p>", f"<a href='/y'>{words(2, 8)}</a>"])),
            part("div", "notice", f"<p>{words(6, 40)}</p><button>{words(1, 2)}</button>"),
            part("form", "form", f"<label>{words(1, 5)}</label><p>{words(2, 20)}</p><button>{words(1, 2)}</button>"),
        ]
        return [x for x in made if rng.random() < 0.6]

    def article_part() -> str:
        kind = rng.random()
        if kind < 0.65:
            return f"<p>{keep(words(*rng.choice([(1, 6), (8, 60), (40, 250)])))}</p>"
        if kind < 0.75:
            return element("h2", keep(words(1, 8)))
        if kind < 0.83:
            return element(rng.choice(["ul", "ol"]), "".join(f"<li>{keep(words(1, 25))}</li>" for _ in range(rng.randint(2, 6))))
        if kind < 0.88:
            return element("blockquote", f"<p>{keep(words(5, 50))}</p>")
        if kind < 0.92:
            return element("table", "".join(f"<tr><td>{keep(words(1, 4))}</td><td>{keep(words(1, 4))}</td></tr>" for _ in range(3)))
        if kind < 0.95:
            return element("div", keep(words(5, 80)))
        return rng.choice(around() or [""])

    lead = element("h1", keep(words(2, 12))) if rng.random() < 0.8 else ""
    article = lead + "".join(article_part() for _ in range(rng.choice([1, 2, 4, 8, 20, 40])))
    tag = rng.choice(["article", "article", "main", "div", "section"])
    article = element(tag, article, TOKENS["article"], always=tag in ("div", "section"))
    if rng.random() < 0.3:
        article = element(rng.choice(["div", "main"]), article + rng.choice([*around(), ""]), "content main page wrapper")
    comments = "".join(element("div", f"<p>{words(3, 60)}</p>", "comment reply") for _ in range(rng.randint(1, 6)))
    after = [part("section", "comment", f"<h3>{words(1, 3)}</h3>{comments}")] if rng.random() < 0.4 else []
    after += around() + [part("footer", "frame", rng.choice([words(3, 25), link_list(4)]))]
    return f"<html><body>{''.join(around())}{article}{''.join(after)}</body></html>", wanted


@cache
def element_model(pages: int = 700, seed: int = 4) -> BoostedTrees:
    """Trees fitted on generated pages: an element is wanted if it holds or is part of the article."""
    rng, rows, wanted = random.Random(seed), [], []
    for _ in range(pages):
        html, blocks = generated_page(rng)
        nodes, blocks = in_page_order(read_tree(html)), set(blocks)
        place, good = {id(n): i for i, n in enumerate(nodes)}, np.zeros(len(nodes))
        for i in range(len(nodes) - 1, -1, -1):
            good[i] = max(good[i], any(isinstance(x, str) and x in blocks for x in nodes[i].parts))
            if i and good[i]:
                good[place[id(nodes[i].parent)]] = 1
        rows.append(element_features(nodes))
        wanted.append(good)
    return fit_trees(np.concatenate(rows), np.concatenate(wanted), trees=80, depth=5)


def kept_blocks(nodes: list[Element], odds: np.ndarray) -> list[str]:
    """The text blocks of the elements to keep, in page order."""
    kept = {id(n) for n, k in zip(nodes, choose_elements(nodes, odds), strict=True) if k}
    found, waiting = [], [nodes[0]] if id(nodes[0]) in kept else []
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            found.append(part)
        elif id(part) in kept:
            waiting += reversed(part.parts)
    return found


def main_blocks(pages: list[str | None], model: BoostedTrees) -> list[list[str]]:
    """The blocks of each page's main text; the trees judge the elements of all pages at once."""
    trees = [in_page_order(read_tree(html or "")) for html in pages]
    if not trees:
        return []
    odds = model.log_odds(np.concatenate([element_features(nodes) for nodes in trees]))
    cuts = np.cumsum([len(nodes) for nodes in trees])[:-1]
    return [kept_blocks(nodes, part) for nodes, part in zip(trees, np.split(odds, cuts), strict=True)]


def extract_main_text(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", model: BoostedTrees | None = None
) -> DataFrame:
    """One row per page: its id and address, the main text with blank lines between blocks, and its length."""
    model = model or element_model()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for begin in range(0, batch.num_rows, PAGES_AT_ONCE):
                pages_here = batch.column(2).slice(begin, PAGES_AT_ONCE).to_pylist()
                texts += ["\n\n".join(found) for found in main_blocks(pages_here, model)]
            columns = [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [id_col, url_col, "text", "n_chars"])

    kinds = [pages.schema[c].dataType.simpleString() for c in (id_col, url_col)]
    schema = f"`{id_col}` {kinds[0]}, `{url_col}` {kinds[1]}, text string, n_chars long"
    return pages.select(id_col, url_col, html_col).mapInArrow(extract, schema)


def run_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of a folder."""
    return extract_main_text(read_table(spark, folder, "pages"))
