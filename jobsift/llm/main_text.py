"""Main text of web pages: blocks of text labelled by a minimum cut.

A page is split into blocks.  What it costs to call a block content or boilerplate comes from
a classifier of its text (length, links, kind of element) and from what the elements around
it say.  Neighbouring blocks, and blocks of one parent element, are tied together by edges,
weaker the further apart they stand in the document tree.  The minimum cut labels all
blocks at once, so that unclear ones go with those around them.

The classifier is fitted on pages of the same collection: blocks inside elements such as
``article`` or ``nav`` are its examples, and it judges blocks where no element tells.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from html import unescape
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from jobsift.llm import arrow_text
from jobsift.llm.min_cut import minimum_cut
from jobsift.session import ship_package

# A quote opens a value only after an equals sign; elsewhere a tag ends at the next ">".
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+)>|([^<]++|<)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""(?:^|\s)(class|id|role|hidden|aria-hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
_NAME = re.compile(r"[^\s\"']+")
_WORD = re.compile(r"[a-z]+")

#: Elements that never hold text of the page. Without an end tag, those of the first kind take up the rest of it.
_RAW = frozenset(["script", "style", "textarea", "title", "iframe"])
UNSEEN = _RAW | {"noscript", "template", "select", "datalist", "button", "svg", "object"}
_EMPTY = frozenset(["area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"])
#: Elements inside a line of text; all others begin and end a block.
_INLINE = frozenset(
    """a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span
    strike strong sub sup time tt u var wbr""".split()
)
#: What an element says about the text inside it: above 0 content, below 0 boilerplate.
ELEMENT_SCORES = {
    "article": 3.0,
    "main": 3.0,
    "nav": -9.0,
    "footer": -9.0,
    "aside": -9.0,
    "form": -9.0,
    "menu": -9.0,
    "dialog": -9.0,
    "header": -3.0,
}
#: Words in a class, id or role that mark boilerplate, and their score.
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments contentinfo
    cookie cookies consent copyright disqus footer gdpr hidden masthead menu modal nav navbar navigation newsletter notice
    notices popup promo promoted promotion recommended related replies reply respond share sharing sidebar signup social
    sponsor sponsored subscribe subscription toolbar widget""".split()
)
BOILERPLATE_SCORE = -9.0
CONTENT_WORDS = frozenset("article body content entry main post story text".split())
CONTENT_SCORE = 1.0
#: Names such as ``has-sidebar`` or ``comments-open`` tell what a page has, not what an element is.
_STATES = frozenset("has with without no is show hide open opened closed enabled disabled on off left right".split())
#: Edge weights: neighbouring blocks (divided by their distance in the tree), and blocks of one parent.
NEIGHBOUR, SIBLING = 2.0, 1.0

#: Pages that the classifier is fitted on, at most.
FITTED_PAGES = 400
#: Features of a block: always 1, its length, a sentence's end, share of link text, paragraph, heading, list item.
#: These weights hold where a collection has no examples to fit them on.
START_WEIGHTS = (-1.0, 0.5, 1.0, -5.0, 1.0, 0.5, 0.3)
#: Elements that hold a whole text, whatever their names say.
_WHOLE = frozenset(["html", "body", "article", "main"])
_PARAGRAPHS, _HEADINGS = frozenset(["p", "blockquote", "pre"]), frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])


def _marks_boilerplate(value: str) -> bool:
    """Whether one of the names in a class, id or role stands for boilerplate."""
    for name in _NAME.findall(value):
        words = set(_WORD.findall(re.sub(r"(?<=[a-z])(?=[A-Z])", " ", name).lower()))
        if words & BOILERPLATE_WORDS and not words & _STATES:
            return True
    return False


class Blocks:
    """Reads the tokens of a page into blocks with their scores and edges."""

    def __init__(self) -> None:
        self.texts: list[str] = []
        self.features: list[tuple[float, ...]] = []
        self.around: list[float] = []  # what the elements say
        self.edges: list[tuple[int, int, float]] = []
        self.parts: list[str] = []
        self.linked = 0
        self.open: list[tuple[str, float, int]] = [("", 0.0, 0)]  # name, score so far, number
        self.counts: dict[str, int] = {}
        self.made = 0
        self.lowest = 0
        self.last_of: dict[int, int] = {}
        self.depth = 0

    def start(self, name: str, attributes: str) -> None:
        if name == "p" and self.open[-1][0] == "p" or name == "li" and self.open[-1][0] == "li":
            self.end(name)
        score = self.open[-1][1] + ELEMENT_SCORES.get(name, 0.0)
        if name == "header" and self.counts.get("article"):
            score += 2.0  # the heading of an article rather than of the page
        if attributes:
            for key, value in _ATTRIBUTE.findall(attributes):
                if key.lower() == "hidden" or key.lower() == "aria-hidden" and "true" in value.lower():
                    score += BOILERPLATE_SCORE
                elif name in _WHOLE:
                    continue
                elif _marks_boilerplate(value):
                    score += BOILERPLATE_SCORE
                elif CONTENT_WORDS.intersection(_WORD.findall(value.lower())):
                    score += CONTENT_SCORE
        self.made += 1
        self.open.append((name, score, self.made))
        self.counts[name] = self.counts.get(name, 0) + 1

    def end(self, name: str) -> None:
        if not self.counts.get(name):
            return
        while True:
            closed = self.open.pop()[0]
            self.counts[closed] -= 1
            if closed == name:
                break
        self.lowest = min(self.lowest, len(self.open))

    def close_block(self) -> None:
        text = " ".join(unescape("".join(self.parts)).split()) if self.parts else ""
        if text:
            _, around, parent = self.open[-1]
            name = self.open[-1][0]
            self.features.append(
                (
                    1.0, min(math.log2(text.count(" ") + 1), 6.0), float(text[-1] in ".!?…:;\"”»"), self.linked / len(text),
                    float(name in _PARAGRAPHS), float(name in _HEADINGS), float(name == "li"),
                )
            )
            here = len(self.texts)
            if here:
                apart = self.depth + len(self.open) - 2 * self.lowest
                self.edges.append((here - 1, here, NEIGHBOUR / (1 + max(apart, 0))))
            if parent in self.last_of:
                self.edges.append((self.last_of[parent], here, SIBLING))
            self.last_of[parent] = here
            self.texts.append(text)
            self.around.append(around)
            self.depth = self.lowest = len(self.open)
        self.parts, self.linked = [], 0


def _end_of(html: str, name: str, at: int) -> int | None:
    """Where the unseen element that began before ``at`` ends, or None."""
    depth = 1
    for tag in re.compile(rf"<(/?){name}(?=[\s/>])[^>]*>", re.I).finditer(html, at):
        depth = 0 if name in _RAW and tag[1] else depth - 1 if tag[1] else depth + (name not in _RAW)
        if not depth:
            return tag.end()
    return None


def read_blocks(html: str) -> Blocks:
    """The blocks of text of a page."""
    page, at, endless = Blocks(), 0, set()
    while token := _TOKEN.match(html, at):
        at = token.end()
        closing, name, attributes, text = token.groups()
        if text is not None:
            if text == "<" and re.match(r"/?[a-zA-Z]", html[at : at + 2]):
                break  # a tag that the end of the page cuts off
            page.parts.append(text)
            if page.counts.get("a"):
                page.linked += len(text)
            continue
        if name is None:
            continue
        name = name.lower()
        if name in UNSEEN:
            if not closing and name not in endless and not attributes.endswith("/"):
                end = _end_of(html, name, at)
                if end is None:
                    endless.add(name)
                at = end or (len(html) if name in _RAW else at)
            continue
        if name == "br":
            page.parts.append(" ")
        if name not in _INLINE:
            page.close_block()
        if name in _EMPTY:
            continue
        if closing:
            page.end(name)
        else:
            page.start(name, attributes)
    page.close_block()
    return page


def main_text(html: str, weights: Sequence[float] = START_WEIGHTS) -> str:
    """The page's content blocks in order, one a line."""
    page = read_blocks(html)
    gains = [around + sum(map(mul, weights, features)) for around, features in zip(page.around, page.features, strict=True)]
    labels = minimum_cut(gains, page.edges)
    return "\n".join(text for text, content in zip(page.texts, labels, strict=True) if content)


def fit_weights(
    features: np.ndarray, content: np.ndarray, times: np.ndarray, rounds: int = 300, hold: float = 0.02
) -> tuple[float, ...]:
    """Logistic regression of examples that occurred ``times`` times, by gradient ascent.

    Both labels weigh the same, and ``hold`` ties the weights to the start weights.
    """
    start = np.array(START_WEIGHTS)
    weights = start.copy()
    if content.all() or not content.any():
        return START_WEIGHTS
    share = times * np.where(content, 0.5 / times[content].sum(), 0.5 / times[~content].sum())
    for _ in range(rounds):
        missed = content - 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        weights += 0.3 * (features.T @ (share * missed) - hold * (weights - start))
    return tuple(weights.tolist())


def fit_on_pages(pages: DataFrame, key: str = "page_id", html: str = "html", n: int = FITTED_PAGES) -> tuple[float, ...]:
    """Weights of the block classifier, fitted on at most ``n`` pages, chosen by a hash of their key.

    The examples are the blocks whose elements tell what they are.  Only their features reach the driver.
    """
    ship_package(pages.sparkSession)

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in arrow_text.slices(batches):
            read = [read_blocks(page or "") for page in rows.column("text").to_pylist()]
            told = [(x, around > 0) for page in read for x, around in zip(page.features, page.around, strict=True) if abs(around) >= 2]
            yield pa.record_batch(
                [pa.array([x for x, _ in told], pa.list_(pa.float64())), pa.array([x for _, x in told], pa.bool_())], ["features", "content"]
            )

    chosen = pages.select(pages[key].alias("key"), pages[html].alias("text")).orderBy(F.xxhash64("key"), "key").limit(n)
    told = chosen.select("text").mapInArrow(examples, "features array<double>, content boolean")
    told = sorted(told.groupBy("features", "content").count().collect())
    if not told:
        return START_WEIGHTS
    return fit_weights(*(np.array([r[i] for r in told]) for i in range(3)))


def extract_main_text(
    pages: DataFrame, key: str = "page_id", html: str = "html", keep: Sequence[str] = (), weights: Sequence[float] = START_WEIGHTS
) -> DataFrame:
    """Main text of every whole page: ``key``, the columns to ``keep``, and ``text``.

    Character references are decoded and white space inside a block becomes one
    space.  A null or empty page, or one without content, has the empty text.
    Repeated rows are read each, and other columns are ignored.  ``weights`` are those of the
    block classifier; see ``fit_on_pages``.
    """
    ship_package(pages.sparkSession)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in arrow_text.slices(batches):
            texts = [main_text(page or "", weights) for page in rows.column("text").to_pylist()]
            yield pa.record_batch([rows.column("row"), pa.array(texts, pa.string())], ["row", "text"])

    kept = F.struct(*(pages[name] for name in (key, *keep)))
    rows = pages.select(kept.alias("row"), pages[html].alias("text"))
    read = rows.mapInArrow(extract, StructType([rows.schema["row"], StructField("text", StringType())]))
    return read.select("row.*", "text")
