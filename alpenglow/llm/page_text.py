"""Main text of web pages, with the boilerplate of each host found by repeated runs of words.

A page becomes a sequence of text blocks with the kind of place each stands in.  A run is the words
of a whole sentence; one of few words takes in its neighbours, once those after and once those
before it.  Runs are counted over all pages of a host, however many these are, and blocks whose
runs all stand on several distinct pages are boilerplate, inside ``<article>`` and ``<main>`` too.
Shorter runs would not do: on a large host ordinary phrases occur on several pages.  Only where
such blocks make up most of the words there, the article itself is a copy and stays whole; menus,
forms, adverts, comments and the like are recognised by their markup wherever they stand.  What
stays is joined in page order.

Null or empty HTML gives an empty text.  Pages without a URL share one host.  Pages of the same
words are extracted alike and count as one distinct page.  An empty table gives no rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alpenglow.llm.bitmaps import has_bit, id_bit, id_bitmap, sliced
from alpenglow.llm.words import blocks, mix, powers, words
from alpenglow.runtime import cut_lineage, scratch_tables

MIN_RUN = 4
MIN_PAGES = 3
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe|object|select)\b"
    r".*?(?:</\1\s*>|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>",
    re.S | re.I)
# Behind the end of a sentence, and around signs that stand alone, as in "Company · Imprint | Terms".
SENTENCE_SPLIT = re.compile(r"(?<=[.!?])\s+|\s+[^\w\s]+\s+")
BREAKING = frozenset(
    "address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody "
    "tfoot thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
SIDE_TAGS = frozenset("nav footer aside form head button dialog menu".split())
MAIN_TAGS = frozenset(("article", "main"))
SIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs byline comment comments "
    "consent cookie cookies disqus footer header menu modal nav navbar navigation newsletter "
    "notice notices pagination popup promo promoted related replies respond share sharing sidebar "
    "signup skip social sponsor sponsored subscribe toolbar widget".split())
SIDE_ROLES = frozenset("navigation banner contentinfo complementary search form alert".split())
ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+))?")
CLOSED_BY = {"p": BREAKING, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"},
             "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
SIDE, PLAIN, MAIN, WRAPPED = range(4)


def place_of(tag: str, attributes: str, inside_main: bool) -> int:
    """Does an element hold page furniture (by its kind, or by class or id alone) or content?"""
    if tag in SIDE_TAGS or (tag == "header" and not inside_main):
        return SIDE
    if tag in MAIN_TAGS:
        return MAIN
    if not attributes or tag in ("body", "html"):
        return PLAIN
    place = PLAIN
    for name, value in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'").lower()
        if name == "hidden" or (name == "aria-hidden" and value == "true"):
            return SIDE
        if name == "role" and value in SIDE_ROLES:
            return SIDE
        if name in ("class", "id") and not SIDE_NAMES.isdisjoint(re.split(r"[^a-z0-9]+", value)):
            place = WRAPPED
    return place


def page_blocks(html: str) -> list[tuple[str, int]]:
    """Text blocks of a page in order, each with its place: side, plain or main.

    A class or id such as ``with-sidebar`` may also name the layout around the content, so
    ``<article>`` and ``<main>`` count inside such wrappers too.  Of several articles those with
    the fewest wrappers around are the content; comments and teasers stand deeper.
    """
    out: list[tuple[str, int, int]] = []
    parts: list[str] = []
    stack: list[tuple[str, int, int]] = []
    place, wrappers = PLAIN, 0

    def close_block() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            in_article = place == MAIN and any(entry[0] == "article" for entry in stack)
            out.append((text, place, wrappers if in_article else -1))
        parts.clear()

    def leave(depth: int) -> None:
        nonlocal place, wrappers
        if any(entry[0] in BREAKING for entry in stack[depth:]):
            close_block()
        _, place, wrappers = stack[depth]
        del stack[depth:]

    end = 0
    for found in TOKEN.finditer(html):
        parts.append(html[end:found.start()])
        end = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        if found[2]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), -1)
            if depth >= 0:
                leave(depth)
            continue
        while stack and tag in CLOSED_BY.get(stack[-1][0], ()):
            leave(len(stack) - 1)
        if tag in BREAKING:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == "p"), -1)
            if depth >= 0 and not any(entry[0] in BREAKING for entry in stack[depth + 1:]):
                leave(depth)
            close_block()
        elif tag in ("br", "td", "th"):
            parts.append(" ")
        if tag not in VOID:
            inside_main = any(entry[0] in MAIN_TAGS for entry in stack)
            stack.append((tag, place, wrappers))
            if place != SIDE:
                found_place = place_of(tag, found[4], inside_main)
                wrappers += found_place == WRAPPED
                if found_place != PLAIN:
                    place = found_place
    parts.append(html[end:])
    close_block()
    fewest = min((depth for _, _, depth in out if depth >= 0), default=0)
    return [(text, SIDE if at == WRAPPED or depth > fewest else at) for text, at, depth in out]


class Runs(NamedTuple):
    """Sentences of some pages: page, block, number of words, and the runs that reach ahead and behind.

    Blocks are numbered over all pages.  A run is 0 where the page has too few words for one.
    ``content`` stands for the words of the whole page.
    """

    page: np.ndarray
    block: np.ndarray
    size: np.ndarray
    ahead: np.ndarray
    behind: np.ndarray
    content: np.ndarray


def sentence_runs(pages: list[list[tuple[str, int]]], hosts: np.ndarray | None = None) -> Runs:
    """Hash the runs of every sentence; equal runs of different ``hosts`` (one per page) differ."""
    cut = [SENTENCE_SPLIT.split(text) for p in pages for text, _ in p]
    block = np.repeat(np.arange(len(cut)), [len(c) for c in cut])
    if not len(block):
        none = np.zeros(0, np.uint64)
        return Runs(block, block, block, none, none, none)
    page = np.repeat(np.arange(len(pages)), [len(p) for p in pages])[block]
    found = [words(b) for b in blocks(pa.array([text for c in cut for text in c], pa.string()))]
    size, tokens = (np.concatenate([getattr(w, name) for w in found]) for name in ("count", "hash"))
    up, down = powers(len(tokens) + 1)
    sums = np.r_[np.uint64(0), np.cumsum(tokens * up[:len(tokens)], dtype=np.uint64)]
    ends = np.cumsum(size)
    starts = ends - size
    seed = np.zeros(len(page), np.uint64) if hosts is None else hosts[page]

    def run(first: np.ndarray, last: np.ndarray) -> np.ndarray:
        inside = (first >= 0) & (last < len(page))
        first, last = np.maximum(first, 0), np.minimum(last, len(page) - 1)
        low = starts[first]
        value = mix(mix((sums[ends[last]] - sums[low]) * down[low]) + seed)
        return np.where(inside & (page[first] == page[last]), value, np.uint64(0))

    own = np.arange(len(page))
    return Runs(page, block, size, run(own, np.searchsorted(ends, starts + MIN_RUN)),
                run(np.searchsorted(starts, ends - MIN_RUN, side="right") - 1, own),
                run(np.searchsorted(page, page), np.searchsorted(page, page, side="right") - 1))


def candidates(pages: list[list[tuple[str, int]]]) -> np.ndarray:
    """Which blocks may be content: those in an article where the page has one, else plain ones."""
    wanted = [MAIN if any(place == MAIN for _, place in p) else PLAIN for p in pages]
    return np.array([place == want for p, want in zip(pages, wanted) for _, place in p], bool)


def main_texts(pages: list[list[tuple[str, int]]], hosts: np.ndarray | None = None,
               repeated: np.ndarray | None = None) -> list[str]:
    """Join what is left of each page once boilerplate is gone.

    ``repeated`` lists the runs that several pages of a host share; without it the pages given are
    all of one host, and the runs are counted over them.
    """
    runs = sentence_runs(pages, hosts)
    if repeated is None:
        seen = np.unique(np.column_stack([np.r_[runs.ahead, runs.behind], np.tile(runs.content, 2)]), axis=0)
        values, n_pages = np.unique(seen[:, 0], return_counts=True)
        repeated = values[(n_pages >= MIN_PAGES) & (values != 0)]
    flat = [(i, text, place) for i, p in enumerate(pages) for text, place in p]
    bare = ~(np.isin(runs.ahead, repeated) | np.isin(runs.behind, repeated))
    common = np.bincount(runs.block, bare, len(flat)) == 0
    size = np.bincount(runs.block, runs.size, len(flat))
    page = np.array([i for i, _, _ in flat], int)
    in_main = np.array([place == MAIN for _, _, place in flat], bool)
    balance = np.bincount(page, np.where(common, size, -size) * in_main, len(pages))
    kept = candidates(pages) & (~common | (in_main & (balance[page] > 0)))
    out: list[list[str]] = [[] for _ in pages]
    for i in np.flatnonzero(kept):
        out[page[i]].append(flat[i][1])
    return ["\n".join(parts) for parts in out]


def parsed(html: pa.Array) -> list[list[tuple[str, int]]]:
    return [page_blocks(h) if h else [] for h in html.to_pylist()]


def run_table(pages: DataFrame) -> DataFrame:
    """The runs of all sentences of ``host, page, html``: ``run, content, page, asked``.

    ``asked`` marks runs of blocks that may be content; only those need an answer.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            blocks_of = parsed(batch.column(2))
            runs = sentence_runs(blocks_of, batch.column(0).to_numpy().view(np.uint64))
            page, asked = batch.column(1).to_numpy()[runs.page], candidates(blocks_of)[runs.block]
            longer = runs.behind != runs.ahead
            for run, some in ((runs.ahead, runs.ahead != 0), (runs.behind, longer & (runs.behind != 0))):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(run[some].view(np.int64)), pa.array(runs.content[some].view(np.int64)),
                     pa.array(page[some]), pa.array(asked[some])], ["run", "content", "page", "asked"])

    return pages.select("host", "page", "html").mapInArrow(
        find, "run long, content long, page long, asked boolean")


def repeated_runs(pages: DataFrame) -> DataFrame:
    """``page, runs``: the runs of a page's possible content that several pages of its host share.

    A bitmap of the shared runs keeps most others from being sent to the join that decides.
    """
    with scratch_tables(pages.sparkSession) as keep:
        runs = cut_lineage(run_table(pages))
        shared = cut_lineage(runs.groupBy("run").agg(F.count_distinct("content").alias("pages")).filter(
            F.col("pages") >= MIN_PAGES).select("run"))
        bitmap = id_bitmap(shared, "run")

        def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(has_bit(bitmap, batch.column(2).to_numpy()))).select(["run", "page"])

        asked = runs.filter("asked").select("run", "page", id_bit("run").alias("bit")).mapInArrow(
            likely, "run long, page long")
        return keep(asked.join(shared, "run").groupBy("page").agg(F.collect_set("run").alias("runs")))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id, url, text, n_chars`` for every page of ``page_id, url, html``."""
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", "html", F.xxhash64(host).alias("host"))
    pages = pages.withColumn("page", F.xxhash64("host", "html"))
    kinds = {f.name: f.dataType.simpleString() for f in pages.schema}

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            repeated = batch.column(4).flatten().to_numpy().view(np.uint64)
            texts = main_texts(parsed(batch.column(2)), batch.column(3).to_numpy().view(np.uint64), repeated)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    # the answers grow with the pages, so they are merged with them rather than sent to every task
    return pages.join(repeated_runs(pages).hint("merge"), "page", "left").select(
        "page_id", "url", "html", "host", "runs").mapInArrow(
        extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long")


def page_main_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every stored page."""
    return extract_main_text(spark.read.parquet(f"{root}/pages.parquet"))
