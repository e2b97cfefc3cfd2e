"""Main text of web pages by wrapper induction.

Pages of one host come from one template. Each page's tree of elements is aligned with those of
a few other pages of its host by simple tree matching: the largest set of node pairs that keeps tags,
ancestors and order. Text that stays the same in aligned nodes of nearly all pages is template; what
varies fills its slots. The article is what remains in the slots outside elements that
are navigation, adverts, comments and the like by their own markup.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapclear.llm.tables import join_counted, stored, table

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Elements that never hold article text.
APART = frozenset("aside button dialog footer head iframe nav noscript object script select style svg template textarea title".split())
#: Words that name such parts in classes, ids and roles, and words that may stand beside them there.
PART_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies disqus "
    "footer menu modal nav navbar navigation newsletter notice notices popup promo promos promotion related share sharing sidebar social sponsored".split())
SIDE_NAMES = frozenset(
    "area articles author bar block body bottom box button buttons consent container content email facebook form global google header icon icons inner item "
    "items leaderboard left link links list main page post posts primary reply right row secondary section signup site slot stories text thread title top "
    "twitter unit user widget wrap wrapper".split())
#: An open element that the start of another one closes.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
LEAST_PAGES = 5
CONSTANT_SHARE = 0.8
#: Pages of a host that each of its pages is aligned with.
REFERENCES = 3
#: Bytes that may be sent to every executor.
SMALL_BYTES = 32 << 20
#: Pages held as trees and lists at a time, and sizes of matches remembered from page to page.
PAGES_AT_ONCE = 250
KNOWN_SIZES = 200_000
BLOCK_LISTS = pa.list_(pa.struct({"key": pa.int64(), "article": pa.bool_(), "heading": pa.bool_(), "text": pa.string()}))
READ = "page_id long, url string, host string, blocks array<struct<key: long, article: boolean, heading: boolean, text: string>>, same array<long>"


@lru_cache(10_000)
def names_part(names: str) -> bool:
    """Whether a class, id or role consists of words for a part beside the article, as ``site-footer`` but not ``footer-history`` does."""
    for name in names.lower().split():
        words = [w for w in re.split(r"[-_]+|\d+(?:x\d+)?", name) if w]
        if any(w in PART_NAMES for w in words) and all(w in PART_NAMES or w in SIDE_NAMES for w in words):
            return True
    return False


class Node:
    """An element; ``length`` counts the characters in it, ``heads`` tells whether it holds the page's heading or ``main``."""

    __slots__ = ("tag", "apart", "named", "parent", "children", "length", "heads")

    def __init__(self, tag: str, apart: bool, named: bool, parent: Node | None):
        self.tag, self.apart, self.named, self.parent = tag, apart, named, parent
        self.children, self.length, self.heads = [], 0, tag in ("h1", "main")


class _Tree(HTMLParser):
    """Builds a page's tree; ``children`` holds nodes and pieces of text in order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = Node("html", False, False, None)
        self.open, self.nodes = [self.root], []
        self.feed(html)
        self.close()
        for node in reversed(self.nodes):
            if not node.apart:
                node.parent.length += node.length
                node.parent.heads |= node.heads
        # What encloses the article is no part beside it, whatever its name; some sites put a form around all they show.
        for node in self.nodes:
            node.apart |= node.named and not node.heads
            node.apart |= node.tag == "form" and not node.heads and 2 * node.length <= self.root.length

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "body"):
            return
        closes = {"p"} if tag in BLOCKS else set()
        closes |= CLOSES.get(tag, set())
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag in closes:
                del self.open[k:]
                break
            if self.open[k].tag in BLOCKS and self.open[k].tag != "p":
                break
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        header = tag == "header" and not any(n.tag in ("article", "main") for n in self.open)
        node = Node(tag, tag in APART or header, bool(names) and names_part(names), self.open[-1])
        self.open[-1].children.append(node)
        self.nodes.append(node)
        if tag not in VOID:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in ("html", "body") and tag not in ("p", "div", "span", "b", "i", "a"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag == tag:
                del self.open[k:]
                return

    def handle_data(self, data):
        self.open[-1].children.append(data)
        self.open[-1].length += len(data.strip())


class Block(NamedTuple):
    """A piece of text with white space made single. ``path`` is a hash of the tags around it."""

    path: int
    article: bool
    heading: bool
    apart: bool
    text: str

    @property
    def key(self) -> int:
        return xxhash.xxh64_intdigest(f"{self.path}\n{self.text}") >> 1


class Part:
    """An element that holds text, or a block of text (without a tag), as pages are aligned.

    It holds the blocks from ``first`` up to ``last`` and has ``size`` nodes. Parts of equal ``shape`` have
    the same tags in the same order, those of equal ``whole`` the same texts too.
    """

    __slots__ = ("tag", "parts", "first", "last", "size", "shape", "whole")

    def __init__(self, tag: str, first: int, text: str = ""):
        self.tag, self.parts, self.first, self.last, self.size, self.shape, self.whole = tag, [], first, first + 1, 1, 0, hash(text)

    def close(self, last: int) -> None:
        self.last, self.size = last, 1 + sum(p.size for p in self.parts)
        self.shape = hash((self.tag, *(p.shape for p in self.parts)))
        self.whole = hash((self.shape, *(p.whole for p in self.parts)))


def read_page(html: str) -> tuple[list[Block], Part]:
    """The page's blocks in order, and the tree that they form."""
    out: list[Block] = []
    held: list[str] = []
    state = [(0, False, False, False)]
    parts = [Part("html", 0)]

    def end() -> None:
        text = " ".join("".join(held).split())
        held.clear()
        if text:
            parts[-1].parts.append(Part("", len(out), text))
            out.append(Block(*state[-1], text))

    todo: list = [_Tree(html).root]
    while todo:  # an explicit stack: pages may nest deeper than Python calls can
        item = todo.pop()
        if item is None:
            end()
            state.pop()
            part = parts.pop()
            if part.parts:
                part.close(len(out))
                parts[-1].parts.append(part)
        elif isinstance(item, str):
            held.append(item)
        elif item.tag == "br":
            held.append(" ")
        elif item.tag in BLOCKS or item.apart:
            end()
            path, article, heading, apart = state[-1]
            state.append((xxhash.xxh64_intdigest(f"{path}/{item.tag}"), article or item.tag in ("article", "main"), heading or item.tag == "h1", apart or item.apart))
            parts.append(Part(item.tag, len(out)))
            todo.append(None)
            todo.extend(reversed(item.children))
        else:
            todo.extend(reversed(item.children))
    end()
    parts[0].close(len(out))
    return out, parts[0]


def _scores(rows: Iterable[np.ndarray], width: int) -> np.ndarray:
    """For each number of leading columns, the most that pairs of rows and columns in ascending order add up to."""
    best = np.zeros(width + 1, np.int64)
    for row in rows:
        best[1:] = np.maximum.accumulate(np.maximum(best[1:], best[:-1] + row))
    return best


def _best_pairs(row: Callable[[int], np.ndarray], height: int, width: int) -> Iterator[tuple[int, int]]:
    """Pairs of rows and columns, both ascending, with the largest sum.

    Rows are halved at the column where the best sums of both halves meet, so no table is kept.
    """
    spans = [(0, height, 0, width)]
    while spans:
        top, bottom, left, right = spans.pop()
        if top == bottom or left == right:
            continue
        if bottom - top == 1:
            values = row(top)[left:right]
            k = int(values.argmax())
            if values[k]:
                yield top, left + k
            continue
        middle = (top + bottom) // 2
        above = _scores((row(k)[left:right] for k in range(top, middle)), right - left)
        below = _scores((row(k)[left:right][::-1] for k in range(bottom - 1, middle - 1, -1)), right - left)
        cut = left + int((above + below[::-1]).argmax())
        spans += [(top, middle, left, cut), (middle, bottom, cut, right)]


class Matching:
    """Simple tree matching of two pages; sizes are worked out once for each pair of shapes."""

    def __init__(self):
        self.sizes: dict[tuple[int, int], int] = {}

    def _known(self, a: Part, b: Part) -> int | None:
        if a.tag != b.tag:
            return 0
        return a.size if a.shape == b.shape else self.sizes.get((a.shape, b.shape))

    def size(self, a: Part, b: Part) -> int:
        """The most nodes of two parts that can be paired."""
        todo = [(a, b)]
        while todo:
            x, y = todo[-1]
            if self._known(x, y) is None:
                left, right = {p.shape: p for p in x.parts}, {p.shape: p for p in y.parts}
                missing = [(p, q) for p in left.values() for q in right.values() if self._known(p, q) is None]
                if missing:
                    todo += missing
                    continue
                rows = self._rows(x.parts, y.parts)
                self.sizes[x.shape, y.shape] = 1 + int(_scores((rows[p.shape] for p in x.parts), len(y.parts))[-1])
            todo.pop()
        return self._known(a, b)

    def _rows(self, left: list[Part], right: list[Part]) -> dict[int, np.ndarray]:
        """For each shape on the left, the sizes of its matches with all parts on the right."""
        shapes = {p.shape: p for p in right}
        number = {shape: k for k, shape in enumerate(shapes)}
        columns = np.array([number[p.shape] for p in right], np.int64)
        return {shape: np.array([self.size(p, q) for q in shapes.values()], np.int64)[columns] for shape, p in {p.shape: p for p in left}.items()}

    def blocks(self, one: Part, two: Part) -> list[tuple[int, int]]:
        """Positions of paired blocks in a largest match; of equally large ones, one that pairs more equal parts."""
        out, todo = [], [(one, two)]
        while todo:
            a, b = todo.pop()
            if a.whole == b.whole or not a.tag:
                out += zip(range(a.first, a.last), range(b.first, b.last))
                continue
            left, right = a.parts, b.parts
            # Equal parts at either end belong together in some largest match.
            start, most = 0, min(len(left), len(right))
            while start < most and left[start].whole == right[start].whole:
                start += 1
            stop = 0
            while stop < most - start and left[-1 - stop].whole == right[-1 - stop].whole:
                stop += 1
            todo += [*zip(left[:start], right[:start]), *zip(left[len(left) - stop :], right[len(right) - stop :])]
            left, right = left[start : len(left) - stop], right[start : len(right) - stop]
            if left and right:
                rows, scale = self._rows(left, right), most + 1
                wholes = np.array([p.whole for p in right])
                row = lambda k: rows[left[k].shape] * scale + (wholes == left[k].whole)
                todo += [(left[i], right[j]) for i, j in _best_pairs(row, len(left), len(right))]
        return sorted(out)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's blocks outside the parts left out, and those of them that are the same in the aligned block of another page of its host."""
    known: dict[str, list] = {}
    matching = Matching()
    for batch in (whole.slice(k, PAGES_AT_ONCE) for whole in batches for k in range(0, whole.num_rows, PAGES_AT_ONCE)):
        others, blocks, same = batch.column("others"), [], []
        for k, (host, html) in enumerate(zip(batch.column("host").to_pylist(), batch.column("html").to_pylist())):
            found, tree = read_page(html or "")
            # Parts beside the article go in any case, so only other texts need to be compared.
            texts, constant = {b.text for b in found if not b.apart}, set()
            if others[k].is_valid:
                if host not in known:
                    if len(known) > 200:
                        known.clear()
                    known[host] = [(page, other, {b.text for b in page}) for page, other in map(read_page, others[k].as_py())]
                for page, other, other_texts in known[host]:
                    if not texts.isdisjoint(other_texts):
                        constant |= {found[i].key for i, j in matching.blocks(tree, other) if not found[i].apart and found[i].text == page[j].text}
                if len(matching.sizes) > KNOWN_SIZES:
                    matching = Matching()
            blocks.append([{"key": b.key, "article": b.article, "heading": b.heading, "text": b.text} for b in found if not b.apart])
            # The number that no key has counts the page itself.
            same.append([*constant, -1] if found and others[k].is_valid else [])
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), batch.column("host"), pa.array(blocks, BLOCK_LISTS), pa.array(same, pa.list_(pa.int64()))],
            ["page_id", "url", "host", "blocks", "same"])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for blocks, constant in zip(batch.column("blocks"), batch.column("constant")):
            fixed = set(constant.as_py() or ())
            slots = [b for b in blocks.as_py() if b["key"] not in fixed]
            articles = [b for b in slots if b["article"]]
            # An article element is the main one if it has the page's heading or most of the text; others are teasers.
            if any(b["heading"] for b in articles) or 2 * sum(len(b["text"]) for b in articles) > sum(len(b["text"]) for b in slots):
                slots = articles
            texts.append("\n".join(b["text"] for b in slots))
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def _join_sized(large: DataFrame, small: DataFrame, size: Column, how: str) -> DataFrame:
    """Join by host with a stored table, sent to every executor if its rows have few bytes together."""
    total = small.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0]
    return large.join(F.broadcast(small) if total <= SMALL_BYTES else small, "host", how)


def extract_articles(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars`` of each row of ``pages`` (``page_id``, ``url``, ``html``).

    Blocks are joined by line feeds. Null and empty pages have an empty text. Hosts with fewer than
    ``LEAST_PAGES`` different pages, and pages without a host, have no known template; markup alone decides there.
    """
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1))
    rows = pages.select("page_id", "url", "html", F.when(host != "", host).alias("host"))
    known = rows.where("host is not null and trim(html) <> ''").withColumn("digest", F.xxhash64("html"))
    # Copies of one page say nothing about what its host's pages share.
    copied = stored(known.groupBy("host", "digest").agg(F.min("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n"))
    known = join_counted(known, copied, ["host", "digest"], "left").where("kept is null or kept = page_id")
    drawn = [F.min(F.struct(F.xxhash64("digest", F.lit(k)), "digest"))["digest"] for k in range(REFERENCES)]
    drawn = known.groupBy("host").agg(F.count("*").alias("pages"), F.array(*drawn).alias("digests")).where(F.col("pages") >= LEAST_PAGES)
    drawn = stored(drawn.select("host", F.explode(F.array_distinct("digests")).alias("digest")))
    others = stored(join_counted(known, drawn, ["host", "digest"], "left_semi").groupBy("host").agg(F.collect_set("html").alias("others")))
    size = F.aggregate("others", F.lit(0).cast("long"), lambda total, html: total + F.octet_length(html))
    pages_with_others = _join_sized(rows, others, size, "left").withColumn("digest", F.xxhash64("html"))
    counted = F.expr("trim(html) <> '' and (kept is null or kept = page_id)")
    read = stored(join_counted(pages_with_others, copied, ["host", "digest"], "left").select(
        "page_id", "url", "host", "html", F.when(counted, F.col("others")).alias("others")).mapInArrow(_read, READ))
    counts = stored(read.select("host", F.explode("same").alias("block")).groupBy("host", "block").agg(F.count("*").alias("n")))
    pages_of = counts.where("block = -1").select("host", F.col("n").alias("pages"))
    constant = stored(counts.where("block <> -1").join(pages_of, "host").where(F.col("n") >= CONSTANT_SHARE * F.col("pages"))
                      .groupBy("host").agg(F.collect_list("block").alias("constant")))
    found = _join_sized(read, constant, 40 + 8 * F.size("constant"), "left").select("page_id", "url", "blocks", "constant").mapInArrow(_extract, "page_id long, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))


def page_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article of every page."""
    return extract_articles(table(spark, base_dir, "pages"))
