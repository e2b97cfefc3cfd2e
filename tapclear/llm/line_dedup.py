"""Removal of passages that repeat across a corpus, by windows of three consecutive lines.

Text wraps anywhere, so a line here ends at a line feed or with a sentence, whichever comes first. Longer lines are cut
further, at words that their neighbours determine, so copies are cut alike wherever they stand.
Every window of three lines in a row is hashed. Of equal windows the first in order of document
and position stays; the lines that later ones cover go. A single common line, such as a greeting,
never repeats a window on its own, and windows of very few words say too little to count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapclear.llm.hash_filter import hash_filter, may_be_in
from tapclear.llm.tables import stored, table, unused_name
from tapclear.llm.text import Words, find_words, mix, runs

WINDOW = 3
LEAST_WORDS = 8
#: The filter that spares windows without a copy the join takes 32 MB.
FILTER_BITS = 28

#: Lines of more words are cut where a word's hash is the least of the ``REACH`` words on either side.
LONG_LINE = 12
REACH = 3
#: In words of more bytes, which scripts without spaces make, each character of three or more bytes begins a word.
LONG_WORD = 48


def _endings(*marks: str) -> list[tuple[int, np.ndarray]]:
    """The marks' UTF-8 bytes as numbers, by length."""
    codes = [m.encode() for m in "".join(marks)]
    return [(n, np.array(sorted(int.from_bytes(c, "big") for c in codes if len(c) == n))) for n in (1, 2, 3)]


_STOPS = _endings(".!?", "。！？｡।॥؟۔։።…")
_CLOSERS = _endings("\"')]", "»”’」』）")


def _split(data: np.ndarray, offsets: np.ndarray) -> Words:
    words = find_words(data, offsets)
    long = np.flatnonzero(words.ends - words.starts > LONG_WORD)
    if not len(long):
        return words
    inside = np.zeros(len(data) + 1, np.int8)
    inside[words.starts[long] + 1] += 1
    inside[words.ends[long]] -= 1
    more = np.flatnonzero((np.cumsum(inside[:-1], dtype=np.int8) > 0) & (data >= 0xE0))
    starts, ends = np.sort(np.append(words.starts, more)), np.sort(np.append(words.ends, more))
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def _ending(words: Words, ends: np.ndarray, marks: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """How many bytes the mark takes that each word, up to ``ends``, closes with; 0 without one."""
    size, code = np.zeros(len(ends), np.int64), np.zeros(len(ends), np.int64)
    for n, known in marks:
        code |= words.data[np.maximum(ends - n, 0)].astype(np.int64) << 8 * (n - 1)
        size[np.isin(code, known) & (ends - n >= words.starts)] = n
    return size


def _lines(words: Words, hashes: np.ndarray) -> np.ndarray:
    """The words that begin a line."""
    feeds = np.searchsorted(np.flatnonzero(words.data == 10), words.starts)
    ends = words.ends - _ending(words, words.ends, _CLOSERS)
    new = np.ones(len(feeds), bool)
    new[1:] = (np.diff(feeds) > 0) | (_ending(words, ends, _STOPS) > 0)[:-1]
    new[words.first[:-1][words.counts > 0]] = True
    begin = np.flatnonzero(new)
    size = np.diff(np.append(begin, len(new)))
    place = np.arange(len(new)) - np.repeat(begin, size)
    size = np.repeat(size, size)
    cut = (size > LONG_LINE) & (place > REACH) & (size - place > REACH)
    for k in range(1, REACH + 1):
        cut[k:] &= hashes[k:] < hashes[:-k]
        cut[:-k] &= hashes[:-k] <= hashes[k:]
    return np.flatnonzero(new | cut)


def _windows(batches: Iterator[pa.RecordBatch], size: int, least_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, offsets in runs(batch.column("text")):
            words = _split(data, offsets)
            hashes = words.hashes(lower=False)
            begin = _lines(words, hashes)
            if len(begin) < size:
                continue
            ends = np.append(begin[1:], len(words.starts))
            owner = words.owners()[begin]
            place = np.arange(len(words.starts)) - np.repeat(begin, ends - begin)
            value = mix(np.add.reduceat(mix(hashes + mix(place.astype(np.uint64))), begin))
            n = len(begin) - size + 1
            total = sum(mix(value[k : k + n] + np.uint64(k)) for k in range(size))
            first, last = begin[:n], ends[size - 1 :]
            good = np.flatnonzero((owner[:n] == owner[size - 1 :]) & (last - first >= least_words))
            start = words.first[owner[good]]
            yield pa.record_batch({
                "hash": pa.array(mix(total[good]).view(np.int64)), "doc_id": batch.column("doc_id").take(pa.array(owner[good] + rows.start)),
                "first": pa.array(first[good] - start, pa.int32()), "last": pa.array(last[good] - start, pa.int32()),
            })


def cut_words(text: str, spans: list[tuple[int, int]]) -> tuple[str, int]:
    """``text`` without the words from ``first`` up to before ``last`` of each span, and how many went.

    White space after a cut goes with it, but a line that begins before the cut keeps its end.
    """
    raw = text.encode()
    words = _split(np.frombuffer(raw, np.uint8), np.array([0, len(raw)]))
    gone = np.zeros(len(words.starts) + 1, np.int64)
    for first, last in spans:
        gone[first] += 1
        gone[last] -= 1
    gone = np.cumsum(gone)[:-1] > 0
    if gone.all():
        return "", len(gone)
    edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2)
    parts, at = [], 0
    for first, last in edges:
        start, stop = words.starts[first], words.starts[last] if last < len(gone) else len(raw)
        parts.append(raw[at:start])
        if start and raw[start - 1] != 10 and b"\n" in raw[words.ends[last - 1] : stop]:
            parts.append(b"\n")
        at = stop
    return b"".join([*parts, raw[at:]]).decode(), int(gone.sum())


def _cut(batches: Iterator[pa.RecordBatch], found: str) -> Iterator[pa.RecordBatch]:
    """Cuts the spans that the column ``found`` holds."""
    for batch in batches:
        whole = batch.column("text")
        hit = np.flatnonzero(batch.column(found).is_valid().to_numpy(zero_copy_only=False) & whole.is_valid().to_numpy(zero_copy_only=False))
        cut = [cut_words(t, [(s["first"], s["last"]) for s in spans])
               for t, spans in zip(whole.take(pa.array(hit)).to_pylist(), batch.column(found).take(pa.array(hit)).to_pylist())]
        changed, removed = np.zeros(len(whole), bool), np.zeros(len(whole), np.int32)
        changed[hit], removed[hit] = True, [n for _, n in cut]
        names = [c for c in batch.schema.names if c not in ("text", found)]
        texts = pc.replace_with_mask(whole, pa.array(changed), pa.array([t for t, _ in cut], whole.type))
        yield pa.RecordBatch.from_arrays([*map(batch.column, names), texts, pa.array(removed)], [*names, "text", "removed_words"])


def remove_repeated_lines(docs: DataFrame, size: int = WINDOW, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` without the lines that repeat ``size`` lines in a row from earlier in the corpus.

    Needs ``doc_id`` (unique) and ``text``; all other columns stay, but for ``removed_words``, which
    is added. "Earlier" is by ``doc_id``, then position; words are compared as they are, white
    space isn't. Windows of fewer than ``least_words`` words don't count. A text of which all lines
    go stays as an empty text; nulls and texts of fewer lines are left as they are. Rows that share
    a ``doc_id`` count as one document; rows without one are left alone.
    """
    windows = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null").mapInArrow(
        lambda b: _windows(b, size, least_words), "hash long, doc_id long, first int, last int"))
    origin = stored(windows.groupBy("hash").agg(F.min(F.struct("doc_id", "first")).alias("origin"), F.count("*").alias("n"))
                    .where("n > 1").select("hash", "origin"))
    repeated = docs.sparkSession.sparkContext.broadcast(hash_filter(origin, "hash", FILTER_BITS))

    def maybe_repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_be_in(repeated.value, batch.column("hash").to_numpy())))

    later = windows.mapInArrow(maybe_repeated, windows.schema).join(origin, "hash").where(F.struct("doc_id", "first") > F.col("origin"))
    key, found = unused_name(docs, "document"), unused_name(docs, "spans")
    spans = stored(later.groupBy(F.col("doc_id").alias(key)).agg(F.collect_set(F.struct("first", "last")).alias(found)))
    kept = [c for c in docs.columns if c.lower() != "removed_words"]
    others = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*kept).schema if f.name != "text"]
    joined = docs.select(*kept, F.col("doc_id").cast("long").alias(key)).join(spans, key, "left").drop(key)
    return joined.mapInArrow(lambda b: _cut(b, found), ", ".join([*others, "text string", "removed_words int"])).select(*kept, "removed_words")


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents, each passage of three or more lines or sentences kept only where it first occurs."""
    return remove_repeated_lines(table(spark, base_dir, "documents"))
