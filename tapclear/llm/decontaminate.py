"""Benchmark passages in a corpus, found through a positional inverted index.

The index is cut by documents: each segment lists, for every term of some documents, all the
positions it takes. A phrase lies within one document, so segments are searched independently
and nothing is shuffled. A benchmark window of ten words is looked up from its rarest term in the
segment on: its positions, less the term's offset in the window, are the possible starts, and each
further term keeps those that its own positions, less its offset, hold too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapclear.llm.tables import stored, table
from tapclear.llm.text import PUNCTUATION, find_words, runs

WINDOW = 10
SLOP = 5
SEGMENT_BYTES = 4 << 20
#: Benchmark items looked up at once; a larger benchmark takes several passes over the index.
ITEMS_PER_PASS = 100_000

INDEX = "segment long, doc_ids array<long>, first_words binary, terms binary, begins binary, positions binary"


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    segment = TaskContext.get().partitionId() << 32
    for batch in batches:
        for rows, data, offsets in runs(batch.column("text"), SEGMENT_BYTES):
            words = find_words(data, offsets, PUNCTUATION)
            hashes = words.hashes()
            positions = np.argsort(hashes, kind="stable").astype(np.int32)
            ordered = hashes[positions]
            begins = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.zeros(0, np.int64)
            ids = batch.column("doc_id").slice(rows.start, rows.stop - rows.start)
            yield pa.record_batch({
                "segment": pa.array([segment], pa.int64()), "doc_ids": pa.array([ids.to_pylist()], pa.list_(pa.int64())),
                "first_words": pa.array([words.first.astype(np.int32).tobytes()], pa.binary()),
                "terms": pa.array([ordered[begins].tobytes()], pa.binary()),
                "begins": pa.array([np.append(begins, len(ordered)).astype(np.int32).tobytes()], pa.binary()),
                "positions": pa.array([positions.tobytes()], pa.binary()),
            })
            segment += 1


def build_index(docs: DataFrame) -> DataFrame:
    """Postings of every word of ``docs`` (``doc_id``, ``text``), in rows of a few megabytes.

    Words are runs of letters, digits and non-ASCII characters, with A-Z as a-z. The result isn't
    stored yet: write it as a table to search it more than once.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_index, INDEX)


def phrase_windows(texts: list[str], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, window) pairs: the text's number, the window's length and its word hashes."""
    owners, lengths, out = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros((0, size), np.uint64)]
    for rows, data, offsets in runs(pa.array(texts, pa.string())):
        words = find_words(data, offsets, PUNCTUATION)
        hashes = np.append(words.hashes(), np.zeros(size, np.uint64))
        _, begin = words.windows(hashes[:-size], size)
        owner = words.owners()[begin]
        length = np.minimum(words.first[owner + 1] - begin, size)
        at = begin[:, None] + np.arange(size)
        out.append(np.where(np.arange(size) < length[:, None], hashes[at], 0))
        owners.append(owner + rows.start)
        lengths.append(length)
    return np.concatenate(owners), np.concatenate(lengths), np.concatenate(out)


def _held(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _search(items, size: int, slop: int):
    names, owners, lengths, windows = items.value
    vocabulary, where = np.unique(windows, return_inverse=True)
    where = where.reshape(windows.shape)
    used = np.arange(size) < lengths[:, None]

    def matches(row: dict) -> Iterator[tuple[int, int, int, int, bool]]:
        """(place of the document, item, first word, words, exact) in one segment."""
        terms, begins, positions, first = (np.frombuffer(row[k], t) for k, t in (("terms", np.uint64), ("begins", np.int32), ("positions", np.int32), ("first_words", np.int32)))
        if not len(terms):
            return
        at = np.minimum(np.searchsorted(terms, vocabulary), len(terms) - 1)
        counts = np.where(terms[at] == vocabulary, begins[at + 1] - begins[at], 0)
        found = np.where(used, counts[where], np.iinfo(np.int32).max)
        for w in np.flatnonzero(found.min(1) > 0):
            length = int(lengths[w])
            postings = lambda k: positions[begins[at[where[w, k]]] : begins[at[where[w, k]] + 1]]
            order = np.argsort(found[w, :length], kind="stable")
            rarest = postings(order[0])
            starts = rarest - order[0]
            for k in order[1:]:
                if not len(starts):
                    break
                starts = starts[_held(starts + k, postings(k))]
            place = np.searchsorted(first, starts, "right") - 1
            whole = (starts >= 0) & (starts + length <= first[np.minimum(place + 1, len(first) - 1)])
            for p, s in zip(place[whole].tolist(), starts[whole].tolist()):
                yield p, int(owners[w]), s - int(first[p]), length, True
            if slop and length == size:
                exact = place[whole]
                place = np.searchsorted(first, rarest, "right") - 1
                low, high = np.maximum(first[place], rarest - size - slop + 1), np.minimum(first[place + 1], rarest + size + slop)
                near = ~np.isin(place, exact)
                for k in order[1:]:
                    own = postings(k)
                    near &= np.searchsorted(own, high) > np.searchsorted(own, low)
                for p, s in set(zip(place[near].tolist(), (rarest - first[place])[near].tolist())):
                    yield p, int(owners[w]), s, 1, False

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                found = list(matches(row))
                yield pa.record_batch({
                    "segment": pa.array([row["segment"]] * len(found), pa.int64()), "place": pa.array([f[0] for f in found], pa.int32()),
                    "doc_id": pa.array([row["doc_ids"][f[0]] for f in found], pa.int64()), "item_id": pa.array([names[f[1]] for f in found], pa.string()),
                    "first_word": pa.array([f[2] for f in found], pa.int32()), "n_words": pa.array([f[3] for f in found], pa.int32()),
                    "exact": pa.array([f[4] for f in found], pa.bool_()),
                })

    return search


def search_index(index: DataFrame, items: DataFrame, size: int = WINDOW, slop: int = SLOP) -> DataFrame:
    """Every place in the indexed documents where ``size`` words in a row of an item occur.

    ``items`` has ``item_id`` and ``text``; one of fewer words counts as one phrase, one without
    words never occurs. Besides exact phrases, returns proximity matches (``exact`` false): places of a window's
    rarest word in the segment with all its other words fewer than ``size + slop`` words away, in documents
    where that window doesn't occur exactly. Items go to the executors in passes of ``ITEMS_PER_PASS``.
    """
    spark = index.sparkSession
    schema = "segment long, place int, doc_id long, item_id string, first_word int, n_words int, exact boolean"
    found, batch = spark.createDataFrame([], schema), []

    def look_up(batch: list) -> DataFrame:
        owners, lengths, windows = phrase_windows([t for _, t in batch], size)
        phrases = spark.sparkContext.broadcast(([i for i, _ in batch], owners, lengths, windows))
        return index.mapInArrow(lambda rows: _search(phrases, size, slop)(rows), schema)

    for item in items.select(F.col("item_id").cast("string"), "text").where("text is not null").toLocalIterator():
        batch.append(tuple(item))
        if len(batch) == ITEMS_PER_PASS:
            found, batch = found.unionByName(look_up(batch)), []
    return found.unionByName(look_up(batch)) if batch else found


def contamination(docs: DataFrame, items: DataFrame, size: int = WINDOW, slop: int = SLOP) -> DataFrame:
    """How much of each document is benchmark text.

    Returns for each row of ``docs`` its ``doc_id``, ``n_words``, ``n_hit`` (words inside an exact
    match), ``n_items`` and ``item_ids`` (items that match, as sorted strings), ``near_ids`` (items with
    proximity matches only) and ``contaminated``. Null and empty texts have no words. Items without an id count for
    ``n_hit`` alone.
    """
    index = stored(build_index(docs))
    matches = search_index(index, items, size, slop)
    covered = F.array_distinct(F.flatten(F.collect_set(F.when(F.col("exact"), F.sequence("first_word", F.col("first_word") + F.col("n_words") - 1)))))
    ids = lambda exact: F.array_sort(F.collect_set(F.when(F.col("exact") == exact, F.col("item_id"))))
    hits = matches.groupBy("segment", "place").agg(F.size(covered).cast("long").alias("n_hit"), ids(True).alias("item_ids"), ids(False).alias("near_ids"))
    rows = index.select("segment", "doc_ids", "first_words").mapInArrow(_lengths, "segment long, place int, doc_id long, n_words long")
    none = F.array().cast("array<string>")
    return rows.join(hits, ["segment", "place"], "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce(F.size("item_ids"), F.lit(0)).cast("long").alias("n_items"), F.coalesce("item_ids", none).alias("item_ids"),
        F.coalesce(F.array_except("near_ids", "item_ids"), none).alias("near_ids"), (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"))


def _lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            n = len(row["doc_ids"])
            yield pa.record_batch({
                "segment": pa.array([row["segment"]] * n, pa.int64()), "place": pa.array(range(n), pa.int32()), "doc_id": pa.array(row["doc_ids"], pa.int64()),
                "n_words": pa.array(np.diff(np.frombuffer(row["first_words"], np.int32)), pa.int64()),
            })


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contamination of every document with the benchmark's texts, the items as a digest."""
    found = contamination(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated",
                        F.size("near_ids").alias("n_near_items"))
