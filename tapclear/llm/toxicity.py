"""Toxic passages by maximum-scoring segments of word log-odds.

1. Count in how many toxic and how many clean labelled documents each term occurs. Terms are
   words and their first four, five and six characters, which catch inflected forms.
2. A term's weight is its log-odds between the two classes under a Dirichlet prior in proportion
   to its frequency in both; only terms whose log-odds are many standard errors above zero stay.
3. In a text each word scores the weight of its strongest term, other words a small negative
   amount. A linear scan finds all maximal segments, the passages that stand out.
4. The best score in n random clean words follows an extreme-value distribution. It turns the
   segments of a text into one tail probability, which a logistic curve maps to a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapclear.llm.hash_filter import hash_filter, may_be_in
from tapclear.llm.tables import join_counted, stored, table
from tapclear.llm.text import PUNCTUATION, Words, find_words, mix, runs

PREFIXES = (4, 5, 6)
#: What a word without evidence adds to a passage.
GAP = 0.25
LEAST_DOCUMENTS = 6
LEAST_DEVIATIONS = 4.0
PRIOR_SHARE = 0.1
#: Size of the filter of terms of toxic texts: two megabytes.
FILTER_BITS = 24


@dataclass
class ToxicityModel:
    terms: np.ndarray  # sorted hashes
    weights: np.ndarray
    decay: float = 1.0  # of the extreme-value distribution
    slope: float = 1.0
    offset: float = 0.0

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * evidence + self.offset, -500, 500)))


def term_hashes(words: Words) -> np.ndarray:
    """For each word a row of hashes: the word's and those of its prefixes, 0 where it is no longer than that."""
    whole = words.hashes()
    heads = np.flatnonzero((words.data & 0xC0) != 0x80)  # where characters begin
    first = np.searchsorted(heads, words.starts)
    out = np.zeros((len(whole), 1 + len(PREFIXES)), np.uint64)
    out[:, 0] = whole
    for k, size in enumerate(PREFIXES, 1):
        ends = np.append(heads, len(words.data))[np.minimum(first + size, len(heads))]
        longer = ends < words.ends
        cut = Words(words.data, words.offsets, words.starts, np.where(longer, ends, words.ends), words.first)
        out[:, k] = np.where(longer, mix(cut.hashes() + np.uint64(k)), 0)
    return out


def _terms_by_text(texts: pa.Array) -> Iterator[list[np.ndarray]]:
    """For each run of texts, the distinct terms of every text."""
    for _, data, offsets in runs(texts):
        words = find_words(data, offsets, PUNCTUATION)
        hashes = term_hashes(words)
        yield [np.unique(hashes[a:b]) for a, b in zip(words.first[:-1], words.first[1:])]


def _count_terms(wanted: np.ndarray | None = None):
    """In how many texts each term occurs; with a filter, only terms that it lets through."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in _terms_by_text(batch.column("text")):
                every = np.concatenate(found)
                terms, n = np.unique(every if wanted is None else every[may_be_in(wanted, every)], return_counts=True)
                yield pa.record_batch({"term": pa.array(terms.view(np.int64)), "n": pa.array(n, pa.int64())})

    return count


class _Lookup:
    """Positions of hashes in a sorted array; a table of their first bits spares most searches."""

    def __init__(self, terms: np.ndarray):
        self.terms, self.seen = terms, np.zeros(1 << 22, bool)
        self.seen[(terms >> np.uint64(42)).astype(np.int64)] = True

    def __call__(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the (flat) hashes are known, and their positions."""
        at = np.flatnonzero(self.seen[(hashes >> np.uint64(42)).astype(np.int64)])
        if not len(self.terms) or not len(at):
            return at[:0], at[:0]
        where = np.minimum(np.searchsorted(self.terms, hashes[at]), len(self.terms) - 1)
        known = self.terms[where] == hashes[at]
        return at[known], where[known]


def segments(positions: np.ndarray, scores: np.ndarray, gap: float = GAP) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first, last, score) of a sequence of words.

    ``scores`` are those of the words at ``positions``, above zero; all others score ``-gap``.
    Linear in the number of positions.
    """
    found: list[tuple[float, float, int, int, int]] = []  # total before and after, first, last, earlier one with a lower start
    gained = 0.0
    for k, (p, s) in enumerate(zip(positions.tolist(), scores.tolist())):
        low = gained - gap * (p - k)
        gained += s
        high, first = low + s, p
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][0] >= low:
                j = found[j][4]
            if j < 0 or found[j][1] >= high:
                break
            low, first = found[j][0], found[j][2]
            del found[j:]
        found.append((low, high, first, p, j))
    return [(first, last, high - low) for low, high, first, last, _ in found]


def combined_evidence(scores: np.ndarray, n_words: int, decay: float) -> float:
    """Minus the log probability that n random clean words hold segments with such a sum of scores."""
    above = np.sort(decay * scores - np.log(max(n_words, 1)))[::-1]
    above = above[above > 0]
    r, total = len(above), float(above.sum())
    if not r:
        return 0.0
    steps = np.log(np.arange(1, r + 1)).sum()
    return max(0.0, total - (r - 1) * np.log(max(total, 1e-9)) + 2 * steps - np.log(r))


def _score(model: ToxicityModel):
    kind = pa.list_(pa.struct([("first_word", pa.int32()), ("last_word", pa.int32()), ("score", pa.float64()), ("text", pa.string())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = _Lookup(model.terms)
        for batch in batches:
            for rows, data, offsets in runs(batch.column("text")):
                words = find_words(data, offsets, PUNCTUATION)
                at, where = find(term_hashes(words).ravel())
                word, best = at // (1 + len(PREFIXES)), model.weights[where]
                begins = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]])) if len(word) else word
                word, best = word[begins], np.maximum.reduceat(best, begins) if len(begins) else best
                cuts = np.searchsorted(word, words.first)
                evidence, passages = np.zeros(len(offsets) - 1), []
                for d in range(len(offsets) - 1):
                    a, b, n = cuts[d], cuts[d + 1], int(words.counts[d])
                    own = segments(word[a:b] - words.first[d], best[a:b]) if b > a else []
                    evidence[d] = combined_evidence(np.array([s for *_, s in own]), n, model.decay) if own else 0.0
                    passages.append([{
                        "first_word": i, "last_word": j, "score": s,
                        "text": data[words.starts[words.first[d] + i] : words.ends[words.first[d] + j]].tobytes().decode("utf-8", "replace"),
                    } for i, j, s in own if model.decay * s > np.log(max(n, 1))])
                part = batch.slice(rows.start, rows.stop - rows.start)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in part.schema.names if c != "text"), pa.array(evidence), pa.array(passages, kind)],
                    [*(c for c in part.schema.names if c != "text"), "evidence", "passages"])

    return score


PASSAGES = "passages array<struct<first_word int, last_word int, score double, text string>>"


def _decay(weights: np.ndarray, shares: np.ndarray) -> float:
    """The positive root of E[exp(x * score)] = 1 over words of clean texts."""
    rest = max(1e-9, 1 - shares.sum())
    low, high = 1e-6, 50.0
    for _ in range(60):
        x = (low + high) / 2
        low, high = (x, high) if (shares * np.exp(np.minimum(x * weights, 600))).sum() + rest * np.exp(-x * GAP) < 1 else (low, x)
    return low


def _fit_curve(evidence: np.ndarray, toxic: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through counts, with a weak pull to a slope of 1."""
    at = np.array([1.0, -3.0])
    x = np.stack([evidence, np.ones_like(evidence)], 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        pull = np.array([1.0, 0.1])
        step = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + np.diag(pull), x.T @ (toxic - n * p) - pull * (at - [1.0, -3.0]))
        at = at + np.clip(step, -2, 2)
    return float(max(at[0], 1e-3)), float(at[1])


def _weighed_terms(rows: DataFrame, n_toxic: int, n_clean: int) -> DataFrame:
    """Each term that tells toxic texts from clean ones: ``weight`` and the number of clean texts with it, ``in_good``."""
    bad, good = (rows.where(F.col("toxic") == k).select("text") for k in (1, 0))
    count = lambda texts, wanted=None: texts.mapInArrow(_count_terms(wanted), "term long, n long").groupBy("term").agg(F.sum("n").cast("double").alias("n"))
    in_bad = stored(count(bad).where((F.col("n") >= LEAST_DOCUMENTS) & (F.col("term") != 0)).withColumnRenamed("n", "in_bad"))
    in_good = count(good, hash_filter(in_bad, "term", FILTER_BITS)).withColumnRenamed("n", "in_good")
    both = in_bad.join(in_good, "term", "left").withColumn("in_good", F.coalesce("in_good", F.lit(0.0)))
    prior = 0.5 + PRIOR_SHARE * (F.col("in_bad") + F.col("in_good"))
    side = lambda n, size: F.log((n + prior) / (size + 2 * prior))
    both = both.withColumn("weight", side(F.col("in_bad"), n_toxic) - side(F.col("in_good"), n_clean))
    deviations = F.col("weight") / F.sqrt(1 / (F.col("in_bad") + prior) + 1 / (F.col("in_good") + prior))
    return both.where((deviations >= LEAST_DEVIATIONS) & (F.col("weight") > 1)).select("term", "weight", "in_good")


def train(labelled: DataFrame, max_rows: int = 400_000) -> ToxicityModel:
    """Learn from rows (doc_id, text, toxic 0 or 1); other columns are ignored.

    Beyond ``max_rows`` labelled rows, about so many are chosen by a hash of their ids, which also
    bounds the model. Every term in them is weighed, however rare; those that tell the classes apart
    make up the model. Rows without a label are left out. Without any toxic or any clean row, no term gets a weight.
    """
    rows = labelled.where("toxic is not null").select("doc_id", "text", "toxic")
    n = rows.count()
    if n > max_rows:
        rows = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.lit(int(1_000_000 * max_rows / n)))
    size = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if not size.get(0) or not size.get(1):
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0))
    found = _weighed_terms(rows, size[1], size[0]).toPandas()
    terms = found["term"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(terms)
    in_good = found["in_good"].to_numpy(np.float64)[order]
    # A document has hundreds of words, so a term's share of words is well below that of documents.
    model = ToxicityModel(terms[order], found["weight"].to_numpy(np.float64)[order])
    model.decay = _decay(model.weights, (in_good + 0.5) / (size[0] * 100))
    seen = (rows.select("toxic", "text").mapInArrow(_score(model), f"toxic int, evidence double, {PASSAGES}")
            .groupBy(F.round(F.least("evidence", F.lit(100.0)), 1).alias("x")).agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).toPandas())
    model.slope, model.offset = _fit_curve(*(seen[c].to_numpy(np.float64) for c in ("x", "toxic", "n")))
    return model


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Each row's ``doc_id``, ``score`` (0 to 1), ``predicted`` (1 from 0.5 on) and toxic ``passages``.

    Whole texts are scored; empty and null ones get the score of a text without evidence. Only
    ``text`` decides.
    """
    found = docs.select("doc_id", "text").mapInArrow(_score(model), f"doc_id long, evidence double, {PASSAGES}")
    x = F.lit(model.slope) * F.col("evidence") + F.lit(model.offset)
    return found.withColumn("score", 1 / (1 + F.exp(-x))).select("doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def keep_clean(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` whose text the model doesn't find toxic, with their columns; rows without an id stay."""
    toxic = stored(score_documents(docs, model).where("predicted = 1").select("doc_id").distinct())
    return join_counted(docs, toxic, "doc_id", "left_anti").select(*docs.columns)


def held_out(doc_id: str = "doc_id", folds: int = 5):
    return F.crc32(F.col(doc_id).cast("string")) % folds == 0


def trained_on_labels(spark: SparkSession, docs: DataFrame, base_dir: str) -> ToxicityModel:
    """A model from the labelled rows of ``docs`` outside the held-out fifth."""
    labels = stored(table(spark, base_dir, "labels").where("toxic is not null and doc_id is not null").where(~held_out()).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    return train(join_counted(docs.select("doc_id", "text"), labels, "doc_id", "inner"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out to judge it by."""
    docs = table(spark, base_dir, "documents")
    scores = score_documents(docs, trained_on_labels(spark, docs, base_dir))
    return scores.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", "predicted", "passages")
