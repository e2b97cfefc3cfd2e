"""Quality rules: fixed limits, then multivariate outliers among documents of one language and source.

What is usual differs by language and source, and junk must not shift it. So each group's centre
and covariance are minimum-covariance-determinant estimates: those of the half of its documents
that lies closest together. Concentration steps find it: keep the nearest half, estimate again, repeat. Documents
whose Mahalanobis distance from the centre is beyond a far quantile are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tapclear.llm.tables import stored, table
from tapclear.llm.text import find_words, runs, total_by_text

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FEATURES = ("x_length", "x_word", "x_symbols", "x_lines", "x_repeats")
#: Chi-square quantile of the squared distance at five degrees of freedom, tail 15 in a million.
FAR = 30.0
#: Spread that every feature has at least, so that a share that is zero in most documents can be inverted.
LEAST_SPREAD = (1.5, 0.1, 0.055, 0.12, 0.12)
SHARE = 0.5
STEPS = 12
#: Distances are ranked by their logarithm in steps of 1/64.
RANKS = 64

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
REPEATED_WINDOW = 5


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Counts for each text of a run; see ``STATISTICS``."""
    words = find_words(data, offsets)
    hashes = words.hashes(lower=False)
    heads = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    symbols = np.concatenate([[0], np.cumsum(_SYMBOLS[data])])
    feeds = np.concatenate([[0], np.cumsum(data == 10)])
    counts = words.counts
    owner = words.owners()
    line = feeds[words.starts] + owner
    n_dup, n_repeat = np.zeros(len(counts), np.int64), np.zeros(len(counts), np.int64)
    window, begin = words.windows(hashes, REPEATED_WINDOW)
    full = counts[owner[begin]] >= REPEATED_WINDOW
    window, begin = window[full], begin[full]
    cuts = np.searchsorted(begin, words.first)
    raw = data.tobytes()
    for d in np.flatnonzero(counts):
        a, b = words.first[d], words.first[d + 1]
        if line[b - 1] > line[a]:
            lines = [x for x in raw[offsets[d] : offsets[d + 1]].split(b"\n") if x.strip(b" \t\n\v\f\r")]
            n_dup[d] = len(lines) - len(set(lines))
        own = window[cuts[d] : cuts[d + 1]]
        if len(own) > 1:
            order = np.argsort(own, kind="stable")
            same = own[order][1:] == own[order][:-1]
            if same.any():
                again = np.zeros(len(own), bool)
                again[order[1:][same]] = again[order[:-1][same]] = True
                edge = np.zeros(b - a + 1, np.int64)
                at = begin[cuts[d] : cuts[d + 1]][again] - a
                np.add.at(edge, at, 1)
                np.add.at(edge, at + REPEATED_WINDOW, -1)
                n_repeat[d] = int((np.cumsum(edge)[:-1] > 0).sum())
    return {"n_words": counts, "word_chars": total_by_text(heads[words.ends] - heads[words.starts], words.first),
            "n_symbols": symbols[offsets[1:]] - symbols[offsets[:-1]], "n_dup_lines": n_dup, "n_repeat_words": n_repeat}


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, offsets in runs(batch.column("text")):
            part = batch.slice(rows.start, rows.stop - rows.start)
            found = text_statistics(data, offsets)
            yield pa.record_batch({**{c: part.column(c) for c in ("doc_id", "lang", "source")}, **{k: pa.array(v, pa.int64()) for k, v in found.items()}})


def _features() -> list[Column]:
    n = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    # Square roots of shares have about the same spread whatever the share; short texts are pulled to none.
    share = lambda c, of: F.sqrt(F.col(c) / (of + 20))
    return [F.log(n).alias(FEATURES[0]), F.log((F.col("word_chars") + 250) / (n + 50)).alias(FEATURES[1]), share("n_symbols", F.col("word_chars") + 80).alias(FEATURES[2]),
            share("n_dup_lines", n / 10).alias(FEATURES[3]), share("n_repeat_words", n).alias(FEATURES[4])]


def _distance() -> Column:
    """Squared length of the row's features after the group's ``centre`` and ``scale`` (inverse covariance)."""
    k = len(FEATURES)
    off = [F.col(f) - F.col("centre")[i] for i, f in enumerate(FEATURES)]
    return sum((off[i] * off[j] * F.col("scale")[i * k + j] for i in range(k) for j in range(k)), F.lit(0.0))


def _estimates(ranked: DataFrame, keys: list[str], share: float) -> DataFrame:
    """Centre and inverse covariance of each group's nearest rows, one short row for each group.

    Rows are summed by group and ``rank`` first, so the ranks that make up ``share`` of a group are
    chosen among sums, not rows, and a large group is spread over all tasks.
    """
    k = len(FEATURES)
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    sums = ranked.groupBy(*keys, "rank").agg(F.count("*").alias("n"), *(F.sum(f).alias(f) for f in FEATURES),
                                             *(F.sum(F.col(FEATURES[i]) * F.col(FEATURES[j])).alias(f"c{i}{j}") for i, j in pairs))
    group = Window.partitionBy(*keys)
    nearer = F.sum("n").over(group.orderBy("rank")) - F.col("n")
    near = sums.withColumn("nearer", nearer).withColumn("all", F.sum("n").over(group)).where(F.col("nearer") < share * F.col("all"))
    means = near.groupBy(*keys).agg(*((F.sum(c) / F.sum("n")).alias(c) for c in (*FEATURES, *(f"c{i}{j}" for i, j in pairs))))

    def invert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floor = np.diag(np.square(LEAST_SPREAD))
        for batch in batches:
            centre = np.stack([batch.column(f).to_numpy(zero_copy_only=False) for f in FEATURES], 1)
            spread = np.zeros((batch.num_rows, k, k))
            for i, j in pairs:
                spread[:, i, j] = spread[:, j, i] = batch.column(f"c{i}{j}").to_numpy(zero_copy_only=False) - centre[:, i] * centre[:, j]
            scale = np.linalg.inv(spread + floor) if batch.num_rows else spread
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keys), pa.array(list(centre), pa.list_(pa.float64())), pa.array(list(scale.reshape(-1, k * k)), pa.list_(pa.float64()))],
                                             [*keys, "centre", "scale"])

    return means.mapInArrow(invert, ", ".join([*(f"{c} string" for c in keys), "centre array<double>, scale array<double>"]))


def outlier_distances(rows: DataFrame, keys: list[str], steps: int = STEPS) -> DataFrame:
    """``rows`` with the squared robust distance of each from its group, as ``distance``.

    Starts from each group's middle by rank of every feature, then takes concentration steps until
    no group's half changes, ``steps`` at most. All rows take part in each step.
    """
    middle = rows.groupBy(*keys).agg(*(F.percentile_approx(f, [0.25, 0.5, 0.75], 1000).alias(f) for f in FEATURES))
    spread = [F.greatest((F.col(f)[2] - F.col(f)[0]) / 1.35, F.lit(s)) for f, s in zip(FEATURES, LEAST_SPREAD)]
    k = len(FEATURES)
    now = stored(middle.select(*keys, F.array(*(F.col(f)[1] for f in FEATURES)).alias("centre"),
                               F.array(*(1 / (spread[i] * spread[i]) if i == j else F.lit(0.0) for i in range(k) for j in range(k))).alias("scale")))
    before = None
    for _ in range(steps):
        ranked = rows.join(now, keys).withColumn("rank", F.floor(F.log(_distance() + 1e-6) * RANKS))
        now = stored(_estimates(ranked, keys, SHARE))
        after = now.agg(F.sum(F.round(F.aggregate("centre", F.lit(0.0), lambda a, b: a + b), 6))).first()[0]
        if before is not None and after == before:
            break
        before = after
    measured = rows.join(now, keys).withColumn("distance", _distance()).drop("centre", "scale")
    # The nearest half spreads less than all rows: scale so that the median is that of the chi-square distribution.
    median = stored(measured.groupBy(*keys).agg(F.greatest(F.percentile_approx("distance", 0.5, 1000) / F.lit(4.35), F.lit(1.0)).alias("wide")))
    return measured.join(median, keys).withColumn("distance", F.col("distance") / F.col("wide")).drop("wide")


def quality_verdicts(docs: DataFrame, least_words: int = 10, most_repeated: int = 20, far: float = FAR) -> DataFrame:
    """Counts for every document, and whether it is kept.

    ``docs`` needs ``doc_id``, ``text``, ``lang`` and ``source``; null languages and sources form groups of their own,
    null texts have no words. ``base_failed``: fewer than ``least_words`` words, or more than ``most_repeated``
    percent of them in repeated windows. Others are kept if their ``distance`` is at most ``far``.
    """
    found = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang", "source").mapInArrow(
        _measure, ", ".join(["doc_id long, lang string, source string", *(f"{s} long" for s in STATISTICS)])))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    rows = found.withColumn("base_failed", failed)
    group = [F.coalesce(F.concat(F.lit("="), c), F.lit("")).alias(f"{c}_key") for c in ("lang", "source")]
    judged = outlier_distances(rows.where("not base_failed").select("doc_id", *STATISTICS, *group, *_features()), ["lang_key", "source_key"])
    passed = judged.select("doc_id", *STATISTICS, F.lit(False).alias("base_failed"), (F.col("distance") <= far).alias("kept"), "distance")
    rest = rows.where("base_failed").select("doc_id", *STATISTICS, "base_failed", F.lit(False).alias("kept"), F.lit(None).cast("double").alias("distance"))
    return passed.unionByName(rest)


def judged_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality verdict on every document."""
    return quality_verdicts(table(spark, base_dir, "documents"))
