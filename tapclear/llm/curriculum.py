"""The order in which a training run reads its documents, for source weights that change along the run.

Each source has a weight schedule. Its integral over the run is the source's share of all words; the
integral up to a moment is what the run has read of the source by then. Inverting that demand
gives every document its position: the moment, from 0 to 1, at which the run comes to it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapclear.llm.tables import stored, table
from tapclear.operators.sequence import number_rows

MOST_READS = 3
WORD = r"[^ \t-\r]+"

#: Weights that sources get in turn, each with its course over the run: high at first, steady, high at the end.
TURNS = [(5.0, (1.5, 1.0, 0.5)), (2.0, (1.0, 1.0, 1.0)), (1.0, (0.5, 1.0, 1.5))]


def _key(source: str | Column) -> Column:
    """A source's name as a key that is never null."""
    name = F.col(source) if isinstance(source, str) else source
    return F.coalesce(F.concat(F.lit("="), name.cast("string")), F.lit(""))


def _demand(weights: Column) -> Column:
    """The straight pieces of a schedule: where each begins, the integral up to there, its first weight and its slope."""
    points = F.when(F.size(weights) == 1, F.concat(weights, weights)).otherwise(weights)
    pieces = F.size(points) - 1

    def piece(k: Column) -> Column:
        here, after = F.element_at(points, k), F.element_at(points, k + 1)
        before = F.aggregate(F.slice(points, F.lit(1), k), F.lit(0.0), lambda a, w: a + w) - (F.element_at(points, 1) + here) / 2
        return F.struct(((k - 1) / pieces).alias("at"), (before / pieces).alias("read"), here.alias("weight"), ((after - here) * pieces).alias("slope"))

    return F.transform(F.sequence(F.lit(1), pieces), piece)


def _total(weights: Column) -> Column:
    """The integral of a schedule over the whole run."""
    inner = F.aggregate(weights, F.lit(0.0), lambda a, w: a + w) - (F.element_at(weights, 1) + F.element_at(weights, -1)) / 2
    return F.when(F.size(weights) == 1, F.element_at(weights, 1)).otherwise(inner / (F.size(weights) - 1))


def _moment(demand: Column, read: Column) -> Column:
    """The moment at which the integral of a schedule reaches ``read``."""
    piece = F.element_at(F.filter(demand, lambda p: p["read"] <= read), -1)
    rest = read - piece["read"]
    speed = piece["weight"] + F.sqrt(F.greatest(piece["weight"] * piece["weight"] + 2 * piece["slope"] * rest, F.lit(0.0)))
    return F.least(piece["at"] + F.when(speed > 0, 2 * rest / speed).otherwise(0.0), F.lit(1.0))


def _with_targets(sources: DataFrame, most_reads: int) -> DataFrame:
    """Words to read of each source: its share by weight, at most ``most_reads`` times its size, the excess shared anew."""
    most = F.col("source_size") * most_reads
    exact = lambda c: F.coalesce(F.sum(c.cast("decimal(38,9)")), F.lit(0))  # the same sum in any order
    total = sources.agg(exact(F.col("source_size"))).first()[0]
    full, known = F.lit(False), -1
    while True:
        n, spent, weight = sources.agg(F.count_if(full), exact(F.when(full, most)), exact(F.when(~full, F.col("total")))).first()
        rate = float((total - spent) / weight) if weight else 0.0
        share = F.col("total") * rate
        if n == known:
            return sources.withColumn("target", F.when(full, most.cast("double")).otherwise(share))
        full, known = share > most, n  # the rate only rises, so a full source stays full


def training_mix(docs: DataFrame, schedules: DataFrame, most_reads: int = MOST_READS) -> DataFrame:
    """When a training run reads each document, and how many of its words.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; other columns are ignored. ``schedules`` has for each
    ``source``, null being one, ``weights``: an array of its weights at evenly spaced moments from the run's start to its
    end, with straight lines between them. A source without a schedule isn't read. The run reads as many words as
    all documents have.

    Returns a row per row of ``docs``: ``doc_id``, ``source``, ``size`` (words; 0 for a null or empty text),
    ``source_size``, ``target`` (words that the run reads of the source), ``taken`` (words that it reads of the document)
    and ``reads``, an array of (position, words). Documents of a source are read in an order that looks random but is the
    same each time; after the last one, the first follows again. The run may end within a document; then only its
    words up to there count as taken. Repeated rows and ids count as documents of their own.
    """
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                        F.xxhash64("doc_id", "text").alias("place"), _key("source").alias("key"))
    sized = stored(sized)
    plans = schedules.where(F.size("weights") > 0).select(_key("source").alias("key"), F.col("weights").cast("array<double>").alias("weights"))
    sources = stored(sized.groupBy("key").agg(F.sum("size").alias("source_size")).join(plans, "key", "left").select(
        "key", "source_size", F.coalesce(_total(F.col("weights")), F.lit(0.0)).alias("total"), _demand(F.col("weights")).alias("demand")))
    sources = _with_targets(sources, most_reads)

    # A source's documents are cut into ranges of their order, so that a large source is summed by many tasks.
    ranges = max(1, math.isqrt(sized.count()))
    ranged = sized.withColumn("range", F.shiftright(F.shiftrightunsigned("place", 32) * ranges, 32))
    earlier = lambda *order: Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c, w: F.coalesce(F.sum(c).over(w), F.lit(0))
    sums = ranged.groupBy("key", "range").agg(F.sum("size").alias("words"))
    sums = sums.select("key", "range", before("words", earlier("range").partitionBy("key")).alias("range_begin")).join(sources, "key")
    rows = ranged.withColumn("begin", before("size", earlier("place", "doc_id", "size").partitionBy("key", "range"))).join(sums, ["key", "range"])

    budget, begin = F.round("target").cast("long"), F.col("range_begin") + F.col("begin")
    starts = F.transform(F.sequence(F.lit(0), F.lit(most_reads)), lambda k: begin + k * F.col("source_size"))
    reads = F.transform(F.filter(starts, lambda s: (s < budget) & (F.col("size") > 0)), lambda s: F.struct(
        _moment(F.col("demand"), s / F.col("target") * F.col("total")).alias("position"), F.least(F.col("size"), budget - s).alias("words")))
    return rows.withColumn("reads", reads).select(
        "doc_id", "source", "size", "source_size", "target", F.aggregate("reads", F.lit(0).cast("long"), lambda a, r: a + r["words"]).alias("taken"), "reads", "place")


def in_reading_order(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The texts as the training run reads them: ``position``, ``doc_id``, ``words`` to read of the text, ``text``.

    ``mix`` is what ``training_mix`` returned for ``docs``. Rows are sorted by ranges of positions, so files written from them follow
    one another; a text that is read several times comes as often.
    """
    texts = docs.select(F.xxhash64("doc_id", "text").alias("place"), "text").dropDuplicates(["place"])
    reads = mix.select("place", "doc_id", F.explode("reads").alias("read")).select("place", "doc_id", "read.*")
    return reads.join(texts, "place").select("position", "doc_id", "words", "text").orderBy("position", "doc_id")


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """What a training run over all documents reads of each, in the order in which it first comes to them.

    Sources, in the order of their names, weigh 5, 2 and 1 in turn.
    """
    docs = table(spark, base_dir, "documents")
    names = docs.select("source").distinct().withColumn("unnamed", F.col("source").isNull())
    turns = F.array(*[F.array(*[F.lit(weight * part) for part in course]) for weight, course in TURNS])
    schedules = number_rows(names, ["unnamed", "source"], "turn").select(
        "source", F.element_at(turns, ((F.col("turn") - 1) % len(TURNS) + 1).cast("int")).alias("weights"))
    mix = training_mix(docs, schedules)
    first = F.try_element_at("reads", F.lit(1))["position"]
    return mix.select("doc_id", "size", "source_size", "target", "taken", first.alias("first_read")).orderBy(F.asc_nulls_last("first_read"), "doc_id")
