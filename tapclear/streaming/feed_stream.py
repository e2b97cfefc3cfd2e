"""The feed stream and its per-batch consumers.

Rows that must survive micro-batches lie in tables under the job's folder,
partitioned by batch id: appended ledger rows, distinct feed rows already
seen, and per-batch deltas of running totals, whose fold is the result.
Histories of cards are also cut into buckets of cards, so a batch reads only
the buckets of the cards in it.  What is kept per card and nothing more (the
latest balance) is in the stream's own state store.
"""

from __future__ import annotations

import glob as _glob
import os
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tapclear.operators import fraud
from tapclear.operators.card_order import order_struct, ordered_history
from tapclear.operators.matching import with_merchant
from tapclear.session import shared_work_dir
from tapclear.sources.folders import exists, make_folder, write_once
from tapclear.sources.schemas import FEED_COLUMNS, LEDGER, RAW_TRANSACTIONS

BATCH = "batch_id"
BUCKET = "card_bucket"
#: Rows of the starting ledger for each bucket of cards, and the most buckets there are.
ROWS_PER_BUCKET = 5_000_000
MOST_BUCKETS = 4096


def stream_source(path: str) -> str:
    """A file-stream path for a feed given as a folder or as a single Parquet file."""
    if os.path.isdir(path) or "://" in path:
        return path
    # A lone file: a one-character glob class keeps the file's own name.
    head, tail = os.path.split(path)
    return os.path.join(head, tail[:-1] + "[" + tail[-1] + "]") if not _glob.has_magic(tail) else path


def read_feed_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RAW_TRANSACTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_source(path))


class FeedStreamJob:
    """Ingest a feed stream on top of a starting ledger; consumers see each batch's new rows.

    ``root`` holds the job's tables and the stream checkpoint; running the job
    again with the same ``root`` resumes where it stopped.  Without a ledger
    nothing is ingested, and consumers see the batch alone.
    """

    def __init__(self, spark: SparkSession, ledger: DataFrame | None, root: str):
        self.spark = spark
        self.ledger = None if ledger is None else ledger.select(*FEED_COLUMNS)
        self.root = root.rstrip("/")
        self.consumers: list[Callable[[DataFrame, DataFrame | None, int], None]] = []
        #: Cuts the appended rows by card, if a consumer looks them up that way.
        self.buckets: CardBuckets | None = None

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str, schema) -> DataFrame:
        """All published batches of one table (empty if none yet)."""
        p = self.path(name)
        if not exists(self.spark, p):
            return self.spark.createDataFrame([], schema).withColumn(BATCH, F.lit(0).cast("long")).limit(0)
        return self.spark.read.option("basePath", p).parquet(f"{p}/{BATCH}=*")

    def publish(self, name: str, df: DataFrame, batch_id: int, *partition_by: str) -> bool:
        return write_once(df, f"{self.path(name)}/{BATCH}={batch_id}", self.path("_staging"), *partition_by)

    def appended(self, before: int | None = None) -> DataFrame:
        rows = (self.buckets or self).table("appended", LEDGER).drop(BUCKET)
        if before is not None:
            rows = rows.where(F.col(BATCH) < before)
        return rows

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        if self.ledger is None:
            for consumer in self.consumers:
                consumer(batch, None, batch_id)
            return
        rows = batch.select(*FEED_COLUMNS)
        span = rows.agg(F.min("download_date").alias("lo"), F.max("download_date").alias("hi")).first()
        if span.lo is None:
            return
        # Equal rows share their download time, so only that span of history can hold a copy.
        in_span = (F.col("download_date") >= F.lit(span.lo)) & (F.col("download_date") <= F.lit(span.hi))
        known = self.ledger.where(in_span).unionByName(self.appended(before=batch_id).where(in_span).select(*FEED_COLUMNS))
        # One grouping both finds the known rows and drops copies, so the feed is shuffled once.
        both = rows.withColumn("_known", F.lit(False)).unionByName(known.withColumn("_known", F.lit(True)))
        fresh = both.groupBy(*FEED_COLUMNS).agg(F.max("_known").alias("_known")).where(~F.col("_known"))
        fresh = fresh.select(*FEED_COLUMNS, F.lit(None).cast("string").alias("lodgement_ref"))
        (self.buckets or self).publish("appended", fresh, batch_id)
        new_rows = self.appended().where(F.col(BATCH) == batch_id).drop(BATCH)
        for consumer in self.consumers:
            consumer(batch, new_rows, batch_id)

    def run(self, feed_path: str, files_per_batch: int | None = None) -> None:
        """Process everything available now, then stop."""
        stream = read_feed_stream(self.spark, feed_path, files_per_batch)
        query = (
            stream.writeStream.foreachBatch(self.handle)
            .option("checkpointLocation", self.path("_checkpoint"))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()


def job_root(spark: SparkSession, name: str) -> str:
    return f"{shared_work_dir(spark)}/tapclear-streams/{name}-{uuid.uuid4().hex}"


# -- consumers -----------------------------------------------------------------

class CardBuckets:
    """Tables of a job cut by card: each published batch has one folder per bucket of cards.

    The number of buckets follows the size of the starting ledger and is saved
    with the job, so a card stays in its bucket over restarts.
    """

    def __init__(self, job: FeedStreamJob):
        self.job = job

    def start(self) -> None:
        if not exists(self.job.spark, self.job.path("buckets")):
            wanted = min(MOST_BUCKETS, 8 + self.job.ledger.count() // ROWS_PER_BUCKET)
            self.job.publish("buckets", self.job.spark.range(wanted, wanted + 1), -1)
        self.count = self.job.table("buckets", "id bigint").first()["id"]

    def bucket(self) -> Column:
        return F.pmod(F.hash("card_id"), F.lit(self.count))

    def publish(self, name: str, df: DataFrame, batch_id: int) -> None:
        # Rebalancing writes few files per bucket and deals a bucket with a very busy card to several tasks.
        dealt = df.withColumn(BUCKET, self.bucket()).hint("rebalance", BUCKET)
        self.job.publish(name, dealt, batch_id, BUCKET)

    def table(self, name: str, columns: StructType, buckets: list[int] | None = None) -> DataFrame:
        """The published rows of some buckets, or of all; other buckets' files aren't opened."""
        path = self.job.path(name)
        schema = StructType(columns.fields + [StructField(BATCH, LongType()), StructField(BUCKET, IntegerType())])
        if not exists(self.job.spark, path):
            return self.job.spark.createDataFrame([], schema).limit(0)
        rows = self.job.spark.read.schema(schema).option("basePath", path).parquet(f"{path}/{BATCH}=*")
        return rows if buckets is None else rows.where(F.col(BUCKET).isin(buckets))

    def of(self, cards: DataFrame) -> list[int]:
        """The buckets that hold these cards."""
        return sorted(r[0] for r in cards.select(self.bucket()).distinct().collect())


class BalanceBreaks:
    """Keeps the suspect list current as rows stream in.

    A new row can only change its own status and that of the rows after it in
    its card's order, so each batch recomputes, per touched card, the suffix
    of history from the card's earliest new row on, seeded with the balance
    of the row just before that point.  Earlier suspects of the card are
    kept as they were.  Suspects are stored with all ten feed columns so the
    suffix can be cut by the same order.  History (the starting ledger's and
    the appended rows), suspects and how many rows each batch brought each
    card are kept in buckets of cards.
    """

    HISTORY = StructType([RAW_TRANSACTIONS[c] for c in FEED_COLUMNS])
    SUSPECTS = StructType(HISTORY.fields + [StructField("previous_new_value", LongType())])
    TOUCHED = StructType([RAW_TRANSACTIONS["card_id"], StructField("rows", LongType())])

    def __init__(self, job: FeedStreamJob):
        self.job, self.cards = job, CardBuckets(job)
        job.buckets = self.cards
        job.consumers.append(self)

    def start(self) -> None:
        self.cards.start()
        if exists(self.job.spark, f"{self.job.path('suspects')}/{BATCH}=-1"):
            return
        base = self.job.ledger.where(F.col("card_id").isNotNull())
        self.cards.publish("card_history", base, -1)
        self.cards.publish("touched", base.groupBy("card_id").agg(F.count("*").alias("rows")), -1)
        busiest = self.cards.table("touched", self.TOUCHED).agg(F.max("rows")).first()[0]
        breaks = fraud.card_balance_history(base, most_rows=busiest).where("is_break")
        self.cards.publish("suspects", breaks.select(*self.SUSPECTS.names), -1)

    def _suspects(self, buckets: list[int] | None = None) -> DataFrame:
        latest = self.cards.table("touched", self.TOUCHED, buckets).groupBy("card_id").agg(F.max(BATCH).alias(BATCH))
        return self.cards.table("suspects", self.SUSPECTS, buckets).join(latest, ["card_id", BATCH], "left_semi").select(*self.SUSPECTS.names)

    def history(self, buckets: list[int], upto: int) -> DataFrame:
        rows = self.cards.table("card_history", self.HISTORY, buckets).unionByName(self.cards.table("appended", self.HISTORY, buckets))
        return rows.where((F.col(BATCH) <= upto) & F.col("card_id").isNotNull()).select(*FEED_COLUMNS)

    def __call__(self, batch: DataFrame, new_rows: DataFrame, batch_id: int) -> None:
        carded = new_rows.where(F.col("card_id").isNotNull())
        # Each card's earliest new row: once stored, all steps below read it instead of the new rows, and joins know its size.
        first = F.min_by(F.struct(*FEED_COLUMNS), order_struct()).alias("first")
        self.job.publish("starts", carded.groupBy("card_id").agg(first, F.count("*").alias("rows")).select("first.*", "rows"), batch_id)
        touched = self.job.spark.read.parquet(f"{self.job.path('starts')}/{BATCH}={batch_id}")
        starts = touched.select("card_id", order_struct().alias("_from"))
        buckets = self.cards.of(touched)
        history = self.history(buckets, batch_id)
        before = self.cards.table("touched", self.TOUCHED, buckets).where(F.col(BATCH) < batch_id)
        rows = before.select("card_id", "rows").unionByName(touched.select("card_id", "rows"))
        busiest = rows.groupBy("card_id").agg(F.sum("rows").alias("rows")).agg(F.max("rows")).first()[0]
        hist = history.join(starts, "card_id")
        earlier = hist.where(order_struct() < F.col("_from"))
        seed = earlier.groupBy("card_id").agg(
            F.max_by("card_new_value", order_struct()).alias("_seed"), F.count("*").alias("_before")
        )
        suffix = ordered_history(hist.where(order_struct() >= F.col("_from")).select(*FEED_COLUMNS), most_rows=busiest)
        suffix = suffix.join(seed, "card_id", "left")
        first_here = F.col("seq") == 1
        previous = F.when(first_here, F.col("_seed")).otherwise(F.col("previous_new_value"))
        later_row = ~first_here | F.coalesce(F.col("_before") > 0, F.lit(False))
        broken = later_row & ~F.coalesce(F.col("card_old_value") <= previous, F.lit(False))
        recomputed = suffix.where(broken).select(*FEED_COLUMNS, previous.alias("previous_new_value"))
        kept = (
            self._suspects(buckets).join(starts, "card_id")
            .where(order_struct() < F.col("_from"))
            .select(*self.SUSPECTS.names)
        )
        self.cards.publish("suspects", kept.unionByName(recomputed), batch_id)
        self.cards.publish("touched", touched.select("card_id", "rows"), batch_id)

    def current(self) -> DataFrame:
        return self._suspects().select(*fraud.SUSPECT_COLUMNS)


class MerchantOpenTotals:
    """Running unpaid total per merchant: the ledger's open rows plus streamed new rows."""

    def __init__(self, job: FeedStreamJob, open_rows: DataFrame, terminals: DataFrame, merchants: DataFrame):
        self.job, self.open_rows, self.terminals, self.merchants = job, open_rows, terminals, merchants
        job.consumers.append(self)

    def _delta(self, rows: DataFrame) -> DataFrame:
        return with_merchant(rows.select("terminal_id", "amount_cents", "download_date"), self.terminals, self.merchants).groupBy(
            "merchant_id"
        ).agg(F.count("*").alias("open_rows"), F.sum("amount_cents").alias("open_cents"), F.max("download_date").alias("last_download"))

    def start(self) -> None:
        self.job.publish("merchant_totals", self._delta(self.open_rows), -1)

    def __call__(self, batch: DataFrame, new_rows: DataFrame, batch_id: int) -> None:
        self.job.publish("merchant_totals", self._delta(new_rows), batch_id)

    def current(self) -> DataFrame:
        deltas = self.job.table("merchant_totals", "merchant_id bigint")
        return deltas.groupBy("merchant_id").agg(
            F.sum("open_rows").cast("long").alias("open_rows"), F.sum("open_cents").cast("long").alias("open_cents"),
            F.max("last_download").alias("last_download"),
        )


class CardLastBalance:
    """The latest row of each card in comparison order, kept in the stream's state store.

    The ledger's files as they were at the first start and the rows that the
    job appended stream into one aggregate per card.  Its state holds one
    entry per card, however many batches there were, and is read back as the
    result.  Progress and state are saved together, so a restart counts no
    row twice.
    """

    def __init__(self, job: FeedStreamJob, ledger_path: str):
        self.job, self.ledger_path = job, ledger_path

    def run(self) -> None:
        """Bring the state up to date with all rows appended so far."""
        read = self.job.spark.readStream.schema(LEDGER)
        rows = read.parquet(stream_source(self.ledger_path)).select(*FEED_COLUMNS)
        # The folder is named even before it has rows: a stream can't gain a source at a restart.
        make_folder(self.job.spark, self.job.path("appended"))
        rows = rows.unionByName(read.parquet(self.job.path("appended")).select(*FEED_COLUMNS))
        last = F.max(F.struct(order_struct().alias("order"), "transaction_nr", "transaction_date", "card_new_value"))
        cards = rows.where(F.col("card_id").isNotNull()).groupBy("card_id").agg(last, F.count("*"))
        query = (
            cards.writeStream.format("noop").outputMode("update")
            .option("checkpointLocation", self.job.path("_card_state"))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def current(self) -> DataFrame:
        state = self.job.spark.read.format("statestore").load(self.job.path("_card_state"))
        return state.select("key.card_id", "value.*").toDF("card_id", "last", "rows").select(
            "card_id", F.col("last.transaction_nr").alias("last_transaction_nr"),
            F.col("last.transaction_date").alias("last_transaction_date"), F.col("last.card_new_value").alias("balance"), "rows",
        )


class DownloadVolume:
    """Hourly download counts: every copy, and distinct rows the first time they are seen."""

    def __init__(self, job: FeedStreamJob):
        self.job = job
        job.consumers.append(self)

    def __call__(self, batch: DataFrame, new_rows: DataFrame | None, batch_id: int) -> None:
        hour = F.window("download_date", "1 hour").start.cast("timestamp_ntz").alias("window_start")
        every = batch.groupBy(hour).agg(F.count("*").alias("rows"))
        distinct = batch.select(*FEED_COLUMNS).distinct()
        span = distinct.agg(F.min("download_date").alias("lo"), F.max("download_date").alias("hi")).first()
        seen = self.job.table("seen", RAW_TRANSACTIONS).where(F.col(BATCH) < batch_id)
        if span.lo is not None:
            seen = seen.where((F.col("download_date") >= F.lit(span.lo)) & (F.col("download_date") <= F.lit(span.hi)))
        first_seen = distinct.subtract(seen.select(*FEED_COLUMNS))
        self.job.publish("seen", first_seen, batch_id)
        firsts = self.job.table("seen", RAW_TRANSACTIONS).where(F.col(BATCH) == batch_id)
        counted = firsts.groupBy(hour).agg(F.count("*").alias("distinct_rows"), F.sum("amount_cents").alias("cents"))
        self.job.publish("hourly", every.join(counted, "window_start", "full"), batch_id)

    def current(self) -> DataFrame:
        deltas = self.job.table("hourly", "window_start timestamp_ntz")
        return deltas.groupBy("window_start").agg(
            F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"),
            F.coalesce(F.sum("distinct_rows"), F.lit(0)).cast("long").alias("distinct_rows"),
            F.sum("cents").cast("long").alias("cents"),
        )
