"""Streaming jobs over the feed: ingest, live balance breaks, running totals and hourly volume.

Each job streams ``raw_transactions`` on top of the given ledger until all
available feed files are consumed, then returns its current result.  Passing
the same ``root`` again resumes from the saved progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapclear.sources.tables import Tables, table_path
from tapclear.streaming.feed_stream import (
    BalanceBreaks,
    CardLastBalance,
    DownloadVolume,
    FeedStreamJob,
    MerchantOpenTotals,
    job_root,
)


def _job(spark: SparkSession, base_dir: str, name: str, root: str | None) -> tuple[FeedStreamJob, Tables]:
    t = Tables(spark, base_dir)
    return FeedStreamJob(spark, t.ledger, root or job_root(spark, name)), t


def streaming_ingest(spark: SparkSession, base_dir: str, root: str | None = None, files_per_batch: int | None = None,
                     feed_path: str | None = None) -> DataFrame:
    """Stream the feed into the ledger; returns every row appended, each distinct unseen row once."""
    job, t = _job(spark, base_dir, "ingest", root)
    job.run(feed_path or table_path(base_dir, "raw_transactions"), files_per_batch)
    return job.appended().drop("batch_id")


def streaming_balance_breaks(spark: SparkSession, base_dir: str, root: str | None = None, files_per_batch: int | None = None,
                             feed_path: str | None = None) -> DataFrame:
    """The balance-break suspects over the ledger plus streamed rows, kept current per card."""
    job, t = _job(spark, base_dir, "breaks", root)
    breaks = BalanceBreaks(job)
    breaks.start()
    job.run(feed_path or table_path(base_dir, "raw_transactions"), files_per_batch)
    return breaks.current()


def streaming_merchant_open_totals(spark: SparkSession, base_dir: str, root: str | None = None,
                                   files_per_batch: int | None = None, feed_path: str | None = None) -> DataFrame:
    """Running unpaid totals per merchant as feed rows stream in over the ledger's open rows."""
    job, t = _job(spark, base_dir, "open-totals", root)
    totals = MerchantOpenTotals(job, t.ledger.where(F.col("lodgement_ref").isNull()), t.terminals, t.merchants)
    totals.start()
    job.run(feed_path or table_path(base_dir, "raw_transactions"), files_per_batch)
    return totals.current()


def streaming_card_last_balance(spark: SparkSession, base_dir: str, root: str | None = None,
                                files_per_batch: int | None = None, feed_path: str | None = None) -> DataFrame:
    """Each card's latest recorded balance, maintained while feed rows stream in."""
    job, t = _job(spark, base_dir, "last-balance", root)
    state = CardLastBalance(job, table_path(base_dir, "ledger"))
    job.run(feed_path or table_path(base_dir, "raw_transactions"), files_per_batch)
    state.run()
    return state.current()


def streaming_download_volume(spark: SparkSession, base_dir: str, root: str | None = None,
                              files_per_batch: int | None = None, feed_path: str | None = None) -> DataFrame:
    """Hourly counts of downloaded rows (every copy, and distinct rows first seen) as the feed streams in."""
    job = FeedStreamJob(spark, None, root or job_root(spark, "volume"))
    volume = DownloadVolume(job)
    job.run(feed_path or table_path(base_dir, "raw_transactions"), files_per_batch)
    return volume.current()


_UNSEEN_SQL = """
WITH unseen AS (
  SELECT transaction_nr, download_date, terminal_id, card_id, transaction_date, card_old_value, amount_cents,
         card_new_value, status, error_code FROM raw_transactions
  EXCEPT
  SELECT transaction_nr, download_date, terminal_id, card_id, transaction_date, card_old_value, amount_cents,
         card_new_value, status, error_code FROM ledger),
hist AS (
  SELECT transaction_nr, download_date, terminal_id, card_id, transaction_date, card_old_value, amount_cents,
         card_new_value, status, error_code FROM ledger UNION ALL SELECT * FROM unseen)
"""

STREAMING_INGEST_SQL = _UNSEEN_SQL + "SELECT *, CAST(NULL AS VARCHAR) AS lodgement_ref FROM unseen"

_ORDER = ("transaction_nr ASC NULLS LAST, transaction_date ASC NULLS LAST, download_date, terminal_id NULLS FIRST, "
          "card_old_value NULLS FIRST, amount_cents NULLS FIRST, card_new_value NULLS FIRST, status NULLS FIRST, "
          "error_code NULLS FIRST")

STREAMING_BALANCE_BREAKS_SQL = _UNSEEN_SQL + f""",
h AS (SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY {_ORDER}) AS seq,
             lag(card_new_value) OVER (PARTITION BY card_id ORDER BY {_ORDER}) AS previous_new_value
      FROM hist WHERE card_id IS NOT NULL)
SELECT transaction_nr, terminal_id, card_id, transaction_date, card_old_value, card_new_value, previous_new_value
FROM h WHERE seq > 1 AND NOT coalesce(card_old_value <= previous_new_value, false)
"""

STREAMING_MERCHANT_OPEN_TOTALS_SQL = _UNSEEN_SQL + """,
o AS (SELECT terminal_id, amount_cents, download_date FROM ledger WHERE lodgement_ref IS NULL
      UNION ALL SELECT terminal_id, amount_cents, download_date FROM unseen)
SELECT t.merchant_id, count(*) AS open_rows, CAST(sum(o.amount_cents) AS BIGINT) AS open_cents,
       max(o.download_date) AS last_download
FROM o JOIN terminals t ON o.terminal_id = t.terminal_id JOIN merchants m ON m.merchant_id = t.merchant_id
GROUP BY t.merchant_id
"""

STREAMING_CARD_LAST_BALANCE_SQL = _UNSEEN_SQL + f""",
h AS (SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY {_ORDER}) AS k FROM hist WHERE card_id IS NOT NULL)
SELECT card_id, arg_max_null(transaction_nr, k) AS last_transaction_nr,
       arg_max_null(transaction_date, k) AS last_transaction_date, arg_max_null(card_new_value, k) AS balance,
       count(*) AS rows
FROM h GROUP BY card_id
"""

STREAMING_DOWNLOAD_VOLUME_SQL = """
WITH d AS (SELECT DISTINCT transaction_nr, download_date, terminal_id, card_id, transaction_date, card_old_value,
                  amount_cents, card_new_value, status, error_code FROM raw_transactions),
a AS (SELECT date_trunc('hour', download_date) AS window_start, count(*) AS rows FROM raw_transactions GROUP BY 1),
b AS (SELECT date_trunc('hour', download_date) AS window_start, count(*) AS distinct_rows,
             CAST(sum(amount_cents) AS BIGINT) AS cents FROM d GROUP BY 1)
SELECT window_start, a.rows, b.distinct_rows, b.cents FROM a JOIN b USING (window_start)
"""
