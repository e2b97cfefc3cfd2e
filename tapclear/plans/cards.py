"""Card-level jobs: balance breaks (the fraud check) and card usage reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapclear.functions.formats import as_date
from tapclear.operators import fraud
from tapclear.operators.card_order import ROWS_PER_SEGMENT, arrival_order, order_struct, ordered_history
from tapclear.operators.ingest import new_transactions
from tapclear.session import shared_work_dir
from tapclear.sources.schemas import FEED_COLUMNS
from tapclear.sources.tables import Tables

# DuckDB form of the comparison order, used by the reference SQL below.
_ORDER_SQL = (
    "transaction_nr ASC NULLS LAST, transaction_date ASC NULLS LAST, download_date, "
    "terminal_id NULLS FIRST, card_old_value NULLS FIRST, amount_cents NULLS FIRST, "
    "card_new_value NULLS FIRST, status NULLS FIRST, error_code NULLS FIRST"
)

_HISTORY_SQL = f"""
WITH h AS (
  SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY {_ORDER_SQL}) AS seq,
         lag(card_new_value) OVER (PARTITION BY card_id ORDER BY {_ORDER_SQL}) AS previous_new_value
  FROM ledger WHERE card_id IS NOT NULL),
hb AS (SELECT *, card_old_value - previous_new_value AS rise,
              seq > 1 AND NOT coalesce(card_old_value <= previous_new_value, false) AS is_break FROM h)
"""


def fraud_suspects(spark: SparkSession, base_dir: str, rows_per_segment: int = ROWS_PER_SEGMENT) -> DataFrame:
    """Ledger rows whose balance before the transaction exceeds the card's previous balance (NULLs count)."""
    return fraud.fraud_suspects(Tables(spark, base_dir).ledger, rows_per_segment)


FRAUD_SUSPECTS_SQL = _HISTORY_SQL + """
SELECT transaction_nr, terminal_id, card_id, transaction_date, card_old_value, card_new_value, previous_new_value
FROM hb WHERE is_break
"""


def card_balance_history(spark: SparkSession, base_dir: str, rows_per_segment: int = ROWS_PER_SEGMENT) -> DataFrame:
    """Every carded ledger row in comparison order with position, previous balance, rise and break flag."""
    return fraud.card_balance_history(Tables(spark, base_dir).ledger, rows_per_segment).select(
        *FEED_COLUMNS, "seq", "previous_new_value", "rise", "is_break"
    )


CARD_BALANCE_HISTORY_SQL = _HISTORY_SQL + """
SELECT transaction_nr, download_date, terminal_id, card_id, transaction_date, card_old_value, amount_cents,
       card_new_value, status, error_code, seq, previous_new_value, rise, is_break FROM hb
"""


def suspects_in_period(spark: SparkSession, base_dir: str, date_from: str | dt.date = "2024-01-10",
                       date_to: str | dt.date = "2024-01-15") -> DataFrame:
    """Breaks found over the whole history whose transaction falls between two dates (inclusive)."""
    lo, hi = as_date(date_from), as_date(date_to)
    day = F.to_date("transaction_date")
    return fraud_suspects(spark, base_dir).where((day >= F.lit(lo)) & (day <= F.lit(hi)))


SUSPECTS_IN_PERIOD_SQL = FRAUD_SUSPECTS_SQL + """
AND CAST(transaction_date AS DATE) BETWEEN DATE '2024-01-10' AND DATE '2024-01-15'
"""


def suspect_card_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per card with breaks: how many, how many involve NULLs, the unexplained rise and when."""
    hist = fraud.card_balance_history(Tables(spark, base_dir).ledger)
    brk = F.col("is_break")
    null_break = brk & (F.col("card_old_value").isNull() | F.col("previous_new_value").isNull())
    agg = hist.groupBy("card_id").agg(
        F.count_if(brk).alias("breaks"),
        F.count_if(null_break).alias("null_breaks"),
        F.sum(F.when(brk & ~null_break, F.col("rise"))).alias("rise_cents"),
        F.min(F.when(brk, F.col("transaction_date"))).alias("first_break"),
        F.max(F.when(brk, F.col("transaction_date"))).alias("last_break"),
        F.count("*").alias("rows"),
    )
    return agg.where(F.col("breaks") > 0)


SUSPECT_CARD_SUMMARY_SQL = _HISTORY_SQL + """
SELECT card_id, count(*) FILTER (WHERE is_break) AS breaks,
       count(*) FILTER (WHERE is_break AND (card_old_value IS NULL OR previous_new_value IS NULL)) AS null_breaks,
       CAST(sum(rise) FILTER (WHERE is_break AND card_old_value IS NOT NULL AND previous_new_value IS NOT NULL) AS BIGINT) AS rise_cents,
       min(transaction_date) FILTER (WHERE is_break) AS first_break,
       max(transaction_date) FILTER (WHERE is_break) AS last_break, count(*) AS rows
FROM hb GROUP BY card_id HAVING count(*) FILTER (WHERE is_break) > 0
"""


def suspects_by_terminal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per terminal in the ledger: its rows, how many break their card's chain, the share and the owner."""
    t = Tables(spark, base_dir)
    # A use without a terminal still is the use before the next one, so balances are compared over all rows.
    breaks = (
        fraud.card_balance_history(t.ledger)
        .where(F.col("is_break") & F.col("terminal_id").isNotNull())
        .groupBy("terminal_id")
        .agg(F.count("*").alias("breaks"))
    )
    rows = t.ledger.where(F.col("terminal_id").isNotNull()).groupBy("terminal_id").agg(F.count("*").alias("rows"))
    out = rows.join(breaks, "terminal_id", "left").join(t.terminals, "terminal_id", "left")
    return out.select(
        "terminal_id",
        "merchant_id",
        "rows",
        F.coalesce("breaks", F.lit(0)).cast("long").alias("breaks"),
        (F.coalesce("breaks", F.lit(0)) / F.col("rows")).cast("double").alias("break_share"),
    )


SUSPECTS_BY_TERMINAL_SQL = _HISTORY_SQL + """
SELECT l.terminal_id, t.merchant_id, l.rows, coalesce(b.breaks, 0) AS breaks,
       coalesce(b.breaks, 0) / l.rows AS break_share
FROM (SELECT terminal_id, count(*) AS rows FROM ledger WHERE terminal_id IS NOT NULL GROUP BY 1) l
LEFT JOIN (SELECT terminal_id, count(*) AS breaks FROM hb WHERE is_break GROUP BY 1) b USING (terminal_id)
LEFT JOIN terminals t USING (terminal_id)
"""


def card_activity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per card: rows, spend, terminals, first and last use, last balance and number of breaks."""
    hist = fraud.card_balance_history(Tables(spark, base_dir).ledger)
    return hist.groupBy("card_id").agg(
        F.count("*").alias("rows"),
        F.sum("amount_cents").alias("spend_cents"),
        F.countDistinct("terminal_id").alias("terminals"),
        F.min("transaction_date").alias("first_use"),
        F.max("transaction_date").alias("last_use"),
        F.max_by("card_new_value", "seq").alias("last_balance"),
        F.count_if("is_break").alias("breaks"),
    )


CARD_ACTIVITY_SUMMARY_SQL = _HISTORY_SQL + """
SELECT card_id, count(*) AS rows, CAST(sum(amount_cents) AS BIGINT) AS spend_cents,
       count(DISTINCT terminal_id) AS terminals, min(transaction_date) AS first_use,
       max(transaction_date) AS last_use, arg_max_null(card_new_value, seq) AS last_balance,
       count(*) FILTER (WHERE is_break) AS breaks
FROM hb GROUP BY card_id
"""


def card_daily_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per card and transaction day: uses, cents spent, failed uses and distinct terminals."""
    ledger = Tables(spark, base_dir).ledger.where(F.col("card_id").isNotNull())
    return ledger.groupBy("card_id", F.to_date("transaction_date").alias("day")).agg(
        F.count("*").alias("uses"),
        F.sum("amount_cents").alias("spend_cents"),
        F.count_if(~F.coalesce(F.col("status") == "OK", F.lit(False))).alias("failed"),
        F.countDistinct("terminal_id").alias("terminals"),
    )


CARD_DAILY_SPEND_SQL = """
SELECT card_id, CAST(transaction_date AS DATE) AS day, count(*) AS uses,
       CAST(sum(amount_cents) AS BIGINT) AS spend_cents,
       count(*) FILTER (WHERE status IS DISTINCT FROM 'OK') AS failed,
       count(DISTINCT terminal_id) AS terminals
FROM ledger WHERE card_id IS NOT NULL GROUP BY 1, 2
"""


def top_cards_by_use(spark: SparkSession, base_dir: str, top: int = 20) -> DataFrame:
    """The cards with the most ledger rows, with their share of all carded rows and their spend."""
    ledger = Tables(spark, base_dir).ledger.where(F.col("card_id").isNotNull())
    per_card = ledger.groupBy("card_id").agg(F.count("*").alias("rows"), F.sum("amount_cents").alias("spend_cents"))
    total = ledger.agg(F.count("*").alias("_all"))
    # A top-k report: the limit is the feature.  Spark keeps the k best per
    # partition and merges them, so no task sees more than k rows per input.
    top_rows = per_card.orderBy(F.col("rows").desc(), F.col("card_id").asc()).limit(top)
    ranked = top_rows.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col("card_id").asc())).cast("int")
    )
    return ranked.crossJoin(F.broadcast(total)).select(
        "rank", "card_id", "rows", (F.col("rows") / F.col("_all")).cast("double").alias("share"), "spend_cents"
    )


TOP_CARDS_BY_USE_SQL = """
WITH c AS (SELECT card_id, count(*) AS rows, CAST(sum(amount_cents) AS BIGINT) AS spend_cents
           FROM ledger WHERE card_id IS NOT NULL GROUP BY card_id),
r AS (SELECT *, row_number() OVER (ORDER BY rows DESC, card_id ASC) AS rank FROM c)
SELECT CAST(rank AS INTEGER) AS rank, card_id, rows,
       rows / (SELECT count(*) FROM ledger WHERE card_id IS NOT NULL) AS share, spend_cents
FROM r WHERE rank <= 20
"""


def _use_order() -> F.Column:
    """Order of a card's uses in time: transaction date, then number (NULLs last), then download."""
    return F.struct(
        F.col("transaction_date"),
        F.col("transaction_nr").isNull(),
        F.col("transaction_nr"),
        F.col("download_date"),
        order_struct(),
    )


def dormant_cards(spark: SparkSession, base_dir: str, as_of: str | dt.date = "2024-01-31", idle_days: int = 14) -> DataFrame:
    """Cards with a positive last balance and no use in the ``idle_days`` days ending ``as_of``."""
    d = as_date(as_of)
    end = dt.datetime.combine(d + dt.timedelta(days=1), dt.time())
    ledger = Tables(spark, base_dir).ledger.where(
        F.col("card_id").isNotNull() & (F.col("transaction_date") < F.lit(end).cast("timestamp_ntz"))
    )
    last = ledger.groupBy("card_id").agg(F.max_by(F.struct("transaction_date", "card_new_value"), _use_order()).alias("_l"))
    cutoff = d - dt.timedelta(days=idle_days - 1)
    return last.select(
        "card_id",
        F.col("_l.transaction_date").alias("last_use"),
        F.col("_l.card_new_value").alias("balance"),
        F.datediff(F.lit(d), F.to_date("_l.transaction_date")).cast("int").alias("idle_days"),
    ).where((F.to_date("last_use") < F.lit(cutoff)) & (F.col("balance") > 0))


DORMANT_CARDS_SQL = """
WITH l AS (
  SELECT card_id, arg_max_null(transaction_date, k) AS last_use, arg_max_null(card_new_value, k) AS balance FROM (
    SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY transaction_date, transaction_nr ASC NULLS LAST,
        download_date, terminal_id NULLS FIRST, card_old_value NULLS FIRST, amount_cents NULLS FIRST,
        card_new_value NULLS FIRST, status NULLS FIRST, error_code NULLS FIRST) AS k
    FROM ledger WHERE card_id IS NOT NULL AND CAST(transaction_date AS DATE) <= DATE '2024-01-31') GROUP BY card_id)
SELECT card_id, last_use, balance, CAST(DATE '2024-01-31' - CAST(last_use AS DATE) AS INTEGER) AS idle_days
FROM l WHERE CAST(last_use AS DATE) < DATE '2024-01-18' AND balance > 0
"""


def negative_balance_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cards whose recorded balance went below zero: how often, how deep and since when."""
    ledger = Tables(spark, base_dir).ledger.where(F.col("card_id").isNotNull())
    neg = F.coalesce(F.col("card_old_value") < 0, F.lit(False)) | F.coalesce(F.col("card_new_value") < 0, F.lit(False))
    agg = ledger.groupBy("card_id").agg(
        F.count_if(neg).alias("negative_rows"),
        F.least(F.min("card_old_value"), F.min("card_new_value")).alias("lowest_value"),
        F.min(F.when(neg, F.col("transaction_date"))).alias("first_negative"),
        F.count("*").alias("rows"),
    )
    return agg.where(F.col("negative_rows") > 0)


NEGATIVE_BALANCE_CARDS_SQL = """
SELECT card_id,
       count(*) FILTER (WHERE card_new_value < 0 OR card_old_value < 0) AS negative_rows,
       least(min(card_old_value), min(card_new_value)) AS lowest_value,
       min(transaction_date) FILTER (WHERE card_new_value < 0 OR card_old_value < 0) AS first_negative,
       count(*) AS rows
FROM ledger WHERE card_id IS NOT NULL GROUP BY card_id
HAVING count(*) FILTER (WHERE card_new_value < 0 OR card_old_value < 0) > 0
"""


def card_arithmetic_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger rows whose new value is not old value minus amount (or that lack one of the three)."""
    ledger = Tables(spark, base_dir).ledger
    diff = F.col("card_new_value") - (F.col("card_old_value") - F.col("amount_cents"))
    return ledger.where(F.coalesce(diff != 0, F.lit(True))).select(*FEED_COLUMNS, diff.alias("difference"))


CARD_ARITHMETIC_MISMATCH_SQL = """
SELECT transaction_nr, download_date, terminal_id, card_id, transaction_date, card_old_value, amount_cents,
       card_new_value, status, error_code, card_new_value - (card_old_value - amount_cents) AS difference
FROM ledger WHERE coalesce(card_new_value - (card_old_value - amount_cents) <> 0, true)
"""


def card_float_liability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day, the sum of every card's last known balance at the end of that day.

    Each card contributes one row per day on which its balance changed; the
    day's float is the running sum of those changes, so the work grows with
    card-days of activity, never with cards × calendar days.
    """
    ledger = Tables(spark, base_dir).ledger
    span = ledger.agg(F.min(F.to_date("transaction_date")).alias("lo"), F.max(F.to_date("transaction_date")).alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    known = ledger.where(F.col("card_id").isNotNull() & F.col("card_new_value").isNotNull())
    daily = known.groupBy("card_id", F.to_date("transaction_date").alias("day")).agg(
        F.max_by("card_new_value", _use_order()).alias("balance")
    )
    w = Window.partitionBy("card_id").orderBy("day")
    prev = F.lag("balance").over(w)
    changes = daily.select(
        "day",
        (F.col("balance") - F.coalesce(prev, F.lit(0))).alias("d_float"),
        F.when(prev.isNull(), F.lit(1)).otherwise(F.lit(0)).alias("d_cards"),
        (
            F.when(F.col("balance") < 0, F.lit(1)).otherwise(F.lit(0))
            - F.when(prev < 0, F.lit(1)).otherwise(F.lit(0))
        ).alias("d_negative"),
    ).groupBy("day").agg(F.sum("d_float").alias("d_float"), F.sum("d_cards").alias("d_cards"), F.sum("d_negative").alias("d_negative"))
    # One row per calendar day of the span: a running sum over a few hundred rows.
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.join(changes, "day", "left").select(
        "day",
        F.coalesce(F.sum("d_float").over(running), F.lit(0)).cast("long").alias("float_cents"),
        F.coalesce(F.sum("d_cards").over(running), F.lit(0)).cast("long").alias("cards"),
        F.coalesce(F.sum("d_negative").over(running), F.lit(0)).cast("long").alias("negative_cards"),
    )


CARD_FLOAT_LIABILITY_SQL = """
WITH days AS (SELECT CAST(unnest(generate_series(min(CAST(transaction_date AS DATE)), max(CAST(transaction_date AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day FROM ledger),
k AS (SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY transaction_date, transaction_nr ASC NULLS LAST,
        download_date, terminal_id NULLS FIRST, card_old_value NULLS FIRST, amount_cents NULLS FIRST,
        card_new_value NULLS FIRST, status NULLS FIRST, error_code NULLS FIRST) AS k
      FROM ledger WHERE card_id IS NOT NULL AND card_new_value IS NOT NULL),
bal AS (SELECT d.day, c.card_id, arg_max_null(c.card_new_value, c.k) AS balance
        FROM days d JOIN k c ON CAST(c.transaction_date AS DATE) <= d.day GROUP BY d.day, c.card_id)
SELECT d.day, CAST(coalesce(sum(balance), 0) AS BIGINT) AS float_cents, count(card_id) AS cards,
       count(*) FILTER (WHERE balance < 0) AS negative_cards
FROM days d LEFT JOIN bal USING (day) GROUP BY d.day
"""


def incremental_suspect_changes(spark: SparkSession, base_dir: str, business_date: str | dt.date = "2024-01-16",
                                rows_per_segment: int = ROWS_PER_SEGMENT) -> DataFrame:
    """Breaks added and cleared when the date's new feed rows join the ledger.

    Only cards that receive new rows can change. Their rows are put in order once, old and new together: a
    ledger row right after another ledger row is judged as before, so only new rows and those right after one are compared.
    """
    d = as_date(business_date)
    t = Tables(spark, base_dir)
    shared_work_dir(spark)
    # Saved, since the set difference would otherwise be made again for each use.
    fresh = new_transactions(t.raw_transactions, t.ledger, d).where(F.col("card_id").isNotNull()).select(*FEED_COLUMNS).checkpoint()
    rows = t.ledger.select(*FEED_COLUMNS, F.lit(True).alias("known")).unionByName(fresh.withColumn("known", F.lit(False)))
    rows = rows.join(fresh.select("card_id").distinct(), "card_id", "left_semi")
    hist = ordered_history(rows, "card_id", rows_per_segment, known="known")
    earlier = F.col("previous_known.card_new_value")
    was_break = F.col("known") & F.col("previous_known").isNotNull() & ~F.coalesce(F.col("card_old_value") <= earlier, F.lit(False))
    unmoved = F.col("known") & F.col("previous_known").isNotNull() & F.col("previous_new_value").eqNullSafe(earlier)

    def suspect(previous: Column, n: int) -> Column:
        return F.struct(*fraud.SUSPECT_COLUMNS[:-1], previous.alias("previous_new_value"), F.lit(n).alias("_n"))

    sides = F.array(F.when(fraud.is_break(), suspect(F.col("previous_new_value"), 1)), F.when(was_break, suspect(earlier, -1)))
    both = hist.where(~unmoved).select(F.explode(F.array_compact(sides)).alias("s")).select("s.*")
    net = both.groupBy(*fraud.SUSPECT_COLUMNS).agg(F.sum("_n").cast("int").alias("_n")).where(F.col("_n") != 0)
    change = F.when(F.col("_n") > 0, F.lit("added")).otherwise(F.lit("cleared"))
    return net.select(*fraud.SUSPECT_COLUMNS, F.explode(F.array_repeat(change, F.abs("_n"))).alias("change"))


def arrival_order_balance_alerts(spark: SparkSession, base_dir: str, rows_per_segment: int = ROWS_PER_SEGMENT) -> DataFrame:
    """Feed rows whose old value exceeds the new value of the same card's previously arrived row.

    Rows are taken in arrival order (download time, then number, then
    transaction time); exact copies after the first are skipped.
    """
    rows = Tables(spark, base_dir).raw_transactions.select(*FEED_COLUMNS).distinct()
    hist = ordered_history(rows, "card_id", rows_per_segment, order=arrival_order())
    return hist.where(fraud.is_break()).select(*fraud.SUSPECT_COLUMNS, "download_date")


ARRIVAL_ORDER_BALANCE_ALERTS_SQL = """
WITH d AS (SELECT DISTINCT transaction_nr, download_date, terminal_id, card_id, transaction_date, card_old_value,
                  amount_cents, card_new_value, status, error_code FROM raw_transactions WHERE card_id IS NOT NULL),
h AS (SELECT *, row_number() OVER w AS seq, lag(card_new_value) OVER w AS previous_new_value FROM d
      WINDOW w AS (PARTITION BY card_id ORDER BY download_date, transaction_nr ASC NULLS LAST,
                   transaction_date ASC NULLS LAST, terminal_id NULLS FIRST, card_old_value NULLS FIRST,
                   amount_cents NULLS FIRST, card_new_value NULLS FIRST, status NULLS FIRST, error_code NULLS FIRST))
SELECT transaction_nr, terminal_id, card_id, transaction_date, card_old_value, card_new_value, previous_new_value,
       download_date
FROM h WHERE seq > 1 AND NOT coalesce(card_old_value <= previous_new_value, false)
"""


_CHANGES_ORDER = _ORDER_SQL

INCREMENTAL_SUSPECT_CHANGES_SQL = f"""
WITH fresh AS (
  SELECT transaction_nr, download_date, terminal_id, card_id, transaction_date, card_old_value, amount_cents,
         card_new_value, status, error_code FROM raw_transactions WHERE CAST(download_date AS DATE) <= DATE '2024-01-16'
  EXCEPT SELECT transaction_nr, download_date, terminal_id, card_id, transaction_date, card_old_value, amount_cents,
         card_new_value, status, error_code FROM ledger),
before_rows AS (SELECT transaction_nr, download_date, terminal_id, card_id, transaction_date, card_old_value,
                       amount_cents, card_new_value, status, error_code FROM ledger WHERE card_id IS NOT NULL),
after_rows AS (SELECT * FROM before_rows UNION ALL SELECT * FROM fresh WHERE card_id IS NOT NULL),
b AS (SELECT *, row_number() OVER w AS seq, lag(card_new_value) OVER w AS previous_new_value FROM before_rows
      WINDOW w AS (PARTITION BY card_id ORDER BY {_CHANGES_ORDER})),
a AS (SELECT *, row_number() OVER w AS seq, lag(card_new_value) OVER w AS previous_new_value FROM after_rows
      WINDOW w AS (PARTITION BY card_id ORDER BY {_CHANGES_ORDER})),
bs AS (SELECT transaction_nr, terminal_id, card_id, transaction_date, card_old_value, card_new_value, previous_new_value
       FROM b WHERE seq > 1 AND NOT coalesce(card_old_value <= previous_new_value, false)),
as_ AS (SELECT transaction_nr, terminal_id, card_id, transaction_date, card_old_value, card_new_value, previous_new_value
        FROM a WHERE seq > 1 AND NOT coalesce(card_old_value <= previous_new_value, false))
SELECT *, 'added' AS change FROM (SELECT * FROM as_ EXCEPT ALL SELECT * FROM bs)
UNION ALL
SELECT *, 'cleared' FROM (SELECT * FROM bs EXCEPT ALL SELECT * FROM as_)
"""


def card_topups_implied(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per card and transaction day, value that appeared between consecutive uses (implied top-ups).

    A rise is the balance before a use minus the balance left by the card's
    previous use, in comparison order; positive rises are value loaded off
    the feed (or unexplained).  Rows with either balance NULL are not counted.
    """
    hist = fraud.card_balance_history(Tables(spark, base_dir).ledger)
    rises = hist.where(F.col("rise") > 0)
    return rises.groupBy("card_id", F.to_date("transaction_date").alias("day")).agg(
        F.count("*").alias("topups"), F.sum("rise").alias("topup_cents")
    )


CARD_TOPUPS_IMPLIED_SQL = _HISTORY_SQL + """
SELECT card_id, CAST(transaction_date AS DATE) AS day, count(*) AS topups, CAST(sum(rise) AS BIGINT) AS topup_cents
FROM hb WHERE rise > 0 GROUP BY 1, 2
"""
