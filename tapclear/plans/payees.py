"""Accounts with merchants: balances from day to day, itemised payment advices, and money that went to the wrong one or was counted twice."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapclear.functions.formats import as_date
from tapclear.operators.card_order import ROWS_PER_SEGMENT, with_segments
from tapclear.operators.matching import merchant_owners, with_merchant
from tapclear.plans.steps import LAST_SETTLED_DATE, NEXT_BUSINESS_DATE
from tapclear.plans.store import SettlementStore
from tapclear.sources.folders import exists, move
from tapclear.sources.schemas import LEDGER
from tapclear.sources.tables import Tables
from tapclear.sources.text import LINES_PER_PART

#: Status of ledger rows that take back superseded ones.
REVERSED = "REVERSED"


# -- balances ------------------------------------------------------------------

def merchant_payables_rollforward(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per merchant and day with card turnover or payments: what was owed before, what came and was paid, and what is owed after."""
    t = Tables(spark, base_dir)
    used = with_merchant(t.ledger.select("terminal_id", "amount_cents", F.to_date("download_date").alias("day")), t.terminals, t.merchants)
    zero = F.lit(0).cast("long")
    moves = used.select("merchant_id", "day", F.col("amount_cents").alias("turnover"), zero.alias("paid")).unionByName(
        t.settlements.select("merchant_id", F.col("settlement_date").alias("day"), zero.alias("turnover"), F.col("amount_cents").alias("paid")))
    days = moves.groupBy("merchant_id", "day").agg(*[F.coalesce(F.sum(c), zero).alias(f"{c}_cents") for c in ("turnover", "paid")])
    # One row per merchant and day is left to put in order.
    change = F.col("turnover_cents") - F.col("paid_cents")
    closing = F.sum(change).over(Window.partitionBy("merchant_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    return days.withColumn("closing_cents", closing).select(
        "merchant_id", "day", (F.col("closing_cents") - change).alias("opening_cents"), "turnover_cents", "paid_cents", "closing_cents")


MERCHANT_PAYABLES_ROLLFORWARD_SQL = """
WITH m AS (SELECT t.merchant_id, CAST(l.download_date AS DATE) AS day, l.amount_cents AS turnover, 0 AS paid
           FROM ledger l JOIN terminals t USING (terminal_id) JOIN merchants USING (merchant_id)
           UNION ALL SELECT merchant_id, settlement_date, 0, amount_cents FROM settlements),
d AS (SELECT merchant_id, day, CAST(coalesce(sum(turnover), 0) AS BIGINT) AS turnover_cents, CAST(coalesce(sum(paid), 0) AS BIGINT) AS paid_cents FROM m GROUP BY ALL)
SELECT merchant_id, day,
       CAST(coalesce(sum(turnover_cents - paid_cents) OVER (PARTITION BY merchant_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS opening_cents,
       turnover_cents, paid_cents, CAST(sum(turnover_cents - paid_cents) OVER (PARTITION BY merchant_id ORDER BY day) AS BIGINT) AS closing_cents
FROM d
"""


# -- advices -------------------------------------------------------------------

def advice_lines(ledger: DataFrame, payments: DataFrame, rows_per_segment: int = ROWS_PER_SEGMENT) -> DataFrame:
    """The ledger rows that each payment paid, numbered in order of use, with the sum so far.

    A payment of more than ``rows_per_segment`` rows is dealt over several tasks, each of which starts from the sums of those before it.
    """
    order = [F.col(c).asc_nulls_last() for c in ("transaction_date", "transaction_nr", "download_date", "terminal_id", "card_id", "card_old_value",
                                                 "amount_cents", "card_new_value", "status", "error_code")]
    # References begin with the date of payment, so a date's lie close together; other rows are left out before the join moves any.
    first, last = payments.agg(F.min("lodgement_ref"), F.max("lodgement_ref")).first()
    near = ledger.where(F.col("lodgement_ref").between(F.lit(first), F.lit(last)))
    paid = near.join(payments.select("lodgement_ref", "merchant_id"), "lodgement_ref")
    dealt = with_segments(paid, "lodgement_ref", rows_per_segment, order)
    segment = ["lodgement_ref"] if dealt is None else ["lodgement_ref", "_seg"]
    so_far = Window.partitionBy(*segment).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    columns = ["merchant_id", "transaction_nr", "terminal_id", "transaction_date", "amount_cents"]
    lines = (paid if dealt is None else dealt).select(
        *segment, *columns, F.count("*").over(so_far).alias("line_nr"), F.coalesce(F.sum("amount_cents").over(so_far), F.lit(0)).alias("running_cents"))
    if dealt is not None:
        earlier = Window.partitionBy("lodgement_ref").orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
        sums = dealt.groupBy(*segment).agg(F.count("*").alias("rows"), F.sum("amount_cents").alias("cents"))
        before = sums.select(*segment, *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("rows", "cents")])
        lines = lines.join(before, segment).withColumns(
            {"line_nr": F.col("line_nr") + F.col("rows_before"), "running_cents": F.col("running_cents") + F.col("cents_before")})
    return lines.select("lodgement_ref", "line_nr", *columns, "running_cents")


def send_advices(store: SettlementStore, settlement_date: str | dt.date) -> DataFrame:
    """Publish an advice for each payment of the date, as CSV in a folder of its own; returns all their lines.

    An advice is one file, or several in order beyond a million lines. All of a date's advices appear at once, and a second call leaves them alone.
    """
    d = as_date(settlement_date)
    payments = store.settlements().where(F.col("settlement_date") == F.lit(d))
    lines = store.write(advice_lines(store.ledger(), payments), store.new_folder("advices"))
    target = f"{store.published}/Advices_{d:%d%m%Y}"
    if not exists(store.spark, target):
        scratch = f"{store.published}/.writing/{uuid.uuid4().hex}"
        part = F.floor((F.col("line_nr") - 1) / LINES_PER_PART)
        files = lines.repartition("lodgement_ref", part).sortWithinPartitions("lodgement_ref", "line_nr")
        files.write.partitionBy("lodgement_ref").option("header", True).csv(scratch)
        move(store.spark, scratch, target)
    return lines


def remittance_advices(spark: SparkSession, base_dir: str, settlement_date: str | dt.date = LAST_SETTLED_DATE) -> DataFrame:
    """Send every merchant paid on the date the list of transactions behind its payment, from a new store; returns all lines."""
    return send_advices(SettlementStore.create(spark, base_dir), settlement_date)


REMITTANCE_ADVICES_SQL = """
SELECT l.lodgement_ref, row_number() OVER w AS line_nr, s.merchant_id, l.transaction_nr, l.terminal_id, l.transaction_date, l.amount_cents,
       CAST(coalesce(sum(l.amount_cents) OVER (w ROWS UNBOUNDED PRECEDING), 0) AS BIGINT) AS running_cents
FROM ledger l JOIN settlements s USING (lodgement_ref) WHERE s.settlement_date = DATE '2024-01-15'
WINDOW w AS (PARTITION BY l.lodgement_ref ORDER BY l.transaction_date NULLS LAST, l.transaction_nr NULLS LAST, l.download_date NULLS LAST, l.terminal_id NULLS LAST,
             l.card_id NULLS LAST, l.card_old_value NULLS LAST, l.amount_cents NULLS LAST, l.card_new_value NULLS LAST, l.status NULLS LAST, l.error_code NULLS LAST)
"""


def advice_differences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments of any date whose ledger rows don't add up to the amount paid, so that their advice would end at another sum."""
    t = Tables(spark, base_dir)
    itemised = t.ledger.where("lodgement_ref is not null").groupBy("lodgement_ref").agg(F.coalesce(F.sum("amount_cents"), F.lit(0)).alias("itemised_cents"))
    return t.settlements.join(itemised, "lodgement_ref").where(F.col("itemised_cents") != F.coalesce("amount_cents", F.lit(0))).select(
        "lodgement_ref", "merchant_id", "settlement_date", "amount_cents", "itemised_cents")


ADVICE_DIFFERENCES_SQL = """
SELECT lodgement_ref, s.merchant_id, s.settlement_date, s.amount_cents, CAST(coalesce(sum(l.amount_cents), 0) AS BIGINT) AS itemised_cents
FROM settlements s JOIN ledger l USING (lodgement_ref) GROUP BY ALL HAVING coalesce(sum(l.amount_cents), 0) <> coalesce(s.amount_cents, 0)
"""


# -- terminals that changed hands ----------------------------------------------

def terminal_handover_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger rows that were paid, or will be, to another merchant than the one who owned the terminal when the card was used."""
    t = Tables(spark, base_dir)
    # Of two owners from the same day the later recorded one counts; each owns the terminal until the next one's first day.
    owners = t.terminal_owners.groupBy("terminal_id", "valid_from").agg(F.max_by("merchant_id", "ownership_id").alias("owner_merchant_id"))
    owners = owners.withColumn("until", F.lead("valid_from").over(Window.partitionBy("terminal_id").orderBy("valid_from")))
    owners = owners.join(t.merchants.select(F.col("merchant_id").alias("owner_merchant_id")), "owner_merchant_id", "left_semi")
    paid = t.settlements.select("lodgement_ref", F.col("merchant_id").alias("payee_merchant_id"))
    due = merchant_owners(t.terminals, t.merchants).select("terminal_id", F.col("merchant_id").alias("payee_merchant_id"))
    columns = [*LEDGER.fieldNames(), "payee_merchant_id"]
    rows = t.ledger.join(paid, "lodgement_ref").select(*columns).unionByName(
        t.ledger.where("lodgement_ref is null").join(due, "terminal_id").select(*columns))
    day = F.to_date(rows.transaction_date)
    owned = (rows.terminal_id == owners.terminal_id) & (day >= owners.valid_from) & (owners.until.isNull() | (day < owners.until))
    return rows.join(owners, owned & (rows.payee_merchant_id != owners.owner_merchant_id)).select(*[rows[c] for c in columns], "owner_merchant_id")


def terminal_handover_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per pair of payee and true owner: what the payee received for the owner, and what it is about to. ``terminal_handover_rows`` lists the rows."""
    paid = F.col("lodgement_ref").isNotNull()
    count = lambda which, name: F.count(F.when(which, 1)).alias(name)
    cents = lambda which, name: F.coalesce(F.sum(F.when(which, F.col("amount_cents"))), F.lit(0)).alias(name)
    return terminal_handover_rows(spark, base_dir).groupBy("payee_merchant_id", "owner_merchant_id").agg(
        count(paid, "paid_rows"), cents(paid, "paid_cents"), count(~paid, "open_rows"), cents(~paid, "open_cents"))


_HANDOVER_SQL = """
WITH x AS (SELECT l.*, CASE WHEN l.lodgement_ref IS NULL THEN m.merchant_id ELSE s.merchant_id END AS payee_merchant_id,
                  (SELECT arg_max(o.merchant_id, (o.valid_from, o.ownership_id)) FROM terminal_owners o
                   WHERE o.terminal_id = l.terminal_id AND o.valid_from <= CAST(l.transaction_date AS DATE)
                     AND NOT EXISTS (SELECT 1 FROM terminal_owners n WHERE n.terminal_id = o.terminal_id AND n.valid_from <= CAST(l.transaction_date AS DATE)
                                     AND (n.valid_from, n.ownership_id) > (o.valid_from, o.ownership_id))) AS owner_merchant_id
           FROM ledger l LEFT JOIN settlements s USING (lodgement_ref) LEFT JOIN terminals t ON t.terminal_id = l.terminal_id LEFT JOIN merchants m ON m.merchant_id = t.merchant_id),
r AS (SELECT * FROM x WHERE payee_merchant_id <> owner_merchant_id AND owner_merchant_id IN (SELECT merchant_id FROM merchants))
"""

TERMINAL_HANDOVER_ROWS_SQL = _HANDOVER_SQL + "SELECT * FROM r"

TERMINAL_HANDOVER_CORRECTIONS_SQL = _HANDOVER_SQL + """
SELECT payee_merchant_id, owner_merchant_id, count(lodgement_ref) AS paid_rows,
       CAST(coalesce(sum(amount_cents) FILTER (WHERE lodgement_ref IS NOT NULL), 0) AS BIGINT) AS paid_cents, count(*) - count(lodgement_ref) AS open_rows,
       CAST(coalesce(sum(amount_cents) FILTER (WHERE lodgement_ref IS NULL), 0) AS BIGINT) AS open_cents
FROM r GROUP BY ALL
"""


# -- transactions that were sent again -----------------------------------------

def reversals(ledger: DataFrame, d: dt.date) -> DataFrame:
    """New ledger rows that take back what later downloads of the same transactions replaced, less what was taken back before."""
    standing = F.coalesce(F.col("status") != REVERSED, F.lit(True))
    versions = ledger.where("transaction_nr is not null").groupBy("transaction_nr", "terminal_id", "download_date").agg(
        F.count(F.when(standing, 1)).alias("rows"), F.sum(F.when(standing, F.col("amount_cents"))).alias("cents"),
        F.coalesce(F.sum(F.when(~standing, F.col("amount_cents"))), F.lit(0)).alias("reversed"),
        F.max(F.when(standing, F.col("transaction_date"))).alias("transaction_date"))
    latest = F.max(F.when(F.col("rows") > 0, F.col("download_date"))).over(Window.partitionBy("transaction_nr"))
    replaced = (F.col("rows") > 0) & (F.col("download_date") < F.col("latest"))
    surplus = versions.withColumn("latest", latest).where("terminal_id is not null").groupBy("transaction_nr", "terminal_id").agg(
        (F.sum(F.when(replaced, F.col("cents"))) + F.sum("reversed")).alias("surplus"), F.max(F.when(replaced, F.col("transaction_date"))).alias("transaction_date"))
    named = {"transaction_nr": F.col("transaction_nr"), "terminal_id": F.col("terminal_id"), "transaction_date": F.col("transaction_date"),
             "download_date": F.lit(d).cast("timestamp_ntz"), "amount_cents": -F.col("surplus"), "status": F.lit(REVERSED)}
    return surplus.where("surplus <> 0").select(*[named.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in LEDGER.fields])


def reverse_superseded(store: SettlementStore, business_date: str | dt.date) -> DataFrame:
    """Append the reversals to the ledger, where the next settlement offsets them; returns them. A second call finds nothing."""
    folder = store.new_folder("reversals")
    new = store.write(reversals(store.ledger(), as_date(business_date)), folder)
    if not new.isEmpty():
        store.commit(lambda now: now.plus(open=folder))
    return new


def reverse_superseded_rows(spark: SparkSession, base_dir: str, business_date: str | dt.date = NEXT_BUSINESS_DATE) -> DataFrame:
    """Take back ledger rows that a later download of their transaction replaced, in a new store; returns the rows that do so."""
    return reverse_superseded(SettlementStore.create(spark, base_dir), business_date)


REVERSE_SUPERSEDED_ROWS_SQL = """
WITH s AS (SELECT * FROM ledger WHERE transaction_nr IS NOT NULL AND status IS DISTINCT FROM 'REVERSED'),
old AS (SELECT transaction_nr, terminal_id, sum(amount_cents) AS cents, max(transaction_date) AS used
        FROM s WHERE terminal_id IS NOT NULL AND EXISTS (SELECT 1 FROM s n WHERE n.transaction_nr = s.transaction_nr AND n.download_date > s.download_date) GROUP BY ALL),
back AS (SELECT transaction_nr, terminal_id, sum(amount_cents) AS cents FROM ledger WHERE status = 'REVERSED' GROUP BY ALL),
x AS (SELECT old.*, old.cents + coalesce(back.cents, 0) AS surplus FROM old LEFT JOIN back USING (transaction_nr, terminal_id))
SELECT transaction_nr, TIMESTAMP '2024-01-16' AS download_date, terminal_id, NULL AS card_id, used AS transaction_date, NULL AS card_old_value,
       CAST(-surplus AS BIGINT) AS amount_cents, NULL AS card_new_value, 'REVERSED' AS status, NULL AS error_code, NULL AS lodgement_ref
FROM x WHERE surplus <> 0
"""
