"""The settlement's single steps, each committed to a store on its own: ingest, pay, print, hold back, take back, compact.

Every function that takes a store writes its rows first and publishes them with one commit, so a step that stops midway changes nothing and
can be called again. Called again after its commit, it finds nothing left to do. The daily batch is made of the same
parts and commits them together.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapclear.functions.formats import as_date, dated_file_name
from tapclear.operators import documents as doc
from tapclear.operators import settle as st
from tapclear.operators.ingest import new_transactions
from tapclear.operators.matching import with_merchant
from tapclear.plans import feed
from tapclear.plans.store import SettlementStore, State
from tapclear.sources.folders import exists
from tapclear.sources.schemas import FEED_COLUMNS, LEDGER
from tapclear.sources.text import publish_text

NEXT_BUSINESS_DATE = "2024-01-16"
LAST_SETTLED_DATE = "2024-01-15"

Change = Callable[[State], State]


# -- ingest --------------------------------------------------------------------

def write_ingest(store: SettlementStore, state: State, d: dt.date, folder: str) -> tuple[DataFrame, Change]:
    """Write the feed rows downloaded by ``d`` that the ledger lacks; the change appends them."""
    fresh = new_transactions(store.base.raw_transactions, store.ledger(state), d)
    # Sorted by download time within each file, so download-date filters skip row groups.
    return store.write(fresh.sortWithinPartitions("download_date"), folder), lambda now: now.plus(open=folder)


def ingest(store: SettlementStore, business_date: str | dt.date) -> DataFrame:
    """Append the unseen feed rows to the ledger, unsettled; returns them."""
    folder = store.new_folder("ingest")
    fresh, change = write_ingest(store, store.state(), as_date(business_date), folder)
    store.commit(lambda now: change(now).plus(unreported=folder))
    return fresh


# -- pay -----------------------------------------------------------------------

def write_settlement(store: SettlementStore, state: State, d: dt.date, folder: str) -> tuple[DataFrame, Change]:
    """Write the date's payments and the open rows as they leave them; the change replaces the open rows.

    Rows that no merchant can be paid for are written once and then only read, unless one of them has found its merchant.
    """
    base = store.base
    rows, waiting = store.unlooked_rows(state), state.unpayable
    if waiting and not with_merchant(store.unpayable_rows(state).select("terminal_id"), base.terminals, base.merchants).isEmpty():
        rows, waiting = rows.unionByName(store.unpayable_rows(state)), []
    pays = st.settle(rows, base.terminals, base.merchants, store.all_settlements(state), base.settlement_parameters, d)
    pays = store.write(pays, f"{folder}/settlements")
    after = st.stamp_by_outcome(rows.select(*LEDGER.fieldNames()), base.terminals, base.merchants, pays)
    after.sortWithinPartitions("outcome", "download_date").write.partitionBy("outcome").parquet(f"{store.root}/{folder}/ledger")
    part = {k: [f"{folder}/ledger/outcome={k}"] if store.written(f"{folder}/ledger/outcome={k}") else [] for k in ("paid", "open", "unpayable")}

    def change(now: State) -> State:
        added = [f for f in now.open if f not in state.open]  # ingested meanwhile
        return replace(now, settlements=[*now.settlements, f"{folder}/settlements"], paid=[*now.paid, *part["paid"]],
                       open=[*part["open"], *added], unpayable=[*waiting, *part["unpayable"]])

    return pays, change


def pay(store: SettlementStore, business_date: str | dt.date) -> DataFrame:
    """Pay every eligible merchant and stamp the paid ledger rows; returns the payments with ``transactions_paid``."""
    pays, change = write_settlement(store, store.state(), as_date(business_date), store.new_folder("settlement"))
    store.commit(change)
    return pays


# -- print ---------------------------------------------------------------------

def write_bank_file(store: SettlementStore, settlements: DataFrame, d: dt.date, lines_path: str, folder: str) -> tuple[DataFrame, Change]:
    """Write the lines of the date's bank file and the bank details it used; the change marks its credits printed."""
    credits = doc.bank_credits(settlements, store.base.merchants, d)
    records = doc.bank_records(credits, store.base.organisation)
    lines = doc.bank_lines(records, d)
    lines.write.mode("errorifexists").parquet(lines_path)
    payer = doc.checked_organisation(store.base.organisation)
    store.write(credits.select("lodgement_ref", "account_title", "account_number").crossJoin(F.broadcast(payer)), folder)  # the payer is one row
    return records, lambda now: now.plus(printed=folder)


def print_bank_file(store: SettlementStore, settlement_date: str | dt.date) -> DataFrame:
    """Publish the bank file of the date's unprinted payments, then mark them printed; returns its typed records.

    A file that fails marks nothing. Once a date's file is out, a call without unprinted payments changes nothing.
    """
    d, folder = as_date(settlement_date), store.new_folder("print")
    lines, name = f"{store.root}/{folder}/lines", dated_file_name("DS_", d)
    records, change = write_bank_file(store, store.settlements(), d, lines, f"{folder}/printed")
    records = store.write(records, f"{folder}/records")
    if not exists(store.spark, f"{store.published}/{name}") or not store.spark.read.parquet(f"{store.root}/{folder}/printed").isEmpty():
        publish_text(store.spark, store.spark.read.parquet(lines), store.published, name)
        store.commit(change)
    return records


def reprint_bank_file(store: SettlementStore, settlement_date: str | dt.date) -> DataFrame:
    """The lines of a past day's bank file, with the titles and accounts that it was printed with; changes nothing.

    Payments printed before the store began have no such details; current ones stand in.
    """
    d, state = as_date(settlement_date), store.state()
    settlements = store.settlements(state).where((F.col("settlement_date") == F.lit(d)) & (F.col("print_status") == "T"))
    printed = store.printed(state).join(settlements.select("lodgement_ref", "merchant_id", "amount_cents"), "lodgement_ref")
    kept = printed.select("merchant_id", "lodgement_ref", "amount_cents", "account_title", "account_number")
    others = settlements.join(kept, "lodgement_ref", "left_anti")
    payer = printed.select("org_title", "org_account").limit(1)  # one file has one payer
    if payer.isEmpty():
        payer = doc.checked_organisation(store.base.organisation)
    credits = kept.unionByName(doc.bank_credits(others, store.base.merchants, d, printed=True))
    return doc.bank_lines(doc.bank_records(credits, payer=payer), d)


# -- hold back and take back ---------------------------------------------------

def hold_doubtful_rows(store: SettlementStore) -> DataFrame:
    """Write the feed rows that must not be paid without review to the quarantine table; returns all that are listed now."""
    listed = feed.doubtful_rows(store.base.raw_transactions, store.ledger())
    folder = store.new_folder("quarantine")
    listed = store.write(listed, f"{folder}/listed")
    rows = listed.select(*FEED_COLUMNS, "reason")
    new = store.write(rows.subtract(store.quarantine()), f"{folder}/new")
    if not new.isEmpty():
        store.commit(lambda now: now.plus(quarantine=f"{folder}/new"))
    return listed


def reopen_unprinted(store: SettlementStore, business_date: str | dt.date) -> DataFrame:
    """Take back the payments dated before ``business_date`` that no bank file had; returns them with the ledger rows they free.

    Those rows are open again and the next settlement pays them. References taken back are never used again.
    """
    state, folder = store.state(), store.new_folder("reopened")
    missed = store.settlements(state).where((F.col("print_status") == "F") & (F.col("settlement_date") < F.lit(as_date(business_date))))
    missed = store.write(missed.select("lodgement_ref", "merchant_id", "amount_cents", "settlement_date"), f"{folder}/payments")
    refs = store.write(missed.select("lodgement_ref"), f"{folder}/refs")
    freed = store.write(store.paid_rows(state).join(refs, "lodgement_ref", "left_semi").select(*LEDGER.fieldNames()), f"{folder}/freed")
    store.write(freed.withColumn("lodgement_ref", F.lit(None).cast("string")), f"{folder}/open")
    if not missed.isEmpty():
        store.commit(lambda now: now.plus(open=f"{folder}/open", reopened=f"{folder}/refs"))
    sums = freed.groupBy("lodgement_ref").agg(F.count("*").alias("rows_reopened"), F.sum("amount_cents").alias("reopened_cents"))
    return missed.join(sums, "lodgement_ref", "left").select(*missed.columns, F.coalesce("rows_reopened", F.lit(0)).alias("rows_reopened"), "reopened_cents")


# -- compact -------------------------------------------------------------------

def compact_ledger(store: SettlementStore) -> DataFrame:
    """Fold all rows and stamps committed so far into one ledger snapshot that later runs read; returns the ledger.

    Changes committed while the snapshot is written are kept beside it. A ledger without changes since the last snapshot isn't written again.
    """
    state, folder = store.state(), store.new_folder("snapshot")
    parts = {"paid": store.paid_rows, "open": store.unlooked_rows, "unpayable": store.unpayable_rows}
    if any(len(getattr(state, name)) > 1 for name in parts):
        for name, rows in parts.items():
            store.write(rows(state).select(*LEDGER.fieldNames()), f"{folder}/{name}")

        def change(now: State) -> State:
            def swapped(name: str) -> list[str]:
                before, after = getattr(state, name), getattr(now, name)
                if not set(before) <= set(after):  # a settlement has rewritten these rows meanwhile
                    return after
                return [f"{folder}/{name}", *[f for f in after if f not in before]]
            return replace(now, **{name: swapped(name) for name in parts})

        store.commit(change)
    return store.ledger()


# -- jobs ----------------------------------------------------------------------

def ingest_new_transactions(spark: SparkSession, base_dir: str, business_date: str | dt.date = NEXT_BUSINESS_DATE) -> DataFrame:
    """Append the feed rows that the ledger lacks to it, in a new store; returns them."""
    return ingest(SettlementStore.create(spark, base_dir), business_date)


def settle_transactions(spark: SparkSession, base_dir: str, business_date: str | dt.date = NEXT_BUSINESS_DATE) -> DataFrame:
    """Pay the date's eligible merchants and stamp their rows, in a new store; returns the payments."""
    return pay(SettlementStore.create(spark, base_dir), business_date)


def ledger_stamp(spark: SparkSession, base_dir: str, business_date: str | dt.date = NEXT_BUSINESS_DATE) -> DataFrame:
    """The whole ledger after the date's payments were committed to a new store."""
    store = SettlementStore.create(spark, base_dir)
    pay(store, business_date)
    return store.ledger()


def bank_file_records(spark: SparkSession, base_dir: str, settlement_date: str | dt.date = LAST_SETTLED_DATE) -> DataFrame:
    """Print the date's bank file and mark its payments, in a new store; returns the file's typed records."""
    return print_bank_file(SettlementStore.create(spark, base_dir), settlement_date)


def bank_file_text(spark: SparkSession, base_dir: str, settlement_date: str | dt.date = LAST_SETTLED_DATE) -> DataFrame:
    """Print the date's bank file and mark its payments, in a new store; returns the file's lines."""
    return doc.bank_lines(bank_file_records(spark, base_dir, settlement_date), as_date(settlement_date))


def settlements_mark_printed(spark: SparkSession, base_dir: str, settlement_date: str | dt.date = LAST_SETTLED_DATE) -> DataFrame:
    """All settlements after the date's bank file was printed in a new store."""
    store = SettlementStore.create(spark, base_dir)
    print_bank_file(store, settlement_date)
    return store.settlements()


def feed_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hold doubtful feed rows in the quarantine table of a new store; returns them with reason and versions."""
    return hold_doubtful_rows(SettlementStore.create(spark, base_dir))


def reopen_unprinted_payments(spark: SparkSession, base_dir: str, business_date: str | dt.date = NEXT_BUSINESS_DATE) -> DataFrame:
    """Take back payments that missed their day's bank file, in a new store; returns them with the rows and cents they free."""
    return reopen_unprinted(SettlementStore.create(spark, base_dir), business_date)


REOPEN_UNPRINTED_PAYMENTS_SQL = """
SELECT s.lodgement_ref, s.merchant_id, s.amount_cents, s.settlement_date, count(l.lodgement_ref) AS rows_reopened,
       CAST(sum(l.amount_cents) AS BIGINT) AS reopened_cents
FROM settlements s LEFT JOIN ledger l ON l.lodgement_ref = s.lodgement_ref
WHERE s.print_status = 'F' AND s.settlement_date < DATE '2024-01-16' GROUP BY ALL
"""


def ledger_compaction(spark: SparkSession, base_dir: str, first: str | dt.date = NEXT_BUSINESS_DATE, days: int = 3) -> DataFrame:
    """Ingest and settle some dates in turn, stop one more attempt before its commit, and fold the ledger into one snapshot."""
    store, d = SettlementStore.create(spark, base_dir), as_date(first)
    for _ in range(days):
        ingest(store, d)
        pay(store, d)
        d += dt.timedelta(days=1)
    state = store.state()
    write_ingest(store, state, d, store.new_folder("ingest"))
    write_settlement(store, state, d, store.new_folder("settlement"))  # written, but never committed
    return compact_ledger(store)
