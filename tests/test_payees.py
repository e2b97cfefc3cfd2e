"""Accounts with merchants on small hand-made tables: advices as files, hot payments, and reversals that end after one call."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from tapclear.plans import payees, steps
from tapclear.plans.store import SettlementStore
from tapclear.sources.schemas import LEDGER
from tests import fixture_tables as fx
from tests.sql_check import normalise

D = dt.date(2024, 2, 5)


def rows(df):
    return normalise(tuple(r) for r in df.collect())


def test_each_payment_has_an_advice_of_its_own(spark, tmp_path):
    store = SettlementStore.create(spark, fx.write_tables(spark, str(tmp_path / "tables")), str(tmp_path / "store"))
    steps.ingest(store, D)
    amounts = {r.lodgement_ref: r.amount_cents for r in steps.pay(store, D).collect()}
    lines = payees.send_advices(store, D)
    ends = lines.groupBy("lodgement_ref").agg(F.max_by("running_cents", "line_nr").alias("end")).collect()
    assert {r.lodgement_ref: r.end for r in ends} == amounts
    folder = tmp_path / "store" / "published" / "Advices_05022024"
    files = sorted(folder.glob("lodgement_ref=*/*.csv"))
    assert len(files) == len(amounts) == 2
    assert [len(f.read_text().splitlines()) - 1 for f in files] == [2, 3]
    written = [f.stat().st_mtime_ns for f in files]
    assert rows(payees.send_advices(store, D)) == rows(lines)
    assert [f.stat().st_mtime_ns for f in sorted(folder.glob("lodgement_ref=*/*.csv"))] == written


def test_long_advices_are_the_same_in_segments(spark, small_dir):
    store = SettlementStore.create(spark, small_dir)
    whole = payees.advice_lines(store.ledger(), store.settlements())
    assert rows(payees.advice_lines(store.ledger(), store.settlements(), rows_per_segment=7)) == rows(whole)


def test_a_date_s_advices_leave_other_rows_out_of_the_join(spark, small_dir):
    store = SettlementStore.create(spark, small_dir)
    payments = store.settlements().where("settlement_date = DATE '2024-01-15'")
    lines = payees.advice_lines(store.ledger(), payments)
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"lodgement_ref#\d+ >= 15012024\d+.*lodgement_ref#\d+ <= 15012024\d+", plan)
    assert payees.advice_lines(store.ledger(), payments.limit(0)).count() == 0


def test_advices_of_unusual_references(spark):
    """References and rows are made up: other forms than a date and a number, missing ones, and a row that is there twice."""
    refs = ["150120240000002", "150120240000002", "", "~", None, "150120240000001", "zz"]
    ledger = spark.createDataFrame([(*r, ref) for r, ref in zip(fx.feed_rows(), refs)], LEDGER)
    payments = spark.createDataFrame([("150120240000002", 1), ("", 2), ("~", 3), ("15012024", 4)], "lodgement_ref string, merchant_id long")
    lines = payees.advice_lines(ledger, payments)
    assert sorted((r.lodgement_ref, r.merchant_id, r.line_nr, r.transaction_nr, r.running_cents) for r in lines.collect()) == [
        ("", 2, 1, 2, 501), ("150120240000002", 1, 1, 1, 1500), ("150120240000002", 1, 2, 1, 3000), ("~", 3, 1, 3, 2000)]


def test_a_replaced_transaction_is_paid_once(spark, tmp_path):
    later = fx.DOWNLOAD + dt.timedelta(days=1)
    sent = fx.feed_rows([(1, "T000000001", 1, 10000, 3000, 7000, "OK", None), (2, "T000000001", 1, 7000, 500, 6500, "OK", None)])
    again = fx.feed_rows([(1, "T000000001", 1, 10000, 2500, 7500, "OK", None)], later)  # corrects the first row
    store = SettlementStore.create(spark, fx.write_tables(spark, str(tmp_path / "tables"), raw_transactions=sent + again), str(tmp_path / "store"))
    day = later.date()
    steps.ingest(store, day)
    new = payees.reverse_superseded(store, day).collect()
    assert [(r.transaction_nr, r.terminal_id, r.amount_cents, r.status, r.card_id, r.lodgement_ref) for r in new] == [(1, "T000000001", -3000, "REVERSED", None, None)]
    version = store.state().version
    assert payees.reverse_superseded(store, day).count() == 0 and store.state().version == version
    assert [r.amount_cents for r in steps.pay(store, day).collect()] == [3000]
    assert payees.reverse_superseded(store, day).count() == 0
