"""The daily batch on the hand-made tables: payments, stamps, files, guard, failures and restarts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tapclear.operators import runs as rn
from tapclear.plans import documents
from tapclear.plans.store import SettlementStore
from tests import fixture_tables as fx

D = dt.date(2024, 2, 5)

BANK = [
    "0                 01WBC       S/CARD BUS PAYMENTS       038559INVOICES    050224",
    "1062-001000000011 500000002001Harbour Cafe                     F 050220240000001032-797   001006SMARTCARD TRANS 00000000",
    "1062-003000000033 500000004450Northern Beaches Community LaundrF 050220240000002032-797   001006SMARTCARD TRANS 00000000",
    "1032-000000000099 130000006451CLEARING ACCOUNT                 N 800500000000000032-797   001006SMARTCARD TRANS 00000000",
    "7999-999            000000000000000064510000006451                    000003",
]

SUMMARY = [
    "                                 Payments of 05-Feb-2024",
    "File: DBS_05022024_XL.dat",
    "",
    "      Paid  Reference        Merchant   Account            Payee",
    "     20.01  050220240000001  100000001  062-001000000011   Harbour Cafe",
    "     44.50  050220240000002  100000003  062-003000000033   Northern Beaches Community Laundry Co",
    "",
    "     64.51  paid in 2 payments",
    "     64.51  debited to  032-000000000099  CLEARING ACCOUNT",
    "       .00  difference",
]

FRAUD = [
    "               Cards with more money than their last use left, 05-Feb-2024",
    "File: Fraud_05022024_XL.dat",
    "",
    "Card               Used on    Terminal    Transaction    Was left       Found   Left then",
    "00000000000000001  04-FEB-24  T000000003  3                 79.99       90.55       70.55",
    "00000000000000002  04-FEB-24  T000000004  6                             19.50         .50",
    "",
    "2 uses of 2 cards",
]


@pytest.fixture()
def tables(spark, tmp_path):
    return fx.write_tables(spark, str(tmp_path / "tables"))


def store_for(spark, folder, tmp_path):
    return SettlementStore.create(spark, folder, str(tmp_path / "store"))


def published(spark, store, name):
    return [r.value for r in spark.read.text(f"{store.published}/{name}").collect()]


@pytest.mark.parametrize("rows", [[], [("DMIN", Decimal("20.00")), ("DMIN", Decimal("1.00"))]], ids=["none", "two"])
def test_minimum_must_be_single_even_for_counts(spark, tmp_path, rows):
    from tapclear.plans import settlement

    folder = fx.write_tables(spark, str(tmp_path / "tables"), settlement_parameters=rows,
                             ledger=[r + (None,) for r in fx.feed_rows()[1:]])
    with pytest.raises(Exception, match="DMIN"):
        settlement.settlement_eligibility(spark, folder, D).count()
    with pytest.raises(Exception, match="DMIN"):
        settlement.minimum_amount(spark, folder).count()


def test_attempts_at_the_same_time_get_ids_of_their_own(spark, tables, tmp_path, monkeypatch):
    store = store_for(spark, tables, tmp_path)
    before = store.runs()
    monkeypatch.setattr(store, "runs", lambda: before)  # neither sees the other's start row yet
    first, second = store.open_run(D), store.open_run(D)
    monkeypatch.undo()
    assert first != second
    assert {rn.guard(store.runs(), D, own_run_id=i).first().decision for i in (first, second)} == {"RUNNING"}


def test_summary_prints_large_amounts_and_long_titles_whole(spark, tmp_path):
    title = "A title of more than thirty-five characters, all of it"
    folder = fx.write_tables(spark, str(tmp_path / "tables"), merchants=[(1, title, "062001", "11")],
                             settlements=[("050220240000001", 1, 500_000_000, D, "F", 1)])
    lines = [r.line for r in documents.banking_summary_text(spark, folder, D).orderBy("line_nr").collect()]
    assert "5000000.00" in lines[4] and lines[4].endswith(title) and lines[6].startswith("5000000.00  paid")
