"""Single steps on the hand-made tables: each commits once, finds nothing the second time, and leaves no trace when it stops."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tapclear.plans import documents, steps
from tapclear.plans.store import SettlementStore
from tests import fixture_tables as fx
from tests.sql_check import normalise

D = dt.date(2024, 2, 5)


@pytest.fixture()
def store(spark, tmp_path):
    return SettlementStore.create(spark, fx.write_tables(spark, str(tmp_path / "tables")), str(tmp_path / "store"))


def rows(df):
    return normalise(tuple(r) for r in df.collect())


def test_a_bank_file_that_fails_marks_nothing(spark, tmp_path):
    long_account = [fx.MERCHANTS[0][:3] + ("0000000011",), *fx.MERCHANTS[1:]]
    store = SettlementStore.create(spark, fx.write_tables(spark, str(tmp_path / "tables"), merchants=long_account), str(tmp_path / "store"))
    steps.ingest(store, D)
    steps.pay(store, D)
    with pytest.raises(Exception, match="longer than nine characters"):
        steps.print_bank_file(store, D)
    assert {r.print_status for r in store.settlements().collect()} == {"F"}


def test_missed_payments_are_taken_back_and_paid_again(store):
    steps.ingest(store, D)
    steps.pay(store, D)
    before = rows(store.ledger().drop("lodgement_ref"))
    taken = {r.merchant_id: (r.rows_reopened, r.reopened_cents, r.amount_cents) for r in steps.reopen_unprinted(store, D + dt.timedelta(days=1)).collect()}
    assert taken == {100000001: (2, 2001, 2001), 100000003: (3, 4450, 4450)}
    assert store.settlements().count() == 0 and store.open_rows().count() == 9 and rows(store.ledger().drop("lodgement_ref")) == before
    assert steps.reopen_unprinted(store, D + dt.timedelta(days=1)).count() == 0
    again = {r.lodgement_ref: r.amount_cents for r in steps.pay(store, D).collect()}
    assert again == {"050220240000003": 2001, "050220240000004": 4450}  # references taken back are not used again
    assert rows(steps.compact_ledger(store).drop("lodgement_ref")) == before
    assert {r.lodgement_ref for r in store.ledger().where("lodgement_ref is not null").collect()} == set(again)


def test_doubtful_rows_are_held_once(store):
    held = steps.hold_doubtful_rows(store).count()
    assert store.quarantine().count() == held
    steps.hold_doubtful_rows(store)
    assert store.quarantine().count() == held


def test_lost_and_cut_files_are_written_again(spark, small_dir, tmp_path):
    folder = tmp_path / "files"
    first = rows(documents.republish_day_files(spark, small_dir, folder=str(folder)))
    names = ["DBS_12012024_XL.dat", "DS_12012024_XL.dat", "Fraud_12012024_XL.dat"]
    assert sorted(p.name for p in folder.iterdir() if not p.name.startswith(".")) == names and len(first) == 3
    whole, untouched = (folder / names[1]).read_text(), (folder / names[0]).stat()
    (folder / names[1]).write_text(whole[: len(whole) // 2])  # cut off for the test
    (folder / names[2]).rename(tmp_path / "lost")
    assert rows(documents.republish_day_files(spark, small_dir, folder=str(folder))) == first
    assert (folder / names[1]).read_text() == whole and (folder / names[2]).is_dir()
    assert (folder / names[0]).stat().st_mtime_ns == untouched.st_mtime_ns
    assert documents.republish_day_files(spark, small_dir, "2023-12-25").count() == 0  # no run that day


def test_compaction_job_equals_three_days_of_steps(spark, small_dir):
    store = SettlementStore.create(spark, small_dir)
    for day in (16, 17, 18):
        steps.ingest(store, dt.date(2024, 1, day))
        steps.pay(store, dt.date(2024, 1, day))
    assert rows(steps.ledger_compaction(spark, small_dir)) == rows(store.ledger())
    assert store.ledger().select(*[c for c in store.ledger().columns if c != "lodgement_ref"]).distinct().count() == store.ledger().count()
    assert store.ledger().where(F.col("lodgement_ref").isNotNull()).count() > store.base.ledger.where(F.col("lodgement_ref").isNotNull()).count()
