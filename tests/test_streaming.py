"""Streaming jobs: same answers as the batch definitions, for any batch size and across restarts."""

from __future__ import annotations

import os
import shutil

import pytest

from tapclear.operators.fraud import fraud_suspects
from tapclear.plans import streams
from tapclear.sources.schemas import RAW_TRANSACTIONS
from tests import fixture_tables as fx
from tests.sql_check import assert_same, normalise

JOBS = ["streaming_ingest", "streaming_balance_breaks", "streaming_merchant_open_totals",
        "streaming_card_last_balance", "streaming_download_volume"]


@pytest.mark.parametrize("name", JOBS)
def test_one_batch_matches_sql(spark, small_dir, name, tmp_path):
    df = getattr(streams, name)(spark, small_dir, root=str(tmp_path / "job"))
    assert_same(df, small_dir, getattr(streams, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", JOBS)
def test_odd_rows_match_sql(spark, odd_dir, name, tmp_path):
    df = getattr(streams, name)(spark, odd_dir, root=str(tmp_path / "job"))
    assert_same(df, odd_dir, getattr(streams, name.upper() + "_SQL"))


@pytest.fixture()
def split_feed(spark, small_dir, tmp_path):
    """The feed cut into five files, in download order, so the stream sees several batches."""
    feed = spark.read.schema(RAW_TRANSACTIONS).parquet(os.path.join(small_dir, "raw_transactions.parquet"))
    folder = tmp_path / "parts"
    feed.repartitionByRange(5, "download_date").write.parquet(str(folder))
    return sorted(str(p) for p in folder.glob("part-*.parquet"))


@pytest.mark.parametrize("name", JOBS)
def test_restart_midway_equals_one_run(spark, small_dir, split_feed, tmp_path, name):
    run = getattr(streams, name)
    feed_dir = tmp_path / "incoming"
    feed_dir.mkdir()
    for p in split_feed[:2]:
        shutil.copy(p, feed_dir)
    root = str(tmp_path / "job")
    run(spark, small_dir, root=root, files_per_batch=1, feed_path=str(feed_dir))
    for p in split_feed[2:]:
        shutil.copy(p, feed_dir)
    resumed = run(spark, small_dir, root=root, files_per_batch=1, feed_path=str(feed_dir))
    assert_same(resumed, small_dir, getattr(streams, name.upper() + "_SQL"))


def test_replayed_batch_adds_nothing(spark, small_dir, tmp_path):
    from pyspark.sql import functions as F

    from tapclear.sources.tables import Tables
    from tapclear.streaming.feed_stream import FeedStreamJob

    t = Tables(spark, small_dir)
    job = FeedStreamJob(spark, t.ledger, str(tmp_path / "job"))
    batch = t.raw_transactions.where(F.col("download_date") >= "2024-01-16")
    job.handle(batch, 0)
    first = normalise(job.appended().collect())
    job.handle(batch, 0)
    job.handle(batch, 1)
    assert normalise(job.appended().where("batch_id = 0").collect()) == first
    assert job.appended().where("batch_id = 1").count() == 0


def test_breaks_with_rows_landing_mid_history(spark, odd_dir, tmp_path):
    feed = spark.read.schema(RAW_TRANSACTIONS).parquet(os.path.join(odd_dir, "raw_transactions.parquet"))
    folder = tmp_path / "mixed"
    # Batches cut across numbers and times, so later batches insert rows before earlier ones.
    feed.repartition(6, "transaction_nr").write.parquet(str(folder))
    df = streams.streaming_balance_breaks(spark, odd_dir, root=str(tmp_path / "job"), files_per_batch=1,
                                          feed_path=str(folder))
    assert_same(df, odd_dir, streams.STREAMING_BALANCE_BREAKS_SQL)


def test_a_batch_opens_only_the_buckets_of_its_cards(spark, small_dir, tmp_path):
    from pyspark.sql import functions as F

    from tapclear.sources.tables import Tables
    from tapclear.streaming.feed_stream import BalanceBreaks, FeedStreamJob

    job = FeedStreamJob(spark, Tables(spark, small_dir).ledger, str(tmp_path / "job"))
    breaks = BalanceBreaks(job)
    breaks.start()
    card = job.ledger.where(F.col("card_id").isNotNull()).select("card_id").limit(1)
    buckets = breaks.cards.of(card)
    assert len(buckets) == 1 < breaks.cards.count
    rows = breaks.history(buckets, 0).select("card_id", F.input_file_name().alias("file")).collect()
    assert card.first().card_id in {r.card_id for r in rows}
    assert all(f"card_bucket={buckets[0]}/" in r.file for r in rows)


def test_card_state_holds_one_entry_per_card(spark, small_dir, split_feed, tmp_path):
    """However many batches came in, and also when the job is run again without new rows."""
    root = tmp_path / "job"
    feed_dir = str(tmp_path / "parts")
    first = streams.streaming_card_last_balance(spark, small_dir, root=str(root), files_per_batch=1, feed_path=feed_dir)
    before = normalise(first.collect())
    again = streams.streaming_card_last_balance(spark, small_dir, root=str(root), files_per_batch=1, feed_path=feed_dir)
    assert normalise(again.collect()) == before
    state = spark.read.format("statestore").load(str(root / "_card_state"))
    assert state.count() == state.select("key.card_id").distinct().count() == len(before)


def test_a_batch_moves_its_cards_histories_once(spark, small_dir, tmp_path, monkeypatch):
    from tapclear.operators import card_order
    from tapclear.sources.tables import Tables
    from tapclear.streaming.feed_stream import BalanceBreaks, FeedStreamJob

    t = Tables(spark, small_dir)
    job = FeedStreamJob(spark, t.ledger, str(tmp_path / "job"))
    breaks = BalanceBreaks(job)
    breaks.start()
    counted = []
    monkeypatch.setattr(card_order, "with_segments", lambda *rows: counted.append(rows))
    job.handle(t.raw_transactions, 0)
    assert not counted  # no card has so many rows that the joined histories must be counted before they are sorted
    assert_same(breaks.current(), small_dir, streams.STREAMING_BALANCE_BREAKS_SQL)


def test_rows_are_counted_once_and_kept_in_one_place(spark, small_dir, tmp_path, monkeypatch):
    from tapclear.operators import card_order
    from tapclear.sources.tables import Tables
    from tapclear.streaming.feed_stream import BalanceBreaks, FeedStreamJob

    t = Tables(spark, small_dir)
    job = FeedStreamJob(spark, t.ledger, str(tmp_path / "job"))
    breaks = BalanceBreaks(job)
    counted = []
    monkeypatch.setattr(card_order, "with_segments", lambda *rows: counted.append(rows))
    breaks.start()
    job.handle(t.raw_transactions, 0)
    assert not counted
    # Histories find the new rows where the job appended them.
    assert {p.parent.name for p in (tmp_path / "job").glob("*/batch_id=0") if any(p.glob("card_bucket=*"))} == {"appended", "suspects", "touched"}
    assert breaks.history(list(range(breaks.cards.count)), 0).count() == job.ledger.unionByName(job.appended().select(*job.ledger.columns)).where("card_id is not null").count()


def test_breaks_after_batches_without_new_rows_or_cards(spark, tmp_path):
    from tapclear.sources.tables import Tables
    from tapclear.streaming.feed_stream import BalanceBreaks, FeedStreamJob

    known = [(*r, None) for r in fx.feed_rows()[2:5]] * 2  # made up: each row is in the ledger twice
    t = Tables(spark, fx.write_tables(spark, str(tmp_path / "tables"), ledger=known))
    job = FeedStreamJob(spark, t.ledger, str(tmp_path / "job"))
    breaks = BalanceBreaks(job)
    breaks.start()
    parts = ["transaction_nr in (2, 3)", "card_id is null", "transaction_nr > 4", "true"]
    for k, part in enumerate(parts):
        job.handle(t.raw_transactions.where(part), k)
    assert [job.appended().where(f"batch_id = {k}").count() for k in range(len(parts))] == [0, 2, 3, 1]
    expected = fraud_suspects(t.ledger.select(*job.ledger.columns).unionByName(job.appended().select(*job.ledger.columns)))
    assert normalise(breaks.current().collect()) == normalise(expected.collect())
