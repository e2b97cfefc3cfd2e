"""Per-card ordering and global numbering give the same answers however the work is split."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tapclear.operators.card_order import comparison_order, with_segments
from tapclear.operators.sequence import number_rows
from tapclear.plans import cards, insights, settlement
from tests import fixture_tables as fx
from tests.sql_check import assert_same


@pytest.mark.parametrize("segment", [5, 60, 1_000_000])
def test_history_independent_of_segments(spark, small_dir, segment):
    assert_same(cards.card_balance_history(spark, small_dir, rows_per_segment=segment), small_dir,
                cards.CARD_BALANCE_HISTORY_SQL)


@pytest.mark.parametrize("segment", [5, 1_000_000])
def test_arrival_alerts_independent_of_segments(spark, odd_dir, segment):
    assert_same(cards.arrival_order_balance_alerts(spark, odd_dir, rows_per_segment=segment), odd_dir,
                cards.ARRIVAL_ORDER_BALANCE_ALERTS_SQL)


@pytest.mark.parametrize("segment", [5, 60, 1_000_000])
def test_suspect_changes_independent_of_segments(spark, odd_dir, segment):
    assert_same(cards.incremental_suspect_changes(spark, odd_dir, rows_per_segment=segment), odd_dir,
                cards.INCREMENTAL_SUSPECT_CHANGES_SQL)


def test_numbering_by_ranges_equals_one_sort(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5003).alias("k"), F.col("id"))
    ranged = number_rows(df, "k", "nr", single_task_rows=10, rows_per_range=700)
    expected = df.withColumn("nr", F.row_number().over(Window.orderBy("k")).cast("long"))
    assert sorted(tuple(r) for r in ranged.select("k", "nr").collect()) == sorted(tuple(r) for r in expected.select("k", "nr").collect())


def test_hot_card_is_cut_evenly_despite_stray_and_missing_numbers(spark):
    rows = spark.range(3000).select(
        F.when(F.col("id") == 0, 10**15).when(F.col("id") % 3 > 0, F.col("id")).alias("transaction_nr"), F.lit("1").alias("card_id"),
        *[F.col("id").cast("int").alias(c) for c in ("transaction_date", "download_date", "terminal_id", "card_old_value", "amount_cents", "card_new_value", "status", "error_code")])
    sizes = [r["count"] for r in with_segments(rows, "card_id", 300, comparison_order()).groupBy("_seg").count().collect()]
    assert sum(sizes) == 3000 and len(sizes) >= 8 and max(sizes) < 900


def test_use_without_a_terminal_counts_as_the_use_before(spark, tmp_path):
    uses = [(1, "T000000001", 1, 1000, 500, 500, "OK", None), (2, None, 1, 500, 400, 100, "OK", None), (3, "T000000001", 1, 400, 0, 400, "OK", None)]
    folder = fx.write_tables(spark, str(tmp_path / "t"), ledger=[r + (None,) for r in fx.feed_rows(uses)])
    assert [(r.rows, r.breaks) for r in cards.suspects_by_terminal(spark, folder).collect()] == [(2, 1)]


def test_month_end_needs_the_minimum_and_days_without_cards_count_none(spark, tmp_path):
    uses = [(1, "T000000001", None, 1000, 500, 500, "OK", None)]
    folder = fx.write_tables(spark, str(tmp_path / "t"), settlement_parameters=[], ledger=[r + (None,) for r in fx.feed_rows(uses)], raw_transactions=[])
    with pytest.raises(Exception, match="DMIN"):
        settlement.carried_forward_merchants(spark, folder, "2024-02-29").count()
    assert [r.cards_estimate for r in insights.approx_daily_active_cards(spark, folder).collect()] == [0.0]
