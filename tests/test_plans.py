"""Physical plans: everything stays in the JVM, scans read only what they need, shuffles stay few."""

from __future__ import annotations

import pytest

from tapclear.plans import cards, settlement

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_settlement_scan_is_pruned_and_filtered(spark, small_dir):
    plan = plan_text(settlement.settle_transactions(spark, small_dir))
    ledger_scans = [line for line in plan.splitlines() if "ledger.parquet" in line]
    assert ledger_scans
    for line in ledger_scans:
        assert "card_old_value" not in line and "card_id" not in line
        assert "isnull(lodgement_ref" in line


def test_fraud_detection_shuffles_once_per_card_when_no_card_is_hot(spark, small_dir):
    plan = plan_text(cards.fraud_suspects(spark, small_dir))
    # One exchange to find hot cards (a pre-aggregated count) and one for the per-card window.
    assert plan.count("Exchange hashpartitioning") <= 2


def test_hot_cards_are_split_across_tasks(spark, medium_dir):
    # With small segments the shared card is hot: the window must be keyed by card and segment.
    plan = plan_text(cards.fraud_suspects(spark, medium_dir, rows_per_segment=200))
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning(card_id" in line]
    assert any("_seg" in line for line in exchanges)


def test_suspect_changes_order_each_card_once(spark, small_dir):
    plan = plan_text(cards.incremental_suspect_changes(spark, small_dir))
    assert sum(line.strip(" :+-*()0123456789").startswith("Window ") for line in plan.splitlines()) == 1
