"""Approximate dashboards and models checked against brute-force answers."""

from __future__ import annotations

import math
from tapclear.plans import insights
from tests.sql_check import duckdb_rows

MATCHED = """ledger l JOIN terminals t ON l.terminal_id = t.terminal_id JOIN merchants m ON m.merchant_id = t.merchant_id"""


def test_distinct_cards_per_merchant(spark, medium_dir):
    got = {r.merchant_id: r for r in insights.approx_distinct_cards_per_merchant(spark, medium_dir).collect()}
    _, exact = duckdb_rows(medium_dir, f"SELECT t.merchant_id, count(DISTINCT l.card_id), count(*) FROM {MATCHED} "
                                       "WHERE l.card_id IS NOT NULL GROUP BY 1")
    assert len(got) == len(exact)
    for merchant, cards, rows in exact:
        est = got[merchant].cards_estimate
        assert got[merchant].rows == rows
        assert est == cards if cards <= 100 else abs(est - cards) <= 0.05 * cards


def test_daily_active_cards(spark, medium_dir):
    got = {r.day: r.cards_estimate for r in insights.approx_daily_active_cards(spark, medium_dir).collect()}
    _, exact = duckdb_rows(medium_dir, "SELECT CAST(transaction_date AS DATE), count(DISTINCT card_id) FROM "
                                       "(SELECT transaction_date, card_id FROM ledger UNION ALL "
                                       "SELECT transaction_date, card_id FROM raw_transactions) GROUP BY 1")
    assert set(got) == {d for d, _ in exact}
    for day, cards in exact:
        assert abs(got[day] - cards) <= 0.03 * cards


def test_amount_quantiles_rank_error(spark, medium_dir):
    got = {r.merchant_id: r for r in insights.approx_amount_quantiles(spark, medium_dir).collect()}
    _, rows = duckdb_rows(medium_dir, f"SELECT t.merchant_id, l.amount_cents FROM {MATCHED} WHERE l.amount_cents IS NOT NULL")
    values: dict[int, list[int]] = {}
    for m, a in rows:
        values.setdefault(m, []).append(a)
    assert set(got) == set(values)
    for m, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[m].n == n
        tol = max(1, 0.01 * n)
        for q, v in ((0.5, got[m].p50), (0.9, got[m].p90), (0.99, got[m].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= tol, (m, q, v)


def test_frequent_pairs(spark, small_dir):
    got = {(r.card_id, r.terminal_id): r.count_estimate for r in insights.frequent_card_terminal_pairs(spark, small_dir).collect()}
    _, exact = duckdb_rows(small_dir, "SELECT card_id, terminal_id, count(*) FROM ledger WHERE card_id IS NOT NULL "
                                      "AND terminal_id IS NOT NULL GROUP BY 1, 2")
    n = sum(c for _, _, c in exact)
    for card, term, c in exact:
        if c >= 0.001 * n:
            assert (card, term) in got
        if c < 0.0005 * n:
            assert (card, term) not in got
        if (card, term) in got:
            assert c - 0.0005 * n <= got[(card, term)] <= c


def test_anomaly_scores_rank_every_card(spark, small_dir):
    scores = insights.card_anomaly_scores(spark, small_dir).collect()
    _, cards = duckdb_rows(small_dir, "SELECT DISTINCT card_id FROM ledger WHERE card_id IS NOT NULL")
    assert sorted(r.card_id for r in scores) == sorted(c for (c,) in cards)
    assert sorted(r.rank for r in scores) == list(range(1, len(scores) + 1))
    by_rank = sorted(scores, key=lambda r: r.rank)
    assert all(a.score >= b.score for a, b in zip(by_rank, by_rank[1:]))
    assert all(r.score >= 0 for r in scores)
