"""Generated feeds checked against plain-Python versions of the rules.

Rows are made up for the test: a few cards (one with a trailing blank, some
NULL), numbers that repeat or are NULL, balances that may be NULL, and exact
copies.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tapclear.operators import fraud
from tapclear.sources.schemas import LEDGER

BASE = dt.datetime(2024, 1, 10, 8, 0, 0)

row = st.tuples(
    st.one_of(st.none(), st.integers(1, 12)),
    st.integers(0, 3).map(lambda d: BASE + dt.timedelta(days=d)),
    st.sampled_from(["T1", "T2", None]),
    st.sampled_from(["C1", "C2", "C1 ", None]),
    st.integers(0, 5).map(lambda h: BASE - dt.timedelta(hours=h)),
    st.one_of(st.none(), st.integers(-5, 20)),
    st.one_of(st.none(), st.integers(-3, 6)),
    st.one_of(st.none(), st.integers(-5, 20)),
    st.sampled_from(["OK", "ERR"]),
    st.sampled_from([None, "E1"]),
)
rows = st.lists(row, min_size=0, max_size=25).flatmap(
    lambda rs: st.lists(st.sampled_from(rs), max_size=5).map(lambda extra: rs + extra) if rs else st.just(rs)
)


def nulls_first(v):
    return (v is not None, v if v is not None else 0)


def comparison_key(r):
    nr, dl, term, card, td, old, amt, new, status, err = r
    return ((nr is None, nr or 0), (td is None, td or BASE), dl, nulls_first(term), nulls_first(old),
            nulls_first(amt), nulls_first(new), nulls_first(status), nulls_first(err))


def brute_suspects(ledger_rows):
    out = []
    cards = {r[3] for r in ledger_rows if r[3] is not None}
    for card in cards:
        hist = sorted((r for r in ledger_rows if r[3] == card), key=comparison_key)
        for prev, cur in zip(hist, hist[1:]):
            old, prev_new = cur[5], prev[7]
            if not (old is not None and prev_new is not None and old <= prev_new):
                out.append((cur[0], cur[2], cur[3], cur[4], cur[5], cur[7], prev_new))
    return sorted(out, key=repr)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(rows)
def test_suspects_match_brute_force(spark, generated):
    distinct = list(dict.fromkeys(generated))
    ledger = spark.createDataFrame([r + (None,) for r in distinct], LEDGER)
    got = sorted((tuple(r) for r in fraud.fraud_suspects(ledger, rows_per_segment=3).collect()), key=repr)
    assert got == brute_suspects(distinct)
