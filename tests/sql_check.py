"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "raw_transactions", "ledger", "terminals", "merchants", "settlements",
    "organisation", "settlement_parameters", "runs", "merchant_bank_details", "terminal_owners",
]


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (2, f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return (2, f"{float(v):.9g}")
    if isinstance(v, int):
        return (2, f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        return (3, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (3, v.isoformat())
    return (4, str(v))


def normalise(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_same(df, base_dir: str, sql: str) -> int:
    """Same columns and the same multiset of rows; returns the row count."""
    cols, expected = duckdb_rows(base_dir, sql)
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    got = normalise(tuple(r) for r in df.collect())
    want = normalise(expected)
    if got != want:
        missing = [r for r in want if r not in set(got)][:5]
        extra = [r for r in got if r not in set(want)][:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)}; missing {missing}; extra {extra}")
    return len(got)
