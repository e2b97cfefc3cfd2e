"""A tiny hand-made set of settlement tables with known answers.

All names, accounts and card numbers here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

from tapclear.sources.schemas import TABLE_SCHEMAS

DOWNLOAD = dt.datetime(2024, 2, 5, 0, 0, 0)
TRANSACTION = dt.datetime(2024, 2, 4, 12, 0, 0)

MERCHANTS = [
    (100000001, "Harbour Cafe", "062001", "000000011"),
    (100000002, "Corner News", "062002", "000000022"),
    (100000003, "Northern Beaches Community Laundry Co", "062003", "000000033"),
    (100000004, "Idle Kiosk", "062004", "000000044"),
]
TERMINALS = [
    ("T000000001", 100000001), ("T000000002", 100000001), ("T000000003", 100000002),
    ("T000000004", 100000003), ("T000000005", 100000004),
]


def card(n: int | None) -> str | None:
    return None if n is None else str(n).zfill(17)


# (nr, terminal, card, old, amount, new, status, error)
FEED = [
    (1, "T000000001", 1, 10000, 1500, 8500, "OK", None),
    (1, "T000000001", 1, 10000, 1500, 8500, "OK", None),
    (2, "T000000002", 1, 8500, 501, 7999, "OK", None),
    (3, "T000000003", 1, 9055, 2000, 7055, "OK", None),
    (4, "T000000004", 2, 5000, 2500, 2500, "ERR", "E01"),
    (5, "T000000004", 2, 2000, 50, None, "OK", None),
    (6, "T000000004", 2, 1950, 1900, 50, "OK", None),
    (7, "T000000009", 3, 3000, 700, 2300, "OK", None),
    (8, "T000000009", None, 100, 50, 50, "OK", None),
    (9, "T000000009", None, 900, 50, 850, "OK", None),
]

ORGANISATION = [("CLEARING ACCOUNT", "032000", "000000099")]
PARAMETERS = [("DMIN", "20.00")]


def feed_rows(rows=FEED, download=DOWNLOAD):
    return [(nr, download, term, card(c), TRANSACTION, old, amt, new, st, err) for nr, term, c, old, amt, new, st, err in rows]


def write_tables(spark: SparkSession, folder: str, **overrides) -> str:
    """Write the fixture tables as Parquet under ``folder``; keyword arguments replace a table's rows."""
    from decimal import Decimal

    tables = {
        "raw_transactions": feed_rows(),
        "ledger": [],
        "terminals": TERMINALS,
        "merchants": MERCHANTS,
        "settlements": [],
        "organisation": ORGANISATION,
        "settlement_parameters": [(k, None if v is None else Decimal(v)) for k, v in PARAMETERS],
        "runs": [],
    }
    tables.update(overrides)
    for name, rows in tables.items():
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder
