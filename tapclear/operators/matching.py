"""Which merchant a ledger row would be paid to.

A row belongs to a merchant when its ``terminal_id`` equals a terminal's id
exactly and that terminal's owner is a known merchant.  All other rows are
never paid.  Both dimension tables are joined by key; Spark broadcasts them
only while their measured size stays under the broadcast threshold and falls
back to a shuffle join beyond it, and adaptive execution splits a hot
terminal's partition in the shuffle case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merchant_owners(terminals: DataFrame, merchants: DataFrame) -> DataFrame:
    """``(terminal_id, merchant_id)`` for terminals whose owner is a known merchant."""
    return terminals.select("terminal_id", "merchant_id").join(
        merchants.select("merchant_id"), "merchant_id", "left_semi"
    )


def with_merchant(rows: DataFrame, terminals: DataFrame, merchants: DataFrame) -> DataFrame:
    """Rows that can be paid, with their ``merchant_id``; unmatched rows drop out."""
    return rows.join(merchant_owners(terminals, merchants), "terminal_id", "inner")


def with_optional_merchant(rows: DataFrame, terminals: DataFrame, merchants: DataFrame) -> DataFrame:
    """All rows, with ``merchant_id`` where one is found and NULL otherwise."""
    return rows.join(merchant_owners(terminals, merchants), "terminal_id", "left")


def with_match_reason(rows: DataFrame, terminals: DataFrame, merchants: DataFrame) -> DataFrame:
    """All rows with ``merchant_id`` (NULL unless payable) and ``match`` describing the outcome.

    ``match`` is ``matched``, ``no_terminal`` (NULL or unknown terminal id),
    ``no_owner`` (the terminal has no owner) or ``unknown_merchant`` (the owner
    is not in merchants).
    """
    t = terminals.select("terminal_id", F.col("merchant_id").alias("_owner"))
    m = merchants.select(F.col("merchant_id").alias("_owner"), F.lit(True).alias("_known"))
    owners = t.join(m, "_owner", "left").select(
        "terminal_id", "_owner", F.coalesce("_known", F.lit(False)).alias("_known"), F.lit(True).alias("_registered")
    )
    joined = rows.join(owners, "terminal_id", "left")
    match = (
        F.when(F.col("_registered").isNull(), F.lit("no_terminal"))
        .when(F.col("_owner").isNull(), F.lit("no_owner"))
        .when(~F.col("_known"), F.lit("unknown_merchant"))
        .otherwise(F.lit("matched"))
    )
    return joined.select(
        *[F.col(c) for c in rows.columns],
        F.when(match == "matched", F.col("_owner")).alias("merchant_id"),
        match.alias("match"),
    )
