"""Balance-break detection: cards whose balance rose between consecutive uses.

Within a card, every row after the first is a *break* unless its balance
before the transaction is at most the balance left by the row before it.  A
NULL on either side therefore counts as a break.  Amounts and status are not
checked.  The whole ledger is compared every time, since a late row can
change its successor's result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapclear.operators.card_order import ROWS_PER_SEGMENT, ordered_history

SUSPECT_COLUMNS = [
    "transaction_nr",
    "terminal_id",
    "card_id",
    "transaction_date",
    "card_old_value",
    "card_new_value",
    "previous_new_value",
]


def is_break() -> F.Column:
    return (F.col("seq") > 1) & ~F.coalesce(F.col("card_old_value") <= F.col("previous_new_value"), F.lit(False))


def card_balance_history(ledger: DataFrame, rows_per_segment: int = ROWS_PER_SEGMENT, most_rows: int | None = None) -> DataFrame:
    """Every carded ledger row with its position, previous balance, rise and break flag.

    ``most_rows`` is a number of rows that no card exceeds, if the caller knows one.
    """
    hist = ordered_history(ledger, "card_id", rows_per_segment, most_rows=most_rows)
    return hist.withColumn("rise", F.col("card_old_value") - F.col("previous_new_value")).withColumn(
        "is_break", is_break()
    )


def fraud_suspects(ledger: DataFrame, rows_per_segment: int = ROWS_PER_SEGMENT) -> DataFrame:
    """The break rows, in the report's seven columns."""
    return card_balance_history(ledger, rows_per_segment).where("is_break").select(*SUSPECT_COLUMNS)
