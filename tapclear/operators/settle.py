"""Paying merchants their unsettled totals.

Unsettled ledger rows (no ``lodgement_ref``, any age or status) are matched to
merchants and summed per merchant with a two-phase aggregate, so a busy
merchant is pre-summed on every partition before the shuffle.  A merchant is
paid when the business date ends its month, or when its total is strictly
above the minimum (``DMIN`` dollars × 100).  Each payment gets the next
sequence number of the day, in merchant id order, and a lodgement reference
``ddMMyyyy`` + seven digits.  Stamping gives every open row of a paid merchant
that payment's reference through its terminal, so the ledger side is joined
by ``terminal_id`` against a table no larger than the terminals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapclear.functions.formats import dollars_to_cents, is_month_end, lodgement_ref, require
from tapclear.operators.matching import merchant_owners, with_merchant
from tapclear.operators.sequence import number_rows

MINIMUM_PARAMETER = "DMIN"
MAX_DAILY_SEQUENCE = 9_999_999


def minimum_amount(parameters: DataFrame) -> DataFrame:
    """One row ``(minimum_dollars, minimum_cents)`` from the single DMIN setting.

    Evaluating the result raises an error naming DMIN unless exactly one
    parameter row has that id (compared exactly).
    """
    found = parameters.where(F.col("parameter_id") == F.lit(MINIMUM_PARAMETER)).agg(
        F.count("*").alias("_n"), F.first("parameter_value").alias("_v")
    )
    found = require(
        found,
        F.when(F.col("_n") != 1, F.concat(F.lit("expected exactly one DMIN parameter row, found "), F.col("_n").cast("string"))),
    )
    return found.select(F.col("_v").cast("decimal(18,2)").alias("minimum_dollars")).select(
        "minimum_dollars", dollars_to_cents("minimum_dollars").alias("minimum_cents")
    )


def open_rows(ledger: DataFrame) -> DataFrame:
    return ledger.where(F.col("lodgement_ref").isNull())


def merchant_totals(ledger: DataFrame, terminals: DataFrame, merchants: DataFrame) -> DataFrame:
    """Per merchant with open payable rows: ``total_cents`` (NULL if all amounts NULL) and ``open_rows``."""
    payable = with_merchant(open_rows(ledger).select("terminal_id", "amount_cents"), terminals, merchants)
    return payable.groupBy("merchant_id").agg(
        F.sum("amount_cents").alias("total_cents"), F.count("*").alias("open_rows")
    )


def eligibility(totals: DataFrame, minimum: DataFrame, business_date: dt.date) -> DataFrame:
    """Totals with ``minimum_cents``, ``month_end`` and the non-null ``eligible`` flag."""
    month_end = is_month_end(business_date)
    # ``minimum`` is a single row by construction (a global aggregate).
    joined = totals.crossJoin(F.broadcast(minimum.select("minimum_cents")))
    above = F.coalesce(F.col("total_cents") > F.col("minimum_cents"), F.lit(False))
    return joined.withColumn("month_end", F.lit(month_end)).withColumn(
        "eligible", F.lit(month_end) | above
    )


def last_sequence(settlements: DataFrame, business_date: dt.date) -> DataFrame:
    """One row: the largest sequence number used on the date, 0 if none."""
    return settlements.where(F.col("settlement_date") == F.lit(business_date)).agg(
        F.coalesce(F.max("settlement_seq"), F.lit(0)).cast("long").alias("_last_seq")
    )


def new_settlements(eligible: DataFrame, settlements: DataFrame, business_date: dt.date,
                    at_most: int | None = None) -> DataFrame:
    """One payment per eligible merchant, numbered on from the day's last sequence.

    ``eligible`` holds ``merchant_id``, ``total_cents`` and ``open_rows`` of paid
    merchants.  Evaluating the result fails if the day runs out of seven-digit
    sequence numbers.
    """
    numbered = number_rows(eligible, "merchant_id", "_nr", at_most=at_most)
    seq = (F.col("_last_seq") + F.col("_nr")).cast("long")
    joined = numbered.crossJoin(F.broadcast(last_sequence(settlements, business_date)))
    joined = require(joined, F.when(seq > F.lit(MAX_DAILY_SEQUENCE), F.lit("more than 9,999,999 settlements on one date")))
    return (
        joined.withColumn("settlement_seq", seq)
        .select(
            lodgement_ref(F.lit(business_date), "settlement_seq").alias("lodgement_ref"),
            F.col("merchant_id").cast("long"),
            F.col("total_cents").cast("long").alias("amount_cents"),
            F.lit(business_date).alias("settlement_date"),
            F.lit("F").alias("print_status"),
            "settlement_seq",
            F.col("open_rows").cast("long").alias("transactions_paid"),
        )
    )


def settle(ledger: DataFrame, terminals: DataFrame, merchants: DataFrame, settlements: DataFrame,
           parameters: DataFrame, business_date: dt.date) -> DataFrame:
    """The payments for ``business_date`` (with ``transactions_paid``), from the current tables."""
    totals = merchant_totals(ledger, terminals, merchants)
    judged = eligibility(totals, minimum_amount(parameters), business_date)
    paid = judged.where("eligible").select("merchant_id", "total_cents", "open_rows")
    # At most one payment per merchant: counting the merchants bounds the numbering.
    return new_settlements(paid, settlements, business_date, at_most=merchants.count())


def stamp(ledger: DataFrame, terminals: DataFrame, merchants: DataFrame, payments: DataFrame) -> DataFrame:
    """The ledger with each open row of a paid merchant carrying its payment's reference.

    Every ledger row is returned; rows already stamped keep their reference.
    """
    refs = merchant_owners(terminals, merchants).join(
        payments.select("merchant_id", F.col("lodgement_ref").alias("_new_ref")), "merchant_id"
    ).select("terminal_id", "_new_ref")
    cols = ledger.columns
    stamped = ledger.join(refs, "terminal_id", "left").withColumn(
        "lodgement_ref", F.coalesce(F.col("lodgement_ref"), F.col("_new_ref"))
    )
    return stamped.select(*cols)


def stamp_by_outcome(open_rows: DataFrame, terminals: DataFrame, merchants: DataFrame, payments: DataFrame) -> DataFrame:
    """Open ledger rows after a settlement, with ``outcome``: ``paid`` (now carrying the payment's reference), ``open`` or ``unpayable``.

    Unpayable rows have no known merchant. One join finds all three, so a single pass over the rows can write them.
    """
    refs = merchant_owners(terminals, merchants).join(
        payments.select("merchant_id", F.col("lodgement_ref").alias("_new_ref")), "merchant_id", "left"
    ).select("terminal_id", "_new_ref", F.lit(True).alias("_known"))
    outcome = F.when(F.col("_new_ref").isNotNull(), F.lit("paid")).when(F.col("_known"), F.lit("open")).otherwise(F.lit("unpayable"))
    kept = [c for c in open_rows.columns if c != "lodgement_ref"]
    return open_rows.join(refs, "terminal_id", "left").select(*kept, F.col("_new_ref").alias("lodgement_ref"), outcome.alias("outcome"))
