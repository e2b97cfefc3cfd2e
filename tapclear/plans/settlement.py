"""Settlement jobs: minimum, eligibility, payments, stamping and the open book."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapclear.functions.formats import as_date, is_month_end
from tapclear.operators import settle as st
from tapclear.operators.matching import with_match_reason, with_merchant
from tapclear.sources.schemas import FEED_COLUMNS
from tapclear.sources.tables import Tables

NEXT_BUSINESS_DATE = "2024-01-16"


def minimum_amount(spark: SparkSession, base_dir: str) -> DataFrame:
    """The payment minimum: DMIN dollars and cents; fails unless exactly one DMIN row exists."""
    return st.minimum_amount(Tables(spark, base_dir).settlement_parameters)


MINIMUM_AMOUNT_SQL = """
SELECT CAST(parameter_value AS DECIMAL(18,2)) AS minimum_dollars,
       CAST(parameter_value * 100 AS DECIMAL(20,2)) AS minimum_cents
FROM settlement_parameters WHERE parameter_id = 'DMIN'
"""


def settlement_eligibility(spark: SparkSession, base_dir: str, business_date: str | dt.date = NEXT_BUSINESS_DATE) -> DataFrame:
    """Per merchant with open payable rows: its total and whether it is paid on the date."""
    d = as_date(business_date)
    t = Tables(spark, base_dir)
    totals = st.merchant_totals(t.ledger, t.terminals, t.merchants)
    return st.eligibility(totals, st.minimum_amount(t.settlement_parameters), d).select(
        "merchant_id", "total_cents", F.col("minimum_cents").cast("decimal(20,2)"), "month_end", "eligible"
    )


_OPEN_TOTALS_SQL = """
WITH open AS (
  SELECT t.merchant_id, l.amount_cents
  FROM ledger l JOIN terminals t ON l.terminal_id = t.terminal_id
  JOIN merchants m ON m.merchant_id = t.merchant_id
  WHERE l.lodgement_ref IS NULL),
totals AS (SELECT merchant_id, CAST(sum(amount_cents) AS BIGINT) AS total_cents, count(*) AS open_rows
           FROM open GROUP BY merchant_id),
mn AS (SELECT CAST(parameter_value * 100 AS DECIMAL(20,2)) AS minimum_cents
       FROM settlement_parameters WHERE parameter_id = 'DMIN')
"""

SETTLEMENT_ELIGIBILITY_SQL = _OPEN_TOTALS_SQL + """
SELECT merchant_id, total_cents, minimum_cents, false AS month_end,
       coalesce(total_cents > minimum_cents, false) AS eligible
FROM totals, mn
"""


def settle_transactions(spark: SparkSession, base_dir: str, business_date: str | dt.date = NEXT_BUSINESS_DATE) -> DataFrame:
    """The payments the settlement for the date makes, without ingesting first.

    Returns the new settlement rows with ``transactions_paid``.  The function
    only plans the payments; ``tapclear.plans.daily`` appends them and stamps
    the ledger as one committed run.
    """
    d = as_date(business_date)
    t = Tables(spark, base_dir)
    return st.settle(t.ledger, t.terminals, t.merchants, t.settlements, t.settlement_parameters, d)


SETTLE_TRANSACTIONS_SQL = _OPEN_TOTALS_SQL + """,
paid AS (SELECT merchant_id, total_cents, open_rows,
                row_number() OVER (ORDER BY merchant_id) AS nr
         FROM totals, mn WHERE coalesce(total_cents > minimum_cents, false)),
last AS (SELECT coalesce(max(settlement_seq), 0) AS last_seq FROM settlements
         WHERE settlement_date = DATE '2024-01-16')
SELECT strftime(DATE '2024-01-16', '%d%m%Y') || lpad(CAST(last_seq + nr AS VARCHAR), 7, '0') AS lodgement_ref,
       merchant_id, total_cents AS amount_cents, DATE '2024-01-16' AS settlement_date,
       'F' AS print_status, CAST(last_seq + nr AS BIGINT) AS settlement_seq,
       CAST(open_rows AS BIGINT) AS transactions_paid
FROM paid, last
"""


def ledger_stamp(spark: SparkSession, base_dir: str, business_date: str | dt.date = NEXT_BUSINESS_DATE) -> DataFrame:
    """The whole ledger after the date's payments stamp their merchants' open rows."""
    d = as_date(business_date)
    t = Tables(spark, base_dir)
    payments = st.settle(t.ledger, t.terminals, t.merchants, t.settlements, t.settlement_parameters, d)
    return st.stamp(t.ledger, t.terminals, t.merchants, payments)


def unsettled_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every unpaid ledger row with the merchant it would be paid to (NULL if none)."""
    t = Tables(spark, base_dir)
    rows = st.open_rows(t.ledger).select(*FEED_COLUMNS)
    return with_match_reason(rows, t.terminals, t.merchants).drop("match")


UNSETTLED_TRANSACTIONS_SQL = """
SELECT l.transaction_nr, l.download_date, l.terminal_id, l.card_id, l.transaction_date, l.card_old_value,
       l.amount_cents, l.card_new_value, l.status, l.error_code,
       CASE WHEN m.merchant_id IS NOT NULL THEN t.merchant_id END AS merchant_id
FROM ledger l LEFT JOIN terminals t ON l.terminal_id = t.terminal_id
LEFT JOIN merchants m ON m.merchant_id = t.merchant_id
WHERE l.lodgement_ref IS NULL
"""


def merchant_open_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per merchant: unpaid amount, rows, NULL amounts, failed rows and download range."""
    t = Tables(spark, base_dir)
    rows = with_merchant(st.open_rows(t.ledger), t.terminals, t.merchants)
    return rows.groupBy("merchant_id").agg(
        F.count("*").alias("open_rows"),
        F.sum("amount_cents").alias("open_cents"),
        F.count_if(F.col("amount_cents").isNull()).alias("null_amounts"),
        F.count_if(~F.coalesce(F.col("status") == "OK", F.lit(False))).alias("failed_rows"),
        F.min("download_date").alias("oldest_download"),
        F.max("download_date").alias("newest_download"),
    )


MERCHANT_OPEN_TOTALS_SQL = """
SELECT t.merchant_id, count(*) AS open_rows, CAST(sum(l.amount_cents) AS BIGINT) AS open_cents,
       count(*) FILTER (WHERE l.amount_cents IS NULL) AS null_amounts,
       count(*) FILTER (WHERE l.status IS DISTINCT FROM 'OK') AS failed_rows,
       min(l.download_date) AS oldest_download, max(l.download_date) AS newest_download
FROM ledger l JOIN terminals t ON l.terminal_id = t.terminal_id
JOIN merchants m ON m.merchant_id = t.merchant_id
WHERE l.lodgement_ref IS NULL GROUP BY t.merchant_id
"""


def carried_forward_merchants(spark: SparkSession, base_dir: str, business_date: str | dt.date = NEXT_BUSINESS_DATE) -> DataFrame:
    """Merchants with unpaid rows that the date's settlement would not pay, and how far short they are."""
    d = as_date(business_date)
    t = Tables(spark, base_dir)
    totals = st.merchant_totals(t.ledger, t.terminals, t.merchants)
    judged = st.eligibility(totals, st.minimum_amount(t.settlement_parameters), d)
    if is_month_end(d):
        st.minimum_amount(t.settlement_parameters).first()  # every merchant is paid, but the setting must be valid
    out = judged.where(~F.col("eligible")).select(
        "merchant_id",
        F.col("total_cents").alias("open_cents"),
        F.col("open_rows").cast("long"),
        (F.col("minimum_cents") - F.col("total_cents")).cast("decimal(21,2)").alias("short_cents"),
    )
    return out


CARRIED_FORWARD_MERCHANTS_SQL = _OPEN_TOTALS_SQL + """
SELECT merchant_id, total_cents AS open_cents, open_rows,
       CAST(minimum_cents - total_cents AS DECIMAL(21,2)) AS short_cents
FROM totals, mn WHERE NOT coalesce(total_cents > minimum_cents, false)
"""


def unmatched_terminal_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unpaid ledger rows that no merchant can be found for, with the reason."""
    t = Tables(spark, base_dir)
    rows = with_match_reason(st.open_rows(t.ledger).select(*FEED_COLUMNS), t.terminals, t.merchants)
    return rows.where(F.col("match") != "matched").select(*FEED_COLUMNS, F.col("match").alias("reason"))


UNMATCHED_TERMINAL_TRANSACTIONS_SQL = """
SELECT l.transaction_nr, l.download_date, l.terminal_id, l.card_id, l.transaction_date, l.card_old_value,
       l.amount_cents, l.card_new_value, l.status, l.error_code,
       CASE WHEN t.terminal_id IS NULL THEN 'no_terminal'
            WHEN t.merchant_id IS NULL THEN 'no_owner' ELSE 'unknown_merchant' END AS reason
FROM ledger l LEFT JOIN terminals t ON l.terminal_id = t.terminal_id
LEFT JOIN merchants m ON m.merchant_id = t.merchant_id
WHERE l.lodgement_ref IS NULL AND m.merchant_id IS NULL
"""


def dmin_sensitivity(spark: SparkSession, base_dir: str, business_date: str | dt.date = NEXT_BUSINESS_DATE,
                     minimums: tuple = (0, 5, 10, 20, 50, 100, 500)) -> DataFrame:
    """For each trial minimum (dollars), how many merchants the date's settlement would pay and how much.

    One aggregate over the merchant totals computes the figures of every
    trial minimum side by side; ``stack`` then turns them into one row each.
    """
    d = as_date(business_date)
    t = Tables(spark, base_dir)
    totals = st.merchant_totals(t.ledger, t.terminals, t.merchants)
    month_end = is_month_end(d)
    figures = []
    for i, m in enumerate(minimums):
        paid = F.lit(month_end) | F.coalesce(F.col("total_cents") > F.lit(m * 100), F.lit(False))
        figures += [
            F.count_if(paid).alias(f"_p{i}"),
            F.coalesce(F.sum(F.when(paid, F.col("total_cents"))), F.lit(0)).cast("long").alias(f"_c{i}"),
            F.count_if(~paid).alias(f"_k{i}"),
        ]
    stacked = ", ".join(f"CAST('{m}' AS DECIMAL(18,2)), _p{i}, _c{i}, _k{i}" for i, m in enumerate(minimums))
    return totals.agg(*figures).selectExpr(
        f"stack({len(minimums)}, {stacked}) AS (minimum_dollars, paid_merchants, paid_cents, carried_merchants)"
    ).select(
        "minimum_dollars", F.col("paid_merchants").cast("long"), F.col("paid_cents").cast("long"),
        F.col("carried_merchants").cast("long"),
    )


DMIN_SENSITIVITY_SQL = _OPEN_TOTALS_SQL + """,
trial AS (SELECT CAST(m AS DECIMAL(18,2)) AS minimum_dollars FROM (VALUES (0),(5),(10),(20),(50),(100),(500)) v(m))
SELECT minimum_dollars,
       count(*) FILTER (WHERE coalesce(total_cents > minimum_dollars * 100, false)) AS paid_merchants,
       CAST(coalesce(sum(total_cents) FILTER (WHERE coalesce(total_cents > minimum_dollars * 100, false)), 0) AS BIGINT) AS paid_cents,
       count(*) FILTER (WHERE NOT coalesce(total_cents > minimum_dollars * 100, false)) AS carried_merchants
FROM trial, totals GROUP BY minimum_dollars
"""


LEDGER_STAMP_SQL = SETTLE_TRANSACTIONS_SQL.replace(
    "SELECT strftime(DATE '2024-01-16', '%d%m%Y')", ", pays AS (SELECT strftime(DATE '2024-01-16', '%d%m%Y')", 1
) + """)
SELECT l.transaction_nr, l.download_date, l.terminal_id, l.card_id, l.transaction_date, l.card_old_value,
       l.amount_cents, l.card_new_value, l.status, l.error_code, coalesce(l.lodgement_ref, p.lodgement_ref) AS lodgement_ref
FROM ledger l LEFT JOIN terminals t ON l.terminal_id = t.terminal_id
LEFT JOIN pays p ON p.merchant_id = t.merchant_id
"""
