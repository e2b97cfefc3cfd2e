"""Printed documents: bank payment file, banking summary, fraud report and their checks."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapclear.functions.formats import MONEY_LIMIT_CENTS, as_date, dated_file_name
from tapclear.operators import documents as doc
from tapclear.operators import fraud
from tapclear.session import shared_work_dir
from tapclear.sources.tables import Tables
from tapclear.sources.text import is_whole, publish_text

LAST_SETTLED_DATE = "2024-01-15"
NEXT_BUSINESS_DATE = "2024-01-16"


def bank_file_records(spark: SparkSession, base_dir: str, settlement_date: str | dt.date = LAST_SETTLED_DATE) -> DataFrame:
    """Typed records of the day's bank file: header, unprinted credits, balancing debit, trailer."""
    d = as_date(settlement_date)
    t = Tables(spark, base_dir)
    return doc.bank_records(doc.bank_credits(t.settlements, t.merchants, d), t.organisation)


def bank_file_text(spark: SparkSession, base_dir: str, settlement_date: str | dt.date = LAST_SETTLED_DATE) -> DataFrame:
    """The day's bank file ``DS_ddMMyyyy_XL.dat`` as numbered fixed-width lines."""
    d = as_date(settlement_date)
    return doc.bank_lines(bank_file_records(spark, base_dir, d), d)


def reprint_bank_file(spark: SparkSession, base_dir: str, settlement_date: str | dt.date = "2024-01-12") -> DataFrame:
    """A past day's bank file rebuilt from its printed settlements; changes nothing."""
    d = as_date(settlement_date)
    t = Tables(spark, base_dir)
    credits = doc.bank_credits(t.settlements, t.merchants, d, printed=True)
    return doc.bank_lines(doc.bank_records(credits, t.organisation), d)


def banking_summary_records(spark: SparkSession, base_dir: str, settlement_date: str | dt.date = LAST_SETTLED_DATE) -> DataFrame:
    """Typed rows of the day's banking summary: credits, the organisation's debit and the balance."""
    d = as_date(settlement_date)
    t = Tables(spark, base_dir)
    return doc.summary_records(t.settlements, t.merchants, t.organisation, d)


BANKING_SUMMARY_RECORDS_SQL = """
WITH c AS (SELECT 'credit' AS line_kind, s.lodgement_ref, s.merchant_id, m.account_title,
                  substr(m.bsb, 1, 3) || '-' || substr(m.bsb, 4, 3) || m.account_nr AS account_number,
                  CAST(NULL AS DECIMAL(18,2)) AS debit, CAST(s.amount_cents / 100 AS DECIMAL(18,2)) AS credit
           FROM settlements s JOIN merchants m ON s.merchant_id = m.merchant_id
           WHERE s.settlement_date = DATE '2024-01-15'),
t AS (SELECT CAST(coalesce(sum(credit), 0) AS DECIMAL(18,2)) AS total FROM c)
SELECT * FROM c
UNION ALL SELECT 'debit', NULL, NULL, o.account_title, substr(o.bsb, 1, 3) || '-' || substr(o.bsb, 4, 3) || o.account_nr,
       t.total, NULL FROM organisation o, t
UNION ALL SELECT 'balance', NULL, NULL, NULL, NULL, t.total, t.total FROM t
"""


def banking_summary_text(spark: SparkSession, base_dir: str, settlement_date: str | dt.date = LAST_SETTLED_DATE) -> DataFrame:
    """The day's banking summary ``DBS_ddMMyyyy_XL.dat`` as numbered text lines."""
    d = as_date(settlement_date)
    return doc.summary_lines(banking_summary_records(spark, base_dir, d), d)


def fraud_report_text(spark: SparkSession, base_dir: str, report_date: str | dt.date = NEXT_BUSINESS_DATE) -> DataFrame:
    """The fraud report ``Fraud_ddMMyyyy_XL.dat`` over the whole ledger as numbered text lines."""
    d = as_date(report_date)
    shared_work_dir(spark)
    suspects = fraud.card_balance_history(Tables(spark, base_dir).ledger).where("is_break")
    return doc.fraud_lines(suspects.select(*fraud.SUSPECT_COLUMNS, "seq").checkpoint(), d)


def reprint_fraud_report(spark: SparkSession, base_dir: str, report_date: str | dt.date = "2024-01-12", folder: str | None = None) -> DataFrame:
    """The suspects of a past day's fraud report, from the ledger rows downloaded by then; writes the report, too.

    The file goes to ``folder``, by default a new one in the shared working folder. Without a
    successful run for the day there was no report: no rows and no file.
    """
    d = as_date(report_date)
    t = Tables(spark, base_dir)
    work = shared_work_dir(spark)
    ran = not t.runs.where((F.col("business_date") == F.lit(d)) & (F.col("outcome") == "SUCCESS")).isEmpty()
    known = t.ledger.where((F.col("download_date") < F.lit(d + dt.timedelta(days=1))) & F.lit(ran))
    suspects = fraud.card_balance_history(known).where("is_break").select(*fraud.SUSPECT_COLUMNS, "seq").checkpoint()
    if ran:
        publish_text(spark, doc.fraud_lines(suspects, d), folder or f"{work}/reprints/{uuid.uuid4().hex}", dated_file_name("Fraud_", d), one_file=False)
    return suspects.select("transaction_nr", "terminal_id", "card_id", "transaction_date", "card_old_value", "card_new_value")


def republish_day_files(spark: SparkSession, base_dir: str, settlement_date: str | dt.date = "2024-01-12", folder: str | None = None) -> DataFrame:
    """Write whichever of a settled day's three files are missing from ``folder`` or damaged; whole ones stay as they are.

    ``folder`` is by default a new one in the shared working folder. Returns each file's entries, their total and whether it is complete;
    a file that breaks its own rules isn't, and doesn't hold back the others. Without a successful run for the day there are no rows. Nothing
    is paid, stamped or ingested.
    """
    d = as_date(settlement_date)
    t = Tables(spark, base_dir)
    root = folder or f"{shared_work_dir(spark)}/reprints/{uuid.uuid4().hex}"
    schema = "file_name string, entries bigint, total_cents bigint, complete boolean"
    if t.runs.where((F.col("business_date") == F.lit(d)) & (F.col("outcome") == "SUCCESS")).isEmpty():
        return spark.createDataFrame([], schema)
    paid = t.settlements.where(F.col("settlement_date") == F.lit(d)).join(t.merchants.select("merchant_id"), "merchant_id", "left_semi")
    printed = F.col("print_status") == "T"
    cents = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    sums = paid.agg(F.count_if(printed), cents(F.when(printed, F.col("amount_cents"))), F.count("*"), cents(F.col("amount_cents"))).first()
    known = t.ledger.where(F.col("download_date") < F.lit(d + dt.timedelta(days=1)))
    suspects = fraud.card_balance_history(known).where("is_break").select(*fraud.SUSPECT_COLUMNS, "seq").checkpoint()
    files = [
        ("DS_", lambda: reprint_bank_file(spark, base_dir, d), True, sums[0], sums[1]),
        ("DBS_", lambda: banking_summary_text(spark, base_dir, d), True, sums[2], sums[3]),
        ("Fraud_", lambda: doc.fraud_lines(suspects, d), False, suspects.count(), None),
    ]
    rows = []
    for prefix, lines, one_file, entries, total in files:
        name = dated_file_name(prefix, d)
        complete = is_whole(spark, root, name)
        if not complete:
            try:
                publish_text(spark, lines(), root, name, one_file)
                complete = True
            except PySparkException as problem:
                if "USER_RAISED_EXCEPTION" not in str(problem):  # only a broken rule leaves a file out
                    raise
        rows.append((name, entries, total, complete))
    return spark.createDataFrame(rows, schema)


REPRINT_FRAUD_REPORT_SQL = """
WITH h AS (SELECT *, row_number() OVER w AS seq, lag(card_new_value) OVER w AS previous_new_value
           FROM ledger WHERE card_id IS NOT NULL AND CAST(download_date AS DATE) <= DATE '2024-01-12'
           WINDOW w AS (PARTITION BY card_id ORDER BY transaction_nr ASC NULLS LAST, transaction_date ASC NULLS LAST,
                        download_date, terminal_id NULLS FIRST, card_old_value NULLS FIRST, amount_cents NULLS FIRST,
                        card_new_value NULLS FIRST, status NULLS FIRST, error_code NULLS FIRST))
SELECT transaction_nr, terminal_id, card_id, transaction_date, card_old_value, card_new_value FROM h
WHERE seq > 1 AND NOT coalesce(card_old_value <= previous_new_value, false)
  AND EXISTS (SELECT 1 FROM runs WHERE business_date = DATE '2024-01-12' AND outcome = 'SUCCESS')
"""


def organisation_account(spark: SparkSession, base_dir: str) -> DataFrame:
    """The paying organisation's title and formatted account number; fails unless one valid row."""
    org = doc.checked_organisation(Tables(spark, base_dir).organisation)
    return org.select(F.col("org_title").alias("account_title"), F.col("org_account").alias("account_number"))


ORGANISATION_ACCOUNT_SQL = """
SELECT account_title, substr(bsb, 1, 3) || '-' || substr(bsb, 4, 3) || lpad(account_nr, 9, ' ') AS account_number
FROM organisation
"""


def settlements_mark_printed(spark: SparkSession, base_dir: str, settlement_date: str | dt.date = LAST_SETTLED_DATE) -> DataFrame:
    """All settlements after the day's bank file is printed: its credits turn from F to T."""
    d = as_date(settlement_date)
    t = Tables(spark, base_dir)
    return mark_printed(t.settlements, t.merchants, d)


def mark_printed(settlements: DataFrame, merchants: DataFrame, d: dt.date) -> DataFrame:
    known = merchants.select("merchant_id", F.lit(True).alias("_known"))
    s = settlements.join(known, "merchant_id", "left")
    printed = (F.col("print_status") == "F") & (F.col("settlement_date") == F.lit(d)) & F.col("_known").isNotNull()
    return s.select(
        "lodgement_ref", "merchant_id", "amount_cents", "settlement_date",
        F.when(printed, F.lit("T")).otherwise(F.col("print_status")).alias("print_status"), "settlement_seq",
    )


SETTLEMENTS_MARK_PRINTED_SQL = """
SELECT s.lodgement_ref, s.merchant_id, s.amount_cents, s.settlement_date,
       CASE WHEN s.print_status = 'F' AND s.settlement_date = DATE '2024-01-15' AND m.merchant_id IS NOT NULL
            THEN 'T' ELSE s.print_status END AS print_status, s.settlement_seq
FROM settlements s LEFT JOIN merchants m ON s.merchant_id = m.merchant_id
"""


def bank_file_control_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per date with unprinted settlements: credits, total, record count and whether the file fits."""
    t = Tables(spark, base_dir)
    known = t.merchants.select("merchant_id", F.lit(True).alias("_known"))
    f = t.settlements.where(F.col("print_status") == "F").join(known, "merchant_id", "left")
    credit = F.col("_known").isNotNull()
    agg = f.groupBy("settlement_date").agg(
        F.count_if(credit).alias("credits"),
        F.coalesce(F.sum(F.when(credit, F.col("amount_cents"))), F.lit(0)).cast("long").alias("total_cents"),
        F.count_if(credit & (F.col("amount_cents").isNull() | (F.col("amount_cents") < 0) | (F.col("amount_cents") > doc.MAX_AMOUNT_CENTS))).alias("_bad"),
    )
    return agg.select(
        "settlement_date", "credits", "total_cents", (F.col("credits") + 1).alias("record_count"),
        ((F.col("_bad") == 0) & (F.col("total_cents") <= doc.MAX_AMOUNT_CENTS) & (F.col("credits") + 1 <= doc.MAX_RECORDS)).alias("fits"),
    )


BANK_FILE_CONTROL_TOTALS_SQL = """
WITH f AS (SELECT s.*, m.merchant_id IS NOT NULL AS credit FROM settlements s
           LEFT JOIN merchants m ON s.merchant_id = m.merchant_id WHERE s.print_status = 'F')
SELECT settlement_date, count(*) FILTER (WHERE credit) AS credits,
       CAST(coalesce(sum(amount_cents) FILTER (WHERE credit), 0) AS BIGINT) AS total_cents,
       count(*) FILTER (WHERE credit) + 1 AS record_count,
       count(*) FILTER (WHERE credit AND (amount_cents IS NULL OR amount_cents < 0 OR amount_cents > 9999999999)) = 0
         AND coalesce(sum(amount_cents) FILTER (WHERE credit), 0) <= 9999999999
         AND count(*) FILTER (WHERE credit) + 1 <= 999999 AS fits
FROM f GROUP BY settlement_date
"""


def report_amount_overflow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Amounts of a million dollars or more, which are wider than the reports' money column."""
    t = Tables(spark, base_dir)
    limit = F.lit(MONEY_LIMIT_CENTS)
    s = t.settlements
    credit = s.where(F.abs("amount_cents") >= limit).select(
        F.lit("summary_credit").alias("source"), F.col("lodgement_ref").alias("item"), F.col("amount_cents").alias("cents")
    )
    day = s.groupBy("settlement_date").agg(F.sum("amount_cents").alias("_t")).where(F.abs("_t") >= limit).select(
        F.lit("summary_total").alias("source"), F.date_format("settlement_date", "yyyy-MM-dd").alias("item"),
        F.col("_t").cast("long").alias("cents"),
    )
    led = t.ledger
    big = F.when(
        F.coalesce(F.abs("card_old_value"), F.lit(-1)) >= F.coalesce(F.abs("card_new_value"), F.lit(-1)), F.col("card_old_value")
    ).otherwise(F.col("card_new_value"))
    fraud_value = led.where(
        F.coalesce(F.abs("card_old_value") >= limit, F.lit(False)) | F.coalesce(F.abs("card_new_value") >= limit, F.lit(False))
    ).select(F.lit("fraud_value").alias("source"), F.col("transaction_nr").cast("string").alias("item"), big.alias("cents"))
    return credit.unionByName(day).unionByName(fraud_value)


REPORT_AMOUNT_OVERFLOW_SQL = """
SELECT 'summary_credit' AS source, lodgement_ref AS item, amount_cents AS cents FROM settlements
WHERE abs(amount_cents) >= 100000000
UNION ALL
SELECT 'summary_total', strftime(settlement_date, '%Y-%m-%d'), CAST(sum(amount_cents) AS BIGINT) FROM settlements
GROUP BY settlement_date HAVING abs(sum(amount_cents)) >= 100000000
UNION ALL
SELECT 'fraud_value', CAST(transaction_nr AS VARCHAR),
       CASE WHEN coalesce(abs(card_old_value), -1) >= coalesce(abs(card_new_value), -1) THEN card_old_value ELSE card_new_value END
FROM ledger WHERE coalesce(abs(card_old_value) >= 100000000, false) OR coalesce(abs(card_new_value) >= 100000000, false)
"""


def _bank_sql(status: str, day: str) -> str:
    d = day.replace("-", "")
    ddmmyy = d[6:8] + d[4:6] + d[2:4]
    return f"""
WITH c AS (
  SELECT s.merchant_id, s.lodgement_ref, s.amount_cents, m.account_title,
         substr(m.bsb, 1, 3) || '-' || substr(m.bsb, 4, 3) || lpad(m.account_nr, 9, ' ') AS account_number,
         row_number() OVER (ORDER BY s.merchant_id, s.lodgement_ref) AS i
  FROM settlements s JOIN merchants m ON s.merchant_id = m.merchant_id
  WHERE s.print_status = '{status}' AND s.settlement_date = DATE '{day}'),
t AS (SELECT CAST(coalesce(sum(amount_cents), 0) AS BIGINT) AS total, count(*) AS n FROM c),
o AS (SELECT account_title, substr(bsb, 1, 3) || '-' || substr(bsb, 4, 3) || lpad(account_nr, 9, ' ') AS account_number
      FROM organisation),
r AS (
  SELECT 1 AS record_nr, '0' AS record_type, NULL AS transaction_code, NULL AS account_number,
         CAST(NULL AS BIGINT) AS amount_cents, NULL AS account_title, NULL AS lodgement_ref, CAST(NULL AS INTEGER) AS record_count
  UNION ALL SELECT i + 1, '1', '50', account_number, amount_cents, account_title, lodgement_ref, NULL FROM c
  UNION ALL SELECT n + 2, '1', '13', o.account_number, total, o.account_title, '800500000000000', NULL FROM t, o
  UNION ALL SELECT n + 3, '7', NULL, NULL, total, NULL, NULL, CAST(n + 1 AS INTEGER) FROM t),
lines AS (
  SELECT CAST(record_nr AS INTEGER) AS line_nr, CASE
    WHEN record_type = '0' THEN '0' || repeat(' ', 17) || '01WBC' || lpad('S/CARD BUS PAYMENTS', 26, ' ')
         || lpad('038559', 13, ' ') || 'INVOICES' || lpad('{ddmmyy}', 10, ' ')
    WHEN record_type = '1' THEN '1' || account_number || ' ' || transaction_code || lpad(CAST(amount_cents AS VARCHAR), 10, '0')
         || rpad(coalesce(account_title, ''), 33, ' ') || CASE WHEN transaction_code = '50' THEN 'F ' ELSE 'N ' END
         || lodgement_ref || '032-797   001006' || 'SMARTCARD TRANS ' || '00000000'
    ELSE '7' || rpad('999-999', 19, ' ') || '0000000000' || lpad(CAST(amount_cents AS VARCHAR), 10, '0')
         || lpad(CAST(amount_cents AS VARCHAR), 10, '0') || repeat(' ', 20) || lpad(CAST(record_count AS VARCHAR), 6, '0')
    END AS line FROM r)
"""


BANK_FILE_RECORDS_SQL = _bank_sql("F", LAST_SETTLED_DATE) + """
SELECT CAST(record_nr AS INTEGER) AS record_nr, record_type, transaction_code, account_number, amount_cents,
       account_title, lodgement_ref, record_count FROM r
"""

BANK_FILE_TEXT_SQL = _bank_sql("F", LAST_SETTLED_DATE) + "SELECT line_nr, line FROM lines"

REPRINT_BANK_FILE_SQL = _bank_sql("T", "2024-01-12") + "SELECT line_nr, line FROM lines"
