"""The three printed documents: bank payment file, banking summary and fraud report.

Each document is first a typed DataFrame of records and then a DataFrame of
``(line_nr, line)``.  Lines are formatted in parallel with column expressions;
only the numbering of lines follows one global order.  Bank files and summaries
are bounded by the bank format (at most 999,999 records), fraud reports are
numbered with ``number_rows``, which cuts large inputs into ordered ranges.
Fields that would shift the fixed-width columns fail the job instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapclear.functions.formats import (
    account_number,
    at_least,
    centre_text,
    cents_to_dollars,
    dated_file_name,
    dd_mon_yyyy,
    ddmmyy,
    default_date_text,
    format_money,
    require,
    six_digits,
)
from tapclear.operators.sequence import number_rows

# Fixed fields of the bank payment file: sender name, user id, description,
# trace account, remitter name and the debit's reference.
BANK_SENDER = "S/CARD BUS PAYMENTS"
BANK_USER_ID = "038559"
BANK_DESCRIPTION = "INVOICES"
BANK_TRACE = "032-797   001006"
BANK_REMITTER = "SMARTCARD TRANS "
DEBIT_REF = "800500000000000"
MAX_AMOUNT_CENTS = 9_999_999_999
MAX_RECORDS = 999_999

REPORT_WIDTH = 90

RECORD_COLUMNS = [
    "record_nr", "record_type", "transaction_code", "account_number", "amount_cents",
    "account_title", "lodgement_ref", "record_count",
]


def checked_organisation(organisation: DataFrame) -> DataFrame:
    """The single paying account as ``(org_title, org_account)``; fails unless exactly one valid row."""
    one = organisation.agg(
        F.count("*").alias("_n"),
        F.first("account_title").alias("_t"),
        F.first("bsb").alias("_b"),
        F.first("account_nr").alias("_a"),
    )
    problem = (
        F.when(F.col("_n") != 1, F.lit("organisation must hold exactly one row"))
        .when(~six_digits("_b"), F.lit("organisation bsb must be six digits"))
        .when(F.col("_a").isNull() | (F.length("_a") > 9), F.lit("organisation account must be one to nine characters"))
    )
    return require(one, problem).select(F.col("_t").alias("org_title"), account_number("_b", "_a").alias("org_account"))


def bank_credits(settlements: DataFrame, merchants: DataFrame, settlement_date: dt.date, printed: bool = False) -> DataFrame:
    """Credits of a day's bank file, checked field by field.

    ``printed=False`` takes the unprinted settlements (``F``) of the day, as
    printing does; ``printed=True`` takes the printed ones, to rebuild a file.
    """
    status = "T" if printed else "F"
    rows = settlements.where(
        (F.col("print_status") == status) & (F.col("settlement_date") == F.lit(settlement_date))
    ).join(merchants, "merchant_id", "inner")
    bad = (
        F.when(~six_digits("bsb"), F.lit("a credit's bsb is missing or not six digits"))
        .when(F.col("account_nr").isNull() | (F.length("account_nr") > 9), F.lit("a credit's account is missing or longer than nine characters"))
        .when(F.col("amount_cents").isNull() | (F.col("amount_cents") < 0) | (F.col("amount_cents") > MAX_AMOUNT_CENTS),
              F.lit("a credit's amount is missing, negative or longer than ten digits"))
    )
    return require(rows, F.concat(bad, F.lit(": "), F.col("lodgement_ref"))).select(
        "merchant_id", "lodgement_ref", "amount_cents", "account_title", account_number("bsb", "account_nr").alias("account_number")
    )


def bank_records(credits: DataFrame, organisation: DataFrame | None = None, payer: DataFrame | None = None) -> DataFrame:
    """Header, credits in merchant and reference order, balancing debit and trailer.

    The debit is that of ``payer``, one row as ``checked_organisation`` returns it; without one, of ``organisation``.
    """
    payer = checked_organisation(organisation) if payer is None else payer
    numbered = number_rows(credits, ["merchant_id", "lodgement_ref"], "_i")
    totals = credits.agg(
        F.coalesce(F.sum("amount_cents"), F.lit(0)).cast("long").alias("_total"), F.count("*").cast("int").alias("_n")
    ).crossJoin(F.broadcast(payer))
    totals = require(
        totals,
        F.when(F.col("_total") > MAX_AMOUNT_CENTS, F.lit("bank file total is longer than ten digits"))
        .when(F.col("_n") + 1 > MAX_RECORDS, F.lit("bank file has more than 999,999 records")),
    )
    total = F.col("_total")
    count = F.col("_n") + 1
    null_s = F.lit(None).cast("string")
    header = totals.select(
        F.lit(1).alias("record_nr"), F.lit("0").alias("record_type"), null_s.alias("transaction_code"),
        null_s.alias("account_number"), F.lit(None).cast("long").alias("amount_cents"), null_s.alias("account_title"),
        null_s.alias("lodgement_ref"), F.lit(None).cast("int").alias("record_count"),
    )
    body = numbered.select(
        (F.col("_i") + 1).alias("record_nr"), F.lit("1").alias("record_type"), F.lit("50").alias("transaction_code"),
        "account_number", F.col("amount_cents").cast("long"), "account_title", "lodgement_ref",
        F.lit(None).cast("int").alias("record_count"),
    )
    debit = totals.select(
        (F.col("_n") + 2).alias("record_nr"), F.lit("1").alias("record_type"), F.lit("13").alias("transaction_code"),
        F.col("org_account").alias("account_number"), total.alias("amount_cents"), F.col("org_title").alias("account_title"),
        F.lit(DEBIT_REF).alias("lodgement_ref"), F.lit(None).cast("int").alias("record_count"),
    )
    trailer = totals.select(
        (F.col("_n") + 3).alias("record_nr"), F.lit("7").alias("record_type"), null_s.alias("transaction_code"),
        null_s.alias("account_number"), total.alias("amount_cents"), null_s.alias("account_title"),
        null_s.alias("lodgement_ref"), count.cast("int").alias("record_count"),
    )
    return header.unionByName(body).unionByName(debit).unionByName(trailer).select(
        F.col("record_nr").cast("int"), *RECORD_COLUMNS[1:]
    )


def bank_lines(records: DataFrame, settlement_date: dt.date) -> DataFrame:
    """The fixed-width lines of the bank file, one per record."""
    z10 = F.lpad(F.col("amount_cents").cast("string"), 10, "0")
    title = F.rpad(F.coalesce(F.col("account_title"), F.lit("")), 33, " ")
    payment = F.concat(
        F.lit("1"), F.col("account_number"), F.lit(" "), F.col("transaction_code"), z10, title,
        F.when(F.col("transaction_code") == "50", F.lit("F ")).otherwise(F.lit("N ")),
        F.col("lodgement_ref"), F.lit(BANK_TRACE), F.lit(BANK_REMITTER), F.lit("0" * 8),
    )
    header = (
        "0" + " " * 17 + "01" + "WBC" + BANK_SENDER.rjust(26) + BANK_USER_ID.rjust(13)
        + BANK_DESCRIPTION + ddmmyy(settlement_date).rjust(10)
    )
    trailer = F.concat(
        F.lit("7" + "999-999".ljust(19) + "0" * 10), z10, z10, F.lit(" " * 20),
        F.lpad(F.col("record_count").cast("string"), 6, "0"),
    )
    line = (
        F.when(F.col("record_type") == "0", F.lit(header))
        .when(F.col("record_type") == "1", payment)
        .otherwise(trailer)
    )
    return records.select(F.col("record_nr").cast("int").alias("line_nr"), line.alias("line"))


def summary_records(settlements: DataFrame, merchants: DataFrame, organisation: DataFrame, settlement_date: dt.date) -> DataFrame:
    """Credit rows for every settlement of the day, the organisation's debit and the balance."""
    day = settlements.where(F.col("settlement_date") == F.lit(settlement_date)).join(merchants, "merchant_id", "inner")
    credits = day.select(
        F.lit("credit").alias("line_kind"), "lodgement_ref", "merchant_id", "account_title",
        account_number("bsb", "account_nr", pad_account=False).alias("account_number"),
        F.lit(None).cast("decimal(18,2)").alias("debit"), cents_to_dollars("amount_cents").alias("credit"),
    )
    org = organisation.agg(F.count("*").alias("_n"), F.first("account_title").alias("_t"),
                           F.first("bsb").alias("_b"), F.first("account_nr").alias("_a"))
    org = require(org, F.when(F.col("_n") != 1, F.lit("organisation must hold exactly one row"))).select(
        F.col("_t").alias("org_title"), account_number("_b", "_a", pad_account=False).alias("org_account"),
    )
    total = credits.agg(F.coalesce(F.sum("credit"), F.lit(0)).cast("decimal(18,2)").alias("_total")).crossJoin(F.broadcast(org))
    debit = total.select(
        F.lit("debit").alias("line_kind"), F.lit(None).cast("string").alias("lodgement_ref"),
        F.lit(None).cast("long").alias("merchant_id"), F.col("org_title").alias("account_title"),
        F.col("org_account").alias("account_number"), F.col("_total").alias("debit"),
        F.lit(None).cast("decimal(18,2)").alias("credit"),
    )
    balance = total.select(
        F.lit("balance").alias("line_kind"), F.lit(None).cast("string").alias("lodgement_ref"),
        F.lit(None).cast("long").alias("merchant_id"), F.lit(None).cast("string").alias("account_title"),
        F.lit(None).cast("string").alias("account_number"), F.col("_total").alias("debit"), F.col("_total").alias("credit"),
    )
    return credits.unionByName(debit).unionByName(balance)


def _page(body: DataFrame, head: list[str], foot: DataFrame) -> DataFrame:
    """A report's lines: ``head``, the numbered ``body`` (line_nr, line) and the array column ``lines`` of ``foot``'s one row.

    ``foot`` also holds ``n``, the number of lines in the body.
    """
    top = body.sparkSession.createDataFrame(list(enumerate(head, 1)), "line_nr long, line string")
    bottom = foot.select("n", F.posexplode("lines").alias("p", "line")).select((F.col("n") + F.col("p") + len(head) + 1).alias("line_nr"), "line")
    return top.unionByName(body.select((F.col("line_nr") + len(head)).alias("line_nr"), "line")).unionByName(bottom)


def _columns(*cells: tuple[str | Column, int]) -> Column:
    """Cells side by side, each at least so wide; one that is wider stays whole. A line break in a cell becomes a blank."""
    return F.rtrim(F.regexp_replace(F.concat_ws("  ", *[at_least(text, width) for text, width in cells]), r"[\r\n]", " "))


def summary_lines(records: DataFrame, settlement_date: dt.date) -> DataFrame:
    """The banking summary as text lines: one per payment in merchant order, then what was debited and whether it balances."""
    head = [
        centre_text(f"Payments of {dd_mon_yyyy(settlement_date)}", REPORT_WIDTH),
        f"File: {dated_file_name('DBS_', settlement_date)}",
        "",
        "      Paid  Reference        Merchant   Account            Payee",
    ]
    credits = records.where(F.col("line_kind") == "credit")
    payments = number_rows(credits, ["merchant_id", "lodgement_ref"], "line_nr").select("line_nr", _columns(
        (format_money("credit"), 10), ("lodgement_ref", 15), (F.col("merchant_id").cast("string"), 9), ("account_number", 17), ("account_title", 0),
    ).alias("line"))
    totals = records.agg(
        F.count_if(F.col("line_kind") == "credit").alias("n"), F.coalesce(F.sum(F.when(F.col("line_kind") == "credit", F.col("credit"))), F.lit(0)).alias("paid"),
        *[F.max(F.when(F.col("line_kind") == "debit", F.col(c))).alias(c) for c in ("debit", "account_number", "account_title")],
    )
    foot = totals.select("n", F.array(
        F.lit(""),
        _columns((format_money("paid"), 10), (F.concat(F.lit("paid in "), F.col("n").cast("string"), F.lit(" payments")), 0)),
        _columns((format_money("debit"), 10), (F.lit("debited to"), 0), ("account_number", 0), ("account_title", 0)),
        _columns((format_money(F.col("debit") - F.col("paid")), 10), (F.lit("difference"), 0)),
    ).alias("lines"))
    return _page(payments, head, foot)


def fraud_lines(suspects: DataFrame, report_date: dt.date) -> DataFrame:
    """The fraud report as text lines: one per suspect use, by card and in the order of use.

    ``suspects`` is read more than once, so pass a stored table.
    """
    head = [
        centre_text(f"Cards with more money than their last use left, {dd_mon_yyyy(report_date)}", REPORT_WIDTH),
        f"File: {dated_file_name('Fraud_', report_date)}",
        "",
        "Card               Used on    Terminal    Transaction    Was left       Found   Left then",
    ]
    money = lambda c: (format_money(cents_to_dollars(c)), 10)
    uses = number_rows(suspects, ["card_id", "seq"], "line_nr").select("line_nr", _columns(
        ("card_id", 17), (default_date_text("transaction_date"), 9), ("terminal_id", 10), (F.col("transaction_nr").cast("string"), 11),
        money("previous_new_value"), money("card_old_value"), money("card_new_value"),
    ).alias("line"))
    foot = suspects.agg(F.count("*").alias("n"), F.countDistinct("card_id").alias("cards")).select(
        "n", F.array(F.lit(""), F.concat(F.col("n").cast("string"), F.lit(" uses of "), F.col("cards").cast("string"), F.lit(" cards"))).alias("lines"))
    return _page(uses, head, foot)
