"""Text and number formats of the bank file, the banking summary and the fraud report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Width of the reports' money column: a sign position, six digits, the point and
# two decimals.  Amounts from the limit on are wider than the column.
MONEY_WIDTH = 10
MONEY_LIMIT_CENTS = 100_000_000


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents_to_dollars(c: str | Column) -> Column:
    """Exact cents → dollars as decimal(18,2) (never a double)."""
    return (col_or(c).cast("decimal(20,0)") / F.lit(100)).cast("decimal(18,2)")


def dollars_to_cents(c: str | Column) -> Column:
    """Exact dollars → cents, as decimal(20,2)."""
    return (col_or(c) * F.lit(100)).cast("decimal(20,2)")


def at_least(text: str | Column, width: int, right: bool = False) -> Column:
    """Text filled with blanks to ``width`` characters, on the left if ``right``; longer text stays whole."""
    whole = F.coalesce(col_or(text), F.lit(""))
    return (F.lpad if right else F.rpad)(whole, F.greatest(F.length(whole), F.lit(width)), F.lit(" "))


def format_money(dollars: str | Column, width: int = MONEY_WIDTH) -> Column:
    """Dollars right-aligned in at least ``width`` characters, always in full.

    Negatives have a leading minus, and no zero stands before the point (``.50``). NULL prints as blanks.
    """
    d = col_or(dollars).cast("decimal(18,2)")
    digits = F.regexp_replace(F.abs(d).cast("string"), r"^0\.", ".")
    return at_least(F.concat(F.when(d < 0, F.lit("-")).otherwise(F.lit("")), digits), width, right=True)


def centre(text: str | Column, page_width: int) -> Column:
    """Left-pads ``text`` so it sits in the middle of a ``page_width`` page (halves rounded down)."""
    t = F.lit(text) if isinstance(text, str) else text
    return F.lpad(t, F.floor((F.lit(page_width) + F.length(t)) / 2).cast("int"), " ")


def centre_text(text: str, page_width: int) -> str:
    """Python twin of ``centre`` for literal lines."""
    return text.rjust((page_width + len(text)) // 2)


def account_number(bsb: str | Column, account_nr: str | Column, pad_account: bool = True) -> Column:
    """Branch code as ``BBB-BBB`` followed by the account number.

    With ``pad_account`` the account is left-padded with blanks to nine
    characters, so every bank record keeps its columns.
    """
    b = col_or(bsb)
    acc = col_or(account_nr)
    if pad_account:
        acc = F.lpad(acc, 9, " ")
    return F.concat(F.substring(b, 1, 3), F.lit("-"), F.substring(b, 4, 3), acc)


def six_digits(c: str | Column) -> Column:
    return F.coalesce(col_or(c).rlike(r"\A[0-9]{6}\z"), F.lit(False))


def ddmmyyyy(d: dt.date) -> str:
    return d.strftime("%d%m%Y")


def ddmmyy(d: dt.date) -> str:
    return d.strftime("%d%m%y")


def dd_mon_yyyy(d: dt.date) -> str:
    """``05-Feb-2024``."""
    return f"{d.day:02d}-{d.strftime('%b')}-{d.year:04d}"


def default_date_text(ts: str | Column) -> Column:
    """A date printed in the usual default form, ``04-FEB-24``."""
    return F.upper(F.date_format(col_or(ts), "dd-MMM-yy"))


def lodgement_ref(settlement_date: str | Column, seq: str | Column) -> Column:
    """``ddMMyyyy`` of the settlement date followed by the sequence zero-padded to seven digits."""
    return F.concat(
        F.date_format(col_or(settlement_date), "ddMMyyyy"),
        F.lpad((col_or(seq) % F.lit(10_000_000)).cast("string"), 7, "0"),
    )


def dated_file_name(prefix: str, d: dt.date) -> str:
    """``DS_``, ``DBS_`` or ``Fraud_`` followed by ``ddMMyyyy_XL.dat``."""
    return f"{prefix}{ddmmyyyy(d)}_XL.dat"


def is_month_end(d: dt.date) -> bool:
    return (d + dt.timedelta(days=1)).month != d.month


def as_date(d: dt.date | str) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def require(df, problem: Column):
    """``df`` with a check that fails the job on any row where ``problem`` (a message) is not NULL.

    The check is a filter, not a projected column, so it runs however the
    result is consumed, even by a plain row count that reads no columns.
    """
    return df.where(F.when(problem.isNotNull(), F.raise_error(problem)).otherwise(F.lit(True)))
