"""Column formats of the printed documents."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tapclear.functions import formats as fm


def one(spark, expr, value, type_):
    return spark.createDataFrame([(value,)], f"x {type_}").select(expr(F.col("x")).alias("y")).first().y


def test_money_field(spark):
    cases = {
        Decimal("20.01"): "     20.01",
        Decimal("0.50"): "       .50",
        Decimal("0.00"): "       .00",
        Decimal("-5.50"): "     -5.50",
        Decimal("999999.99"): " 999999.99",
        Decimal("-999999.99"): "-999999.99",
        Decimal("1000000.00"): "1000000.00",
        None: "          ",
    }
    for value, text in cases.items():
        assert one(spark, fm.format_money, value, "decimal(18,2)") == text


def test_cents_to_dollars_is_exact(spark):
    assert one(spark, fm.cents_to_dollars, 29, "bigint") == Decimal("0.29")
    assert one(spark, fm.cents_to_dollars, -123456789, "bigint") == Decimal("-1234567.89")


def test_centre_rounds_down():
    assert fm.centre_text("DAILY DESKBANK SUMMARY", 95) == " " * 36 + "DAILY DESKBANK SUMMARY"
    assert fm.centre_text("Fraud Report", 100) == " " * 44 + "Fraud Report"


def test_centre_column_matches_python(spark):
    got = spark.createDataFrame([("*** End of Report ***",)], "t string").select(fm.centre(F.col("t"), 95).alias("c")).first().c
    assert got == fm.centre_text("*** End of Report ***", 95)


def test_account_number(spark):
    df = spark.createDataFrame([("062001", "11"), ("062001", "000000011")], "b string, a string")
    got = [r.x for r in df.select(fm.account_number("b", "a").alias("x")).collect()]
    assert got == ["062-001       11", "062-001000000011"]


def test_lodgement_ref_and_dates(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 5), 1), (dt.date(2024, 1, 31), 12345678)], "d date, s bigint")
    assert [r.x for r in df.select(fm.lodgement_ref("d", "s").alias("x")).collect()] == ["050220240000001", "310120242345678"]
    assert fm.dd_mon_yyyy(dt.date(2024, 2, 5)) == "05-Feb-2024"
    assert fm.ddmmyy(dt.date(2024, 2, 5)) == "050224"
    assert fm.is_month_end(dt.date(2024, 2, 29)) and not fm.is_month_end(dt.date(2024, 2, 28))
    ts = spark.createDataFrame([(dt.datetime(2024, 2, 4, 12),)], "t timestamp_ntz")
    assert ts.select(fm.default_date_text("t").alias("x")).first().x == "04-FEB-24"


def test_six_digits_allow_no_line_break(spark):
    df = spark.createDataFrame([("062001",), ("062001\n",), ("06200",), (None,)], "b string")
    assert [r.x for r in df.select(fm.six_digits("b").alias("x")).collect()] == [True, False, False, False]
