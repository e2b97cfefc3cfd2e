"""Looking back and ahead at the payment rule: who was due on every past date, and what the coming days will cost.

An unpaid row counts for its merchant from its download until its payment. Instead of repeating each row for each of those dates, the audit
sweeps over the dates on which a merchant's open rows change: sums of what opened and closed give the state from
one change to the next. Its work grows with the ledger and the changes, not with rows times dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapclear.functions.formats import as_date, is_month_end
from tapclear.operators import settle as st
from tapclear.operators.matching import with_merchant
from tapclear.plans.settlement import NEXT_BUSINESS_DATE
from tapclear.sources.tables import Tables

#: Days of downloads from which the cash plan learns a merchant's usual turnover.
HISTORY_DAYS = 28
PLANNED_DAYS = 7

AUDIT = "business_date date, merchants_open bigint, merchants_due bigint, merchants_paid bigint, missed bigint, undue bigint, wrong_amount bigint, cents_due bigint"
DISAGREEMENTS = "business_date date, merchant_id bigint, problem string, due_cents bigint, paid_cents bigint"


def settled_dates(runs: DataFrame) -> list[dt.date]:
    """Business dates with a successful run, in order; one per day, however large the ledger is."""
    rows = runs.where(F.col("outcome") == "SUCCESS").select("business_date").distinct().orderBy("business_date").collect()
    return [r.business_date for r in rows]


def _before(dates: Column, day: str, same: bool = False) -> Column:
    """How many of the dates are earlier than a day, or ``same`` as it."""
    return F.size(F.filter(dates, lambda d: (d <= F.col(day)) if same else (d < F.col(day))))


def merchant_states(t: Tables, dates: list[dt.date]) -> DataFrame:
    """What was open for each merchant from each change on, with the payments made on that very date.

    ``first`` and ``next`` number the dates on which a state begins and on which another follows it. ``total_cents`` is NULL if all open amounts are.
    """
    known = F.array(*[F.lit(d) for d in dates])
    rows = with_merchant(t.ledger.select("terminal_id", "amount_cents", "lodgement_ref", F.to_date("download_date").alias("day")), t.terminals, t.merchants)
    sums = [F.count("*").alias("rows"), F.count("amount_cents").alias("amounts"), F.coalesce(F.sum("amount_cents"), F.lit(0)).alias("cents")]
    alike = rows.groupBy("merchant_id", "lodgement_ref", "day").agg(*sums)
    payments = t.settlements.select("lodgement_ref", "settlement_date")
    spans = alike.join(payments, "lodgement_ref", "left").where(F.col("lodgement_ref").isNull() | F.col("settlement_date").isNotNull()).select(
        "merchant_id", "rows", "amounts", "cents", _before(known, "day").alias("begin"),
        F.when(F.col("lodgement_ref").isNull(), F.lit(len(dates))).otherwise(_before(known, "settlement_date", same=True)).alias("end"),
    ).where(F.col("begin") < F.col("end"))
    edge = lambda at, sign: F.struct(F.col(at).alias("first"), *[(F.col(c) * sign).cast("long").alias(c) for c in ("rows", "amounts", "cents")])
    changes = spans.select("merchant_id", F.explode(F.array(edge("begin", 1), edge("end", -1))).alias("e")).select("merchant_id", "e.*")
    paid = t.settlements.where(F.array_contains(known, F.col("settlement_date"))).select(
        "merchant_id", _before(known, "settlement_date").alias("first"), F.lit(1).alias("payments"),
        F.col("amount_cents").isNotNull().cast("long").alias("paid_amounts"), F.coalesce("amount_cents", F.lit(0)).alias("paid_cents"))
    columns = ["rows", "amounts", "cents", "payments", "paid_amounts", "paid_cents"]
    by_date = changes.unionByName(paid, allowMissingColumns=True).where(F.col("first") < len(dates)).groupBy("merchant_id", "first").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in columns])
    order = Window.partitionBy("merchant_id").orderBy("first")
    so_far = lambda c: F.sum(c).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return by_date.select(
        "merchant_id", "first", F.coalesce(F.lead("first").over(order), F.lit(len(dates))).alias("next"), so_far("rows").alias("open_rows"),
        F.when(so_far("amounts") > 0, so_far("cents")).alias("total_cents"), "payments",
        F.when(F.col("paid_amounts") > 0, F.col("paid_cents")).alias("paid_cents"))


def _judged(t: Tables, dates: list[dt.date]) -> DataFrame:
    """The states with ``open``, ``above`` (due on any date) and ``month_ends``, the places of dates on which all open merchants are due."""
    ends = F.array(*[F.lit(i) for i, d in enumerate(dates) if is_month_end(d)]).cast("array<int>")
    minimum = F.broadcast(st.minimum_amount(t.settlement_parameters).select("minimum_cents"))  # one row
    return merchant_states(t, dates).crossJoin(minimum).select(
        "*", (F.col("open_rows") > 0).alias("open"), ends.alias("month_ends"),
        ((F.col("open_rows") > 0) & F.coalesce(F.col("total_cents") > F.col("minimum_cents"), F.lit(False))).alias("above"))


def settlement_history_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per settled date: merchants with open rows, due and paid; those missed, paid without being due or paid another amount; and the cents due.

    ``settlement_disagreements`` lists the merchants behind the three counts.
    """
    t = Tables(spark, base_dir)
    dates = settled_dates(t.runs)
    if not dates:
        return spark.createDataFrame([], AUDIT)
    states = _judged(t, dates)
    number = lambda c: c.cast("long")
    amount = F.coalesce("total_cents", F.lit(0))
    due_now = F.col("above") | (F.col("open") & F.array_contains("month_ends", F.col("first")))
    paid = F.col("payments") > 0
    span = {"merchants_open": number(F.col("open")), "above": number(F.col("above")), "open_cents": F.when(F.col("open"), amount).otherwise(0),
            "above_cents": F.when(F.col("above"), amount).otherwise(0)}
    once = {"merchants_paid": number(paid), "due_paid": number(paid & due_now),
            "wrong_amount": number(paid & due_now & ~F.col("total_cents").eqNullSafe(F.col("paid_cents")))}
    at = lambda place, sign: F.struct(F.col(place).alias("at"), *[number(v * sign).alias(k) for k, v in span.items()],
                                      *[(v if sign > 0 else F.lit(0).cast("long")).alias(k) for k, v in once.items()])
    edges = states.select(F.explode(F.array(at("first", 1), at("next", -1))).alias("e")).select("e.*")
    sums = edges.groupBy("at").agg(*[F.sum(c).alias(c) for c in (*span, *once)])
    days = spark.createDataFrame([(i, d, is_month_end(d)) for i, d in enumerate(dates)], "at int, business_date date, month_end boolean")
    order = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, 0)  # one row per business date
    found = days.join(sums, "at", "left").select(
        "business_date", "month_end", *[F.coalesce(F.sum(c).over(order), F.lit(0)).alias(c) for c in span], *[F.coalesce(c, F.lit(0)).alias(c) for c in once])
    due = F.when(F.col("month_end"), F.col("merchants_open")).otherwise(F.col("above"))
    return found.select(
        "business_date", "merchants_open", due.alias("merchants_due"), "merchants_paid", (due - F.col("due_paid")).alias("missed"),
        (F.col("merchants_paid") - F.col("due_paid")).alias("undue"), "wrong_amount",
        F.when(F.col("month_end"), F.col("open_cents")).otherwise(F.col("above_cents")).alias("cents_due"))


def settlement_disagreements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each merchant and settled date on which payment and rule disagree, with the amount due and the amount paid.

    ``problem`` is ``missed`` (due, not paid), ``undue`` (paid, not due) or ``wrong_amount``.
    """
    t = Tables(spark, base_dir)
    dates = settled_dates(t.runs)
    if not dates:
        return spark.createDataFrame([], DISAGREEMENTS)
    states = _judged(t, dates).withColumn("at", F.explode(F.when(
        F.col("above"), F.sequence("first", F.col("next") - 1)  # due until something changes
    ).otherwise(F.array_union(F.array("first"), F.filter("month_ends", lambda m: F.col("open") & (m >= F.col("first")) & (m < F.col("next")))))))
    due = F.col("above") | (F.col("open") & F.array_contains("month_ends", F.col("at")))
    paid = (F.col("payments") > 0) & (F.col("at") == F.col("first"))
    problem = (F.when(due & ~paid, F.lit("missed")).when(paid & ~due, F.lit("undue"))
               .when(due & paid & ~F.col("total_cents").eqNullSafe(F.col("paid_cents")), F.lit("wrong_amount")))
    return states.select(
        F.element_at(F.array(*[F.lit(d) for d in dates]), F.col("at") + 1).alias("business_date"), "merchant_id", problem.alias("problem"),
        F.when(due, F.col("total_cents")).cast("long").alias("due_cents"), F.when(paid, F.col("paid_cents")).cast("long").alias("paid_cents"),
    ).where(F.col("problem").isNotNull())


_HISTORY_SQL = """
WITH days AS (SELECT DISTINCT business_date AS b, business_date = last_day(business_date) AS month_end FROM runs WHERE outcome = 'SUCCESS'),
mn AS (SELECT parameter_value * 100 AS cents FROM settlement_parameters WHERE parameter_id = 'DMIN'),
totals AS (SELECT d.b, d.month_end, t.merchant_id, sum(l.amount_cents) AS total
           FROM ledger l JOIN terminals t USING (terminal_id) JOIN merchants m ON m.merchant_id = t.merchant_id
           LEFT JOIN settlements s ON s.lodgement_ref = l.lodgement_ref
           JOIN days d ON CAST(l.download_date AS DATE) <= d.b AND (l.lodgement_ref IS NULL OR s.settlement_date >= d.b)
           GROUP BY ALL),
paid AS (SELECT settlement_date AS b, merchant_id, sum(amount_cents) AS paid FROM settlements WHERE settlement_date IN (SELECT b FROM days) GROUP BY ALL),
both_ AS (SELECT coalesce(o.b, p.b) AS b, coalesce(o.merchant_id, p.merchant_id) AS merchant_id, o.b IS NOT NULL AS open, p.b IS NOT NULL AS paid_out,
                 o.b IS NOT NULL AND coalesce(o.month_end OR o.total > (SELECT cents FROM mn), false) AS due, o.total, p.paid
          FROM totals o FULL JOIN paid p ON o.b = p.b AND o.merchant_id = p.merchant_id)
"""

SETTLEMENT_HISTORY_AUDIT_SQL = _HISTORY_SQL + """
SELECT d.b AS business_date, count(*) FILTER (WHERE open) AS merchants_open, count(*) FILTER (WHERE due) AS merchants_due,
       count(*) FILTER (WHERE paid_out) AS merchants_paid, count(*) FILTER (WHERE due AND NOT paid_out) AS missed,
       count(*) FILTER (WHERE paid_out AND NOT due) AS undue,
       count(*) FILTER (WHERE due AND paid_out AND total IS DISTINCT FROM paid) AS wrong_amount,
       CAST(coalesce(sum(total) FILTER (WHERE due), 0) AS BIGINT) AS cents_due
FROM days d LEFT JOIN both_ x ON x.b = d.b GROUP BY d.b
"""

SETTLEMENT_DISAGREEMENTS_SQL = _HISTORY_SQL + """
SELECT b AS business_date, merchant_id, CASE WHEN NOT paid_out THEN 'missed' WHEN NOT due THEN 'undue' ELSE 'wrong_amount' END AS problem,
       CAST(CASE WHEN due THEN total END AS BIGINT) AS due_cents, CAST(paid AS BIGINT) AS paid_cents
FROM both_ WHERE (due OR paid_out) AND NOT (due AND paid_out AND total IS NOT DISTINCT FROM paid)
"""


def settlement_cash_plan(spark: SparkSession, base_dir: str, first: str | dt.date = NEXT_BUSINESS_DATE) -> DataFrame:
    """Per day of the coming week and merchant: open cents, turnover expected to be downloaded, and the payment to expect; a NULL merchant has the day's sums.

    A merchant's turnover is its daily mean over the last four weeks of downloads, raised or lowered by how many rows the weekday usually brings. Its open
    cents are carried from day to day and start again at zero after a payment.
    """
    d = as_date(first)
    t = Tables(spark, base_dir)
    days = [d + dt.timedelta(days=i) for i in range(PLANNED_DAYS)]
    rows = with_merchant(t.ledger.select("terminal_id", "amount_cents", "lodgement_ref", F.to_date("download_date").alias("day")), t.terminals, t.merchants)
    recent = (F.col("day") < F.lit(d)) & (F.col("day") >= F.lit(d - dt.timedelta(days=HISTORY_DAYS)))
    merchants = rows.groupBy("merchant_id").agg(
        F.coalesce(F.sum(F.when(F.col("lodgement_ref").isNull(), F.col("amount_cents"))), F.lit(0)).cast("double").alias("open"),
        F.coalesce(F.sum(F.when(recent, F.col("amount_cents"))), F.lit(0)).cast("double").alias("turnover"))
    # One row: the days of history there are, and for each planned day how its weekday compares with the average.
    by_day = t.ledger.select(F.to_date("download_date").alias("day")).where(recent).groupBy("day").agg(F.count("*").alias("rows"))
    usual = by_day.agg(
        F.coalesce(F.datediff(F.lit(d), F.min("day")), F.lit(1)).alias("days"),
        F.array(*[F.coalesce(F.avg(F.when(F.dayofweek("day") == F.dayofweek(F.lit(x)), F.col("rows"))) / F.avg("rows"), F.lit(1.0)) for x in days]).alias("weekday"))
    minimum = st.minimum_amount(t.settlement_parameters).select(F.col("minimum_cents").cast("double").alias("minimum"))
    known = merchants.crossJoin(F.broadcast(usual)).crossJoin(F.broadcast(minimum))

    def next_day(done: Column, day: Column) -> Column:
        last = F.element_at(done, -1)
        carried = last["open_cents"] + last["forecast_cents"] - last["expected_cents"]
        return F.concat(done, F.array(planned(carried, day)))

    def planned(open_cents: Column, day: Column) -> Column:
        forecast = F.greatest(F.lit(0.0), F.col("turnover") / F.col("days") * F.element_at("weekday", day))
        due = (open_cents + forecast > F.col("minimum")) | F.element_at(F.array(*[F.lit(is_month_end(x)) for x in days]), day)
        return F.struct(F.element_at(F.array(*[F.lit(x) for x in days]), day).alias("day"), open_cents.alias("open_cents"), forecast.alias("forecast_cents"),
                        F.when(due, open_cents + forecast).otherwise(0.0).alias("expected_cents"))

    week = F.aggregate(F.sequence(F.lit(2), F.lit(PLANNED_DAYS)), F.array(planned(F.col("open"), F.lit(1))), next_day)
    plan = known.select("merchant_id", F.explode(week).alias("p")).select("p.day", "merchant_id", "p.open_cents", "p.forecast_cents", "p.expected_cents")
    dates = spark.createDataFrame([(x,) for x in days], "day date")
    cents = ("open_cents", "forecast_cents", "expected_cents")
    sums = dates.join(plan.groupBy("day").agg(*[F.sum(c).alias(c) for c in cents]), "day", "left").select(
        "day", F.lit(None).cast("long").alias("merchant_id"), *[F.coalesce(c, F.lit(0.0)).alias(c) for c in cents])
    return plan.unionByName(sums)
