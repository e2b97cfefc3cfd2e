"""The audit of daily batch runs.

A run is a sequence of events: a start event (``event_seq`` 0) written before
any work, and an end event with the outcome and remarks.  The ``runs`` table
is the fold of those events, so opening and closing a run are appends, never
in-place updates.  The guard refuses a date that already succeeded or that
still has an open run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

EVENTS = StructType(
    [
        StructField("run_id", LongType()),
        StructField("event_seq", IntegerType()),
        StructField("event_time", TimestampNTZType()),
        StructField("business_date", DateType()),
        StructField("outcome", StringType()),
        StructField("remarks", StringType()),
    ]
)

ALREADY_RUN = "ALREADY_RUN"
RUNNING = "RUNNING"
PROCEED = "PROCEED"
REMARK_ALREADY_RUN = "Program already ran today"
REMARK_RUNNING = "Someone tried to run the program while it was still running."
REMARK_SUCCESS = "The total number of new settlement is {n}"
REMARK_ERROR = "The error is {message}"
REMARK_STALE = "Closed after the run stopped without an outcome"


def runs_as_events(runs: DataFrame) -> DataFrame:
    """A runs table as start and end events."""
    start = runs.select(
        "run_id", F.lit(0).alias("event_seq"), F.col("run_start").alias("event_time"), "business_date",
        F.lit(None).cast("string").alias("outcome"), F.lit(None).cast("string").alias("remarks"),
    )
    end = runs.where(F.col("run_end").isNotNull()).select(
        "run_id", F.lit(1).alias("event_seq"), F.col("run_end").alias("event_time"), "business_date", "outcome", "remarks",
    )
    return start.unionByName(end)


def fold_events(events: DataFrame) -> DataFrame:
    """One runs row per run: its start, and the last end event if any."""
    is_end = F.col("event_seq") > 0
    end = F.max_by(F.struct("event_time", "outcome", "remarks"), F.when(is_end, F.col("event_seq")))
    folded = events.groupBy("run_id").agg(
        F.min_by("event_time", "event_seq").alias("run_start"),
        end.alias("_end"),
        F.min_by("business_date", "event_seq").alias("business_date"),
    )
    return folded.select(
        "run_id", "run_start", F.col("_end.event_time").alias("run_end"), F.col("_end.outcome").alias("outcome"),
        F.col("_end.remarks").alias("remarks"), "business_date",
    )


def guard(runs: DataFrame, business_date: dt.date, own_run_id: int | None = None) -> DataFrame:
    """One row: ``decision`` for the date with the counts behind it."""
    day = runs.where(F.col("business_date") == F.lit(business_date))
    if own_run_id is not None:
        day = day.where(F.col("run_id") != F.lit(own_run_id))
    counts = day.agg(
        F.count_if(F.col("outcome") == "SUCCESS").alias("successes"),
        F.count_if(F.col("run_end").isNull()).alias("open_runs"),
    )
    decision = (
        F.when(F.col("successes") > 0, F.lit(ALREADY_RUN)).when(F.col("open_runs") > 0, F.lit(RUNNING)).otherwise(F.lit(PROCEED))
    )
    return counts.select(F.lit(business_date).alias("business_date"), decision.alias("decision"), "successes", "open_runs")


def audit_summary(runs: DataFrame) -> DataFrame:
    """Per business date: attempts, outcomes, open runs, times, last outcome and guard decision."""
    agg = runs.groupBy("business_date").agg(
        F.count("*").alias("attempts"),
        F.count_if(F.col("outcome") == "SUCCESS").alias("successes"),
        F.count_if(F.col("outcome") == "FAIL").alias("failures"),
        F.count_if(F.col("run_end").isNull()).alias("open_runs"),
        F.min("run_start").alias("first_start"),
        F.max("run_end").alias("last_end"),
        F.max_by(F.struct(F.col("run_end").isNull().alias("open"), F.col("outcome")), "run_id").alias("_last"),
    )
    guard_col = (
        F.when(F.col("successes") > 0, F.lit(ALREADY_RUN)).when(F.col("open_runs") > 0, F.lit(RUNNING)).otherwise(F.lit(PROCEED))
    )
    return agg.select(
        "business_date", "attempts", "successes", "failures", "open_runs", "first_start", "last_end",
        F.when(F.col("_last.open"), F.lit(None).cast("string")).otherwise(F.col("_last.outcome")).alias("last_outcome"),
        guard_col.alias("guard"),
    )
