"""Approximate dashboards and models: distinct cards, quantiles, frequent pairs, forecasts, anomaly scores."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapclear.functions.formats import as_date
from tapclear.operators import fraud
from tapclear.operators.ingest import history
from tapclear.operators.matching import with_merchant
from tapclear.operators.sequence import number_rows
from tapclear.operators.sketches import LG_CONFIG_K, distinct_estimate, union_estimate
from tapclear.session import shared_work_dir
from tapclear.sources.tables import Tables


def approx_distinct_cards_per_merchant(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct cards per merchant (within 5%, exact for small counts) and exact row counts."""
    t = Tables(spark, base_dir)
    rows = with_merchant(t.ledger.where(F.col("card_id").isNotNull()).select("terminal_id", "card_id"), t.terminals, t.merchants)
    est = distinct_estimate(rows, ["merchant_id"], "card_id")
    return est.select("merchant_id", F.col("estimate").alias("cards_estimate"), F.col("_rows").alias("rows"))


def approx_daily_active_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct cards used per transaction day over ledger and feed (sketches merged per day).

    A day whose rows all lack a card has an estimate of 0.
    """
    t = Tables(spark, base_dir)
    parts = []
    for source in (t.ledger, t.raw_transactions):
        parts.append(
            source.where(F.col("transaction_date").isNotNull())
            .groupBy(F.to_date("transaction_date").alias("day"))
            .agg(F.hll_sketch_agg("card_id", LG_CONFIG_K + 2).alias("sketch"))
        )
    merged = parts[0].unionByName(parts[1])
    return merged.groupBy("day").agg(union_estimate(F.col("sketch")).alias("cards_estimate"))


def approx_amount_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate median, 90th and 99th percentile amount per merchant (rank error about n/accuracy)."""
    t = Tables(spark, base_dir)
    rows = with_merchant(t.ledger.where(F.col("amount_cents").isNotNull()).select("terminal_id", "amount_cents"), t.terminals, t.merchants)
    q = rows.groupBy("merchant_id").agg(
        F.count("*").alias("n"), F.percentile_approx("amount_cents", [0.5, 0.9, 0.99], accuracy).alias("_q")
    )
    return q.select("merchant_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def frequent_card_terminal_pairs(spark: SparkSession, base_dir: str, share: float = 0.001) -> DataFrame:
    """Card and terminal pairs used in at least ``share`` of all carded, terminal-bearing ledger rows.

    Pair counts are summed on every partition before the shuffle, so the
    exchange carries one row per pair and partition, never one per use, and
    the reported counts are exact (never above the true frequency).
    """
    rows = Tables(spark, base_dir).ledger.where(F.col("card_id").isNotNull() & F.col("terminal_id").isNotNull())
    pairs = rows.groupBy("card_id", "terminal_id").agg(F.count("*").alias("count_estimate"))
    total = rows.agg(F.count("*").alias("_n"))
    return pairs.crossJoin(F.broadcast(total)).where(F.col("count_estimate") >= F.col("_n") * F.lit(share)).select(
        "card_id", "terminal_id", "count_estimate"
    )


def merchant_turnover_forecast(spark: SparkSession, base_dir: str, train_until: str | dt.date = "2024-01-24",
                               first: str | dt.date = "2024-01-25", last: str | dt.date = "2024-01-31",
                               min_active_days: int = 7) -> DataFrame:
    """Daily turnover forecast per active merchant for a target week, from same-weekday history.

    The forecast blends the merchant's median turnover on that weekday over
    all training weeks with the value one week earlier, which smooths single
    noisy days while following recent level shifts.
    """
    cutoff, lo, hi = as_date(train_until), as_date(first), as_date(last)
    t = Tables(spark, base_dir)
    rows = with_merchant(history(t.raw_transactions, t.ledger).select("terminal_id", "transaction_date", "amount_cents"),
                         t.terminals, t.merchants)
    daily = rows.groupBy("merchant_id", F.to_date("transaction_date").alias("day")).agg(
        F.coalesce(F.sum("amount_cents"), F.lit(0)).alias("cents")
    )
    train = daily.where(F.col("day") <= F.lit(cutoff))
    # A merchant is active on every training day it has rows.
    active = train.groupBy("merchant_id").agg(
        F.countDistinct("day").alias("_days"), F.min("day").alias("_start")
    ).where(F.col("_days") >= min_active_days)
    # Every calendar day of each active merchant's training span, zero when idle.
    span = active.select("merchant_id", F.explode(F.sequence("_start", F.lit(cutoff))).alias("day"))
    filled = span.join(train, ["merchant_id", "day"], "left").select(
        "merchant_id", "day", F.coalesce("cents", F.lit(0)).cast("double").alias("cents")
    )
    by_weekday = filled.groupBy("merchant_id", F.dayofweek("day").alias("_wd")).agg(
        F.median("cents").alias("_median")
    )
    targets = active.select("merchant_id", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("day"))
    last_week = filled.select("merchant_id", F.date_add("day", 7).alias("day"), F.col("cents").alias("_last_week"))
    joined = (
        targets.withColumn("_wd", F.dayofweek("day"))
        .join(by_weekday, ["merchant_id", "_wd"], "left")
        .join(last_week, ["merchant_id", "day"], "left")
    )
    base = F.coalesce(F.col("_median"), F.lit(0.0))
    recent = F.coalesce(F.col("_last_week"), base)
    forecast = F.greatest(F.lit(0.0), F.lit(0.5) * base + F.lit(0.5) * recent)
    return joined.select("merchant_id", "day", forecast.cast("double").alias("forecast_cents"))


def card_anomaly_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank cards by how unusual their use is: volume, terminals, night use, amount spread and balance breaks.

    Each feature is turned into a robust z-score against all cards (median
    and median absolute deviation, both approximate partial aggregates); the
    score is the sum of the positive parts, so only unusually high values
    raise it.  ``rank`` 1 is the most unusual card.
    """
    t = Tables(spark, base_dir)
    hist = fraud.card_balance_history(t.ledger)
    night = (F.hour("transaction_date") < 6).cast("int")
    feats = hist.groupBy("card_id").agg(
        F.count("*").cast("double").alias("rows"),
        F.countDistinct("terminal_id").cast("double").alias("terminals"),
        F.avg(night).alias("night_share"),
        F.coalesce(F.stddev_pop("amount_cents"), F.lit(0.0)).alias("amount_spread"),
        F.avg(F.col("is_break").cast("int")).alias("break_share"),
    )
    names = ["rows", "terminals", "night_share", "amount_spread", "break_share"]
    centre = feats.agg(*[F.percentile_approx(n, 0.5, 1000).alias(f"_m_{n}") for n in names])
    dev = feats.crossJoin(F.broadcast(centre)).agg(
        *[F.percentile_approx(F.abs(F.col(n) - F.col(f"_m_{n}")), 0.5, 1000).alias(f"_d_{n}") for n in names]
    )
    scored = feats.crossJoin(F.broadcast(centre)).crossJoin(F.broadcast(dev))
    parts = [
        F.greatest(F.lit(0.0), (F.col(n) - F.col(f"_m_{n}")) / F.greatest(F.col(f"_d_{n}") * 1.4826, F.lit(1e-9)))
        for n in names
    ]
    score = parts[0]
    for p in parts[1:]:
        score = score + p
    out = scored.select("card_id", *[F.col(n) for n in names], score.alias("score"))
    shared_work_dir(spark)
    ranked = number_rows(out.withColumn("_from_top", -F.col("score")).checkpoint(), ["_from_top", "card_id"], "rank")
    return ranked.select(F.col("rank").cast("int").alias("rank"), "card_id", F.col("rows").cast("long").alias("rows"),
                         F.col("terminals").cast("long").alias("terminals"), "night_share", "amount_spread",
                         "break_share", "score")
