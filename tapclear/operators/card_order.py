"""Each card's transactions in comparison order, with the previous row's balance.

Balance checks compare every row of a card with the row just before it, in
the order ``transaction_nr`` (NULLs last), ``transaction_date`` (NULLs last),
``download_date``; the remaining feed columns break any further ties so the
order is total and repeatable.

A plain ``Window.partitionBy("card_id")`` sorts each card in one task.  One
shared card can hold a large share of all rows, so the rows of cards with more
than ``rows_per_segment`` rows are dealt to *segments*: ranges of the whole
comparison order, cut where a sample puts equally many rows in each.  Stray,
equal or missing transaction numbers therefore don't fill one segment.  Each
segment is sorted and lagged on its own; a small per-segment summary (row
count and last balance) then gives each segment's first row its predecessor
and its position in the card.  The result is identical to the single-window
answer for any segment size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapclear.session import shared_work_dir

ROWS_PER_SEGMENT = 1_000_000
BROADCAST_HOT_KEYS = 100_000


def comparison_order() -> list[Column]:
    """Sort expressions of the comparison order, all ascending with NULLs first."""
    return [
        F.col("transaction_nr").isNull(),
        F.col("transaction_nr"),
        F.col("transaction_date").isNull(),
        F.col("transaction_date"),
        F.col("download_date"),
        F.col("terminal_id"),
        F.col("card_old_value"),
        F.col("amount_cents"),
        F.col("card_new_value"),
        F.col("status"),
        F.col("error_code"),
    ]


def arrival_order() -> list[Column]:
    """Order of arrival: download time, then number (NULLs last), then the remaining columns."""
    return [
        F.col("download_date"),
        F.col("transaction_nr").isNull(),
        F.col("transaction_nr"),
        F.col("transaction_date").isNull(),
        F.col("transaction_date"),
        F.col("terminal_id"),
        F.col("card_old_value"),
        F.col("amount_cents"),
        F.col("card_new_value"),
        F.col("status"),
        F.col("error_code"),
    ]


def order_struct(order: list[Column] | None = None) -> Column:
    """An order as one struct; struct comparison matches the window order."""
    return F.struct(*[e.alias(f"_o{i}") for i, e in enumerate(order or comparison_order())])


def with_segments(df: DataFrame, key: str, rows_per_segment: int, order: list[Column]) -> DataFrame | None:
    """``df`` with ``_seg``, which ascends along each key's order; None if no key has too many rows for one task.

    The rows of such keys are saved in the shared checkpoint folder, so their segments stay as they are.
    """
    counts = df.groupBy(key).agg(F.count("*").alias("_n")).where(F.col("_n") > rows_per_segment)
    hot = counts.agg(F.count("*").alias("keys"), F.sum("_n").alias("rows")).first()
    if not hot["keys"]:
        return None
    # The hot-key list has at most rows / rows_per_segment entries; it is
    # broadcast only below a checked count and shuffled beyond it.
    keys = F.broadcast(counts.select(key)) if hot["keys"] <= BROADCAST_HOT_KEYS else counts.select(key)
    shared_work_dir(df.sparkSession)
    ranged = df.join(keys, key, "left_semi").select(*df.columns).repartitionByRange(-(-hot["rows"] // rows_per_segment), key, *order)
    dealt = ranged.withColumn("_seg", F.spark_partition_id().cast("long")).checkpoint()
    rest = df.join(keys, key, "left_anti").select(*df.columns).withColumn("_seg", F.lit(0).cast("long"))
    return rest.unionByName(dealt)


def ordered_history(df: DataFrame, key: str = "card_id", rows_per_segment: int = ROWS_PER_SEGMENT,
                    order: list[Column] | None = None, known: str | None = None, most_rows: int | None = None) -> DataFrame:
    """Rows with non-null ``key`` plus ``seq`` (1-based position) and ``previous_new_value``.

    ``df`` must carry the ten feed columns.  Rows whose key is NULL are left out:
    they belong to no card and are never compared.  ``order`` defaults to the
    comparison order.  ``known`` names a boolean column; ``previous_known`` then holds,
    as a struct, ``card_new_value`` of the last earlier row where it is true, or NULL without one.
    ``most_rows`` is a number of rows that no key exceeds, if the caller knows one; it can spare counting them.
    """
    order = order or comparison_order()
    keyed = df.where(F.col(key).isNotNull())
    few = most_rows is not None and most_rows <= rows_per_segment
    rows = None if few else with_segments(keyed, key, rows_per_segment, order)
    known_value = F.when(F.col(known), F.struct("card_new_value")) if known else None

    def last_known(w) -> list[Column]:
        return [F.last(known_value, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("previous_known")] if known else []

    if rows is None:
        # No key is hot: one window per key gives positions and predecessors directly.
        w = Window.partitionBy(key).orderBy(*order)
        return keyed.select(
            *[F.col(c) for c in df.columns],
            F.row_number().over(w).cast("long").alias("seq"),
            F.lag("card_new_value").over(w).alias("previous_new_value"),
            *last_known(w),
        )
    w = Window.partitionBy(key, "_seg").orderBy(*order)
    local = rows.select("*", F.row_number().over(w).alias("_rn"), F.lag("card_new_value").over(w).alias("_lag"), *last_known(w))
    summary = local.groupBy(key, "_seg").agg(
        F.count("*").alias("_cnt"),
        F.max_by("card_new_value", order_struct(order)).alias("_last"),
        *([F.max_by(known_value, F.when(F.col(known), order_struct(order))).alias("_known_last")] if known else []),
    )
    ws = Window.partitionBy(key).orderBy("_seg")
    bounds = summary.select(
        key,
        "_seg",
        F.lag("_last").over(ws).alias("_seg_prev"),
        F.coalesce(F.sum("_cnt").over(ws.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        *([F.last("_known_last", ignorenulls=True).over(ws.rowsBetween(Window.unboundedPreceding, -1)).alias("_known_before")] if known else []),
    )
    out = local.join(bounds, [key, "_seg"], "inner")
    return out.select(
        *[F.col(c) for c in df.columns],
        (F.col("_offset") + F.col("_rn")).cast("long").alias("seq"),
        F.when(F.col("_rn") == 1, F.col("_seg_prev")).otherwise(F.col("_lag")).alias("previous_new_value"),
        *([F.coalesce("previous_known", "_known_before").alias("previous_known")] if known else []),
    )


def last_row_value(df: DataFrame, key: str, value: str | Column, order: Column | None = None) -> Column:
    """Aggregate expression: ``value`` of the group's last row in comparison order."""
    v = F.col(value) if isinstance(value, str) else value
    return F.max_by(v, order if order is not None else order_struct())
