"""Gap-free numbering of rows in a global order.

Settlement sequence numbers follow ``merchant_id`` order across all paid
merchants, and document lines follow the document's order.  A window with no
partition key sorts every row in one task, so the numbering checks the row
count first: sets up to ``single_task_rows`` (one row per paid merchant, a
bank file of at most 999,999 records) are numbered in one sorted task.
Larger sets are range-partitioned on the order, saved to the shared
checkpoint folder so partition membership is fixed, numbered inside each
range in parallel and shifted by the sizes of the ranges before them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapclear.session import shared_work_dir

SINGLE_TASK_ROWS = 2_000_000
ROWS_PER_RANGE = 1_000_000


def number_rows(df: DataFrame, order: str | list[str], out_col: str = "row_nr",
                single_task_rows: int = SINGLE_TASK_ROWS, rows_per_range: int = ROWS_PER_RANGE,
                at_most: int | None = None) -> DataFrame:
    """Add ``out_col`` = 1, 2, ... following ``order`` ascending (NULLs first).

    ``at_most`` is an upper bound on the row count already known to the
    caller (for example the size of a dimension table); it saves counting.
    """
    cols = [order] if isinstance(order, str) else list(order)
    n = at_most if at_most is not None and at_most <= single_task_rows else df.count()
    if n <= single_task_rows:
        return df.withColumn(out_col, F.row_number().over(Window.orderBy(*cols)).cast("long"))
    ranges = max(2, -(-n // rows_per_range))
    shared_work_dir(df.sparkSession)
    ranged = df.repartitionByRange(ranges, *cols).withColumn("_range", F.spark_partition_id())
    ranged = ranged.checkpoint(eager=True)
    sizes = ranged.groupBy("_range").agg(F.count("*").alias("_size"))
    # One row per range: the prefix sums run over at most n / rows_per_range rows.
    offsets = sizes.select(
        "_range",
        F.coalesce(F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
    )
    local = F.row_number().over(Window.partitionBy("_range").orderBy(*cols))
    return (
        ranged.withColumn("_local", local)
        .join(F.broadcast(offsets), "_range")
        .withColumn(out_col, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_range", "_local", "_offset")
    )
