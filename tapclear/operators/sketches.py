"""Mergeable sketches for dashboards over very large ledgers.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``), which are
built per partition and merged, so a hot merchant or day never needs its
distinct cards in one place; sketches of separate sources or days union with
``hll_union_agg``.  Quantiles use ``percentile_approx``, also a partial
aggregate.  Where a dashboard promises exact small counts, groups whose
sketch estimate is small are recounted exactly over their own rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LG_CONFIG_K = 14
EXACT_BELOW = 1000


def distinct_estimate(df: DataFrame, group: list[str], value: str, lg_config_k: int = LG_CONFIG_K,
                      exact_below: int = EXACT_BELOW) -> DataFrame:
    """Per group, ``estimate`` of distinct non-null ``value``; exact where the estimate is below ``exact_below``."""
    rows = df.where(F.col(value).isNotNull())
    sketched = rows.groupBy(*group).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_config_k)).alias("_approx"), F.count("*").alias("_rows")
    )
    small = sketched.where(F.col("_approx") < exact_below).select(*group)
    exact = (
        rows.join(small, group, "left_semi")
        .select(*group, value)
        .distinct()
        .groupBy(*group)
        .agg(F.count("*").alias("_exact"))
    )
    return sketched.join(exact, group, "left").select(
        *group, F.coalesce(F.col("_exact"), F.col("_approx")).cast("double").alias("estimate"), F.col("_rows")
    )


def union_estimate(sketch: Column) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch)).cast("double")
