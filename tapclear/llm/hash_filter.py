"""A filter of 64-bit hashes of a fixed size: it lets all hashes of a set through, and few others while the set isn't much larger than the filter.

It spares a shuffle of rows that an exact join would drop anyway, so its size bounds memory and never changes a result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hash_filter(hashes: DataFrame, column: str, bits: int) -> np.ndarray:
    """The filter's words for the hashes in ``column``: a bit for each possible value of their first ``bits`` bits."""
    place = F.shiftrightunsigned(column, 64 - bits)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(`{column}`, {64 - bits}) & 63 as int))")
    cells = hashes.groupBy(F.shiftrightunsigned(place, 6).cast("int").alias("cell")).agg(F.bit_or(bit).alias("bits")).toArrow()
    out = np.zeros(1 << (bits - 6), np.int64)
    out[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return out.view(np.uint64)


def may_be_in(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash passes the filter; all hashes that it was made of do."""
    bits = len(words).bit_length() + 5
    bit = hashes.view(np.uint64) >> np.uint64(64 - bits)
    return (words[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) > 0
