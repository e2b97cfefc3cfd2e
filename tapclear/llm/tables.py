"""Working tables in the cluster's shared folder, and joins with sides of a checked size."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapclear.session import shared_work_dir

#: Rows of a few numbers each that may be sent to every executor: at most about 32 MB.
SMALL_ROWS = 1_000_000
#: Bytes of rows that go to a Python task at once.
BATCH_BYTES = 4 << 20


def stored(df: DataFrame) -> DataFrame:
    """Write the rows to a new folder that all executors share and read them from there.

    Later steps then start from the files: nothing before them is computed again, also when an
    executor is lost.
    """
    path = f"{shared_work_dir(df.sparkSession).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def limit_batches(spark: SparkSession) -> None:
    """Have the session send rows to Python tasks in batches of a few megabytes, unless it has a limit of its own.

    By default only 10,000 rows or 64 MB end a batch. Each running task holds one, both in Spark and in Python, which for whole texts adds up.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(name, None) is None:
        spark.conf.set(name, str(BATCH_BYTES))


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def join_counted(large: DataFrame, small: DataFrame, on: str | list[str] | Column, how: str,
                 small_rows: int = SMALL_ROWS) -> DataFrame:
    """Join with ``small``, a stored table of narrow rows, sent to every executor if it has few rows.

    Beyond ``small_rows`` both sides are shuffled.
    """
    return large.join(F.broadcast(small) if small.count() <= small_rows else small, on, how)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, longer by as many underscores as it takes to differ from all columns."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
