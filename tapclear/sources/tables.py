"""Reading the settlement tables with their declared schemas.

Every table lives as ``<base_dir>/<name>.parquet`` (a file or a folder of part
files).  The Parquet footer is compared with the declared schema before the
data is read, so a missing column or a changed type fails loudly instead of
turning into NULLs.  The returned DataFrame is a plain lazy scan: Catalyst
pushes filters and column pruning down to it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tapclear.sources.schemas import TABLE_SCHEMAS


class SchemaMismatch(ValueError):
    """A table's stored columns do not match its declared schema."""


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def check_schema(stored: StructType, declared: StructType, name: str) -> None:
    """Fail if a declared column is missing or stored with another type."""
    stored_types = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored_types:
            problems.append(f"missing column {field.name}")
        elif stored_types[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored_types[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def read_table(spark: SparkSession, base_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read one table with its declared schema, after checking the stored one."""
    declared = schema or TABLE_SCHEMAS[name]
    path = table_path(base_dir, name)
    # Only the footer is read here; no data is scanned.
    stored = spark.read.parquet(path).schema
    check_schema(stored, declared, name)
    return spark.read.schema(declared).parquet(path)


class Tables:
    """Lazy access to the tables of one data folder, read at most once each."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]
