"""Atomic folder publishing on a Hadoop file system that renames at once, as local disks and HDFS do.

Object stores copy instead, file by file; keep stores on them only behind a file system layer with atomic renames.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path``, and the JVM view for building paths."""
    fs, _ = _fs(spark, path)
    return fs, spark.sparkContext._jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and those above it, where they don't exist yet."""
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder to a path that doesn't exist yet; an error if that fails."""
    fs, src = _fs(spark, source)
    _, dst = _fs(spark, target)
    fs.mkdirs(dst.getParent())
    if fs.exists(dst) or not fs.rename(src, dst):
        raise RuntimeError(f"could not rename {source} to {target}")


def create_once(spark: SparkSession, path: str) -> bool:
    """Create an empty file; False if it exists, so of several callers only one gets True."""
    fs, p = _fs(spark, path)
    return bool(fs.createNewFile(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """The names of the files and folders in a folder."""
    fs, p = _fs(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(p)]


def file_sizes(spark: SparkSession, path: str) -> list[int]:
    """The sizes of a file or of the part files in a folder, in the order of their names."""
    fs, p = _fs(spark, path)
    found = fs.listStatus(p)
    if fs.getFileStatus(p).isDirectory():
        found = sorted((s for s in found if s.getPath().getName().startswith("part-")), key=lambda s: s.getPath().getName())
    return [s.getLen() for s in found]


def read_text(spark: SparkSession, path: str) -> str:
    """The whole text of a small file."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file; an error if it exists."""
    fs, p = _fs(spark, path)
    stream = fs.create(p, False)
    stream.write(bytearray(text.encode()))
    stream.close()


def write_once(df: DataFrame, target: str, staging_root: str, *partition_by: str) -> bool:
    """Write ``df`` as Parquet to ``target`` unless it already exists; returns whether it wrote.

    The rows go to a fresh staging folder first and are then renamed into
    place, so readers see the whole folder or nothing, and a retried write of
    the same target after a crash keeps the first complete copy.
    """
    spark = df.sparkSession
    if exists(spark, target):
        return False
    staged = f"{staging_root.rstrip('/')}/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(staged)
    fs, src = _fs(spark, staged)
    _, dst = _fs(spark, target)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        if exists(spark, target):
            return False
        raise RuntimeError(f"could not publish {target}")
    return True
