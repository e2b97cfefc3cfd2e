"""From raw documents to tokens: drop toxic texts, repeats, near copies and benchmark leaks, then tokenize.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame; ``run`` stores it as Parquet in the
shared working folder, where the next stage reads it. All stages but the last return the
columns of ``documents``. Rows keep their ``doc_id``; a text that was emptied stays as an empty text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapclear.llm import decontaminate, line_dedup, sentencepiece_fst, shingle_join, toxicity
from tapclear.llm.tables import limit_batches, stored, table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labels, doesn't reject."""
    limit_batches(spark)
    model = toxicity.trained_on_labels(spark, docs, sf_dir)
    return toxicity.keep_clean(docs, model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier one holds, too; ``n_chars`` follows the text."""
    limit_batches(spark)
    cut = line_dedup.remove_repeated_lines(docs)
    return cut.withColumn("n_chars", F.when(F.col("removed_words") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of documents that share 80 percent of their five-word shingles, the one with the smallest id."""
    limit_batches(spark)
    groups = shingle_join.near_duplicates(docs)
    copies = stored(groups.where("component_id <> doc_id").select("doc_id").distinct())
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a ten-word window of a benchmark item."""
    limit_batches(spark)
    found = decontaminate.contamination(docs, table(spark, sf_dir, "benchmark"), slop=0)
    leaks = stored(found.where("contaminated").select("doc_id").distinct())
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document with its SentencePiece ids and the text that they decode to."""
    limit_batches(spark)
    return sentencepiece_fst.tokenize(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
