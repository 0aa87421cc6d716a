"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest.  New texts are first grouped
among themselves, then anti-joined with the index (a sort-merge join that reads
the index in its stored order) and appended, so each batch costs its own size plus
one ordered pass over the index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relayflow.llm.joins import join_hot_keys

#: Characters that do not count when texts are compared.
IGNORED = r"[\x20\x09-\x0D]+"
BUCKETS = 64


def text_digest(text: Column) -> Column:
    """SHA-256 (hex) of a text without white space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), IGNORED, ""), 256)


class DigestIndex:
    """A saved table of the digests seen so far and the row that stands for each."""

    def __init__(self, spark: SparkSession, table: str, buckets: int = BUCKETS):
        self.spark, self.table, self.buckets = spark, table, buckets

    def read(self) -> DataFrame:
        if not self.spark.catalog.tableExists(self.table):
            return self.spark.createDataFrame([], "digest string, keep_id long, keep_chars long")
        return self.spark.table(self.table)

    def append(self, rows: DataFrame) -> None:
        rows.select("digest", "keep_id", "keep_chars").write.bucketBy(self.buckets, "digest").sortBy("digest").mode(
            "append").saveAsTable(self.table)


def mark_copies(docs: DataFrame, index: DigestIndex, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add new texts to ``index`` and say for every row which row stays in its place.

    Returns ``doc_id, digest, n_chars, keep_id, keep_chars, group_size`` for each row.
    Of equal texts new to the index, the longest original stays, then the smallest
    id (null ids last); a text that the index has stays represented by its entry.
    ``group_size`` counts the batch's rows with that text.  Null texts are empty
    texts, and all empty texts are equal.  Repeated rows are reported each time.
    """
    text_col = F.coalesce(F.col(text), F.lit(""))
    marks = docs.select(
        F.col(doc_id).alias("doc_id"), text_digest(text_col).alias("digest"), F.length(text_col).cast("long").alias("n_chars"),
    ).checkpoint()
    first = F.min(F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), F.col("doc_id")))
    batch = marks.groupBy("digest").agg(first.alias("first"), F.count("*").alias("group_size")).select(
        "digest", "group_size", F.col("first.doc_id").alias("keep_id"), (-F.col("first.col1")).alias("keep_chars"),
    ).checkpoint()
    index.append(batch.join(index.read().hint("merge"), "digest", "left_anti"))
    kept = batch.select("digest", "group_size").join(index.read().hint("merge"), "digest")
    return join_hot_keys(marks, kept, "digest", "group_size", marks.count())


def drop_copies(docs: DataFrame, index: DigestIndex, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text the index did not have, one for each text.

    Columns are as in ``docs``.  Of rows repeated with the same id and text one stays.
    """
    marks = mark_copies(docs, index, doc_id, text)
    kept = marks.filter(F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("n_chars") == F.col("keep_chars"))).select(
        F.struct(F.col("digest"), F.col("doc_id"), F.col("n_chars")).alias("__row")).distinct()
    text_col = F.coalesce(F.col(text), F.lit(""))
    row = F.struct(text_digest(text_col).alias("digest"), F.col(doc_id).alias("doc_id"), F.length(text_col).cast("long").alias("n_chars"))
    return docs.withColumn("__row", row).join(kept.hint("merge"), "__row", "left_semi").dropDuplicates(["__row"]).drop("__row")
