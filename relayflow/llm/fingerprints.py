"""Document fingerprints by context-triggered piecewise hashing.

A rolling hash over the last few characters decides where a piece of text ends, so
an edit moves only the boundaries near it.  Each piece becomes one character of a
signature.  The block size, the mean length of a piece, is a power of two chosen by
the text's length; a fingerprint holds the signatures of that size and of twice it,
so texts of up to about four times another's length stay comparable.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from relayflow.llm.hashing import SliceHasher, scramble

#: Characters that a boundary depends on, and pieces a signature aims at.
WINDOW = 7
PIECES = 64
ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)

def signature(codes: np.ndarray, rolling: np.ndarray, pieces: SliceHasher, size: int) -> str:
    """One character for each piece; pieces end where the rolling hash has ``log2(size)`` zero bits."""
    ends = np.flatnonzero((rolling & np.uint64(size - 1)) == 0) + 1
    if not len(ends) or ends[-1] != len(codes):
        ends = np.r_[ends, len(codes)]
    starts = np.r_[0, ends[:-1]]
    return ALPHABET[(pieces(starts, ends) >> np.uint64(58)).astype(np.int64)].tobytes().decode()


def fingerprint(text: str | None) -> str:
    """``block size:signature:signature at twice the size``; an empty text gives ``1::``."""
    if not text:
        return "1::"
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    mixed = scramble(codes + np.uint64(1))
    padded = np.r_[np.zeros(WINDOW - 1, np.uint64), mixed]
    rolling = mixed.copy()
    for back in range(1, WINDOW):
        rolling += padded[WINDOW - 1 - back:len(padded) - back] << np.uint64(5 * back)
    rolling = scramble(rolling)
    pieces = SliceHasher(mixed)
    size = 1 << max(0, (max(len(codes), 1) - 1) // PIECES).bit_length()
    return f"{size}:{signature(codes, rolling, pieces, size)}:{signature(codes, rolling, pieces, 2 * size)}"


@F.pandas_udf(StringType())
def fingerprint_column(texts: pd.Series) -> pd.Series:
    """A column function: the fingerprint of each text."""
    return texts.map(fingerprint)


def likeness(left: Column, right: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1, by edit distance of their signatures.

    Signatures of one block size are compared; with none in common texts are unlike.
    """
    a, b = F.split(left, ":"), F.split(right, ":")
    size_a, size_b = a[0].cast("long"), b[0].cast("long")

    def alike(x: Column, y: Column) -> Column:
        longest = F.greatest(F.length(x), F.length(y))
        return F.when(longest == 0, F.lit(0.0)).otherwise(1 - F.levenshtein(x, y) / longest)

    return (
        F.when(left == right, F.lit(1.0))
        .when(size_a == size_b, F.greatest(alike(a[1], b[1]), alike(a[2], b[2])))
        .when(size_a == 2 * size_b, alike(a[1], b[2]))
        .when(size_b == 2 * size_a, alike(a[2], b[1]))
        .otherwise(F.lit(0.0))
    )


def with_next(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, text, fingerprint`` with ``next_text`` and ``next_fingerprint``.

    The next row is that of the next smaller id; after the last comes the first.
    Rows with the same id follow each other by their text, null ids come last.  Ids
    are cut into ranges, and each range also gets the first row of the next one, so
    texts are shuffled once and no range needs another.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    n = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = rows.select("doc_id").filter("doc_id is not null")
    ranges = ids.repartitionByRange(n, "doc_id").groupBy(F.spark_partition_id().alias("range")).agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).orderBy("low").collect()  # one row per range
    lows = F.array(*[F.lit(r["low"]) for r in ranges]) if ranges else F.array().cast("array<long>")
    has_null = rows.filter("doc_id is null").limit(1).count()
    # Ranges from the largest ids (0) down to null ids.
    order = F.when(F.col("doc_id").isNull(), F.lit(len(ranges))).otherwise(
        len(ranges) - F.size(F.filter(lows, lambda low: low <= F.col("doc_id"))))
    total = len(ranges) + has_null
    highs = [r["high"] for r in ranges]
    leads = F.col("doc_id").isin(highs) | F.col("doc_id").isNull()
    placed = rows.withColumn("fingerprint", fingerprint_column("text")).withColumn("range", order)
    own = F.struct(F.col("range").alias("range"), F.lit(False).alias("ahead"))
    ahead = F.struct(F.pmod(F.col("range") - 1, F.lit(max(total, 1))).cast("int").alias("range"), F.lit(True).alias("ahead"))
    spread = placed.withColumn("place", F.explode(F.when(leads, F.array(own, ahead)).otherwise(F.array(own))))
    following = Window.partitionBy("place.range").orderBy("place.ahead", F.col("doc_id").desc_nulls_last(), "text")
    return spread.select(
        "doc_id", "text", "fingerprint", "place",
        F.lead("text").over(following).alias("next_text"), F.lead("fingerprint").over(following).alias("next_fingerprint"),
    ).filter("not place.ahead").drop("place")


def splice(text: Column, other: Column) -> Column:
    """``text`` with its second half replaced by as many first characters of ``other``."""
    half = F.floor(F.length(text) / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - half), F.substring(other, F.lit(1), half))
