"""Mix sources to target weights by fitting each source's word budget exactly.

Every source gets a share of all words by its weight, but no more than
``MAX_REPEATS`` times what it has.  Whole passes over a source come first.  For the
rest of its budget, documents are counted by length: most are taken in proportion,
so the lengths keep their mix, and a bounded-knapsack search over the shortest
lengths closes the gap.  Which documents of a length are taken follows from a seed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
#: Parts of a source's documents of one length that are ranked separately, so
#: that many documents of equal length do not meet in one task.
SLICES = 1024
#: Lengths, and documents of each, that the search may exchange.
SEARCHED_LENGTHS = 64
SEARCHED_EACH = 4


def word_count(text: Column) -> Column:
    """Words of a text, split at ASCII white space; null has none."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def reachable_sum(lengths: list[int], available: list[int], budget: int) -> list[int]:
    """How many of each length add up to the largest possible sum within ``budget``.

    Sums are the bits of one integer, and counts are split into powers of two.
    """
    parts = []
    for i, (length, left) in enumerate(zip(lengths, available)):
        left, size = min(left, budget // length), 1
        while left > 0:
            parts.append((i, min(size, left)))
            left, size = left - size, size * 2
    within = (1 << (budget + 1)) - 1
    sums = [1]
    for i, n in parts:
        sums.append((sums[-1] | (sums[-1] << (n * lengths[i]))) & within)
    at, chosen = sums[-1].bit_length() - 1, [0] * len(lengths)
    for (i, n), before in zip(reversed(parts), reversed(sums[:-1])):
        if not before >> at & 1:
            chosen[i] += n
            at -= n * lengths[i]
    return chosen


def choose_counts(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Documents to take of each length (ascending, from 1) so that their words meet ``budget``."""
    total = int(lengths @ counts)
    budget = min(budget, total)
    take = np.floor(counts * (budget / max(total, 1))).astype(np.int64)
    left = budget - int(lengths @ take)
    for most in (1, None):  # one more of each length first, then as many as fit
        for i in range(len(lengths) - 1, -1, -1):
            more = min(int(counts[i] - take[i]), left // int(lengths[i]), most or left)
            take[i] += more
            left -= more * int(lengths[i])
    few = slice(0, SEARCHED_LENGTHS)
    back = np.minimum(take[few], SEARCHED_EACH)
    take[few] -= back
    found = reachable_sum(lengths[few].tolist(), (counts[few] - take[few]).tolist(), left + int(lengths[few] @ back))
    take[few] += found
    return take


def source_targets(sources: DataFrame) -> DataFrame:
    """Add ``target`` to ``source, source_size``: one row per source.

    Weights go round by the sources' order (by code point, null last).  A source
    whose share is above its limit gets the limit, the rest shares what is left.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weighed = sources.withColumn("weight", F.element_at(
        F.array(*map(F.lit, WEIGHTS)), (F.row_number().over(by_name) - 1) % len(WEIGHTS) + 1))
    # Sources reach their limits in this order as the share of one unit of weight grows.
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    limit = F.col("source_size") * MAX_REPEATS
    unit = (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    shares = weighed.withColumn("unit", unit).withColumn("free", limit > F.col("unit") * F.col("weight"))
    unit_left = F.max(F.when(F.col("free"), F.col("unit"))).over(everything)
    return shares.withColumn(
        "target", F.when(F.col("free"), F.col("weight") * unit_left).otherwise(limit).cast("double")
    ).drop("unit", "free", "weight")


def mix(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text", seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id, size, source_size, target, repeats`` for each row, ``repeats``
    from 0 to ``MAX_REPEATS``.  Sizes are words; texts without words are never
    taken.  Rows repeated exactly are documents of their own.  The result depends
    on the rows and ``seed`` only.
    """
    rows = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"),
        F.xxhash64(F.lit(seed), F.col(doc_id), F.col(source), F.col(text)).alias("order"),
    ).withColumn("slice", F.pmod("order", F.lit(SLICES)).cast("int")).withColumn(
        "name", F.to_json(F.struct("source"))).checkpoint()  # never null, so it can be joined on
    slices = rows.groupBy("name", "size", "slice").agg(F.first("source").alias("source"), F.count("*").alias("n")).checkpoint()
    lengths = slices.groupBy("name", "size").agg(F.first("source").alias("source"), F.sum("n").alias("n"))
    sources = lengths.groupBy("name").agg(F.first("source").alias("source"), F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = source_targets(sources).drop("source")

    def fit(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("size")
        size, target = int(part["source_size"].iloc[0]), float(part["target"].iloc[0])
        passes = int(target // size) if size else 0
        part["passes"], part["more"] = np.where(part["size"] > 0, passes, 0), 0
        if size and passes < MAX_REPEATS:
            some = part["size"] > 0
            part.loc[some, "more"] = choose_counts(
                part.loc[some, "size"].to_numpy(), part.loc[some, "n"].to_numpy(), round(target - passes * size))
        return part[["name", "size", "source_size", "target", "passes", "more"]]

    picks = lengths.drop("source").join(targets, "name").groupBy("name").applyInPandas(
        fit, "name string, size long, source_size long, target double, passes long, more long")
    earlier = Window.partitionBy("name", "size").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    cuts = slices.drop("source").withColumn("earlier", F.coalesce(F.sum("n").over(earlier), F.lit(0))).join(picks, ["name", "size"])
    rank = F.row_number().over(Window.partitionBy("name", "size", "slice").orderBy("order", "doc_id"))
    taken = F.col("passes") + (rank + F.col("earlier") <= F.col("more")).cast("long")
    return rows.join(cuts.drop("n"), ["name", "size", "slice"]).select(
        "doc_id", "source", "size", "source_size", "target", "order", taken.alias("repeats"))


def repeat_documents(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text", seed: int = 0) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, with its columns."""
    taken = mix(docs, doc_id, source, text, seed).filter("repeats > 0")
    # Equal rows share an order value; their repeats are added up and dealt out to one of them.
    taken = taken.groupBy("order").agg(F.sum("repeats").alias("__repeats"))
    keyed = docs.withColumn("__order", F.xxhash64(F.lit(seed), F.col(doc_id), F.col(source), F.col(text)))
    one = keyed.withColumn("__row", F.row_number().over(Window.partitionBy("__order").orderBy(F.col(doc_id))))
    joined = one.filter("__row = 1").join(taken.withColumnRenamed("order", "__order").hint("merge"), "__order")
    return joined.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__repeats")))).select(*docs.columns)
