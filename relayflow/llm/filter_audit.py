"""How text filters interact: what each removes in every order in which they can run.

Five filters give each document a mask of the conditions that it fails.  What happens to a
document at any step of any order follows from its mask alone.  So documents are
first counted by part, mask and labels, and each mask has one wide integer with a
field for every step of every order.  The integers of a part, weighted by their counts,
are summed and the fields of the sum read off.  Fields are wide enough for the
part's number of documents, so no field runs into the next.
"""

from __future__ import annotations

import functools
import itertools

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relayflow.llm.joins import join_hot_keys

WORD = r"[^\x20\x09-\x0D]+"
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITAL_PERCENT = 5
MARKUP = "[#$%&*|]"
#: Too few words, repetitive, many capitals, markup characters, copy of an earlier text.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
ORDERS = list(itertools.permutations(range(len(FILTERS))))
STEPS = [(order, step) for order in ORDERS for step in range(len(FILTERS))]

COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
AUDIT = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS)


def text_mask(text: Column) -> Column:
    """The conditions that a text fails by itself, one bit for each filter; null counts as empty."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    n, capitals = F.size(words), F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    fails = [
        n < MIN_WORDS,
        100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * n,
        100 * capitals > MAX_CAPITAL_PERCENT * F.length(text),
        text.rlike(MARKUP),
    ]
    return functools.reduce(lambda a, b: a + b, [F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails)])


def masks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, mask, good, toxic`` of every document, copies found over the whole table.

    A text is a copy when a row with a smaller id has it too (null ids come last); rows
    repeated under one id are not copies of each other.
    """
    text = F.coalesce("text", F.lit(""))
    marks = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text_mask(text).alias("mask"), F.sha2(text, 256).alias("digest"))
    marked = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    marks = marks.join(marked, "doc_id", "left").fillna(0, ["good", "toxic"]).checkpoint()
    firsts = marks.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    copied = F.col("first").isNotNull() & (F.col("doc_id").isNull() | (F.col("doc_id") > F.col("first")))
    return join_hot_keys(marks, firsts, "digest", "copies", marks.count()).select(
        "part", (F.col("mask") + F.when(copied, COPY).otherwise(0)).alias("mask"), "good", "toxic")


@functools.lru_cache(maxsize=256)
def packed(mask: int, good: bool, toxic: bool, width: int) -> int:
    """What becomes of one document with this mask: ``width`` bits for each count of each step."""
    number = place = 0
    for order, step in STEPS:
        fails, earlier = mask >> order[step] & 1, any(mask >> f & 1 for f in order[:step])
        removed = fails and not earlier
        fields = (not fails and not earlier, removed, fails and earlier, mask == 1 << order[step], removed and good, removed and toxic)
        for field in fields:
            number |= int(field) << place
            place += width
    return number


def unpack(number: int, width: int) -> list[list[int]]:
    """The six counts of each step."""
    size = width // 8
    data = number.to_bytes(size * 6 * len(STEPS), "little")
    fields = [int.from_bytes(data[i:i + size], "little") for i in range(0, len(data), size)]
    return [fields[i:i + 6] for i in range(0, len(fields), 6)]


def audit_part(counts: pd.DataFrame) -> pd.DataFrame:
    """All steps of one part from its documents by mask and labels, at most 128 rows."""
    width = 8 * (int(counts["n"].sum()).bit_length() // 8 + 1)
    total = sum(packed(r.mask, bool(r.good), bool(r.toxic), width) * r.n for r in counts.astype(object).itertuples())
    steps = unpack(total, width)
    shapley = dict.fromkeys(range(len(FILTERS)), 0)
    for (order, step), fields in zip(STEPS, steps):
        shapley[order[step]] += fields[1]
    names = ["".join(FILTERS[f] for f in order) for order, _ in STEPS]
    rows = [(counts["part"].iloc[0], name, step + 1, *fields, shapley[order[step]]) for name, (order, step), fields in zip(names, STEPS, steps)]
    return pd.DataFrame(rows, columns=["part", "filter_order", "step", *COUNTS])


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each source, order of the filters and step, with the documents concerned.

    ``docs`` has ``doc_id, text, source`` and ``labels`` has ``doc_id, quality, toxic``;
    other columns are ignored.  ``kept`` counts those left after the step, ``removed`` those that
    it removes, ``redundant`` those failing its filter that were removed before, ``unique_fails``
    those failing no other filter; ``good_lost`` and ``toxic_lost`` are removed documents with that
    label; ``shapley`` sums what its filter removes over all orders.  Null texts and
    sources are empty ones, repeated rows count each time, an empty table gives no rows.
    """
    counts = masks(docs, labels).groupBy("part", "mask", "good", "toxic").agg(F.count("*").alias("n"))
    return counts.groupBy("part").applyInPandas(audit_part, AUDIT)
