"""Chat texts from logged conversations, without the snapshots that longer ones contain.

A client that logs its conversation after every answer leaves each state of it as a
conversation of its own.  Rolling hashes over the turns name every beginning of every
conversation; a conversation whose whole hash is another's beginning is dropped, and
of equal ones the smallest id stays.  Only hashes are compared: texts are read once,
for the conversations that are rendered.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


@F.pandas_udf(ArrayType(StringType()))
def prefix_hashes(turns: pd.Series) -> pd.Series:
    """For each conversation the hash of its first turn, of its first two, and so on."""
    def roll(digests: list[str]) -> list[str]:
        state, out = hashlib.blake2b(digest_size=16), []
        for digest in digests:
            state.update(digest.encode())
            out.append(state.hexdigest())
        return out

    return turns.map(roll)


def _turn(digest: Column) -> Column:
    return F.struct(F.col("turn").alias("turn"), digest.alias("digest"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, n_turns, copies`` of the conversations that no longer one begins with.

    ``turns`` has ``conv_id, turn, role, text``.  Repeated rows count once; turns with the
    same number follow each other by their content.  ``copies`` counts equal
    conversations, the one with the smallest id standing for all.
    """
    digest = F.md5(F.concat(F.coalesce("role", F.lit("")), F.lit("\0"), F.coalesce("text", F.lit(""))))
    logged = turns.groupBy("conv_id").agg(F.array_sort(F.collect_set(_turn(digest))).alias("turns")).select(
        "conv_id", prefix_hashes(F.transform("turns", lambda t: t["digest"])).alias("hashes")).checkpoint()
    whole = logged.groupBy(F.element_at("hashes", -1).alias("hash")).agg(
        F.min("conv_id").alias("conv_id"), F.first(F.size("hashes")).alias("n_turns"), F.count("*").alias("copies"))
    beginnings = logged.select(F.explode(F.slice("hashes", F.lit(1), F.size("hashes") - 1)).alias("hash")).distinct()
    return whole.join(beginnings, "hash", "left_anti").select("conv_id", "n_turns", "copies")


def render(turns: DataFrame) -> DataFrame:
    """``conv_id, n_turns, copies, text``: each maximal conversation as one chat text.

    Markers written in a turn's own text are broken up, so no text can open or
    close a turn.
    """
    def plain(column: str) -> Column:
        return F.regexp_replace(F.coalesce(column, F.lit("")), r"<\|", "< |")

    kept = maximal_conversations(turns).select(F.col("conv_id").alias("kept_id"), "n_turns", "copies")
    content = F.concat(F.lit(TURN_START), plain("role"), F.lit("\n"), plain("text"), F.lit(TURN_END + "\n"))
    digest = F.md5(F.concat(F.coalesce("role", F.lit("")), F.lit("\0"), F.coalesce("text", F.lit(""))))
    rows = turns.select("conv_id", _turn(digest).alias("key"), content.alias("content")).join(
        kept, F.col("conv_id").eqNullSafe(F.col("kept_id")))
    return rows.groupBy("conv_id").agg(
        F.first("n_turns").cast("long").alias("n_turns"), F.first("copies").alias("copies"),
        F.array_join(F.transform(F.array_sort(F.collect_set(F.struct("key", "content"))), lambda t: t["content"]), "").alias("text"))
