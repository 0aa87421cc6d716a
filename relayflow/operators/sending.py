"""Sending composed messages through relays whose logs have been replayed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relayflow.operators.chunks import chunk_plan, chunked_row_number
from relayflow.operators.replay import RelayReplay


def sending_frames(sends: DataFrame, last: DataFrame) -> DataFrame:
    """The log rows that ``sends`` make: each opens a connection, sends ``raw`` and closes.

    ``sends`` has request_id, relay, submitted_at and raw; they go one after the other by
    ``submitted_at`` and ``request_id``.  ``last`` has each relay's last ``seq``; a relay
    without one starts at 0.  Returns the columns of ``frames`` and ``request_id``.
    """
    timed = sends.withColumn("_at", F.unix_micros("submitted_at"))
    plan = chunk_plan(timed.select("relay", F.col("_at").alias("seq")))
    placed = chunked_row_number(timed, plan, ["relay"], [F.col("_at"), F.col("request_id")], "_at", "_k").join(last, "relay", "left")
    first = F.coalesce("last_seq", F.lit(0)) + 3 * F.col("_k")
    kinds = F.array(*[F.struct((first - 2 + i).alias("seq"), F.lit(k).alias("kind")) for i, k in enumerate(("open", "frame", "close"))])
    return placed.withColumn("_row", F.explode(kinds)).select(
        "relay", "_row.seq", F.col("submitted_at").alias("ts"), F.concat(F.lit("request-"), F.col("request_id").cast("string")).alias("conn_id"),
        "_row.kind", F.when(F.col("_row.kind") == "frame", F.col("raw")).alias("raw"), "request_id")


def send_results(frames: DataFrame, replay: RelayReplay) -> DataFrame:
    """What became of each request on each relay, from the replay of ``sending_frames``."""
    collected = replay.fates.where(F.col("fate") == "drained").groupBy("relay", F.col("drain_seq").alias("seq")).agg(F.count("*").alias("n_collected"))
    evicted = replay.fates.where(F.col("fate") == "evicted").groupBy("relay", F.col("evict_seq").alias("seq")).agg(F.count("*").alias("n_evicted"))
    outcomes = replay.outcomes.select("relay", "seq", F.col("fate").alias("outcome"), "n_receivers")
    sent = frames.where(F.col("kind") == "frame").select("request_id", "relay", "seq")
    for table in (outcomes, collected, evicted):
        sent = sent.join(table, ["relay", "seq"], "left")
    return sent.fillna(0, ["n_receivers", "n_collected", "n_evicted"]).select(
        "request_id", "relay", "outcome", "n_receivers", "n_collected", "n_evicted")
