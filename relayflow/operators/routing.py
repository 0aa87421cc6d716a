"""Routing a relay's messages: live delivery, the backlog and the delivery log.

Within one frame a relay routes first, then queues and evicts, then renames
the sending connection, then drains waiting messages to it.  Hence:

* live delivery (:func:`route_live`) is an interval join of the message with
  the names connections held just before it, ``lo < seq <= hi``;
* a message that found nobody waits (:func:`find_undelivered`, an anti join);
* it is collected by the first announce of its recipient at or after its own
  frame (:func:`match_backlog`, a forward as-of join);
* the bounded backlog decides which waiting messages are evicted first
  (:mod:`relayflow.operators.backlog`).

All joins run on keys only; message payloads are joined back at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relayflow.operators.chunks import ChunkPlan, chunked_row_number, with_chunk


def parcels_of(events: DataFrame) -> DataFrame:
    """Key columns of every message (a valid frame with text or file)."""
    return events.where(F.col("is_parcel")).select(
        "relay", "seq", "ts", "conn_id", "sender", "recipient", "id", "has_text", "has_file"
    )


def announces_of(events: DataFrame) -> DataFrame:
    """Every valid frame carrying a sender."""
    return events.where(F.col("is_announce")).select(
        "relay", "seq", "ts", "conn_id", F.col("sender").alias("name")
    )


# A name is "hot" on a relay when it is addressed by at least this many
# messages and by at least 1/HOT_SHARE_DIVISOR of all addressed messages; so
# there are at most HOT_SHARE_DIVISOR hot names, a proven bound for broadcasting.
HOT_MIN_MESSAGES = 1_000_000
HOT_SHARE_DIVISOR = 1_000
SALT_BUCKETS = 64


#: Level of intervals that never end; finite ones have the levels below.
OPEN_LEVEL = 63


class SkewSplit:
    """Which ``(relay, name)`` keys to split across tasks in the routing joins.

    Only computed when some relay has more than one sequence chunk (otherwise
    no key can exceed one chunk's rows).  Messages of a hot key get a salt
    from their sequence; the (merged, hence few) intervals of a hot name are
    copied once per salt, so each task joins a slice of the messages.
    """

    def __init__(self, hot: DataFrame | None, buckets: int = SALT_BUCKETS):
        self.hot = hot
        self.buckets = buckets

    @classmethod
    def detect(cls, parcels: DataFrame, plan: ChunkPlan, min_messages: int = HOT_MIN_MESSAGES,
               buckets: int = SALT_BUCKETS) -> "SkewSplit":
        if plan.single and min_messages >= HOT_MIN_MESSAGES:
            return cls(None, buckets)
        addressed = parcels.where(F.col("recipient").isNotNull())
        counts = addressed.groupBy("relay", "recipient").agg(F.count(F.lit(1)).alias("_n"))
        total = addressed.count()
        threshold = max(min_messages, total // HOT_SHARE_DIVISOR)
        hot = counts.where(F.col("_n") >= threshold).select("relay", "recipient").collect()
        if not hot:
            return cls(None, buckets)
        table = parcels.sparkSession.createDataFrame(
            [(r.relay, r.recipient) for r in hot], "relay string, recipient string"
        ).withColumn("_hot", F.lit(True))
        return cls(table, buckets)

    def messages(self, p: DataFrame) -> DataFrame:
        if self.hot is None:
            return p.withColumn("_salt", F.lit(0))
        salt = F.when(F.col("_hot"), F.pmod(F.xxhash64("seq"), F.lit(self.buckets))).otherwise(F.lit(0))
        return p.join(F.broadcast(self.hot), ["relay", "recipient"], "left").withColumn("_salt", salt).drop("_hot")

    def intervals(self, b: DataFrame) -> DataFrame:
        if self.hot is None:
            return b.withColumn("_b_salt", F.lit(0))
        hot = self.hot.select(F.col("relay").alias("_h_relay"), F.col("recipient").alias("_h_name"), "_hot")
        flagged = b.join(
            F.broadcast(hot), (F.col("_b_relay") == F.col("_h_relay")) & (F.col("_b_name") == F.col("_h_name")), "left"
        )
        salts = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(self.buckets - 1))).otherwise(F.array(F.lit(0)))
        return flagged.withColumn("_b_salt", F.explode(salts)).drop("_h_relay", "_h_name", "_hot")


def route_live(parcels: DataFrame, bindings: DataFrame, split: SkewSplit | None = None) -> DataFrame:
    """One row per (message, connection) that held the recipient's name when it was sent.

    ``bindings`` are (merged) name intervals.  Each lies in one or two ranges of
    ``seq`` whose length is the next power of two above its own, and a message looks
    up the range it falls into for each such length.  So the join key holds relay,
    name and range, and a message meets only intervals near it, however often the
    name was announced.  Names compare exactly; '' matches unnamed
    connections; messages without a recipient never route.  ``split`` spreads
    names addressed by a large share of all messages over several tasks.
    """
    split = split or SkewSplit(None)
    p = split.messages(parcels.where(F.col("recipient").isNotNull()).select("relay", "seq", "recipient"))
    length = F.col("_b_hi") - F.col("_b_lo")
    level = F.when(length.isNull(), OPEN_LEVEL).otherwise(F.ceil(F.log2(F.greatest(length, F.lit(1)) + 1)).cast("int"))
    b = split.intervals(_bindings_side(bindings)).withColumn("_b_level", level)
    ranges = F.when(length.isNull(), F.array(F.lit(0).cast("long"))).otherwise(
        F.array_distinct(F.array(_range_of("_b_lo", "_b_level"), _range_of("_b_hi", "_b_level"))))
    b = b.withColumn("_b_range", F.explode(ranges))
    p = p.withColumn("_level", F.explode(F.sequence(F.lit(1), F.lit(OPEN_LEVEL)))).join(
        F.broadcast(b.select("_b_level").distinct()), F.col("_level") == F.col("_b_level"), "left_semi")  # at most OPEN_LEVEL rows
    p = p.withColumn("_range", F.when(F.col("_level") == OPEN_LEVEL, F.lit(0)).otherwise(_range_of("seq", "_level")))
    return p.join(b, _interval_match(), "inner").select(
        "relay", "seq", F.col("_b_conn").alias("conn_id"), "recipient"
    )


def _range_of(seq: str, level: str):
    return F.expr(f"shiftright({seq}, {level})")


def _bindings_side(bindings: DataFrame) -> DataFrame:
    return bindings.select(
        F.col("relay").alias("_b_relay"), F.col("conn_id").alias("_b_conn"),
        F.col("name").alias("_b_name"), F.col("lo").alias("_b_lo"), F.col("hi").alias("_b_hi"),
    )


def _interval_match():
    return (
        (F.col("relay") == F.col("_b_relay"))
        & (F.col("recipient") == F.col("_b_name"))
        & (F.col("_salt") == F.col("_b_salt"))
        & (F.col("_level") == F.col("_b_level"))
        & (F.col("_range") == F.col("_b_range"))
        & (F.col("_b_lo") < F.col("seq"))
        & (F.col("_b_hi").isNull() | (F.col("seq") <= F.col("_b_hi")))
    )


def find_undelivered(parcels: DataFrame, bindings: DataFrame, split: SkewSplit | None = None,
                     live: DataFrame | None = None) -> DataFrame:
    """Messages that found no connection and enter the backlog.

    ``live`` is the result of ``route_live`` when it is at hand.  Messages without
    a recipient never route; they skip the anti join so that they do not all
    land on the one NULL key.
    """
    routed = (live if live is not None else route_live(parcels, bindings, split)).select("relay", "seq").distinct()
    missed = parcels.where(F.col("recipient").isNotNull()).join(routed, ["relay", "seq"], "left_anti")
    unaddressed = parcels.where(F.col("recipient").isNull())
    return missed.unionByName(unaddressed)


ANNOUNCE_STRUCT = "struct<seq:bigint,conn_id:string,ts:timestamp>"


def next_announce(rows: DataFrame, announces: DataFrame, plan: ChunkPlan) -> DataFrame:
    """For each row ``(relay, name, seq)``, the first announce of ``name`` at or after ``seq``.

    Returns ``(relay, seq, next)`` with ``next`` a struct (seq, conn_id, ts),
    NULL when there is none.  ``(relay, seq)`` must be unique in ``rows``.

    A forward as-of join: rows and announces of one ``(relay, name)`` are
    sorted by ``seq`` descending with the announce first on ties, and a
    running ``last(..., ignorenulls)`` carries the nearest later announce.
    To keep a busy name from landing in one task, the sort runs per sequence
    chunk; rows with no later announce in their chunk take the first announce
    of the next chunk that has one, found over a per-chunk summary.
    """
    if plan.single:
        return _next_announce_unchunked(rows, announces)
    waiting = with_chunk(rows.select("relay", "name", "seq"), plan).select(
        "relay", "name", "seq", "chunk", F.lit(None).cast(ANNOUNCE_STRUCT).alias("a")
    )
    anns = with_chunk(announces.select("relay", "name", "seq", "conn_id", "ts"), plan).select(
        "relay", "name", "seq", "chunk", F.struct("seq", "conn_id", "ts").alias("a")
    )
    w = (
        Window.partitionBy("relay", "name", "chunk")
        .orderBy(F.col("seq").desc(), F.col("a").isNull().asc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = (
        waiting.unionByName(anns)
        .withColumn("_next", F.last("a", ignorenulls=True).over(w))
        .where(F.col("a").isNull())
    )
    # First announce per chunk, then for every chunk the first announce of a later chunk.
    firsts = anns.groupBy("relay", "name", "chunk").agg(F.min("a").alias("a"))
    keys = waiting.select("relay", "name", "chunk").distinct().withColumn("a", F.lit(None).cast(ANNOUNCE_STRUCT))
    wc = (
        Window.partitionBy("relay", "name")
        .orderBy(F.col("chunk").desc(), F.col("a").isNull().desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    later = (
        keys.unionByName(firsts)
        .withColumn("_later", F.last("a", ignorenulls=True).over(wc))
        .where(F.col("a").isNull())
        .select("relay", "name", "chunk", "_later")
    )
    return local.join(later, ["relay", "name", "chunk"], "left").select(
        "relay", "seq", F.coalesce("_next", "_later").alias("next")
    )


def _next_announce_unchunked(rows: DataFrame, announces: DataFrame) -> DataFrame:
    waiting = rows.select("relay", "name", "seq", F.lit(None).cast(ANNOUNCE_STRUCT).alias("a"))
    anns = announces.select("relay", "name", "seq", F.struct("seq", "conn_id", "ts").alias("a"))
    w = (
        Window.partitionBy("relay", "name")
        .orderBy(F.col("seq").desc(), F.col("a").isNull().asc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        waiting.unionByName(anns)
        .withColumn("next", F.last("a", ignorenulls=True).over(w))
        .where(F.col("a").isNull())
        .select("relay", "seq", "next")
    )


def match_backlog(undelivered: DataFrame, announces: DataFrame, plan: ChunkPlan) -> DataFrame:
    """Pair each waiting message with the first announce of its recipient at or after it.

    Adds ``drain_seq``, ``drain_conn`` and ``drain_ts`` (NULL when no such
    announce exists or the message has no recipient).  The message's own
    frame counts when it announces the recipient.
    """
    rows = undelivered.where(F.col("recipient").isNotNull()).select(
        "relay", F.col("recipient").alias("name"), "seq"
    )
    matched = next_announce(rows, announces, plan)
    return undelivered.join(matched, ["relay", "seq"], "left").select(
        *undelivered.columns,
        F.col("next.seq").alias("drain_seq"),
        F.col("next.conn_id").alias("drain_conn"),
        F.col("next.ts").alias("drain_ts"),
    )


def delivery_rows(live: DataFrame, fates: DataFrame, parcels: DataFrame) -> DataFrame:
    """Union of live deliveries and drained backlog messages, keys only.

    Columns: relay, seq, deliver_seq, deliver_ts, conn_id, via.
    """
    sent_ts = parcels.select("relay", "seq", "ts")
    live_rows = live.join(sent_ts, ["relay", "seq"]).select(
        "relay", "seq", F.col("seq").alias("deliver_seq"), F.col("ts").alias("deliver_ts"),
        "conn_id", F.lit("live").alias("via"),
    )
    drained = fates.where(F.col("fate") == "drained").select(
        "relay", "seq", F.col("drain_seq").alias("deliver_seq"), F.col("drain_ts").alias("deliver_ts"),
        F.col("drain_conn").alias("conn_id"), F.lit("backlog").alias("via"),
    )
    return live_rows.unionByName(drained)


def rank_deliveries(deliveries: DataFrame, plan: ChunkPlan) -> DataFrame:
    """Order of receipt per connection: deliver_seq, live before backlog, then seq.

    Numbered per sequence chunk, so a listener that receives a large share of
    all messages does not put them all in one task.
    """
    order = [F.col("deliver_seq"), F.when(F.col("via") == "live", 0).otherwise(1), F.col("seq")]
    return chunked_row_number(deliveries, plan, ["relay", "conn_id"], order, "deliver_seq", "rank")


def parcel_fates(parcels: DataFrame, live: DataFrame, fates: DataFrame) -> DataFrame:
    """Final outcome of every message: live, drained, evicted or pending."""
    n_live = live.groupBy("relay", "seq").agg(F.count(F.lit(1)).alias("_n_live"))
    f = fates.select("relay", "seq", F.col("fate").alias("_fate"), "drain_seq", "evict_seq")
    joined = parcels.join(n_live, ["relay", "seq"], "left").join(f, ["relay", "seq"], "left")
    fate = F.when(F.col("_n_live").isNotNull(), F.lit("live")).otherwise(F.col("_fate"))
    return joined.select(
        "relay", "seq", "recipient", "id", "ts", "sender", "conn_id",
        fate.alias("fate"),
        F.when(fate == "live", F.col("_n_live"))
        .when(fate == "drained", F.lit(1))
        .otherwise(F.lit(0)).cast("long").alias("n_receivers"),
        F.when(fate == "live", F.col("seq"))
        .when(fate == "drained", F.col("drain_seq"))
        .when(fate == "evicted", F.col("evict_seq")).alias("done_seq"),
        "drain_seq", "evict_seq",
    )
