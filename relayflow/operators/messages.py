"""Messages over all relays: their history, their losses and what to send again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relayflow.operators.replay import RelayReplay


def was_reached() -> Column:
    """Whether any copy of a message was handed over."""
    return F.max(F.col("fate").isin("live", "drained"))


def rank_by_time(rows: DataFrame, keys: list[str], ts: str, order: list[str], name: str) -> DataFrame:
    """``row_number()`` over ``keys`` by ``ts`` and then ``order``, hour by hour.

    Rows are numbered within each hour and moved on by the number of rows in earlier hours,
    so a busy key is spread over as many tasks as it has hours.  Keys must not be null.
    """
    timed = rows.withColumn("_hour", F.date_trunc("hour", ts))
    local = timed.withColumn("_local", F.row_number().over(Window.partitionBy(*keys, "_hour").orderBy(ts, *order)))
    earlier = Window.partitionBy(*keys).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    counts = timed.groupBy(*keys, "_hour").agg(F.count("*").alias("_n"))
    before = counts.select(*keys, "_hour", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return local.join(before, [*keys, "_hour"]).withColumn(name, F.col("_local") + F.col("_before")).drop("_hour", "_local", "_before")


def conversation_history(replay: RelayReplay) -> DataFrame:
    """Every message between two named parties once, in the order of the pair's conversation.

    Copies on several relays are one message, taken from the copy with the least ``ts``, then relay, then ``seq``.
    """
    named = F.col("id").isNotNull() & (F.col("sender") != "") & (F.col("recipient") != "")
    first = F.min(F.struct("ts", "relay", "seq"))
    messages = replay.outcomes.where(named).groupBy("sender", "recipient", "id").agg(first.alias("first"), was_reached().alias("received"))
    pairs = messages.select(
        F.least("sender", "recipient").alias("name_a"), F.greatest("sender", "recipient").alias("name_b"), "sender", "recipient", "id",
        F.col("first.ts").alias("sent_ts"), "first.relay", "first.seq", "received")
    ranked = rank_by_time(pairs, ["name_a", "name_b"], "sent_ts", ["id", "sender"], "position")
    texts = replay.envelopes.where("is_parcel").select("relay", "seq", F.col("string").alias("text"), "filename")
    return ranked.join(texts, ["relay", "seq"]).select(
        "name_a", "name_b", "position", "sender", "recipient", "id", "sent_ts", "text", "filename", "received")


def reconcile_deliveries(delivered: DataFrame, received: DataFrame) -> DataFrame:
    """Compare both sides of deliveries by relay, recipient and id, null equal to null.

    ``delivered`` and ``received`` have these three columns and ``ts``, one row for each delivery.
    Grouping their union instead of joining them counts each side before the shuffle.
    """
    keys, none = ["relay", "recipient", "id"], F.lit(None).cast("timestamp")
    both = delivered.select(*keys, F.lit(1).alias("d"), F.lit(0).alias("r"), F.col("ts").alias("d_ts"), none.alias("r_ts")).unionByName(
        received.select(*keys, F.lit(0).alias("d"), F.lit(1).alias("r"), none.alias("d_ts"), F.col("ts").alias("r_ts")))
    counts = both.groupBy(*keys).agg(
        F.sum("d").alias("n_delivered"), F.sum("r").alias("n_received"), F.min("d_ts").alias("delivered_ts"), F.min("r_ts").alias("received_ts"))
    status = F.when(F.col("n_delivered") > F.col("n_received"), "lost").when(F.col("n_delivered") < F.col("n_received"), "unlogged").otherwise("ok")
    return counts.select(*keys, "n_delivered", "n_received", status.alias("status"), "delivered_ts", "received_ts")


def idle_announces(replay: RelayReplay) -> DataFrame:
    """``(relay, seq)`` of keep-alives that change nothing: the name was held already and nobody's message was waiting.

    Whether a message waits is judged without a limit on the backlog, so the result holds for any capacity.
    """
    marks = replay.events.where(F.col("kind").isin("open", "close") | F.col("is_announce"))
    name = F.when(F.col("kind") == "open", "").otherwise(F.col("sender"))
    before = F.lag(name).over(Window.partitionBy("relay", "conn_id").orderBy("seq"))
    repeated = marks.withColumn("_before", before).where("is_announce and not is_parcel and _before = sender").select("relay", "seq")
    draining = replay.matched.where("drain_seq is not null").select("relay", F.col("drain_seq").alias("seq")).distinct()
    return repeated.join(draining, ["relay", "seq"], "left_anti")


def compact_log(frames: DataFrame, replay: RelayReplay) -> DataFrame:
    """``frames`` without repeated rows and idle announces; every replay of it gives the same result."""
    return frames.dropDuplicates(["relay", "seq"]).join(idle_announces(replay), ["relay", "seq"], "left_anti").select(*frames.columns)


def unreached_messages(replay: RelayReplay) -> DataFrame:
    """Messages of which no copy reached anyone: recipient, id, first copy, number of copies and relays where one is still waiting."""
    addressed = replay.outcomes.where("recipient is not null and id is not null")
    pending = F.collect_set(F.when(F.col("fate") == "pending", F.col("relay")))  # at most one entry for each relay
    return addressed.groupBy("recipient", "id").agg(
        was_reached().alias("reached"), F.min(F.struct("ts", "relay", "seq")).alias("first"), F.count("*").alias("n_copies"), pending.alias("pending"),
    ).where("not reached").drop("reached")


def resend_unreached(replay: RelayReplay, unreached: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Where to send unreached messages again, and those whose recipient connects nowhere.

    A message goes to each relay on which its recipient announced itself and no copy is waiting.  The line to
    send is the first copy's text; line breaks, which JSON only allows between tokens, become spaces.
    """
    places = replay.announces.select(F.col("relay").alias("to"), F.col("name").alias("recipient")).distinct()
    again = unreached.join(places, "recipient").where(~F.array_contains("pending", F.col("to")))
    lines = replay.envelopes.where("is_parcel").select("relay", "seq", F.regexp_replace("raw", "[\\r\\n]", " ").alias("line"))
    again = again.select("recipient", "id", "to", "n_copies", F.col("first.ts").alias("first_ts"), "first.relay", "first.seq").join(lines, ["relay", "seq"])
    nowhere = unreached.join(places, "recipient", "left_anti").select("recipient", "id")
    return again.select("recipient", "id", F.col("to").alias("relay"), "first_ts", "n_copies", "line"), nowhere
