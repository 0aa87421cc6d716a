"""Operational reports built on the relay replay.

Each function takes a :class:`relayflow.operators.replay.RelayReplay` and
returns a DataFrame; they only add joins and aggregations on top of the
replay's tables, so a report shares the replay's plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relayflow.functions.text import fold_name, safe_name
from relayflow.operators import backlog, presence
from relayflow.operators.replay import RelayReplay
from relayflow.operators.routing import next_announce


def _micros_between(later: str, earlier: str) -> F.Column:
    return F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))


def delivery_wait_times(r: RelayReplay) -> DataFrame:
    drained = r.fates.where(F.col("fate") == "drained")
    return drained.select(
        "relay", "seq", "recipient", F.col("ts").alias("sent_ts"), "drain_ts",
        _micros_between("drain_ts", "ts").alias("wait_us"),
        (F.col("drain_conn") == F.col("conn_id")).alias("same_conn"),
    )


def wait_time_quantiles(r: RelayReplay, accuracy: int = 10_000) -> DataFrame:
    """Approximate wait percentiles per relay and day; each is an observed wait."""
    waits = delivery_wait_times(r)
    q = F.percentile_approx("wait_us", [0.5, 0.9, 0.99], accuracy)
    agg = waits.groupBy("relay", F.to_date("sent_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    )
    return agg.select("relay", "day", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def lost_messages_by_recipient(r: RelayReplay) -> DataFrame:
    o = r.outcomes
    agg = o.groupBy("recipient").agg(
        F.count(F.lit(1)).alias("n_sent"),
        *[F.count(F.when(F.col("fate") == f, 1)).alias(f"n_{f}") for f in ("live", "drained", "evicted", "pending")],
    )
    return agg.withColumn(
        "loss_rate", ((F.col("n_evicted") + F.col("n_pending")) / F.col("n_sent")).cast("double")
    )


def backlog_depth_timeline(r: RelayReplay) -> DataFrame:
    frame_ts = r.events.select("relay", F.col("seq").alias("at"), "ts")
    return backlog.depth_timeline(r.fates, frame_ts, r.plan)


def peak_backlog_hourly(r: RelayReplay) -> DataFrame:
    t = backlog_depth_timeline(r)
    return t.groupBy("relay", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.max("depth").cast("int").alias("max_depth"),
        F.sum("queued").cast("long").alias("queued"),
        F.sum("evicted").cast("long").alias("evicted"),
        F.sum("drained").cast("long").alias("drained"),
        F.count(F.when(F.col("depth") == r.capacity, 1)).alias("full_frames"),
    )


def fanout_deliveries(r: RelayReplay) -> DataFrame:
    per = r.live.groupBy("relay", "seq").agg(
        F.count(F.lit(1)).alias("n_conns"), F.sort_array(F.collect_list("conn_id")).alias("conn_ids")
    ).where(F.col("n_conns") >= 2)
    info = r.parcels.select("relay", "seq", "recipient", "id", F.col("conn_id").alias("_own"))
    return per.join(info, ["relay", "seq"]).select(
        "relay", "seq", "recipient", "id", "n_conns", "conn_ids",
        F.array_contains("conn_ids", F.col("_own")).alias("self_included"),
    )


def unnamed_connection_leaks(r: RelayReplay) -> DataFrame:
    o = r.outcomes.where(F.col("recipient") == "")
    flags = r.parcels.select("relay", "seq", "has_file")
    return o.join(flags, ["relay", "seq"]).select(
        "relay", "seq", "sender", "id",
        F.when(F.col("fate") == "live", F.col("n_receivers")).otherwise(F.lit(0)).cast("long").alias("n_reached"),
        "fate", "has_file",
    )


def name_switches(r: RelayReplay) -> DataFrame:
    return presence.name_switches(r.intervals)


def sender_name_mismatch(r: RelayReplay) -> DataFrame:
    """Messages whose sender differs from the name its connection already held.

    The held name comes from an interval join on the message's own connection,
    ``(relay, conn_id)`` equal and ``lo < seq <= hi``.
    """
    p = r.parcels.where(F.col("sender").isNotNull()).select("relay", "seq", "conn_id", "sender", "recipient", "id")
    b = r.bindings.select(
        F.col("relay").alias("_br"), F.col("conn_id").alias("_bc"), F.col("name").alias("held_name"),
        F.col("lo").alias("_lo"), F.col("hi").alias("_hi"),
    )
    cond = (
        (F.col("relay") == F.col("_br")) & (F.col("conn_id") == F.col("_bc"))
        & (F.col("_lo") < F.col("seq")) & (F.col("_hi").isNull() | (F.col("seq") <= F.col("_hi")))
    )
    held = p.join(b, cond).where((F.col("held_name") != "") & (F.col("held_name") != F.col("sender")))
    return held.select(
        "relay", "seq", "conn_id", "held_name", "sender", "recipient", "id",
        (fold_name(F.col("held_name")) == fold_name(F.col("sender"))).alias("casefold_equal"),
    )


def id_conflicts(r: RelayReplay) -> DataFrame:
    """Ids used for two or more distinct contents (sender, recipient, text, file, file name)."""
    p = r.payloads().where(F.col("id").isNotNull())
    stamps = r.parcels.select("relay", "seq", "ts")
    content = F.struct("sender", "recipient", "string", "file", "filename")
    per_content = p.join(stamps, ["relay", "seq"]).groupBy("id", content.alias("c")).agg(
        F.count(F.lit(1)).alias("_n"), F.collect_set("relay").alias("_relays"), F.min("ts").alias("_ts")
    )
    agg = per_content.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_contents"),
        F.sum("_n").alias("n_parcels"),
        F.size(F.array_distinct(F.flatten(F.collect_list("_relays")))).cast("long").alias("n_relays"),
        F.min("_ts").alias("first_ts"),
    )
    return agg.where(F.col("n_contents") >= 2)


def cross_relay_copies(r: RelayReplay) -> DataFrame:
    o = r.outcomes.where(F.col("id").isNotNull())
    return o.groupBy("id").agg(
        F.countDistinct("relay").alias("n_relays"),
        F.sort_array(F.collect_set("relay")).alias("relays"),
        F.count(F.lit(1)).alias("n_parcels"),
        (F.unix_micros(F.max("ts")) - F.unix_micros(F.min("ts"))).alias("spread_us"),
        F.count(F.when(F.col("fate") == "live", 1)).alias("n_live"),
        F.count(F.when(F.col("fate") == "drained", 1)).alias("n_drained"),
        F.count(F.when(F.col("fate").isin("evicted", "pending"), 1)).alias("n_lost"),
    )


def oneshot_poll_results(r: RelayReplay) -> DataFrame:
    """What each one-shot client (one valid named frame) got back."""
    frames = r.events.where(F.col("kind") == "frame")
    per_conn = frames.groupBy("relay", "conn_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.first(F.when(F.col("is_announce"), F.col("sender")), ignorenulls=True).alias("sender"),
        F.max("seq").alias("frame_seq"),
        F.max(F.col("is_announce").cast("int")).alias("_named"),
    )
    oneshot = per_conn.where((F.col("_n") == 1) & (F.col("_named") == 1)).select("relay", "conn_id", "sender", "frame_seq")
    d = r.deliveries_keys.join(r.parcels.select("relay", "seq", "id"), ["relay", "seq"])
    d = d.join(oneshot.select("relay", "conn_id", "frame_seq"), ["relay", "conn_id"])
    collected = (F.col("via") == "backlog") & (F.col("deliver_seq") == F.col("frame_seq"))
    agg = d.groupBy("relay", "conn_id").agg(
        F.count(F.when(collected, 1)).alias("n_collected"),
        F.sort_array(F.collect_list(F.when(collected, F.struct("seq", "id")))).alias("_ids"),
        F.count(F.when(F.col("deliver_seq") < F.col("frame_seq"), 1)).alias("n_early"),
        F.count(F.when((F.col("via") == "live") & (F.col("seq") > F.col("frame_seq")), 1)).alias("n_missed"),
    )
    out = oneshot.join(agg, ["relay", "conn_id"], "left")
    return out.select(
        "relay", "conn_id", "sender", "frame_seq",
        F.coalesce("n_collected", F.lit(0)).alias("n_collected"),
        F.coalesce(F.transform("_ids", lambda s: s["id"]), F.array().cast("array<string>")).alias("collected_ids"),
        F.coalesce("n_early", F.lit(0)).alias("n_early"),
        F.coalesce("n_missed", F.lit(0)).alias("n_missed"),
    )


def listener_receipts(r: RelayReplay) -> DataFrame:
    d = r.deliveries_keys.join(r.parcels.select("relay", "seq", "recipient", "id"), ["relay", "seq"])
    agg = d.groupBy("recipient").agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.count(F.when(F.col("id").isNull(), 1)).alias("n_no_id"),
        F.countDistinct("id").alias("n_distinct"),
        F.count("id").alias("_with_id"),
        F.countDistinct("relay").alias("n_relays"),
    )
    return agg.select(
        "recipient", "n_deliveries", "n_no_id", "n_distinct",
        (F.col("_with_id") - F.col("n_distinct")).alias("n_suppressed"), "n_relays",
    )


def unsafe_filenames(r: RelayReplay) -> DataFrame:
    p = r.payloads().where(F.col("file").isNotNull() & F.col("filename").isNotNull())
    staged = p.select("relay", "seq", "sender", "recipient", "filename", safe_name(F.col("filename")).alias("safe_name"))
    kind = (
        F.when(F.col("safe_name") == "", "empty")
        .when(F.col("filename").contains(".."), "parent")
        .when(F.col("filename").contains("/"), "path")
        .when(F.col("filename").startswith("."), "hidden")
        .otherwise("trimmed")
    )
    return staged.where(F.col("safe_name") != F.col("filename")).withColumn("kind", kind)


def session_durations(r: RelayReplay) -> DataFrame:
    s = r.sessions.where(F.col("close_seq").isNotNull())
    s = s.select(
        "relay", F.to_date("open_ts").alias("day"),
        F.when(F.col("n_frames") <= 1, "short").otherwise("long").alias("kind"),
        ((F.unix_micros("close_ts") - F.unix_micros("open_ts")) / F.lit(1e6)).alias("dur"),
    )
    w = Window.partitionBy("relay", "day", "kind").orderBy("dur")
    ranked = s.withColumn("_pos", F.row_number().over(w)).withColumn(
        "_n", F.count(F.lit(1)).over(Window.partitionBy("relay", "day", "kind"))
    )
    return ranked.groupBy("relay", "day", "kind").agg(
        F.count(F.lit(1)).alias("n_conns"),
        F.sum("dur").alias("total_s"),
        F.max("dur").alias("max_s"),
        F.max(F.when(F.col("_pos") == F.ceil(F.col("_n") / 2), F.col("dur"))).alias("median_s"),
    )


def reconnect_gaps(r: RelayReplay) -> DataFrame:
    last = presence.final_names(r.intervals).select("relay", "conn_id", "name")
    closed = r.sessions.where(F.col("close_seq").isNotNull()).select("relay", "conn_id", "close_seq", "close_ts")
    rows = last.where(F.col("name") != "").join(closed, ["relay", "conn_id"])
    nxt = next_announce(rows.select("relay", "name", F.col("close_seq").alias("seq")), r.announces, r.plan)
    out = rows.join(nxt.withColumnRenamed("seq", "close_seq"), ["relay", "close_seq"]).where(F.col("next").isNotNull())
    return out.select(
        "relay", "conn_id", "name", "close_seq", F.col("next.conn_id").alias("next_conn"),
        (F.unix_micros(F.col("next.ts")) - F.unix_micros(F.col("close_ts"))).alias("gap_us"),
    )


def keepalive_gaps(r: RelayReplay, threshold_s: int = 40) -> DataFrame:
    a = r.announces
    w = Window.partitionBy("relay", "conn_id").orderBy("seq")
    paired = a.select(
        "relay", "conn_id", F.lag("seq").over(w).alias("prev_seq"), F.col("seq").alias("next_seq"), "name",
        (F.unix_micros("ts") - F.unix_micros(F.lag("ts").over(w))).alias("gap_us"),
    )
    return paired.where(F.col("gap_us") > threshold_s * 1_000_000)


def presence_intervals(r: RelayReplay) -> DataFrame:
    return presence.presence_intervals(r.intervals)


def relay_daily_health(r: RelayReplay) -> DataFrame:
    e = r.events.withColumn("day", F.to_date("ts"))
    base = e.groupBy("relay", "day").agg(
        F.count(F.when(F.col("kind") == "open", 1)).alias("n_conns"),
        F.count(F.when(F.col("kind") == "frame", 1)).alias("n_frames"),
        F.count(F.when(F.col("error").isNotNull(), 1)).alias("n_invalid"),
        F.countDistinct(F.when(F.col("is_announce"), F.col("sender"))).alias("n_names"),
    )
    o = r.outcomes.withColumn("day", F.to_date("ts")).groupBy("relay", "day").agg(
        F.count(F.lit(1)).alias("n_parcels"),
        *[F.count(F.when(F.col("fate") == f, 1)).alias(f"n_{f}") for f in ("live", "drained", "evicted", "pending")],
    )
    out = base.join(o, ["relay", "day"], "left")
    counts = ["n_parcels", "n_live", "n_drained", "n_evicted", "n_pending"]
    return out.select(
        "relay", "day", "n_conns", "n_frames", "n_invalid",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts], "n_names",
    )


def user_daily_activity(r: RelayReplay) -> DataFrame:
    named = F.col("name").isNotNull() & (F.col("name") != "")
    sent = r.parcels.select(F.col("sender").alias("name"), F.to_date("ts").alias("day"), F.lit(1).alias("s"), F.lit(0).alias("rcv"), F.lit(0).alias("a"))
    d = r.deliveries_keys.join(r.parcels.select("relay", "seq", "recipient"), ["relay", "seq"])
    recv = d.select(F.col("recipient").alias("name"), F.to_date("deliver_ts").alias("day"), F.lit(0).alias("s"), F.lit(1).alias("rcv"), F.lit(0).alias("a"))
    ann = r.announces.select("name", F.to_date("ts").alias("day"), F.lit(0).alias("s"), F.lit(0).alias("rcv"), F.lit(1).alias("a"))
    allrows = sent.unionByName(recv).unionByName(ann).where(named)
    return allrows.groupBy("name", "day").agg(
        F.sum("s").cast("long").alias("sent"), F.sum("rcv").cast("long").alias("received"), F.sum("a").cast("long").alias("announces")
    )


def message_trace(r: RelayReplay, sender: str) -> DataFrame:
    p = r.outcomes.where(F.col("sender") == sender)
    sent = p.select("relay", "seq", "id", F.lit("sent").alias("event"), F.col("seq").alias("event_seq"), "conn_id")
    lv = r.live.join(p.select("relay", "seq", "id"), ["relay", "seq"]).select(
        "relay", "seq", "id", F.lit("delivered_live").alias("event"), F.col("seq").alias("event_seq"), "conn_id"
    )
    f = r.fates.join(p.select("relay", "seq"), ["relay", "seq"], "left_semi")
    dr = f.where(F.col("fate") == "drained").select(
        "relay", "seq", "id", F.lit("drained").alias("event"), F.col("drain_seq").alias("event_seq"), F.col("drain_conn").alias("conn_id")
    )
    ev = f.where(F.col("fate") == "evicted").select(
        "relay", "seq", "id", F.lit("evicted").alias("event"), F.col("evict_seq").alias("event_seq"), F.lit(None).cast("string").alias("conn_id")
    )
    events = sent.unionByName(lv).unionByName(dr).unionByName(ev)
    ts = r.events.select("relay", F.col("seq").alias("event_seq"), F.col("ts").alias("event_ts"))
    return events.join(ts, ["relay", "event_seq"], "left").select(
        "relay", "seq", "id", "event", "event_seq", "event_ts", "conn_id"
    )


def near_miss_recipients(r: RelayReplay) -> DataFrame:
    lost = r.outcomes.where(F.col("fate").isin("evicted", "pending") & (F.col("recipient") != ""))
    lost = lost.select("relay", "seq", "recipient", "fate")
    names = r.intervals.select("relay", "name").distinct()
    names = names.withColumn("_f", fold_name(F.col("name")))
    wanted = lost.select("relay", "recipient").distinct().withColumn("_f", fold_name(F.col("recipient")))
    cands = wanted.join(names, ["relay", "_f"]).where(F.col("name") != F.col("recipient"))
    cands = cands.groupBy("relay", "recipient").agg(F.sort_array(F.collect_set("name")).alias("candidates"))
    return lost.join(cands, ["relay", "recipient"]).select("relay", "seq", "recipient", "fate", "candidates")


def top_recipients(r: RelayReplay, k: int = 20) -> DataFrame:
    o = r.outcomes.where(F.col("recipient").isNotNull() & (F.col("recipient") != ""))
    per = o.groupBy("relay", "recipient").agg(
        F.count(F.lit(1)).alias("n_parcels"),
        F.count(F.when(F.col("fate").isin("live", "drained"), 1)).alias("n_handed"),
    )
    w = Window.partitionBy("relay").orderBy(F.col("n_parcels").desc(), F.col("recipient").asc())
    ranked = per.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "relay", F.col("rank").cast("int").alias("rank"), "recipient", "n_parcels", "n_handed"
    )


def top_sender_pairs(r: RelayReplay, k: int = 50) -> DataFrame:
    p = r.parcels.where(F.col("sender").isNotNull() & F.col("recipient").isNotNull() & F.col("id").isNotNull())
    per = p.groupBy("sender", "recipient").agg(
        F.countDistinct("id").alias("n_messages"), F.countDistinct("relay").alias("n_relays")
    )
    top = per.orderBy(F.col("n_messages").desc(), "sender", "recipient").limit(k)
    w = Window.orderBy(F.col("n_messages").desc(), "sender", "recipient")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "sender", "recipient", "n_messages", "n_relays")


def distinct_names_approx(r: RelayReplay, rsd: float = 0.01) -> DataFrame:
    a = r.announces.select("relay", F.to_date("ts").alias("day"), "name")
    return a.groupBy("relay", "day").agg(F.approx_count_distinct("name", rsd).cast("double").alias("n_names"))


def heavy_senders(r: RelayReplay, share: float = 0.01) -> DataFrame:
    """Senders with at least ``share`` of all messages that have a sender.

    Counts are exact (one aggregation, combined map-side); the total is one
    scalar computed first.
    """
    p = r.parcels.where(F.col("sender").isNotNull())
    total = p.count()
    per = p.groupBy("sender").agg(F.count(F.lit(1)).alias("est_count"))
    return per.where(F.col("est_count") >= F.lit(share * total))
