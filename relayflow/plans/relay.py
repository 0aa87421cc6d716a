"""Jobs over the relay log: ingestion, names, routing and the backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relayflow.operators import backlog, logs, presence
from relayflow.operators.chunks import chunked_max_before
from relayflow.operators.replay import RelayReplay
from relayflow.session import stored
from relayflow.sources import read_frames

# Equivalent SQL (DuckDB, over the input tables as views) for jobs whose result
# plain SQL can state; tests compare the Spark jobs with it.
LOG_DUPLICATE_ROWS_SQL = """
WITH g AS (
  SELECT relay, seq, ts, conn_id, kind, raw, count(*) AS n FROM frames GROUP BY ALL
)
SELECT relay, seq, sum(n)::BIGINT AS copies, count(*) = 1 AS same,
       CASE WHEN count(*) = 1 THEN min(kind) END AS kind
FROM g GROUP BY relay, seq HAVING sum(n) > 1
"""

CLOCK_REGRESSIONS_SQL = """
WITH d AS (SELECT DISTINCT ON (relay, seq) relay, seq, ts FROM frames),
w AS (
  SELECT relay, seq, ts,
         max(ts) OVER (PARTITION BY relay ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM d
)
SELECT relay, seq, ts, epoch_us(prev) - epoch_us(ts) AS behind_us FROM w WHERE ts < prev
"""

CONNECTION_SESSIONS_SQL = """
WITH d AS (SELECT DISTINCT ON (relay, seq) * FROM frames)
SELECT relay, conn_id,
       min(seq) FILTER (WHERE kind = 'open') AS open_seq,
       min(ts) FILTER (WHERE kind = 'open') AS open_ts,
       min(seq) FILTER (WHERE kind = 'close') AS close_seq,
       min(ts) FILTER (WHERE kind = 'close') AS close_ts,
       count(*) FILTER (WHERE kind = 'frame') AS n_frames,
       max(seq) AS last_seq
FROM d GROUP BY relay, conn_id
"""

BACKLOG_CAPACITY = 100
# Moment at which the waiting backlog of every relay is listed.
BACKLOG_AT = "2026-09-10 12:00:00"
CAPACITY_SWEEP = (3, 10, 100)


def replay(spark: SparkSession, data_dir: str, **kw) -> RelayReplay:
    return RelayReplay(read_frames(spark, data_dir), **kw)


def ingest_frames(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the envelopes table: every frame once, with its fields or its error."""
    return stored(logs.ingest_frames(read_frames(spark, data_dir)), "envelopes", out_dir)


def classify_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.classify_frames(read_frames(spark, data_dir))


def frame_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the quarantine table: frames that cannot be routed, with a reason."""
    return stored(logs.frame_quarantine(read_frames(spark, data_dir)).drop("ts"), "quarantine", out_dir)


def malformed_frame_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.malformed_frame_report(read_frames(spark, data_dir))


def unknown_keys_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.unknown_keys_report(read_frames(spark, data_dir))


def log_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.log_duplicate_rows(read_frames(spark, data_dir))


def clock_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    r = replay(spark, data_dir)
    rows = r.events.select("relay", "seq", "ts")
    marked = chunked_max_before(rows, r.plan, "seq", "ts", "_prev_max")
    behind = F.unix_micros(F.col("_prev_max")) - F.unix_micros(F.col("ts"))
    return marked.where(F.col("ts") < F.col("_prev_max")).select("relay", "seq", "ts", behind.alias("behind_us"))


def connection_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay(spark, data_dir).sessions


def identity_intervals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the bindings table: which connection held which name, from and to which event."""
    return stored(replay(spark, data_dir).intervals, "bindings", out_dir)


def route_live(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay(spark, data_dir).live


def find_undelivered(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay(spark, data_dir).undelivered.select("relay", "seq", "ts", "recipient", "id")


def match_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay(spark, data_dir).matched.select("relay", "seq", "recipient", "drain_seq", "drain_conn")


FATE_COLUMNS = ["relay", "seq", "recipient", "drain_seq", "drain_conn", "evict_seq", "fate"]


def cap_backlog_relay(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the fates table of messages that waited in a backlog shared by a whole relay."""
    return stored(replay(spark, data_dir, capacity=BACKLOG_CAPACITY, scope="relay").fates.select(*FATE_COLUMNS), "fates", out_dir)


def cap_backlog_recipient(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay(spark, data_dir, capacity=BACKLOG_CAPACITY, scope="recipient").fates.select(*FATE_COLUMNS)


def backlog_at(spark: SparkSession, data_dir: str, at: str = BACKLOG_AT) -> DataFrame:
    r = replay(spark, data_dir)
    points = (
        r.events.where(F.col("ts") <= F.to_timestamp(F.lit(at)))
        .groupBy("relay")
        .agg(F.max("seq").alias("point"))
    )
    return backlog.backlog_at(r.fates, points)


def delivery_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the deliveries table: every message that a connection received, in its order."""
    return stored(replay(spark, data_dir).deliveries, "deliveries", out_dir)


def parcel_fates(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay(spark, data_dir).outcomes.select(
        "relay", "seq", "recipient", "id", "fate", "n_receivers", "done_seq"
    )


def capacity_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    r = replay(spark, data_dir)
    parts = []
    for scope in ("relay", "recipient"):
        for cap in CAPACITY_SWEEP:
            f = r.fates_for(cap, scope)
            parts.append(
                f.groupBy("relay").agg(
                    F.count(F.when(F.col("fate") == "drained", 1)).alias("drained"),
                    F.count(F.when(F.col("fate") == "evicted", 1)).alias("evicted"),
                    F.count(F.when(F.col("fate") == "pending", 1)).alias("pending"),
                ).select(F.lit(scope).alias("scope"), F.lit(cap).alias("capacity"), "relay", "drained", "evicted", "pending")
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unaddressed_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    r = replay(spark, data_dir)
    f = r.fates.select("relay", "seq", "fate")
    p = r.parcels.where(F.col("recipient").isNull()).join(f, ["relay", "seq"], "left")
    return p.groupBy("relay", "sender").agg(
        F.count(F.lit(1)).alias("n_parcels"),
        F.count(F.when(F.col("fate") == "evicted", 1)).alias("n_evicted"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def pending_at_end(spark: SparkSession, data_dir: str) -> DataFrame:
    r = replay(spark, data_dir)
    pending = r.fates.where(F.col("fate") == "pending").select("relay", "seq", "recipient")
    info = r.parcels.select("relay", "seq", "sender", "id", "ts")
    end_ts = r.events.groupBy("relay").agg(F.max("ts").alias("_end"))
    last = presence.final_names(r.intervals).join(
        r.sessions.where(F.col("close_seq").isNull()).select("relay", "conn_id"), ["relay", "conn_id"], "left_semi"
    )
    online = last.select("relay", F.col("name").alias("recipient")).distinct().withColumn("_online", F.lit(True))
    out = pending.join(info, ["relay", "seq"]).join(end_ts, "relay").join(online, ["relay", "recipient"], "left")
    return out.select(
        "relay", "seq", "recipient", "sender", "id",
        (F.unix_micros("_end") - F.unix_micros("ts")).alias("age_us"),
        F.coalesce("_online", F.lit(False)).alias("recipient_online"),
    )
