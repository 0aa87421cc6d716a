"""Streaming jobs.  Each reads its input as a file stream, runs to the end of
the available data (``trigger(availableNow=True)``), and returns the sink read
back.  Rerunning with the same ``out_dir`` resumes from the checkpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relayflow.operators import inbox as ib
from relayflow.operators.logs import parse_frames
from relayflow.operators.presence import connection_marks, minute_timeline
from relayflow.functions.envelope import with_envelope
from relayflow.plans.upserts import merge_latest_files
from relayflow.session import new_output_dir
from relayflow.sources.versioned import VersionedTable
from relayflow.streaming import relay as sr
from relayflow.streaming.dedup import first_copies_within_horizon
from relayflow.streaming.sources import read_stream, run_available


DELIVERED = ["live", "backlog", "evicted"]


def _relay_streams(spark: SparkSession, data_dir: str, out: str, capacity: int = 100) -> str:
    """Run the replay's queries over all new frames; each appends to its own table under ``out``."""
    _binding_stream(spark, data_dir, out)
    ev_stream = spark.readStream.schema(sr.EVENT_SCHEMA).parquet(f"{out}/events")
    routed = sr.mailbox(ev_stream, capacity)
    run_available(routed.writeStream.format("parquet").option("path", f"{out}/routed"), f"{out}/_checkpoints/mailbox")
    answers = spark.readStream.schema(sr.MAILBOX_SCHEMA).parquet(f"{out}/routed")
    run_available(
        sr.unnamed(answers, capacity).writeStream.format("parquet").option("path", f"{out}/unnamed"),
        f"{out}/_checkpoints/unnamed",
    )
    return out


def _binding_stream(spark: SparkSession, data_dir: str, out: str) -> None:
    frames = read_stream(spark, data_dir, "frames")
    events = sr.binding_events(parse_frames(frames))
    run_available(events.writeStream.format("parquet").option("path", f"{out}/events"), f"{out}/_checkpoints/bindings")


def _keep_current(changes: DataFrame, out: str, name: str, merge) -> DataFrame:
    """Merge each micro-batch of ``changes`` into the current-state table ``name`` and return it.

    ``merge(current, batch)`` gives the new table; ``current`` is None at first.
    The table holds what is true now, so reading it never scans past events.
    """
    table = VersionedTable(changes.sparkSession, f"{out}/{name}")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if f"batch-{batch_id}" not in table.applied():
            table.write(merge(table.read(), batch), {f"batch-{batch_id}"})

    run_available(changes.writeStream.foreachBatch(write_batch), f"{out}/_checkpoints/{name}")
    return table.read()


def _current_names(spark: SparkSession, out: str) -> DataFrame:
    """The name that each open connection holds: relay, conn_id, name, lo."""
    def merge(current: DataFrame | None, batch: DataFrame) -> DataFrame:
        changed = sr.current_names(batch)
        rows = changed
        if current is not None:
            rows = current.join(changed.select("relay", "conn_id"), ["relay", "conn_id"], "left_anti").unionByName(changed)
        return rows.where("is_open")

    events = spark.readStream.schema(sr.EVENT_SCHEMA).parquet(f"{out}/events")
    return _keep_current(events, out, "current_names", merge).drop("is_open")


def stream_bindings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Name intervals: those that have ended, and from the current names those still open (``hi`` NULL)."""
    out = out_dir or new_output_dir(spark, "relay-stream")
    _binding_stream(spark, data_dir, out)
    ended = spark.read.schema(sr.EVENT_SCHEMA).parquet(f"{out}/events").where(F.col("kind") == "interval")
    still_open = _current_names(spark, out).withColumn("hi", F.lit(None).cast("long"))
    columns = ["relay", "conn_id", "name", "lo", "hi"]
    return ended.select(*columns).unionByName(still_open.select(*columns))


def stream_mailbox(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = _relay_streams(spark, data_dir, out_dir or new_output_dir(spark, "relay-stream"))
    named, rest = (spark.read.schema(sr.MAILBOX_SCHEMA).parquet(f"{out}/{t}") for t in ("routed", "unnamed"))
    return named.unionByName(rest).where(F.col("via").isin(DELIVERED)).drop("n_waiting")


def relay_log_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return stream_mailbox(spark, data_dir, out_dir).where(F.col("via") != "evicted")


def stream_pending_by_recipient(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How many messages wait for each recipient now, and the oldest, from what its mailbox last told."""
    out = _relay_streams(spark, data_dir, out_dir or new_output_dir(spark, "relay-stream"))
    named, rest = (spark.readStream.schema(sr.MAILBOX_SCHEMA).parquet(f"{out}/{t}") for t in ("routed", "unnamed"))
    told = named.unionByName(rest).where(F.col("via") == "waiting").select(
        "relay", "recipient", F.col("deliver_seq").alias("told_at"), F.col("n_waiting").alias("n_pending"), F.col("seq").alias("oldest_seq"))

    def merge(current: DataFrame | None, batch: DataFrame) -> DataFrame:
        rows = batch if current is None else current.unionByName(batch)
        last = rows.groupBy("relay", "recipient").agg(F.max(F.struct("told_at", "n_pending", "oldest_seq")).alias("k"))
        return last.select("relay", "recipient", "k.*").where("n_pending > 0")

    return _keep_current(told, out, "pending", merge).drop("told_at")


def stream_presence(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Names currently held by open connections, per relay, from the frame stream.

    Two tables are kept current: the name of each open connection, and when each
    connection without a close row was last seen.
    """
    out = out_dir or new_output_dir(spark, "relay-stream")
    _binding_stream(spark, data_dir, out)
    frames = read_stream(spark, data_dir, "frames").select("relay", "conn_id", "ts", (F.col("kind") == "close").alias("closed"))

    def merge(current: DataFrame | None, batch: DataFrame) -> DataFrame:
        rows = batch if current is None else current.unionByName(batch)
        return rows.groupBy("relay", "conn_id").agg(F.max("ts").alias("ts"), F.max("closed").alias("closed")).where("not closed")

    seen = _keep_current(frames, out, "last_seen", merge)
    return _current_names(spark, out).join(seen, ["relay", "conn_id"]).groupBy("relay", "name").agg(
        F.count(F.lit(1)).alias("n_conns"), F.min("lo").alias("since_seq"), F.max("ts").alias("last_seen_ts")
    )


def _valid_inbound(spark: SparkSession, data_dir: str) -> DataFrame:
    stream = read_stream(spark, data_dir, "inbound")
    parsed = with_envelope(stream, "raw", prefix="env_")
    return parsed.where(F.col("error").isNull() & F.col("env_id").isNotNull()).select(
        "recipient", F.col("env_id").alias("id"), "recv_seq", "url", "recv_ts",
        F.col("env_sender").alias("sender"), F.col("env_string").alias("string"),
        F.col("env_file").alias("file"), F.col("env_filename").alias("filename"),
    )


def stream_dedup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each (recipient, id) once, across relays and restarts (seen ids kept in state)."""
    out = out_dir or new_output_dir(spark, "stream-dedup")
    firsts = _valid_inbound(spark, data_dir).dropDuplicates(["recipient", "id"]).select("recipient", "id")
    run_available(firsts.writeStream.format("parquet").option("path", f"{out}/ids"), f"{out}/_checkpoints/dedup")
    return spark.read.schema("recipient string, id string").parquet(f"{out}/ids")


def stream_dedup_horizon(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Deduplicate with state bounded by one hour of each recipient's event time; no message is lost."""
    out = out_dir or new_output_dir(spark, "stream-dedup-horizon")
    firsts = first_copies_within_horizon(_valid_inbound(spark, data_dir))
    run_available(firsts.writeStream.format("parquet").option("path", f"{out}/ids"), f"{out}/_checkpoints/dedup")
    return spark.read.schema("recipient string, id string, recv_ts timestamp").parquet(f"{out}/ids")


def receiver_inbox_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Inbox kept current from the receiving stream.

    Each batch appends its texts and attachments, and its files replace earlier ones
    of the same recipient and name in ``latest_files``.
    """
    out = out_dir or new_output_dir(spark, "receiver-stream")
    firsts = _valid_inbound(spark, data_dir).dropDuplicates(["recipient", "id"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.select(
            "recipient", "id", "recv_seq", "url", "recv_ts", "sender", "string", "file", "filename",
            F.col("string").isNotNull().alias("has_text"),
            (F.col("file").isNotNull() & F.col("filename").isNotNull()).alias("has_file"),
        ).write.mode("overwrite").parquet(f"{out}/inbox/batch={batch_id}")
        # Read back, so that all tables hold the same copy of each message.
        rows = batch.sparkSession.read.parquet(f"{out}/inbox/batch={batch_id}")
        ib.extract_text(rows).write.mode("overwrite").parquet(f"{out}/texts/batch={batch_id}")
        ib.extract_attachments(rows).write.mode("overwrite").parquet(f"{out}/attachments/batch={batch_id}")
        attachments = batch.sparkSession.read.parquet(f"{out}/attachments/batch={batch_id}")
        merge_latest_files(VersionedTable(batch.sparkSession, f"{out}/latest_files"), attachments, f"batch-{batch_id}")

    run_available(firsts.writeStream.foreachBatch(write_batch), f"{out}/_checkpoints/inbox")
    inbox = spark.read.parquet(f"{out}/inbox")
    return inbox.select("recipient", "id", "url", "recv_ts", "sender", "has_text", "has_file")


WINDOW_COUNTS = ["n_opens", "n_frames", "n_parcels", "n_announces", "n_invalid", "raw_bytes"]


def stream_traffic_windows(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly per-relay traffic from the frame stream; every row counts, late ones included.

    Each micro-batch drops rows already counted -- their ``(relay, seq)`` keys
    are kept in a table partitioned by window, so only the windows the batch
    touches are read -- and writes its counts per window as a delta.  The
    result sums the deltas.  A retried batch overwrites its own keys and delta,
    so nothing is counted twice.  The 10-minute watermark marks when a window
    is complete (``complete`` in the deltas); late rows still update it.
    """
    out = out_dir or new_output_dir(spark, "traffic-windows")
    frames = read_stream(spark, data_dir, "frames", max_files_per_trigger).withWatermark("ts", "10 minutes")
    parsed = parse_frames(frames).select(
        "relay", "seq", "kind", "error", "is_parcel", "is_announce",
        F.date_trunc("hour", "ts").alias("window_start"),
        F.when(F.col("kind") == "frame", F.octet_length("raw")).otherwise(F.lit(0)).alias("_bytes"),
    )
    keys_path, deltas_path = f"{out}/keys", f"{out}/deltas"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        rows = batch.dropDuplicates(["relay", "seq"]).persist()
        try:
            windows = [r.window_start for r in rows.select("window_start").distinct().collect()]
            fresh = rows
            try:
                seen = session.read.parquet(keys_path).where(
                    (F.col("batch") < batch_id) & F.col("window_start").isin(windows)
                )
                fresh = rows.join(seen.select("relay", "seq"), ["relay", "seq"], "left_anti")
            except Exception as exc:
                if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                    raise
            fresh.select("relay", "seq", "window_start").write.mode("overwrite").partitionBy("window_start").parquet(
                f"{keys_path}/batch={batch_id}"
            )
            fresh.groupBy("relay", "window_start").agg(
                F.count(F.when(F.col("kind") == "open", 1)).alias("n_opens"),
                F.count(F.when(F.col("kind") == "frame", 1)).alias("n_frames"),
                F.count(F.when(F.col("is_parcel"), 1)).alias("n_parcels"),
                F.count(F.when(F.col("is_announce"), 1)).alias("n_announces"),
                F.count(F.when(F.col("error").isNotNull(), 1)).alias("n_invalid"),
                F.sum("_bytes").cast("long").alias("raw_bytes"),
            ).write.mode("overwrite").parquet(f"{deltas_path}/batch={batch_id}")
        finally:
            rows.unpersist()

    run_available(parsed.writeStream.foreachBatch(write_batch), f"{out}/_checkpoints/windows")
    deltas = spark.read.parquet(deltas_path)
    return deltas.groupBy("relay", "window_start").agg(
        *[F.sum(c).cast("long").alias(c) for c in WINDOW_COUNTS]
    )


def stream_malformed_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Five-minute windows with three or more invalid frames, per relay.

    Invalid frames (few) are appended per micro-batch, late ones included; the
    alert table deduplicates them by ``(relay, seq)`` and counts per window.
    """
    out = out_dir or new_output_dir(spark, "malformed-alerts")
    frames = read_stream(spark, data_dir, "frames").where(F.col("kind") == "frame")
    bad = parse_frames(frames).where(F.col("error").isNotNull()).select(
        "relay", "seq", "conn_id", F.col("error").alias("reason"),
        F.window("ts", "5 minutes").start.alias("window_start"),
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/invalid/batch={batch_id}")

    run_available(bad.writeStream.foreachBatch(write_batch), f"{out}/_checkpoints/invalid")
    rows = spark.read.parquet(f"{out}/invalid").dropDuplicates(["relay", "seq"])
    per_reason = rows.groupBy("relay", "window_start", "reason").agg(F.count(F.lit(1)).alias("_n"))
    top = per_reason.groupBy("relay", "window_start").agg(
        F.min(F.struct((-F.col("_n")).alias("neg"), F.col("reason"))).alias("_top")
    )
    agg = rows.groupBy("relay", "window_start").agg(
        F.count(F.lit(1)).alias("n_invalid"), F.countDistinct("conn_id").alias("n_conns")
    )
    return agg.where(F.col("n_invalid") >= 3).join(top, ["relay", "window_start"]).select(
        "relay", "window_start", "n_invalid", "n_conns", F.col("_top.reason").alias("top_reason")
    )


def stream_open_connections(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Open and named connections per relay and minute, from the frame stream.

    Each micro-batch writes per-connection partial marks (earliest open, close
    and announce times it saw) and each relay's time span; the timeline is
    built from their minima, so batch boundaries and late rows do not matter.
    """
    out = out_dir or new_output_dir(spark, "open-connections")
    parsed = parse_frames(read_stream(spark, data_dir, "frames")).select(
        "relay", "conn_id", "kind", "ts", "is_announce"
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        connection_marks(batch).write.mode("overwrite").parquet(f"{out}/marks/batch={batch_id}")
        batch.groupBy("relay").agg(F.min("ts").alias("_lo"), F.max("ts").alias("_hi")).write.mode(
            "overwrite"
        ).parquet(f"{out}/spans/batch={batch_id}")

    run_available(parsed.writeStream.foreachBatch(write_batch), f"{out}/_checkpoints/marks")
    marks = spark.read.parquet(f"{out}/marks").groupBy("relay", "conn_id").agg(
        F.min("_open").alias("_open"), F.min("_close").alias("_close"), F.min("_named").alias("_named")
    )
    span = spark.read.parquet(f"{out}/spans").groupBy("relay").agg(F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"))
    return minute_timeline(marks, span)
