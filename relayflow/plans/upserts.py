"""Incremental jobs: daily or hourly batches merged into stored tables.

Batches are taken in time order; the list of batches (days or hours) is a
small driver-side list, while every merge is a Spark job.  Tables are
:class:`relayflow.sources.versioned.VersionedTable` folders, so a batch that
was already applied is skipped and a failed batch is redone on rerun.  A batch
is known by its day or hour and a digest of its rows: when late rows join an
old day or hour, that batch is applied again.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relayflow.functions.envelope import with_envelope
from relayflow.operators import inbox as ib
from relayflow.operators.replay import WAITING_COLUMNS, RelayReplay, RelayState
from relayflow.plans.jobs import REPLAY_COLUMNS
from relayflow.session import new_output_dir
from relayflow.sources import read_frames, read_inbound
from relayflow.sources.versioned import MergedTable, VersionedTable, read_complete, write_once
from relayflow.streaming.sources import read_stream, run_available

INBOX_FIELDS = ["recv_seq", "url", "recv_ts", "sender", "has_text", "has_file"]


def _batch_digests(df: DataFrame, expr: F.Column, keys: list[str]) -> dict[str, str]:
    """Batch names in order, each with a mark that changes when rows join the batch."""
    rows = df.groupBy(expr.cast("string").alias("b")).agg(
        F.count("*").alias("n"), F.sum(F.xxhash64(*keys).cast("decimal(38,0)")).alias("h")).orderBy("b").collect()
    return {r.b: f"{r.b} {r.n} {r.h}" for r in rows}


def _with_batch(applied: set[str], name: str, digest: str) -> set[str]:
    return {a for a in applied if a.split(" ")[0] != name} | {digest}


def _staged_batches(df: DataFrame, expr: F.Column, keys: list[str], path: str) -> tuple[DataFrame, dict[str, str]]:
    """Write ``df`` partitioned by batch name once, so each batch reads only its own files."""
    df.withColumn("_batch", expr.cast("string")).write.mode("overwrite").partitionBy("_batch").parquet(path)
    schema = df.withColumn("_batch", expr.cast("string")).schema
    staged = df.sparkSession.read.schema(schema).parquet(path)
    return staged, _batch_digests(staged, F.col("_batch"), keys)


def merge_inbox(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Insert new (recipient, id) rows; replace a stored row only by one with a lower recv_seq."""
    rows = batch if current is None else current.unionByName(batch)
    kept = rows.groupBy("recipient", "id").agg(F.min(F.struct(*INBOX_FIELDS)).alias("k"))
    return kept.select("recipient", "id", *[F.col(f"k.{c}").alias(c) for c in INBOX_FIELDS])


def inbox_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or new_output_dir(spark, "inbox-upsert")
    table = VersionedTable(spark, f"{out}/inbox")
    parsed = ib.parsed_inbound(read_inbound(spark, data_dir))
    rows = parsed.where(F.col("error").isNull() & F.col("id").isNotNull()).select(
        "recipient", "id", "recv_seq", "url", "recv_ts", "sender",
        F.col("string").isNotNull().alias("has_text"),
        (F.col("file").isNotNull() & F.col("filename").isNotNull()).alias("has_file"),
    )
    staged, days = _staged_batches(rows, F.to_date("recv_ts"), ["recipient", "recv_seq"], f"{out}/batches")
    applied = table.applied()
    for day, digest in days.items():
        if digest in applied:
            continue
        batch = staged.where(F.col("_batch") == day).drop("_batch")
        applied = _with_batch(applied, day, digest)
        table.write(merge_inbox(table.read(), batch), applied)
    return table.read()


SESSION_FIELDS = ["open_seq", "open_ts", "close_seq", "close_ts", "n_frames", "last_seq"]


def _session_rows(batch: DataFrame) -> DataFrame:
    is_open, is_close = F.col("kind") == "open", F.col("kind") == "close"
    return batch.groupBy("relay", "conn_id").agg(
        F.min(F.when(is_open, F.col("seq"))).alias("open_seq"),
        F.min(F.when(is_open, F.col("ts"))).alias("open_ts"),
        F.min(F.when(is_close, F.col("seq"))).alias("close_seq"),
        F.min(F.when(is_close, F.col("ts"))).alias("close_ts"),
        F.count(F.when(F.col("kind") == "frame", 1)).alias("n_frames"),
        F.max("seq").alias("last_seq"),
    )


def merge_sessions(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    rows = batch if current is None else current.unionByName(batch)
    return rows.groupBy("relay", "conn_id").agg(
        F.min("open_seq").alias("open_seq"), F.min("open_ts").alias("open_ts"),
        F.min("close_seq").alias("close_seq"), F.min("close_ts").alias("close_ts"),
        F.sum("n_frames").alias("n_frames"), F.max("last_seq").alias("last_seq"),
    )


def sessions_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sessions kept current from hourly batches.

    Copies of a log row share its ``ts`` and therefore its hourly batch, so
    dropping repeated rows inside each batch counts every row once overall.
    When an hour has gained late rows, the sessions it touches are computed anew.
    """
    out = out_dir or new_output_dir(spark, "sessions-upsert")
    table = MergedTable(spark, f"{out}/sessions", functools.partial(merge_sessions, None))
    frames = read_frames(spark, data_dir).select("relay", "seq", "ts", "conn_id", "kind")
    staged, hours = _staged_batches(
        frames, F.date_format(F.date_trunc("hour", "ts"), "yyyyMMddHH"), ["relay", "seq"], f"{out}/batches")
    applied = table.applied()
    for hour, digest in hours.items():
        if digest in applied:
            continue
        batch = staged.where(F.col("_batch") == hour)
        earlier = {a.split(" ")[0] for a in applied}
        applied = _with_batch(applied, hour, digest)
        if hour not in earlier:
            table.add(_session_rows(batch.dropDuplicates(["relay", "seq"])), applied)
            continue
        touched = batch.select("relay", "conn_id").distinct()
        others = table.read().join(touched, ["relay", "conn_id"], "left_anti")
        again = staged.where(F.col("_batch").isin(sorted(earlier))).join(touched, ["relay", "conn_id"], "left_semi")
        table.replace(others.unionByName(_session_rows(again.dropDuplicates(["relay", "seq"]))), applied)
    return table.read()


#: States that each batch saves of a relay, evenly over the part of its log that was replayed.
SAVED_STATES = 8


def relay_log_incremental(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Deliveries kept equal to a full replay as daily batches of log rows arrive.

    A relay is replayed from the last saved state before the earliest new row, so a late row
    costs only what follows it; deliveries after that point are replaced and the others stay.
    Also kept are the ``sessions`` of all connections.  ``states`` is written last, so a batch
    that was cut short is done again from the states before it.
    """
    out = out_dir or new_output_dir(spark, "relay-incremental")
    sessions, deliveries, states = (VersionedTable(spark, f"{out}/{name}") for name in ("sessions", "deliveries", "states"))
    frames = read_frames(spark, data_dir)
    by_day = frames.withColumn("_day", F.to_date("ts").cast("string"))
    for day, digest in _batch_digests(by_day, F.col("_day"), ["relay", "seq"]).items():
        applied = states.applied()
        if digest in applied:
            continue
        rows = write_once(by_day.where(F.col("_day") == day).drop("_day").dropDuplicates(["relay", "seq"]), _log_part(out, digest))
        days = _with_batch(applied, day, digest)
        log = functools.reduce(DataFrame.unionByName, [rows, *[read_complete(spark, _log_part(out, d)) for d in sorted(days - {digest})]])
        for earlier in applied - days:  # the same day before late rows joined it
            rows = rows.join(read_complete(spark, _log_part(out, earlier)), ["relay", "seq"], "left_anti")
        if digest not in sessions.applied():
            sessions.write(merge_sessions(sessions.read(), _session_rows(rows)), _with_batch(sessions.applied(), day, digest))

        known = states.read()
        # A row for each relay with new rows.  Broadcast, as a join by relay would put a relay's whole log into one task.
        start = F.broadcast(_restart_points(rows, known).checkpoint())
        tail = log.join(start, "relay").where(F.col("point").isNull() | (F.col("seq") > F.col("point"))).select(*frames.columns)
        replay = RelayReplay(tail, start=None if known is None else _saved_state(known.join(start, ["relay", "point"], "left_semi")))
        replayed = replay.deliveries.select(*REPLAY_COLUMNS)
        deliveries.write(_replace_after(deliveries.read(), start, "deliver_seq", replayed), _with_batch(deliveries.applied(), day, digest))
        states.write(_replace_after(known, start, "at", _states_of(replay)), days)
    return deliveries.read() if deliveries.latest() else RelayReplay(frames).deliveries.select(*REPLAY_COLUMNS)


def _log_part(out: str, digest: str) -> str:
    return f"{out}/log/{digest.replace(' ', '_')}"


def _restart_points(rows: DataFrame, known: DataFrame | None) -> DataFrame:
    """For each relay in ``rows`` the last saved point before its first row; null if there is none."""
    first = rows.groupBy("relay").agg(F.min("seq").alias("first"))
    if known is None:
        return first.select("relay", F.lit(None).cast("long").alias("point"))
    points = known.select("relay", "point").distinct()
    return first.join(points, "relay", "left").groupBy("relay").agg(F.max(F.when(F.col("point") < F.col("first"), F.col("point"))).alias("point"))


def _replace_after(stored: DataFrame | None, start: DataFrame, place: str, rows: DataFrame) -> DataFrame:
    """``stored`` with ``rows`` in place of what it has after each relay's point in ``start``."""
    if stored is None:
        return rows
    changed = stored.join(F.broadcast(start.select("relay", F.col("point").alias("_from"), F.lit(True).alias("_again"))), "relay", "left")
    return changed.where(F.col("_again").isNull() | (F.col(place) <= F.col("_from"))).select(*stored.columns).unionByName(rows)


def _states_of(replay: RelayReplay) -> DataFrame:
    """States over the replayed log, as one table: rows with ``lo`` are names, others waiting messages."""
    ends = replay.events.groupBy("relay").agg(F.min("seq").alias("lo"), F.max("seq").alias("hi"))
    step = F.expr(f"(hi - lo) div {SAVED_STATES}")
    points = ends.select("relay", F.explode(F.array_distinct(F.array(*[F.col("hi") - step * i for i in range(SAVED_STATES)]))).alias("point"))
    state = replay.state_at(points)
    return state.names.unionByName(state.waiting, allowMissingColumns=True).withColumn("at", F.col("point"))


def _saved_state(rows: DataFrame) -> RelayState:
    return RelayState(rows.where("lo is not null").select("relay", "conn_id", "name", "lo"), rows.where("lo is null").select(*WAITING_COLUMNS))


def merge_latest_files(table: VersionedTable, attachments: DataFrame, name: str) -> None:
    """Let decoded files of the batch ``name`` replace stored ones that were received earlier."""
    applied = table.applied()
    if name in applied:
        return
    files = attachments.where(F.col("error").isNull()).select("recipient", "safe_name", "id", "recv_seq", "content", "n_bytes")
    current = table.read()
    rows = files if current is None else current.unionByName(files)
    best = rows.groupBy("recipient", "safe_name").agg(F.max(F.struct("recv_seq", "id", "content", "n_bytes")).alias("k"))
    table.write(best.select("recipient", "safe_name", *[F.col(f"k.{c}").alias(c) for c in ("id", "recv_seq", "content", "n_bytes")]),
                applied | {name})


def stream_latest_files_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Latest file per (recipient, safe_name), merged from each micro-batch of the receiving stream."""
    out = out_dir or new_output_dir(spark, "latest-files-stream")
    table_path = f"{out}/latest"
    stream = read_stream(spark, data_dir, "inbound")
    parsed = with_envelope(stream, "raw", prefix="env_")
    rows = parsed.where(F.col("error").isNull() & F.col("env_id").isNotNull()).select(
        "recipient", F.col("env_id").alias("id"), "recv_seq", F.col("env_sender").alias("sender"),
        F.col("env_string").alias("string"), F.col("env_file").alias("file"), F.col("env_filename").alias("filename"),
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        """Keep the first copy of each id: of the batch's by receipt, and none of an id seen before."""
        table = VersionedTable(batch.sparkSession, table_path)
        seen = VersionedTable(batch.sparkSession, f"{out}/seen")
        name = f"batch-{batch_id}"
        if name in table.applied():
            return
        firsts = batch.groupBy("recipient", "id").agg(F.min("recv_seq").alias("recv_seq"))
        # Ids that this batch itself stored before it was cut short are new.
        known = seen.read()
        if known is not None:
            firsts = firsts.join(known.where(F.col("batch") != batch_id).select("recipient", "id"), ["recipient", "id"], "left_anti")
        if name not in seen.applied():
            new = firsts.select("recipient", "id", F.lit(batch_id).alias("batch"))
            seen.write(new if known is None else known.unionByName(new), seen.applied() | {name})
        batch = batch.join(firsts, ["recipient", "id", "recv_seq"], "left_semi").dropDuplicates(["recipient", "id"])
        merge_latest_files(table, ib.extract_attachments(batch), name)

    run_available(rows.writeStream.foreachBatch(merge), f"{out}/_checkpoints/latest")
    result = VersionedTable(spark, table_path).read()
    if result is None:
        return spark.createDataFrame([], "recipient string, safe_name string, id string, recv_seq long, content binary, n_bytes long")
    return result
