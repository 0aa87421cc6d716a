from relayflow.operators.replay import RelayReplay
from relayflow.plans import receiver, streams, upserts
from relayflow.sources import read_frames


def test_streaming_replay_equals_batch_recipient_scope(spark, sf001, tmp_path):
    out = str(tmp_path / "relay")
    stream = {(r.relay, r.seq, r.deliver_seq, r.conn_id, r.via) for r in streams.stream_mailbox(spark, sf001, out).collect()}
    r = RelayReplay(read_frames(spark, sf001), scope="recipient")
    batch = {(d.relay, d.seq, d.deliver_seq, d.conn_id, d.via) for d in r.deliveries_keys.collect()}
    evicted = {(f.relay, f.seq, f.evict_seq, None, "evicted") for f in r.fates.where("fate = 'evicted'").collect()}
    assert stream == batch | evicted
    intervals = {tuple(x) for x in streams.stream_bindings(spark, sf001, out).collect()}
    assert intervals == {tuple(x) for x in r.intervals.select("relay", "conn_id", "name", "lo", "hi").collect()}
    # A rerun over the same folders resumes from the checkpoints and adds nothing.
    again = streams.stream_mailbox(spark, sf001, out).count()
    assert again == len(stream)


def test_current_state_over_several_batches(spark, tmp_path):
    """Mailboxes, that of the empty name included, and the current tables while a log arrives in three files."""
    from collections import Counter

    from frames_builder import frames_df, random_log

    rows = sorted(random_log(5), key=lambda r: r[1])
    log, out = str(tmp_path / "log"), str(tmp_path / "out")
    for known, until in ((0, 70), (70, 150), (150, len(rows))):
        frames_df(spark, rows[known:until]).coalesce(1).write.mode("append").parquet(f"{log}/frames.parquet")
        replay = RelayReplay(frames_df(spark, rows[:until]), scope="recipient", capacity=100)
        got = [(r.relay, r.seq, r.deliver_seq, r.conn_id, r.via) for r in streams.stream_mailbox(spark, log, out).collect()]
        assert sorted(got) == sorted((r.relay, r.seq, r.deliver_seq, r.conn_id, r.via) for r in replay.deliveries_keys.collect())
        waiting = Counter((r.relay, r.recipient) for r in replay.fates.where("fate = 'pending'").collect())
        assert {(r.relay, r.recipient): r.n_pending for r in streams.stream_pending_by_recipient(spark, log, out).collect()} == waiting
        intervals = [tuple(r) for r in replay.intervals.select("relay", "conn_id", "name", "lo", "hi").collect()]
        assert sorted(map(str, streams.stream_bindings(spark, log, out).collect())) == sorted(
            f"Row(relay={r!r}, conn_id={c!r}, name={n!r}, lo={lo}, hi={hi})" for r, c, n, lo, hi in intervals)
        present = Counter((r, n) for r, _, n, _, hi in intervals if hi is None)
        assert {(r.relay, r.name): r.n_conns for r in streams.stream_presence(spark, log, out).collect()} == present
    assert {g[4] for g in got} == {"live", "backlog"}


def test_repeated_rows_of_a_later_batch_and_few_groups(spark, tmp_path):
    """A log row stored again in the next file counts once; connections and names share a bounded number of groups."""
    from frames_builder import frames_df, random_log

    from relayflow.streaming import relay

    rows = sorted(random_log(7), key=lambda r: r[1])
    log, out = str(tmp_path / "log"), str(tmp_path / "out")
    for part in (rows[:90], rows[60:]):
        frames_df(spark, part).coalesce(1).write.mode("append").parquet(f"{log}/frames.parquet")
        got = [(r.relay, r.seq, r.deliver_seq, r.conn_id, r.via) for r in streams.relay_log_stream(spark, log, out).collect()]
    replay = RelayReplay(frames_df(spark, rows), scope="recipient", capacity=100)
    assert sorted(got) == sorted((r.relay, r.seq, r.deliver_seq, r.conn_id, r.via) for r in replay.deliveries_keys.collect())
    for query, most in (("bindings", relay.GROUPS), ("mailbox", relay.GROUPS + relay.PARTS)):
        keys = spark.read.format("statestore").load(f"{out}/_checkpoints/{query}").select("key.*").collect()
        assert keys and all(0 <= k.part < most for k in keys)


def test_stream_dedup_emits_each_pair_once_across_restarts(spark, sf001, tmp_path):
    out = str(tmp_path / "dedup")
    first = streams.stream_dedup(spark, sf001, out).collect()
    second = streams.stream_dedup(spark, sf001, out).collect()
    pairs = [(r.recipient, r.id) for r in second]
    assert len(pairs) == len(set(pairs)) == len(first)
    expected = {(r.recipient, r.id) for r in receiver.receiver_inbox(spark, sf001).collect()}
    assert set(pairs) == expected
    inbox = streams.receiver_inbox_stream(spark, sf001, str(tmp_path / "inbox")).collect()
    assert sorted((r.recipient, r.id) for r in inbox) == sorted(expected)


def test_inbox_upsert_equals_batch_and_is_idempotent(spark, sf001, tmp_path):
    out = str(tmp_path / "upsert")
    got = {tuple(r) for r in upserts.inbox_upsert(spark, sf001, out).collect()}
    cols = ["recipient", "id", "recv_seq", "url", "recv_ts", "sender", "has_text", "has_file"]
    expected = {tuple(r) for r in receiver.receiver_inbox(spark, sf001).select(*cols).collect()}
    assert got == expected
    assert {tuple(r) for r in upserts.inbox_upsert(spark, sf001, out).collect()} == expected


def test_stream_windows_equal_batch_counts(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from relayflow.operators import logs

    env = logs.ingest_frames(read_frames(spark, sf001)).withColumn("w", F.date_trunc("hour", "ts"))
    expected = {
        (r.relay, r.w): (r.o, r.f, r.p, r.a, r.i, r.b)
        for r in env.groupBy("relay", "w").agg(
            F.count(F.when(F.col("kind") == "open", 1)).alias("o"),
            F.count(F.when(F.col("kind") == "frame", 1)).alias("f"),
            F.count(F.when(F.col("is_parcel"), 1)).alias("p"),
            F.count(F.when(F.col("is_announce"), 1)).alias("a"),
            F.count(F.when(F.col("error").isNotNull(), 1)).alias("i"),
            F.sum(F.when(F.col("kind") == "frame", F.octet_length("raw")).otherwise(0)).alias("b"),
        ).collect()
    }
    got = {
        (r.relay, r.window_start): (r.n_opens, r.n_frames, r.n_parcels, r.n_announces, r.n_invalid, r.raw_bytes)
        for r in streams.stream_traffic_windows(spark, sf001, str(tmp_path / "w")).collect()
    }
    assert got == expected


def test_stream_open_connections_small_log(spark):
    from frames_builder import frames_df, script_rows

    # Steps one second apart: a opens, is named, b opens, a closes.
    rows = script_rows(["+a", "a=ann", "+b", "-a"])
    from relayflow.operators.presence import open_connections_by_minute

    out = open_connections_by_minute(RelayReplay(frames_df(spark, rows)).events).collect()
    assert [(r.n_open, r.n_named) for r in out] == [(2, 1)]


def test_stream_open_connections_matches_definition(spark, sf0001):
    import datetime as dt
    from collections import defaultdict

    from relayflow.operators import logs
    from relayflow.operators.presence import open_connections_by_minute

    env = logs.ingest_frames(read_frames(spark, sf0001)).collect()
    conns = defaultdict(dict)
    for e in env:
        c = conns[(e.relay, e.conn_id)]
        if e.kind == "open":
            c["open"] = e.ts
        elif e.kind == "close":
            c["close"] = e.ts
        elif e.is_announce:
            c["named"] = min(e.ts, c.get("named", e.ts))
    got = {(r.relay, r.minute): (r.n_open, r.n_named)
           for r in open_connections_by_minute(RelayReplay(read_frames(spark, sf0001)).events).collect()}
    for (relay, start), (n_open, n_named) in list(got.items())[::97]:
        end = start + dt.timedelta(minutes=1)
        live = [c for (r, _), c in conns.items() if r == relay and "open" in c and c["open"] < end
                and not ("close" in c and c["close"] < start)]
        assert n_open == len(live)
        assert n_named == sum(1 for c in live if "named" in c and c["named"] < end)


def test_stream_windows_count_late_rows_once_across_batches(spark, tmp_path):
    import datetime as dt

    from frames_builder import BASE

    from relayflow.schemas import FRAMES

    # Made-up log split into three files read one per micro-batch: the third
    # holds a row two hours older than the rest and a repeated row.
    folder = tmp_path / "in" / "frames.parquet"
    t = BASE + dt.timedelta(hours=5)
    batches = [
        [("r", 10, t, "c", "open", None), ("r", 11, t, "c", "frame", '{"sender":"a"}')],
        [("r", 12, t + dt.timedelta(minutes=30), "c", "frame", '{"sender":"a","string":"x"}')],
        [("r", 5, t - dt.timedelta(hours=2), "d", "open", None), ("r", 11, t, "c", "frame", '{"sender":"a"}')],
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, FRAMES).coalesce(1).write.mode("append").parquet(str(folder))
    out = streams.stream_traffic_windows(spark, str(folder), str(tmp_path / "out"), max_files_per_trigger=1).collect()
    got = {(r.window_start.hour, r.n_opens, r.n_frames, r.n_parcels, r.n_announces) for r in out}
    assert got == {(3, 1, 0, 0, 0), (5, 1, 2, 1, 2)}


def test_stream_open_connections_equals_batch(spark, sf0001, tmp_path):
    from relayflow.operators.presence import open_connections_by_minute

    batch = {tuple(r) for r in open_connections_by_minute(RelayReplay(read_frames(spark, sf0001)).events).collect()}
    stream = {tuple(r) for r in streams.stream_open_connections(spark, sf0001, str(tmp_path / "oc")).collect()}
    assert stream == batch


def test_stream_presence_matches_definition(spark, sf001, tmp_path):
    from collections import defaultdict

    from relayflow.plans import relay

    sessions = {(s.relay, s.conn_id): s for s in relay.connection_sessions(spark, sf001).collect()}
    last_ts = {}
    for e in relay.ingest_frames(spark, sf001).collect():
        k = (e.relay, e.conn_id)
        last_ts[k] = max(last_ts.get(k, e.ts), e.ts)
    current = {}
    for i in relay.identity_intervals(spark, sf001).collect():
        k = (i.relay, i.conn_id)
        if sessions[k].close_seq is None and (k not in current or i.lo > current[k].lo):
            current[k] = i
    expected = defaultdict(lambda: [0, None, None])
    for k, i in current.items():
        x = expected[(i.relay, i.name)]
        x[0] += 1
        x[1] = i.lo if x[1] is None else min(x[1], i.lo)
        x[2] = last_ts[k] if x[2] is None else max(x[2], last_ts[k])
    got = {(r.relay, r.name): [r.n_conns, r.since_seq, r.last_seen_ts]
           for r in streams.stream_presence(spark, sf001, str(tmp_path / "p")).collect()}
    assert got == dict(expected)


def test_latest_files_from_the_stream_equal_the_batch_result(spark, sf0001):
    from relayflow.plans import receiver, upserts

    keys = ["recipient", "safe_name", "id", "recv_seq", "n_bytes"]
    streamed = upserts.stream_latest_files_upsert(spark, sf0001).select(*keys)
    batch = receiver.latest_files(spark, sf0001).select(*keys)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))
