import random

import numpy as np
import pandas as pd
import pytest

from frames_builder import frames_df, script_rows
from relay_model import replay_model
from relayflow.operators import logs
from relayflow.operators.backlog import NEVER, _carry, _local_fold
from relayflow.operators.replay import RelayReplay
from relayflow.sources import read_frames


def _run(spark, script, capacity=100, scope="relay", rows_per_chunk=2_000_000):
    r = RelayReplay(frames_df(spark, script_rows(script)), capacity=capacity, scope=scope,
                    rows_per_chunk=rows_per_chunk)
    live = sorted((x.seq, x.conn_id) for x in r.live.collect())
    fates = {x.seq: (x.fate, x.drain_seq, x.drain_conn, x.evict_seq) for x in r.fates.collect()}
    return live, fates


def test_name_starts_after_announce_frame(spark):
    live, fates = _run(spark, ["+b", "b=bob", "+a", "a:ann>bob"])
    assert live == [(4, "b")] and fates == {}


def test_backlog_drains_oldest_first_once(spark):
    live, fates = _run(spark, ["+a", "a:ann>bob", "a:ann>bob", "+b", "b=bob", "b=bob"])
    assert live == []
    assert fates == {2: ("drained", 5, "b", None), 3: ("drained", 5, "b", None)}


def test_live_to_every_holder(spark):
    live, _ = _run(spark, ["+b", "b=bob", "+c", "c=bob", "+a", "a:ann>bob"])
    assert live == [(6, "b"), (6, "c")]


def test_drain_goes_to_first_announcer_only(spark):
    _, fates = _run(spark, ["+a", "a:ann>bob", "+b", "+c", "c=bob", "b=bob"])
    assert fates == {2: ("drained", 5, "c", None)}


def test_first_message_to_oneself_is_collected_at_once(spark):
    live, fates = _run(spark, ["+a", "a:ann>ann", "a:ann>ann"])
    assert fates == {2: ("drained", 2, "a", None)} and live == [(3, "a")]


def test_no_recipient_never_routes(spark):
    live, fates = _run(spark, ["+b", "b=bob", "+a", "a:ann>none"])
    assert live == [] and fates == {4: ("pending", None, None, None)}


def test_empty_recipient_reaches_unnamed(spark):
    live, _ = _run(spark, ["+b", "+a", "a:ann>''"])
    assert live == [(3, "a"), (3, "b")]


def test_rename_moves_name(spark):
    live, fates = _run(spark, ["+b", "b=bob", "b=cy", "+a", "a:ann>bob", "a:ann>cy"])
    assert live == [(6, "b")] and fates == {5: ("pending", None, None, None)}


def test_closed_connection_receives_nothing(spark):
    live, fates = _run(spark, ["+b", "b=bob", "-b", "+a", "a:ann>bob"])
    assert live == [] and fates == {5: ("pending", None, None, None)}


def test_capacity_scopes(spark):
    script = ["+a", "a:ann>bob", "a:ann>cy", "a:ann>none", "+b", "b=bob"]
    _, relay = _run(spark, script, capacity=2, scope="relay")
    assert relay[2] == ("evicted", None, None, 4)
    _, rcpt = _run(spark, script, capacity=2, scope="recipient")
    assert rcpt[2] == ("drained", 6, "b", None)
    assert relay[3][0] == rcpt[3][0] == relay[4][0] == rcpt[4][0] == "pending"


def test_draining_frees_slots(spark):
    script = ["+a", "a:ann>bob", "a:ann>cy", "+c", "c=cy", "a:ann>di", "+b", "b=bob"]
    _, fates = _run(spark, script, capacity=2)
    assert fates[3][:2] == ("drained", 5) and fates[2][:2] == ("drained", 8) and fates[6][0] == "pending"


def test_eviction_beats_drain_at_same_frame(spark):
    _, fates = _run(spark, ["+a", "a:ann>bob", "+b", "b:bob>bob"], capacity=1)
    assert fates[2] == ("evicted", None, None, 4) and fates[4] == ("drained", 4, "b", None)


def _model_chunked(seqs, drains, cap, width):
    lo = seqs[0]
    df = pd.DataFrame({"relay": "r", "seq": seqs, "drain": [NEVER if d is None else d for d in drains]})
    df["chunk"] = (df.seq - lo) // width
    df["_c_start"] = lo + df.chunk * width
    df["_c_end"] = lo + (df.chunk + 1) * width
    local = pd.concat([_local_fold(cap)(g) for _, g in df.groupby("chunk")], ignore_index=True)
    fate = {int(r.seq): int(r.evict) for r in local[local.row == "evicted"].itertuples()}
    for r in _carry(cap)(local[local.row.isin(["open", "summary"])]).itertuples():
        fate[int(r.seq)] = int(r.evict)
    return fate


def _sequential(seqs, drains, cap):
    by_seq = dict(zip(seqs, drains))
    waiting, fate = [], {}
    for t in sorted(set(seqs) | {d for d in drains if d is not None}):
        if t in by_seq:
            waiting.append(t)
            while len(waiting) > cap:
                fate[waiting.pop(0)] = t
        waiting = [p for p in waiting if by_seq[p] != t]
    return fate


def test_chunked_fold_equals_sequential_fold():
    rng = random.Random(7)
    for _ in range(1500):
        n = rng.randint(1, 40)
        seqs = sorted(rng.sample(range(1, 400), n))
        drains = [None if rng.random() < 0.4 else s + rng.choice([0, rng.randint(1, 30), rng.randint(1, 300)])
                  for s in seqs]
        cap, width = rng.randint(1, 5), rng.randint(5, 200)
        assert _model_chunked(seqs, drains, cap, width) == _sequential(seqs, drains, cap)


@pytest.mark.parametrize("capacity,scope,rows_per_chunk", [(100, "relay", 2_000_000), (3, "relay", 40),
                                                           (10, "relay", 15), (3, "recipient", 2_000_000)])
def test_replay_matches_frame_by_frame_model(spark, sf001, capacity, scope, rows_per_chunk):
    frames = read_frames(spark, sf001)
    envelopes = [r.asDict() for r in logs.ingest_frames(frames).collect()]
    live_m, fates_m = replay_model(envelopes, capacity, scope)
    r = RelayReplay(frames, capacity=capacity, scope=scope, rows_per_chunk=rows_per_chunk)
    live = {(x.relay, x.seq, x.conn_id) for x in r.live.collect()}
    fates = {(x.relay, x.seq): (x.fate, x.drain_seq, x.drain_conn, x.evict_seq) for x in r.fates.collect()}
    assert live == live_m
    assert fates == fates_m


def test_delivery_log_ranks_and_payloads(spark, sf0001):
    r = RelayReplay(read_frames(spark, sf0001))
    d = r.deliveries.toPandas()
    assert not d.duplicated(["relay", "seq", "conn_id", "via"]).any()
    for _, g in d.groupby(["relay", "conn_id"]):
        g = g.assign(v=np.where(g.via == "live", 0, 1)).sort_values(["deliver_seq", "v", "seq"])
        assert list(g["rank"]) == list(range(1, len(g) + 1))
    live = d[d.via == "live"]
    assert (live.deliver_seq == live.seq).all()
    assert (d.deliver_seq >= d.seq).all()


def test_chunked_ranks_and_leads_equal_windows(spark, sf001):
    frames = read_frames(spark, sf001)
    one = RelayReplay(frames, scope="recipient", capacity=3)
    many = RelayReplay(frames, scope="recipient", capacity=3, rows_per_chunk=25)
    key = ["relay", "seq", "conn_id", "via"]
    a = {tuple(r[k] for k in key): r["rank"] for r in one.deliveries_keys.collect()}
    b = {tuple(r[k] for k in key): r["rank"] for r in many.deliveries_keys.collect()}
    assert a == b
    fa = {(r.relay, r.seq): (r.fate, r.evict_seq) for r in one.fates.collect()}
    fb = {(r.relay, r.seq): (r.fate, r.evict_seq) for r in many.fates.collect()}
    assert fa == fb


def test_salted_routing_of_busy_names_equals_plain(spark, sf001):
    frames = read_frames(spark, sf001)
    plain = RelayReplay(frames)
    salted = RelayReplay(frames, rows_per_chunk=500, hot_min_messages=5)
    assert salted.split.hot is not None
    assert {tuple(r) for r in salted.live.collect()} == {tuple(r) for r in plain.live.collect()}
    cols = ["relay", "seq", "recipient"]
    assert {tuple(r) for r in salted.undelivered.select(*cols).collect()} == {
        tuple(r) for r in plain.undelivered.select(*cols).collect()
    }
