"""Jobs that go on from a replayed log or follow messages over relays, against plain Python on made-up logs."""

import datetime as dt
import json
import random
from collections import Counter, defaultdict

import pytest
from frames_builder import BASE, NAMES, frames_df, random_log, script_rows
from pyspark.sql import functions as F
from relay_model import replay_model

from relayflow import schemas
from relayflow.operators import messages
from relayflow.operators.replay import RelayReplay, RelayState
from relayflow.plans import messages as jobs

def parsed(rows):
    out = []
    for relay, seq, ts, conn, kind, raw in rows:
        e = json.loads(raw) if raw else {}
        out.append({"relay": relay, "seq": seq, "ts": ts, "conn_id": conn, "kind": kind, "error": None, "raw": raw, **{
            k: e.get(k) for k in ("sender", "recipient", "id", "string", "filename")},
            "is_parcel": "string" in e or "file" in e, "is_announce": "sender" in e})
    return out


@pytest.fixture
def tables(spark, tmp_path):
    """Writes tables of made-up rows as a data folder."""
    def write(**rows):
        for name, own in rows.items():
            spark.createDataFrame(own, schemas.TABLES[name]).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write


def delivered(replay):
    return Counter(map(tuple, replay.deliveries.select("relay", "seq", "deliver_seq", "conn_id", "via", "id", "string").collect()))


@pytest.mark.parametrize("scope, rows_per_chunk", [("relay", 2_000_000), ("relay", 20), ("recipient", 2_000_000)])
def test_a_replay_goes_on_from_a_saved_state(spark, tmp_path, scope, rows_per_chunk):
    rows = random_log(7)
    options = {"capacity": 3, "scope": scope, "rows_per_chunk": rows_per_chunk}
    whole, early = RelayReplay(frames_df(spark, rows), **options), RelayReplay(frames_df(spark, [r for r in rows if r[1] <= 70]), **options)
    early.state_at().save(str(tmp_path / "state"))
    late = RelayReplay(frames_df(spark, [r for r in rows if r[1] > 70]), start=RelayState.load(spark, str(tmp_path / "state")), **options)
    assert delivered(early) + delivered(late) == delivered(whole)
    points = spark.createDataFrame([("r1", 70), ("r2", 70)], "relay string, point long")
    for end, again in ((early.state_at(), whole.state_at(points)), (late.state_at(), whole.state_at())):
        assert Counter(map(tuple, end.waiting.collect())) == Counter(map(tuple, again.waiting.drop("point").collect()))
        assert {tuple(r)[:3] for r in end.names.collect()} == {tuple(r)[:3] for r in again.names.drop("point").collect()}


def test_sending_moves_each_text_once(spark, tables, monkeypatch):
    """The parsed logs have texts only as fields, and few waiting messages are found among all without a shuffle of these."""
    replays = []

    class Seen(RelayReplay):
        def __init__(self, frames, **options):
            replays.append(self)
            super().__init__(frames, **options)

    monkeypatch.setattr(jobs, "RelayReplay", Seen)
    outbox = [(1, BASE + dt.timedelta(days=1), "ann", "bob", "made-up text", None, None, "s1", "ws://one/")]
    jobs.outbox_deliver(spark, tables(frames=random_log(11), outbox=outbox, relays=[("r1", "ws://one/", "x")]))
    assert len(replays) == 2
    for replay in replays:
        assert "raw" not in replay.envelopes.columns and "string" in replay.envelopes.columns
        assert "ResolvedHint (strategy=broadcast)" in replay.state_at().waiting._jdf.queryExecution().analyzed().toString()


def test_sends_are_delivered_as_if_they_ended_the_log(spark, tables):
    rows = random_log(11)
    relays = [("r1", "ws://one/", "x"), ("r2", "ws://two/", "x"), ("r3", "ws://new/", "x")]
    rng = random.Random(3)
    outbox = []
    for i in range(40):  # some requests share a time, some carry neither text nor file
        to = rng.choice([*NAMES, None])
        outbox.append((i, BASE + dt.timedelta(days=1, seconds=i // 3), rng.choice(NAMES[:4]), to, None if i % 9 == 4 else f"send {i}", None, None, f"s{i}",
                       "ws://one/,ws://two/,ws://new" if i % 4 else "ws://two"))
    folder = tables(frames=rows + rows[:5], outbox=outbox + outbox[:2], relays=relays)
    found = jobs.outbox_deliver(spark, folder, f"{folder}/out").collect()

    log = parsed(rows)
    last = {relay: max([e["seq"] for e in log if e["relay"] == relay], default=0) for relay, *_ in relays}
    sent = {}
    for i, at, sender, to, text, _, _, msg_id, urls in outbox:
        for relay, url, _ in relays:
            if url.rstrip("/") in urls:
                e = {"sender": sender, **({"recipient": to} if to is not None else {}), **({"string": text, "id": msg_id} if text else {})}
                for kind in ("open", "frame", "close"):
                    last[relay] += 1
                    log += parsed([(relay, last[relay], at, f"request-{i}", kind, json.dumps(e) if kind == "frame" else None)])
                    if kind == "frame":
                        sent[i, relay] = last[relay]
    live, fates = replay_model(log)
    wanted = {}
    for (i, relay), seq in sent.items():
        n_live = sum(r == relay and s == seq for r, s, _ in live)
        fate = "live" if n_live else fates.get((relay, seq), (None,))[0]
        own = [f for (r, _), f in fates.items() if r == relay]
        wanted[i, relay] = (fate, n_live or int(fate == "drained"), sum(f[1] == seq for f in own), sum(f[3] == seq for f in own))
    assert {(r["request_id"], r["relay"]): tuple(r)[2:] for r in found} == wanted
    waiting = spark.read.parquet(f"{folder}/out/after/waiting").select("relay", "seq").collect()
    assert {tuple(r) for r in waiting} == {k for k, f in fates.items() if f[0] == "pending"}


@pytest.mark.parametrize("capacity, scope", [(1, "relay"), (4, "relay"), (2, "recipient"), (100, "relay")])
def test_a_compacted_log_replays_the_same(spark, capacity, scope):
    rows = random_log(23, steps=200)
    frames = frames_df(spark, rows + rows[10:30])
    small = messages.compact_log(frames, RelayReplay(frames))
    kept = {tuple(r)[:2] for r in small.collect()}
    names, idle = {}, set()
    _, fates = replay_model(parsed(rows), capacity=10**6)
    drains = {(relay, f[1]) for (relay, _), f in fates.items()}
    for e in parsed(rows):
        conn = e["relay"], e["conn_id"]
        if e["is_announce"] and not e["is_parcel"] and names.get(conn) == e["sender"] and (e["relay"], e["seq"]) not in drains:
            idle.add((e["relay"], e["seq"]))
        names[conn] = "" if e["kind"] == "open" else e["sender"] if e["is_announce"] else names.get(conn)
    assert idle and kept == {r[:2] for r in rows} - idle
    assert delivered(RelayReplay(small, capacity=capacity, scope=scope)) == delivered(RelayReplay(frames, capacity=capacity, scope=scope))
    assert messages.compact_log(small, RelayReplay(small)).count() == len(kept)


def copies_log():
    """Two relays that get copies of the same messages, made up."""
    one = ["+l", "l=bob", "+a", "a:ann>bob", "a:ann>cy", "a:ann>dee", "a:ann>zed", "a:ann>none", "-a"]
    two = ["+k", "k=cy", "-k", "+a", "a:ann>bob", "a:ann>cy", "a:ann>dee", "a:ann>zed", "+d", "d=dee", "+b", "b:bob>ann"]
    rows = script_rows(one, "r1") + script_rows(two, "r2")
    ids = {"bob": "m-bob", "cy": "m-cy", "dee": "m-dee", "zed": "m-zed", "ann": "m-ann"}
    out = []
    for relay, seq, ts, conn, kind, raw in rows:
        e = json.loads(raw) if raw else {}
        if "string" in e:
            e["id"] = ids.get(e.get("recipient"), "m-none")
        out.append((relay, seq, ts, conn, kind, json.dumps(e, indent=1) if raw else None))
    return out


def test_unreached_messages_go_where_their_recipients_connect(spark, tables):
    rows = copies_log()
    # The copies for cy wait on both relays; erin was online on r2 only, before her message came to r1.
    rows += [("r1", 50, BASE, "x", "frame", json.dumps({"sender": "ann", "recipient": "erin", "string": "a\nb", "id": "m-erin", "extra": [1]}, indent=2)),
             ("r2", 51, BASE, "y", "open", None), ("r2", 52, BASE, "y", "frame", '{"sender": "erin"}')]
    folder = tables(frames=rows)
    found = jobs.resend_unreached(spark, folder, f"{folder}/out").collect()
    assert [tuple(r)[:5] for r in found] == [("erin", "m-erin", "r2", BASE, 1)]
    assert "\n" not in found[0]["line"] and json.loads(found[0]["line"])["extra"] == [1] and json.loads(found[0]["line"])["string"] == "a\nb"
    assert {tuple(r) for r in spark.read.parquet(f"{folder}/out/nowhere").collect()} == {("zed", "m-zed")}
    assert [r["value"] for r in spark.read.text(f"{folder}/out/feeds/relay=r2").collect()] == [found[0]["line"]]


def test_conversations_have_each_message_once_and_in_order(spark):
    rows = copies_log() + [("r3", i, BASE + dt.timedelta(minutes=20 * (i // 2)), "c", "frame", json.dumps(
        {"sender": ("ann", "bob")[i % 2], "recipient": ("bob", "ann")[i % 2], "string": f"t{i}", "id": f"x{i % 40}"})) for i in range(1, 60)]
    replay = RelayReplay(frames_df(spark, rows))
    live, fates = replay_model(parsed(rows))
    groups = defaultdict(list)
    for e in parsed(rows):
        if e["is_parcel"] and e["sender"] and e["recipient"] and e["id"]:
            reached = any((r, s) == (e["relay"], e["seq"]) for r, s, _ in live) or fates.get((e["relay"], e["seq"]), ("",))[0] == "drained"
            groups[e["sender"], e["recipient"], e["id"]].append((e["ts"], e["relay"], e["seq"], e["string"], reached))
    pairs = defaultdict(list)
    for (sender, to, i), copies in groups.items():
        ts, _, _, text, _ = min(copies)
        pairs[min(sender, to), max(sender, to)].append((ts, i, sender, to, text, any(c[4] for c in copies)))
    wanted = {(*pair, k, sender, to, i, ts, text, None, got) for pair, own in pairs.items() for k, (ts, i, sender, to, text, got) in enumerate(sorted(own), 1)}
    found = [tuple(r) for r in messages.conversation_history(replay).collect()]
    assert len(found) == len(wanted) and set(found) == wanted


def test_reconciliation_finds_lost_and_unlogged_messages(spark, tables):
    rows = copies_log() + [("r1", 60, BASE, "l", "frame", json.dumps({"sender": "cy", "recipient": "bob", "string": "lost", "id": "m-lost"}))]
    got = lambda seq, url, e: ("listener", seq, url, BASE + dt.timedelta(seconds=seq), json.dumps(e))
    inbound = [got(1, "ws://one", {"recipient": "bob", "string": "text", "id": "m-bob"}), got(2, "ws://one/", {"recipient": "bob", "string": "text", "id": "m-bob"}),
               got(3, "ws://unknown/", {"string": "odd", "id": "m-odd"}), got(4, "ws://unknown/", {"string": "odd", "id": "m-odd"}), got(5, "ws://one/", {})]
    folder = tables(frames=rows, inbound=inbound + inbound[:1], relays=[("r1", "ws://one/", "x"), ("r2", "ws://two/", "x")])
    found = {tuple(r)[:3]: tuple(r)[3:6] for r in jobs.delivery_reconciliation(spark, folder).collect()}
    assert found == {("r1", "bob", "m-bob"): (1, 2, "unlogged"), ("r1", "bob", "m-lost"): (1, 0, "lost"), ("r2", "dee", "m-dee"): (1, 0, "lost"), ("r2", "bob", "m-bob"): (1, 0, "lost"),
                     (None, None, "m-odd"): (0, 2, "unlogged"), ("r1", "cy", "m-cy"): (1, 0, "lost"), ("r2", "ann", "m-ann"): (1, 0, "lost")}


def test_empty_tables(spark, tables):
    folder = tables(frames=[], outbox=[], relays=[], inbound=[])
    for job in (jobs.outbox_deliver, jobs.delivery_reconciliation, jobs.conversation_history, jobs.relay_log_compact, jobs.resend_unreached):
        assert job(spark, folder).agg(F.count("*")).first()[0] == 0
