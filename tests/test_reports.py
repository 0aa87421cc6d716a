"""Reports checked against plain-Python computations over the replay model."""

from collections import Counter, defaultdict

import pytest

from relay_model import replay_model
from relayflow.operators import logs
from relayflow.plans import relay, reports
from relayflow.sources import read_frames


@pytest.fixture(scope="module")
def model(spark, sf001):
    env = [r.asDict() for r in logs.ingest_frames(read_frames(spark, sf001)).collect()]
    live, fates = replay_model(env, 100, "relay")
    return env, live, fates


def test_parcel_fates(spark, sf001, model):
    env, live, fates = model
    per = Counter((r, s) for (r, s, _) in live)
    got = {(r.relay, r.seq): (r.fate, r.n_receivers) for r in relay.parcel_fates(spark, sf001).collect()}
    exp = {}
    for e in env:
        if e["is_parcel"]:
            k = (e["relay"], e["seq"])
            fate = "live" if per[k] else fates[k][0]
            exp[k] = (fate, per[k] if fate == "live" else int(fate == "drained"))
    assert got == exp


def test_backlog_depth_timeline(spark, sf001, model):
    _, _, fates = model
    events = defaultdict(lambda: [0, 0, 0])
    for (rl, s), (f, ds, _, es) in fates.items():
        events[(rl, s)][0] += 1
        if f == "evicted":
            events[(rl, es)][1] += 1
        if f == "drained":
            events[(rl, ds)][2] += 1
    got = {(r.relay, r.seq): r for r in reports.backlog_depth_timeline(spark, sf001).collect()}
    assert set(got) == set(events)
    for (rl, s), (q, e, d) in events.items():
        depth = sum(
            1 for (r2, s2), (_, ds, _, es) in fates.items()
            if r2 == rl and s2 <= s and not (ds is not None and ds <= s) and not (es is not None and es <= s)
        )
        g = got[(rl, s)]
        assert (g.queued, g.evicted, g.drained, g.depth) == (q, e, d, depth)
        assert g.depth <= 100


def test_oneshot_poll_results(spark, sf001, model):
    env = model[0]
    conns = defaultdict(list)
    for e in env:
        if e["kind"] == "frame":
            conns[(e["relay"], e["conn_id"])].append(e)
    by_conn = defaultdict(list)
    for r in relay.delivery_log(spark, sf001).collect():
        by_conn[(r.relay, r.conn_id)].append(r)
    got = {(r.relay, r.conn_id): r for r in reports.oneshot_poll_results(spark, sf001).collect()}
    expected = 0
    for k, frames in conns.items():
        if len(frames) != 1 or frames[0]["error"] is not None or frames[0]["sender"] is None:
            continue
        expected += 1
        fs = frames[0]["seq"]
        ds = by_conn.get(k, [])
        collected = sorted((x for x in ds if x.via == "backlog" and x.deliver_seq == fs), key=lambda x: x.seq)
        g = got[k]
        assert (g.sender, g.frame_seq, g.n_collected, list(g.collected_ids)) == (
            frames[0]["sender"], fs, len(collected), [x.id for x in collected])
        assert g.n_early == sum(1 for x in ds if x.deliver_seq < fs)
        assert g.n_missed == sum(1 for x in ds if x.via == "live" and x.seq > fs)
    assert expected == len(got)


def test_top_recipients(spark, sf001, model):
    env = model[0]
    counts = defaultdict(Counter)
    for e in env:
        if e["is_parcel"] and e["recipient"]:
            counts[e["relay"]][e["recipient"]] += 1
    rows = reports.top_recipients(spark, sf001).collect()
    for rl, c in counts.items():
        exp = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
        got = sorted((r.rank, r.recipient, r.n_parcels) for r in rows if r.relay == rl)
        assert [(g[1], g[2]) for g in got] == exp


def test_session_durations_and_daily_health(spark, sf001, model):
    import math

    env, live, fates = model
    conns = defaultdict(dict)
    for e in env:
        c = conns[(e["relay"], e["conn_id"])]
        if e["kind"] in ("open", "close"):
            c[e["kind"]] = e["ts"]
        elif e["kind"] == "frame":
            c["frames"] = c.get("frames", 0) + 1
    groups = defaultdict(list)
    for (r, _), c in conns.items():
        if "close" in c and "open" in c:
            kind = "short" if c.get("frames", 0) <= 1 else "long"
            groups[(r, c["open"].date(), kind)].append((c["close"] - c["open"]).total_seconds())
    got = {(x.relay, x.day, x.kind): x for x in reports.session_durations(spark, sf001).collect()}
    assert set(got) == set(groups)
    for k, v in groups.items():
        v.sort()
        g = got[k]
        assert g.n_conns == len(v) and g.median_s == pytest.approx(v[math.ceil(len(v) / 2) - 1])
        assert g.total_s == pytest.approx(sum(v)) and g.max_s == pytest.approx(max(v))

    per = Counter((r, s) for (r, s, _) in live)
    health, names = defaultdict(Counter), defaultdict(set)
    for e in env:
        k = (e["relay"], e["ts"].date())
        health[k]["n_conns"] += e["kind"] == "open"
        health[k]["n_frames"] += e["kind"] == "frame"
        health[k]["n_invalid"] += e["error"] is not None
        if e["is_announce"]:
            names[k].add(e["sender"])
        if e["is_parcel"]:
            health[k]["n_parcels"] += 1
            key = (e["relay"], e["seq"])
            health[k]["n_" + ("live" if per[key] else fates[key][0])] += 1
    rows = {(x.relay, x.day): x for x in reports.relay_daily_health(spark, sf001).collect()}
    assert set(rows) == set(health)
    for k, c in health.items():
        for col in ("n_conns", "n_frames", "n_invalid", "n_parcels", "n_live", "n_drained", "n_evicted", "n_pending"):
            assert getattr(rows[k], col) == c[col]
        assert rows[k].n_names == len(names[k])


def test_presence_intervals_are_merged_spans(spark, sf001):
    big = 2**63 - 1
    spans = defaultdict(list)
    for (r, _, n, lo, hi) in relay.identity_intervals(spark, sf001).collect():
        if n != "":
            spans[(r, n)].append((lo, big if hi is None else hi))
    expected = set()
    for (r, n), v in spans.items():
        v.sort()
        cur = None
        for lo, hi in v:
            if cur and lo <= cur[1]:
                cur = [cur[0], max(cur[1], hi), cur[2] + 1]
            else:
                if cur:
                    expected.add((r, n, cur[0], None if cur[1] == big else cur[1], cur[2]))
                cur = [lo, hi, 1]
        expected.add((r, n, cur[0], None if cur[1] == big else cur[1], cur[2]))
    assert {tuple(x) for x in reports.presence_intervals(spark, sf001).collect()} == expected


def test_listener_receipts_and_keepalive_gaps(spark, sf001, model):
    import datetime as dt

    env = model[0]
    acc = defaultdict(lambda: {"n": 0, "noid": 0, "ids": set(), "withid": 0, "relays": set()})
    for x in relay.delivery_log(spark, sf001).collect():
        c = acc[x.recipient]
        c["n"] += 1
        c["relays"].add(x.relay)
        if x.id is None:
            c["noid"] += 1
        else:
            c["ids"].add(x.id)
            c["withid"] += 1
    got = {x.recipient: (x.n_deliveries, x.n_no_id, x.n_distinct, x.n_suppressed, x.n_relays)
           for x in reports.listener_receipts(spark, sf001).collect()}
    assert got == {k: (c["n"], c["noid"], len(c["ids"]), c["withid"] - len(c["ids"]), len(c["relays"]))
                   for k, c in acc.items()}
    ann = defaultdict(list)
    for e in env:
        if e["is_announce"]:
            ann[(e["relay"], e["conn_id"])].append(e)
    expected = set()
    for (r, c), v in ann.items():
        v.sort(key=lambda e: e["seq"])
        for a, b in zip(v, v[1:]):
            gap = (b["ts"] - a["ts"]) // dt.timedelta(microseconds=1)
            if gap > 40_000_000:
                expected.add((r, c, a["seq"], b["seq"], b["sender"], gap))
    assert {tuple(x) for x in reports.keepalive_gaps(spark, sf001).collect()} == expected
