"""A plain-Python, one-frame-at-a-time model of a relay, used as the test oracle.

It applies the relay's rules literally: route a message to every open
connection holding its recipient's name, else queue it and evict the oldest
over capacity, then rename the sending connection and hand it the waiting
messages addressed to its new name.
"""

from __future__ import annotations

from collections import defaultdict


def replay_model(envelopes, capacity=100, scope="relay"):
    """``envelopes``: dicts with relay, seq, conn_id, kind, error, sender,
    recipient, is_parcel, is_announce (one per distinct (relay, seq)).

    Returns (live, fates) where live is a set of (relay, seq, conn_id) and
    fates maps (relay, seq) -> (fate, drain_seq, drain_conn, evict_seq).
    """
    by_relay = defaultdict(list)
    for e in envelopes:
        by_relay[e["relay"]].append(e)
    live = set()
    fates = {}
    for relay, rows in by_relay.items():
        rows.sort(key=lambda e: e["seq"])
        names = {}
        queues = defaultdict(list)  # scope key -> [(seq, recipient)]
        for e in rows:
            s, c = e["seq"], e["conn_id"]
            if e["kind"] == "open":
                names[c] = ""
                continue
            if e["kind"] == "close":
                names.pop(c, None)
                continue
            if e["error"] is not None:
                continue
            if e["is_parcel"]:
                r = e["recipient"]
                targets = [k for k, n in names.items() if r is not None and n == r]
                for k in targets:
                    live.add((relay, s, k))
                if not targets:
                    key = relay if scope == "relay" else (relay, r)
                    q = queues[key]
                    q.append((s, r))
                    fates[(relay, s)] = ("pending", None, None, None)
                    while len(q) > capacity:
                        old, _ = q.pop(0)
                        fates[(relay, old)] = ("evicted", None, None, s)
            if e["is_announce"]:
                name = e["sender"]
                names[c] = name
                key = relay if scope == "relay" else (relay, name)
                q = queues.get(key, [])
                keep = []
                for (ps, pr) in q:
                    if pr is not None and pr == name:
                        fates[(relay, ps)] = ("drained", s, c, None)
                    else:
                        keep.append((ps, pr))
                if key in queues:
                    queues[key] = keep
    return live, fates
