import base64
import json

from oracles import safe_name
from relayflow.plans import outbox
from relayflow.sources import read_outbox, read_relays


def _requests(spark, data_dir):
    return {r.request_id: r for r in read_outbox(spark, data_dir).collect()}


def test_compose_envelopes(spark, sf001):
    reqs = _requests(spark, sf001)
    first = {r.request_id: r for r in outbox.compose_envelopes(spark, sf001).collect()}
    second = {r.request_id: r.id for r in outbox.compose_envelopes(spark, sf001).collect()}
    readable = {k for k, r in reqs.items() if not r.path or r.content is not None}
    assert set(first) == readable
    ids = [e.id for e in first.values() if e.id is not None]
    generated = [e.id for k, e in first.items() if e.id is not None and reqs[k].msg_id is None]
    assert len(set(generated)) == len(generated)
    assert all(second[k] == e.id for k, e in first.items())
    for k, e in first.items():
        r = reqs[k]
        assert e.string == (r.text if r.text else None)
        if r.path:
            assert base64.b64decode(e.file) == bytes(r.content) and e.filename == safe_name(r.path)
        assert e.has_payload == (e.string is not None or e.file is not None)
        assert (e.id is None) == (r.msg_id is None and not e.has_payload)
    assert ids


def test_url_problems(spark, sf001):
    reqs = _requests(spark, sf001)
    urls = {r.url: r.relay for r in read_relays(spark, sf001).collect()}
    got = {r.request_id: r for r in outbox.outbox_url_problems(spark, sf001).collect()}
    for k, r in reqs.items():
        named, empty, unknown, repeated = [], 0, [], 0
        for piece in r.urls.split(","):
            p = piece.strip(" ")
            if not p:
                empty += 1
                continue
            n = p.lower() if p.lower().endswith("/") else p.lower() + "/"
            if n not in urls:
                unknown.append(p)
            elif urls[n] in named:
                repeated += 1
            else:
                named.append(urls[n])
        if empty or unknown or repeated:
            g = got[k]
            assert (g.n_empty, g.n_unknown, g.n_repeated, g.n_relays, list(g.unknown)) == (
                empty, len(unknown), repeated, len(named), unknown)
        else:
            assert k not in got
