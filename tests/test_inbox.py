import hashlib

from oracles import receiver_inbox, safe_name, strict_b64
from relayflow.plans import receiver
from relayflow.sources import read_inbound


def _expected(spark, data_dir):
    return receiver_inbox([r.asDict() for r in read_inbound(spark, data_dir).collect()])


def test_texts_attachments_and_latest_files(spark, sf001):
    exp = _expected(spark, sf001)
    texts = {(t.recipient, t.id): t for t in receiver.extract_text(spark, sf001).collect()}
    assert set(texts) == {k for k, (_, f) in exp.items() if f["string"] is not None}
    for k, t in texts.items():
        assert t.text == exp[k][1]["string"] and t.n_chars == len(t.text)
    atts = {(a.recipient, a.id): a for a in receiver.extract_attachments(spark, sf001).collect()}
    with_file = {k: v for k, v in exp.items() if v[1]["file"] is not None and v[1]["filename"] is not None}
    assert set(atts) == set(with_file)
    latest = {}
    for k, (r, f) in with_file.items():
        a = atts[k]
        content = strict_b64(f["file"])
        assert a.safe_name == safe_name(f["filename"])
        assert (None if a.content is None else bytes(a.content)) == content
        assert (a.error is None) == (content is not None and a.safe_name != "")
        if a.error is None:
            lk = (k[0], a.safe_name)
            if lk not in latest or r["recv_seq"] > latest[lk][0]:
                latest[lk] = (r["recv_seq"], content, latest.get(lk, (0, 0, 0))[2] + 1)
            else:
                latest[lk] = (latest[lk][0], latest[lk][1], latest[lk][2] + 1)
    got = {(x.recipient, x.safe_name): x for x in receiver.latest_files(spark, sf001).collect()}
    assert set(got) == set(latest)
    for k, (seq, content, versions) in latest.items():
        assert got[k].recv_seq == seq and bytes(got[k].content) == content and got[k].versions == versions


def test_dedup_messages_counts(spark, sf001):
    rows = {(r.recipient, r.id): r for r in receiver.dedup_messages(spark, sf001).collect()}
    exp = _expected(spark, sf001)
    assert set(rows) == set(exp)
    for k, (r, _) in exp.items():
        assert rows[k].first_seq == r["recv_seq"]
        assert rows[k].n_copies >= 1 and 0 <= rows[k].n_relays <= rows[k].n_copies


def test_first_copies_of_odd_rows(spark):
    """Made-up rows: stored twice, without a recipient, invalid, and later copies with other content."""
    import datetime as dt

    from relayflow import schemas
    from relayflow.operators import inbox as ib

    at = dt.datetime(2026, 9, 7)
    raws = [
        ("ann", 3, '{"id": "a", "string": "late"}'), ("ann", 1, '{"id": "a", "string": "first", "file": "eA==", "filename": "f"}'),
        ("ann", 1, '{"id": "a", "string": "first", "file": "eA==", "filename": "f"}'), (None, 5, '{"id": "a", "string": "nobody"}'),
        ("ann", 7, '{"id": "b", "string"'), ("ann", 7, '{"id": "b", "string"'), ("ann", 8, "{}"), ("bob", 9, None), ("bob", 2, '{"id": ""}'),
    ]
    values = {"url": "u", "recv_ts": at}
    rows = [tuple({"recipient": r, "recv_seq": n, "raw": raw, **values}[c] for c in schemas.TABLES["inbound"].fieldNames()) for r, n, raw in raws]
    inbound = spark.createDataFrame(rows, schemas.TABLES["inbound"])
    texts = {(r.recipient, r.id, r.recv_seq, r.string, r.has_file) for r in ib.inbox(inbound, ib.TEXT_FIELDS).collect()}
    assert texts == {("ann", "a", 1, "first", True), (None, "a", 5, "nobody", False), ("bob", "", 2, None, False)}
    assert sorted((r.recipient, r.recv_seq, r.error) for r in ib.invalid_rows(inbound).collect()) == [("ann", 7, "not_json"), ("bob", 9, "empty")]
    assert ib.inbox(inbound.limit(0)).count() == 0
