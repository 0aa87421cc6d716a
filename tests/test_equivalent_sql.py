import datetime as dt
import math
import os

import duckdb
import pytest

from relayflow.plans import outbox, receiver, relay

CASES = [
    ("log_duplicate_rows", relay.log_duplicate_rows, relay.LOG_DUPLICATE_ROWS_SQL, ["relay", "seq"]),
    ("clock_regressions", relay.clock_regressions, relay.CLOCK_REGRESSIONS_SQL, ["relay", "seq"]),
    ("connection_sessions", relay.connection_sessions, relay.CONNECTION_SESSIONS_SQL, ["relay", "conn_id"]),
    ("merge_relays", receiver.merge_relays, receiver.MERGE_RELAYS_SQL, ["recipient", "recv_seq"]),
    ("pack_files", outbox.pack_files, outbox.PACK_FILES_SQL, ["request_id"]),
    ("compose_envelopes", outbox.compose_envelopes, outbox.COMPOSE_ENVELOPES_SQL, ["request_id"]),
    ("replicate", outbox.replicate, outbox.REPLICATE_SQL, ["request_id", "relay"]),
    ("outbox_quarantine", outbox.outbox_quarantine, outbox.OUTBOX_QUARANTINE_SQL, ["request_id"]),
    ("outbox_url_problems", outbox.outbox_url_problems, outbox.OUTBOX_URL_PROBLEMS_SQL, ["request_id"]),
]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, list):
        return tuple(v)
    return v


def _duck(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("frames", "inbound", "outbox", "relays"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in row) for row in cur.fetchall()]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_job_equals_equivalent_sql(spark, sf001, name, job, sql, key):
    cols, expected = _duck(sf001, sql)
    got_df = job(spark, sf001)
    assert got_df.columns == cols
    got = [tuple(_norm(v) for v in r) for r in got_df.collect()]
    idx = [cols.index(k) for k in key]
    def order(rows):
        return sorted(rows, key=lambda r: tuple(str(r[i]) for i in idx))

    assert len(got) == len(expected)
    assert order(got) == order(expected)
