"""Update jobs after rows for an old hour or day arrive late."""

import datetime as dt
import re

from frames_builder import frames_df, random_log, script_rows
from relayflow.plans import relay, upserts

# A made-up log of two hours: b is away when ann first writes, and a's close comes late.
SCRIPT = ["+a", "a=ann", "a:ann>bob", "+b", "b=bob", "a:ann>bob", "-a", "+c", "c=cat", "c:cat>bob", "-b"]
LATE = (2, 5, 7)


def written(spark, tmp_path, name, rows):
    folder = str(tmp_path / name)
    frames_df(spark, rows).write.parquet(f"{folder}/frames.parquet")
    return folder


def log(spark, tmp_path):
    rows = [(r, s, ts + dt.timedelta(hours=s // 8), *rest) for r, s, ts, *rest in script_rows(SCRIPT)]
    return (written(spark, tmp_path, "early", [r for r in rows if r[1] not in LATE]), written(spark, tmp_path, "all", rows))


def test_sessions_take_late_rows(spark, tmp_path):
    early, whole = log(spark, tmp_path)
    out = str(tmp_path / "out")
    before = {r["conn_id"]: r for r in upserts.sessions_upsert(spark, early, out).collect()}
    assert before["a"]["close_seq"] is None and before["a"]["n_frames"] == 2
    after = {r["conn_id"]: r.asDict() for r in upserts.sessions_upsert(spark, whole, out).collect()}
    assert after == {r["conn_id"]: r.asDict() for r in upserts.sessions_upsert(spark, whole, str(tmp_path / "new")).collect()}
    assert {c: (r["open_seq"], r["close_seq"], r["n_frames"]) for c, r in after.items()} == {
        "a": (1, 7, 3), "b": (4, 11, 1), "c": (8, None, 2)}


def test_replayed_deliveries_take_late_rows(spark, tmp_path):
    early, whole = log(spark, tmp_path)
    out = str(tmp_path / "out")
    columns = ["relay", "seq", "conn_id", "via"]
    upserts.relay_log_incremental(spark, early, out)
    after = sorted(map(tuple, upserts.relay_log_incremental(spark, whole, out).select(columns).collect()))
    assert after and after == sorted(map(tuple, relay.delivery_log(spark, whole).select(columns).collect()))


def test_late_rows_replay_only_what_follows_them(spark, tmp_path, monkeypatch):
    replayed = []

    class Counted(upserts.RelayReplay):
        def __init__(self, frames, **options):
            replayed.append(frames.count())
            super().__init__(frames, **options)

    monkeypatch.setattr(upserts, "RelayReplay", Counted)
    rows = [(r, s, ts + dt.timedelta(days=s // 60), *rest) for r, s, ts, *rest in random_log(31, steps=170)]
    late = {("r1", 150), ("r1", 151), ("r2", 165)}
    early = written(spark, tmp_path, "early", [r for r in rows if r[:2] not in late] + rows[:9])
    whole = written(spark, tmp_path, "all", rows + rows[:9])
    out = str(tmp_path / "out")
    columns = ["relay", "seq", "deliver_seq", "conn_id", "via", "id"]
    for folder in (early, whole):
        found = sorted(map(tuple, upserts.relay_log_incremental(spark, folder, out).select(columns).collect()))
        assert found == sorted(map(tuple, relay.delivery_log(spark, folder).select(columns).collect()))
    assert len(replayed) == 4 and replayed[:2] == [118, 120] and replayed[3] < 50
    sessions = upserts.VersionedTable(spark, f"{out}/sessions").read()
    assert sorted(map(str, sessions.collect())) == sorted(map(str, upserts._session_rows(frames_df(spark, rows)).collect()))


def test_no_relay_is_replayed_by_one_task(spark, tmp_path, monkeypatch):
    """The rows to replay are not dealt by relay alone, also where Spark does not know that a table is small."""
    plans = []

    class Seen(upserts.RelayReplay):
        def __init__(self, frames, **options):
            plans.append(frames._jdf.queryExecution().executedPlan().toString())
            super().__init__(frames, **options)

    monkeypatch.setattr(upserts, "RelayReplay", Seen)
    _, whole = log(spark, tmp_path)
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        upserts.relay_log_incremental(spark, whole, str(tmp_path / "out"))
    finally:
        spark.conf.set(threshold, before)
    assert plans and not any(re.search(r"hashpartitioning\(relay#\d+, \d+", plan) for plan in plans)
