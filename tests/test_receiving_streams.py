"""Receiving streams: an hour of memory over several files and a restart, and the latest files."""

import datetime as dt
import json

from relayflow.plans import receiver, streams
from relayflow.schemas import INBOUND
from relayflow.sources.versioned import VersionedTable


def test_late_recipients_lose_nothing(spark, tmp_path):
    start = dt.datetime(2026, 9, 7, 12)

    def add(rows):  # made-up messages: recipient, receipt, minutes after noon, id
        spark.createDataFrame(
            [(to, n, "ws://one", start + dt.timedelta(minutes=m), json.dumps({"sender": "x", "string": "hi", "id": i})) for to, n, m, i in rows],
            INBOUND).coalesce(1).write.mode("append").parquet(str(tmp_path / "inbound.parquet"))

    out = str(tmp_path / "out")
    add([("ann", 1, 0, "a"), ("ann", 2, 30, "a"), ("ann", 3, 300, "b")])
    streams.stream_dedup_horizon(spark, str(tmp_path), out)
    add([("bob", 1, 0, "a"), ("bob", 2, 1, "a"), ("ann", 4, 310, "b"), ("ann", 5, 5, "late")])
    got = sorted((r["recipient"], r["id"], (r["recv_ts"] - start).seconds // 60) for r in streams.stream_dedup_horizon(spark, str(tmp_path), out).collect())
    assert got == [("ann", "a", 0), ("ann", "b", 300), ("ann", "late", 5), ("bob", "a", 0)]


def test_every_message_of_the_inbox_appears(spark, sf0001):
    got = {(r["recipient"], r["id"]) for r in streams.stream_dedup_horizon(spark, sf0001).collect()}
    assert got == {(r["recipient"], r["id"]) for r in receiver.receiver_inbox(spark, sf0001).collect()}


def test_inbox_stream_keeps_latest_files(spark, sf0001, tmp_path):
    out = str(tmp_path / "inbox")
    streams.receiver_inbox_stream(spark, sf0001, out)
    version = VersionedTable(spark, f"{out}/latest_files").read()
    attachments = spark.read.parquet(f"{out}/attachments").where("error is null").collect()
    latest = {}
    for r in sorted(attachments, key=lambda r: (r["recv_seq"], r["id"])):
        latest[r["recipient"], r["safe_name"]] = r["id"], bytes(r["content"])
    assert latest and {(r["recipient"], r["safe_name"]): (r["id"], bytes(r["content"])) for r in version.collect()} == latest
