"""Jobs that follow messages over all relays, and jobs that go on from a replayed log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relayflow.functions.envelope import with_envelope
from relayflow.operators import inbox, messages, outbox, sending
from relayflow.operators.replay import RelayReplay, RelayState
from relayflow.session import new_output_dir, stored
from relayflow.sources import read_frames, read_inbound, read_outbox, read_relays


def outbox_deliver(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Send all queued requests through the relays as their logs leave them, and say what became of each.

    The log is replayed once; only its final state is kept (``state``), and the sends are replayed from there.
    Also written: the ``deliveries`` that they cause, the ``results`` returned and the relays' state afterwards
    (``after``), whose ``waiting`` table has the messages left waiting.
    """
    out = out_dir or new_output_dir(spark, "outbox-deliver")
    log = RelayReplay(read_frames(spark, data_dir), keep_raw=False)
    log.state_at().save(f"{out}/state")
    requests = read_outbox(spark, data_dir)
    times = requests.groupBy("request_id").agg(F.min("submitted_at").alias("submitted_at"))
    sends = outbox.outbox_send(requests, read_relays(spark, data_dir)).select("request_id", "relay", "raw").join(times, "request_id")
    last = log.events.groupBy("relay").agg(F.max("seq").alias("last_seq"))
    frames = stored(sending.sending_frames(sends, last), "frames", out)
    replay = RelayReplay(frames.drop("request_id"), start=RelayState.load(spark, f"{out}/state"), keep_raw=False)
    stored(replay.deliveries, "deliveries", out)
    replay.state_at().save(f"{out}/after")
    return stored(sending.send_results(frames, replay), "results", out)


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages handed over by relays against those that receiving clients logged."""
    replay = RelayReplay(read_frames(spark, data_dir))
    sent = replay.parcels.where("id is not null").select("relay", "seq", "recipient", "id")
    delivered = replay.delivery_keys.join(sent, ["relay", "seq"]).select("relay", "recipient", "id", F.col("deliver_ts").alias("ts"))
    merged = inbox.merge_relays(read_inbound(spark, data_dir), read_relays(spark, data_dir)).select("relay", "recv_ts", "raw")
    received = with_envelope(merged, "raw", prefix="env_").where("error is null and env_id is not null").select(
        "relay", F.col("env_recipient").alias("recipient"), F.col("env_id").alias("id"), F.col("recv_ts").alias("ts"))
    return messages.reconcile_deliveries(delivered, received)


def conversation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two-way message history of every pair of names."""
    return messages.conversation_history(RelayReplay(read_frames(spark, data_dir)))


def relay_log_compact(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the relay log without keep-alives that change nothing, as ``frames.parquet`` under ``out_dir``."""
    frames = read_frames(spark, data_dir)
    return stored(messages.compact_log(frames, RelayReplay(frames)), "frames.parquet", out_dir)


def resend_unreached(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Messages that reached nobody, for the relays where their recipients connect.

    Writes the messages (``messages``), one JSON-lines feed for each relay (``feeds``) and those with nowhere to go (``nowhere``).
    """
    out = out_dir or new_output_dir(spark, "resend")
    replay = RelayReplay(read_frames(spark, data_dir))
    again, nowhere = messages.resend_unreached(replay, stored(messages.unreached_messages(replay), "unreached", out))
    again = stored(again, "messages", out)
    again.select("relay", "line").write.partitionBy("relay").text(f"{out}/feeds")
    stored(nowhere, "nowhere", out)
    return again
