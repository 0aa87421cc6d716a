"""Report jobs over the relay log, each a thin wrapper around the replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relayflow.operators import graph, models, reports
from relayflow.operators.replay import RelayReplay
from relayflow.sources import read_frames

# The bot account whose messages are traced end to end.
TRACED_SENDER = "deploy-bot@ci-01.build.example"


def _replay(spark: SparkSession, data_dir: str) -> RelayReplay:
    return RelayReplay(read_frames(spark, data_dir))


def delivery_wait_times(spark, data_dir):
    return reports.delivery_wait_times(_replay(spark, data_dir))


def wait_time_quantiles(spark, data_dir):
    return reports.wait_time_quantiles(_replay(spark, data_dir))


def lost_messages_by_recipient(spark, data_dir):
    return reports.lost_messages_by_recipient(_replay(spark, data_dir))


def backlog_depth_timeline(spark, data_dir):
    return reports.backlog_depth_timeline(_replay(spark, data_dir))


def peak_backlog_hourly(spark, data_dir):
    return reports.peak_backlog_hourly(_replay(spark, data_dir))


def fanout_deliveries(spark, data_dir):
    return reports.fanout_deliveries(_replay(spark, data_dir))


def unnamed_connection_leaks(spark, data_dir):
    return reports.unnamed_connection_leaks(_replay(spark, data_dir))


def name_switches(spark, data_dir):
    return reports.name_switches(_replay(spark, data_dir))


def sender_name_mismatch(spark, data_dir):
    return reports.sender_name_mismatch(_replay(spark, data_dir))


def id_conflicts(spark, data_dir):
    return reports.id_conflicts(_replay(spark, data_dir))


def cross_relay_copies(spark, data_dir):
    return reports.cross_relay_copies(_replay(spark, data_dir))


def oneshot_poll_results(spark, data_dir):
    return reports.oneshot_poll_results(_replay(spark, data_dir))


def listener_receipts(spark, data_dir):
    return reports.listener_receipts(_replay(spark, data_dir))


def unsafe_filenames(spark, data_dir):
    return reports.unsafe_filenames(_replay(spark, data_dir))


def session_durations(spark, data_dir):
    return reports.session_durations(_replay(spark, data_dir))


def reconnect_gaps(spark, data_dir):
    return reports.reconnect_gaps(_replay(spark, data_dir))


def keepalive_gaps(spark, data_dir):
    return reports.keepalive_gaps(_replay(spark, data_dir))


def presence_intervals(spark, data_dir):
    return reports.presence_intervals(_replay(spark, data_dir))


def relay_daily_health(spark, data_dir):
    return reports.relay_daily_health(_replay(spark, data_dir))


def user_daily_activity(spark, data_dir):
    return reports.user_daily_activity(_replay(spark, data_dir))


def message_trace(spark, data_dir, sender: str = TRACED_SENDER):
    return reports.message_trace(_replay(spark, data_dir), sender)


def near_miss_recipients(spark, data_dir):
    return reports.near_miss_recipients(_replay(spark, data_dir))


def top_recipients(spark, data_dir):
    return reports.top_recipients(_replay(spark, data_dir))


def top_sender_pairs(spark, data_dir):
    return reports.top_sender_pairs(_replay(spark, data_dir))


def distinct_names_approx(spark, data_dir):
    return reports.distinct_names_approx(_replay(spark, data_dir))


def heavy_senders_approx(spark, data_dir):
    return reports.heavy_senders(_replay(spark, data_dir))


def contact_components(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _replay(spark, data_dir).parcels
    pairs = p.where(
        F.col("sender").isNotNull() & F.col("recipient").isNotNull()
        & (F.col("sender") != "") & (F.col("recipient") != "") & (F.col("sender") != F.col("recipient"))
    ).select(F.col("sender").alias("src"), F.col("recipient").alias("dst"))
    return graph.connected_components(pairs)


# Messages sent before this moment train the fate model; later ones are scored.
FATE_CUTOFF = "2026-09-12 00:00:00"


def fate_predictor(spark: SparkSession, data_dir: str, cutoff: str = FATE_CUTOFF) -> DataFrame:
    return models.fate_predictor(_replay(spark, data_dir), F.to_timestamp(F.lit(cutoff)))


def sender_behavior_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.sender_clusters(_replay(spark, data_dir))


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.traffic_forecast(_replay(spark, data_dir))
