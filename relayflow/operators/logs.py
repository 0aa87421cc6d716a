"""Relay log ingestion: deduplication, envelope parsing and frame classes.

Every relay logs ``open``, ``frame`` and ``close`` rows; a row stored twice
shares its ``(relay, seq)`` with its copy.  Parsing is a narrow, per-row step,
so jobs parse first, project to the columns they need and only then drop
repeated rows: the deduplicating shuffle then carries the small projected rows
instead of whole JSON texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relayflow.functions.envelope import with_envelope
from relayflow.schemas import ENVELOPE_KEYS

ENVELOPE_COLUMNS = [
    "relay", "seq", "ts", "conn_id", "kind", "raw", *ENVELOPE_KEYS, "error", "is_parcel", "is_announce",
]

# Key columns routing needs; payloads (text, file) are joined back at the end.
EVENT_COLUMNS = [
    "relay", "seq", "ts", "conn_id", "kind", "sender", "recipient", "id", "error", "is_parcel", "is_announce",
    "has_text", "has_file",
]


def parse_frames(frames: DataFrame, keep_variant: bool = False) -> DataFrame:
    """Frames with the parsed envelope; no deduplication."""
    return with_envelope(frames, "raw", F.col("kind") == "frame", keep_variant=keep_variant)


def ingest_frames(frames: DataFrame) -> DataFrame:
    """Typed envelopes, one row per distinct ``(relay, seq)``, raw text kept."""
    return parse_frames(frames.dropDuplicates(["relay", "seq"])).select(*ENVELOPE_COLUMNS)


def frame_class(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "class",
        F.when(F.col("error").isNotNull(), "invalid")
        .when(F.col("is_parcel") & F.col("is_announce"), "both")
        .when(F.col("is_parcel"), "parcel")
        .when(F.col("is_announce"), "announce")
        .otherwise("neither"),
    )


def classify_frames(frames: DataFrame) -> DataFrame:
    """Frames per relay and class: invalid, both, parcel, announce, neither."""
    parsed = frame_class(parse_frames(frames.where(F.col("kind") == "frame")))
    slim = parsed.select("relay", "seq", "class").dropDuplicates(["relay", "seq"])
    return slim.groupBy("relay", "class").agg(F.count(F.lit(1)).alias("n_frames"))


def frame_quarantine(frames: DataFrame) -> DataFrame:
    """Every frame that cannot be routed, with its reason code."""
    parsed = parse_frames(frames.where(F.col("kind") == "frame"))
    bad = parsed.where(F.col("error").isNotNull()).select(
        "relay", "seq", "conn_id", "raw", F.col("error").alias("reason"), "ts"
    )
    return bad.dropDuplicates(["relay", "seq"])


def malformed_frame_report(frames: DataFrame) -> DataFrame:
    """Daily invalid-frame counts per relay and reason."""
    bad = frame_quarantine(frames)
    return bad.groupBy("relay", F.to_date("ts").alias("day"), "reason").agg(
        F.count(F.lit(1)).alias("n_frames"), F.countDistinct("conn_id").alias("n_conns")
    )


def unknown_keys_report(frames: DataFrame) -> DataFrame:
    """Keys outside the six known ones that valid frames carry."""
    parsed = parse_frames(frames.where(F.col("kind") == "frame"), keep_variant=True)
    valid = parsed.where(F.col("error").isNull())
    keys = valid.select(
        "relay", "seq", F.map_keys(F.try_variant_get(F.col("_v"), "$", "map<string,variant>")).alias("keys")
    )
    keys = keys.select("relay", "seq", F.filter("keys", lambda k: ~k.isin(*ENVELOPE_KEYS)).alias("keys"))
    keys = keys.where(F.size("keys") > 0).dropDuplicates(["relay", "seq"])
    exploded = keys.select("relay", F.explode("keys").alias("key_name"))
    return exploded.groupBy("key_name").agg(
        F.count(F.lit(1)).alias("n_frames"), F.countDistinct("relay").alias("n_relays")
    )


def log_duplicate_rows(frames: DataFrame) -> DataFrame:
    """Log positions stored more than once, and whether the copies agree.

    The first aggregation moves only the keys; whole rows are fetched back
    just for the rare repeated positions.
    """
    repeated = (
        frames.groupBy("relay", "seq").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    )
    rows = frames.join(repeated, ["relay", "seq"], "left_semi")
    whole = F.struct(*[F.col(c) for c in frames.columns])
    agg = rows.groupBy("relay", "seq").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(whole).alias("_lo"),
        F.max(whole).alias("_hi"),
        F.min("kind").alias("_kind"),
    )
    same = F.col("_lo").eqNullSafe(F.col("_hi"))
    return agg.select(
        "relay", "seq", "copies", same.alias("same"), F.when(same, F.col("_kind")).alias("kind")
    )
