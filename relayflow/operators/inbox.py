"""Receiving clients: merging relay feeds, deduplicated inboxes, texts and files.

A receiving client listens on several relays and keeps the first copy of each
message id; copies without an id (including the ``{}`` end-of-batch markers)
are dropped.  Texts are shown as received; files are decoded and saved under a
cleaned name, a later file replacing an earlier one of the same name.

Deduplication is an aggregation keyed by ``(recipient, id)`` that keeps the
copy with the lowest receiving sequence; Spark combines copies map-side before
the shuffle, so a message that arrives from every relay moves once per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relayflow.functions.codec import decode_base64_strict
from relayflow.functions.envelope import with_envelope
from relayflow.functions.text import count_casefolded, normalize_url, safe_name


def distinct_inbound(inbound: DataFrame) -> DataFrame:
    """One row per ``(recipient, recv_seq)``; stored copies are exact."""
    return inbound.dropDuplicates(["recipient", "recv_seq"])


def merge_relays(inbound: DataFrame, relays: DataFrame) -> DataFrame:
    """Receiving log keyed by relay: ``relay`` from the row's normalised URL, NULL if unknown.

    ``relays`` is the small dimension of known relays; Spark broadcasts it
    when its measured size is under the broadcast threshold.
    """
    known = relays.select(F.col("url").alias("_known_url"), F.col("relay"))
    rows = distinct_inbound(inbound).withColumn("_norm", normalize_url(F.col("url")))
    return rows.join(known, F.col("_norm") == F.col("_known_url"), "left").select(
        "recipient", "recv_seq", "relay", "url", "recv_ts", "raw"
    )


def parsed_inbound(inbound: DataFrame) -> DataFrame:
    """Distinct receiving-log rows with the parsed envelope (validity as for relay frames)."""
    parsed = with_envelope(distinct_inbound(inbound), "raw", prefix="env_")
    return parsed.select(
        *inbound.columns, "error", "is_parcel", "is_announce",
        *[F.col(f"env_{k}").alias(k) for k in ("sender", "id", "string", "file", "filename")],
        F.col("env_recipient").alias("addressed_to"),
    )


def invalid_rows(inbound: DataFrame) -> DataFrame:
    """Rows without a valid envelope, once each: recipient, recv_seq, url, raw and the reason as ``error``."""
    rows = with_envelope(inbound, "raw", prefix="env_")
    invalid = F.struct("error", "url", F.when(F.col("error").isNotNull(), F.col("raw")).alias("raw"))
    # Only invalid texts are moved; filtered any earlier, each text would be parsed once more.
    return rows.groupBy("recipient", "recv_seq").agg(F.max(invalid).alias("k")).where("k.error is not null").select(
        "recipient", "recv_seq", "k.url", "k.raw", "k.error")


TEXT_FIELDS = ("sender", "string")
FILE_FIELDS = ("sender", "file", "filename")


def inbox(inbound: DataFrame, fields: tuple[str, ...] = ("sender", "string", "file", "filename")) -> DataFrame:
    """Each recipient's first copy of every message id, with the wanted ``fields`` of its envelope.

    Only these fields are moved, and once: a query on texts never carries files.
    Rows stored twice need no step of their own, as the first copy is one row
    either way.  Among different rows of one sequence, a hash of the text decides.

    Columns: recipient, id, recv_seq, url, recv_ts, has_text, has_file and ``fields``.
    """
    rows = with_envelope(inbound, "raw", prefix="env_")
    kept = {
        "url": F.col("url"), "recv_ts": F.col("recv_ts"), "has_text": F.col("env_string").isNotNull(),
        "has_file": F.col("env_file").isNotNull() & F.col("env_filename").isNotNull(),
        **{k: F.col(f"env_{k}") for k in fields},
    }
    copy = F.struct("recv_seq", F.xxhash64("raw").alias("tie"), "env_id", *[c.alias(k) for k, c in kept.items()])
    first = rows.groupBy("recipient", F.col("env_id").alias("id")).agg(F.min(copy).alias("k"))
    # Invalid rows have no id.  Dropped any earlier, each text would be parsed once more for the filter.
    return first.where("k.env_id is not null").select("recipient", "id", "k.recv_seq", *[F.col(f"k.{k}") for k in kept])


INBOX_COLUMNS = ["recipient", "id", "recv_seq", "url", "recv_ts", "sender", "has_text", "has_file"]


def extract_text(messages: DataFrame) -> DataFrame:
    """Text messages, once per (recipient, id), exactly as received."""
    return messages.where(F.col("string").isNotNull()).select(
        "recipient", "id", "recv_seq", "sender", F.col("string").alias("text"),
        F.char_length("string").cast("int").alias("n_chars"),
    )


def extract_attachments(messages: DataFrame) -> DataFrame:
    """Decoded files with cleaned names; ``error`` marks those that cannot be saved."""
    files = messages.where(F.col("file").isNotNull() & F.col("filename").isNotNull())
    name = safe_name(F.col("filename"))
    content = decode_base64_strict(F.col("file"))
    staged = files.select(
        "recipient", "id", "recv_seq", "sender", "filename", name.alias("safe_name"), content.alias("content")
    )
    return staged.select(
        "recipient", "id", "recv_seq", "filename", "safe_name", "content",
        F.length("content").cast("long").alias("n_bytes"),
        F.when(F.col("safe_name") == "", F.lit("empty_name"))
        .when(F.col("content").isNull(), F.lit("bad_base64")).alias("error"),
        "sender",
    )


def latest_files(attachments: DataFrame) -> DataFrame:
    """Per (recipient, safe_name), the last error-free file received; errors replace nothing.

    ``recv_seq`` orders receipt; it may be a struct for composite orders.
    """
    good = attachments.where(F.col("error").isNull())
    agg = good.groupBy("recipient", "safe_name").agg(
        F.max(F.struct("recv_seq", "id", "content", "n_bytes")).alias("k"),
        F.count(F.lit(1)).alias("versions"),
    )
    return agg.select(
        "recipient", "safe_name", F.col("k.id").alias("id"), F.col("k.recv_seq").alias("recv_seq"),
        F.col("k.content").alias("content"), F.col("k.n_bytes").alias("n_bytes"), "versions",
    )


def dedup_messages(merged: DataFrame) -> DataFrame:
    """Per (recipient, id): the first copy, how many copies and from how many relays."""
    parsed = with_envelope(merged, "raw", prefix="env_").where(F.col("error").isNull() & F.col("env_id").isNotNull())
    parsed = parsed.withColumnRenamed("env_id", "id")
    agg = parsed.groupBy("recipient", "id").agg(
        F.min(F.struct("recv_seq", "recv_ts", "relay")).alias("k"),
        F.count(F.lit(1)).alias("n_copies"),
        F.countDistinct("relay").alias("n_relays"),
        (F.min(F.sha2("raw", 256)) == F.max(F.sha2("raw", 256))).alias("same_text"),
    )
    return agg.select(
        "recipient", "id", F.col("k.recv_seq").alias("first_seq"), F.col("k.recv_ts").alias("first_ts"),
        F.col("k.relay").alias("first_relay"), "n_copies", "n_relays", "same_text",
    )


def receiver_relay_coverage(deduped: DataFrame) -> DataFrame:
    return deduped.groupBy("recipient").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count(F.when(F.col("n_relays") == 1, 1)).alias("n_single"),
        F.count(F.when(F.col("n_relays") >= 2, 1)).alias("n_multi"),
        F.count(F.when(F.col("n_relays") == 0, 1)).alias("n_unknown_only"),
        F.avg(F.col("n_copies").cast("double")).alias("mean_copies"),
    )


def attachment_totals(messages: DataFrame, attachments: DataFrame, latest: DataFrame) -> DataFrame:
    per_msg = messages.groupBy("recipient").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count(F.when(F.col("string").isNotNull(), 1)).alias("n_texts"),
    )
    per_att = attachments.groupBy("recipient").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count(F.when(F.col("error").isNotNull(), 1)).alias("n_errors"),
        F.sum(F.when(F.col("error").isNull(), F.col("n_bytes"))).alias("_bytes"),
        F.count(F.when(F.col("error").isNull(), 1)).alias("_good"),
    )
    per_latest = latest.groupBy("recipient").agg(F.count(F.lit(1)).alias("n_kept"))
    out = per_msg.join(per_att, "recipient", "left").join(per_latest, "recipient", "left")
    return out.select(
        "recipient", "n_messages", "n_texts",
        F.coalesce("n_files", F.lit(0)).cast("long").alias("n_files"),
        F.coalesce("n_errors", F.lit(0)).cast("long").alias("n_errors"),
        F.coalesce("_bytes", F.lit(0)).cast("long").alias("bytes"),
        F.coalesce("n_kept", F.lit(0)).cast("long").alias("n_kept"),
        (F.coalesce("_good", F.lit(0)) - F.coalesce("n_kept", F.lit(0))).cast("long").alias("n_overwritten"),
    )


def bad_base64_attachments(attachments: DataFrame) -> DataFrame:
    bad = F.col("content").isNull()
    return attachments.groupBy("sender").agg(
        F.count(F.when(bad, 1)).alias("n_bad"),
        F.count(F.lit(1)).alias("n_files"),
        F.countDistinct(F.when(bad, F.col("recipient"))).alias("n_recipients"),
    ).where(F.col("n_bad") > 0)


def largest_attachments(attachments: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` decoded files per recipient by size (ties: earlier receipt first)."""
    w = Window.partitionBy("recipient").orderBy(F.col("n_bytes").desc(), F.col("recv_seq").asc())
    ranked = attachments.where(F.col("error").isNull()).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "recipient", F.col("rank").cast("int").alias("rank"), "id", "safe_name", "n_bytes"
    )


def text_search(texts: DataFrame, term: str) -> DataFrame:
    """Texts whose case-folded form contains the case-folded ``term``."""
    hits = texts.withColumn("n_hits", count_casefolded(F.col("text"), F.lit(term)))
    return hits.where(F.col("n_hits") > 0).select("recipient", "id", "sender", "n_hits")


def distinct_ids_approx(inbound: DataFrame, rsd: float = 0.01) -> DataFrame:
    rows = parsed_inbound(inbound).where(F.col("error").isNull() & F.col("id").isNotNull())
    return rows.groupBy("recipient").agg(F.approx_count_distinct("id", rsd).cast("double").alias("n_ids"))
