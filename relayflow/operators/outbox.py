"""Send requests: packing files, composing envelopes and copying them to relays.

A one-shot client builds one envelope per request -- text only when non-empty,
the file as one-line base64 under a cleaned name, an id whenever there is a
payload -- and sends that same envelope, with the same id, to every relay in
its URL list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relayflow.functions.codec import encode_base64
from relayflow.functions.text import safe_name

ENVELOPE_STRUCT_KEYS = ("sender", "recipient", "id", "string", "file", "filename")


def distinct_requests(outbox: DataFrame) -> DataFrame:
    """Retried submissions are exact copies sharing a request id."""
    return outbox.dropDuplicates(["request_id"])


def has_path(path_col: str = "path"):
    return F.col(path_col).isNotNull() & (F.col(path_col) != "")


def pack_files(outbox: DataFrame) -> DataFrame:
    """Base64 content and cleaned file name of every request with a path."""
    rows = distinct_requests(outbox).where(has_path())
    return rows.select(
        "request_id", "path",
        encode_base64(F.col("content")).alias("file"),
        safe_name(F.col("path")).alias("filename"),
        F.length("content").cast("long").alias("n_bytes"),
        F.when(F.col("content").isNull(), F.lit("unreadable_file")).alias("error"),
    )


def pack_paths(files: DataFrame) -> DataFrame:
    """Envelope fields of files read from storage (``path``, ``content``): one-line
    base64 ``file`` and the cleaned ``filename``; unreadable files get an error."""
    return files.select(
        "path",
        encode_base64(F.col("content")).alias("file"),
        safe_name(F.col("path")).alias("filename"),
        F.length("content").cast("long").alias("n_bytes"),
        F.when(F.col("content").isNull(), F.lit("unreadable_file")).alias("error"),
    )


def generated_id(request_id: F.Column) -> F.Column:
    """A message id derived from the request key, in UUID text form.

    Derived rather than random so that a retried or recomputed task produces
    the same id, and every relay copy of a request carries it.
    """
    h = F.sha2(F.concat(F.lit("relayflow-request:"), request_id.cast("string")), 256)
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.concat(F.lit("5"), F.substring(h, 14, 3)),
        F.substring(h, 17, 4), F.substring(h, 21, 12),
    )


def compose_envelopes(outbox: DataFrame) -> DataFrame:
    """One envelope per request whose file, if any, was readable."""
    rows = distinct_requests(outbox).where(~has_path() | F.col("content").isNotNull())
    string = F.when(F.col("text") != "", F.col("text"))
    file = F.when(has_path(), encode_base64(F.col("content")))
    filename = F.when(has_path(), safe_name(F.col("path")))
    staged = rows.select(
        "request_id", "sender", "recipient", "msg_id", "urls",
        string.alias("string"), file.alias("file"), filename.alias("filename"),
    )
    payload = F.col("string").isNotNull() | F.col("file").isNotNull()
    return staged.select(
        "request_id", "sender", "recipient", "string", "file", "filename",
        F.when(F.col("msg_id").isNotNull(), F.col("msg_id"))
        .when(payload, generated_id(F.col("request_id"))).alias("id"),
        payload.alias("has_payload"),
        "urls",
    )


def url_pieces(requests: DataFrame, relays: DataFrame) -> DataFrame:
    """One row per piece of each request's URL list, with the relay it names.

    Columns: request_id, position (1-based), piece (trimmed of spaces),
    is_empty, relay (NULL when the piece names no known relay).
    """
    exploded = requests.select("request_id", F.posexplode(F.split(F.col("urls"), ",", -1)).alias("_pos", "_raw"))
    piece = F.trim(F.col("_raw"))
    lowered = F.lower(piece)
    norm = F.when(lowered.endswith("/"), lowered).otherwise(F.concat(lowered, F.lit("/")))
    staged = exploded.select(
        "request_id", (F.col("_pos") + 1).cast("int").alias("position"), piece.alias("piece"),
        (piece == "").alias("is_empty"), F.when(piece != "", norm).alias("_norm"),
    )
    known = relays.select(F.col("url").alias("_url"), "relay")
    return staged.join(known, F.col("_norm") == F.col("_url"), "left").drop("_norm", "_url")


def replicate(envelopes: DataFrame, relays: DataFrame) -> DataFrame:
    """Each envelope copied to every relay its URL list names, under the same id."""
    pieces = url_pieces(envelopes.select("request_id", "urls"), relays).where(F.col("relay").isNotNull())
    first = pieces.groupBy("request_id", "relay").agg(F.min("position").alias("position"))
    return first.join(envelopes.drop("urls"), "request_id")


def outbox_url_problems(outbox: DataFrame, relays: DataFrame) -> DataFrame:
    pieces = url_pieces(distinct_requests(outbox).select("request_id", "urls"), relays)
    w = Window.partitionBy("request_id", "relay").orderBy("position")
    marked = pieces.withColumn(
        "_repeat", F.when(F.col("relay").isNotNull(), F.row_number().over(w) > 1).otherwise(F.lit(False))
    )
    unknown = ~F.col("is_empty") & F.col("relay").isNull()
    agg = marked.groupBy("request_id").agg(
        F.count(F.when(F.col("is_empty"), 1)).cast("int").alias("n_empty"),
        F.count(F.when(unknown, 1)).cast("int").alias("n_unknown"),
        F.count(F.when(F.col("_repeat"), 1)).cast("int").alias("n_repeated"),
        F.countDistinct("relay").cast("int").alias("n_relays"),
        F.sort_array(F.collect_list(F.when(unknown, F.struct("position", "piece")))).alias("_unknown"),
    )
    return agg.where((F.col("n_empty") + F.col("n_unknown") + F.col("n_repeated")) > 0).select(
        "request_id", "n_empty", "n_unknown", "n_repeated", "n_relays",
        F.transform("_unknown", lambda s: s["piece"]).alias("unknown"),
    )


def outbox_quarantine(outbox: DataFrame, relays: DataFrame) -> DataFrame:
    """Requests that cannot be sent as given, with the first reason that applies."""
    reqs = distinct_requests(outbox)
    named = (
        url_pieces(reqs.select("request_id", "urls"), relays)
        .where(F.col("relay").isNotNull())
        .select("request_id").distinct().withColumn("_named", F.lit(True))
    )
    reused = (
        reqs.where(F.col("msg_id").isNotNull())
        .groupBy("msg_id").agg(F.countDistinct("request_id").alias("_n"))
        .where(F.col("_n") > 1).select("msg_id", F.lit(True).alias("_reused"))
    )
    staged = reqs.join(named, "request_id", "left").join(reused, "msg_id", "left")
    reason = (
        F.when(has_path() & F.col("content").isNull(), F.lit("unreadable_file"))
        .when(F.col("_named").isNull(), F.lit("no_relay"))
        .when(F.col("_reused").isNotNull(), F.lit("id_reused"))
        .when(F.trim(F.col("sender")) == "", F.lit("empty_sender"))
    )
    return staged.select("request_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def envelope_json(df: DataFrame) -> F.Column:
    """The envelope as one JSON object holding exactly its present keys."""
    return F.to_json(F.struct(*[F.col(k) for k in ENVELOPE_STRUCT_KEYS]))


def outbox_send(outbox: DataFrame, relays: DataFrame) -> DataFrame:
    """Composed envelopes per (request, relay) with their JSON text."""
    copies = replicate(compose_envelopes(outbox), relays)
    return copies.select(
        "request_id", "relay", *ENVELOPE_STRUCT_KEYS, envelope_json(copies).alias("raw")
    )
