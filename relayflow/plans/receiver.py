"""Jobs over the receiving clients' log (``inbound``) and the relay list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from relayflow.operators import inbox as ib
from relayflow.session import stored
from relayflow.sources import read_inbound, read_relays

SEARCH_TERM = "Dor"

# Equivalent SQL (DuckDB) for the relay-keyed receiving log.
MERGE_RELAYS_SQL = """
WITH d AS (SELECT DISTINCT ON (recipient, recv_seq) * FROM inbound),
n AS (
  SELECT *, CASE WHEN suffix(lower(trim(url)), '/') THEN lower(trim(url)) ELSE lower(trim(url)) || '/' END AS norm
  FROM d
)
SELECT n.recipient, n.recv_seq, r.relay, n.url, n.recv_ts, n.raw
FROM n LEFT JOIN relays r ON r.url = n.norm
"""


def _messages(spark: SparkSession, data_dir: str, fields: tuple[str, ...] = ()) -> DataFrame:
    return ib.inbox(read_inbound(spark, data_dir), fields)


def merge_relays(spark: SparkSession, data_dir: str) -> DataFrame:
    return ib.merge_relays(read_inbound(spark, data_dir), read_relays(spark, data_dir))


def dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ib.dedup_messages(merge_relays(spark, data_dir))


def receiver_relay_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return ib.receiver_relay_coverage(dedup_messages(spark, data_dir))


def receiver_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    return _messages(spark, data_dir, ("sender",)).select(*ib.INBOX_COLUMNS)


def extract_text(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the texts table: every text message of every inbox."""
    return stored(ib.extract_text(_messages(spark, data_dir, ib.TEXT_FIELDS)), "texts", out_dir)


def extract_attachments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the attachments table: decoded files, and those that cannot be saved with their error."""
    return stored(ib.extract_attachments(_messages(spark, data_dir, ib.FILE_FIELDS)).drop("sender"), "attachments", out_dir)


def latest_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the latest files table: the last file received under each name."""
    return stored(ib.latest_files(ib.extract_attachments(_messages(spark, data_dir, ib.FILE_FIELDS))), "latest_files", out_dir)


def attachment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    messages = _messages(spark, data_dir, ("sender", "string", "file", "filename"))
    attachments = ib.extract_attachments(messages)
    return ib.attachment_totals(messages, attachments, ib.latest_files(attachments))


def bad_base64_attachments(spark: SparkSession, data_dir: str) -> DataFrame:
    return ib.bad_base64_attachments(ib.extract_attachments(_messages(spark, data_dir, ib.FILE_FIELDS)))


def largest_attachments(spark: SparkSession, data_dir: str) -> DataFrame:
    return ib.largest_attachments(ib.extract_attachments(_messages(spark, data_dir, ib.FILE_FIELDS)))


def text_search(spark: SparkSession, data_dir: str, term: str = SEARCH_TERM) -> DataFrame:
    return ib.text_search(ib.extract_text(_messages(spark, data_dir, ib.TEXT_FIELDS)), term)


def distinct_ids_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return ib.distinct_ids_approx(read_inbound(spark, data_dir))
