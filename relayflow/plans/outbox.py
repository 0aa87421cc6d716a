"""Jobs over the send requests (``outbox``) and the relay list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from relayflow.operators import outbox as ob
from relayflow.session import stored
from relayflow.sources import read_outbox, read_relays

# Equivalent SQL (DuckDB) for packing files: one-line base64 and the cleaned name.
PACK_FILES_SQL = """
WITH d AS (SELECT DISTINCT ON (request_id) * FROM outbox WHERE path IS NOT NULL AND path <> '')
SELECT request_id, path, base64(content) AS file,
       ltrim(string_split(trim(path, './'), '/')[-1], '.') AS filename,
       octet_length(content)::BIGINT AS n_bytes,
       CASE WHEN content IS NULL THEN 'unreadable_file' END AS error
FROM d
"""


# The id made for a request without one: SHA-256 of "relayflow-request:<request_id>",
# laid out as a version-5-style UUID (see relayflow.operators.outbox.generated_id).
_GENERATED_ID_SQL = """
  substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-5' || substr(h, 14, 3) || '-' || substr(h, 17, 4)
  || '-' || substr(h, 21, 12)
"""

COMPOSE_ENVELOPES_SQL = f"""
WITH d AS (SELECT DISTINCT ON (request_id) * FROM outbox),
r AS (
  SELECT *, sha256('relayflow-request:' || CAST(request_id AS VARCHAR)) AS h,
         path IS NOT NULL AND path <> '' AS has_path
  FROM d
),
e AS (
  SELECT request_id, sender, recipient, msg_id, h,
         CASE WHEN text <> '' THEN text END AS string,
         CASE WHEN has_path THEN base64(content) END AS file,
         CASE WHEN has_path THEN ltrim(string_split(trim(path, './'), '/')[-1], '.') END AS filename
  FROM r WHERE NOT has_path OR content IS NOT NULL
)
SELECT request_id, sender, recipient, string, file, filename,
       CASE WHEN msg_id IS NOT NULL THEN msg_id
            WHEN string IS NOT NULL OR file IS NOT NULL THEN {_GENERATED_ID_SQL} END AS id,
       string IS NOT NULL OR file IS NOT NULL AS has_payload
FROM e
"""

REPLICATE_SQL = f"""
WITH d AS (SELECT DISTINCT ON (request_id) * FROM outbox),
c AS ({COMPOSE_ENVELOPES_SQL}),
p AS (
  SELECT d.request_id, u.pos, trim(u.piece) AS piece
  FROM d, LATERAL (SELECT unnest(string_split(d.urls, ',')) AS piece, generate_subscripts(string_split(d.urls, ','), 1) AS pos) u
),
n AS (
  SELECT request_id, pos,
         CASE WHEN suffix(lower(piece), '/') THEN lower(piece) ELSE lower(piece) || '/' END AS norm
  FROM p WHERE piece <> ''
)
SELECT c.request_id, r.relay, CAST(min(n.pos) AS INTEGER) AS position, c.id
FROM c JOIN n ON n.request_id = c.request_id JOIN relays r ON r.url = n.norm
GROUP BY c.request_id, r.relay, c.id
"""

OUTBOX_QUARANTINE_SQL = """
WITH d AS (SELECT DISTINCT ON (request_id) * FROM outbox),
p AS (SELECT d.request_id, trim(u.piece) AS piece FROM d, LATERAL (SELECT unnest(string_split(d.urls, ',')) AS piece) u),
named AS (
  SELECT DISTINCT p.request_id FROM p JOIN relays r
    ON r.url = CASE WHEN suffix(lower(piece), '/') THEN lower(piece) ELSE lower(piece) || '/' END
  WHERE piece <> ''
),
reused AS (SELECT msg_id FROM d WHERE msg_id IS NOT NULL GROUP BY msg_id HAVING count(DISTINCT request_id) > 1)
SELECT request_id, reason FROM (
  SELECT d.request_id,
         CASE WHEN d.path IS NOT NULL AND d.path <> '' AND d.content IS NULL THEN 'unreadable_file'
              WHEN n.request_id IS NULL THEN 'no_relay'
              WHEN r.msg_id IS NOT NULL THEN 'id_reused'
              WHEN trim(d.sender) = '' THEN 'empty_sender' END AS reason
  FROM d LEFT JOIN named n ON n.request_id = d.request_id LEFT JOIN reused r ON r.msg_id = d.msg_id
) WHERE reason IS NOT NULL
"""

OUTBOX_URL_PROBLEMS_SQL = """
WITH d AS (SELECT DISTINCT ON (request_id) * FROM outbox),
p AS (
  SELECT d.request_id, u.pos, trim(u.piece) AS piece
  FROM d, LATERAL (SELECT unnest(string_split(d.urls, ',')) AS piece, generate_subscripts(string_split(d.urls, ','), 1) AS pos) u
),
n AS (
  SELECT p.*, r.relay FROM p LEFT JOIN relays r
    ON p.piece <> '' AND r.url = CASE WHEN suffix(lower(p.piece), '/') THEN lower(p.piece) ELSE lower(p.piece) || '/' END
),
m AS (
  SELECT *, CASE WHEN relay IS NOT NULL THEN row_number() OVER (PARTITION BY request_id, relay ORDER BY pos) END AS k
  FROM n
),
a AS (
  SELECT request_id,
         CAST(count(*) FILTER (WHERE piece = '') AS INTEGER) AS n_empty,
         CAST(count(*) FILTER (WHERE piece <> '' AND relay IS NULL) AS INTEGER) AS n_unknown,
         CAST(count(*) FILTER (WHERE k > 1) AS INTEGER) AS n_repeated,
         CAST(count(DISTINCT relay) AS INTEGER) AS n_relays,
         list(piece ORDER BY pos) FILTER (WHERE piece <> '' AND relay IS NULL) AS unknown
  FROM m GROUP BY request_id
)
SELECT request_id, n_empty, n_unknown, n_repeated, n_relays, coalesce(unknown, []::VARCHAR[]) AS unknown
FROM a WHERE n_empty + n_unknown + n_repeated > 0
"""


def pack_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return ob.pack_files(read_outbox(spark, data_dir))


def compose_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ob.compose_envelopes(read_outbox(spark, data_dir)).drop("urls")


def replicate(spark: SparkSession, data_dir: str) -> DataFrame:
    copies = ob.replicate(ob.compose_envelopes(read_outbox(spark, data_dir)), read_relays(spark, data_dir))
    return copies.select("request_id", "relay", "position", "id")


def outbox_url_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    return ob.outbox_url_problems(read_outbox(spark, data_dir), read_relays(spark, data_dir))


def outbox_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the quarantine table: send requests that cannot be sent, with a reason."""
    return stored(ob.outbox_quarantine(read_outbox(spark, data_dir), read_relays(spark, data_dir)), "quarantine", out_dir)
