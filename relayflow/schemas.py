"""Fixed schemas of the input tables and of the parsed envelope.

Inputs are always read with these schemas; nothing is inferred.
"""

from pyspark.sql import types as T

FRAMES = T.StructType([
    T.StructField("relay", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("conn_id", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("raw", T.StringType()),
])

INBOUND = T.StructType([
    T.StructField("recipient", T.StringType()),
    T.StructField("recv_seq", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("recv_ts", T.TimestampType()),
    T.StructField("raw", T.StringType()),
])

OUTBOX = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("sender", T.StringType()),
    T.StructField("recipient", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("msg_id", T.StringType()),
    T.StructField("urls", T.StringType()),
])

RELAYS = T.StructType([
    T.StructField("relay", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("region", T.StringType()),
])

# The six envelope keys a client understands, in the order clients write them.
ENVELOPE_KEYS = ("sender", "recipient", "id", "string", "file", "filename")

TABLES = {"frames": FRAMES, "inbound": INBOUND, "outbox": OUTBOX, "relays": RELAYS}
