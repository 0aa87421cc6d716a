"""The whole relay replay as one set of lazily built DataFrames.

``RelayReplay(frames)`` exposes every intermediate table of the replay --
events, sessions, name intervals, live routes, the backlog and its fates, the
delivery log -- each built once per instance, so reports that need several of
them share one plan (and Spark reuses the shared exchanges).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relayflow.operators import backlog, logs, presence, routing
from relayflow.operators.chunks import DEFAULT_ROWS_PER_CHUNK, ChunkPlan, chunk_plan
from relayflow.session import new_output_dir

DELIVERY_COLUMNS = [
    "relay", "seq", "deliver_seq", "deliver_ts", "conn_id", "via", "rank",
    "sender", "recipient", "id", "string", "file", "filename",
]


WAITING_COLUMNS = ["relay", "seq", "ts", "conn_id", "sender", "recipient", "id", "string", "file", "filename"]


@dataclass
class RelayState:
    """What relays hold between two frames: all that a replay needs to go on from there.

    ``names`` has the name of each open connection (relay, conn_id, name, lo) and ``waiting``
    the messages in the backlogs, with their texts and files.  Its size is that of the
    connections and backlogs, whatever the length of the log before.
    """

    names: DataFrame
    waiting: DataFrame

    def save(self, folder: str) -> None:
        self.names.write.parquet(f"{folder}/names")
        self.waiting.write.parquet(f"{folder}/waiting")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "RelayState":
        return cls(spark.read.parquet(f"{folder}/names"), spark.read.parquet(f"{folder}/waiting"))


class RelayReplay:
    """Replay of a relay log (a DataFrame with the ``frames`` schema).

    With ``start``, the state that an earlier replay of the same capacity and scope ended in, only frames that follow it
    are needed; results then cover these frames and the messages that were waiting.  Without ``keep_raw`` the parsed
    log has no column ``raw``, which holds every text and file a second time.
    """

    def __init__(self, frames: DataFrame, capacity: int = 100, scope: str = "relay",
                 rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK, envelopes_path: str | None = None,
                 hot_min_messages: int = routing.HOT_MIN_MESSAGES, start: RelayState | None = None, keep_raw: bool = True):
        self.frames = frames
        self.capacity = capacity
        self.scope = scope
        self.rows_per_chunk = rows_per_chunk
        self.envelopes_path = envelopes_path
        self.hot_min_messages = hot_min_messages
        self.start = start
        self.keep_raw = keep_raw

    @cached_property
    def envelopes(self) -> DataFrame:
        """The parsed log, one row per ``(relay, seq)``, written once as Parquet.

        Written to a fresh folder under the shared work folder (the cluster's
        checkpoint folder), so every later step reads just the columns it
        needs instead of parsing the JSON texts again, and the replay's
        lineage starts here.
        """
        spark = self.frames.sparkSession
        path = self.envelopes_path or new_output_dir(spark, "envelopes")
        table = logs.ingest_frames(self.frames).withColumn(
            "has_text", F.col("string").isNotNull()
        ).withColumn("has_file", F.col("file").isNotNull())
        if not self.keep_raw:
            table = table.drop("raw")
        table.sortWithinPartitions("relay", "seq").write.mode("overwrite").parquet(path)
        self.envelopes_path = path
        return spark.read.parquet(path)

    @cached_property
    def events(self) -> DataFrame:
        """Key columns of the parsed log (no texts or files)."""
        return self.envelopes.select(*logs.EVENT_COLUMNS)

    @cached_property
    def plan(self) -> ChunkPlan:
        places = self.events.select("relay", "seq")
        if self.start:
            places = places.unionByName(self.start.waiting.select("relay", "seq"))
        return chunk_plan(places, self.rows_per_chunk)

    @cached_property
    def sessions(self) -> DataFrame:
        return presence.connection_sessions(self.events)

    @cached_property
    def intervals(self) -> DataFrame:
        return presence.identity_intervals(self.events, self.start and self.start.names)

    @cached_property
    def bindings(self) -> DataFrame:
        return presence.merged_bindings(self.intervals)

    @cached_property
    def parcels(self) -> DataFrame:
        return routing.parcels_of(self.events)

    @cached_property
    def announces(self) -> DataFrame:
        return routing.announces_of(self.events)

    @cached_property
    def split(self) -> routing.SkewSplit:
        return routing.SkewSplit.detect(self.parcels, self.plan, self.hot_min_messages)

    @cached_property
    def live(self) -> DataFrame:
        return routing.route_live(self.parcels, self.bindings, self.split).checkpoint()  # read by most results

    @cached_property
    def undelivered(self) -> DataFrame:
        missed = routing.find_undelivered(self.parcels, self.bindings, self.split, live=self.live)
        if self.start:
            flags = {"has_text": F.col("string").isNotNull(), "has_file": F.col("file").isNotNull()}
            missed = missed.unionByName(self.start.waiting.withColumns(flags).select(*missed.columns))
        return missed

    @cached_property
    def matched(self) -> DataFrame:
        """Waiting messages with their uncapped drain point; checkpointed, as
        every backlog variant and report starts from it."""
        return routing.match_backlog(self.undelivered, self.announces, self.plan).checkpoint()

    def fates_for(self, capacity: int, scope: str) -> DataFrame:
        return backlog.cap_backlog(self.matched, self.plan, capacity, scope)

    @cached_property
    def fates(self) -> DataFrame:
        """Fates under the replay's own capacity and scope; checkpointed, as the
        delivery log, the outcomes and most reports all start from them."""
        return self.fates_for(self.capacity, self.scope).checkpoint()

    @cached_property
    def outcomes(self) -> DataFrame:
        """Every message with its final fate (live, drained, evicted, pending)."""
        return routing.parcel_fates(self.parcels, self.live, self.fates)

    @cached_property
    def delivery_keys(self) -> DataFrame:
        """Every delivery without the message's fields."""
        return routing.delivery_rows(self.live, self.fates, self.parcels)

    @cached_property
    def deliveries_keys(self) -> DataFrame:
        return routing.rank_deliveries(self.delivery_keys, self.plan)

    def payloads(self) -> DataFrame:
        """Message fields of every parcel, read from the envelopes table."""
        fields = ["relay", "seq", "sender", "recipient", "id", "string", "file", "filename"]
        sent = self.envelopes.where(F.col("is_parcel")).select(*fields)
        return sent.unionByName(self.start.waiting.select(*fields)) if self.start else sent

    def state_at(self, points: DataFrame | None = None) -> RelayState:
        """The relays' state after the last frame, or just after each relay's ``points`` (relay, point).

        With points, both tables have the column ``point``; a relay may have several, but few enough to broadcast.
        """
        if points is None:
            names = self.intervals.where(F.col("hi").isNull())
            waiting = self.fates.where(F.col("fate") == "pending")
        else:
            names = self.intervals.join(F.broadcast(points), "relay").where((F.col("lo") <= F.col("point")) & (F.col("hi").isNull() | (F.col("hi") > F.col("point"))))
            waiting = backlog.waiting_after(self.fates, points)
        extra = [] if points is None else ["point"]
        keys = waiting.select("relay", "seq", "ts", "conn_id", *extra)
        if self.scope == "relay":  # at most ``capacity`` rows for each relay and point, so texts and files need no shuffle
            keys = F.broadcast(keys)
        return RelayState(names.select("relay", "conn_id", "name", "lo", *extra),
                          keys.join(self.payloads(), ["relay", "seq"]).select(*WAITING_COLUMNS, *extra))

    @cached_property
    def deliveries(self) -> DataFrame:
        return self.deliveries_keys.join(self.payloads(), ["relay", "seq"]).select(*DELIVERY_COLUMNS)
