"""The relay replay as stateful streaming queries.

Query 1 (``bindings``) keeps the current name of each open connection.  For
every frame it emits mailbox events keyed by name: ``parcel`` (phase 0),
``unbind`` of the old name (phase 1) and ``bind`` of the new one (phase 2, with
a drain when it came from an announce), plus the name intervals as they close
and, for each micro-batch, those that are open after it.  Query 2 (``mailbox``) keeps, for each relay and name,
the connections holding the name and up to ``capacity`` waiting messages, and
applies events in ``(seq, phase)`` order: route live or queue and evict, then
unbind, then bind and drain.  A keep-alive that repeats a connection's name
changes no mailbox and sends no event to one.

Every connection holds the empty name from its opening until it is named, so
that name's connections are dealt to ``PARTS`` groups.  Each group answers a
message to the empty name for its own connections, and query 3 (``unnamed``)
keeps the messages that no group could deliver.  Spark accepts one
``applyInPandasWithState`` per query, hence queries joined by Parquet tables.

Each relay's frames must arrive in ``seq`` order across micro-batches; within
a micro-batch every group's rows are sorted by ``seq``.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

EVENT_SCHEMA = (
    "relay string, conn_id string, kind string, name string, seq long, phase int, "
    "lo long, hi long, id string, drain boolean"
)
#: The last ``seq`` seen and, as JSON, the name of each open connection with the ``seq`` since which it holds.
BINDING_STATE = "upto long, names string"
#: Groups that a relay's connections, and its mailboxes, are dealt into.  A call for each
#: connection or name would cost far more than the work on its few rows.
GROUPS = 128

DELIVERY_SCHEMA = "relay string, seq long, deliver_seq long, conn_id string, via string, recipient string, id string"
#: A row of ``via = 'waiting'`` tells how many messages a mailbox holds after the
#: event ``deliver_seq``, ``seq`` being the oldest.
MAILBOX_SCHEMA = DELIVERY_SCHEMA + ", n_waiting long"
#: As JSON, the name, holders and waiting messages of each mailbox that has any.
MAILBOX_STATE = "boxes string"
#: Groups that share the connections holding the empty name.
PARTS = 32
#: What those groups tell query 3, in the order in which it applies events of one ``seq``.
ANSWERS = ("held", "asked", "announced")


def _binding_events(key, pdfs, state):
    relay, _ = key
    upto, names = (state.get[0], json.loads(state.get[1])) if state.exists else (None, {})
    frames = pd.concat(list(pdfs), ignore_index=True).drop_duplicates("seq").sort_values("seq")
    if upto is not None:
        # Rows arrive in order, so these are copies of rows from earlier batches.
        frames = frames[frames["seq"] > upto]
    rows, changed = [], set()
    for r in frames.itertuples(index=False):
        s, conn = int(r.seq), r.conn_id
        name, lo = names.get(conn, (None, None))
        if r.kind == "open":
            names[conn] = ("", s)
            changed.add(conn)
            rows.append((relay, conn, "bind", "", s, 2, None, None, None, False))
        elif r.kind == "close":
            if lo is not None:
                rows.append((relay, conn, "interval", name, s, 1, lo, s, None, False))
                rows.append((relay, conn, "unbind", name, s, 1, None, None, None, False))
                del names[conn]
        else:
            if r.is_parcel:
                rows.append((relay, conn, "parcel", r.recipient, s, 0, None, None, r.id, False))
            if r.is_announce:
                # Who holds a name other than '' has announced it, so nothing waits for it.
                repeated = lo is not None and name == r.sender != ""
                if lo is not None:
                    rows.append((relay, conn, "interval", name, s, 1, lo, s, None, False))
                    if not repeated:
                        rows.append((relay, conn, "unbind", name, s, 1, None, None, None, False))
                names[conn] = (r.sender, s)
                changed.add(conn)
                if not repeated:
                    rows.append((relay, conn, "bind", r.sender, s, 2, None, None, None, True))
    for conn in changed & names.keys():
        name, lo = names[conn]
        rows.append((relay, conn, "interval_open", name, lo, 2, lo, None, None, False))
    if len(frames):
        state.update((int(frames["seq"].iloc[-1]), json.dumps(names)))
    cols = ["relay", "conn_id", "kind", "name", "seq", "phase", "lo", "hi", "id", "drain"]
    # Built from Python objects: a float detour would round 18-digit sequences.
    out = pd.DataFrame(rows, columns=cols, dtype=object)
    for c in ("seq", "lo", "hi"):
        out[c] = pd.array(list(out[c]), dtype="Int64")
    out["phase"] = pd.array(list(out["phase"]), dtype="Int32")
    out["drain"] = out["drain"].astype(bool)
    yield out


def binding_events(parsed_frames: DataFrame) -> DataFrame:
    """Query 1 body: parsed frames -> mailbox events and intervals.  Repeated rows count once."""
    # Not filtered by the parsed fields, as Spark would then parse each text twice.
    rows = parsed_frames.select(
        "relay", "conn_id", "kind", "seq", "sender", "recipient", "id", "is_parcel", "is_announce",
        F.pmod(F.hash("conn_id"), F.lit(GROUPS)).alias("part"))
    return rows.groupBy("relay", "part").applyInPandasWithState(
        _binding_events, EVENT_SCHEMA, BINDING_STATE, "append", GroupStateTimeout.NoTimeout
    )


class _Mailbox:
    """The messages waiting for one name of a relay, and the rows that events on them give."""

    def __init__(self, relay: str, name: str | None, queue: list, capacity: int, holders: list = ()):
        self.relay, self.name, self.capacity = relay, name, capacity
        self.queue, self.holders = queue, set(holders)
        self.rows: list[tuple] = []
        self.changed_at: int | None = None

    def tell(self, via: str, seq: int, at: int, conn: str | None, msg_id: str | None) -> None:
        self.rows.append((self.relay, seq, at, conn, via, self.name, msg_id, None))

    def put(self, seq: int, msg_id: str | None) -> None:
        self.queue.append((seq, msg_id))
        self.changed_at = seq
        while len(self.queue) > self.capacity:
            old, old_id = self.queue.pop(0)
            self.tell("evicted", old, seq, None, old_id)

    def drain(self, seq: int, conn: str) -> None:
        for old, old_id in self.queue:
            self.tell("backlog", old, seq, conn, old_id)
            self.changed_at = seq
        self.queue = []

    def told(self) -> list[tuple]:
        if self.changed_at is None:
            return self.rows
        oldest = self.queue[0][0] if self.queue else None
        return [*self.rows, (self.relay, oldest, self.changed_at, None, "waiting", self.name, None, len(self.queue))]


def _told(boxes) -> pd.DataFrame:
    columns = ["relay", "seq", "deliver_seq", "conn_id", "via", "recipient", "id", "n_waiting"]
    frame = pd.DataFrame([row for box in boxes for row in box.told()], columns=columns, dtype=object)
    for c in ("seq", "deliver_seq", "n_waiting"):
        frame[c] = pd.array(list(frame[c]), dtype="Int64")
    return frame


def _in_order(pdfs, *by: str):
    return pd.concat(list(pdfs), ignore_index=True).sort_values(list(by), kind="mergesort").itertuples(index=False)


def _route(capacity: int):
    def apply(key, pdfs, state):
        relay, part = key
        saved = json.loads(state.get[0]) if state.exists else []
        boxes = {name: _Mailbox(relay, name, queue, capacity, holders) for name, holders, queue in saved}
        for r in _in_order(pdfs, "seq", "phase"):
            s, name = int(r.seq), r.name
            if name not in boxes:
                boxes[name] = _Mailbox(relay, name, [], capacity)
            box = boxes[name]
            if r.kind == "parcel":
                for c in sorted(box.holders) if name is not None else ():
                    box.tell("live", s, s, c, r.id)
                if name == "":
                    if box.holders:
                        box.tell("held", s, s, None, None)
                    if part == 0:
                        box.tell("asked", s, s, None, r.id)
                elif name is None or not box.holders:
                    box.put(s, r.id)
            elif r.kind == "unbind":
                box.holders.discard(r.conn_id)
            else:
                box.holders.add(r.conn_id)
                if r.drain and name == "":
                    box.tell("announced", s, s, r.conn_id, None)
                elif r.drain:
                    box.drain(s, r.conn_id)
        state.update((json.dumps([(b.name, sorted(b.holders), b.queue) for b in boxes.values() if b.holders or b.queue]),))
        yield _told(boxes.values())

    return apply


def mailbox(events: DataFrame, capacity: int = 100) -> DataFrame:
    """Query 2 body: mailbox events -> deliveries, evictions and, for the empty name, ``ANSWERS``."""
    unnamed, every = F.col("name") == "", F.sequence(F.lit(0), F.lit(PARTS - 1))
    parts = (
        F.when(unnamed & (F.col("kind") == "parcel"), every)
        .when(unnamed, F.array(F.pmod(F.hash("conn_id"), F.lit(PARTS))))
        .otherwise(F.array(F.pmod(F.hash("name"), F.lit(GROUPS)) + PARTS)))
    rows = events.where(F.col("kind").isin("parcel", "bind", "unbind")).select(
        "relay", "conn_id", "kind", "name", "seq", "phase", "id", "drain", F.explode(parts).alias("part")
    )
    return rows.groupBy("relay", "part").applyInPandasWithState(
        _route(capacity), MAILBOX_SCHEMA, MAILBOX_STATE, "append", GroupStateTimeout.NoTimeout
    )


def _keep_unnamed(capacity: int):
    def apply(key, pdfs, state):
        box = _Mailbox(key[0], "", json.loads(state.get[0]) if state.exists else [], capacity)
        held = None
        for r in _in_order(pdfs, "seq", "step"):
            s = int(r.seq)
            if r.via == "held":
                held = s
            elif r.via == "announced":
                box.drain(s, r.conn_id)
            elif held != s:
                box.put(s, r.id)
        state.update((json.dumps(box.queue),))
        yield _told([box])

    return apply


def unnamed(routed: DataFrame, capacity: int = 100) -> DataFrame:
    """Query 3 body: query 2's answers for the empty name -> its backlog's deliveries and evictions."""
    step = F.array_position(F.array(*map(F.lit, ANSWERS)), F.col("via")).alias("step")
    rows = routed.where(F.col("via").isin(*ANSWERS)).select("relay", "seq", "conn_id", "via", "id", step)
    return rows.groupBy("relay").applyInPandasWithState(
        _keep_unnamed(capacity), MAILBOX_SCHEMA, "queue string", "append", GroupStateTimeout.NoTimeout
    )


def current_names(events: DataFrame) -> DataFrame:
    """The last interval that ``events`` tell of each connection; ``is_open`` if it has not ended."""
    last = events.where(F.col("kind").isin("interval", "interval_open")).groupBy("relay", "conn_id").agg(
        F.max(F.struct("seq", "phase", "name", "lo", (F.col("kind") == "interval_open").alias("is_open"))).alias("k"))
    return last.select("relay", "conn_id", "k.name", "k.lo", "k.is_open")
