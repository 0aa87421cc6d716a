"""The bounded backlog: which waiting messages are drained, evicted or left pending.

A relay keeps undelivered messages in one list of at most ``capacity``
entries.  At each frame it appends the frame's undelivered message, evicts the
oldest while more than ``capacity`` wait, and then hands every waiting message
whose recipient just announced itself to that connection.

Two facts make this a parallel job instead of one sequential fold per relay:

1. Only the oldest message is ever evicted, so while message ``p`` waits, no
   newer message has been evicted.  ``p`` is therefore evicted at the first
   queueing point ``t <= drain_seq(p)`` at which ``capacity`` newer messages
   are waiting, counting each newer message's uncapped drain.  Its fate
   depends on newer messages only.
2. Hence, cutting the relay's sequence into chunks, a chunk folded on its own
   from an empty list gets the exact fate of every message of its own that is
   evicted or drained inside it.  At most ``capacity`` messages are still
   waiting at a chunk's end.  Older messages carried into a chunk are evicted
   at the first queueing point where the chunk's own uncapped waiting count
   ``L(t)`` reaches ``capacity - (newer carried messages still waiting)``.
   That threshold only rises during the chunk, so the first passage of each
   level ``h`` of ``L`` -- ``capacity`` numbers per chunk -- answers it.

The chunk folds run as a grouped pandas function over key columns only; the
carry pass per relay reads the per-chunk summaries (``capacity`` values plus at
most ``capacity`` open messages per chunk).

With ``scope="recipient"`` each ``(relay, recipient)`` keeps its own list.
Waiting messages of one recipient then form cohorts that share a drain point
(the next announce of that name), so a message is evicted exactly at the
sequence of the ``capacity``-th newer message of its cohort: a ``lead`` window.
"""

from __future__ import annotations

import heapq
from collections import deque

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relayflow.operators.chunks import ChunkPlan, chunked_lead, chunked_running_sum, with_chunk
from relayflow.session import work_dir

NEVER = np.iinfo(np.int64).max

# Rows of a chunk fold: 'evicted' and 'open' messages (sequence -1 and drain
# NEVER mean none), and one 'summary' row with the first passage of each level.
_LOCAL_SCHEMA = (
    "relay string, chunk long, row string, seq long, drain long, evict long, "
    "start long, passage array<long>"
)


def _local_fold(capacity: int):
    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("seq", kind="mergesort")
        relay = pdf["relay"].iloc[0]
        chunk = int(pdf["chunk"].iloc[0])
        start = int(pdf["_c_start"].iloc[0])
        end = int(pdf["_c_end"].iloc[0])
        seqs = pdf["seq"].to_numpy(dtype=np.int64)
        drains = pdf["drain"].to_numpy(dtype=np.int64)
        n = len(seqs)
        evict = np.full(n, -1, dtype=np.int64)
        alive = np.zeros(n, dtype=bool)
        order: deque[int] = deque()
        pending_drains: list[tuple[int, int]] = []
        count = 0
        for i in range(n):
            t = seqs[i]
            while pending_drains and pending_drains[0][0] < t:
                _, j = heapq.heappop(pending_drains)
                if alive[j]:
                    alive[j] = False
                    count -= 1
            alive[i] = True
            count += 1
            order.append(i)
            if drains[i] != NEVER:
                heapq.heappush(pending_drains, (drains[i], i))
            if count > capacity:
                while not alive[order[0]]:
                    order.popleft()
                j = order.popleft()
                alive[j] = False
                count -= 1
                evict[j] = t
        while pending_drains and pending_drains[0][0] < end:
            _, j = heapq.heappop(pending_drains)
            alive[j] = False
        # Uncapped waiting count at each queueing point and first passage of each level.
        sorted_drains = np.sort(drains)
        level = np.arange(1, n + 1) - np.searchsorted(sorted_drains, seqs, side="left")
        running = np.maximum.accumulate(level) if n else level
        pos = np.searchsorted(running, np.arange(1, capacity + 1), side="left")
        passage = [int(seqs[k]) if k < n else -1 for k in pos]
        out = pd.DataFrame({
            "relay": relay,
            "chunk": chunk,
            "row": np.where(evict >= 0, "evicted", np.where(alive, "open", "done")),
            "seq": seqs,
            "drain": drains,
            "evict": evict,
            "start": start,
            "passage": [None] * n,
        })
        summary = pd.DataFrame({
            "relay": [relay], "chunk": [chunk], "row": ["summary"], "seq": [-1],
            "drain": [NEVER], "evict": [-1],
            "start": [start], "passage": [passage],
        })
        return pd.concat([out[out["row"] != "done"], summary], ignore_index=True)

    return fold


def _carry(capacity: int):
    def carry(pdf: pd.DataFrame) -> pd.DataFrame:
        relay = pdf["relay"].iloc[0]
        evicted_seq: list[int] = []
        evicted_at: list[int] = []
        carried: list[tuple[int, int]] = []  # (seq, drain), ascending seq
        for chunk, part in pdf.groupby("chunk", sort=True):
            summary = part[part["row"] == "summary"].iloc[0]
            start = int(summary["start"])
            passage = list(summary["passage"])
            carried = [(s, d) for (s, d) in carried if d >= start]
            survivors = []
            for i, (s, d) in enumerate(carried):
                newer_drains = sorted(dd for (_, dd) in carried[i + 1:])
                # At most ``capacity`` messages wait at a chunk start, so h >= 1.
                h = max(1, capacity - len(newer_drains))
                k = 0
                hit = None
                while True:
                    cand = passage[h - 1] if h <= capacity else -1
                    nxt = newer_drains[k] if k < len(newer_drains) else NEVER
                    if cand != -1 and cand <= nxt:
                        hit = cand
                        break
                    if nxt == NEVER:
                        break
                    while k < len(newer_drains) and newer_drains[k] == nxt:
                        k += 1
                        h += 1
                if hit is not None and hit <= d:
                    evicted_seq.append(s)
                    evicted_at.append(hit)
                else:
                    survivors.append((s, d))
            opened = part[part["row"] == "open"]
            fresh = list(zip(opened["seq"].to_numpy(dtype=np.int64), opened["drain"].to_numpy(dtype=np.int64)))
            carried = sorted(survivors + [(int(s), int(d)) for s, d in fresh])
        return pd.DataFrame({"relay": relay, "seq": evicted_seq, "evict": evicted_at})

    return carry


def cap_backlog(matched: DataFrame, plan: ChunkPlan, capacity: int = 100, scope: str = "relay") -> DataFrame:
    """Fates of waiting messages under a bounded backlog.

    ``matched`` is :func:`relayflow.operators.routing.match_backlog` output.
    Adds ``evict_seq`` and ``fate`` ('drained', 'evicted' or 'pending');
    ``drain_seq``, ``drain_conn`` and ``drain_ts`` are kept only for drained
    messages.  Eviction at a sequence beats a drain at the same sequence.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    if scope == "recipient":
        evict = chunked_lead(matched, plan, ["relay", "recipient", "drain_seq"], "seq", capacity, "_evict")
    elif scope == "relay":
        evict = _relay_scope_evictions(matched, plan, capacity)
    else:
        raise ValueError("scope must be 'relay' or 'recipient'")
    evicted = F.col("_evict").isNotNull()
    return evict.select(
        *[c for c in matched.columns if c not in ("drain_seq", "drain_conn", "drain_ts")],
        *[F.when(~evicted, F.col(c)).alias(c) for c in ("drain_seq", "drain_conn", "drain_ts")],
        F.col("_evict").alias("evict_seq"),
        F.when(evicted, "evicted").when(F.col("drain_seq").isNotNull(), "drained").otherwise("pending").alias("fate"),
    )


def _relay_scope_evictions(matched: DataFrame, plan: ChunkPlan, capacity: int) -> DataFrame:
    work_dir(matched.sparkSession)
    # Pandas turns nullable integer columns into floats, which would round
    # 18-digit sequences, so "no drain" is passed as a sentinel.
    keys = with_chunk(
        matched.select("relay", "seq", F.coalesce("drain_seq", F.lit(int(NEVER))).alias("drain")), plan
    )
    local = keys.groupBy("relay", "chunk").applyInPandas(_local_fold(capacity), _LOCAL_SCHEMA)
    if plan.single:
        evictions = local.where(F.col("row") == "evicted").select("relay", "seq", F.col("evict").alias("_evict"))
        return matched.join(evictions, ["relay", "seq"], "left")
    local = local.checkpoint()
    local_evictions = local.where(F.col("row") == "evicted").select("relay", "seq", F.col("evict").alias("_evict"))
    multi = local.where(F.col("row") == "summary").groupBy("relay").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    carried = (
        local.where(F.col("row").isin("open", "summary"))
        .join(multi.select("relay"), "relay", "left_semi")
        .groupBy("relay")
        .applyInPandas(_carry(capacity), "relay string, seq long, evict long")
        .select("relay", "seq", F.col("evict").alias("_evict"))
    )
    evictions = local_evictions.unionByName(carried)
    return matched.join(evictions, ["relay", "seq"], "left")


def waiting_after(fates: DataFrame, points: DataFrame) -> DataFrame:
    """Messages queued at or before each relay's ``point`` and neither drained nor evicted by then."""
    gone = F.least("drain_seq", "evict_seq")  # skips nulls
    return fates.join(F.broadcast(points), "relay").where((F.col("seq") <= F.col("point")) & (gone.isNull() | (gone > F.col("point"))))


def backlog_at(fates: DataFrame, points: DataFrame) -> DataFrame:
    """Messages waiting just after each relay's point (relay, point), oldest first."""
    w = Window.partitionBy("relay").orderBy("seq")
    return waiting_after(fates, points).select(
        "relay", "point", "seq", F.row_number().over(w).alias("position"), "recipient"
    )


def depth_timeline(fates: DataFrame, frame_ts: DataFrame, plan: ChunkPlan) -> DataFrame:
    """Backlog length after every frame that queued, evicted or drained a message.

    Each change is a +1 (queued) or -1 (drained, evicted) event at a sequence;
    the depth is the running sum per relay, computed per chunk of events and
    offset by the totals of earlier chunks.
    """
    ev = fates.select("relay", F.col("seq").alias("at"), F.lit(1).alias("q"), F.lit(0).alias("e"), F.lit(0).alias("d")).unionByName(
        fates.where(F.col("evict_seq").isNotNull()).select(
            "relay", F.col("evict_seq").alias("at"), F.lit(0).alias("q"), F.lit(1).alias("e"), F.lit(0).alias("d")
        )
    ).unionByName(
        fates.where(F.col("fate") == "drained").select(
            "relay", F.col("drain_seq").alias("at"), F.lit(0).alias("q"), F.lit(0).alias("e"), F.lit(1).alias("d")
        )
    )
    per_seq = ev.groupBy("relay", "at").agg(
        F.sum("q").cast("int").alias("queued"), F.sum("e").cast("int").alias("evicted"), F.sum("d").cast("int").alias("drained")
    )
    change = per_seq.withColumn("_delta", F.col("queued") - F.col("evicted") - F.col("drained"))
    depth = chunked_running_sum(change, plan, "at", "_delta", "depth").withColumn("depth", F.col("depth").cast("int"))
    return depth.join(frame_ts, ["relay", "at"], "left").select(
        "relay", F.col("at").alias("seq"), "ts", "depth", "queued", "evicted", "drained"
    )
