"""First copies of received messages, with memory for one hour of each recipient's time."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

HORIZON_MICROS = 3_600_000_000
#: Groups that a recipient's ids are dealt into, so that a busy one is shared by many tasks.
ID_BUCKETS = 64


def _first_copies(key, batches, state):
    """Emit copies unless one not over an hour older was emitted, then forget ids an hour behind the group's latest row."""
    emitted, clock = (json.loads(state.get[0]), state.get[1]) if state.exists else ({}, 0)
    for rows in batches:
        out = []
        for i, micros in rows.sort_values("recv_seq", kind="stable")[["id", "micros"]].itertuples(index=False):
            clock = max(clock, micros)
            if i not in emitted or micros > emitted[i] + HORIZON_MICROS:
                emitted[i] = micros
                out.append((key[0], i, micros))
        yield pd.DataFrame(out, columns=["recipient", "id", "micros"]).astype({"micros": "int64"})
    state.update((json.dumps({i: t for i, t in emitted.items() if t >= clock - HORIZON_MICROS}), clock))


def first_copies_within_horizon(messages: DataFrame) -> DataFrame:
    """``messages(recipient, id, recv_seq, recv_ts)`` -> ``recipient, id, recv_ts`` without copies within the hour.

    No watermark is set: a recipient whose rows come late loses nothing.  A missing
    ``recv_ts`` counts as the start of 1970.
    """
    rows = messages.select(
        "recipient", F.pmod(F.xxhash64("id"), F.lit(ID_BUCKETS)).alias("bucket"), "id", "recv_seq",
        F.coalesce(F.unix_micros("recv_ts"), F.lit(0)).alias("micros"))
    firsts = rows.groupBy("recipient", "bucket").applyInPandasWithState(
        _first_copies, "recipient string, id string, micros long", "emitted string, clock long", "append", GroupStateTimeout.NoTimeout)
    return firsts.select("recipient", "id", F.timestamp_micros("micros").alias("recv_ts"))
