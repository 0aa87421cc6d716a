"""Sequence chunks: split each relay's sequence into ranges of bounded size.

Per-relay computations that follow the log order (as-of matching, running
maxima, the backlog fold) would otherwise put a whole relay -- or one busy
name on it -- into a single task.  Each relay's ``seq`` range is cut into
equal-width chunks sized so that a chunk holds about ``rows_per_chunk`` log
rows; work runs per chunk in parallel and a small per-chunk summary carries
what crosses chunk boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_CHUNK = 2_000_000


# Up to this many relays the chunk bounds are inlined as literals; beyond it
# they are joined from a broadcast table (one row per relay).
MAX_INLINE_RELAYS = 64


class ChunkPlan:
    """Per relay: first sequence, chunk width and number of chunks.

    Built from one aggregation whose result has one row per relay, so it is
    collected to the driver; every later use is a literal expression.  When no
    relay needs more than one chunk (``single``), callers skip the
    cross-chunk steps altogether.
    """

    def __init__(self, spark, rows):
        self.spark = spark
        self.rows = {r[0]: (int(r[1]), int(r[2]), int(r[3])) for r in rows}

    @classmethod
    def of(cls, events: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> "ChunkPlan":
        stats = events.groupBy("relay").agg(
            F.min("seq").alias("lo"), F.max("seq").alias("hi"), F.count(F.lit(1)).alias("n")
        ).collect()
        rows = []
        for r in stats:
            n_chunks = max(1, -(-r.n // rows_per_chunk))
            width = (r.hi - r.lo) // n_chunks + 1
            rows.append((r.relay, r.lo, width, n_chunks))
        return cls(events.sparkSession, rows)

    @property
    def single(self) -> bool:
        return all(n == 1 for (_, _, n) in self.rows.values())

    def table(self) -> DataFrame:
        return self.spark.createDataFrame(
            [(k, lo, w) for k, (lo, w, _) in self.rows.items()], "relay string, _c_lo long, _c_width long"
        )


def chunk_plan(events: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> ChunkPlan:
    return ChunkPlan.of(events, rows_per_chunk)


def with_chunk(df: DataFrame, plan: ChunkPlan, seq_col: str = "seq", name: str = "chunk") -> DataFrame:
    """Add the chunk number of ``seq_col`` (and its bounds ``_c_start``, ``_c_end``)."""
    if len(plan.rows) <= MAX_INLINE_RELAYS:
        lo = F.lit(None).cast("long")
        width = F.lit(None).cast("long")
        for relay, (r_lo, r_width, _) in plan.rows.items():
            lo = F.when(F.col("relay") == relay, F.lit(r_lo)).otherwise(lo)
            width = F.when(F.col("relay") == relay, F.lit(r_width)).otherwise(width)
        joined = df.withColumn("_c_lo", lo).withColumn("_c_width", width)
    else:
        joined = df.join(F.broadcast(plan.table()), "relay")
    # Integer division: sequences exceed 2**53 and must not pass through doubles.
    idx = F.greatest(F.lit(0), F.expr(f"({seq_col} - _c_lo) div _c_width")).cast("long")
    return (
        joined.withColumn(name, idx)
        .withColumn("_c_start", F.col("_c_lo") + F.col(name) * F.col("_c_width"))
        .withColumn("_c_end", F.col("_c_lo") + (F.col(name) + 1) * F.col("_c_width"))
        .drop("_c_lo", "_c_width")
    )


def chunked_running_sum(df: DataFrame, plan: ChunkPlan, order_col: str, value_col: str, out_col: str) -> DataFrame:
    """Running sum of ``value_col`` per relay in ``order_col`` order (rows up to and including the current).

    Summed per chunk in parallel, then offset by the totals of earlier chunks
    (a window over one row per chunk).  ``order_col`` must be unique per relay.
    """
    if plan.single:
        w = Window.partitionBy("relay").orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return df.withColumn(out_col, F.sum(value_col).over(w))
    c = with_chunk(df, plan, order_col, "_chunk").drop("_c_start", "_c_end")
    w = Window.partitionBy("relay", "_chunk").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = c.withColumn("_local", F.sum(value_col).over(w))
    totals = c.groupBy("relay", "_chunk").agg(F.sum(value_col).alias("_tot"))
    wt = Window.partitionBy("relay").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("relay", "_chunk", F.coalesce(F.sum("_tot").over(wt), F.lit(0)).alias("_off"))
    return local.join(offsets, ["relay", "_chunk"]).withColumn(
        out_col, F.col("_local") + F.col("_off")
    ).drop("_local", "_off", "_chunk")


def chunked_max_before(df: DataFrame, plan: ChunkPlan, order_col: str, value_col: str, out_col: str) -> DataFrame:
    """Greatest ``value_col`` over the relay's rows with a smaller ``order_col`` (NULL for the first)."""
    if plan.single:
        w = Window.partitionBy("relay").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumn(out_col, F.max(value_col).over(w))
    c = with_chunk(df, plan, order_col, "_chunk").drop("_c_start", "_c_end")
    w = Window.partitionBy("relay", "_chunk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = c.withColumn("_local", F.max(value_col).over(w))
    maxima = c.groupBy("relay", "_chunk").agg(F.max(value_col).alias("_mx"))
    wt = Window.partitionBy("relay").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = maxima.select("relay", "_chunk", F.max("_mx").over(wt).alias("_prev"))
    return local.join(offsets, ["relay", "_chunk"]).withColumn(
        out_col, F.greatest("_local", "_prev")
    ).drop("_local", "_prev", "_chunk")


def chunked_row_number(df: DataFrame, plan: ChunkPlan, keys: list[str], order: list, chunk_on: str,
                       out_col: str = "rank") -> DataFrame:
    """``row_number()`` over ``keys`` in ``order``, computed per sequence chunk.

    ``order`` must start with ``chunk_on`` (a relay sequence), so chunks are
    contiguous in the order.  Rows are numbered within their chunk and offset
    by the row counts of the same keys in earlier chunks, so one busy key is
    spread over as many tasks as it has chunks.  With a single chunk per relay
    it is a plain window.
    """
    if plan.single:
        return df.withColumn(out_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long"))
    c = with_chunk(df, plan, chunk_on, "_chunk").drop("_c_start", "_c_end")
    local = c.withColumn("_local", F.row_number().over(Window.partitionBy(*keys, "_chunk").orderBy(*order)))
    counts = c.groupBy(*keys, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    wt = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_chunk", F.coalesce(F.sum("_n").over(wt), F.lit(0)).alias("_off"))
    joined = local.join(offsets.withColumnRenamed("_chunk", "_ochunk").select(
        *[F.col(k).alias(f"_o_{k}") for k in keys], "_ochunk", "_off"
    ), [F.col(k).eqNullSafe(F.col(f"_o_{k}")) for k in keys] + [F.col("_chunk") == F.col("_ochunk")])
    return joined.withColumn(out_col, (F.col("_local") + F.col("_off")).cast("long")).drop(
        "_local", "_off", "_chunk", "_ochunk", *[f"_o_{k}" for k in keys]
    )


def chunked_lead(df: DataFrame, plan: ChunkPlan, keys: list[str], seq_col: str, k: int, out_col: str) -> DataFrame:
    """``lead(seq_col, k)`` over ``keys`` ordered by ``seq_col``, without one task per key.

    Rows get a global rank per key (:func:`chunked_row_number`); the value
    ``k`` places later is found by an equi-join on ``(keys, rank + k)``.
    """
    if plan.single:
        return df.withColumn(out_col, F.lead(seq_col, k).over(Window.partitionBy(*keys).orderBy(seq_col)))
    ranked = chunked_row_number(df, plan, keys, [seq_col], seq_col, "_rank")
    later = ranked.select(*[F.col(c).alias(f"_l_{c}") for c in keys], (F.col("_rank") - k).alias("_l_rank"),
                          F.col(seq_col).alias(out_col))
    cond = [F.col(c).eqNullSafe(F.col(f"_l_{c}")) for c in keys] + [F.col("_rank") == F.col("_l_rank")]
    return ranked.join(later, cond, "left").drop("_rank", "_l_rank", *[f"_l_{c}" for c in keys])
