"""Connections and the names they hold.

A connection is named '' from its open row; each valid frame with a
``sender`` renames it, starting after that frame; its close row ends it.
Names are kept as validity intervals ``lo < seq <= hi`` of the relay's
sequence (``hi`` NULL: still open when the log ends), computed with one window
per connection, partitioned by ``(relay, conn_id)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def connection_sessions(events: DataFrame) -> DataFrame:
    """One row per connection with its open and close points."""
    is_open = F.col("kind") == "open"
    is_close = F.col("kind") == "close"
    return events.groupBy("relay", "conn_id").agg(
        F.min(F.when(is_open, F.col("seq"))).alias("open_seq"),
        F.min(F.when(is_open, F.col("ts"))).alias("open_ts"),
        F.min(F.when(is_close, F.col("seq"))).alias("close_seq"),
        F.min(F.when(is_close, F.col("ts"))).alias("close_ts"),
        F.count(F.when(F.col("kind") == "frame", F.lit(1))).alias("n_frames"),
        F.max("seq").alias("last_seq"),
    )


def identity_intervals(events: DataFrame, held: DataFrame | None = None) -> DataFrame:
    """Name history of every connection: ``(relay, conn_id, name, lo, hi)``.

    Consecutive announces of the same name give separate rows; invalid frames
    change nothing.  ``held`` has the names (relay, conn_id, name, lo) that connections
    opened before ``events`` hold when these begin.
    """
    marks = events.where(
        F.col("kind").isin("open", "close") | F.col("is_announce")
    ).select(
        "relay", "conn_id", "kind", "seq",
        F.when(F.col("kind") == "open", F.lit("")).otherwise(F.col("sender")).alias("name"),
    )
    if held is not None:
        marks = marks.unionByName(held.select("relay", "conn_id", F.lit("open").alias("kind"), F.col("lo").alias("seq"), "name"))
    w = Window.partitionBy("relay", "conn_id").orderBy("seq")
    return (
        marks.withColumn("hi", F.lead("seq").over(w))
        .where(F.col("kind") != "close")
        .select("relay", "conn_id", "name", F.col("seq").alias("lo"), "hi")
    )


def merged_bindings(intervals: DataFrame) -> DataFrame:
    """Adjacent intervals of one connection with the same name, merged.

    Keep-alives re-announce the same name every few seconds; merging turns a
    listener's thousands of intervals into one, which keeps the routing joins
    from comparing each message with every keep-alive of a busy name.
    """
    w = Window.partitionBy("relay", "conn_id").orderBy("lo")
    changed = F.coalesce(F.lag("name").over(w) != F.col("name"), F.lit(True))
    runs = intervals.withColumn("_new", changed.cast("int")).withColumn(
        "_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return runs.groupBy("relay", "conn_id", "_run").agg(
        F.first("name").alias("name"),
        F.min("lo").alias("lo"),
        # NULL hi (still open) wins over any bound.
        F.when(F.count(F.lit(1)) > F.count("hi"), F.lit(None)).otherwise(F.max("hi")).cast("long").alias("hi"),
        F.count(F.lit(1)).alias("n_intervals"),
    ).drop("_run")


def final_names(intervals: DataFrame) -> DataFrame:
    """Each connection's last interval: the name it held when the log ended or it closed."""
    w = Window.partitionBy("relay", "conn_id").orderBy(F.col("lo").desc())
    return (
        intervals.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") == 1)
        .drop("_r")
    )


def name_switches(intervals: DataFrame) -> DataFrame:
    """Connections that announced two or more distinct names."""
    w = Window.partitionBy("relay", "conn_id").orderBy("lo")
    # The first interval is the unnamed one that starts at the open row.
    named = intervals.withColumn("_first", F.row_number().over(w) == 1).where(~F.col("_first"))
    w2 = Window.partitionBy("relay", "conn_id").orderBy("lo")
    flagged = named.withColumn(
        "_switch", F.coalesce((F.lag("name").over(w2) != F.col("name")).cast("int"), F.lit(0))
    )
    per_name = flagged.groupBy("relay", "conn_id", "name").agg(F.min("lo").alias("_first_lo"))
    names = per_name.groupBy("relay", "conn_id").agg(
        F.sort_array(F.collect_list(F.struct("_first_lo", "name"))).alias("_names")
    )
    switches = flagged.groupBy("relay", "conn_id").agg(F.sum("_switch").cast("long").alias("n_switches"))
    out = names.join(switches, ["relay", "conn_id"]).where(F.size("_names") >= 2)
    return out.select(
        "relay", "conn_id", F.transform("_names", lambda s: s["name"]).alias("names"), "n_switches"
    )


def presence_intervals(intervals: DataFrame) -> DataFrame:
    """Maximal seq spans during which at least one connection held each name.

    Spans ``(lo, hi]`` of all connections holding the name are merged when
    they overlap or touch, by a sort over ``lo`` and a running maximum of
    ``hi`` per ``(relay, name)``.
    """
    big = F.lit(2**63 - 1)
    spans = intervals.where(F.col("name") != "").select(
        "relay", "name", "lo", F.coalesce("hi", big).alias("_hi")
    )
    w = Window.partitionBy("relay", "name").orderBy("lo", "_hi")
    prev_max = F.max("_hi").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = spans.withColumn("_new", F.when(prev_max.isNull() | (prev_max < F.col("lo")), 1).otherwise(0))
    grouped = starts.withColumn(
        "_grp", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    merged = grouped.groupBy("relay", "name", "_grp").agg(
        F.min("lo").alias("start_seq"), F.max("_hi").alias("_end"), F.count(F.lit(1)).alias("n_intervals")
    )
    return merged.select(
        "relay", "name", "start_seq",
        F.when(F.col("_end") == big, F.lit(None)).otherwise(F.col("_end")).cast("long").alias("end_seq"),
        "n_intervals",
    )


def _minute(c):
    return F.date_trunc("minute", c)


def connection_marks(events: DataFrame) -> DataFrame:
    """Per connection: open, close and first valid announce times (each may be NULL)."""
    return events.groupBy("relay", "conn_id").agg(
        F.min(F.when(F.col("kind") == "open", F.col("ts"))).alias("_open"),
        F.min(F.when(F.col("kind") == "close", F.col("ts"))).alias("_close"),
        F.min(F.when(F.col("is_announce"), F.col("ts"))).alias("_named"),
    )


def open_connections_by_minute(events: DataFrame) -> DataFrame:
    """Per relay and UTC minute, connections open and those already named (see :func:`minute_timeline`)."""
    span = events.groupBy("relay").agg(F.min("ts").alias("_lo"), F.max("ts").alias("_hi"))
    return minute_timeline(connection_marks(events), span)


def minute_timeline(marks: DataFrame, span: DataFrame) -> DataFrame:
    """Per relay and UTC minute, connections open and those already named.

    A connection counts in minute ``m`` from the minute of its open row
    (named: of its first valid announce) until the minute after its close row.
    Each connection contributes +1 and -1 at those minutes; the counts are
    running sums over a relay's minutes, whose number is bounded by the log's
    time span, not its size.  ``span`` holds each relay's least and greatest
    ``ts`` as ``_lo`` and ``_hi``.
    """
    per_conn = marks.where(F.col("_open").isNotNull()).withColumn(
        # A clock that steps back may date the announce before the open row.
        "_named", F.when(F.col("_named").isNotNull(), F.greatest("_open", "_named")))
    end = _minute(F.col("_close")) + F.expr("INTERVAL 1 MINUTE")
    deltas = per_conn.select(
        "relay",
        F.explode(F.array(
            F.struct(_minute(F.col("_open")).alias("m"), F.lit(1).alias("o"), F.lit(0).alias("n")),
            # greatest() skips NULLs, so a connection with no close gets no -1.
            F.struct(F.when(end.isNotNull(), F.greatest(_minute(F.col("_open")), end)).alias("m"),
                     F.lit(-1).alias("o"), F.lit(0).alias("n")),
            F.struct(_minute(F.col("_named")).alias("m"), F.lit(0).alias("o"), F.lit(1).alias("n")),
            F.struct(F.when(end.isNotNull() & F.col("_named").isNotNull(), F.greatest(_minute(F.col("_named")), end))
                     .alias("m"), F.lit(0).alias("o"), F.lit(-1).alias("n")),
        )).alias("d"),
    ).select("relay", "d.*").where(F.col("m").isNotNull())
    per_minute = deltas.groupBy("relay", "m").agg(F.sum("o").alias("o"), F.sum("n").alias("n"))
    minutes = span.select(
        "relay", F.explode(F.sequence(_minute(F.col("_lo")), _minute(F.col("_hi")), F.expr("INTERVAL 1 MINUTE"))).alias("m")
    )
    timeline = minutes.join(per_minute, ["relay", "m"], "full_outer").fillna(0, ["o", "n"])
    w = Window.partitionBy("relay").orderBy("m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = timeline.select("relay", "m", F.sum("o").over(w).alias("n_open"), F.sum("n").over(w).alias("n_named"))
    return counted.join(minutes, ["relay", "m"], "left_semi").select(
        "relay", F.col("m").alias("minute"), F.col("n_open").cast("long").alias("n_open"),
        F.col("n_named").cast("long").alias("n_named"),
    )
