"""Connected components of large graphs.

Edges are rewired until every node points at the smallest node of its component:
each node's larger neighbours move to its smallest one, then its smaller
neighbours do.  The number of rounds grows with the logarithm of the longest
chain.  Every round is a few joins and aggregations keyed by node; its result is
checkpointed to the shared folder so the plan does not grow with the rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relayflow.session import work_dir


#: Edges that one task takes: small graphs need few tasks and no shuffle.
EDGES_PER_TASK = 200_000


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every node's larger neighbours to its smallest neighbour (or itself)."""
    ways = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    both = edges.select(F.inline(ways))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").select(F.inline(F.array(
        F.struct(F.col("b").alias("a"), F.col("m").alias("b")), F.struct("a", F.col("m").alias("b")))))
    return moved.where("a > b").distinct()


def component_labels(pairs: DataFrame) -> DataFrame:
    """``pairs(src, dst)`` -> ``(name, component)`` of every linked node; component = smallest node."""
    work_dir(pairs.sparkSession)
    edges = pairs.where("src <> dst").select(
        F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")).distinct().checkpoint()
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
        edges = _small_star(_large_star(edges.coalesce(1 + now[0] // EDGES_PER_TASK))).checkpoint()
    roots = edges.select(F.col("b").alias("name")).distinct()
    return edges.select(F.col("a").alias("name"), F.col("b").alias("component")).unionByName(
        roots.select("name", F.col("name").alias("component")))


def connected_components(pairs: DataFrame) -> DataFrame:
    """``pairs(src, dst)`` -> ``(name, component, size)``, names linked only to themselves included."""
    linked = component_labels(pairs)
    alone = pairs.where("src = dst").select(F.col("src").alias("name")).distinct().join(linked, "name", "left_anti")
    labels = linked.unionByName(alone.select("name", F.col("name").alias("component")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("name", "component", "size")
