"""Connected groups of an undirected graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfin.llm.store import stored


def _order(step: int, node: str) -> Column:
    """A new random order of the nodes in every step; the first takes them as they are."""
    return F.struct((F.xxhash64(F.lit(step), node) if step else F.lit(0).cast("long")).alias("order"), F.col(node).alias("node"))


def connected_groups(edges: DataFrame) -> DataFrame:
    """id and group (the smallest id it is connected to) of every node linked to another one.

    Every step merges each node into the first of its neighbours, in an order drawn anew, and goes
    on with the edges between merged nodes. On average that leaves a fixed share of the nodes, so
    the number of steps grows with the logarithm of the graph and later steps are small. Every
    step is written to the shared folder. Edges (a, b) with a null end or equal ends are ignored.
    """
    live = stored(edges.select("a", "b").where("a <> b").distinct(), "edges")
    merges: list[DataFrame] = []
    while not live.isEmpty():
        step = len(merges)
        both = live.unionByName(live.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = F.least(_order(step, "id"), F.min(_order(step, "b")))
        merges.append(stored(both.withColumnRenamed("a", "id").groupBy("id").agg(first.alias("first"))
                             .select("id", F.col("first.node").alias("group")), "merges"))
        end = lambda name: merges[-1].select(F.col("id").alias(name), F.col("group").alias(f"{name}_group"))
        live = live.join(end("a"), "a").join(end("b"), "b").select(F.col("a_group").alias("a"), F.col("b_group").alias("b"))
        live = stored(live.where("a <> b").distinct(), "edges")
    if not merges:
        return live.select(F.col("a").alias("id"), F.col("b").alias("group"))
    groups = merges.pop()
    while merges:
        later = groups.select(F.col("id").alias("group"), F.col("group").alias("last"))
        groups = merges.pop().join(later, "group", "left").select("id", F.coalesce("last", "group").alias("group"))
    groups = stored(groups, "groups")
    return stored(groups.join(groups.groupBy("group").agg(F.min("id").alias("smallest")), "group").select("id", F.col("smallest").alias("group")), "groups")
