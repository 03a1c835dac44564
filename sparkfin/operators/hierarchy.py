"""Department hierarchy: descendants, forest layout and dataset rollups per subtree.

Walks double their reach: a round joins every known pair with the pairs exactly as far apart as the
reach so far, so a chain of a thousand levels takes ten rounds. Each round keeps the shortest distance
of a pair and writes its result to the checkpoint folder. A ``parent_id`` that names no node makes the
node a root; on a cycle every node is below every other, and the walk ends once nothing is farther away.

Rollups first add up rows with equal values in the fields that rules look at. Only these groups, whose
number does not grow with the rows, are matched to departments, each counted once per subtree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfin.session import ensure_checkpoint_dir


def _nodes(nodes: DataFrame) -> DataFrame:
    return nodes.select("id", "name", "parent_id", "level")


def descendants(nodes: DataFrame) -> DataFrame:
    """``(ancestor_id, descendant_id, depth)`` for every node and each node below it, itself at 0.

    Pairs reachable by several paths keep the smallest depth.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    ids = nodes.select("id").where("id IS NOT NULL").distinct()
    itself = ids.select(F.col("id").alias("ancestor_id"), F.col("id").alias("descendant_id"), F.lit(0).alias("depth"))
    links = nodes.select(F.col("parent_id").alias("ancestor_id"), F.col("id").alias("descendant_id"), F.lit(1).alias("depth"))
    links = links.join(ids.withColumnRenamed("id", "ancestor_id"), "ancestor_id", "left_semi").select(*itself.columns)

    def shortest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("ancestor_id", "descendant_id").agg(F.min("depth").alias("depth")).checkpoint()

    reach, pairs = 1, shortest(itself.unionByName(links))
    while True:
        jumps = pairs.where(F.col("depth") == reach).select(F.col("ancestor_id").alias("higher"), F.col("descendant_id").alias("ancestor_id"))
        if jumps.isEmpty():
            return pairs
        farther = (pairs.where("depth > 0").join(jumps, "ancestor_id")
                   .select(F.col("higher").alias("ancestor_id"), "descendant_id", (F.col("depth") + reach).alias("depth")))
        pairs = shortest(pairs.unionByName(farther))
        reach *= 2


def department_tree(nodes: DataFrame) -> DataFrame:
    """Each node's root, depth below it, path of names from it, and ordered child ids.

    Roots are nodes whose parent is NULL or missing, plus nodes on a cycle (they never reach a
    root). Each node hangs under the nearest root above it.
    """
    pairs = descendants(nodes)
    n = _nodes(nodes)
    ids = n.select(F.col("id").alias("pid"))
    no_parent = n.join(ids, n["parent_id"] == ids["pid"], "left_anti").select("id")
    # x is on a cycle when its parent is one of its own descendants.
    on_cycle = n.join(pairs, (pairs["ancestor_id"] == n["id"]) & (pairs["descendant_id"] == n["parent_id"]), "left_semi").select("id")
    roots = no_parent.unionByName(on_cycle).distinct()
    placed = (pairs.join(roots.withColumnRenamed("id", "ancestor_id"), "ancestor_id", "left_semi")
              .groupBy("descendant_id").agg(F.min(F.struct("depth", F.col("ancestor_id").alias("root_id"))).alias("p")))
    above = pairs.join(placed, "descendant_id").where(F.col("depth") <= F.col("p.depth"))
    paths = (above.join(n.select(F.col("id").alias("ancestor_id"), "name"), "ancestor_id")
             .groupBy(F.col("descendant_id").alias("id"))
             .agg(F.first("p").alias("p"), F.sort_array(F.collect_list(F.struct((-F.col("depth")).alias("order"), "name"))).alias("names")))
    kids = (n.filter(F.col("parent_id").isNotNull())
            .groupBy(F.col("parent_id").alias("id"))
            .agg(F.sort_array(F.collect_list(F.struct("level", "name", "id"))).alias("kids")))
    out = n.join(paths, "id", "left").join(kids, "id", "left")
    children = F.coalesce(F.transform("kids", lambda k: k.getField("id")), F.array().cast("array<string>"))
    return out.select("id", "name", F.col("p.root_id").alias("root_id"), F.col("p.depth").cast("int").alias("depth"),
                      F.col("names.name").alias("path"), children.alias("children"))


def subtree_totals(rows: DataFrame, nodes: DataFrame, rules: DataFrame, numbers: Sequence[str], period: str | None = None,
                   pairs: DataFrame | None = None) -> DataFrame:
    """``department_id``, ``period``, ``row_count`` and the sum of every number, per department and period of the rows.

    A row belongs to a department if it matches any rule ``field_name = field_value`` of its subtree,
    compared as exact text; it counts once. A subtree without rules covers every row. Without a
    ``period`` column there is one period, NULL. ``pairs`` are the nodes' ``descendants``, if known.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    pairs = descendants(nodes) if pairs is None else pairs
    # Rules are configuration: their field names are few.
    fields = sorted({r[0] for r in rules.select("field_name").distinct().collect()} & set(rows.columns))
    by = F.col(period) if period else F.lit(None).cast("string")
    sums = [F.sum(F.col(f"`{c}`")).alias(f"total_{i}") for i, c in enumerate(numbers)]
    groups = (rows.groupBy(by.alias("period"), *[F.col(f"`{f}`").cast("string").alias(f"value_{i}") for i, f in enumerate(fields)])
              .agg(F.count(F.lit(1)).alias("row_count"), *sums)
              .withColumn("group", F.monotonically_increasing_id()).checkpoint())
    totals = [F.sum(c).alias(c) for c in ("row_count", *[f"total_{i}" for i in range(len(numbers))])]

    above = pairs.select(F.col("descendant_id").alias("department_id"), "ancestor_id")
    ruled = rules.join(above, "department_id").select("ancestor_id", "field_name", "field_value").distinct()
    values = F.array(*[F.struct(F.lit(f).alias("field_name"), F.col(f"value_{i}").alias("field_value")) for i, f in enumerate(fields)]) \
        if fields else F.array().cast("array<struct<field_name:string,field_value:string>>")
    matched = (groups.select("group", F.inline(values)).join(ruled, ["field_name", "field_value"])
               .select("ancestor_id", "group").distinct().join(groups, "group")
               .groupBy(F.col("ancestor_id").alias("department_id"), "period").agg(*totals))
    overall = groups.groupBy("period").agg(*totals)
    if not period:
        overall = groups.agg(*totals).withColumn("period", F.lit(None).cast("string"))
    # Every department has a row for every period; periods are bounded by the calendar.
    listed = overall.agg(F.collect_list(F.struct("period", *[F.col(t).alias(f"all_{t}") for t in overall.columns if t != "period"]))).scalar()
    with_rules = ruled.select(F.col("ancestor_id").alias("department_id"), F.lit(True).alias("has_rules")).distinct()
    grid = (nodes.select(F.col("id").alias("department_id")).distinct().join(with_rules, "department_id", "left")
            .select("department_id", "has_rules", F.inline(listed)))
    mine = matched.select(F.col("department_id").alias("of"), F.col("period").alias("in"), *[F.col(c) for c in matched.columns[2:]])
    both = grid.join(mine, (F.col("department_id") == F.col("of")) & F.col("period").eqNullSafe(F.col("in")), "left")

    def chosen(name: str) -> Column:
        return F.coalesce(F.when(F.col("has_rules"), F.col(name)).otherwise(F.col(f"all_{name}")), F.lit(0))

    return both.select("department_id", "period", chosen("row_count").cast("bigint").alias("row_count"),
                       *[chosen(f"total_{i}").alias(c) for i, c in enumerate(numbers)])


def department_rollup(rows: DataFrame, nodes: DataFrame, rules: DataFrame, amount_col: str = "amount") -> DataFrame:
    """Row count and amount per department over rows matching any rule in its subtree."""
    return (subtree_totals(rows, nodes, rules, [amount_col])
            .select("department_id", "row_count", F.col(f"`{amount_col}`").cast("decimal(28,2)").alias("amount")))
