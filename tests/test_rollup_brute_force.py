"""Department rollups against a plain-Python walk of the tree on the sf0.1 ledger dataset."""

from decimal import Decimal

from pyspark.sql import functions as F

from sparkfin.operators import datasets as ds
from sparkfin.operators import hierarchy
from sparkfin.plans import hub
from sparkfin.sources.tables import read_table
from sparkfin.sources.uploads import parse_uploads


def subtree(root, children):
    seen, stack = {root}, [root]
    while stack:
        for c in children.get(stack.pop(), ()):
            if c not in seen:
                seen.add(c)
                stack.append(c)
    return seen


def test_rollup_matches_python(spark, data_root):
    sf = f"{data_root}/sf0.1"
    maps = read_table(spark, sf, "hub_field_maps")
    rec = parse_uploads(read_table(spark, sf, "hub_uploads")).checkpoint()
    rows_df = ds.build_dataset(rec.filter(F.col("dataset_id") == hub.GL), maps, hub.GL,
                               fields=hub.DATASET_FIELDS[hub.GL]).checkpoint()
    nodes_df = read_table(spark, sf, "dept_nodes")
    rules_df = read_table(spark, sf, "dept_rules").filter(F.col("dataset_id") == hub.GL)
    got = {r[0]: (r[1], r[2]) for r in
           hierarchy.department_rollup(rows_df, nodes_df, rules_df).collect()}

    nodes = [r.asDict() for r in nodes_df.collect()]
    children = {}
    for n in nodes:
        children.setdefault(n["parent_id"], []).append(n["id"])
    rules = [r.asDict() for r in rules_df.collect()]
    rows = [r.asDict() for r in rows_df.collect()]
    for n in nodes:
        tree = subtree(n["id"], children)
        mine = [r for r in rules if r["department_id"] in tree]
        covered = rows if not mine else [
            row for row in rows
            if any(row.get(r["field_name"]) is not None and str(row[r["field_name"]]) == r["field_value"]
                   for r in mine)]
        amount = sum((row["amount"] or Decimal(0) for row in covered), Decimal(0))
        assert got[n["id"]] == (len(covered), amount), n["id"]


def test_a_long_chain_and_cycles_are_walked(spark):
    """A chain of 1,500 departments gives over a million pairs; below it hang a cycle of five and a node that is its own parent."""
    rows = [(f"c{k}", f"n{k}", f"c{k - 1}" if k else None, k) for k in range(1500)]
    rows += [(f"o{k}", "loop", f"o{(k + 1) % 5}", 0) for k in range(5)] + [("u", "under", "o2", 0), ("s", "self", "s", 0)]
    nodes = spark.createDataFrame(rows, "id string, name string, parent_id string, level int")
    pairs = hierarchy.descendants(nodes)
    chain = pairs.where("ancestor_id LIKE 'c%'")
    far = chain.where("depth != int(substr(descendant_id, 2)) - int(substr(ancestor_id, 2))")
    assert chain.count() == 1500 * 1501 // 2 and far.count() == 0
    rest = {(r[0], r[1]): r[2] for r in pairs.where("ancestor_id NOT LIKE 'c%'").collect()}
    assert rest == {(f"o{a}", f"o{b}"): (a - b) % 5 for a in range(5) for b in range(5)} | {
        (f"o{a}", "u"): (a - 2) % 5 + 1 for a in range(5)} | {("u", "u"): 0, ("s", "s"): 0}


def test_period_rollup_adds_up_to_the_rollup(spark, data_root):
    sf = f"{data_root}/sf0.1"
    by_period = hub.dataset_rollup_by_period(spark, sf).checkpoint()
    assert 0 < by_period.count() == by_period.select("dataset_id", "department_id", "period", "field").distinct().count()
    added = (by_period.filter((F.col("dataset_id") == hub.GL) & (F.col("field") == "amount")).groupBy("department_id")
             .agg(F.sum("row_count"), F.sum("total")).collect())
    whole = {r[0]: (r[1], r[2]) for r in hub.department_rollup(spark, sf).collect()}
    assert {r[0]: (r[1], round(Decimal(r[2]), 2)) for r in added} == whole and len(whole) > 5
