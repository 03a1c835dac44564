"""Calculated fields compiled to Spark against a plain-Python evaluator of the same rules."""

import ast
import math
from decimal import ROUND_HALF_EVEN, Decimal

from pyspark.sql import functions as F

from sparkfin.operators import datasets as ds
from sparkfin.plans import hub
from sparkfin.sources.tables import read_table
from sparkfin.sources.uploads import parse_uploads


class Bad(Exception):
    pass


def evaluate(node, row, column):
    """One formula on one row; ``column(expr)`` gives an aggregate's value over all rows."""
    def ev(n):
        return evaluate(n, row, column)
    if isinstance(node, ast.Expression):
        return ev(node.body)
    if isinstance(node, ast.Constant):
        return float(node.value) if isinstance(node.value, (int, float)) else node.value
    if isinstance(node, ast.Name):
        if node.id not in row:
            raise Bad(node.id)
        v = row[node.id]
        return float(v) if isinstance(v, Decimal) else v
    if isinstance(node, ast.BinOp):
        a, b = ev(node.left), ev(node.right)
        if isinstance(node.op, ast.Add) and isinstance(a, str) and isinstance(b, str):
            return a + b
        if a is None or b is None:
            return None
        if isinstance(node.op, ast.Add):
            return a + b
        if isinstance(node.op, ast.Sub):
            return a - b
        if isinstance(node.op, ast.Mult):
            return a * b
        if isinstance(node.op, ast.Div):
            return 0.0 if b == 0 else a / b
        if isinstance(node.op, ast.FloorDiv):
            return None if b == 0 else float(math.floor(a / b))
        if isinstance(node.op, ast.Mod):
            return None if b == 0 else a - b * math.floor(a / b)
    if isinstance(node, ast.Compare):
        vals = [ev(node.left)] + [ev(c) for c in node.comparators]
        if any(v is None for v in vals):
            return None
        ops = {ast.Gt: lambda x, y: x > y, ast.Lt: lambda x, y: x < y, ast.GtE: lambda x, y: x >= y,
               ast.LtE: lambda x, y: x <= y, ast.Eq: lambda x, y: x == y, ast.NotEq: lambda x, y: x != y}
        return all(ops[type(o)](x, y) for o, x, y in zip(node.ops, vals, vals[1:]))
    if isinstance(node, ast.Call):
        name = node.func.id.upper()
        if name in ("SUM", "AVG", "COUNT", "MIN", "MAX"):
            return column(node)
        args = [ev(a) for a in node.args]
        if name == "IF":
            if args[0] is None:
                return None
            return args[1] if args[0] else args[2]
        if name == "ROUND":
            if args[0] is None:
                return None
            places = int(args[1]) if len(args) > 1 else 0
            return float(Decimal(repr(args[0])).quantize(Decimal(1).scaleb(-places), ROUND_HALF_EVEN))
        if name == "ABS":
            return None if args[0] is None else abs(args[0])
    raise Bad(ast.dump(node))


def test_calculated_fields_match_python(spark, data_root):
    sf = f"{data_root}/sf0.1"
    maps = read_table(spark, sf, "hub_field_maps")
    rec = parse_uploads(read_table(spark, sf, "hub_uploads")).checkpoint()
    rows_df = ds.build_dataset(rec.filter(F.col("dataset_id") == hub.GL), maps, hub.GL,
                               fields=hub.DATASET_FIELDS[hub.GL]).checkpoint()
    formulas = [(n, f) for _, n, f, _ in hub.formulas_of(spark, sf, hub.GL)]
    got = {(r["_import_id"], r["_row_no"]): r for r in ds.calculated_columns(rows_df, formulas).collect()}
    rows = [r.asDict() for r in rows_df.collect()]
    assert rows
    for name, text in formulas:
        try:
            tree = ast.parse(text, mode="eval")
        except SyntaxError:
            tree = None

        def column(call):
            vals = [evaluate(call.args[0], r, None) for r in rows] if call.args else [1.0] * len(rows)
            nums = [v for v in vals if isinstance(v, float)]
            kind = call.func.id.upper()
            if kind == "COUNT":
                return float(len(nums))
            if not nums:
                return 0.0
            return {"SUM": sum(nums), "AVG": sum(nums) / len(nums), "MIN": min(nums), "MAX": max(nums)}[kind]

        agg_cache = {}
        for r in rows:
            try:
                expected = evaluate(tree, r, lambda c: agg_cache.setdefault(ast.dump(c), column(c))) if tree else None
            except Bad:
                expected = None
            if isinstance(expected, bool):
                expected = float(expected)
            r[name] = expected
            actual = got[(r["_import_id"], r["_row_no"])][name]
            if isinstance(expected, float) and actual is not None:
                assert math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9), (name, r["_row_no"])
            else:
                assert actual == expected, (name, r["_row_no"], actual, expected)
