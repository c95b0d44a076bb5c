import math
import random
from collections import Counter
from itertools import combinations

import pytest

from washbay.jobs import relations
from washbay.operators import dependencies
from washbay.operators.dependencies import find_dependencies


def by_every_rule(df, max_violations=0.05, rows_per_value=5):
    """The rules that hold, counting each one in turn."""
    gone = lambda v: v is None or isinstance(v, float) and math.isnan(v)
    rows = [[None if gone(v) else repr(v) for v in row] for row in df.collect()]
    names, held = df.columns, {}
    for size in (1, 2):
        for x in combinations(range(len(names)), size):
            for y in set(range(len(names))) - set(x):
                if size == 2 and any(((c,), y) in held for c in x):
                    continue
                pairs = Counter((tuple(r[c] for c in x), r[y]) for r in rows if None not in [r[c] for c in (*x, y)])
                most, n = {}, sum(pairs.values())
                for (value, _), count in pairs.items():
                    most[value] = max(most.get(value, 0), count)
                violations = n - sum(most.values())
                if n and violations <= max_violations * n and n >= rows_per_value * len(most):
                    held[x, y] = ([names[c] for c in x], names[y], n, violations / n)
    return sorted(held.values())


def test_rules_of_a_made_up_table(spark):
    draw = random.Random(2)
    rows = []
    for i in range(900):
        a, b = draw.randrange(6), draw.randrange(5)
        both = None if draw.random() < 0.1 else a * b if draw.random() < 0.97 else -1
        rows.append((i, a, b, both, f"n{a % 3}", float("nan") if draw.random() < 0.5 else a / 2, [a, None] if a % 2 else [None, a], (None, "x") if b % 2 else ("x", None)))
    shape = "id int, a int, b int, both int, named string, half double, listed array<int>, parts struct<p: string, q: string>"
    df = spark.createDataFrame(rows, shape)
    got = sorted(find_dependencies(df))
    assert got == by_every_rule(df)
    assert (["a", "b"], "both") in [r[:2] for r in got] and (["a"], "named") in [r[:2] for r in got]
    assert find_dependencies(df.where("false")) == []


def test_only_rules_that_nearly_hold_are_counted_over_all_rows(spark, monkeypatch):
    draw, rows = random.Random(4), []
    for i in range(6000):
        a, b = draw.randrange(700), draw.randrange(800)
        rows.append((i, a, b, a * 7 % 701 if draw.random() < 0.97 else None if draw.random() < 0.5 else -1, draw.randrange(900), draw.randrange(40)))
    df = spark.createDataFrame(rows, "id int, a int, b int, of_a int, c int, d int")
    counted, count = {}, dependencies._counted

    def noted(codes, rules, parts=1):
        counted.setdefault(parts, set()).update(rules)
        return count(codes, rules, parts)

    monkeypatch.setattr(dependencies, "_counted", noted)
    monkeypatch.setattr(dependencies, "SAMPLE", 20)  # too few to rule anything out
    monkeypatch.setattr(dependencies, "PART_ROWS", 1000)
    got = sorted(find_dependencies(df))
    assert got == by_every_rule(df) and (["a"], "of_a") in [r[:2] for r in got]
    assert len(counted[6]) > 15 and len(counted[1]) < len(counted[6]) / 3


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_rules_of_the_given_tables(spark, data_root, tables):
    got = relations.column_dependencies(spark, f"{data_root}/{tables}").collect()
    for table in ("movies", "partner_films"):
        want = by_every_rule(spark.read.parquet(f"{data_root}/{tables}/{table}.parquet"))
        assert sorted(tuple(r[1:]) for r in got if r["table_name"] == table) == want
