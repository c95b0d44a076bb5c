import math
import re
from collections import Counter
from itertools import combinations

import pytest

from washbay.jobs import relations
from washbay.operators import links
from washbay.operators.formats import text_formats
from washbay.operators.gaps import missing_together
from washbay.operators.links import find_links

TABLES = ("movies", "partner_films")


def read(spark, folder, table):
    return spark.read.parquet(f"{folder}/{table}.parquet")


def missing(value):
    return value is None or isinstance(value, float) and math.isnan(value)


def gaps_by_counting(df, min_percent=1):
    rows = [frozenset(c for c, v in zip(df.columns, row) if missing(v)) for row in df.collect()]
    patterns, n = Counter(rows), len(rows)
    sets = {frozenset(s) for pattern in patterns for s in [pattern & other for other in patterns]}  # what rows share is as large as can be
    found = set()
    for some in sets:
        count = sum(k for pattern, k in patterns.items() if some <= pattern)
        if len(some) > 1 and 100 * count >= min_percent * n:
            independent = math.prod(sum(k for pattern, k in patterns.items() if c in pattern) / n for c in some)
            found.add((tuple(c for c in df.columns if c in some), count, round(count / n, 9), round(count / n / independent, 6)))
    return found


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_columns_missing_together(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    got = relations.columns_missing_together(spark, folder).collect()
    for table in TABLES:
        rows = {(tuple(r["column_names"]), r["row_count"], round(r["support"], 9), round(r["lift"], 6)) for r in got if r["table_name"] == table}
        assert rows == gaps_by_counting(read(spark, folder, table))


def test_nothing_missing_and_no_rows(spark):
    df = spark.createDataFrame([(1, 2.0), (3, 4.0)], "a int, b double")
    assert missing_together(df).count() == 0 and missing_together(df.where("false")).count() == 0


def formats_by_counting(values):
    values = [v for v in values if v is not None]
    letters = re.compile(r"[^\W\d_]+")
    runs = re.compile(r"[0-9]+|[^\W\d_]+")
    shapes = {}
    for v in values:
        shapes.setdefault(letters.sub("A", re.sub("[0-9]+", "9", v)), []).append([len(r) for r in runs.findall(v)])
    found, rest = set(), len(values)
    for shape, lengths in shapes.items():
        if 100 * len(lengths) >= len(values):
            spans = iter([",".join(map(str, sorted({min(k), max(k)}))) for k in zip(*lengths)])
            found.add((re.sub("[9A]", lambda run: run[0] + "{" + next(spans) + "}", shape), len(lengths)))
            rest -= len(lengths)
    return found | ({(None, rest)} if rest else set())


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_formats_of_text_columns(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    got = relations.text_value_formats(spark, folder).collect()
    for table in TABLES:
        df = read(spark, folder, table)
        for column in [c for c, kind in df.dtypes if kind == "string"]:
            values = [r[0] for r in df.select(column).collect()]
            rows = [r for r in got if (r["table_name"], r["column_name"]) == (table, column)]
            assert {(r["format"], r["row_count"]) for r in rows} == formats_by_counting(values)
            assert sum(r["share"] for r in rows) == pytest.approx(1)


def test_formats_and_values_that_follow_none(spark):
    rows = [("2009-12-18",)] * 60 + [("2010-1-05",)] * 39 + [("été ?",), (None,)]
    formats, others = text_formats(spark.createDataFrame(rows, "day string"), min_share=0.05)
    assert {tuple(r) for r in formats.collect()} == {("day", "9{4}-9{1,2}-9{2}", 99, 0.99), ("day", None, 1, 0.01)}
    assert [tuple(r) for r in others.collect()] == [("day", "été ?", 1)]
    assert text_formats(spark.createDataFrame([(1,)], "n int"))[0].count() == 0


def links_by_counting(tables):
    columns = {}
    for table, df in tables.items():
        for c, kind in df.dtypes:
            if kind in ("tinyint", "smallint", "int", "bigint"):
                columns[table, c] = [r[0] for r in df.select(c).collect()]
    found = {}
    for (table, c), values in columns.items():
        present = [v for v in values if v is not None]
        for (key_table, key), keys in columns.items():
            known = set(keys)
            if key_table == table or not present or None in known or not keys or len(known) < 0.8 * len(keys):
                continue
            hits, covered = sum(v in known for v in present), len(known & set(present)) / len(known)
            if hits >= 0.95 * len(present) and covered >= 0.4:
                link = (-covered, key_table, key, (len(present) - hits) / len(present))
                found[table, c] = min(found.get((table, c), link), link)
    return {(*at, table, key, round(unknown, 9), round(-covered, 9)) for at, (covered, table, key, unknown) in found.items()}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_links_between_tables(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    got = {(*r[:4], round(r[4], 9), round(r[5], 9)) for r in relations.table_links(spark, folder).collect()}
    assert got == links_by_counting({t: read(spark, folder, t) for t in relations.LINKED_TABLES})
    assert ("ratings", "movie_id", "movies", "movie_id") in {r[:4] for r in got}
    assert find_links({"none": spark.createDataFrame([("x",)], "a string")}) == []


def test_links_are_counted_in_tasks_of_bounded_size(spark, monkeypatch):
    keys = spark.range(3000).withColumnRenamed("id", "key")
    uses = spark.range(9000).selectExpr("IF(id < 4000, 7, id % 3100) AS ref", "id % 5 AS few")
    tables = {"keys": keys, "uses": uses}
    want = find_links(tables, min_known=0.9)
    assert [r[:4] for r in want] == [("uses", "ref", "keys", "key")]
    monkeypatch.setattr(links, "TASK_VALUES", 500)
    assert find_links(tables, min_known=0.9) == want
    counts = links._count_values(uses.selectExpr("ref AS v"), 3000)
    assert counts.rdd.getNumPartitions() == 7
    assert {tuple(r) for r in counts.collect()} == {tuple(r) for r in uses.groupBy("ref").count().collect()}
