from pyspark.sql import functions as F

from washbay.operators import sketches


def test_distinct_estimates_are_within_five_percent_and_exact_when_small(spark, data_root):
    df = spark.read.parquet(f"{data_root}/sf0.1/ratings.parquet")
    est = {r["column_name"]: r["approx_distinct"] for r in sketches.approx_distinct(df).collect()}
    for c, t in df.dtypes:
        v = F.when(~F.isnan(c), F.col(c)) if t == "double" else F.col(c)
        exact = df.select(F.count_distinct(v)).first()[0]
        if exact <= 100:
            assert est[c] == exact, c
        assert abs(est[c] - exact) <= 0.05 * exact, (c, est[c], exact)


def test_quartile_ranks_are_within_one_percent(spark, sf001):
    df = spark.read.parquet(f"{sf001}/ratings.parquet")
    got = {r["column_name"]: r for r in sketches.approx_quartiles(df, ["rating", "helpful_votes"]).collect()}
    for c in ("rating", "helpful_votes"):
        values = sorted(
            r[0] for r in df.select(F.col(c).cast("double")).collect() if r[0] is not None and r[0] == r[0]
        )
        n = len(values)
        for q, key in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            v = got[c][key]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (c, key, v)


def test_outlier_counts_are_exact_against_the_returned_fences(spark, sf001):
    df = spark.read.parquet(f"{sf001}/ratings.parquet")
    got = {r["column_name"]: r for r in sketches.outlier_report(df, ["rating", "helpful_votes"]).collect()}
    for c in ("rating", "helpful_votes"):
        values = [r[0] for r in df.select(F.col(c).cast("double")).collect() if r[0] is not None and r[0] == r[0]]
        g = got[c]
        assert g["n"] == len(values)
        assert g["low_fence"] == g["p25"] - 1.5 * (g["p75"] - g["p25"])
        assert g["below"] == sum(v < g["low_fence"] for v in values)
        assert g["above"] == sum(v > g["high_fence"] for v in values)
    assert got["rating"]["above"] > 0  # out-of-range ratings such as 99 or 1e9 lie beyond the upper fence


def test_outliers_by_month_count_exactly_against_their_fences(spark, sf001):
    df = spark.read.parquet(f"{sf001}/ratings.parquet")
    got = {(str(r["period_start"]), r["column_name"]): r for r in sketches.outlier_report_by_period(df, "rated_at", ["rating"]).collect()}
    rows = df.select(F.trunc("rated_at", "month").alias("m"), "rating").collect()
    by_month = {}
    for r in rows:
        if r["rating"] is not None and r["rating"] == r["rating"]:
            by_month.setdefault(str(r["m"]), []).append(r["rating"])
    assert {k[0] for k in got} == set(by_month)
    for m, values in by_month.items():
        g = got[(m, "rating")]
        assert g["n"] == len(values)
        assert g["below"] == sum(v < g["low_fence"] for v in values)
        assert g["above"] == sum(v > g["high_fence"] for v in values)
