import math

import pytest
from pyspark.ml.feature import MinMaxScaler, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array

from washbay.operators import scale


def values(df, name):
    return [r[name] for r in df.orderBy("id").collect()]


@pytest.fixture
def votes(spark):
    # Mean 5 and deviation 4: squares 16, 0 and 16 over n - 1 = 2.
    return spark.createDataFrame([(1, 1), (2, 5), (3, 9)], "id bigint, votes bigint")


def test_minmax_and_standard_of_votes(votes):
    assert values(scale.scale(votes, ["votes"], "minmax"), "normalized_votes") == [0.0, 0.5, 1.0]
    assert values(scale.scale(votes, ["votes"], "standard"), "normalized_votes") == [-1.0, 0.0, 1.0]


def test_range_and_constant_and_single_values(spark):
    df = spark.createDataFrame([(1, 5.0, 7.0), (2, 5.0, None), (3, float("nan"), None)], "id int, c double, one double")
    out = scale.scale(df, ["c", "one"], "minmax", (-1, 3))
    assert values(out, "normalized_c") == [1.0, 1.0, None]
    assert values(out, "normalized_one") == [1.0, None, None]
    std = scale.scale(df, ["c", "one"], "standard")
    assert values(std, "normalized_c") == [0.0, 0.0, None]
    assert values(std, "normalized_one") == [0.0, None, None]


def test_invalid_options_fail_before_any_job(votes):
    with pytest.raises(ValueError):
        scale.scale(votes, ["votes"], "minmax", (1, 1))
    with pytest.raises(ValueError):
        scale.scale(votes, ["votes"], "zscore")
    with pytest.raises(ValueError):
        scale.scale(votes, ["nope"], "minmax")


def test_agrees_with_mllib_scalers(spark):
    rows = [(i, float(v)) for i, v in enumerate([3.5, -2.0, 7.25, 0.0, 11.0, 4.4])]
    df = spark.createDataFrame(rows, "id int, x double")
    vec = VectorAssembler(inputCols=["x"], outputCol="v").transform(df)
    mm = MinMaxScaler(inputCol="v", outputCol="s").fit(vec).transform(vec)
    sd = StandardScaler(inputCol="v", outputCol="s", withMean=True, withStd=True).fit(vec).transform(vec)
    ours_mm = values(scale.scale(df, ["x"], "minmax"), "normalized_x")
    ours_sd = values(scale.scale(df, ["x"], "standard"), "normalized_x")
    ref_mm = [r["a"][0] for r in mm.select("id", vector_to_array("s").alias("a")).orderBy("id").collect()]
    ref_sd = [r["a"][0] for r in sd.select("id", vector_to_array("s").alias("a")).orderBy("id").collect()]
    assert all(math.isclose(a, b, abs_tol=1e-12) for a, b in zip(ours_mm, ref_mm))
    assert all(math.isclose(a, b, abs_tol=1e-12) for a, b in zip(ours_sd, ref_sd))


def test_fitted_statistics_are_reused_without_refitting(spark):
    fit = spark.createDataFrame([(1, 0.0), (2, 10.0)], "id int, x double")
    later = spark.createDataFrame([(3, 20.0), (4, None)], "id int, x double")
    stats = scale.load_scaler(scale.scaler_frame(spark, scale.fit_scaler(fit, ["x"], "minmax")))
    assert values(scale.apply_scaler(later, stats), "normalized_x") == [2.0, None]


def test_feature_vector(spark):
    df = spark.createDataFrame([(1, 2.5), (2, None), (3, float("nan"))], "id int, x double")
    out = scale.feature_vector(df, "x")
    from pyspark.sql import functions as F

    arr = F.when(F.col("x_vector").isNotNull(), vector_to_array("x_vector"))
    got = [r["a"] for r in out.select("id", arr.alias("a")).orderBy("id").collect()]
    assert got == [[2.5], None, None]
