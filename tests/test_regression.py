import numpy as np
import pytest

from washbay.jobs import partners
from washbay.operators import regression


def check_settled(given, filled):
    """Fitting on the output and filling the same gaps again must change nothing."""
    none = np.isnan(given).all(1)
    assert np.isnan(filled[none]).all() and np.array_equal(filled[~np.isnan(given)], given[~np.isnan(given)])
    given, filled = given[~none], filled[~none]
    for c in range(given.shape[1]):
        present = ~np.isnan(given[:, c])
        design = np.column_stack([np.ones(len(filled)), np.delete(filled, c, 1)])
        scale = np.abs(design).max(0)
        fit = np.linalg.lstsq(design[present] / scale, filled[present, c], rcond=None)[0]
        again = np.clip(design @ (fit / scale), given[present, c].min(), given[present, c].max())
        assert np.allclose(again[~present], filled[~present, c], rtol=1e-6, atol=1e-6 * np.nanstd(given[:, c]))


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1", "odd"])
def test_box_office_figures_settle(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    given = spark.read.parquet(f"{folder}/partner_films.parquet").select("listing_id", *partners.FIGURES).toPandas().sort_values("listing_id")
    got = partners.box_office_filled_from_others(spark, folder)
    assert [t for _, t in got.dtypes] == ["bigint"] + ["double"] * 4
    got = got.toPandas().sort_values("listing_id")
    check_settled(given[partners.FIGURES].to_numpy(np.float64), got[partners.FIGURES].to_numpy(np.float64))


def test_fills_beat_one_value_per_column(spark):
    rng = np.random.default_rng(3)
    base = rng.lognormal(0, 1, 3000)
    true = np.column_stack([base * f + rng.normal(0, 0.1, 3000) for f in (1, 5, 40)])
    given = np.where(rng.random(true.shape) < 0.2, np.nan, true)
    df = spark.createDataFrame([(i, *map(float, row)) for i, row in enumerate(given)], "id long, a double, b double, c double")
    filled = regression.fill_from_others(df, ["a", "b", "c"]).toPandas().sort_values("id")[["a", "b", "c"]].to_numpy()
    check_settled(given, filled)
    gaps = np.isnan(given) & ~np.isnan(given).all(1)[:, None]
    means = np.broadcast_to(np.nanmean(given, 0), true.shape)
    assert np.abs(filled - true)[gaps].mean() < 0.3 * np.abs(means - true)[gaps].mean()


def test_columns_without_values_and_empty_tables(spark):
    rows = [(1.0, None, 2), (2.0, None, None), (3.0, None, 6), (None, None, None), (float("nan"), None, 4)]
    df = spark.createDataFrame(rows, "a double, b int, c int")
    got = regression.fill_from_others(df, ["a", "b", "c"]).collect()
    assert [r["b"] for r in got] == [None] * 5
    assert got[3]["c"] is None and [r["c"] for r in got if r["c"]] == pytest.approx([2, 4, 6, 4])
    assert regression.fill_from_others(df.where("false"), ["a", "b", "c"]).count() == 0
    assert [r["b"] for r in regression.fill_from_others(df, ["b"]).collect()] == [None] * 5
