"""Profiling, skewness, outlier and transform operators against known answers and NumPy."""

from __future__ import annotations

import math

import numpy as np
import pytest

from pyspark.sql import functions as F

from panelspark.operators import profile, quantiles

VALUES = [1.0, 2.0, 3.0, 4.0, 100.0]


@pytest.fixture()
def five(spark):
    return spark.createDataFrame([(v,) for v in VALUES], "x double")


def test_describe_numeric(five):
    r = profile.describe_numeric(five, ["x"]).first()
    assert r["count"] == 5 and r["mean"] == 22.0
    assert math.isclose(r["std"], 43.617657, rel_tol=1e-7)
    assert (r["q1"], r["median"], r["q3"]) == (2.0, 3.0, 4.0)


def test_describe_all_null_and_single_value(spark):
    df = spark.createDataFrame([(None, 1.0)], "a double, b double")
    rows = {r["column"]: r for r in profile.describe_numeric(df, ["a", "b"]).collect()}
    assert rows["a"]["count"] == 0 and rows["a"]["mean"] is None and rows["a"]["q1"] is None
    assert rows["b"]["std"] is None and rows["b"]["median"] == 1.0


def test_correlation_pairs_drop_nulls_per_pair(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, None, 5.0), (3.0, 5.0, 5.0), (4.0, 4.0, 5.0),
                                (None, 9.0, 5.0)], "x double, y double, c double")
    pairs = {(r["x"], r["y"]): r for r in profile.correlation_pairs(df, ["x", "y", "c"]).collect()}
    assert math.isclose(pairs[("x", "y")]["corr"], 0.785714, rel_tol=1e-6)
    assert pairs[("x", "y")]["n"] == 3
    assert pairs[("x", "c")]["corr"] is None
    matrix = {r["feature"]: r for r in profile.correlation_matrix(df, ["x", "y", "c"]).collect()}
    assert matrix["x"]["x"] == 1.0 and matrix["c"]["c"] is None and matrix["y"]["x"] == 0.78571


def test_histogram_bins(spark):
    df = spark.createDataFrame([(float(v),) for v in range(100)], "x double")
    rows = profile.histogram(df, ["x"]).orderBy("bin").collect()
    assert len(rows) == 10 and sum(r["rows"] for r in rows) == 100
    assert rows[-1]["upper"] == 99.0 and rows[-1]["rows"] == 10
    const = spark.createDataFrame([(5.0,)] * 3, "x double")
    one = profile.histogram(const, ["x"]).collect()
    assert [(r["bin"], r["lower"], r["upper"], r["rows"]) for r in one] == [(1, 5.0, 5.0, 3)]


def test_box_stats_whiskers(spark):
    df = spark.createDataFrame([(v, "a") for v in VALUES] + [(None, "b")], "value double, season string")
    rows = {r["grp"]: r for r in profile.box_stats(df, "value", "season").collect()}
    a = rows["a"]
    assert (a["q1"], a["median"], a["q3"], a["low_whisker"], a["high_whisker"], a["outliers"]) == \
        (2.0, 3.0, 4.0, 1.0, 4.0, 1)
    assert rows["b"]["n"] == 0 and rows["b"]["q1"] is None
    assert rows["all"]["n"] == 5


def _yj(x, lam):
    x = np.asarray(x, float)
    out = np.empty_like(x)
    pos = x >= 0
    out[pos] = np.log1p(x[pos]) if lam == 0 else ((x[pos] + 1) ** lam - 1) / lam
    out[~pos] = -np.log1p(-x[~pos]) if lam == 2 else -((1 - x[~pos]) ** (2 - lam) - 1) / (2 - lam)
    return out


def _loglik(x, lam):
    psi = _yj(x, lam)
    return -len(x) / 2 * np.log(psi.var()) + (lam - 1) * np.sum(np.sign(x) * np.log1p(np.abs(x)))


def test_exact_quantiles_with_narrowing_rounds_and_ties(spark):
    from panelspark.operators.quantiles import exact_quantiles

    rng = np.random.default_rng(5)
    x = np.concatenate([rng.lognormal(0, 2, 3000), np.zeros(2000), rng.integers(0, 5, 1000).astype(float)])
    groups = rng.integers(0, 3, len(x)).astype(str)
    df = spark.createDataFrame([(g, float(v)) for g, v in zip(groups, x)], "g string, x double")
    probs = [0.0, 0.25, 0.5, 0.75, 0.9, 1.0]
    for max_bracket in (50, 100_000):
        rows = exact_quantiles(df, ["x"], probs, groups=["g"], max_bracket=max_bracket).collect()
        assert len(rows) == 3
        for r in rows:
            want = np.quantile(x[groups == r["g"]], probs)
            assert np.allclose(np.array(r["q"]), want, rtol=1e-12, atol=0)


def test_constant_column_keeps_a_given_number_of_bins(spark):
    rows = profile.histogram(spark.createDataFrame([(3.0,)] * 4, "x double"), ["x"], bins=50).orderBy("bin").collect()
    assert [r["rows"] for r in rows] == [4] + [0] * 49


def test_box_stats_of_a_group_without_values(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", None)], "g string, v double")
    empty = profile.box_stats(df, "v", "g").where("grp = 'b'").first()
    assert empty["n"] == 0 and empty["outliers"] is None


def test_constant_string_columns_are_dropped_unless_kept(spark):
    rows = spark.createDataFrame([("k", "a", "x", None, 1), ("k", "a", "y", None, 1)], "key string, c string, d string, e string, n int")
    assert profile.drop_constant_columns(rows, keep=("key",)).columns == ["key", "d", "n"]
    assert profile.feature_roles(rows, "n") == {"numeric": [], "categorical": ["key", "c", "d", "e"]}


def test_strongest_features_of_a_group_without_negative_correlations(spark):
    grouped = spark.createDataFrame([("s", "g", "v", "b", 0.5), ("s", "g", "a", "v", 0.5), ("s", "g", "v", "c", None), ("s", "g", "a", "b", -1.0)],
                                    "grouping string, grp string, x string, y string, corr double")
    assert [tuple(r) for r in profile.strongest_features(grouped, "v").collect()] == [("s", "g", "a", 0.5, None, None)]


def test_quantiles_of_long_columns_are_exact(spark, monkeypatch):
    n = 250_000
    df = spark.range(n).select(F.when(F.col("id") % 7 > 0, F.pmod(F.hash("id"), F.lit(1_000_003)) / 7).alias("a"),
                               F.when(F.col("id") % 3 == 0, 0.0).otherwise(F.col("id").cast("double")).alias("b"))
    monkeypatch.setattr(quantiles, "exact_quantiles", None)  # two passes have to do
    got = quantiles.quantile_rows(df, ["a", "b"], (0.0, 0.25, 0.5, 1.0))
    values = df.toPandas()
    for c in ("a", "b"):
        np.testing.assert_allclose(got[c], values[c].quantile([0.0, 0.25, 0.5, 1.0]), rtol=1e-12)
