"""Preprocessing, model fits, metrics, folds and forecasts against closed forms and known answers."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import functions as F

from panelspark.operators import evaluation as ev
from panelspark.operators.least_squares import solve_l1_by_unit, solve_penalized
from panelspark.operators.models import Candidate, coefficient_ranking, fit_model, score
from panelspark.operators.preprocess import ModeImputer, NumericPreparer, encoding_pipeline
from panelspark.plans import model_jobs


def test_median_and_mode_imputation(spark):
    df = spark.createDataFrame([(1.0, "b"), (2.0, "a"), (3.0, "c"), (4.0, None), (None, "a")],
                               "x double, c string")
    num = NumericPreparer(inputCols=["x"], standardize=False).fit(df)
    cat = ModeImputer(inputCols=["c"]).fit(df)
    out = cat.transform(num.transform(df)).collect()
    assert out[4]["x__num"] == 2.5 and out[3]["c__cat"] == "a"
    tie = spark.createDataFrame([("b",), ("a",)], "c string")
    assert ModeImputer(inputCols=["c"]).fit(tie).getOrDefault("modes") == ["a"]


def test_unseen_category_encodes_as_zeros(spark):
    fit_rows = spark.createDataFrame([(1.0, "a"), (2.0, "b")], "x double, c string")
    model = encoding_pipeline(numeric=["x"], categorical=["c"]).fit(fit_rows)
    apply = spark.createDataFrame([(1.0, "a"), (2.0, "b"), (3.0, "z")], "x double, c string")
    vecs = [r["features"].toArray().tolist() for r in model.transform(apply).orderBy("x").collect()]
    assert [v[1:] for v in vecs] == [[1.0, 0.0], [0.0, 1.0], [0.0, 0.0]]
    assert vecs[0][0] == -1.0 and vecs[1][0] == 1.0


@pytest.fixture(scope="module")
def planted(spark):
    """A small made-up panel with a known linear signal, two categories and noise."""
    rng = np.random.default_rng(3)
    rows = []
    for i in range(300):
        g = ["A", "B", "C"][i % 3]
        x1, x2 = float(rng.normal()), float(rng.normal())
        y = 3.0 * x1 - 2.0 * x2 + {"A": 0.0, "B": 5.0, "C": -1.0}[g] + float(rng.normal(0, 0.1))
        rows.append((i, g, x1, x2, y))
    return spark.createDataFrame(rows, "id int, g string, x1 double, x2 double, value double").persist()


def _design(model, df):
    enc = model.transform(df).select("features", "value", "prediction").toPandas()
    return np.array([v.toArray() for v in enc["features"]]), enc["value"].to_numpy(), enc["prediction"].to_numpy()


def test_ridge_matches_the_closed_form(planted):
    model = fit_model(planted, Candidate("ridge", {"alpha": 1.0}), numeric=["x1", "x2"], categorical=["g"])
    x, y, pred = _design(model, planted)
    xc, yc = x - x.mean(0), y - y.mean()
    w = np.linalg.solve(xc.T @ xc + np.eye(x.shape[1]), xc.T @ yc)
    assert np.allclose(pred, xc @ w + y.mean(), rtol=1e-8, atol=1e-8)


def test_least_squares_matches_lstsq_on_a_singular_design(planted):
    model = fit_model(planted, Candidate("linear"), numeric=["x1", "x2"], categorical=["g"])
    x, y, pred = _design(model, planted)
    a = np.column_stack([np.ones(len(x)), x])
    want = a @ np.linalg.lstsq(a, y, rcond=None)[0]
    assert np.allclose(pred, want, rtol=1e-8, atol=1e-8)


@pytest.mark.parametrize("name, alpha", [("ridge", 1.0), ("linear", 0.0)])
def test_fits_by_unit_equal_the_closed_form(planted, name, alpha):
    """Indicators of ``geo`` are eliminated one by one; a second category makes the design singular."""
    rows = planted.withColumn("geo", F.concat("g", (F.col("id") % 17).cast("string"))).withColumn(
        "h", F.when(F.col("id") % 5 > 2, "p").otherwise("q"))
    model = fit_model(rows, Candidate(name, {"alpha": alpha}), numeric=["x1", "x2"], categorical=["g", "geo", "h"])
    x, y, pred = _design(model, rows)
    xc, yc = x - x.mean(0), y - y.mean()
    w = np.linalg.pinv(xc.T @ xc + alpha * np.eye(x.shape[1]), rcond=1e-10) @ xc.T @ yc
    assert x.shape[1] == 2 + 3 + 51 + 2
    assert np.allclose(pred, xc @ w + y.mean(), rtol=1e-7, atol=1e-7)
    if alpha:
        assert np.allclose(model.stages[-1].coefficients.toArray(), w, atol=1e-7)


def test_nine_thousand_units_fit_without_their_square(spark):
    """Made-up stays: each unit has its own level; 9,000 squared doubles would be 650 MB on the driver."""
    rows = spark.range(36000).select(
        F.concat(F.lit("u"), F.col("id") % 9000).alias("geo"), (F.col("id") % 7).cast("double").alias("x"),
        ((F.col("id") % 9000) + 10.0 * (F.col("id") % 7)).alias("value"))
    model = fit_model(rows, Candidate("linear"), numeric=["x"], categorical=["geo"])
    worst = score(model, rows).agg(F.max(F.abs(F.col("prediction") - F.col("value")))).first()[0]
    assert worst < 1e-5


def test_nine_thousand_units_fit_with_an_l1_penalty(spark):
    """Made-up stays as above. The penalty moves the level of a unit by at most alpha times all rows over its own."""
    rows = spark.range(36000).select(
        F.concat(F.lit("u"), F.col("id") % 9000).alias("geo"), (F.col("id") % 7).cast("double").alias("x"),
        ((F.col("id") % 9000) + 10.0 * (F.col("id") % 7)).alias("value"))
    model = fit_model(rows, Candidate("lasso", {"alpha": 0.001}), numeric=["x"], categorical=["geo"])
    worst = score(model, rows).agg(F.max(F.abs(F.col("prediction") - F.col("value")))).first()[0]
    assert 0 < worst < 0.001 * 36000 / 4 * 1.01


@pytest.mark.parametrize("l1,l2", [(0.05, 0.0), (0.5, 0.5), (0.001, 0.0)])
def test_l1_fits_by_unit_equal_those_of_the_whole_matrix(l1, l2):
    rng = np.random.default_rng(3)
    unit = rng.integers(0, 40, 2000)
    x = np.column_stack([rng.normal(size=(2000, 3)), np.eye(3)[unit % 3]])
    y = 5 + x @ [3, 0, -1, 2, 0, 0] + rng.normal(0, 2, 40)[unit] + rng.normal(size=2000)
    z, every = np.column_stack([np.ones(2000), x, y]), np.column_stack([x, np.eye(40)[unit]])
    w, of_unit, intercept = solve_l1_by_unit(z.T @ z, np.eye(40)[unit].T @ z, l1, l2)
    centred = every - every.mean(0)
    want = y.mean() + centred @ solve_penalized(centred.T @ centred / 2000, centred.T @ y / 2000, l1, l2)
    assert np.allclose(intercept + x @ w + of_unit[unit], want, rtol=1e-5, atol=1e-6)


def _lasso_objective(x, y, w, b, alpha, l1_ratio):
    r = y - b - x @ w
    return (r @ r) / (2 * len(y)) + alpha * l1_ratio * np.abs(w).sum() + alpha * (1 - l1_ratio) / 2 * (w @ w)


@pytest.mark.parametrize("name,params", [("lasso", {"alpha": 0.1}), ("elastic_net", {"alpha": 0.1, "l1_ratio": 0.5})])
def test_l1_fits_reach_the_objective_minimum(planted, name, params):
    model = fit_model(planted, Candidate(name, params), numeric=["x1", "x2"], categorical=["g"])
    x, y, pred = _design(model, planted)
    lr = model.stages[-1]
    w, b = lr.coefficients.toArray(), lr.intercept
    rho = params.get("l1_ratio", 1.0)
    best = _lasso_objective(x, y, w, b, params["alpha"], rho)
    rng = np.random.default_rng(0)
    for _ in range(200):
        dw = rng.normal(0, 1e-3, size=w.shape)
        assert _lasso_objective(x, y, w + dw, b + rng.normal(0, 1e-3), params["alpha"], rho) >= best - 1e-12


@pytest.mark.parametrize("name,l1,l2", [("lasso", 0.001, 0.0), ("elastic_net", 0.0005, 0.0005)])
def test_l1_fits_of_the_stored_panel_meet_the_optimality_conditions(spark, sf_small, name, l1, l2):
    rows = model_jobs.model_rows(spark, sf_small)
    model = fit_model(rows, Candidate(name))
    x, y, pred = _design(model, rows)
    w = model.stages[-1].coefficients.toArray()
    slope = (x - x.mean(0)).T @ (y - pred) / len(y) - l2 * w
    noise = 1e-12 * np.abs(y).max() * len(w)
    assert np.allclose(slope[w != 0], l1 * np.sign(w[w != 0]), rtol=1e-3, atol=noise)
    assert np.abs(slope[w == 0]).max(initial=0) <= l1 * 1.001 + noise


def test_saved_pipeline_scores_identically(planted, tmp_path):
    model = fit_model(planted, Candidate("linear"), numeric=["x1", "x2"], categorical=["g"])
    path = str(tmp_path / "model")
    model.write().overwrite().save(path)
    again = PipelineModel.load(path)
    a = score(model, planted).select("id", "prediction").orderBy("id").collect()
    b = score(again, planted).select("id", "prediction").orderBy("id").collect()
    assert a == b
    ranking = coefficient_ranking(model, 3, numeric=["x1", "x2"], categorical=["g"])
    assert [r[0] for r in ranking][:1] == ["x1"] or abs(ranking[0][1]) >= abs(ranking[1][1])


def test_regression_metrics_known_answer(spark):
    df = spark.createDataFrame([(0.0, 1.0), (10.0, 12.0), (20.0, 18.0), (30.0, 33.0)], "y double, f double")
    r = ev.regression_metrics(df, "y", "f", (), p=1).first()
    assert r["mae"] == 2.0 and math.isclose(r["rmse"], 2.121320, rel_tol=1e-6)
    assert math.isclose(r["r2"], 0.964, rel_tol=1e-9) and math.isclose(r["adj_r2"], 0.946, rel_tol=1e-9)
    assert math.isclose(r["mape_skip"], 0.133333, rel_tol=1e-5)
    zero = spark.createDataFrame([(0.0, 1.0)], "y double, f double")
    z = ev.regression_metrics(zero, "y", "f", (), p=1).first()
    assert z["mape_skip"] is None and z["r2"] is None and z["adj_r2"] is None


def test_walk_forward_bounds():
    starts = [s for _, s, _ in ev.walk_forward_bounds(83, 5)]
    assert starts == [18, 31, 44, 57, 70]
    assert all(e - s + 1 == 13 for _, s, e in ev.walk_forward_bounds(83, 5))


def test_random_split_depends_on_key_and_seed_only(spark):
    df = spark.range(2000).withColumn("k", F.col("id").cast("string"))
    a = ev.random_split(df, ["k"], 0.2, 42)
    b = ev.random_split(df.repartition(7).orderBy(F.rand(1)), ["k"], 0.2, 42)
    c = ev.random_split(df, ["k"], 0.2, 7)
    ta = {r["k"] for r in a.filter("split = 'test'").collect()}
    assert ta == {r["k"] for r in b.filter("split = 'test'").collect()}
    assert ta != {r["k"] for r in c.filter("split = 'test'").collect()}
    assert abs(len(ta) / 2000 - 0.2) < 3 * math.sqrt(0.16 / 2000) + 0.001


class HalfLagHalfMean(Transformer):
    """prediction = 0.5 * lag_1 + 0.5 * ma_3, a fixed model for the recursion."""

    def _transform(self, df):
        return df.withColumn("prediction", 0.5 * F.col("lag_1") + 0.5 * F.col("ma_3"))


def _history(spark, values):
    rows = [("DOM", "Inland", "AC1", "Hotels", "ZZ1", "Zett", dt.date(2024, 10 + i, 1), float(v), 0)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "resid string, resid_label string, sector string, sector_label string, "
                                       "geo string, geo_label string, period date, value double, shock int")
