"""Held-out accuracy on a planted seasonal panel: trees beat a constant, selection picks one best model."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelspark.operators import evaluation as ev
from panelspark.operators.models import Candidate, fit_model
from panelspark.spec import MODEL_CATEGORICAL, MODEL_NUMERIC


@pytest.fixture(scope="module")
def seasonal(spark):
    """Made-up panel: 6 series x 72 months of level, trend and annual wave, with lag and mean features."""
    rng = np.random.default_rng(21)
    rows = []
    for s in range(6):
        level = 1000.0 * (s + 1)
        vals = []
        for t in range(72):
            y, m = 2016 + t // 12, t % 12 + 1
            v = level + 5.0 * t + 0.3 * level * np.sin(2 * np.pi * m / 12) + rng.normal(0, 10)
            vals.append(v)

            def lag(k):
                return int(vals[-1 - k]) if len(vals) > k else 0

            def ma(k):
                return int(np.mean(vals[-1 - k:-1])) if len(vals) > k else 0

            season = ["Winter", "Winter", "Frühling", "Frühling", "Frühling", "Sommer", "Sommer", "Sommer",
                      "Herbst", "Herbst", "Herbst", "Winter"][m - 1]
            rows.append(("DOM", ["AC1", "AC2"][s % 2], f"Z{s}", dt.date(y, m, 1), float(v), ma(3), ma(6), ma(12),
                         lag(1), lag(3), lag(12), float(np.sin(2 * np.pi * m / 12)),
                         float(np.cos(2 * np.pi * m / 12)), y, m, 0, f"{m:02d}", str((m - 1) // 3 + 1), season))
    schema = ("resid string, sector string, geo string, period date, value double, ma_3 long, ma_6 long, "
              "ma_12 long, lag_1 long, lag_3 long, lag_12 long, month_sin double, month_cos double, year int, "
              "month int, shock int, month_code string, quarter string, season string")
    return spark.createDataFrame(rows, schema).persist()


def _holdout_mae(model, test):
    return ev.metrics_row(model.transform(test), "value")["mae"]


@pytest.mark.parametrize("candidate", [
    Candidate("random_forest", {"trees": 30, "depth": 8, "max_features": "sqrt", "seed": 42}),
    Candidate("gradient_boosting", {"trees": 30, "rate": 0.1, "depth": 3, "max_features": "all", "seed": 42}),
    Candidate("ridge", {"alpha": 1.0}),
])
def test_models_beat_a_constant_on_held_out_periods(seasonal, candidate):
    train = seasonal.filter(F.col("period") < dt.date(2021, 1, 1))
    test = seasonal.filter(F.col("period") >= dt.date(2021, 1, 1))
    model = fit_model(train, candidate, MODEL_NUMERIC, MODEL_CATEGORICAL)
    mean = train.agg(F.avg("value")).first()[0]
    constant = ev.metrics_row(test.withColumn("prediction", F.lit(mean)), "value")["mae"]
    assert _holdout_mae(model, test) < 0.5 * constant


def test_kfold_and_holdout_score_the_signal(seasonal):
    ridge = Candidate("ridge", {"alpha": 1.0})
    scores = ev.kfold_scores(seasonal, ridge, ["resid", "sector", "geo", "period"], k=3)
    assert len(scores) == 3 and sum(s["n"] for s in scores) == seasonal.count()
    assert all(s["r2"] > 0.9 for s in scores)
    report = {r["split"]: r for r in ev.holdout_report(seasonal, ridge, ["resid", "sector", "geo", "period"])
              .collect()}
    assert report["train"]["n"] + report["test"]["n"] == seasonal.count()
    assert report["test"]["r2"] > 0.9 and report["train"]["gap"] == report["test"]["gap"]


def test_selection_has_one_best_and_folds_never_see_their_future(spark, seasonal):
    cands = [Candidate("ridge", {"alpha": 1.0}),
             Candidate("random_forest", {"trees": 10, "depth": 6, "max_features": "sqrt", "seed": 42})]
    results, naive = ev.select_model(seasonal, cands, splits=3)
    board = ev.leaderboard(spark, results, naive).collect()
    assert sorted(r["model"] for r in board) == ["random_forest", "ridge"]
    assert sum(r["best"] for r in board) == 1
    best = min(board, key=lambda r: r["mae_mean"])
    assert best["best"] and len({r["mae_naive_mean"] for r in board}) == 1
    folds = ev.walk_forward_folds(seasonal, 3).collect()
    assert all(f["train_to"] < f["test_from"] for f in folds)
