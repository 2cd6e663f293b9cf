"""Scoring uploaded files with a saved model, the per-series ridge baseline and the direction classifier."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
from pyspark.sql import functions as F

from panelspark.operators.direction import fit_direction_classifier, latest_rows, predict_direction
from panelspark.operators.features import direction_features
from panelspark.operators.series_ridge import ridge_baseline_forecast
from panelspark.plans.model_jobs import model_rows


def _made_up_panel(spark, n_series=4, months=60, seed=1):
    """Made-up monthly series with a trend and an annual wave, plus the lag and mean columns."""
    rng = np.random.default_rng(seed)
    out = []
    for s in range(n_series):
        vals = []
        for t in range(months):
            y, m = 2015 + t // 12, t % 12 + 1
            v = 1000 + 10 * t + 200 * np.sin(2 * np.pi * m / 12) + rng.normal(0, 5)
            vals.append(v)
            def lag(k):
                return float(vals[-1 - k]) if len(vals) > k else 0.0
            def ma(k):
                return float(np.mean(vals[-1 - k:-1])) if len(vals) > k else 0.0
            out.append(("DOM", "AC1", f"Z{s}", dt.date(y, m, 1), float(v), 0.0, 0.0, ma(3), ma(6), ma(12),
                        lag(1), lag(3), lag(12), float(np.sin(2 * np.pi * m / 12)), float(np.cos(2 * np.pi * m / 12)),
                        y, m, 0))
    schema = ("resid string, sector string, geo string, period date, value double, pct_yoy double, "
              "pct_vs_ref double, ma_3 double, ma_6 double, ma_12 double, lag_1 double, lag_3 double, "
              "lag_12 double, month_sin double, month_cos double, year int, month int, shock int")
    return spark.createDataFrame(out, schema)


def test_per_series_ridge_tracks_a_smooth_signal(spark):
    df = _made_up_panel(spark)
    out = ridge_baseline_forecast(df.filter(F.col("period") >= dt.date(2016, 1, 1))).collect()
    assert len(out) == 4 * 3
    assert all(r["mape"] < 0.05 for r in out)
    assert {r["step"] for r in out} == {1, 2, 3}
    assert all(r["period"] > dt.date(2019, 12, 1) for r in out)


def test_direction_classifier_learns_an_alternating_pattern(spark):
    rows = []
    for s in range(6):
        for t in range(80):
            y, m = 2012 + t // 12, t % 12 + 1
            rows.append(("DOM", "AC1", f"Z{s}", dt.date(y, m, 1), 100.0 + (10.0 if t % 2 else 0.0) + t * 0.01))
    df = spark.createDataFrame(rows, "resid string, sector string, geo string, period date, value double")
    feats = direction_features(df).persist()
    model, report = fit_direction_classifier(feats, trees=20)
    assert report.first()["accuracy"] > 0.95
    latest = predict_direction(model, feats).collect()
    assert len(latest) == 6 and all(0.0 <= r["probability"] <= 1.0 for r in latest)


def test_series_without_features_in_their_last_month_are_left_out(spark):
    rows = spark.createDataFrame([("a", 1, 1), ("a", 2, None), ("b", 1, 0)], "geo string, month int, label int")
    assert [(r.geo, r.month) for r in latest_rows(rows).collect()] == [("a", 2)]
