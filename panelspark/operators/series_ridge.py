"""Per-series ridge baseline: one small closed-form model per series, fitted in parallel.

Each series (at most a few hundred monthly rows) is one group of ``applyInPandas``; the
groups are spread over the cluster by the series key, and each is solved with NumPy. The
features are the supplied lag, moving-average, change and calendar columns, unscaled.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.session import ship_package
from panelspark.spec import DEFAULT_SPEC, PanelSpec

# Features of the per-series ridge baseline, in model order.
RIDGE_FEATURES = ("ma_3", "ma_6", "ma_12", "lag_1", "lag_3", "lag_12", "pct_yoy", "pct_vs_ref",
                  "month_sin", "month_cos", "year", "month", "shock")

RESULT_SCHEMA = ("resid string, sector string, geo string, step int, period date, prediction double, "
                 "mae double, mape double, n_train int, n_valid int")


def ridge_fit(x: np.ndarray, y: np.ndarray, alpha: float) -> tuple[np.ndarray, float]:
    """Ridge with an unpenalized intercept: minimize |y - b - Xw|^2 + alpha |w|^2."""
    xm, ym = x.mean(axis=0), y.mean()
    xc, yc = x - xm, y - ym
    w = np.linalg.solve(xc.T @ xc + alpha * np.eye(x.shape[1]), xc.T @ yc)
    return w, float(ym - xm @ w)


def _roll_features(values: list, year: int, month: int) -> dict:
    """Features of the next month from the values so far (history plus earlier forecasts)."""
    def lag(k):
        return values[-k] if len(values) >= k else values[-1]

    def mean(k):
        tail = values[-k:]
        return float(sum(tail) / len(tail))

    return {"ma_3": mean(3), "ma_6": mean(6), "ma_12": mean(12), "lag_1": lag(1), "lag_3": lag(3),
            "lag_12": lag(12), "pct_yoy": 0.0, "pct_vs_ref": 0.0,
            "month_sin": math.sin(2 * math.pi * month / 12), "month_cos": math.cos(2 * math.pi * month / 12),
            "year": float(year), "month": float(month), "shock": 0.0}


def _per_series(alpha: float, holdout: int, horizon: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("period")
        cols = list(RIDGE_FEATURES)
        data = pdf.dropna(subset=cols + ["value"])
        keys = pdf.iloc[0][["resid", "sector", "geo"]].tolist()
        if len(data) <= holdout + 1:
            return pd.DataFrame(columns=RESULT_SCHEMA_COLUMNS)
        x = data[cols].to_numpy(dtype=float)
        y = data["value"].to_numpy(dtype=float)
        w, b = ridge_fit(x[:-holdout], y[:-holdout], alpha)
        pred = x[-holdout:] @ w + b
        actual = y[-holdout:]
        mae = float(np.mean(np.abs(actual - pred)))
        nz = actual != 0
        mape = float(np.mean(np.abs(actual[nz] - pred[nz]) / np.abs(actual[nz]))) if nz.any() else None
        w, b = ridge_fit(x, y, alpha)
        values = pdf["value"].dropna().astype(float).tolist()
        last = pd.Timestamp(pdf.loc[pdf["value"].notna(), "period"].iloc[-1])
        out = []
        for step in range(1, horizon + 1):
            nxt = last + pd.DateOffset(months=step)
            feats = _roll_features(values, nxt.year, nxt.month)
            yhat = float(np.array([feats[c] for c in cols]) @ w + b)
            values.append(yhat)
            out.append([*keys, step, nxt.date(), yhat, mae, mape, len(data) - holdout, holdout])
        return pd.DataFrame(out, columns=RESULT_SCHEMA_COLUMNS)
    return run


RESULT_SCHEMA_COLUMNS = [f.strip().split(" ")[0] for f in RESULT_SCHEMA.split(",")]


def ridge_baseline_forecast(rows: DataFrame, alpha: float = 1.0, holdout: int = 12, horizon: int = 3,
                            spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per series: fit ridge on all but the last ``holdout`` complete rows, report MAE and MAPE on them,
    refit on all complete rows and forecast ``horizon`` months, feeding predictions back as history."""
    cols = [*spec.keys, spec.time, spec.value, *RIDGE_FEATURES]
    data = rows.select(*[F.col(c).cast("double").alias(c) if c in RIDGE_FEATURES else F.col(c) for c in cols])
    ship_package(rows.sparkSession)
    return data.groupBy(*spec.keys).applyInPandas(_per_series(alpha, holdout, horizon), RESULT_SCHEMA)
