"""Training treatments, backtests, season totals and isolation scores on a small made-up panel."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from panelspark.operators.features import derive_panel
from panelspark.plans.forecast_jobs import forecast_backtest_job, season_outlook_job
from panelspark.spec import NUMERIC_FEATURES, STRING_COLUMNS

WIDE = ("resid string, sector string, geo string, resid_label string, sector_label string, geo_label string, period date, "
        "value double, pct_yoy double, pct_vs_ref double")


def month(i):
    return dt.date(2018 + i // 12, i % 12 + 1, 1)


def write_panel(spark, folder, late_factor=1.0, late_from=None):
    """Three series of seven years; values from ``late_from`` on are multiplied."""
    draw, rows = np.random.default_rng(4), []
    for k, geo in enumerate("ABC"):
        for i in range(84):
            value = round(500 * (k + 1) * (1.5 + math.sin(i / 2)) + draw.integers(0, 90)) * (1 if i % 29 else 6)
            value *= late_factor if late_from and month(i) >= late_from else 1
            rows.append(("DOM", "AC1", geo, "d", "h", f"{geo} land", month(i), None if i == 40 + k else float(value),
                         float(draw.normal(3, 20)), None if i % 17 == 0 else float(draw.normal(0, 9))))
    derive_panel(spark.createDataFrame(rows, WIDE)).write.parquet(f"{folder}/stay_panel.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def panel_dir(spark, tmp_path_factory):
    return write_panel(spark, tmp_path_factory.mktemp("panel"))


def yeo_johnson(x, power):
    up, down = np.maximum(x, 0), np.maximum(-x, 0)
    return np.where(x >= 0, ((up + 1) ** power - 1) / power, -((down + 1) ** (2 - power) - 1) / (2 - power))


def corrected(train, rows, column):
    """The default skew correction of one column by a plain grid search."""
    x, t = rows[column].astype(float), train[column].dropna().astype(float).to_numpy()
    if t.min() >= 0:
        return np.log1p(x.where(x > -1))
    gain = (np.sign(t) * np.log1p(np.abs(t))).sum()
    score = lambda p: -len(t) / 2 * np.log(yeo_johnson(t, p).var()) + (p - 1) * gain
    power, step = 1.0001, 1.0
    while step > 1e-7:
        power = max(power + step * np.array([-2, -1, 0, 1, 2]), key=score)
        step /= 2
    fitted = yeo_johnson(t, power)
    return pd.Series(np.where(x.isna(), np.nan, (yeo_johnson(x.fillna(0).to_numpy(), power) - fitted.mean()) / fitted.std()), rows.index)


def ridge_errors(train, rows):
    """Mean absolute errors of 2023 and later of a ridge fit written out with NumPy."""
    medians = train[list(NUMERIC_FEATURES)].astype(float).median()
    levels = {c: sorted(train[c].unique()) for c in STRING_COLUMNS}
    filled = train[list(NUMERIC_FEATURES)].astype(float).fillna(medians)
    scale = filled.std(ddof=0).replace(0, 1)

    def design(part):
        numbers = (part[list(NUMERIC_FEATURES)].astype(float).fillna(medians) - filled.mean()) / scale
        return np.column_stack([numbers, *[part[c] == v for c in STRING_COLUMNS for v in levels[c]]]).astype(float)

    x, y = design(train), train.value.to_numpy()
    centred = x - x.mean(axis=0)
    w = np.linalg.solve(centred.T @ centred + np.eye(x.shape[1]), centred.T @ (y - y.mean()))
    miss = np.abs((design(rows) - x.mean(axis=0)) @ w + y.mean() - rows.value)
    year = pd.to_datetime(rows.period).dt.year
    return miss[year == 2023].mean(), miss[year >= 2024].mean()


def test_later_values_never_move_a_forecast(spark, panel_dir, tmp_path):
    changed = write_panel(spark, tmp_path / "late", 3.0, month(40))
    made = {}
    for name, folder in (("as is", panel_dir), ("changed", changed)):
        table = forecast_backtest_job(spark, folder, splits=2, horizon=5, output=str(tmp_path / name))
        assert {(r.fold, r.step) for r in table.collect()} == {(f, s) for f in (1, 2) for s in range(1, 6)}
        made[name] = {(r.fold, r.geo, r.step): r.prediction for r in spark.read.parquet(str(tmp_path / name)).collect()}
    # The first fold ends with the 28th of 84 months, before the changed values; the second has seen them.
    same = {k for k in made["as is"] if made["as is"][k] == made["changed"][k]}
    assert same == {k for k in made["as is"] if k[0] == 1} and len(same) == 15


def test_outlook_covers_the_year_ahead(spark, panel_dir):
    found = season_outlook_job(spark, panel_dir).collect()
    assert {(r.geo, r.season_year, r.season) for r in found} == {
        (g, y, s) for g in "ABC" for y, s in [(2025, "Winter"), (2025, "Frühling"), (2025, "Sommer"), (2025, "Herbst"), (2026, "Winter")]}
