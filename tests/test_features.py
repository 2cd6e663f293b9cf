"""Series features on small hand-made series with known answers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from panelspark.functions.stats import round_half_even
from panelspark.operators.features import (calendar_lags, change_vs_base_year, cross_features, direction_features,
                                           lag_features, prior_moving_average, trailing_moving_average)
from panelspark.sources.cells import panel_from_cells, upsert_cells


def _series(spark, values, start=(2012, 1), keys=("DOM", "AC1", "ZZ1")):
    rows = []
    y, m = start
    for v in values:
        rows.append((*keys, dt.date(y, m, 1), None if v is None else float(v)))
        m += 1
        if m > 12:
            y, m = y + 1, 1
    return spark.createDataFrame(rows, "resid string, sector string, geo string, period date, value double")


def _col(df, name):
    return [r[name] for r in df.orderBy("period").collect()]


def test_lag_moving_average_and_trailing_mean(spark):
    df = _series(spark, [10, 20, 31, 40, 55])
    assert _col(lag_features(df, lags=(1,)), "lag_1") == [0, 10, 20, 31, 40]
    assert _col(prior_moving_average(df, sizes=(3,)), "ma_3") == [0, 0, 0, 20, 30]
    trailing = trailing_moving_average(df, ["geo"], "period", "value", sizes=(3,))
    assert _col(trailing, "ma_3") == [10, 15, 20, 30, 42]


def test_lags_count_rows_and_calendar_lags_count_months(spark):
    df = _series(spark, [1, 2, 3]).unionByName(
        _series(spark, [5], start=(2012, 5)))  # 2012-04 is missing
    rows = lag_features(df, lags=(1,))
    assert _col(rows, "lag_1") == [0, 1, 2, 3]
    cal = calendar_lags(df, lags=(1,))
    assert _col(cal, "lag_1c") == [0, 1, 2, 0]


def test_later_values_never_change_earlier_lags(spark):
    a = lag_features(_series(spark, [10, 20, 30, 40]), lags=(1, 3))
    b = lag_features(_series(spark, [10, 20, 30, 999]), lags=(1, 3))
    assert _col(a, "lag_1")[:3] == _col(b, "lag_1")[:3]
    assert _col(a, "lag_3")[:3] == _col(b, "lag_3")[:3]


def test_change_vs_base_year(spark):
    rows = [("DOM", "AC1", "ZZ1", dt.date(2012, 1, 1), 80.0), ("DOM", "AC1", "ZZ1", dt.date(2013, 1, 1), 100.0),
            ("DOM", "AC1", "ZZ1", dt.date(2012, 2, 1), 0.0), ("DOM", "AC1", "ZZ1", dt.date(2013, 2, 1), 100.0),
            ("DOM", "AC1", "ZZ1", dt.date(2013, 3, 1), 100.0)]
    df = spark.createDataFrame(rows, "resid string, sector string, geo string, period date, value double")
    out = {r["period"]: r["pct_vs_base"] for r in change_vs_base_year(df).collect()}
    assert out[dt.date(2013, 1, 1)] == 25.0
    assert out[dt.date(2013, 2, 1)] == 0.0
    assert out[dt.date(2013, 3, 1)] == 0.0


def test_half_even_rounding_of_binary_values(spark):
    vals = [2.675, 1.005, 0.125, 0.575, 1.015]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"), 2)).collect()]
    assert got == [2.68, 1.0, 0.12, 0.57, 1.01]


def test_cross_features_keep_null_parts_null(spark):
    df = spark.createDataFrame([("DOM", "AC1", "ZZ1", 3, "Frühling"), ("FOR", "AC2", "ZZ1", 12, None)],
                               "resid string, sector string, geo string, month int, season string")
    out = {r["resid"]: r for r in cross_features(df).collect()}
    assert out["DOM"]["geo_month"] == "ZZ1_3" and out["DOM"]["resid_season"] == "DOM_Frühling"
    assert out["FOR"]["sector_season"] is None and out["FOR"]["geo_month"] == "ZZ1_12"


def test_direction_features_label_and_full_windows(spark):
    df = _series(spark, list(range(1, 16)))
    out = direction_features(df).orderBy("period").collect()
    assert len(out) == 4  # rows 12..15 have a full 12-row mean and a return
    assert out[0]["mean_12"] == sum(range(1, 13)) / 12
    assert [r["label"] for r in out] == [1, 1, 1, None]


def _cells(spark, rows):
    schema = ("geo string, geo_label string, resid string, resid_label string, sector string, "
              "sector_label string, unit string, unit_label string, period string, value double, "
              "loaded_at timestamp")
    return spark.createDataFrame(rows, schema)


def test_current_cell_rule_and_upsert_idempotence(spark):
    t1, t2 = dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1)
    base = ("ZZ1", "Zett", "DOM", "Inland", "AC1", "Hotels", "NR", "Anzahl", "2012-01")
    rows = [(*base, 10.0, t1), (*base, 12.0, t2), (*base, None, t2), (*base, 11.0, t2), (*base, float("nan"), t2)]
    loads = _cells(spark, rows)
    once = upsert_cells(None, loads)
    assert [(r["value"], r["loaded_at"]) for r in once.collect()] == [(12.0, t2)]
    twice = upsert_cells(once, loads)
    assert sorted(twice.collect()) == sorted(once.collect())
    split = upsert_cells(upsert_cells(None, loads.filter(F.col("loaded_at") == t2)),
                         loads.filter(F.col("loaded_at") == t1))
    assert sorted(split.collect()) == sorted(once.collect())


def test_panel_from_cells_pivots_units_and_fills_changes(spark):
    t = dt.datetime(2020, 1, 1)
    rows = []
    for month, v in [(1, 100.0), (2, 110.0), (3, 121.0)]:
        code = f"2012-{month:02d}"
        rows.append(("ZZ1", "Zett", "DOM", "Inland", "AC1", "Hotels", "NR", "Anzahl", code, v, t))
    rows.append(("ZZ1", "Zett", "DOM", "Inland", "AC1", "Hotels", "PCH_SM", "Proz", "2012-02", 5.5, t))
    rows.append(("ZZ1", "Zett", "DOM", "Inland", "AC1", "Hotels", "PCH_SM_19", "Proz", "2012-04", 1.0, t))
    panel = panel_from_cells(_cells(spark, rows)).orderBy("period").collect()
    assert [r["value"] for r in panel] == [100.0, 110.0, 121.0]
    assert [r["pct_yoy"] for r in panel] == [0.0, 5.5, 0.0]
    assert [r["lag_1"] for r in panel] == [0, 100, 110]
    assert panel[0]["season"] == "Winter" and panel[2]["season"] == "Frühling"
    assert panel[0]["month_code"] == "01" and panel[0]["quarter"] == "1" and panel[0]["shock"] == 0
    assert len(panel[0]) == 25
