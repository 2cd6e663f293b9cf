"""Revision alerts, forecast bands, explanations and model drift against plain recomputations."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from panelspark.plans import forecast_jobs as fj
from panelspark.streaming.cells_totals import CELLS_SCHEMA
from panelspark.streaming.revisions import revision_alerts, start_revision_alerts


def _made_up_loads(seed=5):
    """Made-up cell loads in three deliveries: small and large moves, nulls, NaN, zeros and repeated rows."""
    rng, rows = random.Random(seed), []
    for load in range(12):
        for geo in "ABCD":
            for period in ("2024-01", "2024-02"):
                value = rng.choice([None, float("nan"), 0.0, 100.0, 101.0, 102.0, 103.0, 104.5, 200.0])
                row = (geo, geo, "DOM", "d", "AC1", "s", "NR", "n", "M", period, value, dt.datetime(2024, 3, 1 + load))
                rows += [row] * rng.choice([1, 1, 2])
                if rng.random() < 0.2:
                    rows.append((*row[:10], 99.0, row[11]))
    return rows


def _plain_alerts(rows):
    best = {}
    for r in rows:
        if r[10] is not None and r[10] == r[10]:
            key = (r[0], r[9], r[11])
            best[key] = max(r[10], best.get(key, r[10]))
    reference, found = {}, set()
    for (geo, period, at), v in sorted(best.items(), key=lambda kv: kv[0][2]):
        r = reference.setdefault((geo, period), v)
        if 50 * abs(v - r) > abs(r):
            found.add((geo, period, at, r, v, (v - r) / abs(r) if r else None))
            reference[geo, period] = v
    return found


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1)])
def test_revision_alerts_survive_restarts_and_any_order(spark, tmp_path, order):
    rows, out = _made_up_loads(), str(tmp_path / "out")
    for i in order:
        part = rows[i::3]
        spark.createDataFrame(part, CELLS_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        start_revision_alerts(spark, str(tmp_path / "in"), out).awaitTermination()
    got = [(r.geo, r.period, r.loaded_at, r.value_before, r.value_after, r.change) for r in revision_alerts(spark, out).collect()]
    want = _plain_alerts(rows)
    assert len(got) == len(want) > 10 and set(got) == want


def test_contributions_add_up_to_the_forecast(spark, sf_tiny):
    got = fj.forecast_explanation_job(spark, sf_tiny, horizon=6).toPandas()
    per = got.groupby(["resid", "sector", "geo", "step"]).agg(
        n=("feature", "nunique"), moved=("contribution", "sum"), base=("base", "first"), prediction=("prediction", "first"),
        largest=("contribution", lambda c: c.abs().max()))
    assert (per["n"] == 17).all() and len(got) == 17 * len(per) > 0
    assert (np.abs(per["base"] + per["moved"] - per["prediction"]) < 1e-6 * per["largest"]).all()
    mean = fj.panel(spark, sf_tiny, ("value",)).agg(F.avg("value")).first()[0]
    assert abs(per["base"].iloc[0] - mean) < 1e-6 * abs(mean)


def test_drift_starts_equal_and_ignores_later_values(spark, sf_tiny, tmp_path):
    """The stored panel without its last months, and with made-up values in them, gives the same first errors."""
    table = spark.read.parquet(f"{sf_tiny}/stay_panel.parquet")
    last = F.lit("2025-09-01").cast("date")
    table.withColumn("value", F.when(F.col("period") >= last, 1e6).otherwise(F.col("value"))).write.parquet(
        str(tmp_path / "stay_panel.parquet"))
    run = lambda folder: {r.period: r for r in fj.model_drift_job(spark, folder, start="2025-07-01").collect()}
    real, changed = run(sf_tiny), run(str(tmp_path))
    first = min(real)
    assert real[first].mae_saved == pytest.approx(real[first].mae_fresh)
    assert len(real) == 4
    for month in (m for m in real if m < dt.date(2025, 9, 1)):
        assert changed[month].mae_fresh == pytest.approx(real[month].mae_fresh, rel=1e-6)
