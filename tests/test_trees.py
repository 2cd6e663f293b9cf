"""Regression trees: splits against brute force, independence of partitioning, saved copies, many categories."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from panelspark.operators.models import Candidate, coefficient_ranking, fit_model

NUMERIC, CATEGORICAL = ("a", "b"), ("geo", "season")


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows: two numbers, 300 units of which one stands out, and four seasons; some values are missing."""
    rng = np.random.default_rng(5)
    out = []
    for i in range(3000):
        a, b, geo, season = float(rng.integers(0, 20)), float(rng.normal()), f"Z{i % 300:03d}", "WFSH"[i % 4]
        y = 3.0 * (a > 11) + 90.0 * (geo == "Z007") + rng.normal(0, 0.1)
        out.append((i, a if i % 50 else None, b, geo, season, float(y)))
    return spark.createDataFrame(out, "id int, a double, b double, geo string, season string, value double").persist()


def predictions(model, rows):
    return {r["id"]: r["prediction"] for r in model.transform(rows).select("id", "prediction").collect()}


def test_one_split_is_the_best_of_all_numbers_and_members(rows):
    stump = Candidate("gradient_boosting", {"trees": 1, "rate": 1.0, "depth": 1})
    found = predictions(fit_model(rows, stump, NUMERIC, CATEGORICAL), rows)
    data = rows.toPandas()
    data["a"] = data["a"].fillna(data["a"].median())
    sides = [data["a"] > v for v in data["a"].unique()] + [data["b"] > v for v in data["b"]]
    sides += [data[c] == v for c in CATEGORICAL for v in data[c].unique()]
    y = data["value"]
    left_over = [((y[s] - y[s].mean()) ** 2).sum() + ((y[~s] - y[~s].mean()) ** 2).sum() for s in sides]
    best = sides[int(np.argmin(left_over))]
    expected = np.where(best, y[best].mean(), y[~best].mean())
    assert np.allclose([found[i] for i in data["id"]], expected)


def test_each_boosted_tree_counts_at_the_rate(rows):
    boosted = Candidate("gradient_boosting", {"trees": 12, "rate": 0.1, "depth": 1})
    found = predictions(fit_model(rows.filter("geo IN ('Z007', 'Z008')"), boosted, NUMERIC, CATEGORICAL), rows)
    means = {r["geo"]: r["y"] for r in rows.groupBy("geo").agg(F.avg("value").alias("y")).collect()}
    middle = (means["Z007"] + means["Z008"]) / 2
    assert found[7] == pytest.approx(middle + (1 - 0.9 ** 12) * (means["Z007"] - middle), abs=2)


def test_a_forest_does_not_depend_on_where_rows_lie(rows):
    forest = Candidate("random_forest", {"trees": 8, "depth": 5, "max_features": "onethird", "seed": 3})
    first = predictions(fit_model(rows, forest, NUMERIC, CATEGORICAL), rows)
    again = predictions(fit_model(rows.repartition(5, "b"), forest, NUMERIC, CATEGORICAL), rows)
    assert all(first[i] == pytest.approx(again[i], rel=1e-6, abs=1e-6) for i in first)


def test_saved_trees_score_alike_and_rank_features(rows, tmp_path):
    forest = Candidate("random_forest", {"trees": 10, "depth": 0, "max_features": "all"})
    model = fit_model(rows, forest, NUMERIC, CATEGORICAL)
    model.save(str(tmp_path / "model"))
    assert predictions(PipelineModel.load(str(tmp_path / "model")), rows) == predictions(model, rows)
    assert coefficient_ranking(model, 1, NUMERIC, CATEGORICAL)[0][0] == "geo=Z007"
    unseen = rows.limit(5).withColumn("geo", F.lit("not in the data"))
    assert all(p < 10 for p in predictions(model, unseen).values())
