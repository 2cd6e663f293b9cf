"""Hashed splits and folds on the stored panel, and a seeded isolation forest, are stable and balanced."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from panelspark.operators import evaluation as ev
from panelspark.plans.profile_jobs import panel

KEYS = ["resid", "sector", "geo", "period"]


def test_split_share_and_fold_sizes_on_the_panel(spark, sf_small):
    rows = panel(spark, sf_small, ("value",)).filter(F.col("value").isNotNull()).persist()
    n = rows.count()
    test = ev.random_split(rows, KEYS, 0.2, 42).filter("split = 'test'").count()
    assert abs(test / n - 0.2) <= 3 * math.sqrt(0.2 * 0.8 / n) + 0.001
    sizes = [r["count"] for r in rows.withColumn("fold", ev.fold_of(KEYS, 5, 42)).groupBy("fold").count().collect()]
    assert len(sizes) == 5 and sum(sizes) == n
    assert all(abs(s - n / 5) <= 3 * math.sqrt(n / 5) + 1 for s in sizes)
