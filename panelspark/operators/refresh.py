"""Bringing a stored feature panel up to date with newly loaded cells, and listing what that changes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.spec import PANEL_COLUMNS, ROW_KEYS, SERIES_KEYS

#: Columns whose change makes an update: a new month also moves the means, lags and base year of others.
COMPARED = ("value", "pct_yoy", "pct_vs_ref", "pct_vs_base", "ma_3", "ma_6", "ma_12", "lag_1", "lag_3", "lag_12")


def rows_of_series(rows: DataFrame, series: DataFrame, keep: bool = True) -> DataFrame:
    """``rows`` of the given series, or with ``keep`` false those of all others."""
    return rows.join(series, list(SERIES_KEYS), "left_semi" if keep else "left_anti")


def replace_series(panel: DataFrame, fresh: DataFrame, series: DataFrame) -> DataFrame:
    """``panel`` with the rows of ``series`` taken from ``fresh``; all other rows are copied as they are."""
    return rows_of_series(panel, series, keep=False).select(*PANEL_COLUMNS).unionByName(fresh.select(*PANEL_COLUMNS))


def panel_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows (resid, sector, geo, period, change, value_before, value_after) that differ between two panels.

    ``change`` is insert, delete or update. Labels alone make no change.
    """
    def side(rows, name):
        return rows.select(*ROW_KEYS, F.struct(*COMPARED).alias(name))

    both = side(before, "before").join(side(after, "after"), list(ROW_KEYS), "full")
    same = reduce(lambda a, b: a & b, [F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}")) for c in COMPARED])
    change = F.when(F.col("before").isNull(), "insert").when(F.col("after").isNull(), "delete").when(~same, "update")
    return both.withColumn("change", change).where("change IS NOT NULL").select(
        *ROW_KEYS, "change", F.col("before.value").alias("value_before"), F.col("after.value").alias("value_after"))
