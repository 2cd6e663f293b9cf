"""Loaded cube cells: resolve the current value of each cell, merge loads, pivot units into a panel.

A cell is (geo, resid, sector, unit, period). Loads deliver cells again, revised or
unchanged; the current cell is the latest load, and among rows of one load time the
greatest non-null value. That rule is a maximum over ``(loaded_at, value)``, so it is
order-free: merging loads one by one, in any grouping, or all at once gives one result,
and applying a load twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.calendar import period_from_code
from panelspark.functions.stats import nan_to_null
from panelspark.operators.features import derive_panel
from panelspark.spec import DEFAULT_SPEC, UNIT_COUNT, UNIT_VS_REF, UNIT_YOY, PanelSpec

CELL_KEYS = ("geo", "resid", "sector", "unit", "period")
CELL_LABELS = ("geo_label", "resid_label", "sector_label", "unit_label")
CELL_COLUMNS = ("geo", "geo_label", "resid", "resid_label", "sector", "sector_label",
                "unit", "unit_label", "period", "value", "loaded_at")
SERIES_OF_CELL = ("geo", "resid", "sector")


def current_cells(cells: DataFrame, order=("loaded_at",), keep_order_columns: bool = True) -> DataFrame:
    """One row per cell: the row with the greatest ``order`` columns, then the greatest non-null value.

    NaN counts as NULL. Labels come from the winning row. The maximum of a struct is a
    partial aggregate, so a hot cell or reporting unit is pre-aggregated before the shuffle.
    """
    cells = cells.withColumn("value", nan_to_null(F.col("value")))
    winner = F.max(F.struct(*[F.col(c) for c in order], F.col("value"),
                            *[F.col(c) for c in CELL_LABELS if c in cells.columns])).alias("w")
    best = cells.groupBy(*CELL_KEYS).agg(winner)
    out = [F.col(c) for c in CELL_KEYS] + [F.col("w.value").alias("value")]
    out += [F.col(f"w.{c}").alias(c) for c in CELL_LABELS if c in cells.columns]
    if keep_order_columns:
        out += [F.col(f"w.{c}").alias(c) for c in order]
    return best.select(*out)


def upsert_cells(target: DataFrame | None, loads: DataFrame) -> DataFrame:
    """Merge ``loads`` into the current-cell table ``target`` (None for an empty target).

    A later load of a cell replaces the earlier one; cells never disappear; re-applying a
    load is a no-op because the merge is a maximum.
    """
    loads = loads.select(*CELL_COLUMNS)
    merged = loads if target is None else target.select(*CELL_COLUMNS).unionByName(loads)
    return current_cells(merged).select(*CELL_COLUMNS)


def pivot_units(current: DataFrame) -> DataFrame:
    """One row per series and month with a non-null count: value and the two supplied changes.

    Labels come from the count cell. ``period`` stays the ``YYYY-MM`` code.
    """
    unit = F.col("unit")

    def of(u, c):
        return F.max(F.when(unit == u, F.col(c)))

    wide = current.groupBy("resid", "sector", "geo", "period").agg(
        of(UNIT_COUNT, "value").alias("value"),
        of(UNIT_YOY, "value").alias("pct_yoy"),
        of(UNIT_VS_REF, "value").alias("pct_vs_ref"),
        of(UNIT_COUNT, "resid_label").alias("resid_label"),
        of(UNIT_COUNT, "sector_label").alias("sector_label"),
        of(UNIT_COUNT, "geo_label").alias("geo_label"),
    )
    return wide.filter(F.col("value").isNotNull())


def panel_from_cells(cells: DataFrame, order=("loaded_at",), spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The 25-column feature panel from raw cell rows (loads or decoded cubes).

    Two exchanges. First, rows equal in cell, labels and order columns collapse to their
    greatest non-null value in a hash aggregate with a map-side partial step, so repeated
    copies of a cell (however many) shrink before any shuffle. The reduced rows are then
    hash-partitioned by series (geo, resid, sector); the current-cell choice, the unit pivot
    and every series window are clustered on supersets of those keys and reuse it.
    """
    labels = [c for c in CELL_LABELS if c in cells.columns]
    reduced = (cells.withColumn("value", nan_to_null(F.col("value")))
               .groupBy(*CELL_KEYS, *labels, *order).agg(F.max("value").alias("value")))
    current = current_cells(reduced.repartition(*SERIES_OF_CELL), order=order, keep_order_columns=False)
    wide = pivot_units(current).withColumn("period", period_from_code(F.col("period")))
    return derive_panel(wide, spec)
