"""Monthly updates of a stored panel against building it anew from all cells, on made-up cells."""

from __future__ import annotations

import datetime as dt
import random
from panelspark.sources.cell_table import merge_cells, read_cells
from panelspark.sources.cells import CELL_COLUMNS, current_cells

CELLS = ("geo string, geo_label string, resid string, resid_label string, sector string, sector_label string, unit string, "
         "unit_label string, period string, value double, loaded_at timestamp")


def cell(geo, month, value, day, unit="NR", label="x"):
    period = f"{2012 + month // 12}-{month % 12 + 1:02d}"
    return geo, label, "DOM", "d", "AC1", "h", unit, "u", period, value, dt.datetime(2025, 1, 1) + dt.timedelta(days=day)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_merges_rewrite_only_the_months_they_touch(spark, tmp_path):
    path = str(tmp_path / "cells")
    loads = [spark.createDataFrame([cell("A", m, float(k), k, label=str(k)) for m in months], CELLS)
             for k, months in enumerate([(0, 1, 2), (1, 3), (1,)])]
    merge_cells(path, loads[0])
    files = lambda month: sorted(p.name for p in (tmp_path / "cells" / f"month=m2012-{month}").iterdir())
    untouched, touched = files("01"), files("02")
    for k in (2, 1, 2):
        merge_cells(path, loads[k])
    assert files("01") == untouched and files("02") != touched
    expected = current_cells(loads[0].union(loads[1]).union(loads[2])).select(*CELL_COLUMNS)
    assert rows(read_cells(spark, path).select(*CELL_COLUMNS)) == rows(expected)
