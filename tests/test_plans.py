"""Plan shape of the core pipelines: shuffles and scan pruning stay as designed."""

from __future__ import annotations

import contextlib
import io
import os

from panelspark.plans.profile_jobs import describe_numeric_job, panel
from panelspark.sources.cells import panel_from_cells
from panelspark.sources.panel import read_table


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_cells_to_panel_uses_two_exchanges(spark, sf_tiny):
    plan = _plan(panel_from_cells(read_table(spark, sf_tiny, "stay_cells")))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "HashAggregate" in plan


def test_panel_reads_only_the_columns_it_needs(spark, sf_tiny):
    plan = _plan(panel(spark, sf_tiny, ("value",)))
    schema_line = [line for line in plan.split("\n") if "ReadSchema" in line][0]
    assert "pct_yoy" not in schema_line and "value" in schema_line and "geo_label" not in schema_line
    assert os.path.basename(sf_tiny) == "sf0.001"
    described = _plan(describe_numeric_job(spark, sf_tiny))
    assert "BroadcastNestedLoopJoin" not in described and "CartesianProduct" not in described
