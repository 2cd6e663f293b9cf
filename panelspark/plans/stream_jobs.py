"""Streaming jobs run to completion over the stored tables (every file available now)."""

from __future__ import annotations

from panelspark.session import job_output
from panelspark.sources.panel import stream_path
from panelspark.streaming.cells_totals import current_totals, start_totals
from panelspark.streaming.cube_stream import current_cells, start_cube_stream
from panelspark.streaming.revisions import revision_alerts, start_revision_alerts


def cells_stream_totals_job(spark, data_dir, output: str | None = None):
    """Monthly totals per reporting unit from the cell loads processed as a stream to completion."""
    out = output or job_output(spark, "cells_stream_totals")
    start_totals(spark, stream_path(data_dir, "stay_cells"), out, file_pattern="*").awaitTermination()
    return current_totals(spark, out)


CELLS_STREAM_TOTALS_SQL = """
WITH c AS (SELECT geo, resid, sector, unit, period,
  CASE WHEN isnan(value) THEN NULL ELSE value END AS v, loaded_at FROM stay_cells),
cur AS (SELECT geo, resid, sector, period,
               arg_max({'v': v}, (loaded_at, v IS NOT NULL, coalesce(v, 0))).v AS v
        FROM c WHERE unit = 'NR' GROUP BY geo, resid, sector, period)
SELECT geo, period, coalesce(sum(v), 0)::DOUBLE AS total, count(v)::BIGINT AS cells FROM cur GROUP BY geo, period
"""


def cube_stream_ingest_job(spark, data_dir, output: str | None = None):
    """The current cell table from cube documents processed as a stream to completion."""
    out = output or job_output(spark, "cube_stream_ingest")
    start_cube_stream(spark, stream_path(data_dir, "cube_docs"), out, file_pattern="*").awaitTermination()
    return current_cells(spark, out)


def revision_alerts_job(spark, data_dir, output: str | None = None):
    """An alert for every published count that a later load moved by more than two percent."""
    out = output or job_output(spark, "revision_alerts")
    start_revision_alerts(spark, stream_path(data_dir, "stay_cells"), out, file_pattern="*").awaitTermination()
    return revision_alerts(spark, out)
