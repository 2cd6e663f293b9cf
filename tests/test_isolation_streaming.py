"""Isolation forest on a planted cloud, and streaming jobs against their batch equivalents with a restart."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from panelspark.plans.stream_jobs import cells_stream_totals_job, cube_stream_ingest_job, revision_alerts_job
from panelspark.sources.cells import current_cells
from panelspark.sources.cube import ingest_cubes
from panelspark.streaming.cells_totals import current_totals, start_totals
from panelspark.streaming.cube_stream import current_cells as streamed_cells
from panelspark.streaming.cube_stream import start_cube_stream


def _split_into_files(pdf: pd.DataFrame, folder: str, by: str, parts: int):
    os.makedirs(folder, exist_ok=True)
    order = pdf.sort_values(by).reset_index(drop=True)
    for i, chunk in enumerate(np.array_split(order, parts)):
        chunk.to_parquet(os.path.join(folder, f"part-{i:03d}.parquet"), index=False, coerce_timestamps="us")


def test_streaming_totals_survive_a_restart(spark, sf_tiny, tmp_path):
    cells = spark.read.parquet(os.path.join(sf_tiny, "stay_cells.parquet"))
    source = str(tmp_path / "source")
    pdf = cells.toPandas()
    _split_into_files(pdf.iloc[: len(pdf) // 2], source, "loaded_at", 3)
    out = str(tmp_path / "out")
    start_totals(spark, source, out, files_per_trigger=1).awaitTermination()
    rest = pdf.iloc[len(pdf) // 2:].sort_values("loaded_at")
    for i, chunk in enumerate(np.array_split(rest, 2)):
        chunk.to_parquet(os.path.join(source, f"late-{i:03d}.parquet"), index=False, coerce_timestamps="us")
    start_totals(spark, source, out, files_per_trigger=1).awaitTermination()
    got = {(r["geo"], r["period"]): (r["total"], r["cells"]) for r in current_totals(spark, out).collect()}
    cur = current_cells(cells).filter((F.col("unit") == "NR"))
    want = cur.groupBy("geo", "period").agg(F.coalesce(F.sum("value"), F.lit(0.0)).alias("total"),
                                            F.count("value").alias("cells"))
    expected = {(r["geo"], r["period"]): (r["total"], r["cells"]) for r in want.collect()}
    assert got.keys() == expected.keys()
    for k, (t, n) in expected.items():
        assert got[k][1] == n and abs(got[k][0] - t) <= 1e-6 * max(1.0, abs(t))


def test_streamed_cubes_equal_the_batch_ingest(spark, sf_small, tmp_path):
    docs = spark.read.parquet(os.path.join(sf_small, "cube_docs.parquet"))
    pdf = docs.toPandas()
    source = str(tmp_path / "docs")
    # Deliver every document, and some twice, in several files.
    _split_into_files(pd.concat([pdf, pdf.iloc[:2]]), source, "fetched_at", 3)
    out = str(tmp_path / "out")
    start_cube_stream(spark, source, out, files_per_trigger=1).awaitTermination()
    start_cube_stream(spark, source, out, files_per_trigger=1).awaitTermination()
    batch, _ = ingest_cubes(docs)
    key = ["doc_id", "geo", "resid", "sector", "unit", "period", "value"]
    a = sorted(tuple(r) for r in streamed_cells(spark, out).select(*key).collect())
    b = sorted(tuple(r) for r in batch.select(*key).collect())
    assert a == b


def _as_folders(spark, source: str, folder: str, *tables: str) -> str:
    """Copies of tables of one file each as folders of several part files."""
    for table in tables:
        spark.read.parquet(f"{source}/{table}.parquet").repartition(3).write.parquet(f"{folder}/{table}.parquet")
    return folder


def _same_rows(a, b) -> bool:
    return sorted(map(repr, a.collect())) == sorted(map(repr, b.collect())) != []


def test_cell_streams_read_tables_of_several_files(spark, sf_tiny, tmp_path):
    parts = _as_folders(spark, sf_tiny, str(tmp_path), "stay_cells")
    for job in (cells_stream_totals_job, revision_alerts_job):
        assert _same_rows(job(spark, parts), job(spark, sf_tiny))
