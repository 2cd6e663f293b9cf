"""Cube documents ingested as they arrive; a later fetch of a request replaces its cells.

Each micro-batch validates and decodes its documents with the batch decoder and appends,
in a folder of its own (so a replayed batch overwrites itself), the decoded cells and the
valid fetches. A document delivered twice counts once, as reading the cells keeps one of equal
ones; the stream itself keeps no state. The current cell table is the cells of the latest
valid fetch per (dataset, request), ties to the larger doc_id, so a later fetch replaces all
cells of the earlier one, including cells it no longer holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.sources.cube import CELL_COLUMNS, check_documents, ingest_cubes, latest_fetch

DOCS_SCHEMA = "doc_id bigint, dataset string, request string, fetched_at timestamp, body string"


def start_cube_stream(spark: SparkSession, source_dir: str, output: str, file_pattern: str = "*.parquet",
                      files_per_trigger: int | None = None, available_now: bool = True):
    """Start (or resume, from ``output``/checkpoint) the streaming cube ingestion."""
    reader = spark.readStream.schema(DOCS_SCHEMA).option("pathGlobFilter", file_pattern)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    docs = reader.parquet(source_dir)

    def write_batch(batch: DataFrame, batch_id: int):
        batch = batch.persist()
        checked = check_documents(batch)
        cells, quarantine = ingest_cubes(batch, checked)
        checked.filter(F.col("reason").isNull()).select("doc_id", "dataset", "request", "fetched_at").write.mode("overwrite") \
            .parquet(f"{output}/fetches/batch={batch_id}")
        quarantine.write.mode("overwrite").parquet(f"{output}/quarantine/batch={batch_id}")
        cells.write.mode("overwrite").parquet(f"{output}/cells/batch={batch_id}")
        checked.unpersist()
        batch.unpersist()

    writer = docs.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{output}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_cells(spark: SparkSession, output: str) -> DataFrame:
    """Cells of the latest valid fetch of every request, as the stream has written them so far."""
    fetches = spark.read.parquet(f"{output}/fetches").drop("batch")
    winners = latest_fetch(fetches).select("doc_id")
    cells = spark.read.parquet(f"{output}/cells").drop("batch")
    return cells.join(winners, "doc_id", "left_semi").dropDuplicates(
        ["doc_id", "geo", "resid", "sector", "unit", "period"]).select(*CELL_COLUMNS)
