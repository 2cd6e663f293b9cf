"""Monthly totals per reporting unit, kept current while cell loads and revisions stream in.

Every micro-batch is merged into a stored table of current count cells by the same rule as bulk
loads (latest load, then greatest non-null value), and the totals of the months it touched are
summed anew. No watermark is set, so a row arriving years after its period still revises its
month. A batch that runs again after a stop merges the same rows, which changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.sources.cell_table import merge_cells, read_cells, replace_months
from panelspark.spec import UNIT_COUNT

CELLS_SCHEMA = ("geo string, geo_label string, resid string, resid_label string, sector string, "
                "sector_label string, unit string, unit_label string, freq string, period string, value double, "
                "loaded_at timestamp")


def cells_stream(spark: SparkSession, source_dir: str, file_pattern: str = "*.parquet",
                 files_per_trigger: int | None = None) -> DataFrame:
    """A stream of cell rows from the Parquet files matching ``file_pattern`` in ``source_dir``."""
    reader = spark.readStream.schema(CELLS_SCHEMA).option("pathGlobFilter", file_pattern)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_dir)


def start_totals(spark: SparkSession, source_dir: str, output: str, file_pattern: str = "*.parquet",
                 files_per_trigger: int | None = None, available_now: bool = True):
    """Start (or resume, from ``output``/checkpoint) the streaming totals query."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        months = merge_cells(f"{output}/cells", batch)
        cells = read_cells(spark, f"{output}/cells").where(F.col("month").isin(months))
        replace_months(f"{output}/totals", cells.groupBy("month", "geo", "period").agg(
            F.coalesce(F.sum("value"), F.lit(0.0)).alias("total"), F.count("value").alias("cells")))

    counts = cells_stream(spark, source_dir, file_pattern, files_per_trigger).filter(F.col("unit") == UNIT_COUNT)
    writer = counts.writeStream.foreachBatch(merge).option("checkpointLocation", f"{output}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_totals(spark: SparkSession, output: str) -> DataFrame:
    """The total and number of cells with a value per (geo, period), as of the last micro-batch."""
    return spark.read.parquet(f"{output}/totals").select("geo", "period", "total", "cells")
