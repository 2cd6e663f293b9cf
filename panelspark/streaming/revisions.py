"""Alerts for published counts that later loads move, kept current while cell loads stream in.

Every value a cell was published with is kept in a table with one folder per month. A micro-batch
adds its loads to the months it touches and marks their alerts anew from the whole history, so
the alerts depend neither on how loads fall into batches nor on a batch running twice after a stop.
A load that arrives late takes its place by load time, which can change the alerts after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.session import job_output
from panelspark.sources.cell_table import MONTH, replace_months
from panelspark.spec import UNIT_COUNT
from panelspark.streaming.cells_totals import cells_stream

CELL = ("geo", "resid", "sector", "period")
HISTORY_SCHEMA = "geo string, resid string, sector string, period string, loaded_at timestamp, value double, value_before double, month string"


def published_values(loads: DataFrame) -> DataFrame:
    """One row per cell and load time with its greatest value; NULL and NaN do not count as published."""
    return loads.filter(F.col("value").isNotNull() & ~F.isnan("value")).groupBy(*CELL, "loaded_at").agg(F.max("value").alias("value"))


def mark_alerts(published: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """``published`` with ``value_before``: where a value is an alert, the reference it moved away from, else NULL.

    A cell's first value is its reference. A later one that differs from it by more than the share
    ``tolerance`` is an alert and the new reference, so small moves count once they add up.
    """
    step = "struct<loaded_at: timestamp, value: double, value_before: double>"
    empty = F.struct(F.lit(None).cast("double").alias("reference"), F.array().cast(f"array<{step}>").alias("steps"))

    def follow(state, load):
        reference, value = state["reference"], load["value"]
        moved = F.coalesce(F.abs(value - reference) * (1 / tolerance) > F.abs(reference), F.lit(False))
        seen = F.struct(load["loaded_at"].alias("loaded_at"), value.alias("value"), F.when(moved, reference).alias("value_before"))
        return F.struct(F.when(moved | reference.isNull(), value).otherwise(reference).alias("reference"),
                        F.concat(state["steps"], F.array(seen)).alias("steps"))

    loads = F.sort_array(F.collect_list(F.struct("loaded_at", "value")))
    return published.groupBy(*CELL).agg(F.aggregate(loads, empty, follow, lambda state: state["steps"]).alias("steps")) \
        .select(*CELL, F.inline("steps"))


def start_revision_alerts(spark: SparkSession, source_dir: str, output: str, file_pattern: str = "*.parquet",
                          files_per_trigger: int | None = None, tolerance: float = 0.02, available_now: bool = True):
    """Start, or resume from ``output``/checkpoint, watching the count cells loaded into ``source_dir``."""
    history = f"{output}/published"
    spark.createDataFrame([], HISTORY_SCHEMA).write.partitionBy("month").mode("ignore").parquet(history)

    def merge(batch: DataFrame, batch_id: int) -> None:
        new = published_values(batch).persist()
        months = [r.month for r in new.selectExpr(MONTH).distinct().collect()]  # a calendar, whatever the number of cells
        known = spark.read.schema(HISTORY_SCHEMA).parquet(history).where(F.col("month").isin(months))
        staged = job_output(spark, "revision_alerts")  # a table cannot be read while it is replaced
        mark_alerts(published_values(new.unionByName(known.select(*new.columns))), tolerance).write.parquet(staged)
        replace_months(history, spark.read.parquet(staged).selectExpr("*", MONTH))

    counts = cells_stream(spark, source_dir, file_pattern, files_per_trigger).filter(F.col("unit") == UNIT_COUNT)
    writer = counts.writeStream.foreachBatch(merge).option("checkpointLocation", f"{output}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def revision_alerts(spark: SparkSession, output: str) -> DataFrame:
    """The alerts as of the last micro-batch: cell, load time, both values and the relative change (NULL from 0)."""
    before, after = F.col("value_before"), F.col("value")
    change = F.when(before != 0, (after - before) / F.abs(before))
    return spark.read.schema(HISTORY_SCHEMA).parquet(f"{output}/published").filter(before.isNotNull()).select(
        *CELL, "loaded_at", "value_before", after.alias("value_after"), change.alias("change"))
