"""A stored table of current cells that later loads are merged into, month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.session import job_output, stored_table
from panelspark.sources.cells import CELL_COLUMNS, upsert_cells

#: Name of a month's folder; the letter keeps it text when Spark reads the folder names.
MONTH = "concat('m', period) AS month"


def read_cells(spark: SparkSession, path: str) -> DataFrame | None:
    """The current cells at ``path`` with their folder ``month``, or None if nothing has been merged there yet."""
    return stored_table(spark, path)


def replace_months(path: str, rows: DataFrame) -> None:
    """Write ``rows``, which have a column ``month``, to the table at ``path`` in place of its rows of the same months."""
    rows.hint("rebalance", "month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("month").parquet(path)


def merge_cells(path: str, loads: DataFrame) -> list[str]:
    """Merge ``loads`` into the cell table at ``path``; only months with loaded cells are read and rewritten.

    Returns the folder names of these months.

    The merged months are written aside first, as a table cannot be read while it is replaced.
    Merging is a maximum, so a merge that was cut short can simply be repeated.
    """
    spark, current = loads.sparkSession, read_cells(loads.sparkSession, path)
    months = [r.month for r in loads.selectExpr(MONTH).distinct().collect()]  # a calendar, whatever the number of cells
    if current is None:
        replace_months(path, upsert_cells(None, loads).selectExpr("*", MONTH))
        return months
    current = current.where(F.col("month").isin(months))
    staged = job_output(spark, "merged_cells")
    upsert_cells(current, loads).write.parquet(staged)
    replace_months(path, spark.read.parquet(staged).selectExpr(*CELL_COLUMNS, MONTH))
    return months
