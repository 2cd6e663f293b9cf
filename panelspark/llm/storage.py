"""Reading the text tables and cutting lineage with tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelspark.session import job_output
from panelspark.sources.panel import read_table

__all__ = ["read_table", "store"]


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh table below the shared checkpoint folder and read it back.

    Later steps then start from files that every executor sees, so losing an executor costs
    only the tasks it was running.
    """
    spark: SparkSession = df.sparkSession
    path = job_output(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
