"""Read a stored feature panel and bring it to one clean row per series and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.stats import nan_to_null
from panelspark.spec import DEFAULT_SPEC, PANEL_COLUMNS, PanelSpec


def table_path(data_dir: str, table: str) -> str:
    """Path of one Parquet table in a folder of tables."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def stream_path(data_dir: str, table: str) -> str:
    """Path from which a stream reads one table, be it a single file or a folder of part files.

    Streams take a single file only where a pattern matches it, so the name is a pattern of one choice.
    """
    return f"{data_dir.rstrip('/')}/{{{table}.parquet}}"


def normalize_nan(df: DataFrame) -> DataFrame:
    """Turn NaN into NULL in every floating-point column."""
    cols = []
    for field in df.schema.fields:
        if field.dataType.typeName() in ("double", "float"):
            cols.append(nan_to_null(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def dedupe_rows(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC, by_series: bool = False) -> DataFrame:
    """One row per series and period.

    Repeated rows of the stored panel are whole copies (rows equal in the row key are equal
    in every column), so a distinct over the selected columns keeps one of each. It is a
    hash aggregate with a map-side partial step: copies collapse inside each task before the
    shuffle, so even a row repeated across a large share of the table costs one row per task.
    With ``by_series`` the de-duplicated rows are hash-partitioned by the series keys, which
    every later window over a series reuses.
    """
    out = df.distinct()
    return out.repartition(*spec.keys) if by_series else out


def read_panel(spark: SparkSession, path: str, columns=PANEL_COLUMNS, by_series: bool = False,
               spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The clean panel: selected columns, NaN as NULL, copies counted once.

    Only ``columns`` (plus the row key) are read, so the Parquet scan prunes the rest.
    """
    wanted = set(spec.row_keys) | set(columns)
    wanted = [c for c in PANEL_COLUMNS if c in wanted] + sorted(wanted - set(PANEL_COLUMNS))
    df = spark.read.parquet(path).select(*wanted)
    return dedupe_rows(normalize_nan(df), spec, by_series=by_series)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One Parquet table of a folder of tables."""
    return spark.read.parquet(table_path(data_dir, table))
