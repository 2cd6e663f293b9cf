"""Series features: lags, moving averages, base-year change, calendar columns and interaction codes.

Every window runs over one series (``spec.keys``) in period order. All windows of this
module share that partitioning, so Spark needs one exchange for all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions.calendar import calendar_columns
from panelspark.functions.stats import round_half_even, truncate_long
from panelspark.spec import DEFAULT_SPEC, PANEL_COLUMNS, REQUIRED_CUBE_COLUMNS, PanelSpec


def series_window(spec: PanelSpec = DEFAULT_SPEC):
    """A window over one series in period order."""
    return Window.partitionBy(*spec.keys).orderBy(spec.time)


def lag_features(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC, lags=(1, 3, 12)) -> DataFrame:
    """``lag_k``: the value k rows earlier in the series, truncated, 0 if there is none."""
    w = series_window(spec)
    v = F.col(spec.value)
    return df.withColumns({f"lag_{k}": truncate_long(F.coalesce(F.lag(v, k).over(w), F.lit(0.0)))
                           for k in lags})


def prior_moving_average(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC, sizes=(3, 6, 12)) -> DataFrame:
    """``ma_k``: mean of the k previous rows (current row excluded), truncated; 0 unless all k exist."""
    w = series_window(spec)
    v = F.col(spec.value)
    out = {}
    for k in sizes:
        frame = w.rowsBetween(-k, -1)
        out[f"ma_{k}"] = F.when(F.count(v).over(frame) == k,
                                truncate_long(F.avg(v).over(frame))).otherwise(F.lit(0).cast("long"))
    return df.withColumns(out)


def trailing_moving_average(df: DataFrame, keys, time: str, value: str, sizes=(3, 12)) -> DataFrame:
    """``ma_k``: mean of the current and up to k-1 preceding rows, partial windows counting, truncated."""
    w = Window.partitionBy(*keys).orderBy(time)
    return df.withColumns({f"ma_{k}": truncate_long(F.avg(value).over(w.rowsBetween(1 - k, 0)))
                           for k in sizes})


def change_vs_base_year(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """``pct_vs_base``: change against the same calendar month of the base year, in %, 2 decimals.

    0 when that month is absent or 0. The base value is found with a window over the series
    and calendar month, so no self-join is needed.
    """
    month = F.month(spec.time)
    w = Window.partitionBy(*spec.keys, month)
    base = F.max(F.when(F.year(spec.time) == spec.base_year, F.col(spec.value))).over(w)
    change = F.try_divide(F.col(spec.value) - base, base) * 100
    return df.withColumn("pct_vs_base", F.coalesce(
        F.when(base != 0, round_half_even(change, 2)), F.lit(0.0)))


def add_calendar(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Month code, month, quarter, season, year, cyclic month and the shock flag of ``spec.time``."""
    return df.withColumns(calendar_columns(F.col(spec.time), spec.shock_start, spec.shock_end))


def check_columns(df: DataFrame, required=REQUIRED_CUBE_COLUMNS) -> DataFrame:
    """Raise if a required column is missing, naming every missing one."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    return df


def derive_panel(wide: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The 25-column feature panel from one row per series and month.

    ``wide`` holds keys, labels, ``period`` (a date), ``value`` and the supplied
    percentage changes ``pct_yoy`` and ``pct_vs_ref``. Missing changes become 0.
    """
    check_columns(wide)
    df = (wide
          .withColumn("pct_yoy", F.coalesce("pct_yoy", F.lit(0.0)))
          .withColumn("pct_vs_ref", F.coalesce("pct_vs_ref", F.lit(0.0))))
    df = change_vs_base_year(df, spec)
    df = add_calendar(df, spec)
    df = prior_moving_average(df, spec)
    df = lag_features(df, spec)
    return df.select(*PANEL_COLUMNS)


def calendar_lags(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC, lags=(1, 3, 12)) -> DataFrame:
    """``lag_kc``: the value exactly k calendar months earlier, truncated; 0 if that month is absent or null.

    A month index turns calendar distance into a RANGE frame of width 0 at offset -k.
    """
    idx = F.year(spec.time) * 12 + F.month(spec.time)
    base = df.withColumn("_month_idx", idx)
    w = Window.partitionBy(*spec.keys).orderBy("_month_idx")
    cols = {f"lag_{k}c": truncate_long(F.coalesce(
        F.max(spec.value).over(w.rangeBetween(-k, -k)), F.lit(0.0))) for k in lags}
    return base.withColumns(cols).drop("_month_idx")


def cross_features(df: DataFrame) -> DataFrame:
    """Interaction codes of residence, sector and reporting unit with season or month.

    ``concat`` keeps a NULL part NULL, as the exploration notebook's string addition does.
    """
    us = F.lit("_")
    return df.withColumns({
        "resid_season": F.concat("resid", us, "season"),
        "sector_season": F.concat("sector", us, "season"),
        "geo_month": F.concat("geo", us, F.col("month").cast("string")),
        "geo_season": F.concat("geo", us, "season"),
    })


def direction_features(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Return, full-window means and a next-month rise label per series row.

    Over rows with a value: ``ret`` = value / previous - 1 (NULL without a previous row or if it is 0);
    ``mean_3``, ``mean_12`` include the current row and need a full window; ``label`` is 1 if the
    next row's return is above 0, else 0, and NULL on the last row of a series. Rows missing
    ``ret`` or a mean are dropped.
    """
    w = series_window(spec)
    v = F.col(spec.value)
    base = df.filter(v.isNotNull())
    prev = F.lag(v, 1).over(w)
    base = base.withColumn("ret", F.when(prev != 0, v / prev - 1))
    means = {}
    for k in (3, 12):
        frame = w.rowsBetween(1 - k, 0)
        means[f"mean_{k}"] = F.when(F.count(v).over(frame) == k, F.avg(v).over(frame))
    base = base.withColumns(means)
    nxt = F.lead("ret", 1).over(w)
    is_last = F.lead(v, 1).over(w).isNull()
    base = base.withColumn("label", F.when(is_last, F.lit(None).cast("int"))
                           .otherwise(F.coalesce((nxt > 0).cast("int"), F.lit(0))))
    return base.filter(F.col("ret").isNotNull() & F.col("mean_3").isNotNull()
                       & F.col("mean_12").isNotNull())


def seasonal_decomposition(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """``df`` with ``trend``, ``seasonal`` and ``remainder`` of every series, which add up to the value.

    The trend is the mean of a year around the month, both ends of the 13 months counting half;
    it is NULL next to a missing month or value. The seasonal part is a calendar month's mean distance
    from the trend, shifted so that the twelve of a series sum to 0; a series that lacks one has none.
    All windows lie within a series, so they share one exchange.
    """
    df = df.withColumn("_month_idx", F.year(spec.time) * 12 + F.month(spec.time))
    near = Window.partitionBy(*spec.keys).orderBy("_month_idx")
    v, year = F.col(spec.value), near.rangeBetween(-6, 6)
    trend = F.when(F.count(v).over(year) == 13, (F.sum(v).over(year) + F.sum(v).over(near.rangeBetween(-5, 5))) / 24)
    month = Window.partitionBy(*spec.keys, F.col("_month_idx") % 12)
    series = Window.partitionBy(*spec.keys)
    df = df.withColumn("trend", trend).withColumn("_d", F.avg(v - F.col("trend")).over(month))
    once = F.when(F.row_number().over(month.orderBy("_month_idx")) == 1, F.col("_d"))
    df = df.withColumn("_once", once)
    seasonal = F.when(F.count("_once").over(series) == 12, F.col("_d") - F.avg("_once").over(series))
    return df.withColumn("seasonal", seasonal).withColumn("remainder", v - F.col("trend") - F.col("seasonal")) \
        .drop("_month_idx", "_d", "_once")
