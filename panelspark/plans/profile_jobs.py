"""Profiling jobs over the stored panel: the numbers behind the exploration views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators import profile
from panelspark.operators.features import calendar_lags, cross_features
from panelspark.operators.trends import recent_periods, slice_panel, trend_report
from panelspark.plans.panel_sql import PANEL_CTE
from panelspark.session import job_output
from panelspark.sources.panel import read_panel, table_path
from panelspark.spec import (CORRELATION_COLUMNS, NUMERIC_COLUMNS, PANEL_COLUMNS, ROW_KEYS, STRING_COLUMNS,
                             TARGET)

DIMENSION_COLUMNS = ("geo", "geo_label", "resid", "resid_label", "sector", "sector_label", "season")


def panel(spark: SparkSession, data_dir: str, columns=PANEL_COLUMNS, by_series: bool = False) -> DataFrame:
    """The clean stored panel of ``data_dir`` with the given columns (NaN as NULL, copies once)."""
    return read_panel(spark, table_path(data_dir, "stay_panel"), columns, by_series=by_series)


def trend_report_job(spark, data_dir, dim="sector", member="AC1", geo=None):
    """Monthly totals per reporting unit of one slice with 3- and 12-month trailing means, in long form."""
    df = panel(spark, data_dir, ("resid", "sector", "geo", "season", "period", "value"))
    return trend_report(df, dim=dim, member=member, geo=geo)


TREND_REPORT_SQL = f"""
WITH {PANEL_CTE},
totals AS (SELECT period, geo, coalesce(sum(value), 0)::DOUBLE AS total FROM panel
           WHERE sector = 'AC1' GROUP BY period, geo),
smooth AS (SELECT period, geo, total,
  trunc(avg(total) OVER (PARTITION BY geo ORDER BY period ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)) AS ma_3,
  trunc(avg(total) OVER (PARTITION BY geo ORDER BY period ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)) AS ma_12
  FROM totals)
SELECT period, geo, 'value' AS kpi, total AS amount FROM smooth
UNION ALL SELECT period, geo, 'ma_3', ma_3::DOUBLE FROM smooth
UNION ALL SELECT period, geo, 'ma_12', ma_12::DOUBLE FROM smooth
"""


def recent_periods_job(spark, data_dir, months=36):
    """Panel rows of the last ``months`` months before the latest period, both ends included."""
    return recent_periods(panel(spark, data_dir), months=months)


RECENT_PERIODS_SQL = f"""
WITH {PANEL_CTE}
SELECT * FROM panel WHERE period >= (SELECT max(period) - INTERVAL 36 MONTH FROM panel)
"""


def calendar_lags_job(spark, data_dir):
    """Lags of 1, 3 and 12 calendar months per series (0 where that month has no value)."""
    df = panel(spark, data_dir, ("value",), by_series=True)
    return calendar_lags(df).select(*ROW_KEYS, "lag_1c", "lag_3c", "lag_12c")


CALENDAR_LAGS_SQL = f"""
WITH {PANEL_CTE}
SELECT p.resid, p.sector, p.geo, p.period,
  coalesce(trunc(l1.value), 0)::BIGINT AS lag_1c,
  coalesce(trunc(l3.value), 0)::BIGINT AS lag_3c,
  coalesce(trunc(l12.value), 0)::BIGINT AS lag_12c
FROM panel p
LEFT JOIN panel l1 ON l1.resid = p.resid AND l1.sector = p.sector AND l1.geo = p.geo
  AND l1.period = p.period - INTERVAL 1 MONTH
LEFT JOIN panel l3 ON l3.resid = p.resid AND l3.sector = p.sector AND l3.geo = p.geo
  AND l3.period = p.period - INTERVAL 3 MONTH
LEFT JOIN panel l12 ON l12.resid = p.resid AND l12.sector = p.sector AND l12.geo = p.geo
  AND l12.period = p.period - INTERVAL 12 MONTH
"""


def resolve_labels_job(spark, data_dir):
    """Per dimension and display label: the smallest code carrying it and how many codes do."""
    df = panel(spark, data_dir, ("geo_label", "resid_label", "sector_label"))
    return profile.resolve_labels(df, ("geo", "resid", "sector"))


RESOLVE_LABELS_SQL = f"""
WITH {PANEL_CTE},
pairs AS (SELECT 'geo' AS dim, geo_label AS label, geo AS code FROM panel
          UNION ALL SELECT 'resid', resid_label, resid FROM panel
          UNION ALL SELECT 'sector', sector_label, sector FROM panel)
SELECT dim, label, min(code) AS code, count(DISTINCT code)::BIGINT AS codes
FROM pairs WHERE label IS NOT NULL GROUP BY dim, label
"""


def distinct_members_job(spark, data_dir):
    """Rows per member of every dimension column, plus the number of distinct series."""
    df = panel(spark, data_dir, DIMENSION_COLUMNS)
    return profile.distinct_members(df, DIMENSION_COLUMNS, ("resid", "sector", "geo"))


DISTINCT_MEMBERS_SQL = f"""
WITH {PANEL_CTE},
m AS ({" UNION ALL ".join(f"SELECT '{c}' AS dim, {c} AS member FROM panel" for c in DIMENSION_COLUMNS)})
SELECT dim, member, count(*)::BIGINT AS rows FROM m WHERE member IS NOT NULL GROUP BY dim, member
UNION ALL
SELECT 'series', NULL, count(*)::BIGINT FROM (SELECT DISTINCT resid, sector, geo FROM panel)
"""


def describe_numeric_job(spark, data_dir):
    """Count, mean, sample deviation, minimum, quartiles and maximum of every numeric column."""
    return profile.describe_numeric(panel(spark, data_dir, NUMERIC_COLUMNS), NUMERIC_COLUMNS)


DESCRIBE_NUMERIC_SQL = f"""
WITH {PANEL_CTE}
""" + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count({c})::BIGINT AS count, avg({c})::DOUBLE AS mean, "
    f"CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END::DOUBLE AS std, min({c})::DOUBLE AS min, "
    f"quantile_cont({c}, 0.25)::DOUBLE AS q1, quantile_cont({c}, 0.5)::DOUBLE AS median, "
    f"quantile_cont({c}, 0.75)::DOUBLE AS q3, max({c})::DOUBLE AS max FROM panel"
    for c in NUMERIC_COLUMNS)


def missing_counts_job(spark, data_dir, only_missing=False):
    """Null count and share of every panel column."""
    return profile.missing_counts(panel(spark, data_dir), PANEL_COLUMNS, only_missing=only_missing)


MISSING_COUNTS_SQL = f"""
WITH {PANEL_CTE}
""" + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count_if({c} IS NULL)::BIGINT AS missing, "
    f"(count_if({c} IS NULL) / count(*))::DOUBLE AS share FROM panel" for c in PANEL_COLUMNS)


def cardinality_job(spark, data_dir):
    """Exact distinct counts of the string columns."""
    return profile.cardinality(panel(spark, data_dir, STRING_COLUMNS), STRING_COLUMNS)


CARDINALITY_SQL = f"""
WITH {PANEL_CTE}
""" + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(DISTINCT {c})::BIGINT AS distinct FROM panel" for c in STRING_COLUMNS)


def approx_cardinality_job(spark, data_dir):
    """Estimated distinct counts over every stored row: no de-duplication shuffle is needed,
    since copies do not change a distinct count."""
    df = spark.read.parquet(table_path(data_dir, "stay_panel")).select(*STRING_COLUMNS)
    return profile.cardinality(df, STRING_COLUMNS, approx=True)


def category_shares_job(spark, data_dir, col="geo"):
    """Rows and share of each value of one column."""
    return profile.category_shares(panel(spark, data_dir, (col,)), col)


CATEGORY_SHARES_SQL = f"""
WITH {PANEL_CTE}
SELECT geo AS category, count(*)::BIGINT AS rows,
  (count(*) / (SELECT count(geo) FROM panel))::DOUBLE AS share
FROM panel WHERE geo IS NOT NULL GROUP BY geo
"""


def top_categories_job(spark, data_dir, k=10):
    """The ten most frequent values of every categorical column, ranked."""
    return profile.top_categories(panel(spark, data_dir, STRING_COLUMNS), STRING_COLUMNS, k=k)


TOP_CATEGORIES_SQL = f"""
WITH {PANEL_CTE},
v AS ({" UNION ALL ".join(f"SELECT '{c}' AS \"column\", {c}::VARCHAR AS value FROM panel" for c in STRING_COLUMNS)}),
c AS (SELECT "column", value, count(*)::BIGINT AS rows FROM v WHERE value IS NOT NULL GROUP BY "column", value),
r AS (SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY rows DESC, value COLLATE "C" ASC)::INTEGER AS rank
      FROM c)
SELECT "column", value, rows, rank FROM r WHERE rank <= 10
"""


def preview_job(spark, data_dir, n=50):
    """The first ``n`` panel rows by reporting unit, residence, sector and period."""
    return profile.preview(panel(spark, data_dir), ("geo", "resid", "sector", "period"), n=n)


PREVIEW_SQL = f"""
WITH {PANEL_CTE}
SELECT * FROM panel ORDER BY geo COLLATE "C", resid COLLATE "C", sector COLLATE "C", period LIMIT 50
"""


def cross_features_job(spark, data_dir):
    """Interaction codes of residence, sector and reporting unit with season or month."""
    df = panel(spark, data_dir, ("season", "month"))
    return cross_features(df).select(*ROW_KEYS, "resid_season", "sector_season", "geo_month", "geo_season")


CROSS_FEATURES_SQL = f"""
WITH {PANEL_CTE}
SELECT resid, sector, geo, period, resid || '_' || season AS resid_season,
  sector || '_' || season AS sector_season, geo || '_' || CAST(month AS VARCHAR) AS geo_month,
  geo || '_' || season AS geo_season FROM panel
"""


def correlation_export_job(spark, data_dir, resid="all", sector="all", geo="all", season="all",
                           output: str | None = None):
    """Correlation matrix of one slice, written as CSV with a header and read back.

    The CSV read back must equal the computed matrix; the job raises otherwise.
    """
    df = slice_panel(panel(spark, data_dir, ("season", *CORRELATION_COLUMNS)),
                     resid=resid, sector=sector, geo=geo, season=season)
    matrix = profile.correlation_matrix(df, CORRELATION_COLUMNS, digits=5).persist()
    path = output or job_output(spark, "correlation_export")
    matrix.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
    schema = "feature string, " + ", ".join(f"{c} double" for c in CORRELATION_COLUMNS)
    back = spark.read.option("header", True).schema(schema).csv(path)
    differs = back.exceptAll(matrix).count() or matrix.exceptAll(back).count()
    matrix.unpersist()
    if differs:
        raise RuntimeError(f"correlation CSV at {path} does not read back to the computed matrix")
    return back


CORRELATION_EXPORT_SQL = None  # built below from the column list


def _corr_sql(a: str, b: str) -> str:
    n = f"regr_count({b}, {a})"
    return (f"CASE WHEN {n} >= 2 AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 "
            f"THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END")


def _round5(e: str) -> str:
    return f"(round_even(({e}) * 100000, 0) / 100000 + 0.0)"


CORRELATION_EXPORT_SQL = f"""
WITH {PANEL_CTE}
""" + " UNION ALL ".join(
    f"SELECT '{a}' AS feature, " + ", ".join(
        (f"CASE WHEN {_corr_sql(a, b)} IS NOT NULL THEN 1.0 END::DOUBLE AS {b}" if a == b
         else f"{_round5(_corr_sql(a, b))}::DOUBLE AS {b}") for b in CORRELATION_COLUMNS)
    + " FROM panel" for a in CORRELATION_COLUMNS)

def season_groupings() -> dict:
    """Group codes of the season views: sector, residence and reporting unit joined to season."""
    return {name: F.concat(col, F.lit("_"), "season")
            for name, col in (("sector_season", "sector"), ("resid_season", "resid"), ("geo_season", "geo"))}


def grouped_correlation_job(spark, data_dir):
    """Pairwise correlations of the twelve panel columns within every season grouping."""
    df = panel(spark, data_dir, ("season", *CORRELATION_COLUMNS))
    return profile.grouped_correlation(df, CORRELATION_COLUMNS, season_groupings())


GROUPED_CORRELATION_SQL = f"""
WITH {PANEL_CTE},
g AS (SELECT 'sector_season' AS grouping, sector || '_' || season AS grp, * FROM panel
      UNION ALL SELECT 'resid_season', resid || '_' || season, * FROM panel
      UNION ALL SELECT 'geo_season', geo || '_' || season, * FROM panel)
""" + " UNION ALL ".join(
    f"SELECT grouping, grp, '{a}' AS x, '{b}' AS y, ({_corr_sql(a, b)})::DOUBLE AS corr, "
    f"regr_count({b}, {a})::BIGINT AS n FROM g WHERE grp IS NOT NULL GROUP BY grouping, grp"
    for i, a in enumerate(CORRELATION_COLUMNS) for b in CORRELATION_COLUMNS[i + 1:])


def correlation_leaderboard_job(spark, data_dir):
    """Features ranked by their mean correlation with overnight stays over all season groups."""
    return profile.correlation_leaderboard(grouped_correlation_job(spark, data_dir), TARGET)


def strongest_features_job(spark, data_dir):
    """Per season group, the features that move most with and most against overnight stays."""
    return profile.strongest_features(grouped_correlation_job(spark, data_dir), TARGET)


_TARGET_CORRELATIONS = f"""
WITH c AS (SELECT grouping, grp, CASE WHEN x = '{TARGET}' THEN y ELSE x END AS feature, corr
           FROM ({GROUPED_CORRELATION_SQL}) WHERE x = '{TARGET}' OR y = '{TARGET}')
"""

CORRELATION_LEADERBOARD_SQL = _TARGET_CORRELATIONS + """
SELECT feature, avg(corr) AS mean_corr, count(corr) AS groups,
  row_number() OVER (ORDER BY avg(corr) DESC NULLS LAST, feature)::INTEGER AS rank
FROM c GROUP BY feature
"""

STRONGEST_FEATURES_SQL = _TARGET_CORRELATIONS + """,
r AS (SELECT *, row_number() OVER (PARTITION BY grouping, grp ORDER BY round(corr, 9) DESC NULLS LAST, feature) AS up,
        row_number() OVER (PARTITION BY grouping, grp ORDER BY round(corr, 9) NULLS LAST, feature) AS down FROM c)
SELECT grouping, grp, max(feature) FILTER (up = 1 AND round(corr, 9) > 0) AS positive,
  max(corr) FILTER (up = 1 AND round(corr, 9) > 0) AS positive_corr,
  max(feature) FILTER (down = 1 AND round(corr, 9) < 0) AS negative,
  max(corr) FILTER (down = 1 AND round(corr, 9) < 0) AS negative_corr
FROM r GROUP BY grouping, grp
"""


def histogram_job(spark, data_dir, cols=("value",), bins="auto"):
    """Equal-width histograms of the chosen columns, empty bins included."""
    return profile.histogram(panel(spark, data_dir, cols), cols, bins=bins)


def column_skewness_job(spark, data_dir):
    """Adjusted skewness of every numeric column with its direction."""
    return profile.column_skewness(panel(spark, data_dir, NUMERIC_COLUMNS), NUMERIC_COLUMNS)


def _g1_sql(c: str) -> str:
    return (f"CASE WHEN count({c}) < 3 THEN NULL WHEN min({c}) = max({c}) THEN 0.0 "
            f"ELSE skewness({c}) END")


COLUMN_SKEWNESS_SQL = f"""
WITH {PANEL_CTE},
s AS ({" UNION ALL ".join(f"SELECT '{c}' AS \"column\", ({_g1_sql(c)})::DOUBLE AS skewness FROM panel"
                          for c in NUMERIC_COLUMNS)})
SELECT "column", skewness, CASE WHEN skewness > 0 THEN 'right' WHEN skewness < 0 THEN 'left'
  WHEN skewness = 0 THEN 'symmetric' END AS direction FROM s
"""


def highly_skewed_job(spark, data_dir):
    """Columns whose plain skewness over complete rows exceeds one in absolute value."""
    return profile.highly_skewed(panel(spark, data_dir, NUMERIC_COLUMNS), NUMERIC_COLUMNS)


def box_stats_job(spark, data_dir, by="season"):
    """Quartiles, whiskers and outlier counts of overnight stays per category and overall."""
    return profile.box_stats(panel(spark, data_dir, ("value", by)), "value", by)


BOX_STATS_SQL = f"""
WITH {PANEL_CTE},
r AS (SELECT value AS v, season AS grp FROM panel WHERE season IS NOT NULL
      UNION ALL SELECT value, 'all' FROM panel),
s AS (SELECT grp, count(v)::BIGINT AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
      quantile_cont(v, 0.75) AS q3 FROM r GROUP BY grp)
SELECT s.grp, n, q1::DOUBLE AS q1, median::DOUBLE AS median, q3::DOUBLE AS q3,
  min(CASE WHEN v >= q1 - 1.5 * (q3 - q1) THEN v END)::DOUBLE AS low_whisker,
  max(CASE WHEN v <= q3 + 1.5 * (q3 - q1) THEN v END)::DOUBLE AS high_whisker,
  CASE WHEN n > 0 THEN count_if(v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) END::BIGINT AS outliers
FROM s JOIN r USING (grp) GROUP BY s.grp, n, q1, median, q3
"""


def ols_trend_job(spark, data_dir, x="lag_12"):
    """Least-squares line of overnight stays on one feature, with its R²."""
    return profile.ols_trend(panel(spark, data_dir, (x, "value")), x, "value")


OLS_TREND_SQL = f"""
WITH {PANEL_CTE}
SELECT 'lag_12' AS x, regr_count(value, lag_12)::BIGINT AS n,
  CASE WHEN regr_count(value, lag_12) >= 2 AND regr_sxx(value, lag_12) > 0
       THEN regr_sxy(value, lag_12) / regr_sxx(value, lag_12) END::DOUBLE AS slope,
  CASE WHEN regr_count(value, lag_12) >= 2 AND regr_sxx(value, lag_12) > 0
       THEN regr_avgy(value, lag_12) - regr_sxy(value, lag_12) / regr_sxx(value, lag_12)
            * regr_avgx(value, lag_12) END::DOUBLE AS intercept,
  CASE WHEN regr_count(value, lag_12) >= 2 AND regr_sxx(value, lag_12) > 0 AND regr_syy(value, lag_12) > 0
       THEN regr_sxy(value, lag_12) * regr_sxy(value, lag_12)
            / (regr_sxx(value, lag_12) * regr_syy(value, lag_12)) END::DOUBLE AS r2
FROM panel
"""


def drop_constant_columns_job(spark, data_dir):
    """The panel without string columns that hold a single value; keys and their labels always stay."""
    keep = ("resid", "resid_label", "sector", "sector_label", "geo", "geo_label")
    return profile.drop_constant_columns(panel(spark, data_dir), keep=keep)
