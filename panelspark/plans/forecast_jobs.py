"""Forecasting and direction jobs over the stored panel."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from panelspark.operators import forecast as fc
from panelspark.operators.direction import fit_direction_classifier, predict_direction
from panelspark.operators.features import direction_features, seasonal_decomposition
from panelspark.operators.evaluation import run_parallel, walk_forward_folds
from panelspark.operators.models import Candidate, fit_model, score
from panelspark.operators.series_ridge import RIDGE_FEATURES, ridge_baseline_forecast
from panelspark.operators.trends import shock_recovery, slice_panel
from panelspark.plans.model_jobs import MODEL_COLUMNS, saved_model_path
from panelspark.plans.panel_sql import PANEL_CTE
from panelspark.plans.profile_jobs import panel
from panelspark.session import job_output
from panelspark.spec import ROW_KEYS

HISTORY_COLUMNS = ("resid_label", "sector_label", "geo_label", "value", "shock")


def future_periods_job(spark, data_dir, horizon=12):
    """The next ``horizon`` month starts after each series' own last period with a value."""
    return fc.future_periods(panel(spark, data_dir, ("value",)), horizon)


FUTURE_PERIODS_SQL = f"""
WITH {PANEL_CTE}, l AS (SELECT resid, sector, geo, max(period) AS last FROM panel WHERE value IS NOT NULL
                        GROUP BY resid, sector, geo)
SELECT resid, sector, geo, s::INTEGER AS step, (last + to_months(s::INTEGER))::DATE AS period
FROM l, range(1, 13) t(s)
"""


def next_step_features_job(spark, data_dir):
    """The feature row of the month after each series' last value, as the recursive forecast builds it."""
    state = fc.forecast_state(panel(spark, data_dir, HISTORY_COLUMNS))
    return fc.next_step_features(state).select(*fc.NEXT_STEP_COLUMNS)


NEXT_STEP_FEATURES_SQL = f"""
WITH {PANEL_CTE},
h AS (SELECT *, row_number() OVER (PARTITION BY resid, sector, geo ORDER BY period DESC) AS k
      FROM panel WHERE value IS NOT NULL),
s AS (SELECT resid, sector, geo, max(period) AS last, count(*) AS n,
  arg_max(resid_label, period) AS resid_label, arg_max(sector_label, period) AS sector_label,
  arg_max(geo_label, period) AS geo_label,
  max(value) FILTER (WHERE k = 1) AS v1, max(value) FILTER (WHERE k = 3) AS v3,
  max(value) FILTER (WHERE k = 12) AS v12,
  avg(value) FILTER (WHERE k <= 3) AS m3, avg(value) FILTER (WHERE k <= 6) AS m6,
  avg(value) FILTER (WHERE k <= 12) AS m12 FROM h GROUP BY resid, sector, geo),
f AS (SELECT *, (last + INTERVAL 1 MONTH)::DATE AS period FROM s)
SELECT resid, resid_label, sector, sector_label, geo, geo_label, period, 0.0::DOUBLE AS pct_yoy,
  0.0::DOUBLE AS pct_vs_ref, strftime(period, '%m') AS month_code, 0.0::DOUBLE AS pct_vs_base,
  month(period)::INTEGER AS month, quarter(period)::VARCHAR AS quarter,
  CASE WHEN month(period) IN (12, 1, 2) THEN 'Winter' WHEN month(period) IN (3, 4, 5) THEN 'Frühling'
       WHEN month(period) IN (6, 7, 8) THEN 'Sommer' ELSE 'Herbst' END AS season,
  year(period)::INTEGER AS year, sin(2 * pi() * month(period) / 12) AS month_sin,
  cos(2 * pi() * month(period) / 12) AS month_cos, m3 AS ma_3, m6 AS ma_6, m12 AS ma_12, v1 AS lag_1,
  CASE WHEN n >= 3 THEN v3 ELSE v1 END AS lag_3, CASE WHEN n >= 12 THEN v12 ELSE v1 END AS lag_12,
  0::INTEGER AS shock
FROM f
"""


def _model(spark, data_dir, model_path):
    return PipelineModel.load(model_path or saved_model_path(spark, data_dir))


def recursive_forecast_job(spark, data_dir, horizon=12, model_path=None, output=None):
    """Forecast every series with the saved model and write the forecast table."""
    model = _model(spark, data_dir, model_path)
    rows = panel(spark, data_dir, HISTORY_COLUMNS)
    out = output or job_output(spark, "recursive_forecast")
    fc.recursive_forecast(model, rows, horizon).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def forecast_report_job(spark, data_dir, resid="all", sector="all", geo="all", horizon=12, model_path=None):
    """Recent history and rounded forecasts of the selected series in one table, tagged by type."""
    model = _model(spark, data_dir, model_path)
    rows = slice_panel(panel(spark, data_dir, HISTORY_COLUMNS), resid=resid, sector=sector, geo=geo)
    ahead = fc.recursive_forecast(model, rows, horizon)
    return fc.forecast_report(rows, ahead)


def ridge_baseline_forecast_job(spark, data_dir, alpha=1.0, holdout=12, horizon=3):
    """Per series: unscaled ridge on all but the last twelve complete rows, their MAE and MAPE,
    and a three-month forecast."""
    rows = panel(spark, data_dir, ("value", *RIDGE_FEATURES), by_series=True)
    return ridge_baseline_forecast(rows, alpha, holdout, horizon)


def direction_features_job(spark, data_dir):
    """Per-series return, full-window 3- and 12-month means and the next-month rise label."""
    rows = panel(spark, data_dir, ("value",), by_series=True)
    return direction_features(rows).select(*ROW_KEYS, "ret", "mean_3", "mean_12", F.col("label").cast("int"))


DIRECTION_FEATURES_SQL = f"""
WITH {PANEL_CTE},
r AS (SELECT resid, sector, geo, period, value,
  lag(value) OVER w AS prev,
  CASE WHEN count(value) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3
       THEN avg(value) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS mean_3,
  CASE WHEN count(value) OVER (w ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) = 12
       THEN avg(value) OVER (w ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) END AS mean_12
  FROM panel WHERE value IS NOT NULL
  WINDOW w AS (PARTITION BY resid, sector, geo ORDER BY period)),
t AS (SELECT *, CASE WHEN prev <> 0 THEN value / prev - 1 END AS ret FROM r),
l AS (SELECT *, lead(ret) OVER (PARTITION BY resid, sector, geo ORDER BY period) AS next_ret,
  lead(value) OVER (PARTITION BY resid, sector, geo ORDER BY period) AS next_value FROM t)
SELECT resid, sector, geo, period, ret, mean_3, mean_12,
  CASE WHEN next_value IS NULL THEN NULL WHEN next_ret > 0 THEN 1 ELSE 0 END::INTEGER AS label
FROM l WHERE ret IS NOT NULL AND mean_3 IS NOT NULL AND mean_12 IS NOT NULL
"""


def direction_classifier_job(spark, data_dir, trees=100, seed=42):
    """Accuracy of a seeded random-forest direction classifier on the last fifth of every series."""
    feats = direction_features_job(spark, data_dir).persist()
    _, report = fit_direction_classifier(feats, trees=trees, seed=seed)
    return report


def predict_direction_job(spark, data_dir, trees=100, seed=42):
    """Whether each series rises in the month after its latest row, with the probability of a rise."""
    feats = direction_features_job(spark, data_dir).persist()
    model, _ = fit_direction_classifier(feats, trees=trees, seed=seed)
    return predict_direction(model, feats)


def seasonal_decomposition_job(spark, data_dir):
    """Trend, seasonal pattern and remainder of every series of overnight stays."""
    rows = panel(spark, data_dir, ("value",), by_series=True)
    return seasonal_decomposition(rows).select(*ROW_KEYS, "value", "trend", "seasonal", "remainder")


SEASONAL_DECOMPOSITION_SQL = f"""
WITH {PANEL_CTE},
k AS (SELECT *, year(period) * 12 + month(period) AS m FROM panel),
t AS (SELECT *, CASE WHEN count(value) OVER (w RANGE BETWEEN 6 PRECEDING AND 6 FOLLOWING) = 13
  THEN (sum(value) OVER (w RANGE BETWEEN 5 PRECEDING AND 5 FOLLOWING)
        + (max(value) OVER (w RANGE BETWEEN 6 PRECEDING AND 6 PRECEDING)
           + max(value) OVER (w RANGE BETWEEN 6 FOLLOWING AND 6 FOLLOWING)) / 2) / 12 END AS trend
  FROM k WINDOW w AS (PARTITION BY resid, sector, geo ORDER BY m)),
d AS (SELECT resid, sector, geo, month(period) AS mon, avg(value - trend) AS d FROM t GROUP BY ALL),
s AS (SELECT resid, sector, geo, CASE WHEN count(d) = 12 THEN avg(d) END AS level FROM d GROUP BY ALL)
SELECT resid, sector, geo, period, value, trend, d - level AS seasonal, value - trend - (d - level) AS remainder
FROM t JOIN d USING (resid, sector, geo) JOIN s USING (resid, sector, geo) WHERE mon = month(period)
"""


def _ridge(rows, alpha):
    return fit_model(rows.filter(F.col("value").isNotNull()), Candidate("ridge", {"alpha": alpha}))


def _backtest(spark, rows, splits, horizon, alpha, out):
    """Forecasts made at the end of each fold's training months, written to ``out``, one folder per fold.

    Each fold's model and histories end with its training months, so later values cannot reach a
    forecast. The folds do not depend on each other and run side by side.
    """
    ends = {r["fold"]: r["train_to"] for r in walk_forward_folds(rows.filter(F.col("value").isNotNull()), splits).collect()}

    def forecast(fold):
        past = rows.filter(F.col("period") <= F.lit(ends[fold]))
        fc.recursive_forecast(_ridge(past, alpha), past, horizon).write.parquet(f"{out}/fold={fold}")

    run_parallel([lambda fold=fold: forecast(fold) for fold, end in ends.items() if end is not None])
    if any(ends.values()):
        return spark.read.parquet(out)
    return spark.createDataFrame([], "resid string, sector string, geo string, step int, period date, prediction double, fold int")


def forecast_backtest_job(spark, data_dir, splits=5, horizon=12, alpha=1.0, output=None):
    """How far forecasts made at several past dates missed, per date and months ahead, beside the naive forecast.

    The forecasts are written to ``output``, one folder per fold.
    """
    rows = panel(spark, data_dir, (*MODEL_COLUMNS, *HISTORY_COLUMNS)).persist()
    made = _backtest(spark, rows, splits, horizon, alpha, output or job_output(spark, "forecast_backtest"))
    scores = fc.score_forecasts(made, rows, ("fold", "step"))
    every = spark.range(1, splits + 1).select(F.col("id").cast("int").alias("fold"), F.explode(
        F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    return every.join(scores, ["fold", "step"], "left").select("fold", "step", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "mae", "mae_naive")


def forecast_intervals_job(spark, data_dir, level=0.8, splits=5, horizon=12, alpha=1.0, output=None):
    """Forecasts of every series with bands as wide as the misses of its own forecasts from past dates.

    Written to ``output``/forecast; the plain forecasts lie in ``output``/ahead, the past ones in ``output``/past.
    """
    rows = panel(spark, data_dir, (*MODEL_COLUMNS, *HISTORY_COLUMNS)).persist()
    out = output or job_output(spark, "forecast_intervals")
    if rows.filter(F.col("value").isNotNull()).isEmpty():
        return spark.createDataFrame([], "resid string, sector string, geo string, step int, period date, "
                                         "prediction double, lower double, upper double, n bigint")
    past = fc.with_actuals(_backtest(spark, rows, splits, horizon, alpha, f"{out}/past"), rows)
    fc.recursive_forecast(_ridge(rows, alpha), rows, horizon).write.parquet(f"{out}/ahead")
    fc.forecast_bands(spark.read.parquet(f"{out}/ahead"), past, level).write.parquet(f"{out}/forecast")
    return spark.read.parquet(f"{out}/forecast")


def forecast_explanation_job(spark, data_dir, horizon=12, alpha=1.0):
    """How much each feature moves every forecast away from the average number of stays."""
    rows = panel(spark, data_dir, (*MODEL_COLUMNS, *HISTORY_COLUMNS)).persist()
    fitted = rows.filter(F.col("value").isNotNull())
    if fitted.isEmpty():
        return spark.createDataFrame([], "resid string, sector string, geo string, step int, feature string, "
                                         "contribution double, base double, prediction double")
    model = _ridge(rows, alpha)
    return fc.explain_forecasts(model, fitted, rows, fc.recursive_forecast(model, rows, horizon))


def model_drift_job(spark, data_dir, start="2023-01-01", alpha=1.0, output=None):
    """Monthly error of a model saved before ``start`` beside one refitted on everything before each month.

    The model is saved to ``output``/model and scores as reloaded from there; the errors are written
    to ``output``/errors.
    """
    rows = panel(spark, data_dir, MODEL_COLUMNS).filter(F.col("value").isNotNull()).persist()
    out = output or job_output(spark, "model_drift")
    schema = "period date, n bigint, mae_saved double, mae_fresh double"
    first = F.lit(start).cast("date")
    before, later = rows.filter(F.col("period") < first), rows.filter(F.col("period") >= first)
    if before.isEmpty():
        return spark.createDataFrame([], schema)
    _ridge(before, alpha).save(f"{out}/model")
    saved = PipelineModel.load(f"{out}/model")
    months = [r[0] for r in later.groupBy("period").count().orderBy("period").select("period").collect()]
    error = F.avg(F.abs(F.col("prediction") - F.col("value")))

    def refit(month):
        model = saved if month == months[0] else _ridge(rows.filter(F.col("period") < F.lit(month)), alpha)
        return month, score(model, rows.filter(F.col("period") == F.lit(month))).agg(error).first()[0]

    fresh = spark.createDataFrame(run_parallel([lambda month=month: refit(month) for month in months]),
                                  "period date, mae_fresh double")
    score(saved, later).groupBy("period").agg(F.count("*").alias("n"), error.alias("mae_saved")).join(fresh, "period") \
        .select("period", "n", "mae_saved", "mae_fresh").write.parquet(f"{out}/errors")
    return spark.read.parquet(f"{out}/errors")


def season_outlook_job(spark, data_dir, horizon=12, alpha=1.0, output=None):
    """Season totals per reporting unit of the year ahead, forecast by ridge, beside the same season a year before."""
    rows = panel(spark, data_dir, (*MODEL_COLUMNS, *HISTORY_COLUMNS)).persist()
    out = output or job_output(spark, "season_outlook")
    ahead = fc.recursive_forecast(_ridge(rows, alpha), rows, horizon)
    fc.season_totals(rows, ahead).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def shock_recovery_job(spark, data_dir, base_year=2019):
    """How far every series fell in the shock interval, what was lost, and when the base year's level returned."""
    return shock_recovery(panel(spark, data_dir, ("value",), by_series=True), base_year)


SHOCK_RECOVERY_SQL = f"""
WITH {PANEL_CTE},
c AS (SELECT p.resid, p.sector, p.geo, p.period, p.value AS v, b.value AS b,
        year(p.period) * 12 + month(p.period) AS m, p.period <= DATE '2023-04-01' AS inside
      FROM panel p JOIN panel b ON p.resid = b.resid AND p.sector = b.sector AND p.geo = b.geo
        AND year(b.period) = 2019 AND month(b.period) = month(p.period)
      WHERE p.period >= DATE '2020-03-01' AND p.value IS NOT NULL AND b.value IS NOT NULL),
y AS (SELECT *, period >= DATE '2021-02-01' AND sum(v) OVER w >= sum(b) OVER w AS back FROM c
      WINDOW w AS (PARTITION BY resid, sector, geo ORDER BY m RANGE BETWEEN 11 PRECEDING AND CURRENT ROW))
SELECT resid, sector, geo, count(*) FILTER (WHERE inside) AS months, sum(b - v) FILTER (WHERE inside) AS lost,
  arg_min(period, (v / b, period)) FILTER (WHERE inside AND b > 0) AS low_period,
  min(v / b) FILTER (WHERE inside AND b > 0) AS low_ratio, min(period) FILTER (WHERE back) AS recovered
FROM y GROUP BY resid, sector, geo HAVING count(*) FILTER (WHERE inside) > 0
"""
