"""Feature preparation, model fitting, evaluation and selection jobs over the stored panel."""

from __future__ import annotations

import hashlib
import time

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from panelspark.operators import evaluation as ev
from panelspark.operators.models import (DEFAULT_FOREST_DEPTH, Candidate, coefficient_ranking, default_candidates,
                                        fit_model, score)
from panelspark.operators.preprocess import ModeImputer, NumericPreparer, encoding_pipeline
from panelspark.operators.profile import histogram
from panelspark.plans.panel_sql import PANEL_CTE
from panelspark.plans.profile_jobs import panel
from panelspark.session import stable_output, stored_table
from panelspark.sources.panel import table_path
from panelspark.spec import IMPUTE_CATEGORICAL, MODEL_CATEGORICAL, MODEL_NUMERIC, NUMERIC_FEATURES, ROW_KEYS, TARGET

MODEL_COLUMNS = (*MODEL_NUMERIC, *MODEL_CATEGORICAL, TARGET)


def model_rows(spark, data_dir):
    """Panel rows with a target value, with the model columns only, kept (memory, then disk) for the
    several passes a fit makes: statistics, category indexing, the solver and scoring."""
    return panel(spark, data_dir, MODEL_COLUMNS).filter(F.col(TARGET).isNotNull()).persist()


def impute_features_job(spark, data_dir):
    """Feature columns with nulls filled: median for numbers, most frequent value for categories."""
    df = panel(spark, data_dir, (*NUMERIC_FEATURES, *IMPUTE_CATEGORICAL)).persist()
    num = NumericPreparer(inputCols=list(NUMERIC_FEATURES), standardize=False).fit(df)
    cat = ModeImputer(inputCols=list(IMPUTE_CATEGORICAL)).fit(df)
    out = cat.transform(num.transform(df))
    return out.select(*ROW_KEYS, *[F.col(c + "__num").alias(c) for c in NUMERIC_FEATURES],
                      *[F.col(c + "__cat").alias(c) for c in ("month_code", "quarter", "season")])


def _median_sql(c):
    return f"coalesce({c}, (SELECT median({c}) FROM panel))::DOUBLE AS {c}"


def _mode_sql(c):
    return (f"coalesce({c}, (SELECT {c} FROM panel WHERE {c} IS NOT NULL GROUP BY {c} "
            f"ORDER BY count(*) DESC, {c} COLLATE \"C\" LIMIT 1)) AS {c}")


IMPUTE_FEATURES_SQL = f"""
WITH {PANEL_CTE}
SELECT resid, sector, geo, period, {", ".join(_median_sql(c) for c in NUMERIC_FEATURES)},
  {", ".join(_mode_sql(c) for c in ("month_code", "quarter", "season"))}
FROM panel
"""


def standardize_features_job(spark, data_dir):
    """Numeric features scaled to mean 0 and population variance 1 (scale 1 for constant columns)."""
    df = panel(spark, data_dir, NUMERIC_FEATURES)
    stats = df.agg(*[F.struct(F.avg(F.col(c).cast("double")), F.stddev_pop(F.col(c).cast("double"))).alias(c)
                     for c in NUMERIC_FEATURES]).first()
    cols = {}
    for c in NUMERIC_FEATURES:
        mean, sd = stats[c][0], stats[c][1]
        sd = 1.0 if sd is None or sd == 0 else sd
        cols[c] = (F.col(c).cast("double") - F.lit(mean if mean is not None else 0.0)) / F.lit(sd)
    return df.withColumns(cols).select(*ROW_KEYS, *NUMERIC_FEATURES)


STANDARDIZE_FEATURES_SQL = f"""
WITH {PANEL_CTE}, s AS (SELECT {", ".join(
    f"avg({c}) AS m_{c}, CASE WHEN coalesce(stddev_pop({c}), 0) = 0 THEN 1 ELSE stddev_pop({c}) END AS s_{c}"
    for c in NUMERIC_FEATURES)} FROM panel)
SELECT resid, sector, geo, period, {", ".join(f"(({c} - m_{c}) / s_{c})::DOUBLE AS {c}" for c in NUMERIC_FEATURES)}
FROM panel, s
"""


def encode_features_job(spark, data_dir):
    """Model feature vectors of the rows with a target: scaled numbers, then sorted one-hot categories."""
    rows = model_rows(spark, data_dir)
    model = encoding_pipeline().fit(rows)
    return model.transform(rows).select(*ROW_KEYS, "features")


def _fitted_values(spark, data_dir, candidate):
    rows = model_rows(spark, data_dir)
    model = fit_model(rows, candidate)
    return score(model, rows).select(*ROW_KEYS, F.col("prediction").cast("double"))


def fit_linear_job(spark, data_dir):
    """Fitted values of ordinary least squares of overnight stays on the encoded features."""
    return _fitted_values(spark, data_dir, Candidate("linear"))


def fit_ridge_job(spark, data_dir, alpha=1.0):
    """Fitted values of ridge regression (penalty ``alpha``) on the encoded features."""
    return _fitted_values(spark, data_dir, Candidate("ridge", {"alpha": alpha}))


def fit_lasso_job(spark, data_dir, alpha=0.001):
    """Fitted values of lasso regression (penalty ``alpha``) on the encoded features."""
    return _fitted_values(spark, data_dir, Candidate("lasso", {"alpha": alpha}))


def fit_elastic_net_job(spark, data_dir, alpha=0.001, l1_ratio=0.5):
    """Fitted values of elastic-net regression on the encoded features."""
    return _fitted_values(spark, data_dir, Candidate("elastic_net", {"alpha": alpha, "l1_ratio": l1_ratio}))


def fit_random_forest_job(spark, data_dir, trees=200, depth=DEFAULT_FOREST_DEPTH, max_features="sqrt"):
    """Fitted values of a seeded random forest on the encoded features."""
    return _fitted_values(spark, data_dir, Candidate("random_forest", {
        "trees": trees, "depth": depth, "max_features": max_features, "seed": 42}))


def fit_gradient_boosting_job(spark, data_dir, trees=200, rate=0.1, depth=3):
    """Fitted values of seeded gradient-boosted trees on the encoded features."""
    return _fitted_values(spark, data_dir, Candidate("gradient_boosting", {
        "trees": trees, "rate": rate, "depth": depth, "max_features": "all", "seed": 42}))


def feature_ranking_job(spark, data_dir, k=40):
    """The ``k`` largest ridge coefficients, named by column or column=category."""
    model = fit_model(model_rows(spark, data_dir), Candidate("ridge", {"alpha": 1.0}))
    return spark.createDataFrame(coefficient_ranking(model, k),
                                 "feature string, coefficient double, importance double, rank int")


def random_split_job(spark, data_dir, test_size=0.2, seed=42):
    """Train or test per row with a target, fixed by the row key and the seed."""
    rows = panel(spark, data_dir, ("value",)).filter(F.col(TARGET).isNotNull())
    return ev.random_split(rows, ROW_KEYS, test_size, seed).select(*ROW_KEYS, "split")


def time_split_job(spark, data_dir, mode="fraction"):
    """Train or test per row: the last fifth (or last twelve rows) of each series is test."""
    rows = panel(spark, data_dir, ("value",), by_series=True).filter(F.col(TARGET).isNotNull())
    return ev.time_split(rows, mode=mode).select(*ROW_KEYS, "split")


TIME_SPLIT_SQL = f"""
WITH {PANEL_CTE}, r AS (SELECT resid, sector, geo, period,
  row_number() OVER (PARTITION BY resid, sector, geo ORDER BY period DESC) AS k,
  count(*) OVER (PARTITION BY resid, sector, geo) AS n FROM panel WHERE value IS NOT NULL)
SELECT resid, sector, geo, period, CASE WHEN k <= ceil(0.2 * n) THEN 'test' ELSE 'train' END AS split FROM r
"""


def regression_metrics_job(spark, data_dir, actual="value", predicted="lag_12", by="sector", p=1):
    """R², adjusted R², RMSE, MAE and both MAPE forms of a prediction column, per group."""
    df = panel(spark, data_dir, (actual, predicted, by))
    return ev.regression_metrics(df, actual, predicted, (by,), p)


REGRESSION_METRICS_SQL = f"""
WITH {PANEL_CTE}, d AS (SELECT sector, value AS y, lag_12::DOUBLE AS f FROM panel
                        WHERE value IS NOT NULL AND lag_12 IS NOT NULL),
m AS (SELECT sector, count(*) AS n,
  CASE WHEN var_pop(y) > 0 THEN 1 - sum((f - y) * (f - y)) / (var_pop(y) * count(*)) END AS r2,
  sqrt(avg((f - y) * (f - y))) AS rmse, avg(abs(f - y)) AS mae,
  avg(CASE WHEN y <> 0 THEN abs(f - y) / abs(y) END) AS mape_skip,
  avg(abs(f - y) / greatest(abs(y), 2.220446049250313e-16)) AS mape_eps FROM d GROUP BY sector)
SELECT sector, n::BIGINT AS n, r2::DOUBLE AS r2,
  CASE WHEN n - 2 > 0 THEN 1 - (1 - r2) * (n - 1) / (n - 2) END::DOUBLE AS adj_r2,
  rmse::DOUBLE AS rmse, mae::DOUBLE AS mae, mape_skip::DOUBLE AS mape_skip, mape_eps::DOUBLE AS mape_eps FROM m
"""


def _candidate(name: str) -> Candidate:
    for c in default_candidates():
        if c.name == name:
            return c
    if name == "linear":
        return Candidate("linear")
    raise ValueError(f"unknown model {name}")


def holdout_report_job(spark, data_dir, model="ridge"):
    """Train and test metrics of a model fitted on a hashed holdout, and their R² gap."""
    return ev.holdout_report(model_rows(spark, data_dir), _candidate(model), ROW_KEYS)


def kfold_scores_job(spark, data_dir, k=5, seed=42):
    """Hashed k-fold R² of ridge with the mean and population deviation of the fold scores."""
    scores = ev.kfold_scores(model_rows(spark, data_dir), Candidate("ridge", {"alpha": 1.0}), ROW_KEYS, k, seed)
    mean, std = ev.mean_std([s["r2"] for s in scores], sample=False)
    return spark.createDataFrame([(s["fold"], s["n"], s["r2"], mean, std) for s in scores],
                                 "fold int, n bigint, r2 double, r2_mean double, r2_std double")


def evaluate_regression_job(spark, data_dir, k=5, seed=42):
    """One row: cross-validated R² on the train part and test R², adjusted R², RMSE and sizes."""
    rows = ev.random_split(model_rows(spark, data_dir), ROW_KEYS, 0.2, seed).persist()
    train = rows.filter(F.col("split") == "train").drop("split")
    test = rows.filter(F.col("split") == "test").drop("split")
    ridge = Candidate("ridge", {"alpha": 1.0})
    scores = ev.kfold_scores(train, ridge, ROW_KEYS, k, seed)
    cv_mean, cv_std = ev.mean_std([s["r2"] for s in scores], sample=True)
    p = len(MODEL_NUMERIC) + len(MODEL_CATEGORICAL)
    m = ev.metrics_row(fit_model(train, ridge).transform(test), TARGET, "prediction", p)
    return spark.createDataFrame(
        [(m["r2"], m["adj_r2"], m["rmse"], cv_mean, cv_std, "r2", m["n"], p, k)],
        "r2_test double, adj_r2_test double, rmse_test double, cv_mean double, cv_std double, "
        "cv_metric string, n_test bigint, p_features int, cv_splits int")


def walk_forward_folds_job(spark, data_dir, splits=5):
    """Expanding-window folds cut on distinct periods: bounds and row counts of train and test."""
    rows = panel(spark, data_dir, ("value",)).filter(F.col(TARGET).isNotNull())
    return ev.walk_forward_folds(rows, splits)


WALK_FORWARD_FOLDS_SQL = f"""
WITH {PANEL_CTE}, r AS (SELECT * FROM panel WHERE value IS NOT NULL),
p AS (SELECT period, (row_number() OVER (ORDER BY period) - 1) AS pno FROM (SELECT DISTINCT period FROM r)),
c AS (SELECT count(*) AS np, count(*) // 6 AS b FROM p),
f AS (SELECT i AS fold, np - (5 - i + 1) * b AS ts, np - (5 - i) * b - 1 AS te FROM c, range(1, 6) t(i))
SELECT fold::INTEGER AS fold, min(period) FILTER (WHERE pno < ts) AS train_from,
  max(period) FILTER (WHERE pno < ts) AS train_to,
  min(period) FILTER (WHERE pno BETWEEN ts AND te) AS test_from,
  max(period) FILTER (WHERE pno BETWEEN ts AND te) AS test_to,
  count(*) FILTER (WHERE pno < ts)::BIGINT AS train_rows,
  count(*) FILTER (WHERE pno BETWEEN ts AND te)::BIGINT AS test_rows
FROM f, r JOIN p USING (period) WHERE pno <= te GROUP BY fold
"""


def naive_baseline_job(spark, data_dir, splits=5):
    """Mean absolute error of the 12-rows-earlier naive forecast on every walk-forward fold."""
    rows = panel(spark, data_dir, ("value",), by_series=True)
    return ev.naive_baseline(rows, splits=splits)


NAIVE_BASELINE_SQL = f"""
WITH {PANEL_CTE}, r AS (SELECT *, lag(value, 12) OVER (PARTITION BY resid, sector, geo ORDER BY period) AS naive
                        FROM panel WHERE value IS NOT NULL),
p AS (SELECT period, (row_number() OVER (ORDER BY period) - 1) AS pno FROM (SELECT DISTINCT period FROM r)),
c AS (SELECT count(*) AS np, count(*) // 6 AS b FROM p),
f AS (SELECT i AS fold, np - (5 - i + 1) * b AS ts, np - (5 - i) * b - 1 AS te FROM c, range(1, 6) t(i)),
e AS (SELECT fold, abs(value - naive) AS err FROM f, r JOIN p USING (period)
      WHERE pno BETWEEN ts AND te AND naive IS NOT NULL)
SELECT f.fold::INTEGER AS fold, count(err)::BIGINT AS n, avg(err)::DOUBLE AS mae_naive
FROM f LEFT JOIN e USING (fold) GROUP BY f.fold
"""


def _selection_key(spark, data_dir: str, candidates, splits: int) -> str:
    """Names the stored results of one input state and one choice of settings.

    New, changed or removed files of the panel give another key, so old results are not reused.
    """
    path = table_path(data_dir, "stay_panel")
    seen = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    files = spark.read.parquet(path).groupBy(seen.alias("file")).agg(F.count("*").alias("rows"))
    state = files.agg(F.count("*"), F.sum("rows"), F.sum(F.col("file").cast("decimal(38,0)"))).first()
    text = "|".join([path, *map(str, state), str(splits), *[f"{c.name}:{c.settings()}" for c in candidates]])
    return hashlib.sha1(text.encode()).hexdigest()[:16]


def model_selection_job(spark, data_dir, trees=300, splits=5):
    """Walk-forward leaderboard of the five candidates; kept (by input and settings) for the refit."""
    candidates = default_candidates(trees)
    path = stable_output(spark, "model_selection", _selection_key(spark, data_dir, candidates, splits))
    stored = stored_table(spark, f"{path}/leaderboard")
    if stored is not None:
        return stored
    results, naive = ev.select_model(model_rows(spark, data_dir), candidates, splits=splits)
    board = ev.leaderboard(spark, results, naive)
    spark.createDataFrame(results, "model string, fold long, mae double, rmse double, mape double, n long") \
        .write.mode("overwrite").parquet(f"{path}/folds")
    board.write.mode("overwrite").parquet(f"{path}/leaderboard")
    return spark.read.parquet(f"{path}/leaderboard")


def refit_and_save_job(spark, data_dir, trees=300, splits=5, output: str | None = None):
    """Refit the selected candidate with its evaluated settings on all rows, save it, reload it and
    check that the reloaded pipeline predicts every row identically."""
    board = model_selection_job(spark, data_dir, trees, splits)
    best = board.filter(F.col("best")).first()
    candidate = {c.name: c for c in default_candidates(trees)}[best["model"]]
    rows = model_rows(spark, data_dir).persist()
    model = fit_model(rows, candidate)
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    base = output or stable_output(spark, "models", _selection_key(spark, data_dir, default_candidates(trees), splits))
    path = f"{base}/stay_panel__{candidate.name}__{stamp}"
    model.write().overwrite().save(path)
    reloaded = PipelineModel.load(path)
    a = score(model, rows).select(*ROW_KEYS, F.col("prediction").alias("a"))
    b = score(reloaded, rows).select(*ROW_KEYS, F.col("prediction").alias("b"))
    differing = a.join(b, list(ROW_KEYS), "full").filter(~F.col("a").eqNullSafe(F.col("b"))).count()
    if differing:
        raise RuntimeError(f"reloaded model at {path} differs on {differing} rows")
    spark.createDataFrame([(path,)], "path string").write.mode("overwrite").parquet(f"{base}/latest")
    return spark.createDataFrame([(candidate.name, rows.count(), best["mae_mean"])],
                                 "model string, rows_fitted bigint, mae_mean double")


def saved_model_path(spark, data_dir, trees=300, splits=5) -> str:
    """Path of the latest model refit_and_save stored for this input, refitting if there is none."""
    base = stable_output(spark, "models", _selection_key(spark, data_dir, default_candidates(trees), splits))
    latest = stored_table(spark, f"{base}/latest")
    if latest is None:
        refit_and_save_job(spark, data_dir, trees, splits)
        latest = spark.read.parquet(f"{base}/latest")
    return latest.first()["path"]


def residual_diagnostics_job(spark, data_dir, actual="value", predicted="lag_12"):
    """Fifty-bin histogram of prediction minus actual, with the joint range of both."""
    df = panel(spark, data_dir, (actual, predicted)).select(
        F.col(actual).cast("double").alias("a"), F.col(predicted).cast("double").alias("p")) \
        .filter(F.col("a").isNotNull() & F.col("p").isNotNull())
    resid = df.select((F.col("p") - F.col("a")).alias("residual"))
    hist = histogram(resid, ("residual",), bins=50)
    rng = df.agg(F.least(F.min("a"), F.min("p")).alias("range_min"),
                 F.greatest(F.max("a"), F.max("p")).alias("range_max"))
    r = rng.first()
    return hist.select("bin", "lower", "upper", "rows", F.lit(r["range_min"]).cast("double").alias("range_min"),
                       F.lit(r["range_max"]).cast("double").alias("range_max"))


RESIDUAL_DIAGNOSTICS_SQL = f"""
WITH {PANEL_CTE}, d AS (SELECT value AS a, lag_12::DOUBLE AS p, lag_12 - value AS r FROM panel
                        WHERE value IS NOT NULL AND lag_12 IS NOT NULL),
s AS (SELECT min(r) AS lo, max(r) AS hi, (max(r) - min(r)) / 50 AS w,
      least(min(a), min(p)) AS range_min, greatest(max(a), max(p)) AS range_max FROM d),
b AS (SELECT CASE WHEN w = 0 THEN 1 ELSE least(50, floor((r - lo) / w)::INTEGER + 1) END AS bin FROM d, s),
g AS (SELECT i::INTEGER AS bin FROM range(1, 51) t(i))
SELECT g.bin, lo + (g.bin - 1) * w AS lower, lo + g.bin * w AS upper, count(b.bin)::BIGINT AS rows,
  range_min::DOUBLE AS range_min, range_max::DOUBLE AS range_max
FROM g CROSS JOIN s LEFT JOIN b ON b.bin = g.bin GROUP BY g.bin, lo, w, range_min, range_max
"""
