"""Splits, metrics, cross-validation, walk-forward folds, the naive baseline and model selection.

Splits are pure functions of a row's key and a seed (a hash), so they do not depend on row
order or partitioning. Each model fit is a distributed MLlib job; only fitted parameters and
one row of metrics per fit come back to the driver.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions.stats import DOUBLE_EPS
from panelspark.operators.models import Candidate, fit_model, fit_prepared
from panelspark.operators.preprocess import encoding_pipeline
from panelspark.spec import DEFAULT_SPEC, MODEL_CATEGORICAL, MODEL_NUMERIC, TARGET, PanelSpec

HASH_BUCKETS = 1_000_000
# Independent fits (folds, candidates) submitted concurrently; each is still a distributed job.
FIT_PARALLELISM = 8


def run_parallel(tasks, parallelism: int = FIT_PARALLELISM) -> list:
    """Run zero-argument callables from a thread pool, in order of results; Spark schedules their jobs
    side by side, which keeps the executors busy while a sequential learner waits between iterations."""
    if parallelism <= 1 or len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(parallelism, len(tasks))) as pool:
        return list(pool.map(lambda t: t(), tasks))


def key_uniform(keys, seed: int) -> Column:
    """A number in [0, 1) that depends only on the key columns and the seed."""
    h = F.xxhash64(*[F.col(k) for k in keys], F.lit(seed))
    return F.pmod(h, F.lit(HASH_BUCKETS)).cast("double") / HASH_BUCKETS


def random_split(df: DataFrame, keys, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``split``: 'test' for about ``test_size`` of the rows, chosen by key hash and seed."""
    return df.withColumn("split", F.when(key_uniform(keys, seed) < test_size, "test").otherwise("train"))


def fold_of(keys, k: int, seed: int = 42) -> Column:
    """Fold number 1..k from the key hash and seed."""
    return (F.pmod(F.xxhash64(*[F.col(c) for c in keys], F.lit(seed), F.lit("fold")), F.lit(k)) + 1).cast("int")


def time_split(df: DataFrame, spec: PanelSpec = DEFAULT_SPEC, mode: str = "fraction", fraction: float = 0.2,
               last_n: int = 12) -> DataFrame:
    """Add ``split``: the last ``ceil(fraction * n)`` rows (or last ``last_n``) of each series are 'test'."""
    w_desc = Window.partitionBy(*spec.keys).orderBy(F.col(spec.time).desc())
    n = F.count(F.lit(1)).over(Window.partitionBy(*spec.keys))
    from_end = F.row_number().over(w_desc)
    cut = F.ceil(n * F.lit(fraction)) if mode == "fraction" else F.lit(last_n)
    return df.withColumn("split", F.when(from_end <= cut, "test").otherwise("train"))


def metric_aggregates(actual: str = "actual", predicted: str = "prediction", p: int | None = None) -> list:
    """n, r2, adj_r2, rmse, mae, mape_skip and mape_eps over rows where both columns are non-null."""
    y, yhat = F.col(actual).cast("double"), F.col(predicted).cast("double")
    both = y.isNotNull() & yhat.isNotNull()
    y, yhat = F.when(both, y), F.when(both, yhat)
    err = yhat - y
    n = F.count(err)
    ss_res = F.sum(err * err)
    ss_tot = F.var_pop(y) * n
    r2 = F.when(ss_tot > 0, 1 - ss_res / ss_tot)
    aggs = [n.alias("n"), r2.alias("r2")]
    if p is not None:
        aggs.append(F.when(n - p - 1 > 0, 1 - (1 - r2) * (n - 1) / (n - p - 1)).alias("adj_r2"))
    aggs += [
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(F.when(y != 0, F.abs(err) / F.abs(y))).alias("mape_skip"),
        F.avg(F.abs(err) / F.greatest(F.abs(y), F.lit(DOUBLE_EPS))).alias("mape_eps"),
    ]
    return aggs


def regression_metrics(df: DataFrame, actual: str, predicted: str, by=(), p: int = 1) -> DataFrame:
    """Metrics per group of ``by`` (one row overall when ``by`` is empty)."""
    grouped = df.groupBy(*by) if by else df.groupBy()
    return grouped.agg(*metric_aggregates(actual, predicted, p)).select(
        *by, "n", "r2", "adj_r2", "rmse", "mae", "mape_skip", "mape_eps")


def metrics_row(scored: DataFrame, actual: str = TARGET, predicted: str = "prediction", p: int | None = None) -> dict:
    """The metrics of one scored table as a dict (one aggregation)."""
    return scored.agg(*metric_aggregates(actual, predicted, p)).first().asDict()


def holdout_report(rows: DataFrame, candidate: Candidate, keys, test_size: float = 0.2, seed: int = 42,
                   numeric=MODEL_NUMERIC, categorical=MODEL_CATEGORICAL, label: str = TARGET) -> DataFrame:
    """Fit on the train part of a hashed holdout; metrics of both parts and the R² gap."""
    split = random_split(rows.filter(F.col(label).isNotNull()), keys, test_size, seed).persist()
    model = fit_model(split.filter(F.col("split") == "train"), candidate, numeric, categorical, label)
    scored = model.transform(split)
    out = scored.groupBy("split").agg(*metric_aggregates(label, "prediction")).select(
        "split", "n", "r2", "rmse", "mae", "mape_eps")
    gap = (F.max(F.when(F.col("split") == "train", F.col("r2"))).over(Window.partitionBy())
           - F.max(F.when(F.col("split") == "test", F.col("r2"))).over(Window.partitionBy()))
    return out.withColumn("gap", gap)


def kfold_scores(rows: DataFrame, candidate: Candidate, keys, k: int = 5, seed: int = 42,
                 numeric=MODEL_NUMERIC, categorical=MODEL_CATEGORICAL, label: str = TARGET) -> list[dict]:
    """R² of each of ``k`` hashed folds, fitting preprocessing and model on the other folds."""
    data = rows.filter(F.col(label).isNotNull()).withColumn("_fold", fold_of(keys, k, seed)).persist()

    def one(f):
        model = fit_model(data.filter(F.col("_fold") != f), candidate, numeric, categorical, label)
        m = metrics_row(model.transform(data.filter(F.col("_fold") == f)), label)
        return {"fold": f, "n": m["n"], "r2": m["r2"]}

    scores = run_parallel([lambda f=f: one(f) for f in range(1, k + 1)])
    data.unpersist()
    return scores


def mean_std(values, sample: bool) -> tuple[float | None, float | None]:
    """Mean and population (or sample) deviation of non-null values."""
    vals = [v for v in values if v is not None]
    if not vals:
        return None, None
    mean = sum(vals) / len(vals)
    dof = len(vals) - (1 if sample else 0)
    if dof <= 0:
        return mean, None
    return mean, math.sqrt(sum((v - mean) ** 2 for v in vals) / dof)


def period_numbers(rows: DataFrame, time: str = "period") -> DataFrame:
    """Distinct periods numbered 0..P-1 in order. The distinct periods are a calendar, bounded in
    size whatever the row count, so the single ordered window over them is small."""
    periods = rows.select(time).distinct()
    return periods.withColumn("_pno", (F.row_number().over(Window.orderBy(time)) - 1).cast("int"))


def walk_forward_bounds(n_periods: int, splits: int = 5) -> list[tuple[int, int, int]]:
    """(fold, first test number, last test number) for expanding-window folds; train is below the first."""
    b = n_periods // (splits + 1)
    out = []
    for i in range(1, splits + 1):
        start = n_periods - (splits - i + 1) * b
        out.append((i, start, start + b - 1))
    return out


def walk_forward_folds(rows: DataFrame, splits: int = 5, time: str = "period") -> DataFrame:
    """Per fold: first and last period of train and test and their row counts."""
    numbers = period_numbers(rows, time).persist()
    n_periods = numbers.count()
    bounds = walk_forward_bounds(n_periods, splits)
    folds = rows.sparkSession.createDataFrame(bounds, "fold int, test_start int, test_end int")
    counts = rows.groupBy(time).agg(F.count(F.lit(1)).alias("rows")).join(F.broadcast(numbers), time)
    joined = counts.join(F.broadcast(folds), F.col("_pno") <= F.col("test_end"))
    is_test = F.col("_pno") >= F.col("test_start")
    out = joined.groupBy("fold").agg(
        F.min(F.when(~is_test, F.col(time))).alias("train_from"),
        F.max(F.when(~is_test, F.col(time))).alias("train_to"),
        F.min(F.when(is_test, F.col(time))).alias("test_from"),
        F.max(F.when(is_test, F.col(time))).alias("test_to"),
        F.coalesce(F.sum(F.when(~is_test, F.col("rows"))), F.lit(0)).cast("bigint").alias("train_rows"),
        F.coalesce(F.sum(F.when(is_test, F.col("rows"))), F.lit(0)).cast("bigint").alias("test_rows"))
    return out


def attach_period_numbers(rows: DataFrame, time: str = "period") -> DataFrame:
    """Add ``_pno``, the number of the row's period among all distinct periods."""
    return rows.join(F.broadcast(period_numbers(rows, time)), time)


def seasonal_naive(rows: DataFrame, spec: PanelSpec = DEFAULT_SPEC, lag: int = 12) -> DataFrame:
    """Add ``naive``: the value ``lag`` rows earlier in the series, among rows with a value."""
    w = Window.partitionBy(*spec.keys).orderBy(spec.time)
    return rows.filter(F.col(spec.value).isNotNull()).withColumn("naive", F.lag(spec.value, lag).over(w))


def test_fold(pno: Column, n_periods: int, splits: int = 5) -> Column:
    """Walk-forward fold whose test block holds period number ``pno`` (NULL for periods only trained on)."""
    b = n_periods // (splits + 1)
    first = n_periods - splits * b
    if b == 0:
        return F.lit(None).cast("int")
    return F.when(pno >= first, (F.floor((pno - first) / b) + 1).cast("int"))


def naive_baseline(rows: DataFrame, spec: PanelSpec = DEFAULT_SPEC, splits: int = 5) -> DataFrame:
    """Per walk-forward fold: test rows with a naive prediction and their mean absolute error.

    A row's fold follows arithmetically from its period number, so no join with the folds is needed.
    """
    numbers = period_numbers(rows.filter(F.col(spec.value).isNotNull()), spec.time).persist()
    n_periods = numbers.count()
    data = seasonal_naive(rows, spec).join(F.broadcast(numbers), spec.time)
    err = F.abs(F.col(spec.value) - F.col("naive"))
    per_fold = (data.withColumn("fold", test_fold(F.col("_pno"), n_periods, splits))
                .filter(F.col("fold").isNotNull() & F.col("naive").isNotNull())
                .groupBy("fold").agg(F.count(err).alias("n"), F.avg(err).alias("mae_naive")))
    folds = rows.sparkSession.createDataFrame([(i,) for i in range(1, splits + 1)], "fold int")
    return folds.join(per_fold, "fold", "left").select(
        "fold", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "mae_naive")


def select_model(rows: DataFrame, candidates, spec: PanelSpec = DEFAULT_SPEC, splits: int = 5,
                 numeric=MODEL_NUMERIC, categorical=MODEL_CATEGORICAL) -> tuple[list[dict], list[dict]]:
    """Walk-forward comparison of candidates.

    For every fold, the encoding is fitted on the training periods once, the encoded train
    and test rows are cached, and every candidate's regressor is fitted on them. Returns the
    per-fold metrics and the naive baseline per fold.
    """
    label = spec.value
    data = attach_period_numbers(rows.filter(F.col(label).isNotNull()), spec.time).persist()
    n_periods = data.select("_pno").distinct().count()

    def prepare(bounds):
        fold, start, end = bounds
        train = data.filter(F.col("_pno") < start)
        test = data.filter((F.col("_pno") >= start) & (F.col("_pno") <= end))
        prep = encoding_pipeline(numeric, categorical).fit(train)
        enc_train = prep.transform(train).select("features", label).persist()
        enc_test = prep.transform(test).select("features", label).persist()
        return fold, prep, enc_train, enc_test

    folds = run_parallel([lambda b=b: prepare(b) for b in walk_forward_bounds(n_periods, splits)])

    def evaluate(fold, prep, enc_train, enc_test, cand):
        model = fit_prepared(prep, enc_train, cand, label)
        m = metrics_row(model.stages[-1].transform(enc_test), label)
        return {"model": cand.name, "fold": fold, "mae": m["mae"], "rmse": m["rmse"], "mape": m["mape_eps"],
                "n": m["n"]}

    tasks = [lambda f=f, c=c: evaluate(*f, c) for c in candidates for f in folds]
    results = run_parallel(tasks)
    for _, _, enc_train, enc_test in folds:
        enc_train.unpersist()
        enc_test.unpersist()
    data.unpersist()
    naive = [r.asDict() for r in naive_baseline(rows, spec, splits).collect()]
    return results, naive


def leaderboard(spark, results: list[dict], naive: list[dict]) -> DataFrame:
    """One row per candidate: unweighted fold means, the naive mean, and the single best (lowest MAE)."""
    naive_vals = [r["mae_naive"] for r in naive if r["mae_naive"] is not None]
    naive_mean = sum(naive_vals) / len(naive_vals) if naive_vals else None
    models = list(dict.fromkeys(r["model"] for r in results))
    rows = []
    for m in models:
        rs = [r for r in results if r["model"] == m]

        def mean(key):
            vals = [r[key] for r in rs if r[key] is not None]
            return sum(vals) / len(vals) if vals else None

        rows.append((m, mean("mae"), mean("rmse"), mean("mape"), naive_mean))
    ranked = sorted(rows, key=lambda r: (r[1] is None, r[1] if r[1] is not None else 0.0, r[0]))
    best = ranked[0][0] if ranked else None
    out = [(*r, r[0] == best) for r in rows]
    return spark.createDataFrame(out, "model string, mae_mean double, rmse_mean double, mape_mean double, "
                                      "mae_naive_mean double, best boolean")
