"""Profiling of a panel: summaries, missing values, cardinalities, shares, skewness, box plots, correlations.

Each report is one aggregation pass: many per-column aggregates are computed in a single
``agg`` (partial aggregation on every task, one small merge), then unpivoted into one row
per column with ``inline``. Exact quantiles come from a distributed selection
(``operators.quantiles``) that never gathers a column into one task; ``approx=True``
switches to ``percentile_approx``, one pass with bounded rank error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions.stats import adjusted_skewness, plain_skewness, round_half_even, safe_corr
from panelspark.operators.quantiles import exact_quantiles


def _quartiles(c: Column, approx: bool = False, accuracy: int = 100000) -> Column:
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    if approx:
        return F.percentile_approx(c, probs, accuracy)
    return F.percentile(c, probs)


def _unpivot(agg_row: DataFrame, n: int) -> DataFrame:
    return agg_row.select(F.inline(F.array(*[F.col(f"_s{i}") for i in range(n)])))


def describe_numeric(df: DataFrame, cols, approx: bool = False) -> DataFrame:
    """Per column: count, mean, sample std (NULL below 2 values), min, interpolated quartiles, max.

    Moments come from one aggregation; exact quartiles from the distributed selection of
    ``exact_quantiles`` (``approx=True``: ``percentile_approx`` in the same aggregation).
    """
    structs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        extra = []
        if approx:
            q = _quartiles(x, True)
            extra = [q[0].alias("q1"), q[1].alias("median"), q[2].alias("q3")]
        structs.append(F.struct(
            F.lit(c).alias("column"), F.count(x).alias("count"), F.avg(x).alias("mean"),
            F.when(F.count(x) >= 2, F.stddev_samp(x)).alias("std"), F.min(x).alias("min"),
            F.max(x).alias("max"), *extra).alias(f"_s{i}"))
    moments = _unpivot(df.agg(*structs), len(cols))
    order = ["column", "count", "mean", "std", "min", "q1", "median", "q3", "max"]
    if approx:
        return moments.select(*order)
    q = exact_quantiles(df, cols, (0.25, 0.5, 0.75))
    q = q.select("column", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    return moments.join(q, "column", "left").select(*order)


def missing_counts(df: DataFrame, cols, only_missing: bool = False) -> DataFrame:
    """Per column: NULL count (NaN counts, since readers turn it into NULL) and its share of all rows."""
    total = F.count(F.lit(1))
    structs = [F.struct(F.lit(c).alias("column"), F.count_if(F.col(c).isNull()).alias("missing"),
                        F.try_divide(F.count_if(F.col(c).isNull()), total).cast("double").alias("share"))
               .alias(f"_s{i}") for i, c in enumerate(cols)]
    out = _unpivot(df.agg(*structs), len(cols))
    return out.filter(F.col("missing") > 0) if only_missing else out


def cardinality(df: DataFrame, cols, approx: bool = False, rsd: float = 0.02) -> DataFrame:
    """Distinct non-null values per column, exact or by HyperLogLog++ (deterministic, relative std ``rsd``)."""
    def distinct(c):
        return F.approx_count_distinct(c, rsd) if approx else F.count_distinct(c)
    structs = [F.struct(F.lit(c).alias("column"), distinct(F.col(c)).cast("bigint").alias("distinct"))
               .alias(f"_s{i}") for i, c in enumerate(cols)]
    return _unpivot(df.agg(*structs), len(cols))


def category_shares(df: DataFrame, col: str) -> DataFrame:
    """Row count and share of each non-null value of ``col``; the total is a scalar subquery."""
    present = df.filter(F.col(col).isNotNull())
    total = present.agg(F.count(F.lit(1))).scalar()
    return (present.groupBy(F.col(col).alias("category")).agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("share", (F.col("rows") / total).cast("double")))


def _long_form(df: DataFrame, cols, name="column", value="value") -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("string").alias(value)) for c in cols])
    return df.select(F.inline(pairs))


def top_categories(df: DataFrame, cols, k: int = 10) -> DataFrame:
    """The k most frequent non-null values of every column, ties by value; rank 1 is the most frequent.

    The rank filter becomes a per-partition group limit before the window's shuffle.
    """
    counts = (_long_form(df, cols).filter(F.col("value").isNotNull())
              .groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows")))
    w = Window.partitionBy("column").orderBy(F.col("rows").desc(), F.col("value").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("column", "value", "rows", F.col("rank").cast("int")))


def distinct_members(df: DataFrame, dims, series_keys) -> DataFrame:
    """Rows per member of every dimension, plus one ``series`` row counting distinct series."""
    members = (_long_form(df, dims, "dim", "member").filter(F.col("member").isNotNull())
               .groupBy("dim", "member").agg(F.count(F.lit(1)).alias("rows")))
    series = df.select(*series_keys).distinct().agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("series").alias("dim"), F.lit(None).cast("string").alias("member"), "rows")
    return members.unionByName(series)


def resolve_labels(df: DataFrame, dims) -> DataFrame:
    """Per dimension and exact label: the smallest code carrying it and how many codes carry it."""
    pairs = F.array(*[F.struct(F.lit(d).alias("dim"), F.col(f"{d}_label").alias("label"),
                               F.col(d).alias("code")) for d in dims])
    return (df.select(F.inline(pairs)).filter(F.col("label").isNotNull())
            .groupBy("dim", "label").agg(F.min("code").alias("code"),
                                         F.count_distinct("code").alias("codes")))


def select_by_label(df: DataFrame, dim: str, label: str) -> DataFrame:
    """Rows of the code a display label resolves to (its smallest code)."""
    code = df.filter(F.col(f"{dim}_label") == label).agg(F.min(dim)).scalar()
    return df.filter(F.col(dim) == code)


def preview(df: DataFrame, order, n: int = 50) -> DataFrame:
    """The first ``n`` rows in a total order (a top-k per task, not a full sort)."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in order]).limit(n)


def histogram(df: DataFrame, cols, bins="auto") -> DataFrame:
    """Equal-width bins on ``[min, max]`` per column; the maximum falls in the last bin; empty bins appear.

    ``auto`` bins: ``min(50, max(10, floor(sqrt(n))))``, and one bin for a constant column. A given
    number of bins is kept for a constant column too: all its rows are in the first.
    """
    long = _long_form(df, cols, "column", "x").withColumn("x", F.col("x").cast("double")).filter(
        F.col("x").isNotNull())
    stats = long.groupBy("column").agg(F.count("x").alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi"))
    b = (F.lit(int(bins)) if bins != "auto"
         else F.least(F.lit(50), F.greatest(F.lit(10), F.floor(F.sqrt("n")).cast("int"))))
    one_bin = (F.col("lo") == F.col("hi")) & F.lit(bins == "auto")
    stats = stats.withColumn("B", F.when(one_bin, F.lit(1)).otherwise(b).cast("int")) \
                 .withColumn("w", (F.col("hi") - F.col("lo")) / F.col("B"))
    binned = long.join(F.broadcast(stats), "column").withColumn(
        "bin", F.when(F.col("w") == 0, F.lit(1)).otherwise(
            F.least(F.col("B"), (F.floor((F.col("x") - F.col("lo")) / F.col("w")) + 1).cast("int"))))
    counts = binned.groupBy("column", "bin").agg(F.count(F.lit(1)).alias("rows"))
    grid = stats.select("column", "lo", "w", F.explode(F.sequence(F.lit(1), F.col("B"))).alias("bin"))
    return (grid.join(counts, ["column", "bin"], "left")
            .select("column", F.col("bin").cast("int"),
                    (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
                    (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


def column_skewness(df: DataFrame, cols) -> DataFrame:
    """Adjusted skewness G1 per column, labelled right, left or symmetric."""
    structs = [F.struct(F.lit(c).alias("column"), adjusted_skewness(F.col(c).cast("double")).alias("skewness"))
               .alias(f"_s{i}") for i, c in enumerate(cols)]
    out = _unpivot(df.agg(*structs), len(cols))
    s = F.col("skewness")
    return out.withColumn("direction", F.when(s > 0, "right").when(s < 0, "left").when(s == 0, "symmetric"))


def highly_skewed(df: DataFrame, cols, limit: float = 1.0) -> DataFrame:
    """Columns whose plain skewness g1 over rows complete in all ``cols`` exceeds ``limit`` in absolute value."""
    complete = df.dropna(subset=list(cols))
    structs = [F.struct(F.lit(c).alias("column"), plain_skewness(F.col(c).cast("double")).alias("skewness"))
               .alias(f"_s{i}") for i, c in enumerate(cols)]
    out = _unpivot(complete.agg(*structs), len(cols))
    return out.filter(F.abs("skewness") > limit)


def skewness_table(before: DataFrame, after: DataFrame, cols, after_null_if_negative: bool) -> DataFrame:
    """Skewness before and after a transform, 3 decimals, with severity band and rank by |before|."""
    b = before.agg(*[adjusted_skewness(F.col(c).cast("double")).alias(c) for c in cols]
                   + [F.min(F.col(c)).alias(f"_min_{c}") for c in cols])
    a = after.agg(*[adjusted_skewness(F.col(c).cast("double")).alias(c) for c in cols])
    rows_b = b.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("before"),
                                                  F.col(f"_min_{c}").cast("double").alias("lo")) for c in cols])))
    rows_a = a.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("after"))
                                         for c in cols])))
    j = rows_b.join(rows_a, "column")
    after_col = F.col("after")
    if after_null_if_negative:
        after_col = F.when(~(F.col("lo") < 0), after_col)
    before_r = round_half_even(F.col("before"), 3)
    out = j.select("column", before_r.alias("before"), round_half_even(after_col, 3).alias("after"),
                   F.abs(F.col("before")).alias("_abs"))
    band = (F.when(F.col("_abs").isNull(), F.lit(None).cast("string"))
            .when(F.col("_abs") < 1, "low").when(F.col("_abs") < 2, "medium").otherwise("high"))
    w = Window.orderBy(F.col("_abs").desc_nulls_last(), F.col("column"))
    return out.withColumn("band", band).withColumn("rank", F.row_number().over(w).cast("int")).drop("_abs")


def box_stats(df: DataFrame, value: str, by: str, approx: bool = False) -> DataFrame:
    """Quartiles, whiskers at the last values within 1.5 IQR, and outlier counts per group and overall."""
    rows = df.select(F.col(value).cast("double").alias("v"),
                     F.explode(F.array(F.col(by).cast("string"), F.lit("all"))).alias("grp")) \
             .filter(F.col("grp").isNotNull())
    counts = rows.groupBy("grp").agg(F.count("v").alias("n"))
    if approx:
        q = rows.groupBy("grp").agg(_quartiles(F.col("v"), True).alias("q"))
    else:
        q = exact_quantiles(rows, ["v"], (0.25, 0.5, 0.75), groups=["grp"]).select("grp", "q")
    stats = counts.join(q, "grp", "left").select(
        "grp", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    stats = stats.withColumn("lo", F.col("q1") - 1.5 * iqr).withColumn("hi", F.col("q3") + 1.5 * iqr)
    v = F.col("v")
    tails = (rows.join(stats.select("grp", "lo", "hi"), "grp")
             .groupBy("grp").agg(F.min(F.when(v >= F.col("lo"), v)).alias("low_whisker"),
                                 F.max(F.when(v <= F.col("hi"), v)).alias("high_whisker"),
                                 F.count_if((v < F.col("lo")) | (v > F.col("hi"))).alias("outliers"))
             .withColumn("outliers", F.when(F.col("low_whisker").isNotNull(), F.col("outliers"))))
    return stats.join(tails, "grp").select("grp", "n", "q1", "median", "q3", "low_whisker", "high_whisker",
                                           "outliers")


def ols_trend(df: DataFrame, x: str, y: str) -> DataFrame:
    """Least-squares line of ``y`` on ``x`` over complete pairs, with r2 the squared correlation."""
    X, Y = F.col(x).cast("double"), F.col(y).cast("double")
    n = F.regr_count(Y, X)
    sxx, syy, sxy = F.regr_sxx(Y, X), F.regr_syy(Y, X), F.regr_sxy(Y, X)
    ok = (n >= 2) & (sxx > 0)
    slope = F.when(ok, sxy / sxx)
    return df.agg(
        F.lit(x).alias("x"), n.cast("bigint").alias("n"), slope.alias("slope"),
        F.when(ok, F.regr_avgy(Y, X) - sxy / sxx * F.regr_avgx(Y, X)).alias("intercept"),
        F.when(ok & (syy > 0), sxy * sxy / (sxx * syy)).alias("r2"))


def _pair_rows(cols, include_diagonal: bool) -> Column:
    """One struct per column pair (x before y in ``cols``): names and values."""
    pairs = []
    for i, a in enumerate(cols):
        for b in cols[i if include_diagonal else i + 1:]:
            pairs.append(F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"),
                                  F.col(a).cast("double").alias("xv"), F.col(b).cast("double").alias("yv")))
    return F.array(*pairs)


def _pair_stats(grouped) -> list:
    xv, yv = F.col("xv"), F.col("yv")
    return [safe_corr(xv, yv).alias("corr"), F.regr_count(yv, xv).cast("bigint").alias("n")]


def correlation_pairs(df: DataFrame, cols, include_diagonal: bool = False) -> DataFrame:
    """Pearson correlation and pair count of every column pair, in long form.

    Each row is expanded into its column pairs and the pairs are aggregated by name. The
    expansion is consumed by the partial aggregate inside the same task, so only one small
    row per pair and task is shuffled, and the generated code stays small however many
    columns there are.
    """
    long = df.select(F.inline(_pair_rows(cols, include_diagonal)))
    return long.groupBy("x", "y").agg(*_pair_stats(long))


def correlation_matrix(df: DataFrame, cols, digits: int | None = 5) -> DataFrame:
    """Square Pearson matrix: one row per feature, one column per feature, symmetric, diagonal 1."""
    pairs = correlation_pairs(df, cols, include_diagonal=True)
    both = pairs.select("x", "y", "corr").unionByName(
        pairs.filter(F.col("x") != F.col("y")).select(F.col("y").alias("x"), F.col("x").alias("y"), "corr"))
    value = F.when(F.col("x") == F.col("y"), F.when(F.col("corr").isNotNull(), F.lit(1.0))).otherwise(
        F.col("corr"))
    if digits is not None:
        value = round_half_even(value, digits)
    square = both.withColumn("corr", value).groupBy(F.col("x").alias("feature")).pivot("y", list(cols)).agg(
        F.first("corr"))
    return square.select("feature", *[F.col(c).cast("double") for c in cols])


def grouped_correlation(df: DataFrame, cols, groupings: dict) -> DataFrame:
    """Pearson correlation and pair count of every column pair within every group of every grouping.

    ``groupings`` maps a grouping name to the column expression giving a row's group. Each
    row is expanded once per grouping and pair, and all groups are aggregated in one pass.
    """
    tagged = df.select(_pair_rows(cols, False).alias("_pairs"),
                       F.array(*[F.struct(F.lit(name).alias("grouping"), expr.alias("grp"))
                                 for name, expr in groupings.items()]).alias("_groups"))
    long = (tagged.select(F.inline("_groups"), "_pairs").filter(F.col("grp").isNotNull())
            .select("grouping", "grp", F.inline("_pairs")))
    return long.groupBy("grouping", "grp", "x", "y").agg(*_pair_stats(long))


def _with_target(grouped: DataFrame, target: str) -> DataFrame:
    """Rows (grouping, grp, feature, corr): the correlations of ``target`` with each feature."""
    return grouped.filter((F.col("x") == target) | (F.col("y") == target)).select(
        "grouping", "grp", F.when(F.col("x") == target, F.col("y")).otherwise(F.col("x")).alias("feature"), "corr")


def strongest_features(grouped: DataFrame, target: str) -> DataFrame:
    """The features with the strongest positive and negative correlation with ``target`` in each group.

    Correlations are compared to 9 decimals, ties go to the first name; without one of that sign
    the feature is null.
    """
    corr = F.round("corr", 9)
    rows = _with_target(grouped, target).groupBy("grouping", "grp").agg(
        F.min(F.when(corr > 0, F.struct((-corr).alias("order"), "feature", "corr"))).alias("up"),
        F.min(F.when(corr < 0, F.struct(corr.alias("order"), "feature", "corr"))).alias("down"))
    return rows.select("grouping", "grp", F.col("up.feature").alias("positive"), F.col("up.corr").alias("positive_corr"),
                       F.col("down.feature").alias("negative"), F.col("down.corr").alias("negative_corr"))


def correlation_leaderboard(grouped: DataFrame, target: str) -> DataFrame:
    """Features ranked by their unweighted mean correlation with ``target`` over all groups."""
    board = _with_target(grouped, target).groupBy("feature").agg(F.avg("corr").alias("mean_corr"),
                                                F.count("corr").alias("groups"))
    w = Window.orderBy(F.col("mean_corr").desc_nulls_last(), F.col("feature"))
    return board.withColumn("rank", F.row_number().over(w).cast("int"))


def drop_constant_columns(df: DataFrame, keep=()) -> DataFrame:
    """Drop string columns with at most one distinct non-null value, except those in ``keep``.

    One aggregation decides for every column (``min < max`` means at least two values).
    Series keys and their labels belong in ``keep``, so a one-unit panel keeps its keys.
    """
    candidates = [f.name for f in df.schema.fields if f.dataType.typeName() == "string" and f.name not in keep]
    if not candidates:
        return df
    varied = df.agg(*[(F.min(c) < F.max(c)).alias(c) for c in candidates]).first().asDict()
    return df.drop(*[c for c in candidates if not varied[c]])


def feature_roles(df: DataFrame, target: str) -> dict:
    """Split the columns other than the target into numeric and categorical (string or boolean) features;
    dates and timestamps are left out."""
    numeric, categorical = [], []
    for f in df.schema.fields:
        t = f.dataType.typeName()
        if f.name == target or t in ("date", "timestamp", "timestamp_ntz"):
            continue
        if t in ("string", "boolean"):
            categorical.append(f.name)
        elif t in ("byte", "short", "integer", "long", "float", "double", "decimal"):
            numeric.append(f.name)
    return {"numeric": numeric, "categorical": categorical}
