"""Exact quantiles with linear interpolation, computed without gathering a column into one task.

``percentile`` is exact but merges every distinct value of a group into one buffer. Here each
target order statistic is found by narrowing a value bracket around it:

1. Count the values per group and column; each quantile p needs the order statistics at
   ranks ``floor(p * (n - 1))`` and the next one.
2. While a bracket holds more than ``max_bracket`` distinct positions, one distributed pass
   counts the values inside it in ``BINS`` equal-width bins (a hash aggregate of small counts);
   the bin holding the target rank, narrowed to the smallest and largest value in it, becomes
   the new bracket, with exact counts of the values below and inside it. A bracket whose
   values are all equal is finished at once, so heavy ties cost nothing.
3. The values of each small bracket are counted by distinct value and ranked with a window
   whose partition is that bracket alone, which selects the exact order statistic.

When no group holds more than ``max_bracket`` values (one count tells), the exact
``percentile`` aggregate is used directly: its buffer is then bounded by that size.

Only per-target bounds (a few numbers per group, column and quantile) move between rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions.stats import nan_to_null

BINS = 1024
MAX_BRACKET = 200_000
# Rank error of approximate quantiles, as a share of the rows, is at most 1 / ACCURACY.
ACCURACY = 10_000


def _long(df: DataFrame, cols, groups) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("_qx")) for c in cols])
    return df.select(*groups, F.inline(pairs)).filter(F.col("_qx").isNotNull() & ~F.isnan("_qx"))


def exact_quantiles(df: DataFrame, cols, probs, groups=(), max_bracket: int = MAX_BRACKET) -> DataFrame:
    """One row per group and column: ``n`` and ``q``, the array of interpolated quantiles (NULL when empty)."""
    keys = [*groups, "column"]
    base = _long(df, cols, groups)
    stats = base.groupBy(*keys).agg(F.count("_qx").alias("n"), F.min("_qx").alias("_qlo"), F.max("_qx").alias("_qhi"))
    largest = stats.agg(F.max("n")).first()[0]
    if largest is None or largest <= max_bracket:
        # Every group is small: the exact percentile buffer of a group is bounded by max_bracket.
        probs_col = F.array(*[F.lit(float(p)) for p in probs])
        exact = base.groupBy(*keys).agg(F.count("_qx").alias("n"), F.percentile("_qx", probs_col).alias("q"))
        return exact.select(*keys, "n", "q")
    base = base.persist()
    stats = stats.persist()
    ranks = []
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("n") - 1)
        first = F.floor(pos).cast("long")
        ranks.append(F.struct(F.lit(2 * i).alias("_qt"), first.alias("_qr")))
        ranks.append(F.struct(F.lit(2 * i + 1).alias("_qt"), F.least(first + 1, F.col("n") - 1).alias("_qr")))
    targets = (stats.select(*keys, "n", "_qlo", "_qhi", F.inline(F.array(*ranks)))
               .withColumn("_qbelow", F.lit(0).cast("long")).withColumn("_qinside", F.col("n"))).persist()
    while True:  # ends: the smallest and largest value of a bracket never share a bin
        wide = targets.filter((F.col("_qinside") > max_bracket) & (F.col("_qlo") < F.col("_qhi")))
        if wide.isEmpty():
            break
        bounds = wide.select(*keys, "_qt", "_qlo", "_qhi",
                             ((F.col("_qhi") - F.col("_qlo")) / BINS).alias("_qw"))
        bins = (base.join(bounds, keys).filter(F.col("_qx").between(F.col("_qlo"), F.col("_qhi")))
                .withColumn("_qbin", F.least(F.floor((F.col("_qx") - F.col("_qlo")) / F.col("_qw")),
                                             F.lit(BINS - 1)).cast("int"))
                .groupBy(*keys, "_qt", "_qbin")
                .agg(F.count(F.lit(1)).alias("_qc"), F.min("_qx").alias("_qbmin"), F.max("_qx").alias("_qbmax")))
        w = Window.partitionBy(*keys, "_qt").orderBy("_qbin").rowsBetween(Window.unboundedPreceding, 0)
        k = F.col("_qr") - F.col("_qbelow")
        chosen = (bins.withColumn("_qcum", F.sum("_qc").over(w))
                  .join(wide.select(*keys, "_qt", "n", "_qr", "_qbelow"), [*keys, "_qt"])
                  .filter((F.col("_qcum") - F.col("_qc") <= k) & (k < F.col("_qcum")))
                  .select(*keys, "_qt", "n", F.col("_qbmin").alias("_qlo"), F.col("_qbmax").alias("_qhi"), "_qr",
                          (F.col("_qbelow") + F.col("_qcum") - F.col("_qc")).alias("_qbelow"),
                          F.col("_qc").alias("_qinside")))
        done = targets.join(wide.select(*keys, "_qt"), [*keys, "_qt"], "left_anti")
        targets = done.unionByName(chosen.select(*done.columns)).persist()
    in_bracket = (base.join(targets.select(*keys, "_qt", "_qlo", "_qhi", "_qr", "_qbelow"), keys)
                  .filter(F.col("_qx").between(F.col("_qlo"), F.col("_qhi")))
                  .groupBy(*keys, "_qt", "_qr", "_qbelow", "_qx").agg(F.count(F.lit(1)).alias("_qm")))
    w = Window.partitionBy(*keys, "_qt").orderBy("_qx").rowsBetween(Window.unboundedPreceding, 0)
    picked = (in_bracket.withColumn("_qcum", F.sum("_qm").over(w))
              .filter((F.col("_qcum") - F.col("_qm") <= F.col("_qr") - F.col("_qbelow"))
                      & (F.col("_qr") - F.col("_qbelow") < F.col("_qcum")))
              .select(*keys, "_qt", F.col("_qx").alias("_qv")))
    values = picked.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("_qt", "_qv"))).alias("_qvals"))
    out = stats.join(values, keys, "left")
    qs = []
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("n") - 1)
        frac = pos - F.floor(pos)
        a, b = F.col("_qvals")[2 * i], F.col("_qvals")[2 * i + 1]
        qs.append(a + frac * (b - a))
    return out.select(*keys, "n", F.array(*qs).alias("q"))


def column_quantiles(df: DataFrame, cols, probs) -> dict | None:
    """Exact quantiles of whole columns as ``{column: [q...]}`` in two passes; None if a column is short.

    Approximate quantiles just below and above each wanted one enclose it. The second pass counts
    the few values between them by value, and all smaller ones together, which gives their exact ranks.
    """
    x = {c: nan_to_null(F.col(c).cast("double")) for c in cols}
    around = [min(max(p + side * 2 / ACCURACY, 0.0), 1.0) for p in probs for side in (-1, 1)]
    found = df.agg(*[F.struct(F.count(x[c]).alias("n"), F.percentile_approx(x[c], around, ACCURACY).alias("around")).alias(c)
                     for c in cols]).first()
    if max((found[c]["n"] for c in cols), default=0) <= MAX_BRACKET or min(found[c]["n"] for c in cols) < ACCURACY:
        return None
    targets = [(c, p * (found[c]["n"] - 1), *found[c]["around"][2 * k:2 * k + 2]) for c in cols for k, p in enumerate(probs)]
    near = F.array(*[F.when(x[c] <= high, F.struct(F.lit(i).alias("i"), F.when(x[c] >= low, x[c]).alias("v")))
                     for i, (c, _, low, high) in enumerate(targets)])
    counts = df.select(F.inline(F.filter(near, lambda t: t.isNotNull()))).groupBy("i", "v").agg(F.count("*").alias("m"))
    upto = F.sum("m").over(Window.partitionBy("i").orderBy(F.col("v").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0))
    first = F.array(*[F.lit(int(place)) for _, place, _, _ in targets])[F.col("i")]
    ranked = counts.withColumn("upto", upto).filter((F.col("upto") > first) & (F.col("upto") - F.col("m") <= first + 1)).collect()
    out = {c: [] for c in cols}
    for i, (c, place, _, _) in enumerate(targets):
        values = sorted((r["upto"], r["v"]) for r in ranked if r["i"] == i)
        if not values or values[0][1] is None or values[-1][0] <= min(int(place) + 1, found[c]["n"] - 1):
            return None  # not enclosed
        a, b = values[0][1], values[-1][1]
        out[c].append(a + (place - int(place)) * (b - a))
    return out


def quantile_rows(df: DataFrame, cols, probs, groups=()) -> dict:
    """Quantiles per column (no groups) collected as ``{column: [q...]}``; a bounded, small result."""
    whole = None if groups or not cols else column_quantiles(df, cols, probs)
    if whole is not None:
        return whole
    rows = exact_quantiles(df, cols, probs, groups).collect()
    found = {r["column"]: list(r["q"]) for r in rows}
    return {c: found.get(c, [None] * len(probs)) for c in cols}
