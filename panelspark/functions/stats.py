"""Statistic expressions whose obvious Spark spelling differs from the usual definition."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Machine epsilon of a double: the floor of the denominator of the epsilon MAPE form.
DOUBLE_EPS = 2.220446049250313e-16


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; other values pass."""
    return F.when(~F.isnan(c), c)


def round_half_even(c: Column, digits: int) -> Column:
    """Round the binary value to ``digits`` decimals, halves to even: rint(x * 10^d) / 10^d."""
    scale = float(10 ** digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def truncate_long(c: Column) -> Column:
    """Truncate toward zero into a long."""
    return c.cast("long")


def adjusted_skewness(c: Column) -> Column:
    """Adjusted sample skewness G1 as an aggregate: NULL below 3 values, 0 for a constant column."""
    n = F.count(c).cast("double")
    g1 = F.skewness(c)
    return (
        F.when(n < 3, F.lit(None).cast("double"))
        .when(F.min(c) == F.max(c), F.lit(0.0))
        .otherwise(g1 * F.sqrt(n * (n - 1)) / (n - 2))
    )


def plain_skewness(c: Column) -> Column:
    """Population skewness g1 as an aggregate; NULL for a constant column."""
    return F.when(F.min(c) < F.max(c), F.skewness(c))


def safe_corr(x: Column, y: Column) -> Column:
    """Pearson correlation over rows where both are non-null; NULL if fewer than 2 or either is constant."""
    sxy = F.regr_sxy(y, x)
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    return F.when((F.regr_count(y, x) >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
