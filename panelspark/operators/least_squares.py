"""Least squares with optional penalties, solved exactly from the cross-products of the features.

One-hot indicators that sum to one, and calendar columns spanned by the month indicators,
make the design singular, so Cholesky-based solvers fail and iterative ones stop short.
The cross-products of ``[1 X y]`` are accumulated per partition with NumPy (Arrow batches) and
summed by matrix row, so the driver receives one matrix whatever the number of rows and
partitions. Fitted values are unique even when coefficients are not.

A category with very many members, such as the reporting unit, would make that matrix grow with
the square of its members. Its indicators exclude each other, so their own cross-products are a
diagonal: without an L1 penalty each of them is eliminated where its sums lie, and only the
matrix of the other features reaches the driver. With one, the driver also gets the sums of each
member, one short line for each coefficient.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.operators.vectors import filled, flat
from panelspark.session import ship_package

# Singular values below this fraction of the largest are treated as zero.
RCOND = 1e-10
LINES = "line int, cells array<double>"


def unit_range(df: DataFrame, features: str, prefix: str) -> tuple[int, int]:
    """First slot and number of the features whose names start with ``prefix``; (0, 0) if there are none."""
    named = df.schema[features].metadata.get("ml_attr", {}).get("attrs", {})
    slots = [a["idx"] for group in named.values() for a in group if a.get("name", "").startswith(prefix)]
    return (min(slots), len(slots)) if slots else (0, 0)


def unit_sums(df: DataFrame, features: str, label: str, start: int, units: int, others: int) -> DataFrame:
    """Cross-products of ``z = [1, other features, y]`` as rows (line, cells).

    Lines from 0 on are the rows of ``z'z``; after them comes, for each indicator that occurs, the
    sum of ``z`` over its rows.
    """
    values, slots = filled(F.col(features))
    rows = df.filter(F.col(label).isNotNull()).select(
        values.alias("x"), slots.alias("slots"), F.col(label).cast("double").alias("y"))

    def partial(batches):
        products, sums = np.zeros((others + 2, others + 2)), np.zeros((units, others + 2))
        for batch in batches:
            row, slot, x = flat(batch["x"], batch["slots"])
            inside = (slot >= start) & (slot < start + units)
            z = np.zeros((batch.num_rows, others + 2))
            z[:, 0], z[:, -1] = 1, batch["y"].to_numpy()
            z[row[~inside], 1 + slot[~inside] - units * (slot[~inside] >= start + units)] = x[~inside]
            products += z.T @ z
            there = inside & (x != 0)
            unit, z = slot[there] - start, z[row[there]]
            order = np.argsort(unit, kind="stable")
            found, first = np.unique(unit[order], return_index=True)
            if len(found):
                sums[found] += np.add.reduceat(z[order], first)
        found = np.flatnonzero(sums[:, 0])
        if products[0, 0]:
            cells = np.concatenate([products, sums[found]])
            line = np.concatenate([np.arange(len(products)), found + len(products)])
            yield pa.RecordBatch.from_pydict({"line": pa.array(line, pa.int32()), "cells": pa.array(list(cells), pa.list_(pa.float64()))})

    return add_lines(rows.mapInArrow(partial, LINES), others + 2)


def add_lines(lines: DataFrame, width: int) -> DataFrame:
    """Sum the parts of each line; tasks add up theirs before anything is shuffled."""
    return lines.groupBy("line").agg(F.array(*[F.sum(F.get("cells", F.lit(i))) for i in range(width)]).alias("cells"))


def solve_by_unit(lines: DataFrame, others: int, units: int, l2_total: float,
                  l2: float = 0.0) -> tuple[np.ndarray, np.ndarray, float]:
    """Coefficients of the other features and of the indicators, and the intercept.

    Minimizes ``sum(r^2) + l2_total * |w|^2``, with ``l2`` for each row added to ``l2_total``. For an indicator with n rows whose sums are b, the
    best coefficient is ``(b_y - b_x.w) / (n + l2_total)``, which leaves normal equations without it.
    """
    width = others + 2

    def eliminate(batches):
        total = np.zeros((width, width))
        for pdf in batches:
            if len(pdf):
                b = np.stack(pdf["cells"].to_numpy())
                total += (b / (b[:, :1] + l2_total)).T @ b
        yield pd.DataFrame({"line": range(width), "cells": list(total)})

    def matrix(rows: DataFrame) -> np.ndarray:
        found = sorted(rows.collect(), key=lambda r: r["line"])
        return np.array([r["cells"] for r in found]).reshape(-1, width)

    products = matrix(lines.filter(F.col("line") < width))
    if not len(products):
        raise ValueError("no rows with a label to fit")
    n = products[0, 0]
    l2_total += l2 * n
    by_unit = lines.filter(F.col("line") >= width)
    taken = matrix(add_lines(by_unit.mapInPandas(eliminate, LINES), width))
    left = (products - taken if len(taken) else products) / n
    # If every row has an unpenalized indicator, these already span the intercept and nothing is left of it.
    free = left[0] / left[0, 0] if left[0, 0] > RCOND else np.zeros(width)
    left = left - np.outer(left[:, 0], free)
    w = solve_penalized(left[1:-1, 1:-1], left[1:-1, -1], 0.0, l2_total / n)
    intercept = float(free[-1] - free[1:-1] @ w)
    known = F.array(*[F.lit(float(c)) for c in (-intercept, *-w, 1.0)])
    rest = F.aggregate(F.zip_with("cells", known, lambda a, b: a * b), F.lit(0.0), lambda total, v: total + v)
    of_unit = np.zeros(units)
    for r in by_unit.select((F.col("line") - width).alias("unit"),
                            (rest / (F.col("cells")[0] + l2_total)).alias("w")).collect():
        of_unit[r["unit"]] = r["w"]
    return w, of_unit, intercept


class _HasCoefficients(Params):
    coefficientList = Param(Params._dummy(), "coefficientList", "fitted coefficients", TypeConverters.toList)
    interceptValue = Param(Params._dummy(), "interceptValue", "fitted intercept", TypeConverters.toFloat)


def solve_penalized(gram: np.ndarray, xty: np.ndarray, l1: float, l2: float) -> np.ndarray:
    """The ``w`` that minimizes ``w'Gw/2 - w'c + l1*|w|_1 + l2*|w|^2/2``.

    With an L1 penalty an active set is kept: coefficients with known signs, solved for in one
    step that stops where the first one reaches zero and leaves the set. Once the set is solved,
    the coefficient that breaks the optimality condition most joins it, until none does.
    """
    h = gram + l2 * np.eye(len(xty))
    w = np.linalg.pinv(h, rcond=RCOND, hermitian=True) @ xty
    if l1 == 0:
        return w
    signs = np.sign(w)
    for _ in range(100 * len(w)):
        on = np.flatnonzero(signs)
        values, vectors = np.linalg.eigh(h[np.ix_(on, on)])
        pull = vectors.T @ ((xty - h @ w)[on] - l1 * signs[on])
        flat = values <= RCOND * max(values.max(initial=0), 1e-300)
        # Along flat directions only the penalty changes, so they are followed up to the next zero.
        slide = np.abs(pull[flat]).max(initial=0) > 1e-3 * l1
        step = vectors[:, flat] @ pull[flat] if slide else vectors[:, ~flat] @ (pull[~flat] / values[~flat])
        shrinking = signs[on] * step < 0
        reach = np.full(len(on), np.inf)
        reach[shrinking] = np.abs(w[on][shrinking] / step[shrinking])
        first = reach.min(initial=np.inf)
        if slide or first < 1:
            w[on] += first * step
            gone = on[reach == first]
            w[gone] = signs[gone] = 0
            continue
        w[on] += step
        slope = np.where(signs == 0, xty - h @ w, 0)
        worst = np.abs(slope).argmax()
        if abs(slope[worst]) <= l1 * (1 + 1e-4):
            return w
        signs[worst] = np.sign(slope[worst])
    raise ArithmeticError("the penalized fit did not settle")


def solve_l1_by_unit(products: np.ndarray, sums: np.ndarray, l1: float, l2: float) -> tuple[np.ndarray, np.ndarray, float]:
    """Coefficients of the other features and of the indicators, and the intercept, with an L1 penalty.

    ``products`` are the cross-products of ``z = [1, other features, y]``, ``sums`` the sums of ``z`` over
    the rows of each indicator. Given the rest, an indicator's best coefficient follows from its own sums:
    it is 0, or has a known sign. For fixed signs the indicators drop out and a small penalized fit is
    left. Its solution gives the next signs, and a search on the way there keeps the objective falling.
    """
    n = products[0, 0]
    z, c = products / n, sums / n
    d = c[:, 0] + l2
    shrink = lambda s: np.sign(s) * np.maximum(np.abs(s) - l1, 0)
    left = lambda at: c @ np.append(-at, 1.0)

    def way(at: np.ndarray, step: np.ndarray, most: float) -> float:
        """How many steps, at most ``most``, the objective falls along ``step``."""
        s, ds, dv = left(at), -c[:, :-1] @ step, np.append(-step, 0.0)
        fall, bend = np.append(-at, 1.0) @ z @ dv, dv @ z @ dv

        def slope(t: float) -> float:
            w = (at + t * step)[1:]
            return fall + t * bend - shrink(s + t * ds) / d @ ds + (l1 * np.sign(w) + l2 * w) @ step[1:]

        if slope(most) <= 1e-12 * abs(slope(0.0)):
            return most
        low, high = 0.0, most
        for _ in range(100):
            middle = (low + high) / 2
            low, high = (middle, high) if slope(middle) < 0 else (low, middle)
        return low

    at, first = np.zeros(len(z) - 1), np.eye(len(z) - 1)[0]
    least = damping = 1e-8 * max(np.diag(z)[:-1].max(), 1e-300)
    for _ in range(1000):
        reach = 2 * np.abs(left(at) / c[:, 0]).max() + 1
        at = at - reach * first
        at = at + way(at, first, 2 * reach) * first
        signs = np.sign(shrink(left(at)))
        on = signs != 0
        h = z - (c[on] / d[on, None]).T @ c[on]
        g, pull = h[:-1, :-1] + damping * np.eye(len(at)), h[:-1, -1] + l1 * (signs[on] / d[on]) @ c[on, :-1] + damping * at
        free = g[0, 1:] / g[0, 0] if h[0, 0] > RCOND else np.zeros(len(at) - 1)
        w = solve_penalized(g[1:, 1:] - np.outer(g[1:, 0], free), pull[1:] - free * pull[0], l1, l2)
        start = pull[0] / g[0, 0] - free @ w if h[0, 0] > RCOND else at[0]
        new = np.append(start, w)
        part = way(at, new - at, 1.0)
        moved = np.abs(new - at).max()
        at = new if part == 1 else at + part * (new - at)
        if part == 1 and damping * moved <= 1e-5 * l1 and np.array_equal(np.sign(shrink(left(at))), signs):
            return at[1:], shrink(left(at)) / d, float(at[0])
        damping = max(damping / 10, least) if part > 0.5 else damping * 10
    raise ArithmeticError("the penalized fit did not settle")


class LeastSquares(Estimator, HasFeaturesCol, HasLabelCol, HasPredictionCol, DefaultParamsReadable,
                   DefaultParamsWritable):
    """Minimizes ``sum(r^2)/(2n) + l1*|w|_1 + (l2 + l2Total/n)*|w|^2/2`` with a free intercept.

    ``unitPrefix`` names the indicators of the category with the most members by the start of their
    feature names.
    """

    l1 = Param(Params._dummy(), "l1", "weight of the absolute coefficients", TypeConverters.toFloat)
    l2 = Param(Params._dummy(), "l2", "weight of the squared coefficients", TypeConverters.toFloat)
    l2Total = Param(Params._dummy(), "l2Total", "as l2, for the sum over all rows", TypeConverters.toFloat)
    unitPrefix = Param(Params._dummy(), "unitPrefix", "start of the names of the largest category's indicators",
                       TypeConverters.toString)

    @keyword_only
    def __init__(self, *, featuresCol="features", labelCol="value", predictionCol="prediction", l1=0.0, l2=0.0, l2Total=0.0,
                 unitPrefix=""):
        super().__init__()
        self._set(**self._input_kwargs)
        self._setDefault(l1=0.0, l2=0.0, l2Total=0.0, unitPrefix="")

    def _fit(self, df: DataFrame) -> "LeastSquaresModel":
        feats, label = self.getFeaturesCol(), self.getLabelCol()
        prefix = self.getOrDefault("unitPrefix")
        start, units = unit_range(df, feats, prefix) if prefix else (0, 0)
        if units:
            return self._fit_by_unit(df, start, units)
        rows = df.select(vector_to_array(F.col(feats)).alias("x"), F.col(label).cast("double").alias("y")) \
                 .filter(F.col("y").isNotNull())

        def partial(batches):
            total = None
            for pdf in batches:
                if len(pdf):
                    x = np.column_stack([np.ones(len(pdf)), np.stack(pdf["x"].to_numpy()), pdf["y"].to_numpy()])
                    total = x.T @ x if total is None else total + x.T @ x
            if total is not None:
                yield pd.DataFrame({"line": range(len(total)), "cells": list(total)})

        def add(lines: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame({"line": lines["line"][:1], "cells": [np.sum(lines["cells"].to_list(), axis=0)]})

        ship_package(df.sparkSession)
        lines = rows.mapInPandas(partial, LINES).groupBy("line").applyInPandas(add, LINES).collect()
        if not lines:
            raise ValueError("no rows with a label to fit")
        products = np.array([r["cells"] for r in sorted(lines, key=lambda r: r["line"])])
        n = products[0, 0]
        mean = products[0, 1:] / n
        spread = products[1:, 1:] / n - np.outer(mean, mean)
        w = solve_penalized(spread[:-1, :-1], spread[:-1, -1], self.getOrDefault("l1"),
                            self.getOrDefault("l2") + self.getOrDefault("l2Total") / n)
        return self._model(w, mean[-1] - mean[:-1] @ w)

    def _fit_by_unit(self, df: DataFrame, start: int, units: int) -> "LeastSquaresModel":
        ship_package(df.sparkSession)
        others = df.schema[self.getFeaturesCol()].metadata["ml_attr"]["num_attrs"] - units
        l1, l2, l2_total = (self.getOrDefault(name) for name in ("l1", "l2", "l2Total"))
        lines = unit_sums(df, self.getFeaturesCol(), self.getLabelCol(), start, units, others)
        if l1:
            found = lines.toArrow().sort_by("line")
            if not len(found):
                raise ValueError("no rows with a label to fit")
            line, width = found["line"].to_numpy(), others + 2
            cells = found["cells"].combine_chunks().flatten().to_numpy().reshape(-1, width)
            w, some, intercept = solve_l1_by_unit(cells[:width], cells[width:], l1, l2 + l2_total / cells[0, 0])
            of_unit = np.zeros(units)
            of_unit[line[width:] - width] = some
        else:
            lines = lines.persist()
            w, of_unit, intercept = solve_by_unit(lines, others, units, l2_total, l2)
            lines.unpersist()
        return self._model(np.concatenate([w[:start], of_unit, w[start:]]), intercept)

    def _model(self, w: np.ndarray, intercept: float) -> "LeastSquaresModel":
        model = LeastSquaresModel(featuresCol=self.getFeaturesCol(), labelCol=self.getLabelCol(),
                                  predictionCol=self.getPredictionCol())
        model._set(coefficientList=[float(b) for b in w], interceptValue=float(intercept))
        return model


class LeastSquaresModel(Model, HasFeaturesCol, HasLabelCol, HasPredictionCol, _HasCoefficients,
                        DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, *, featuresCol="features", labelCol="value", predictionCol="prediction"):
        super().__init__()
        self._set(**self._input_kwargs)

    @property
    def coefficients(self):
        from pyspark.ml.linalg import Vectors
        return Vectors.dense(self.getOrDefault("coefficientList"))

    @property
    def intercept(self) -> float:
        return self.getOrDefault("interceptValue")

    def _transform(self, df: DataFrame) -> DataFrame:
        parts = F.transform(self.parts(F.col(self.getFeaturesCol())), lambda p: p["part"])
        total = F.aggregate(parts, F.lit(0.0), lambda acc, v: acc + v)
        return df.withColumn(self.getPredictionCol(), total + F.lit(self.intercept))

    def parts(self, features: Column) -> Column:
        """Array of (slot, part): what each filled slot of a feature vector adds to the prediction."""
        # One literal whatever the number of coefficients.
        w = F.split(F.lit(",".join(map(repr, self.getOrDefault("coefficientList")))), ",").cast("array<double>")
        x = F.unwrap_udt(features)
        slots = F.coalesce(x["indices"], F.sequence(F.lit(0), F.size(x["values"]) - 1))
        return F.zip_with(slots, x["values"], lambda i, v: F.struct(i.alias("slot"), (F.get(w, i) * v).alias("part")))
