"""Feature preparation as saveable ``pyspark.ml`` stages: median and mode imputation, population scaling,
and the full encoding pipeline (numbers first, then one indicator per sorted category).

The fitted state of each stage (medians, modes, means, deviations) is a handful of numbers
per column kept in ``Param``s, so a saved pipeline reloads with its preprocessing and the
transforms are plain column expressions evaluated on the executors.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.operators.quantiles import quantile_rows
from panelspark.operators.transforms import apply_mixed_skew, fit_mixed_skew
from panelspark.spec import MODEL_CATEGORICAL, MODEL_NUMERIC

NUM_SUFFIX = "__num"
CAT_SUFFIX = "__cat"
SKEW_SUFFIX = "__skew"


class _HasStats(Params):
    centers = Param(Params._dummy(), "centers", "fitted centre per input column", TypeConverters.toList)
    scales = Param(Params._dummy(), "scales", "fitted scale per input column", TypeConverters.toList)
    standardize = Param(Params._dummy(), "standardize", "scale after imputing", TypeConverters.toBoolean)
    medians = Param(Params._dummy(), "medians", "fitted median per input column", TypeConverters.toList)


class NumericPreparer(Estimator, HasInputCols, _HasStats, DefaultParamsReadable, DefaultParamsWritable):
    """Median-impute numeric columns, then optionally scale to mean 0 and population variance 1.

    The median of an even count is the mean of the two middle values; a zero deviation
    becomes 1. Outputs ``<col>__num`` as double, leaving the inputs untouched.
    """

    @keyword_only
    def __init__(self, *, inputCols=None, standardize=True):
        super().__init__()
        self._setDefault(standardize=True)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "NumericPreparerModel":
        cols = self.getInputCols()
        med = {c: q[0] for c, q in quantile_rows(df, cols, (0.5,)).items()}
        imputed = [F.coalesce(F.col(c).cast("double"), F.lit(med[c])) if med[c] is not None
                   else F.col(c).cast("double") for c in cols]
        mom = df.agg(*[F.struct(F.avg(e), F.stddev_pop(e)).alias(c) for c, e in zip(cols, imputed)]).first()
        centers, scales = [], []
        for c in cols:
            mean, sd = mom[c][0], mom[c][1]
            centers.append(mean if mean is not None else 0.0)
            scales.append(1.0 if sd is None or sd == 0 else sd)
        model = NumericPreparerModel(inputCols=cols, medians=[med[c] for c in cols], centers=centers,
                                     scales=scales, standardize=self.getOrDefault("standardize"))
        return self._copyValues(model)


class NumericPreparerModel(Model, HasInputCols, _HasStats, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, *, inputCols=None, medians=None, centers=None, scales=None, standardize=True):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        out = {}
        std = self.getOrDefault("standardize")
        for c, m, mu, s in zip(self.getInputCols(), self.getOrDefault("medians"),
                               self.getOrDefault("centers"), self.getOrDefault("scales")):
            x = F.col(c).cast("double")
            if m is not None:
                x = F.coalesce(x, F.lit(float(m)))
            if std:
                x = (x - F.lit(float(mu))) / F.lit(float(s))
            out[c + NUM_SUFFIX] = x
        return df.withColumns(out)


class _HasSkewFit(Params):
    logColumns = Param(Params._dummy(), "logColumns", "columns that take ln(1 + x)", TypeConverters.toListString)
    powerColumns = Param(Params._dummy(), "powerColumns", "columns that take a Yeo-Johnson transform", TypeConverters.toListString)
    powers = Param(Params._dummy(), "powers", "exponent, mean and deviation per power column", TypeConverters.toList)


class SkewCorrector(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """The default skew correction as a pipeline stage; outputs ``<col>__skew``.

    Columns never below 0 in the fitted rows take ln(1 + x), the others a standardized Yeo-Johnson
    transform. In other rows, values for which the logarithm is undefined become NULL.
    """

    @keyword_only
    def __init__(self, *, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "SkewCorrectorModel":
        fitted = fit_mixed_skew(df, self.getInputCols())
        powers = fitted["yeo_johnson"]
        return self._copyValues(SkewCorrectorModel(
            inputCols=self.getInputCols(), logColumns=fitted["log1p"], powerColumns=list(powers),
            powers=[[p["lambda"], p["mean"], p["std"]] for p in powers.values()]))


class SkewCorrectorModel(Model, HasInputCols, _HasSkewFit, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, *, inputCols=None, logColumns=None, powerColumns=None, powers=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        named = dict(zip(self.getOrDefault("powerColumns"), self.getOrDefault("powers")))
        fitted = {"log1p": [c + SKEW_SUFFIX for c in self.getOrDefault("logColumns")],
                  "yeo_johnson": {c + SKEW_SUFFIX: dict(zip(("lambda", "mean", "std"), p)) for c, p in named.items()}}
        return apply_mixed_skew(df.withColumns({c + SKEW_SUFFIX: F.col(c) for c in self.getInputCols()}), fitted)


class _HasModes(Params):
    modes = Param(Params._dummy(), "modes", "fitted most frequent value per input column", TypeConverters.toList)


class ModeImputer(Estimator, HasInputCols, _HasModes, DefaultParamsReadable, DefaultParamsWritable):
    """Fill NULL categories with the most frequent value (ties to the smallest); outputs ``<col>__cat``."""

    @keyword_only
    def __init__(self, *, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "ModeImputerModel":
        cols = self.getInputCols()
        long = df.select(F.inline(F.array(*[F.struct(F.lit(i).alias("i"), F.col(c).cast("string").alias("v"))
                                            for i, c in enumerate(cols)])))
        counts = long.filter(F.col("v").isNotNull()).groupBy("i", "v").count()
        # Ties on count go to the smallest value: the minimum of (-count, value) per column.
        ranked = counts.groupBy("i").agg(F.min_by("v", F.struct(-F.col("count"), F.col("v"))).alias("mode"))
        found = {r["i"]: r["mode"] for r in ranked.collect()}
        model = ModeImputerModel(inputCols=cols, modes=[found.get(i) for i in range(len(cols))])
        return self._copyValues(model)


class ModeImputerModel(Model, HasInputCols, _HasModes, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, *, inputCols=None, modes=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        out = {}
        for c, m in zip(self.getInputCols(), self.getOrDefault("modes")):
            x = F.col(c).cast("string")
            out[c + CAT_SUFFIX] = F.coalesce(x, F.lit(m)) if m is not None else x
        return df.withColumns(out)


def encoding_stages(numeric=MODEL_NUMERIC, categorical=MODEL_CATEGORICAL, features_col: str = "features"):
    """Stages turning panel rows into a feature vector: imputed, standardized numbers in order, then for
    each categorical column one indicator per fitted category sorted ascending (unseen: all zeros)."""
    numeric, categorical = list(numeric), list(categorical)
    stages = [NumericPreparer(inputCols=numeric)]
    vec_cols = []
    if categorical:
        stages.append(ModeImputer(inputCols=categorical))
        idx = [c + "__idx" for c in categorical]
        vec_cols = [c + "__vec" for c in categorical]
        stages.append(StringIndexer(inputCols=[c + CAT_SUFFIX for c in categorical], outputCols=idx,
                                    stringOrderType="alphabetAsc", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCols=idx, outputCols=vec_cols, dropLast=True))
    stages.append(VectorAssembler(inputCols=[c + NUM_SUFFIX for c in numeric] + vec_cols,
                                  outputCol=features_col, handleInvalid="keep"))
    return stages


def encoding_pipeline(numeric=MODEL_NUMERIC, categorical=MODEL_CATEGORICAL) -> Pipeline:
    """The unfitted encoding stages as one pipeline."""
    return Pipeline(stages=encoding_stages(numeric, categorical))


def feature_names(pipeline_model, numeric=MODEL_NUMERIC, categorical=MODEL_CATEGORICAL) -> list[str]:
    """Names of the vector slots: numeric column names, then ``column=category`` per indicator."""
    names = list(numeric)
    for stage in pipeline_model.stages:
        if stage.__class__.__name__ == "StringIndexerModel":
            for col, labels in zip(categorical, stage.labelsArray):
                names += [f"{col}={lab}" for lab in labels]
    return names


def helper_columns(df: DataFrame) -> list[str]:
    """Intermediate columns the encoding stages add."""
    return [c for c in df.columns if c.endswith((NUM_SUFFIX, CAT_SUFFIX, SKEW_SUFFIX, "__idx", "__vec"))]
