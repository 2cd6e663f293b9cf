"""Regression candidates as ``pyspark.ml`` pipelines: encoding stages followed by one regressor.

The linear ones minimize these objectives over residuals r, exactly and with a free intercept:

- ridge: ``sum(r^2) + alpha * |w|^2``;
- lasso: ``sum(r^2) / (2n) + alpha * |w|_1``;
- elastic net: ``sum(r^2) / (2n) + alpha*rho*|w|_1 + alpha*(1-rho)/2*|w|^2``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.operators.least_squares import LeastSquares
from panelspark.operators.preprocess import encoding_stages, feature_names, helper_columns
from panelspark.operators.trees import RegressionTrees
from panelspark.spec import MODEL_CATEGORICAL, MODEL_NUMERIC, TARGET

# Trees end at this depth when it is "unlimited" (0 or None).
MAX_TREE_DEPTH = 30
# Forest depth when none is given: deep enough for monthly panels, with one pass over the rows per level.
DEFAULT_FOREST_DEPTH = 8
# Indicators of the reporting unit, the one category that grows with the data.
UNIT_FEATURES = "geo__vec_"


@dataclass(frozen=True)
class Candidate:
    """A model family and its settings, as evaluated and refitted."""

    name: str
    params: dict = field(default_factory=dict)

    def settings(self) -> str:
        return ",".join(f"{k}={v}" for k, v in sorted(self.params.items()))


def default_candidates(trees: int = 300) -> list[Candidate]:
    """The five candidates compared by model selection."""
    return [
        Candidate("ridge", {"alpha": 1.0}),
        Candidate("lasso", {"alpha": 0.001}),
        Candidate("elastic_net", {"alpha": 0.001, "l1_ratio": 0.5}),
        Candidate("random_forest", {"trees": trees, "depth": DEFAULT_FOREST_DEPTH, "max_features": "sqrt",
                                    "seed": 42}),
        Candidate("gradient_boosting", {"trees": trees, "rate": 0.1, "depth": 3, "max_features": "all",
                                        "seed": 42}),
    ]


def regressor(candidate: Candidate, label: str = TARGET):
    """The unfitted regressor of a candidate."""
    p = candidate.params
    common = {"featuresCol": "features", "labelCol": label, "predictionCol": "prediction"}
    if candidate.name == "linear":
        return LeastSquares(unitPrefix=UNIT_FEATURES, **common)
    if candidate.name == "ridge":
        return LeastSquares(l2Total=p.get("alpha", 1.0), unitPrefix=UNIT_FEATURES, **common)
    if candidate.name == "lasso":
        return LeastSquares(l1=p.get("alpha", 0.001), unitPrefix=UNIT_FEATURES, **common)
    if candidate.name == "elastic_net":
        a, rho = p.get("alpha", 0.001), p.get("l1_ratio", 0.5)
        return LeastSquares(l1=a * rho, l2=a * (1 - rho), unitPrefix=UNIT_FEATURES, **common)
    if candidate.name == "random_forest":
        depth = p.get("depth", DEFAULT_FOREST_DEPTH)
        return RegressionTrees(trees=p.get("trees", 200), depth=MAX_TREE_DEPTH if not depth else min(depth, MAX_TREE_DEPTH),
                               maxFeatures=p.get("max_features", "sqrt"), seed=p.get("seed", 42), **common)
    if candidate.name == "gradient_boosting":
        depth = p.get("depth", 3)
        return RegressionTrees(trees=p.get("trees", 200), rate=p.get("rate", 0.1), depth=max(depth, 1),
                               maxFeatures=p.get("max_features", "all"), seed=p.get("seed", 42), **common)
    raise ValueError(f"unknown model {candidate.name}")


def fit_model(rows: DataFrame, candidate: Candidate, numeric=MODEL_NUMERIC, categorical=MODEL_CATEGORICAL,
              label: str = TARGET) -> PipelineModel:
    """Fit encoding and regressor on ``rows`` (rows with a NULL label are dropped first)."""
    rows = rows.filter(F.col(label).isNotNull())
    pipeline = Pipeline(stages=encoding_stages(numeric, categorical) + [regressor(candidate, label)])
    return pipeline.fit(rows)


def fit_prepared(prep_model: PipelineModel, encoded: DataFrame, candidate: Candidate,
                 label: str = TARGET) -> PipelineModel:
    """Fit only the regressor on rows already encoded by ``prep_model``; returns the joint pipeline."""
    reg = regressor(candidate, label).fit(encoded)
    return PipelineModel(stages=[*prep_model.stages, reg])


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``prediction`` and keep every input column."""
    out = model.transform(df)
    return out.drop(*helper_columns(out), "features")


def coefficient_ranking(model: PipelineModel, k: int = 40, numeric=MODEL_NUMERIC,
                        categorical=MODEL_CATEGORICAL):
    """Named coefficients (linear) or importances (trees), largest first; ties by name."""
    names = feature_names(model, numeric, categorical)
    last = model.stages[-1]
    if hasattr(last, "coefficients"):
        values = last.coefficients.toArray().tolist()
    else:
        values = last.featureImportances.toArray().tolist()
    rows = sorted(zip(names, values), key=lambda t: (-abs(t[1]), t[0]))[:k]
    return [(name, float(v), float(abs(v)), i + 1) for i, (name, v) in enumerate(rows)]
