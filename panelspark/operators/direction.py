"""Next-month direction: a seeded random-forest classifier on per-series return and trend features."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.operators.evaluation import time_split
from panelspark.spec import DEFAULT_SPEC, PanelSpec

DIRECTION_FEATURES = ("ret", "mean_3", "mean_12")


def direction_pipeline(trees: int = 100, seed: int = 42) -> Pipeline:
    """Assembler and seeded random-forest classifier over the direction features."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(DIRECTION_FEATURES), outputCol="features"),
        RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=trees, seed=seed),
    ])


def fit_direction_classifier(features: DataFrame, spec: PanelSpec = DEFAULT_SPEC, trees: int = 100,
                             seed: int = 42, test_fraction: float = 0.2):
    """Train on the first part of every series and measure accuracy on its last ``test_fraction``.

    Returns ``(model, report)`` where ``report`` has one row: trees, train and test sizes, accuracy.
    """
    labelled = features.filter(F.col("label").isNotNull())
    split = time_split(labelled, spec, "fraction", test_fraction).persist()
    model = direction_pipeline(trees, seed).fit(split.filter(F.col("split") == "train"))
    scored = model.transform(split.filter(F.col("split") == "test"))
    test = scored.agg(F.count(F.lit(1)).alias("n_test"),
                      F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"))
    n_train = split.filter(F.col("split") == "train").count()
    report = test.select(F.lit(trees).alias("trees"), F.lit(n_train).cast("bigint").alias("n_train"),
                         "n_test", "accuracy")
    return model, report


def latest_rows(features: DataFrame) -> DataFrame:
    """The feature row of each series' last month, known by its missing label.

    A series whose last month lacks a feature has none: an older month would answer another question.
    """
    return features.filter(F.col("label").isNull())


def predict_direction(model, features: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Whether each series rises in the month after its latest row, and the probability of a rise."""
    scored = model.transform(latest_rows(features))
    return scored.select(*spec.keys, spec.time, (F.col("prediction") == 1.0).alias("rise"),
                         vector_to_array(F.col("probability"))[1].alias("probability"))
