"""Linear and logistic regression, trained with MLlib and scored with native column expressions."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A small ridge penalty keeps coefficients finite when features are collinear or separate the classes perfectly.
RIDGE_PENALTY = 1e-4

# Round coefficients so the saved model does not depend on task completion order.
DECIMALS = 7

Features = Mapping[str, Column]


@dataclass(frozen=True)
class LinearModel:
    """Fitted coefficients, small enough to store in an edition's `notes` and score without a UDF."""

    intercept: float
    weights: Mapping[str, float]
    logistic: bool = False

    def predict(self, features: Features) -> Column:
        """Return the prediction expression. For a logistic model, this is a probability."""
        score = sum(
            (features[name] * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )
        return 1 / (1 + F.exp(-score)) if self.logistic else score


def fit(
    train_df: DataFrame, features: Features, label: Column, logistic: bool = False
) -> LinearModel:
    """Fit a model on the full training set in a few passes.

    Constant features are dropped. Returns an intercept-only model if the input is empty, all features are constant,
    or the label is constant.
    """
    columns = {**features, "label": label}
    numeric_df = train_df.select(
        *(column.cast("double").alias(name) for name, column in columns.items())
    )
    stats = numeric_df.agg(
        F.count("*").alias("examples"),
        F.sum("label").alias("label_sum"),
        *((F.min(name) < F.max(name)).alias(name) for name in columns),
    ).first()

    feature_cols = [name for name in features if stats[name]]
    if not feature_cols or not stats.label:
        row_count = stats.examples
        label_sum = stats.label_sum or 0.0
        intercept = (
            math.log((label_sum + 1) / (row_count - label_sum + 1))
            if logistic
            else label_sum / max(row_count, 1)
        )
        return LinearModel(round(intercept, DECIMALS), {}, logistic)

    assembled_df = VectorAssembler(
        inputCols=feature_cols, outputCol="features"
    ).transform(numeric_df)
    glm = GeneralizedLinearRegression(
        family="binomial" if logistic else "gaussian", regParam=RIDGE_PENALTY
    ).fit(assembled_df)
    weights = {
        name: round(float(weight), DECIMALS)
        for name, weight in zip(feature_cols, glm.coefficients, strict=True)
    }
    return LinearModel(round(glm.intercept, DECIMALS), weights, logistic)
