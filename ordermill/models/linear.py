"""Generalised linear models that are fitted by Spark ML and applied as plain column expressions.

Each coefficient has a standard normal prior (L2 regularisation), so shrinkage weakens as the training set grows.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, exp, lit, log

from ordermill.functions.numbers import sum_or_zero
from ordermill.sources.scratch import materialise


class FittedModel(NamedTuple):
    """A prediction expression that can be applied to any DataFrame with the feature columns.

    Fitting is skipped only when an outcome is absent from the training data. The prediction then falls back to the
    smoothed base rate, and `is_fitted` is false.
    """

    prediction: Column
    is_fitted: bool

    def flag(self) -> Column:
        """Return the `is_fitted` column, used by metrics to report whether predictions came from a fitted model."""
        return lit(self.is_fitted).alias("is_fitted")


def fit_logistic_regression(
    train_df: DataFrame, label: Column, features: Sequence[Column]
) -> FittedModel:
    """Fit a logistic regression for the probability that `label` is true."""
    examples = _prepare_training_data(train_df, label, features, lit(0.0))
    positives, negatives = examples.agg(
        count_if(col("label") == 1), count_if(col("label") == 0)
    ).first()
    if not positives or not negatives:
        return FittedModel(lit((positives + 1) / (positives + negatives + 2)), False)
    log_odds = _fit_linear_predictor(
        examples,
        features,
        "binomial",
        information=positives * negatives / (positives + negatives),
    )
    return FittedModel(1 / (1 + exp(-log_odds)), True)


def fit_poisson_regression(
    train_df: DataFrame, count: Column, features: Sequence[Column], exposure: Column
) -> FittedModel:
    """Fit a Poisson regression for the expected `count` as a multiple of `exposure`, which must be positive."""
    examples = _prepare_training_data(train_df, count, features, log(exposure))
    total_events, total_exposure = examples.agg(
        sum_or_zero("label"), sum_or_zero(exp("offset"))
    ).first()
    if not total_events:
        return FittedModel(exposure / (total_exposure + 1), False)
    return FittedModel(
        exposure
        * exp(
            _fit_linear_predictor(
                examples, features, "poisson", information=total_events
            )
        ),
        True,
    )


def _prepare_training_data(
    train_df: DataFrame, label: Column, features: Sequence[Column], offset: Column
) -> DataFrame:
    columns = {"label": label, "offset": offset} | {
        f"x{index}": feature for index, feature in enumerate(features)
    }
    double_cols = (value.cast("double").alias(name) for name, value in columns.items())
    return materialise(train_df.select(*double_cols), "examples")


def _fit_linear_predictor(
    examples: DataFrame, features: Sequence[Column], family: str, information: float
) -> Column:
    """Fit a GLM in a few passes of iteratively reweighted least squares and return its linear predictor.

    Spark divides the loss by approximately `information`, so the regularisation term is scaled to match.
    """
    feature_cols = examples.drop("label", "offset").columns
    vectors = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        examples
    )
    estimator = GeneralizedLinearRegression(
        family=family, offsetCol="offset", regParam=1 / information, tol=1e-3
    )
    model = estimator.fit(vectors)
    terms = (
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return sum(terms, lit(model.intercept))
