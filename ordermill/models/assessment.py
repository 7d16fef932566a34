"""Evaluate predictions against actual outcomes and save them with their metrics."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_and, col, count, count_if, rint, var_pop

from ordermill.functions.numbers import safe_divide
from ordermill.sources.warehouse import Transaction

log = logging.getLogger(__name__)


def roc_area(predictions: DataFrame, score: Column, label_col: str) -> Column:
    """Return the ROC AUC as a scalar subquery, which is null unless both classes are present.

    Labels are counted per score before ranking, so `score` should have bounded cardinality.
    """
    score_counts = predictions.groupBy(score.alias("score")).agg(
        count_if(label_col).cast("double").alias("hits"),
        count_if(~col(label_col)).cast("double").alias("misses"),
    )
    negatives_below = F.sum("misses").over(Window.orderBy("score")) - col("misses") / 2
    pair_counts = score_counts.withColumn("won", col("hits") * negatives_below)
    return pair_counts.agg(
        safe_divide(F.sum("won"), F.sum("hits") * F.sum("misses"))
    ).scalar()


def evaluate_probabilities(
    predictions: DataFrame, probability_col: str, label_col: str
) -> DataFrame:
    """Return one row of binary classification metrics: calibration, Brier score and ROC AUC (scores to 4 decimals)."""
    label = col(label_col).cast("double")
    return predictions.agg(
        count("*").alias("rows"),
        bool_and("is_fitted").alias("is_fitted"),
        avg(label).alias("actual_rate"),
        avg(probability_col).alias("predicted_rate"),
        avg((col(probability_col) - label) ** 2).alias("squared_error"),
        var_pop(label).alias("constant_squared_error"),
    ).withColumn(
        "roc_area",
        roc_area(predictions, rint(col(probability_col) * 10_000), label_col),
    )


def save_with_metrics(
    transaction: Transaction,
    name: str,
    predictions: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Save predictions as `name`, save and log their metrics row as `<name>_quality`, and return the predictions."""
    saved_predictions = transaction.replace(name, predictions)
    metrics = transaction.replace(f"{name}_quality", evaluate(saved_predictions))
    if log.isEnabledFor(logging.INFO):
        log.info("Quality of %s: %s", name, metrics.first().asDict())
    return saved_predictions
