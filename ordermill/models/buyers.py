"""Per-buyer churn and spend predictions for the horizon after a cutoff date.

Both models are trained on a snapshot taken one horizon earlier, so all labels are known by the cutoff. With less than
two horizons of history, the snapshot is taken at the midpoint and predictions are extrapolated to the full horizon.
"""

from __future__ import annotations

import datetime as dt
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    col,
    count,
    count_if,
    covar_pop,
    datediff,
    explode,
    greatest,
    lit,
    log1p,
    stddev_pop,
    when,
)

from ordermill.functions.numbers import safe_divide, sum_or_zero
from ordermill.models.assessment import evaluate_probabilities, roc_area
from ordermill.models.linear import fit_poisson_regression, fit_logistic_regression
from ordermill.operators import enrich
from ordermill.sources.scratch import materialise

HORIZON_DAYS = 90
SHORT_HALF_LIFE_DAYS = 45
LONG_HALF_LIFE_DAYS = 180
# Smooth a new buyer's order rate over at least this many days, so one order yesterday does not imply one order a day.
SETTLING_DAYS = 60
# Prior weight, in orders, for shrinking a buyer's average order value towards the shop average.
PRIOR_ORDERS = 3


def _build_buyer_histories(
    orders: DataFrame, cutoff: dt.date, horizon_days: int, *extra_aggs: Column
) -> tuple[DataFrame, DataFrame]:
    """Compute per-buyer features and `days_ahead` outcomes as of the training date and the cutoff, in one pass.

    `extra_aggs` are additional aggregates. They may use an order's `age` in days, which is negative after the snapshot.
    """
    completed_orders = enrich.completed(orders)
    history_days = (
        completed_orders.agg(F.max(datediff(lit(cutoff), "order_date"))).first()[0] or 0
    )
    training_horizon_days = max(1, min(horizon_days, history_days // 2))
    snapshot_dates = [cutoff - dt.timedelta(days=training_horizon_days), cutoff]
    age = col("age")
    is_past = age >= 0
    histories = materialise(
        completed_orders.withColumn("seen_on", explode(lit(snapshot_dates)))
        .withColumn(
            "days_ahead",
            when(col("seen_on") == cutoff, horizon_days).otherwise(
                training_horizon_days
            ),
        )
        .withColumn("age", datediff("seen_on", "order_date"))
        .filter(age >= -col("days_ahead"))
        .groupBy("seen_on", "days_ahead", "customer_id")
        .agg(
            F.min(when(is_past, age)).alias("recency_days"),
            F.max(age).alias("tenure_days"),
            count_if(is_past).alias("orders"),
            F.sum(when(is_past, 0.5 ** (age / SHORT_HALF_LIFE_DAYS))).alias(
                "recent_orders"
            ),
            F.sum(when(is_past, 0.5 ** (age / LONG_HALF_LIFE_DAYS))).alias(
                "faded_orders"
            ),
            count_if(~is_past).alias("next_orders"),
            *extra_aggs,
        )
        .filter(col("orders") > 0),
        "buyer-histories",
    )
    train_df, scoring_df = (
        histories.filter(col("seen_on") == day) for day in snapshot_dates
    )
    return train_df, scoring_df.withColumn(
        "stretch", lit(horizon_days / training_horizon_days)
    )


def _log_missed_orders() -> Column:
    """Return log1p of the orders expected since the buyer's last order, given their order rate while active."""
    active_days = col("tenure_days") - col("recency_days") + SETTLING_DAYS
    return log1p(col("orders") / active_days * col("recency_days"))


def churn_risk(
    orders: DataFrame, cutoff: dt.date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Predict each buyer's probability of not ordering within the horizon after `cutoff`, with the actual outcome."""
    train_df, scoring_df = _build_buyer_histories(orders, cutoff, horizon_days)
    churned = col("next_orders") == 0
    feature_cols = (
        "recency_days",
        "tenure_days",
        "orders",
        "recent_orders",
        "faded_orders",
    )
    model = fit_logistic_regression(
        train_df, churned, [*map(log1p, feature_cols), _log_missed_orders()]
    )
    probability = (model.prediction ** col("stretch")).alias("churn_probability")
    return scoring_df.select(
        "customer_id",
        "recency_days",
        churned.alias("churned"),
        model.flag(),
        probability,
    )


def evaluate_churn_risk(predictions: DataFrame) -> DataFrame:
    """Compute metrics for `churn_risk`, including the ROC AUC of a recency-only baseline."""
    metrics = evaluate_probabilities(predictions, "churn_probability", "churned")
    return metrics.withColumn(
        "recency_roc_area", roc_area(predictions, col("recency_days"), "churned")
    )


def forecast_spend(
    orders: DataFrame, cutoff: dt.date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast each buyer's spend over the horizon after `cutoff` as expected orders times order value, with actuals.

    The model only rescales each buyer's recent order rate, so it works for both guest accounts and individual buyers.
    """
    past_spend = sum_or_zero(when(col("age") >= 0, col("order_revenue"))).alias(
        "past_spend"
    )
    actual_spend = sum_or_zero(when(col("age") < 0, col("order_revenue"))).alias(
        "actual_spend"
    )
    train_df, scoring_df = _build_buyer_histories(
        orders, cutoff, horizon_days, past_spend, actual_spend
    )
    half_lives = (col("tenure_days") + SETTLING_DAYS) / LONG_HALF_LIFE_DAYS
    decayed_days = (1 - 0.5**half_lives) * LONG_HALF_LIFE_DAYS / log(2)
    baseline_orders = greatest(
        col("faded_orders") / decayed_days * col("days_ahead"), lit(1e-6)
    )
    features = [
        _log_missed_orders(),
        1 / col("orders"),
        log1p(col("recency_days") / 365),
    ]
    model = fit_poisson_regression(
        train_df, col("next_orders"), features, baseline_orders
    )

    spend = greatest(col("past_spend").cast("double"), lit(0.0))
    prior_order_value = scoring_df.agg(avg(spend / col("orders"))).scalar()
    order_value = (spend + PRIOR_ORDERS * prior_order_value) / (
        col("orders") + PRIOR_ORDERS
    )
    predicted_spend = (model.prediction * order_value).alias("predicted_spend")
    return scoring_df.select(
        "customer_id", "past_spend", "actual_spend", model.flag(), predicted_spend
    )


def evaluate_spend_forecast(predictions: DataFrame) -> DataFrame:
    """Compute metrics for `forecast_spend`: the overall predicted-to-actual ratio, per-buyer MAE and correlations."""

    def log_correlation_with_actual(spend_col: str) -> Column:
        predicted, actual = (
            log1p(greatest(name, lit(0))) for name in (spend_col, "actual_spend")
        )
        return safe_divide(
            covar_pop(predicted, actual), stddev_pop(predicted) * stddev_pop(actual)
        )

    return predictions.agg(
        count("*").alias("rows"),
        bool_and("is_fitted").alias("is_fitted"),
        safe_divide(F.sum("predicted_spend"), F.sum("actual_spend")).alias(
            "predicted_to_actual"
        ),
        avg(F.abs(col("predicted_spend") - col("actual_spend"))).alias(
            "mean_absolute_error"
        ),
        log_correlation_with_actual("predicted_spend").alias("log_correlation"),
        log_correlation_with_actual("past_spend").alias("past_spend_log_correlation"),
    )
