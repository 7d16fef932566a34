"""Backtests: predictions as of a past cutoff, alongside the actual outcomes.

Each is saved under its name with a `<name>_quality` report, in the `warehouse` folder if one is given.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ordermill.models import buyers, clusters, demand, recommendations, returns
from ordermill.models.assessment import save_with_metrics
from ordermill.operators import enrich, rfm
from ordermill.queries.common import (
    load_shop,
    get_output_warehouse,
    normalise_numeric_types,
)
from ordermill.sources.scratch import materialise

# Cutoffs are chosen so that each model's prediction horizon ends before the reporting date.
BUYER_CUTOFF = dt.date(2025, 9, 30)
DEMAND_CUTOFF = dt.date(2025, 11, 30)
RETURNS_SPLIT = dt.date(2025, 7, 1)


def _save_and_evaluate(
    name: str,
    predictions_df: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
    warehouse: str | None,
) -> DataFrame:
    with get_output_warehouse(
        predictions_df.sparkSession, warehouse
    ).change() as transaction:
        return normalise_numeric_types(
            save_with_metrics(transaction, name, predictions_df, evaluate)
        ).drop("is_fitted")


def churn_risk(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.date = BUYER_CUTOFF,
    warehouse: str | None = None,
) -> DataFrame:
    """Predict each buyer's probability of not ordering again within 90 days of the cutoff."""
    predictions_df = buyers.churn_risk(load_shop(spark, data_dir).orders, cutoff)
    return _save_and_evaluate(
        "churn_risk", predictions_df, buyers.evaluate_churn_risk, warehouse
    )


def customer_spend_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.date = BUYER_CUTOFF,
    warehouse: str | None = None,
) -> DataFrame:
    """Forecast each buyer's spend in the 90 days after the cutoff."""
    predictions_df = buyers.forecast_spend(
        enrich.orders_with_totals(load_shop(spark, data_dir)), cutoff
    )
    return _save_and_evaluate(
        "customer_spend_forecast",
        predictions_df,
        buyers.evaluate_spend_forecast,
        warehouse,
    )


def return_risk(
    spark: SparkSession,
    data_dir: str,
    split: dt.date = RETURNS_SPLIT,
    warehouse: str | None = None,
) -> DataFrame:
    """Predict the return probability of each order placed on or after the split date."""
    predictions_df = returns.return_risk(load_shop(spark, data_dir), split)
    return _save_and_evaluate(
        "return_risk", predictions_df, returns.evaluate_return_predictions, warehouse
    )


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.date = BUYER_CUTOFF,
    warehouse: str | None = None,
) -> DataFrame:
    """Recommend ten products to each buyer, excluding those they had bought by the cutoff."""
    shop = load_shop(spark, data_dir)
    evaluate = partial(recommendations.hit_rate, shop=shop, cutoff=cutoff)
    return _save_and_evaluate(
        "product_recommendations",
        recommendations.recommend(shop, cutoff),
        evaluate,
        warehouse,
    )


def category_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.date = DEMAND_CUTOFF,
    warehouse: str | None = None,
) -> DataFrame:
    """Forecast daily units per category for the four weeks after the cutoff."""
    forecast_df = demand.forecast_demand(load_shop(spark, data_dir), cutoff)
    return _save_and_evaluate(
        "category_demand_forecast",
        forecast_df,
        demand.evaluate_demand_forecast,
        warehouse,
    ).drop("recent_mean_units")


def rfm_clusters(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Fit five clusters on the RFM metrics, save them as `rfm_cluster_model`, and assign each buyer to a cluster."""
    rfm_df = materialise(rfm.rfm_base(load_shop(spark, data_dir)), "rfm-base")
    model_df = get_output_warehouse(spark, warehouse).replace(
        "rfm_cluster_model", clusters.fit_clusters(rfm_df)
    )
    clustered_df = clusters.assign_clusters(rfm_df, model_df)
    return normalise_numeric_types(
        clustered_df.select(
            "customer_id", "recency_days", "frequency", "monetary", "cluster_id"
        )
    )
