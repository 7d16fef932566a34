"""Approximate reports computed from sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators import enrich, rfm, sketches
from ordermill.queries.common import (
    load_shop,
    normalise_numeric_types,
    create_scratch_warehouse,
)


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save monthly buyer sketches and use them to estimate distinct buyers per month, quarter, year and overall."""
    sketches_df = sketches.monthly_buyer_sketches(load_shop(spark, data_dir).orders)
    return sketches.buyers_by_period(
        create_scratch_warehouse(spark).replace("monthly_buyer_sketches", sketches_df)
    )


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's exact RFM metrics, scored and segmented using approximate quintile boundaries."""
    scored_df = sketches.approx_scores(
        rfm.customer_totals(enrich.orders_with_totals(load_shop(spark, data_dir)))
    )
    metric_columns = ("recency_days", "frequency", "monetary")
    score_columns = ("r_score", "f_score", "m_score")
    return normalise_numeric_types(
        scored_df.select("customer_id", *metric_columns, *score_columns, "segment")
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of Completed order value by region and year."""
    return normalise_numeric_types(
        sketches.order_value_quantiles(load_shop(spark, data_dir))
    )


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that appear on at least 0.5% of order lines, with approximate counts."""
    return sketches.frequent_products(load_shop(spark, data_dir).lines)
