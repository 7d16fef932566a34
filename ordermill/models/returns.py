"""Predict an order's return risk from its discount, its product categories and the customer's return history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, log

from ordermill.functions.numbers import coalesce_zero, safe_divide
from ordermill.models.assessment import evaluate_probabilities
from ordermill.models.linear import fit_logistic_regression
from ordermill.operators import enrich
from ordermill.operators.frames import sum_with_skew_handling
from ordermill.sources.scratch import materialise, materialise_all
from ordermill.sources.shop import Shop

# Pseudo-counts for smoothing the customer, category and discount return rates towards the shop's overall rate.
CUSTOMER_PRIOR = 15
CATEGORY_PRIOR = 100
DISCOUNT_PRIOR = 100


def return_risk(shop: Shop, split_date: dt.date) -> DataFrame:
    """Predict the return probability of each Completed or Returned order dated on or after `split_date`.

    The result includes the actual outcome. The model is trained only on the outcomes of earlier orders.
    """
    features_df = materialise(_order_features(shop, split_date), "order-features")
    features = [col("discount"), col("basket"), col("customer")]
    model = fit_logistic_regression(
        features_df.filter("is_known"), col("returned"), features
    )
    probability = model.prediction.alias("return_probability")
    return features_df.filter(~col("is_known")).select(
        "order_id", "returned", model.flag(), probability
    )


def evaluate_return_predictions(predictions: DataFrame) -> DataFrame:
    return evaluate_probabilities(predictions, "return_probability", "returned")


def _order_features(shop: Shop, split_date: dt.date) -> DataFrame:
    """Target-encode each settled order's discount, categories and customer as the log odds of a return."""
    is_before_split = col("order_date") < split_date
    orders = enrich.filter_settled_orders(shop.orders).withColumns(
        {"is_known": is_before_split, "level": coalesce_zero("discount_pct")}
    )
    train_df = orders.filter("is_known")
    count_aggs = count("*").alias("cases"), count_if("returned").alias("returns")
    total_orders, total_returns = train_df.agg(*count_aggs).first()
    base_rate = (total_returns + 1) / (total_orders + 2)

    def smooth_rate(
        return_count: Column, sample_size: Column, prior_weight: int
    ) -> Column:
        return (coalesce_zero(return_count) + prior_weight * base_rate) / (
            coalesce_zero(sample_size) + prior_weight
        )

    by_product = (
        shop.lines.join(train_df, "order_id")
        .groupBy("product_id")
        .agg(*count_aggs)
        .join(shop.products, "product_id")
    )
    category_rate = smooth_rate(F.sum("returns"), F.sum("cases"), CATEGORY_PRIOR).alias(
        "rate"
    )
    discount_rate = smooth_rate(count_if("returned"), count("*"), DISCOUNT_PRIOR).alias(
        "discount_rate"
    )
    by_customer, by_category, by_discount = materialise_all(
        customer_returns=train_df.groupBy("customer_id").agg(*count_aggs),
        category_returns=by_product.groupBy("category").agg(category_rate),
        discount_returns=train_df.groupBy("level").agg(discount_rate),
    )
    product_rates = shop.products.join(by_category, "category").select(
        "product_id", "rate"
    )
    line_rates = shop.lines.join(product_rates, "product_id").select(
        "order_id", "rate", lit(1).alias("lines")
    )
    basket_rate = safe_divide("rate", "lines").alias("basket_rate")
    baskets = sum_with_skew_handling(line_rates, shop.lines, "order_id").select(
        "order_id", basket_rate
    )

    # Leave-one-out encoding: exclude each training order from its own customer's rate to prevent target leakage.
    excluded_orders = col("is_known").cast("int")
    excluded_returns = (col("is_known") & col("returned")).cast("int")
    customer_rate = smooth_rate(
        col("returns") - excluded_returns,
        col("cases") - excluded_orders,
        CUSTOMER_PRIOR,
    )
    return (
        orders.join(baskets, "order_id", "left")
        .join(by_customer, "customer_id", "left")
        .join(by_discount, "level", "left")
        .select(
            "order_id",
            "returned",
            "is_known",
            _log_odds(coalesce("discount_rate", lit(base_rate))).alias("discount"),
            _log_odds(coalesce("basket_rate", lit(base_rate))).alias("basket"),
            _log_odds(customer_rate).alias("customer"),
        )
    )


def _log_odds(rate: Column) -> Column:
    return log(rate / (1 - rate))
