"""Daily demand forecast per category: the category's recent level times the shop's day-of-week seasonality.

Both components are medians, so one bulk order does not inflate the forecast for weeks. Each group is one daily series.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    explode,
    greatest,
    lit,
    median,
    sequence,
    weekday,
    when,
)

from ordermill.functions.numbers import coalesce_zero, safe_divide
from ordermill.operators import enrich
from ordermill.sources.scratch import materialise
from ordermill.sources.shop import Shop

HORIZON_DAYS = 28
LEVEL_WINDOW_DAYS = 28
SEASONALITY_WINDOW_DAYS = 182


def forecast_demand(
    shop: Shop, cutoff: dt.date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return forecast and actual units for each day after `cutoff` and each category with sales by that date.

    `recent_mean_units` is the baseline forecast: the category's daily mean over the last `LEVEL_WINDOW_DAYS`.
    """
    daily_units = _daily_units(shop, cutoff, horizon_days)
    seasonality = (
        daily_units.filter(col("ahead") <= 0)
        .groupBy("day", "weekday")
        .agg(F.sum("units").alias("units"))
        .groupBy("weekday")
        .agg(greatest(median("units"), lit(0)).alias("typical"))
    )
    is_recent = col("ahead").between(1 - LEVEL_WINDOW_DAYS, 0)
    category_window = Window.partitionBy("category")
    level = median(when(is_recent, safe_divide("units", "typical"))).over(
        category_window
    )
    recent_mean = (
        coalesce_zero(F.sum(when(is_recent, col("units"))).over(category_window))
        / LEVEL_WINDOW_DAYS
    )
    return (
        daily_units.join(seasonality, "weekday", "left")
        .withColumns(
            {"forecast": level * col("typical"), "recent_mean_units": recent_mean}
        )
        .filter(col("ahead") > 0)
        .select(
            "category",
            col("day").alias("forecast_date"),
            col("units").alias("actual_units"),
            greatest(coalesce("forecast", "recent_mean_units"), lit(0.0)).alias(
                "forecast_units"
            ),
            "recent_mean_units",
        )
    )


def _daily_units(shop: Shop, cutoff: dt.date, horizon_days: int) -> DataFrame:
    """Return zero-filled daily units per category through the end of the horizon.

    Each series starts at the category's first sale, with a maximum lookback of `SEASONALITY_WINDOW_DAYS`.
    """
    start_date = cutoff - dt.timedelta(days=SEASONALITY_WINDOW_DAYS - 1)
    end_date = cutoff + dt.timedelta(days=horizon_days)
    daily_sales = materialise(
        enrich.completed_lines(shop)
        .filter(col("order_date") <= end_date)
        .join(shop.products, "product_id")
        .groupBy("category", col("order_date").alias("day"))
        .agg(F.sum("quantity").alias("units")),
        "daily-units",
    )
    date_spine = (
        daily_sales.filter(col("day") <= cutoff)
        .groupBy("category")
        .agg(greatest(F.min("day"), lit(start_date)).alias("start"))
        .select("category", explode(sequence("start", lit(end_date))).alias("day"))
    )
    return date_spine.join(daily_sales, ["category", "day"], "left").withColumns(
        {
            "units": coalesce_zero("units"),
            "weekday": weekday("day"),
            "ahead": datediff("day", lit(cutoff)),
        }
    )


def evaluate_demand_forecast(forecast: DataFrame) -> DataFrame:
    """Compute the total absolute error of `forecast_demand` and of the recent-mean baseline."""
    return forecast.agg(
        F.sum("actual_units").alias("actual_units"),
        F.sum(F.abs(col("forecast_units") - col("actual_units"))).alias(
            "absolute_error"
        ),
        F.sum(F.abs(col("recent_mean_units") - col("actual_units"))).alias(
            "recent_mean_absolute_error"
        ),
    )
