"""Datasets for the dashboard's charts and KPI cards, mostly derived from marts and analyses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bround,
    col,
    concat,
    count,
    dense_rank,
    desc,
    format_number,
    lit,
    when,
)

from ordermill.functions.dates import parse_month_label, calendar_months_between
from ordermill.functions.numbers import (
    divide_half_even,
    coalesce_zero,
    percent,
    safe_divide,
    round_half_even,
    sum_or_zero,
)
from ordermill.operators import enrich
from ordermill.schema import MONEY_TOTAL
from ordermill.sources.shop import Shop


def _latest_months(monthly: DataFrame, months: int, *measures: str) -> DataFrame:
    latest = monthly.orderBy(desc("year_month")).limit(months)
    return latest.select(
        parse_month_label("year_month").alias("period"), *measures
    ).orderBy("period")


def _percent_of_total(count_col: str) -> Column:
    """Return each row's percentage of the column total. Intended for small tables with one row per label."""
    return round_half_even(
        percent(count_col, F.sum(count_col).over(Window.partitionBy())), 1
    ).alias("share_pct")


def revenue_trend(monthly: DataFrame, months: int = 24) -> DataFrame:
    """Return revenue and profit for the latest months with sales, oldest first."""
    return _latest_months(monthly, months, "revenue", "profit")


def aov_trend(monthly: DataFrame, months: int = 24) -> DataFrame:
    """Return the average order value for the latest months with sales, oldest first."""
    return _latest_months(monthly, months, "avg_order_value")


def top_products(
    ranked: DataFrame, top_n: int = 10, highlight_category: str = "Electronics"
) -> DataFrame:
    """Return the first `top_n` rows of `top_products_by_revenue` by ascending revenue, highlighting one category."""
    highlighted = (col("category") == highlight_category).alias("highlighted")
    return (
        ranked.limit(top_n)
        .select("product", "category", "revenue", highlighted)
        .orderBy("revenue")
    )


def category_margin(by_category: DataFrame) -> DataFrame:
    """Add each category's profit margin to `revenue_by_category`."""
    margin = round_half_even(percent("profit", "revenue"), 1)
    return by_category.withColumn("margin_pct", margin).orderBy(
        desc("revenue"), "category"
    )


def segment_share(distribution: DataFrame) -> DataFrame:
    """Return each segment of `customer_segment_distribution` with its share of buyers, largest first."""
    shares = distribution.select(
        "segment", "customers", _percent_of_total("customers"), "avg_spend"
    )
    return shares.orderBy(desc("customers"), "segment")


def cohort_matrix(cohort_counts: DataFrame, periods: int = 7) -> DataFrame:
    """Pivot `monthly_cohort_retention` on its first `periods` calendar months, as percentages of the first month.

    Columns `m0`, `m1`, ... are the same calendar months in every row, so a cohort with no purchases in the first month
    has only nulls. `retention_by_age` aligns cohorts by age instead.
    """

    def customers_in_month(index: int) -> Column:
        return F.max(when(col("column") == index, col("customers")))

    return (
        cohort_counts.withColumn(
            "column", dense_rank().over(Window.orderBy("order_month")) - 1
        )
        .groupBy("cohort_month")
        .agg(
            *(
                round_half_even(
                    percent(customers_in_month(index), customers_in_month(0)), 1
                ).alias(f"m{index}")
                for index in range(periods)
            )
        )
    )


def retention_by_age(cohort_counts: DataFrame, periods: int = 7) -> DataFrame:
    """Return buyers in each month since signup, as a percentage of the cohort's buyers in its signup month."""
    age = calendar_months_between(
        parse_month_label("cohort_month"), parse_month_label("order_month")
    )
    initial_buyers = F.max(when(col("month_index") == 0, col("customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return (
        cohort_counts.select("cohort_month", age.alias("month_index"), "customers")
        .filter(col("month_index").between(0, periods - 1))
        .withColumn(
            "retention_pct", round_half_even(percent("customers", initial_buyers), 1)
        )
    )


def status_order_counts(shop: Shop) -> DataFrame:
    """Return the count and value of orders with lines, per status. `order_status_breakdown` counts lines instead."""
    return (
        shop.orders.join(
            enrich.order_revenue(shop.lines, enrich.unbucketed_lines(shop)), "order_id"
        )
        .groupBy("status")
        .agg(count("*").alias("orders"), F.sum("order_revenue").alias("gross_value"))
        .orderBy(desc("orders"), "status")
    )


def payment_order_share(shop: Shop) -> DataFrame:
    """Return the count, revenue and share of completed orders with lines, per payment method.

    `payment_method_share` counts lines instead.
    """
    return (
        enrich.completed_sales(shop)
        .groupBy("payment_method")
        .agg(count("*").alias("orders"), F.sum("order_revenue").alias("revenue"))
        .select("*", _percent_of_total("orders"))
        .orderBy(desc("orders"), asc_nulls_last("payment_method"))
    )


def _kpi_totals(monthly: DataFrame, buyers: DataFrame, weighted: bool) -> DataFrame:
    """Compute the exact totals for the KPIs. Average order value is `value_sum` / `value_count`."""
    monthly_aov = col("avg_order_value").cast(MONEY_TOTAL)
    return monthly.agg(
        sum_or_zero("revenue").alias("total_revenue"),
        sum_or_zero("profit").alias("total_profit"),
        sum_or_zero("orders").alias("total_orders"),
        F.sum("revenue" if weighted else monthly_aov).alias("value_sum"),
        (F.sum("orders") if weighted else count(monthly_aov)).alias("value_count"),
    ).withColumn("unique_customers", buyers.groupBy().count().scalar())


def kpi_summary(
    monthly: DataFrame, buyers: DataFrame, weighted: bool = False
) -> DataFrame:
    """Return the six KPIs in one row, computed from the monthly mart and any table with one row per buyer.

    Average order value is the unweighted mean of the monthly averages, so every month counts equally regardless of
    order volume. With `weighted`, it is total revenue divided by total orders.
    """
    return _kpi_totals(monthly, buyers, weighted).select(
        "total_revenue",
        "total_profit",
        coalesce_zero(percent("total_profit", "total_revenue")).alias(
            "gross_margin_pct"
        ),
        "total_orders",
        "unique_customers",
        safe_divide("value_sum", "value_count").alias("avg_order_value"),
    )


def kpi_cards(
    monthly: DataFrame, buyers: DataFrame, weighted: bool = False
) -> DataFrame:
    """Format the `kpi_summary` metrics as (label, value) display text, rounded half to even from the exact values."""

    def format_dollars(amount: Column | str, scale: int) -> Column:
        return concat(lit("$"), format_number(bround(amount, scale), scale))

    margin = coalesce_zero(
        divide_half_even(col("total_profit") * 100, col("total_revenue"), 1)
    )
    cards = {
        "Total Revenue": format_dollars("total_revenue", 0),
        "Total Profit": format_dollars("total_profit", 0),
        "Gross Margin": concat(margin.cast("string"), lit("%")),
        "Total Orders": format_number("total_orders", 0),
        "Unique Customers": format_number("unique_customers", 0),
        "Avg Order Value": format_dollars(
            divide_half_even(col("value_sum"), col("value_count"), 2), 2
        ),
    }
    formatted = _kpi_totals(monthly, buyers, weighted).select(
        *(text.alias(label) for label, text in cards.items())
    )
    return formatted.unpivot([], list(cards), "label", "value")
