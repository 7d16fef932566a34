"""Enrich lines and orders with products, totals and customers. These are the base datasets for every report.

Lines are aggregated to one row per order before being joined to orders, so bulk orders do not skew the join. There are
no broadcast hints, because the customer and product tables grow with the shop. Spark broadcasts them while they are
small, and otherwise splits skewed partitions, such as those of a best seller or a guest account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, datediff, lit, month, year

from ordermill.functions.dates import month_label
from ordermill.functions.numbers import coalesce_zero, percent, round_half_even
from ordermill.operators.frames import (
    repartition_by_row_count,
    sum_with_skew_handling,
    sum_by_keys,
)
from ordermill.schema import COMPLETED, LINES, MART_SCHEMAS, RETURNED
from ordermill.sources.shop import Shop


def completed(orders: DataFrame) -> DataFrame:
    """Return the orders that count as sales. The status must match exactly, including case and whitespace."""
    return orders.filter(col("status") == COMPLETED)


def filter_settled_orders(orders: DataFrame) -> DataFrame:
    """Filter to completed or returned orders and add a `returned` flag."""
    return orders.filter(col("status").isin(COMPLETED, RETURNED)).withColumn(
        "returned", col("status") == RETURNED
    )


def _with_costs(lines: DataFrame, products: DataFrame, how: str) -> DataFrame:
    cost = col("cost_price") * col("quantity")
    return lines.join(
        products.select("product_id", "name", "category", "cost_price"),
        "product_id",
        how,
    ).withColumns({"cost_total": cost, "gross_profit": col("line_total") - cost})


def items_enriched(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add product name, category, cost, profit and margin to every line. These are null for unknown products."""
    return (
        _with_costs(lines.select(*LINES.columns), products, "left")
        .withColumn(
            "margin_pct", round_half_even(percent("gross_profit", "line_total"), 2)
        )
        .select(*MART_SCHEMAS["items_enriched"].names)
    )


def _sum_per_order(
    lines: DataFrame, source: DataFrame | None, **measures: str
) -> DataFrame:
    """Sum `column` per order as `name` for each `name=column` keyword, followed by the line count `n_line_items`."""
    measure_cols = (col(column).alias(name) for name, column in measures.items())
    line_measures = lines.select(
        "order_id", *measure_cols, lit(1).alias("n_line_items")
    )
    return (
        sum_by_keys(line_measures, "order_id")
        if source is None
        else sum_with_skew_handling(line_measures, source, "order_id", keep_null=True)
    )


def unbucketed_lines(shop: Shop) -> DataFrame | None:
    """Return the shop's lines as the `source` for order totals, or None if they are already bucketed by order id."""
    return None if shop.bucket_keys(LINES.name) == ["order_id"] else shop.lines


def order_totals(items: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Aggregate enriched lines to revenue, cost, profit, units and lines per order. Unknown products add revenue only.

    If `source`, the table the lines come from, is given, totals are computed in partitions of bounded size, and a
    subsequent join on order id reuses that partitioning. Streaming micro-batches are small enough to omit it.
    """
    measures = {
        "order_revenue": "line_total",
        "order_cost": "cost_total",
        "order_profit": "gross_profit",
    }
    totals = _sum_per_order(items, source, **measures, n_items="quantity")
    return totals.withColumns(
        {name: coalesce_zero(name) for name in ("order_cost", "order_profit")}
    )


def orders_enriched(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    source: DataFrame | None = None,
) -> DataFrame:
    """Add `order_totals` (null for orders without lines), customer attributes and calendar fields to every order."""
    return (
        orders.join(order_totals(items, source), "order_id", "left")
        .join(
            customers.select(
                "customer_id", "region", "acquisition_channel", "signup_date"
            ),
            "customer_id",
            "left",
        )
        .withColumns(
            {
                "year": year("order_date"),
                "month": month("order_date"),
                "year_month": month_label("order_date"),
                "days_since_signup": datediff("order_date", "signup_date"),
                "is_completed": col("status").eqNullSafe(COMPLETED).cast("int"),
            }
        )
        .select(*MART_SCHEMAS["orders_enriched"].names)
    )


def order_revenue(lines: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Return revenue and line count per order, the two `order_totals` that need no product join."""
    return _sum_per_order(lines, source, order_revenue="line_total")


def orders_with_totals(shop: Shop, with_profit: bool = False) -> DataFrame:
    """Add `order_revenue`, `n_line_items` and optionally `order_profit` to every order; null if it has no lines.

    Most reports need no other line-level data, so a job that builds several of them materialises this once.
    """
    lines, source = shop.lines, unbucketed_lines(shop)
    totals = (
        order_totals(items_enriched(lines, shop.products), source)
        if with_profit
        else order_revenue(lines, source)
    )
    return shop.orders.join(totals.drop("order_cost", "n_items"), "order_id", "left")


def completed_sales(shop: Shop) -> DataFrame:
    """Return the completed `orders_with_totals` that have lines, and therefore an order value."""
    return completed(shop.orders).join(
        order_revenue(shop.lines, unbucketed_lines(shop)), "order_id"
    )


def completed_lines(shop: Shop) -> DataFrame:
    """Return the lines of completed orders, with each order's customer and date."""
    return shop.lines.join(
        completed(shop.orders).select("order_id", "customer_id", "order_date"),
        "order_id",
    )


def product_sales(shop: Shop) -> DataFrame:
    """Return completed `units_sold`, `revenue` and distinct `orders` per product id, including unknown products.

    Lines are repartitioned by both product and order to avoid skew from bulk orders and best sellers.
    """
    return (
        repartition_by_row_count(
            completed_lines(shop), shop.lines, "product_id", "order_id"
        )
        .groupBy("product_id")
        .agg(
            F.sum("quantity").alias("units_sold"),
            F.sum("line_total").alias("revenue"),
            count_distinct("order_id").alias("orders"),
        )
    )


def lines_with_costs(shop: Shop) -> DataFrame:
    """Return the lines of known products with name, category, cost and profit, regardless of order status."""
    return _with_costs(shop.lines, shop.products, "inner")


def order_categories(shop: Shop) -> DataFrame:
    """Sum `revenue`, `cost`, `profit` and `units_sold` of known products per order and category, for all statuses."""
    measures = {
        "line_total": "revenue",
        "cost_total": "cost",
        "gross_profit": "profit",
        "quantity": "units_sold",
    }
    lines = (
        lines_with_costs(shop)
        .select("order_id", "category", *measures)
        .withColumnsRenamed(measures)
    )
    return sum_with_skew_handling(lines, shop.lines, "order_id", "category")
