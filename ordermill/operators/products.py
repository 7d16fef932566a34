"""Sales, profitability and return metrics by product and category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    first,
    greatest,
    last,
    lit,
    max_by,
    row_number,
    when,
)

from ordermill.functions.dates import month_label, month_start
from ordermill.functions.numbers import (
    coalesce_zero,
    percent,
    safe_divide,
    round_half_even,
    sum_or_zero,
)
from ordermill.operators import enrich
from ordermill.operators.frames import repartition_by_row_count
from ordermill.operators.ordering import with_running_totals
from ordermill.schema import MART_SCHEMAS
from ordermill.sources.scratch import materialise
from ordermill.sources.shop import Shop


def product_performance(shop: Shop) -> DataFrame:
    """Return Completed units, revenue, profit, orders and margin per known product sold, by descending revenue.

    Each product has a single cost, so lines are aggregated to one row per product before the catalogue join.
    """
    return (
        enrich.product_sales(shop)
        .join(shop.products, "product_id")
        .withColumn("profit", col("revenue") - col("cost_price") * col("units_sold"))
        .withColumn("margin_pct", round_half_even(percent("profit", "revenue"), 2))
        .withColumn(
            "avg_order_qty", round_half_even(safe_divide("units_sold", "orders"), 2)
        )
        .select(*MART_SCHEMAS["product_performance"].names)
        .orderBy(desc("revenue"), "product_id")
    )


def abc_classes(shop: Shop, a_pct: int = 80, b_pct: int = 95) -> DataFrame:
    """Classify every catalogue product by cumulative share of Completed revenue, ranked by descending revenue.

    A product is `A` if higher-ranked products account for less than `a_pct` of revenue, `B` if less than `b_pct`, and
    otherwise `C`. Products without positive revenue are `C` and have a null position.
    """
    product_revenue = (
        enrich.completed_lines(shop)
        .groupBy("product_id")
        .agg(F.sum("line_total").alias("revenue"))
    )
    catalogue = (
        shop.products.select("product_id")
        .join(product_revenue, "product_id", "left")
        .fillna(0)
    )
    has_revenue = col("revenue") > 0
    ranked_df = with_running_totals(
        catalogue,
        [desc("revenue"), "product_id"],
        position=lit(1),
        reached=greatest("revenue", lit(0)),
    )
    prior_x100 = (col("reached") - col("revenue")) * 100
    total = col("reached_total")
    abc_class = (
        when(has_revenue & (prior_x100 < total * a_pct), "A")
        .when(has_revenue & (prior_x100 < total * b_pct), "B")
        .otherwise("C")
    )
    return ranked_df.select(
        "product_id",
        "revenue",
        when(has_revenue, col("position")).alias("position"),
        when(has_revenue, percent("reached", total)).alias("cumulative_pct"),
        abc_class.alias("abc_class"),
    )


def top_by_region_month(shop: Shop, top_n: int = 10) -> DataFrame:
    """Return the `top_n` products by revenue per customer region and month, with their share of the group's revenue.

    Each group's total is computed as a subtotal row that ranks first. This lets Spark apply the limit within each task
    before the window shuffle, so no task receives all of a group's products.
    """
    group_cols = ["region", "month"]
    customer_orders = enrich.completed(shop.orders).join(shop.customers, "customer_id")
    sales = (
        shop.lines.join(
            customer_orders.select(
                "order_id", "region", month_start("order_date").alias("month")
            ),
            "order_id",
        )
        .groupBy(*group_cols, "product_id")
        .agg(
            F.sum("line_total").alias("revenue"), F.sum("quantity").alias("units_sold")
        )
        .join(shop.products, "product_id", "left_semi")
        .groupingSets(
            [[*group_cols, "product_id"], group_cols], *group_cols, "product_id"
        )
        .agg(F.sum("revenue").alias("revenue"), F.sum("units_sold").alias("units_sold"))
    )
    rank_window = Window.partitionBy(*group_cols).orderBy(
        col("product_id").isNotNull(), desc("revenue"), "product_id"
    )
    return (
        sales.withColumn("row", row_number().over(rank_window))
        .filter(col("row") <= top_n + 1)
        .withColumn("share_pct", percent("revenue", first("revenue").over(rank_window)))
        .join(shop.products, "product_id")
        .select(
            "region",
            month_label("month").alias("year_month"),
            (col("row") - 1).alias("position"),
            "product_id",
            col("name").alias("product"),
            "revenue",
            "units_sold",
            "share_pct",
        )
    )


def discount_performance(shop: Shop) -> DataFrame:
    """Aggregate sales per category and discount level. `units_lift` is units per line relative to full-price lines."""
    discount_totals = (
        enrich.lines_with_costs(shop)
        .join(enrich.completed(shop.orders), "order_id", "left_semi")
        .groupBy("category", coalesce_zero("discount_pct").alias("discount_pct"))
        .agg(
            count("*").alias("lines"),
            F.sum("quantity").alias("units_sold"),
            F.sum("line_total").alias("revenue"),
            F.sum(col("unit_price") * col("quantity") - col("line_total")).alias(
                "discount_given"
            ),
            F.sum("gross_profit").alias("profit"),
        )
    )
    units_per_line = safe_divide("units_sold", "lines")
    baseline = F.max(when(col("discount_pct") == 0, units_per_line)).over(
        Window.partitionBy("category")
    )
    lift = safe_divide(units_per_line, baseline)
    return discount_totals.withColumns(
        {"margin_pct": percent("profit", "revenue"), "units_lift": lift}
    )


def return_rates(shop: Shop) -> DataFrame:
    """Compute return rates for each product and its category: Returned as a share of Completed and Returned orders."""
    settled_orders = enrich.filter_settled_orders(shop.orders).select(
        "order_id", "returned"
    )
    product_returns = materialise(
        repartition_by_row_count(
            shop.lines.join(settled_orders, "order_id"),
            shop.lines,
            "product_id",
            "order_id",
        )
        .groupBy("order_id", "returned", "product_id")
        .agg(F.sum("line_total").alias("value"))
        .groupBy("product_id")
        .agg(
            count("*").alias("orders"),
            count_if("returned").alias("returned_orders"),
            sum_or_zero(when(col("returned"), col("value"))).alias("returned_value"),
        )
        .join(shop.products.select("product_id", "category"), "product_id"),
        "product-returns",
    )
    category_rates = product_returns.groupBy("category").agg(
        percent(F.sum("returned_orders"), F.sum("orders")).alias("category_return_pct")
    )
    return product_returns.join(category_rates, "category").select(
        "product_id",
        "category",
        "orders",
        "returned_orders",
        "returned_value",
        percent("returned_orders", "orders").alias("return_pct"),
        "category_return_pct",
    )


def margin_at_historic_cost(shop: Shop, cost_changes: DataFrame) -> DataFrame:
    """Compute monthly profit per category at the current cost and at the cost effective on each order date.

    If a day has several cost changes, the highest `cost_change_id` applies. Sales before a product's first change use
    the current cost. The as-of join unions sales and cost changes into one row per product and day and forward-fills
    the cost, so even a high-volume product's window partition has at most one row per calendar day.
    """
    sales = enrich.completed_lines(shop).withColumnRenamed("order_date", "day")
    costs = cost_changes.withColumnRenamed("effective_date", "day")
    timeline = (
        sales.unionByName(costs, allowMissingColumns=True)
        .groupBy("product_id", "day")
        .agg(
            count("quantity").alias("lines"),
            F.sum("quantity").alias("units"),
            F.sum("line_total").alias("charged"),
            max_by("cost_price", "cost_change_id").alias("new_cost"),
        )
    )
    fill_window = (
        Window.partitionBy("product_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.withColumn(
            "cost_then", last("new_cost", ignorenulls=True).over(fill_window)
        )
        .filter(col("lines") > 0)
        .join(shop.products, "product_id")
        .groupBy(month_start("day").alias("year_month"), "category")
        .agg(
            F.sum("lines").alias("lines"),
            sum_or_zero(when(col("cost_then").isNull(), col("lines"))).alias(
                "lines_without_history"
            ),
            F.sum("charged").alias("revenue"),
            F.sum(col("charged") - col("units") * col("cost_price")).alias(
                "current_profit"
            ),
            F.sum(
                col("charged") - col("units") * coalesce("cost_then", "cost_price")
            ).alias("historic_profit"),
        )
        .withColumn("year_month", month_label("year_month"))
    )
