"""Completed sales over time and across regions and categories.

Every window here runs over one row per day, month or category, regardless of order volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    explode,
    grouping,
    grouping_id,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from ordermill.functions.dates import month_label, month_start
from ordermill.functions.numbers import (
    coalesce_zero,
    percent,
    safe_divide,
    round_half_even,
    sum_or_zero,
    integer_divide,
)
from ordermill.operators import enrich
from ordermill.operators.frames import repartition_by_row_count
from ordermill.operators.ordering import get_values_at_positions
from ordermill.sources.shop import Shop


def _aggregate_by_month(orders: DataFrame, *measures: Column) -> DataFrame:
    monthly_df = (
        enrich.completed(orders)
        .groupBy(month_start("order_date").alias("year_month"))
        .agg(*measures)
    )
    return monthly_df.withColumn("year_month", month_label("year_month"))


def _avg_order_value() -> Column:
    return round_half_even(
        safe_divide(F.sum("order_revenue"), count("order_revenue")), 2
    ).alias("avg_order_value")


def monthly_order_values(orders: DataFrame) -> DataFrame:
    """Compute the average order value per month. `order_revenue` is the only order total required."""
    return _aggregate_by_month(orders, _avg_order_value())


def monthly_metrics(orders: DataFrame) -> DataFrame:
    """Compute the `monthly_revenue` metrics that depend on a single month and so can be refreshed incrementally."""
    return _aggregate_by_month(
        orders,
        sum_or_zero("order_revenue").alias("revenue"),
        sum_or_zero("order_profit").alias("profit"),
        count("*").alias("orders"),
        count_distinct("customer_id").alias("unique_customers"),
        _avg_order_value(),
    ).withColumn("profit_margin_pct", round_half_even(percent("profit", "revenue"), 2))


def with_growth(monthly_df: DataFrame) -> DataFrame:
    """Set `revenue_mom_pct`, the change from the previous month with sales, and sort by month."""
    previous_revenue = lag("revenue").over(Window.orderBy("year_month"))
    growth = round_half_even((safe_divide("revenue", previous_revenue) - 1) * 100, 2)
    return monthly_df.withColumn("revenue_mom_pct", growth).orderBy("year_month")


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Compute monthly revenue, profit, orders, buyers, order value, margin and growth from orders with totals.

    An order without lines is included in the order count but excluded from the average order value.
    """
    return with_growth(monthly_metrics(orders))


def rolling_daily_sales(
    orders: DataFrame, window_days: Sequence[int] = (7, 28)
) -> DataFrame:
    """Compute orders and revenue per calendar day, plus revenue and exact distinct buyers over trailing windows.

    A purchase keeps a buyer active until it leaves the window or they buy again. Each purchase day emits a +1 and a -1
    delta whose running sum is the distinct count, which avoids exploding orders into every window that contains them.
    """
    next_purchase = lead("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    purchases = (
        enrich.completed(orders)
        .groupBy("customer_id", "order_date")
        .agg(count("*").alias("orders"), F.sum("order_revenue").alias("revenue"))
        .withColumn(
            "gap", least(datediff(next_purchase, "order_date"), lit(max(window_days)))
        )
        .groupBy("order_date", "gap")
        .agg(
            F.sum("orders").alias("orders"),
            F.sum("revenue").alias("revenue"),
            count("*").alias("buyers"),
        )
    )
    is_purchase_day = col("days_later") == 0
    active_days = {days: least("gap", lit(days)) for days in window_days}

    def buyer_delta(days: int) -> Column:
        return when(is_purchase_day, col("buyers")).when(
            col("days_later") == active_days[days], -col("buyers")
        )

    daily_deltas = (
        purchases.withColumn(
            "days_later", explode(array_distinct(array(lit(0), *active_days.values())))
        )
        .groupBy(date_add("order_date", "days_later").alias("moved_on"))
        .agg(
            sum_or_zero(when(is_purchase_day, col("orders"))).alias("orders"),
            sum_or_zero(when(is_purchase_day, col("revenue"))).alias("revenue"),
            *(
                sum_or_zero(buyer_delta(days)).alias(f"net_{days}")
                for days in window_days
            ),
        )
    )
    date_window = Window.orderBy("order_date")
    return _fill_calendar(daily_deltas).select(
        "order_date",
        "orders",
        "revenue",
        *(
            F.sum("revenue")
            .over(date_window.rowsBetween(1 - days, 0))
            .alias(f"revenue_{days}d")
            for days in window_days
        ),
        *(
            F.sum(f"net_{days}").over(date_window).alias(f"customers_{days}d")
            for days in window_days
        ),
    )


def _fill_calendar(daily_deltas: DataFrame) -> DataFrame:
    """Return one row per `order_date` up to the last day with orders, filling missing dates with zeros."""
    date_window = Window.orderBy("moved_on")
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    date_ranges = daily_deltas.withColumns(
        {
            "until": coalesce(
                date_sub(lead("moved_on").over(date_window), 1), "moved_on"
            ),
            "last_sale": F.max(when(col("orders") > 0, col("moved_on"))).over(
                full_window
            ),
        }
    )
    has_delta = col("order_date") == col("moved_on")
    return (
        date_ranges.withColumn("order_date", explode(sequence("moved_on", "until")))
        .filter(col("order_date") <= col("last_sale"))
        .select(
            "order_date",
            *(
                coalesce_zero(when(has_delta, col(name))).alias(name)
                for name in daily_deltas.columns[1:]
            ),
        )
    )


def order_value_percentiles(
    sales: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute exact, linearly interpolated percentiles of order value per month and overall (period `all`).

    Spark's `percentile` collects all values of a group in one task, so they are ranked in range slices instead.
    """
    periods = array(month_label("order_date"), lit("all"))
    order_values = sales.select(explode(periods).alias("period"), "order_revenue")
    positions_x100 = {p: (col("group_size") - 1) * p for p in percentiles}
    bounds = {
        p: [integer_divide(positions_x100[p], 100) + offset for offset in (0, 1)]
        for p in percentiles
    }

    def interpolate_percentile(p: int) -> Column:
        lower, upper = (
            F.max(when(col("position") <= pos, col("order_revenue")))
            for pos in bounds[p]
        )
        return lower + (upper - lower) * (positions_x100[p] % 100) / 100

    return (
        get_values_at_positions(
            order_values,
            ["order_revenue"],
            ["period"],
            [pos for pair in bounds.values() for pos in pair],
        )
        .groupBy("period", "group_size")
        .agg(*(interpolate_percentile(p).alias(f"p{p}") for p in percentiles))
        .withColumnRenamed("group_size", "orders")
    )


def revenue_cube(shop: Shop) -> DataFrame:
    """Build a sales cube of known products by month, region and category, with exact order and buyer counts.

    `rolled_up` is the grouping id bitmask: 4 for month, 2 for region and 1 for category. A plain cube with two distinct
    counts would shuffle each line 24 times. Instead, each order or buyer is counted only in its first cell along the
    rolled-up dimensions. These counts are additive, so the cube runs on a small aggregate at the finest grain.
    """

    def sum_measures(*extra_cols: str) -> list[Column]:
        return [
            F.sum(name).alias(name)
            for name in ("revenue", "profit", "units_sold", *extra_cols)
        ]

    def flag_first_row(*keys: str) -> Column:
        return (
            row_number().over(Window.partitionBy(*keys).orderBy("month", "category"))
            == 1
        ).cast("long")

    orders = enrich.completed(shop.orders).select(
        "order_id", "customer_id", month_start("order_date").alias("month")
    )
    order_counts = {
        "orders": lit(1),
        "orders_in_any_category": flag_first_row("order_id"),
    }
    buyer_counts = {
        "buyers": lit(1),
        "buyers_at_all": flag_first_row("customer_id"),
        "buyers_in_any_category": flag_first_row("customer_id", "month"),
        "buyers_in_any_month": flag_first_row("customer_id", "category"),
    }
    buyer_totals = (
        enrich.order_categories(shop)
        .join(orders, "order_id")
        .groupBy("order_id", "customer_id", "month", "category")
        .agg(*sum_measures())
        .withColumns(order_counts)
        .groupBy("customer_id", "month", "category")
        .agg(*sum_measures(*order_counts))
    )
    base_cells = (
        repartition_by_row_count(buyer_totals, shop.lines, "customer_id")
        .join(shop.customers.select("customer_id", "region"), "customer_id", "left")
        .withColumns(buyer_counts)
        .groupBy("month", "region", "category")
        .agg(*sum_measures(*order_counts, *buyer_counts))
        .withColumn("year_month", month_label("month"))
    )
    is_month_rollup = grouping("year_month") == 1
    is_category_rollup = grouping("category") == 1
    distinct_buyers = (
        when(is_month_rollup & is_category_rollup, F.sum("buyers_at_all"))
        .when(is_month_rollup, F.sum("buyers_in_any_month"))
        .when(is_category_rollup, F.sum("buyers_in_any_category"))
        .otherwise(F.sum("buyers"))
    )
    cube = base_cells.cube("year_month", "region", "category").agg(
        *sum_measures(),
        when(is_category_rollup, F.sum("orders_in_any_category"))
        .otherwise(F.sum("orders"))
        .alias("orders"),
        distinct_buyers.alias("customers"),
        grouping_id().alias("rolled_up"),
    )
    return cube.select("rolled_up", *cube.columns[:-1])
