"""Customer lifecycle analysis: signup cohorts, first orders, repeat purchases and churn.

Orders are aggregated to one row per customer and day or month before any window or median. Each customer's row count is
then bounded by the date range, even for a skewed key such as a guest account with a third of all orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    greatest,
    lag,
    lead,
    lit,
    median,
    sequence,
    when,
)

from ordermill.functions.dates import month_label, month_start, calendar_months_between
from ordermill.functions.numbers import coalesce_zero, safe_divide, sum_or_zero
from ordermill.operators import enrich
from ordermill.operators.rfm import latest_sale_date
from ordermill.sources.shop import Shop


def _signups(customers: DataFrame) -> DataFrame:
    return customers.filter(col("signup_date").isNotNull()).withColumn(
        "cohort_month", month_start("signup_date")
    )


def _monthly_spend(orders: DataFrame) -> DataFrame:
    by_month = enrich.completed(orders).groupBy(
        "customer_id", month_start("order_date").alias("month")
    )
    return by_month.agg(F.sum("order_revenue").alias("revenue"))


def lifetime_value(shop: Shop) -> DataFrame:
    """Return cumulative revenue per signed-up customer, by signup month, channel and each month up to the latest sale.

    Orders dated before the signup month count in month 0.
    """
    cohort_keys = ["cohort_month", "acquisition_channel"]
    signups = _signups(shop.customers)
    month_spine = (
        signups.groupBy(*cohort_keys)
        .agg(count("*").alias("cohort_size"))
        .withColumn(
            "age",
            calendar_months_between("cohort_month", latest_sale_date(shop.orders)),
        )
        .withColumn(
            "month_index", explode(when(col("age") >= 0, sequence(lit(0), "age")))
        )
    )
    activity = (
        _monthly_spend(enrich.orders_with_totals(shop))
        .join(signups, "customer_id")
        .groupBy(
            *cohort_keys,
            greatest(calendar_months_between("signup_date", "month"), lit(0)).alias(
                "month_index"
            ),
        )
        .agg(
            count_distinct("customer_id").alias("buyers"),
            F.sum("revenue").alias("revenue"),
        )
    )
    return (
        month_spine.unionByName(activity, allowMissingColumns=True)
        .groupBy(*cohort_keys, "month_index")
        .agg(
            *(
                sum_or_zero(name).alias(name)
                for name in ("cohort_size", "buyers", "revenue")
            )
        )
        .filter(col("cohort_size") > 0)
        .withColumn(
            "cumulative_revenue",
            F.sum("revenue").over(
                Window.partitionBy(*cohort_keys).orderBy("month_index")
            ),
        )
        .withColumn(
            "value_per_customer", safe_divide("cumulative_revenue", "cohort_size")
        )
        .withColumn("cohort_month", month_label("cohort_month"))
    )


def time_to_first_order(shop: Shop) -> DataFrame:
    """Return signup, buyer and repeat buyer counts and days to first order, per signup month and channel."""
    buyers = (
        enrich.completed(shop.orders)
        .groupBy("customer_id")
        .agg(F.min("order_date").alias("first_order"), count("*").alias("orders"))
    )
    raw_days = datediff("first_order", "signup_date")
    days_to_first_order = when(raw_days < 0, 0).otherwise(raw_days)
    return (
        _signups(shop.customers)
        .join(buyers, "customer_id", "left")
        .groupBy("cohort_month", "acquisition_channel")
        .agg(
            count("*").alias("signups"),
            count("first_order").alias("buyers"),
            count_if(col("orders") >= 2).alias("repeat_buyers"),
            count_if(days_to_first_order <= 7).alias("within_7_days"),
            count_if(days_to_first_order <= 30).alias("within_30_days"),
            median(days_to_first_order).alias("median_days"),
        )
        .withColumn("cohort_month", month_label("cohort_month"))
    )


def growth_accounting(orders: DataFrame) -> DataFrame:
    """Return monthly counts of new, retained, reactivated and lapsed buyers, with new and returning revenue."""
    months_since_previous = calendar_months_between(
        lag("month").over(Window.partitionBy("customer_id").orderBy("month")), "month"
    )
    is_new = col("absence").isNull()
    active_months = (
        _monthly_spend(orders)
        .withColumn("absence", months_since_previous)
        .groupBy("month")
        .agg(
            count("*").alias("active"),
            count_if(is_new).alias("new_customers"),
            count_if(col("absence") == 1).alias("retained"),
            count_if(col("absence") > 1).alias("reactivated"),
            sum_or_zero(when(is_new, col("revenue"))).alias("new_revenue"),
            sum_or_zero(when(~is_new, col("revenue"))).alias("returning_revenue"),
        )
    )
    months_to_fill = coalesce_zero(
        calendar_months_between("month", lead("month").over(Window.orderBy("month")))
        - 1
    )
    all_months = (
        active_months.withColumn("quiet_after", months_to_fill)
        .withColumn("later", explode(sequence(lit(0), "quiet_after")))
        .select(
            month_label(add_months("month", "later")).alias("year_month"),
            *(
                coalesce_zero(when(col("later") == 0, col(name))).alias(name)
                for name in active_months.columns[1:]
            ),
        )
    )
    lapsed = lag("active", 1, 0).over(Window.orderBy("year_month")) - col("retained")
    return all_months.withColumn("lapsed", lapsed).select(
        "year_month",
        "active",
        "new_customers",
        "retained",
        "reactivated",
        "lapsed",
        "new_revenue",
        "returning_revenue",
    )


def repurchase_intervals(orders: DataFrame) -> DataFrame:
    """Summarise days between purchase dates per repeat buyer. `overdue` means recency exceeds their longest gap."""
    previous_order_date = lag("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    return (
        enrich.completed(orders)
        .select("customer_id", "order_date")
        .distinct()
        .withColumn("gap", datediff("order_date", previous_order_date))
        .groupBy("customer_id")
        .agg(
            count("*").alias("purchase_days"),
            avg("gap").alias("mean_gap_days"),
            median("gap").alias("median_gap_days"),
            F.max("gap").alias("max_gap_days"),
            F.max("order_date").alias("last_day"),
        )
        .filter(col("purchase_days") >= 2)
        .withColumn("recency_days", datediff(latest_sale_date(orders), "last_day"))
        .withColumn("overdue", col("recency_days") > col("max_gap_days"))
        .drop("last_day")
    )
