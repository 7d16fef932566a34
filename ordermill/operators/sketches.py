"""Approximate reports built on fixed-size sketches, for when exact results do not justify the shuffle cost."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    unix_date,
    year,
)

from ordermill.functions.dates import month_label, month_start
from ordermill.operators import enrich, rfm
from ordermill.sources.scratch import materialise
from ordermill.sources.shop import Shop

# The rank error of a quantile sketch is at most the row count divided by this value.
QUANTILE_ACCURACY = 2000


def monthly_buyer_sketches(orders: DataFrame, precision_bits: int = 15) -> DataFrame:
    """Return the Completed order count and a HyperLogLog buyer sketch per month. 15 bits give about 0.6% error."""
    return (
        enrich.completed(orders)
        .groupBy(month_start("order_date").alias("month"))
        .agg(
            count("*").alias("orders"),
            hll_sketch_agg("customer_id", precision_bits).alias("buyers"),
        )
    )


def buyers_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up monthly sketches into order counts and estimated distinct buyers per month, quarter, year and overall."""
    periods = {
        "month": month_label("month"),
        "quarter": date_format("month", "yyyy-'Q'Q"),
        "year": date_format("month", "yyyy"),
        "all": lit("all"),
    }
    grains = (
        struct(lit(grain).alias("grain"), label.alias("period"))
        for grain, label in periods.items()
    )
    return (
        sketches.select(inline(array(*grains)), "orders", "buyers")
        .groupBy("grain", "period")
        .agg(
            F.sum("orders").alias("orders"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("customers"),
        )
    )


def approx_scores(totals: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate `rfm.score_customers` using quantile sketches. Tied frequencies get the same score here."""
    totals = materialise(totals, "customer-totals")
    measures = {
        "recency": -unix_date("last_order_date"),
        "frequency": col("frequency"),
        "monetary": col("monetary").cast("double"),
    }
    num_customers = max(totals.count(), 1)
    fractions = [
        (k * (num_customers - 1) // rfm.QUINTILES + 0.5) / num_customers
        for k in range(1, rfm.QUINTILES)
    ]
    boundary_row = totals.agg(
        *(percentile_approx(value, fractions, accuracy) for value in measures.values())
    ).first()
    quintiles = {
        name: sum(
            ((value > boundary).cast("int") for boundary in boundaries or []), lit(1)
        )
        for (name, value), boundaries in zip(measures.items(), boundary_row)
    }
    return rfm.with_scores(rfm.with_recency(totals), **quintiles)


def order_value_quantiles(
    shop: Shop,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Estimate percentiles of Completed order value per customer region and year."""
    estimates = percentile_approx(
        col("order_revenue").cast("double"), [p / 100 for p in percentiles], accuracy
    )
    percentile_map = map_from_arrays(lit(list(percentiles)), "estimates")
    return (
        enrich.completed_sales(shop)
        .join(shop.customers, "customer_id")
        .groupBy("region", year("order_date").alias("order_year"))
        .agg(count("*").alias("orders"), estimates.alias("estimates"))
        .select(
            "region",
            "order_year",
            "orders",
            explode(percentile_map).alias("percentile", "order_value"),
        )
        .select("region", "order_year", "percentile", "orders", "order_value")
    )


def frequent_products(
    lines: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find products that appear on at least `min_share` of all lines, in a single pass with a fixed-size sketch.

    The count error is less than `tolerance` of all lines, so products up to `tolerance` below `min_share` may also be
    returned.
    """
    # A frequent-items sketch with k counters has an error below 3.5 / k of the row count, here under half the tolerance.
    num_counters = ceil(8 / tolerance)
    cutoff = min_share - tolerance / 2
    top_products = call_function(
        "approx_top_k", col("product_id"), lit(ceil(2 / cutoff)), lit(num_counters)
    )
    return (
        lines.agg(top_products.alias("leaders"), count("*").alias("total_lines"))
        .select(inline("leaders").alias("product_id", "lines"), "total_lines")
        .filter(col("lines") >= col("total_lines") * cutoff)
    )
