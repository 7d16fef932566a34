"""Recency, frequency and monetary value (RFM) of customers, their quintile scores and named segments.

For n customers ranked from 1, rank r falls in quintile max(1, ceil(5 (r - 1) / (n - 1))). These bins match
`pandas.qcut` rather than `ntile`, and equal values share a bin. Equivalently, a customer is above the k-th boundary
when their value exceeds the one at sorted position floor(k (n - 1) / 5). Only those four values are needed per
measure, and scoring is then a row-level comparison.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    inline,
    isnotnull,
    lit,
    struct,
    unix_date,
    when,
)

from ordermill.functions.numbers import percent, sum_or_zero, integer_divide
from ordermill.operators import enrich
from ordermill.operators.frames import union_by_name
from ordermill.operators.ordering import get_values_at_positions
from ordermill.schema import MART_SCHEMAS, MONEY_TOTAL
from ordermill.session import map_concurrently
from ordermill.sources.scratch import materialise
from ordermill.sources.shop import Shop

QUINTILES = 5


class Segment(NamedTuple):
    """A segment rule: an inclusive minimum RFM score and maximum recency score. The first matching rule applies."""

    name: str
    min_rfm_score: int = 0
    max_r_score: int = QUINTILES


# Segments and their score thresholds, in evaluation order.
SEGMENTS = (
    Segment("Champions", min_rfm_score=12),
    Segment("Loyal", min_rfm_score=9),
    Segment("Potential", min_rfm_score=6),
    Segment("At-Risk", max_r_score=2),
    Segment("Dormant"),
)


def customer_totals(orders: DataFrame, *extra_keys: Column) -> DataFrame:
    """Return the latest date, count and revenue of each customer's Completed orders. Requires `order_revenue`."""
    return (
        enrich.completed(orders)
        .groupBy("customer_id", *extra_keys)
        .agg(
            F.max("order_date").alias("last_order_date"),
            count("*").alias("frequency"),
            sum_or_zero("order_revenue").alias("monetary"),
        )
    )


def with_recency(totals: DataFrame, reference_date: Column | None = None) -> DataFrame:
    """Add `recency_days`. `reference_date` defaults to the latest sale rather than today, so reruns are reproducible."""
    if reference_date is None:
        reference_date = totals.agg(F.max("last_order_date")).scalar()
    return totals.withColumn(
        "recency_days", datediff(reference_date, "last_order_date")
    )


def latest_sale_date(orders: DataFrame) -> Column:
    """Return the date of the latest Completed order as a scalar subquery."""
    return enrich.completed(orders).agg(F.max("order_date")).scalar()


def rfm_base(shop: Shop) -> DataFrame:
    """Compute recency, frequency and monetary value for every customer id with a Completed order."""
    return with_recency(
        customer_totals(enrich.orders_with_totals(shop)), latest_sale_date(shop.orders)
    )


def with_scores(
    customers: DataFrame,
    recency: Column,
    frequency: Column,
    monetary: Column,
    segments: Sequence[Segment] = SEGMENTS,
) -> DataFrame:
    """Add the RFM scores and segment from each measure's ascending quintile. More recent buyers score higher."""
    r_score = col("r_score")
    rfm_score = col("rfm_score")
    segment_cases = (
        when((rfm_score >= min_rfm) & (r_score <= max_r), name)
        for name, min_rfm, max_r in segments
    )
    return (
        customers.withColumns(
            {
                "r_score": QUINTILES + 1 - recency,
                "f_score": frequency,
                "m_score": monetary,
            }
        )
        .withColumn("rfm_score", r_score + col("f_score") + col("m_score"))
        .withColumn("segment", coalesce(*segment_cases))
    )


def score_customers(
    totals: DataFrame, segments: Sequence[Segment] = SEGMENTS
) -> DataFrame:
    """Add recency, exact quintile scores and the segment to `customer_totals`.

    Most customers share one of a few frequencies, so those ties are broken by customer id to keep the quintiles even.
    """
    totals = materialise(totals, "customer-totals")
    no_tie_break = lit(0).cast("long")
    measures = {
        "recency": (-unix_date("last_order_date"), no_tie_break),
        "frequency": (col("frequency"), col("customer_id")),
        "monetary": (col("monetary"), no_tie_break),
    }
    quintiles = dict.fromkeys(measures, lit(1))
    for boundary in _compute_quintile_boundaries(totals, measures).collect():
        value, tie_break = measures[boundary.measure]
        exceeds_boundary = (value > boundary.value) | (
            (value == boundary.value) & (tie_break > boundary.tie_break)
        )
        quintiles[boundary.measure] += exceeds_boundary.cast("int")
    return with_scores(with_recency(totals), segments=segments, **quintiles)


def _compute_quintile_boundaries(
    totals: DataFrame, measures: dict[str, tuple[Column, Column]]
) -> DataFrame:
    """Return four rows per measure: the highest (value, tie_break) of each quintile except the last."""
    measure_structs = (
        struct(
            lit(name).alias("measure"),
            value.cast(MONEY_TOTAL).alias("value"),
            tie_break.alias("tie_break"),
        )
        for name, (value, tie_break) in measures.items()
    )
    positions = [
        integer_divide(k * (col("group_size") - 1), QUINTILES)
        for k in range(1, QUINTILES)
    ]
    return get_values_at_positions(
        totals.select(inline(array(*measure_structs))),
        ["value", "tie_break"],
        ["measure"],
        positions,
    )


def customer_metrics(
    orders: DataFrame, customers: DataFrame, segments: Sequence[Segment] = SEGMENTS
) -> DataFrame:
    """Build the customer mart: RFM measures, scores and segment per buyer, with demographics for known customers."""
    return (
        score_customers(customer_totals(orders), segments)
        .join(customers, "customer_id", "left")
        .select(*MART_SCHEMAS["customer_metrics"].names)
    )


def segment_migration(orders: DataFrame, since: dt.date) -> DataFrame:
    """Aggregate customers and lifetime spend by segment as of `since` and now. Newer buyers migrate from `New`."""
    period_totals = materialise(
        customer_totals(orders, (col("order_date") <= since).alias("is_earlier")),
        "period-totals",
    )
    totals = {
        "then": period_totals.where("is_earlier"),
        "now": combine_totals(period_totals),
    }
    scores = map_concurrently(
        orders.sparkSession, lambda snapshot: score_customers(totals[snapshot]), totals
    )
    return (
        scores["now"]
        .join(
            scores["then"].select("customer_id", col("segment").alias("earlier")),
            "customer_id",
            "left",
        )
        .groupBy(
            coalesce("earlier", lit("New")).alias("from_segment"),
            col("segment").alias("to_segment"),
        )
        .agg(count("*").alias("customers"), F.sum("monetary").alias("monetary"))
    )


def combine_totals(totals: DataFrame) -> DataFrame:
    """Merge partial `customer_totals` from disjoint sets of orders into one row per customer."""
    return totals.groupBy("customer_id").agg(
        F.max("last_order_date").alias("last_order_date"),
        F.sum("frequency").alias("frequency"),
        F.sum("monetary").alias("monetary"),
    )


def segment_category_mix(shop: Shop) -> DataFrame:
    """Compute buyers and revenue per segment and product category, with each category's share of segment spend.

    Lines are joined to orders only once: a customer's spend by category is reused to compute their monetary value.
    """
    spend = materialise(
        enrich.completed_lines(shop)
        .join(shop.products, "product_id", "left")
        .groupBy("customer_id", "category")
        .agg(F.sum("line_total").alias("revenue")),
        "category-spend",
    )
    order_activity = customer_totals(shop.orders.withColumn("order_revenue", lit(0)))
    scores = score_customers(
        combine_totals(
            union_by_name(
                [order_activity, spend.withColumnRenamed("revenue", "monetary")]
            )
        )
    )
    return (
        spend.where(isnotnull("category"))
        .join(scores.select("customer_id", "segment"), "customer_id")
        .groupBy("segment", "category")
        .agg(count("*").alias("customers"), F.sum("revenue").alias("revenue"))
        .withColumn(
            "share_pct",
            percent("revenue", F.sum("revenue").over(Window.partitionBy("segment"))),
        )
    )
