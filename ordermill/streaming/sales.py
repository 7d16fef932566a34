"""Streaming jobs that incrementally update sales metrics, using the same operators as the batch marts.

Each order and line item arrives exactly once, in any order. Results are independent of batch boundaries and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from ordermill.functions.dates import month_label
from ordermill.functions.numbers import sum_or_zero
from ordermill.operators import enrich, rfm
from ordermill.operators.frames import matching, union_by_name
from ordermill.session import run_concurrently
from ordermill.sources.scratch import materialise
from ordermill.sources.shop import Shop
from ordermill.sources.warehouse import Transaction, Snapshot, Warehouse
from ordermill.streaming.batches import IncrementalTable, SummaryTable, start_stream_job


def _sum_monthly_totals(contributions: DataFrame) -> DataFrame:
    measures = ("revenue", "profit", "orders", "unique_customers")
    return contributions.groupBy("year_month").agg(
        *(sum_or_zero(name).alias(name) for name in measures)
    )


ENRICHED_LINES = IncrementalTable("live_items_enriched")
MONTHLY_REVENUE = SummaryTable("live_monthly_revenue", _sum_monthly_totals)
_CUSTOMER_TOTALS = IncrementalTable("customer_totals_parts", rfm.combine_totals)
_ORDER_MONTHS = IncrementalTable("live_monthly_revenue_orders", clustered_by="order_id")
_PENDING_LINES = IncrementalTable("live_monthly_revenue_lines", clustered_by="order_id")
_MONTH_BUYERS = IncrementalTable(
    "live_monthly_revenue_buyers", clustered_by="year_month"
)


def enrich_lines(
    shop: Shop, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Enrich streaming line items with category, cost, profit and margin, and append them to `ENRICHED_LINES`."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        ENRICHED_LINES.add(txn, enrich.items_enriched(batch_df, shop.products))

    return start_stream_job(
        shop.lines, warehouse, "enriched_lines", process_batch, interval
    )


def track_customers(
    shop: Shop, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Update the customer totals for `live_rfm_base` from an order stream. Line items must already be stored."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        revenue = enrich.order_revenue(matching(shop.lines, batch_df, "order_id"))
        _CUSTOMER_TOTALS.add(
            txn, rfm.customer_totals(batch_df.join(revenue, "order_id", "left"))
        )

    sales = enrich.completed(shop.orders).select(
        "order_id", "customer_id", "order_date", "status"
    )
    return start_stream_job(
        sales, warehouse, "customer_totals", process_batch, interval
    )


def live_rfm_base(stored: Snapshot) -> DataFrame:
    """Return RFM metrics to date. Recency is computed on read because each new day changes it for every customer."""
    latest_order_date = (
        stored.read(_CUSTOMER_TOTALS.name).agg(F.max("last_order_date")).scalar()
    )
    return rfm.with_recency(_CUSTOMER_TOTALS.read(stored), latest_order_date)


def track_monthly_revenue(
    shop: Shop, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Update `MONTHLY_REVENUE` from separate order and line item streams, either of which may lag.

    A line item is counted once both it and its order have arrived. A customer is counted in the batch containing their
    first order of the month. Line items are buffered only if their order has not arrived yet.
    """
    month = month_label("order_date").alias("year_month")
    sales = enrich.completed(shop.orders).select("order_id", "customer_id", month)

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        batch_orders = batch_df.filter(isnull("item_id")).select(*sales.columns)
        items = enrich.items_enriched(
            batch_df.filter(isnotnull("item_id")), shop.products
        )
        batch_line_totals = enrich.order_totals(items).select(
            "order_id",
            col("order_revenue").alias("revenue"),
            col("order_profit").alias("profit"),
        )
        buyers = batch_orders.select("year_month", "customer_id")
        txn.define(_PENDING_LINES.name, batch_line_totals.schema)
        new_orders, new_lines, new_buyers = run_concurrently(
            txn.spark,
            lambda: _ORDER_MONTHS.add(txn, batch_orders),
            lambda: materialise(batch_line_totals, "line-totals"),
            lambda: _MONTH_BUYERS.add_unseen(txn, buyers, *buyers.columns),
        )
        joined_lines = materialise(
            new_lines.join(_ORDER_MONTHS.near(txn, new_lines), "order_id", "left"),
            "dated-lines",
        )
        contributions = [
            new_orders.withColumn("orders", lit(1)),
            new_buyers.withColumn("unique_customers", lit(1)),
            new_orders.join(_PENDING_LINES.near(txn, new_orders), "order_id"),
            joined_lines.filter(isnotnull("year_month")),
        ]
        run_concurrently(
            txn.spark,
            lambda: _PENDING_LINES.add(txn, joined_lines.filter(isnull("year_month"))),
            lambda: MONTHLY_REVENUE.update(txn, union_by_name(contributions)),
        )

    return start_stream_job(
        union_by_name([sales, shop.lines]),
        warehouse,
        "monthly_revenue",
        process_batch,
        interval,
    )
