"""Streaming jobs on the order CDC feed, which contains late, out-of-order and duplicate events.

Each takes a shop whose `order_changes` is a stream. No result depends on batch boundaries, arrival order or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    explode,
    floor,
    lit,
    make_dt_interval,
    unix_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from ordermill.functions.dates import hour_start
from ordermill.operators.changes import is_delete, is_late, get_latest_changes
from ordermill.operators.frames import filter_by_key_ranges
from ordermill.schema import ORDERS, RETURNED
from ordermill.sources.shop import Shop
from ordermill.sources.warehouse import Transaction, Snapshot, Warehouse
from ordermill.streaming.batches import IncrementalTable, SummaryTable, start_stream_job

_HOURLY_KEYS = ("hour_start", "payment_method")


def _max_hourly_counts(hours: DataFrame) -> DataFrame:
    """Return the latest counts per hour and payment method. Counts never decrease, so the maximum is the latest."""
    return hours.groupBy(*_HOURLY_KEYS).agg(
        *(F.max(name).alias(name) for name in ("orders", "customers", "late_orders"))
    )


CHANGE_LOG = IncrementalTable("change_log", clustered_by="change_id")
HOURLY_ORDERS = SummaryTable("hourly_orders", _max_hourly_counts)
RETURN_MATCHES = IncrementalTable("return_matches")
_LATEST_CHANGES = IncrementalTable("live_orders_parts", get_latest_changes)
_ORDER_PLACEMENTS = IncrementalTable("hourly_orders_placings", clustered_by="day")
_RETURN_EVENTS = IncrementalTable("return_matches_events", clustered_by="order_id")


def log_changes(
    shop: Shop, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append deduplicated changes to `CHANGE_LOG`, adding the change date and a flag for those over a day late."""
    enriched_changes = shop.changes.withColumns(
        {"change_date": col("changed_at").cast("date"), "is_late": is_late()}
    )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        CHANGE_LOG.add_unseen(txn, batch_df, "change_id")

    return start_stream_job(
        enriched_changes, warehouse, "change_log", process_batch, interval
    )


def track_orders(
    shop: Shop, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain `live_orders`. Deletes are kept as tombstones, so an older change arriving late cannot undo them."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        _LATEST_CHANGES.add(txn, get_latest_changes(batch_df))

    return start_stream_job(
        shop.changes.drop("received_at"),
        warehouse,
        "live_orders",
        process_batch,
        interval,
    )


def live_orders(stored: Snapshot) -> DataFrame:
    """Return the latest state of each order, excluding deleted orders."""
    return (
        _LATEST_CHANGES.read(stored)
        .filter(~is_delete())
        .select(*ORDERS.columns, "change_id", "changed_at")
    )


def count_hourly_orders(
    shop: Shop, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain `HOURLY_ORDERS`: on-time orders, their distinct customers, and late orders per hour and payment method.

    Distinct counts are not additive, so each batch recomputes exactly those hours for which it has new orders.
    """
    placements = shop.changes.filter(col("op") == "insert").select(
        "change_id",
        col("changed_at").cast("date").alias("day"),
        hour_start("changed_at").alias("hour_start"),
        "payment_method",
        "customer_id",
        is_late().alias("is_late"),
    )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        new_placements = _ORDER_PLACEMENTS.add_unseen(txn, batch_df, "change_id")
        is_on_time = ~col("is_late")
        hourly_counts = (
            _ORDER_PLACEMENTS.near(txn, new_placements)
            .join(
                new_placements.select("hour_start").distinct(),
                "hour_start",
                "left_semi",
            )
            .groupBy(*_HOURLY_KEYS)
            .agg(
                count_if(is_on_time).alias("orders"),
                count_distinct(when(is_on_time, col("customer_id"))).alias("customers"),
                count_if("is_late").alias("late_orders"),
            )
        )
        HOURLY_ORDERS.update(txn, hourly_counts)

    return start_stream_job(
        placements, warehouse, "hourly_orders", process_batch, interval
    )


def match_returns(
    shop: Shop, warehouse: Warehouse, interval: str | None = None, period_days: int = 30
) -> StreamingQuery:
    """Join each return to its order's placements in the preceding `period_days`, and append to `RETURN_MATCHES`.

    Either event may arrive first. A match is written by the batch that contains the second to arrive.
    """
    is_return = (col("op") == "update") & (col("status") == RETURNED)
    events = shop.changes.filter((col("op") == "insert") | is_return).select(
        "change_id",
        "order_id",
        "customer_id",
        "changed_at",
        is_return.alias("is_return"),
    )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        txn.define(_RETURN_EVENTS.name, batch_df.schema)
        history_df = _RETURN_EVENTS.read(txn)
        new_df = _RETURN_EVENTS.add_unseen(txn, batch_df, "change_id")
        prior_df = filter_by_key_ranges(history_df, new_df, "order_id")
        new_order_matches = _join_returns_within_period(
            new_df, prior_df.unionByName(new_df), period_days
        )
        RETURN_MATCHES.add(
            txn,
            new_order_matches.unionByName(
                _join_returns_within_period(prior_df, new_df, period_days)
            ),
        )

    return start_stream_job(
        events, warehouse, "return_matches", process_batch, interval
    )


def _join_returns_within_period(
    placed_df: DataFrame, returned_df: DataFrame, period_days: int
) -> DataFrame:
    """Range join placements to returns in bins of `period_days`. A placement joins only its own bin and the next."""
    time_bin = floor(unix_date(col("changed_at").cast("date")) / period_days)
    placements = placed_df.filter(~col("is_return")).select(
        col("change_id").alias("placed_change_id"),
        "order_id",
        col("changed_at").alias("placed_at"),
        explode(array(time_bin, time_bin + 1)).alias("band"),
    )
    returns = returned_df.filter("is_return").select(
        col("change_id").alias("return_change_id"),
        "order_id",
        "customer_id",
        col("changed_at").alias("returned_at"),
        time_bin.alias("band"),
    )
    deadline = col("placed_at") + make_dt_interval(lit(period_days))
    return (
        placements.join(returns, ["order_id", "band"])
        .filter(col("returned_at").between(col("placed_at"), deadline))
        .select(
            "placed_change_id",
            "return_change_id",
            "order_id",
            "customer_id",
            "placed_at",
            "returned_at",
        )
    )
