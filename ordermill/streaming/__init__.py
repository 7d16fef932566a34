"""Structured Streaming jobs that keep warehouse tables up to date."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ordermill.sources.shop import Shop
from ordermill.sources.warehouse import Snapshot, Warehouse
from ordermill.streaming import batches, changes, order_files, sales


class StreamJob(NamedTuple):
    """A job definition: its streaming input tables, a function to start it, and one to read its current result."""

    streams: Sequence[str]
    start: Callable[[Shop, Warehouse, str | None], StreamingQuery]
    result: Callable[[Snapshot], DataFrame]

    def follow_inbox(
        self, inbox: str, shop: Shop, warehouse: Warehouse, interval: str | None = None
    ) -> StreamingQuery:
        """Start the job on the files that land in `inbox`. Other tables are read from `shop` as static inputs."""
        streaming_shop = Shop.from_inbox(warehouse.spark, inbox)
        streams = {name: streaming_shop.table(name) for name in self.streams}
        return self.start(shop.with_tables(**streams), warehouse, interval)


JOBS = {
    "order_files": StreamJob(
        ["order_csv"], order_files.ingest_order_files, order_files.file_report
    ),
    "change_log": StreamJob(
        ["order_changes"], changes.log_changes, changes.CHANGE_LOG.read
    ),
    "live_orders": StreamJob(
        ["order_changes"], changes.track_orders, changes.live_orders
    ),
    "hourly_orders": StreamJob(
        ["order_changes"], changes.count_hourly_orders, changes.HOURLY_ORDERS.read
    ),
    "return_matches": StreamJob(
        ["order_changes"], changes.match_returns, changes.RETURN_MATCHES.read
    ),
    "enriched_lines": StreamJob(
        ["order_items"], sales.enrich_lines, sales.ENRICHED_LINES.read
    ),
    "customer_totals": StreamJob(
        ["shop_orders"], sales.track_customers, sales.live_rfm_base
    ),
}


def create_views(snapshot: Snapshot) -> None:
    """Register the current result of every job that has run as the temporary view `stream_<job>`."""
    for name, job in JOBS.items():
        if batches.has_run(snapshot, name):
            job.result(snapshot).createOrReplaceTempView(f"stream_{name}")
