"""Continuously ingest the stores' order files, deduplicating by order and quarantining invalid records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    min_by,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from ordermill.operators.frames import matching
from ordermill.operators.validation import parse_csv_records
from ordermill.schema import COMPLETED, ORDERS
from ordermill.session import run_concurrently
from ordermill.sources.scratch import materialise
from ordermill.sources.shop import Shop
from ordermill.sources.warehouse import Transaction, Snapshot, Warehouse
from ordermill.streaming.batches import IncrementalTable, start_stream_job


def _sum_file_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("file_name").agg(
        F.sum("records").alias("records"), F.sum("rejected").alias("rejected")
    )


INGESTED_ORDERS = IncrementalTable("filed_orders", clustered_by="order_id")
REJECTED_RECORDS = IncrementalTable("rejected_order_records")
_FILE_COUNTS = IncrementalTable("order_file_counts_parts", _sum_file_counts)


def ingest_order_files(
    shop: Shop, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Parse the `order_csv` stream into `INGESTED_ORDERS`. Invalid rows go to `REJECTED_RECORDS` with their outcome."""
    records = shop.table("order_csv")

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        is_valid = col("outcome") == "ok"
        parsed = materialise(batch_df, "parsed-records")
        counts = parsed.groupBy("file_name").agg(
            count("*").alias("records"), count_if(~is_valid).alias("rejected")
        )
        run_concurrently(
            txn.spark,
            lambda: _upsert_orders(
                txn,
                parsed.filter(is_valid).select(
                    *ORDERS.columns, "record_id", "file_name"
                ),
            ),
            lambda: REJECTED_RECORDS.add(
                txn, parsed.filter(~is_valid).select(*records.columns, "outcome")
            ),
            lambda: _FILE_COUNTS.add(txn, counts),
        )

    return start_stream_job(
        parse_csv_records(records), warehouse, "order_files", process_batch, interval
    )


def _upsert_orders(txn: Transaction, batch_df: DataFrame) -> None:
    """Upsert orders, keeping the lowest `record_id` for each. The table is rewritten only if a lower id comes later."""
    txn.define(INGESTED_ORDERS.name, batch_df.schema)
    existing_df = INGESTED_ORDERS.read(txn).select(
        "order_id", col("record_id").alias("rival")
    )
    deduplicated_df = (
        batch_df.groupBy("order_id")
        .agg(min_by(struct(*batch_df.columns), "record_id").alias("first"))
        .select("first.*")
        .join(matching(existing_df, batch_df, "order_id"), "order_id", "left")
        .filter(isnull("rival") | (col("record_id") < col("rival")))
    )
    upserts_df = materialise(deduplicated_df, "first-records")
    updates_df = upserts_df.filter(isnotnull("rival")).drop("rival")
    if not updates_df.isEmpty():
        txn.merge(INGESTED_ORDERS.name, updates_df.select("order_id"), updates_df)
    INGESTED_ORDERS.add(txn, upserts_df.filter(isnull("rival")))


def file_report(stored: Snapshot) -> DataFrame:
    """Return per-file counts of total, rejected, duplicate and loaded records, and of loaded Completed orders."""
    loaded_counts = (
        INGESTED_ORDERS.read(stored)
        .groupBy("file_name")
        .agg(
            count("*").alias("loaded"),
            count_if(col("status") == COMPLETED).alias("completed"),
        )
    )
    duplicates = col("records") - col("rejected") - col("loaded")
    return (
        _FILE_COUNTS.read(stored)
        .join(loaded_counts, "file_name", "left")
        .fillna(0)
        .select(
            "file_name",
            "records",
            "rejected",
            duplicates.alias("duplicates"),
            "loaded",
            "completed",
        )
    )
