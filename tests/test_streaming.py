"""Test that streaming jobs match a batch reference over the full input, regardless of how that input arrives."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from ordermill.operators import enrich, revenue
from ordermill.operators.validation import parse_csv_records
from ordermill.streaming import batches
from tests.support import ExecutionTracker, assert_rows, collect_rows


def is_late(change):
    return change.received_at - change.changed_at > dt.timedelta(hours=24)


def change_log(shop):
    return [
        (*change, change.changed_at.date(), is_late(change))
        for change in set(shop.changes.collect())
    ]


def live_orders(shop):
    sorted_changes = sorted(
        shop.changes.collect(), key=lambda row: (row.changed_at, row.change_id)
    )
    latest = {row.order_id: row for row in sorted_changes}
    return [
        (*row[2:8], row.change_id, row.changed_at)
        for row in latest.values()
        if row.op != "delete"
    ]


def hourly_orders(shop):
    groups = defaultdict(list)
    for change in set(shop.changes.filter("op = 'insert'").collect()):
        groups[
            change.changed_at.replace(minute=0, second=0, microsecond=0),
            change.payment_method,
        ].append(change)
    customer_ids = {
        key: [row.customer_id for row in inserts if not is_late(row)]
        for key, inserts in groups.items()
    }
    return [
        (*key, len(ids), len(set(ids)), len(groups[key]) - len(ids))
        for key, ids in customer_ids.items()
    ]


def return_matches(shop):
    changes = set(shop.changes.collect())
    return [
        (
            order.change_id,
            update.change_id,
            update.order_id,
            update.customer_id,
            order.changed_at,
            update.changed_at,
        )
        for order in changes
        for update in changes
        if (order.op, update.op, update.status, update.order_id)
        == ("insert", "update", "Returned", order.order_id)
        and dt.timedelta(0)
        <= update.changed_at - order.changed_at
        <= dt.timedelta(hours=720)
    ]


def order_files(shop):
    seen_ids = set()
    labels_by_file = defaultdict(list)
    for record in (
        parse_csv_records(shop.table("order_csv")).orderBy("record_id").collect()
    ):
        load_status = (
            "rejected"
            if record.outcome != "ok"
            else "duplicate" if record.order_id in seen_ids else "loaded"
        )
        labels_by_file[record.file_name] += [
            "record",
            load_status,
            f"{load_status} {record.status}",
        ]
        seen_ids.add(record.order_id)
    metric_labels = ("record", "rejected", "duplicate", "loaded", "loaded Completed")
    return [
        (file_name, *map(labels.count, metric_labels))
        for file_name, labels in labels_by_file.items()
    ]


def monthly_revenue(shop):
    monthly_df = revenue.monthly_metrics(
        enrich.orders_with_totals(shop, with_profit=True)
    )
    return collect_rows(
        monthly_df.select(
            "year_month", "revenue", "profit", "orders", "unique_customers"
        )
    )


def test_batch_is_applied_exactly_once_when_replayed_after_failure_or_commit(
    spark, warehouse
):
    table = batches.IncrementalTable("numbers")

    def append_row(txn):
        table.add(txn, spark.range(1))

    def append_then_fail(txn):
        append_row(txn)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        batches.apply_once(warehouse, "job", 0, append_then_fail)
    for batch_id in (0, 0, 1, 1):
        batches.apply_once(warehouse, "job", batch_id, append_row)
    assert table.read(warehouse.snapshot()).count() == 2


def test_lost_checkpoint_raises_instead_of_skipping_input(warehouse):
    for batch_id in (0, 1):
        batches.apply_once(warehouse, "job", batch_id, lambda txn: None)
    with pytest.raises(RuntimeError, match="checkpoint of job is at batch 0"):
        batches.apply_once(warehouse, "job", 0, lambda txn: None)


def test_compaction_keeps_part_count_low(spark, warehouse, monkeypatch):
    monkeypatch.setattr(batches, "PARTS_PER_MERGE", 3)
    table = batches.IncrementalTable("sums", lambda df: df.agg(F.sum("id").alias("id")))
    part_counts = []
    for value in range(1, 12):
        with warehouse.change() as txn:
            table.add(txn, spark.range(value, value + 1))
            part_counts.append(len(txn.parts("sums")))
    assert part_counts == [1, 2, 3, 2, 3, 4, 3, 4, 5, 2, 3]
    assert_rows(table.read(warehouse.snapshot()), [(66,)])


@pytest.mark.usefixtures("like_a_cluster")
def test_compaction_produces_disjoint_key_ranges_for_data_skipping(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(batches, "PARTS_PER_MERGE", 4)
    table = batches.IncrementalTable("history", clustered_by="id")
    for batch_df in (
        *(spark.range(start, 40_000, 4) for start in range(4)),
        spark.range(40_000, 40_001),
    ):
        with warehouse.change() as txn:
            table.add(txn, batch_df)
    assert len(warehouse.snapshot().parts("history")) == 2
    file_stats = (
        warehouse.read("history")
        .groupBy("_metadata.file_path")
        .agg(F.min("id"), F.max("id"))
        .collect()
    )
    key_ranges = sorted(row[1:] for row in file_stats)
    assert len(key_ranges) > 4 and all(
        prev[1] < curr[0] for prev, curr in pairwise(key_ranges)
    )

    tracker = ExecutionTracker(spark)
    with warehouse.change() as txn:
        inserted_df = table.add_unseen(
            txn, spark.range(17, 18).union(spark.range(40_000, 40_003)), "id"
        )
    assert 0 < tracker.most_rows("Scan") < 40_000 / 4
    assert_rows(inserted_df, [(40_001,), (40_002,)])
