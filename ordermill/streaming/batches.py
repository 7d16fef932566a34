"""Shared streaming utilities: exactly-once micro-batches and tables with cheap incremental updates.

Lateness in these feeds is unbounded: a duplicate, an order line or a correction can arrive weeks late. A watermark
would drop such rows, and without one Spark's state store would hold the full history on the executors. Job state is
therefore stored in warehouse tables, from which each batch reads only the key ranges that it needs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ordermill.operators.frames import (
    cluster_by_key,
    union_by_name,
    filter_by_key_ranges,
)
from ordermill.sources.scratch import scratch_scope
from ordermill.sources.warehouse import Transaction, Snapshot, Warehouse

# Size-tiered compaction: this many parts of one tier are merged into a single part of the next tier.
PARTS_PER_MERGE = 8


def start_stream_job(
    stream: DataFrame,
    warehouse: Warehouse,
    job: str,
    process_batch: Callable[[Transaction, DataFrame], None],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start `job`, applying `process_batch` to each micro-batch exactly once, even across restarts.

    The query triggers every `interval`, such as "1 minute". Without one, it processes the available data and stops.
    Intermediate results are deleted after each batch.
    """

    def commit(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            if not apply_once(
                warehouse, job, batch_id, lambda txn: process_batch(txn, batch_df)
            ):
                # Consume the skipped batch: Spark commits a stateful query's state only once the batch has been read.
                batch_df.write.format("noop").mode("append").save()

    checkpoint = warehouse.folder.path(f"_streams/{job}")
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(commit)
        .option("checkpointLocation", checkpoint)
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()


def apply_once(
    warehouse: Warehouse,
    job: str,
    batch_id: int,
    write_batch: Callable[[Transaction], None],
) -> bool:
    """Commit a batch's writes atomically with its id. Skip an already committed batch and return False."""
    with warehouse.change() as txn:
        committed_id = txn.notes.get(f"{job}.batch", -1)
        if batch_id not in (committed_id, committed_id + 1):
            raise RuntimeError(
                f"The checkpoint of {job} is at batch {batch_id}, but its tables are at {committed_id}."
            )
        if batch_id > committed_id:
            write_batch(txn)
            txn.notes[f"{job}.batch"] = batch_id
    return batch_id > committed_id


def has_run(snapshot: Snapshot, job: str) -> bool:
    return f"{job}.batch" in snapshot.notes


@dataclass(frozen=True)
class SummaryTable:
    """A time-based aggregate that is small enough to rewrite in every batch. `combine` reduces rows to one per key."""

    name: str
    combine: Callable[[DataFrame], DataFrame]

    def update(self, txn: Transaction, df: DataFrame) -> None:
        txn.replace(
            self.name,
            self.combine(
                union_by_name([self.read(txn), df]) if self.name in txn else df
            ),
        )

    def read(self, snapshot: Snapshot) -> DataFrame:
        return snapshot.read(self.name)


@dataclass(frozen=True)
class IncrementalTable:
    """A large table to which each batch appends a part, so write cost scales with batch size rather than table size.

    A table with one row per key is merge-on-read: `read` merges its parts with `combine`. Updating rows in place would
    rewrite nearly every file in every batch, since a batch's keys are scattered across the files.

    For a table used in lookups, set `clustered_by` to the lookup column. The files of each part, new or compacted, then
    hold disjoint, sorted ranges of that column.
    """

    name: str
    combine: Callable[[DataFrame], DataFrame] | None = None
    clustered_by: str | None = None

    def add(self, txn: Transaction, df: DataFrame) -> DataFrame:
        """Append a batch and return its rows as stored. For a keyed table, `df` must already have one row per key."""
        num_appends = txn.notes.get(f"{self.name}.added", 0)
        if num_parts := _parts_to_merge(num_appends):
            txn.compact(self.name, num_parts, self._compacted)
        txn.notes[f"{self.name}.added"] = num_appends + 1
        return txn.append(
            self.name,
            cluster_by_key(df, self.clustered_by) if self.clustered_by else df,
        )

    def add_unseen(self, txn: Transaction, df: DataFrame, *keys: str) -> DataFrame:
        """Like `add`, but only for distinct rows with new `keys`. Assumes duplicates share a `clustered_by` value."""
        new_df = df.distinct()
        if self.name in txn:
            existing_df = self.near(txn, df).join(new_df, list(keys), "left_semi")
            new_df = new_df.join(existing_df, list(keys), "left_anti")
        return self.add(txn, new_df)

    def near(self, snapshot: Snapshot, keys_df: DataFrame) -> DataFrame:
        """Return the rows within the `clustered_by` key ranges of `keys_df`, skipping most of the table's files."""
        return filter_by_key_ranges(self.read(snapshot), keys_df, self.clustered_by)

    def read(self, snapshot: Snapshot) -> DataFrame:
        df = snapshot.read(self.name)
        return (
            self.combine(df)
            if self.combine and len(snapshot.parts(self.name)) > 1
            else df
        )

    def _compacted(self, df: DataFrame) -> DataFrame:
        merged_df = self.combine(df) if self.combine else df
        if self.clustered_by:
            return cluster_by_key(merged_df, self.clustered_by)
        return merged_df if self.combine else merged_df.hint("rebalance")


def _parts_to_merge(num_appends: int) -> int:
    """Return how many recent parts to compact. Tiering keeps the part count and write amplification logarithmic."""
    full_tiers = 0
    while num_appends and num_appends % PARTS_PER_MERGE == 0:
        num_appends //= PARTS_PER_MERGE
        full_tiers += 1
    return full_tiers * (PARTS_PER_MERGE - 1) + 1 if full_tiers else 0
