"""Derive current order state and status history from the order change data capture (CDC) feed.

Changes are ordered by `changed_at`, then `change_id`. Late, out-of-order or duplicate delivery does not affect results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    make_dt_interval,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from ordermill.operators.frames import union_by_name
from ordermill.operators.ordering import SLICE, with_range_slices
from ordermill.schema import ORDERS
from ordermill.sources.scratch import materialise

_SEQUENCE_COLUMNS = ("changed_at", "change_id")


def is_delete() -> Column:
    return col("op") == "delete"


def is_late(hours: int = 24) -> Column:
    """Return whether a change was received more than `hours` after its event time."""
    return col("received_at") > col("changed_at") + make_dt_interval(hours=lit(hours))


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per order, including deletes. Can be reapplied to merge results of separate batches."""
    latest = max_by(struct(*changes.columns), struct(*_SEQUENCE_COLUMNS))
    return changes.groupBy("order_id").agg(latest.alias("latest")).select("latest.*")


def drop_deleted_orders(latest_changes: DataFrame) -> DataFrame:
    """Return the non-deleted orders from the output of `get_latest_changes`."""
    return latest_changes.filter(~is_delete()).select(*ORDERS.columns)


def status_history(changes: DataFrame, skew_threshold: int = 50_000) -> DataFrame:
    """Build the SCD Type 2 status history of each order, numbered by `version`. A null status marks a deletion.

    An order with more than `skew_threshold` changes is range-partitioned into slices to spread it across tasks. One
    summary row per slice is then used to merge periods that span a boundary. The threshold does not affect results.
    """
    states = changes.select(
        "order_id",
        *_SEQUENCE_COLUMNS,
        when(~is_delete(), col("status")).alias("status"),
    )
    skewed_orders = materialise(
        states.groupBy("order_id").count().filter(col("count") > skew_threshold),
        "busy-orders",
    )
    unskewed_states = (
        states.join(skewed_orders, "order_id", "left_anti")
        .repartition("order_id")
        .distinct()
    )
    history = _runs(unskewed_states, "order_id").withColumn("version", col("run") + 1)
    if not skewed_orders.isEmpty():
        sliced = with_range_slices(
            states.join(skewed_orders, "order_id", "left_semi").distinct(),
            ["order_id", *_SEQUENCE_COLUMNS],
        )
        history = union_by_name(
            [history, _merge_runs_across_slices(_runs(sliced, "order_id", SLICE))]
        )
    return history.select(
        "order_id", "version", "status", "valid_from", "valid_to", "changes"
    )


def _runs(states: DataFrame, *partition_cols: str) -> DataFrame:
    """Group consecutive equal statuses into runs, numbered from 0 per partition. The last run has a null `valid_to`."""
    sequence_window = Window.partitionBy(*partition_cols).orderBy(*_SEQUENCE_COLUMNS)
    status_changed = (row_number().over(sequence_window) > 1) & ~col(
        "status"
    ).eqNullSafe(lag("status").over(sequence_window))
    return (
        states.withColumn("turns", status_changed.cast("long"))
        .withColumn("run", F.sum("turns").over(sequence_window))
        .groupBy(*partition_cols, "run", "status")
        .agg(F.min("changed_at").alias("valid_from"), count("*").alias("changes"))
        .withColumn(
            "valid_to",
            lead("valid_from").over(Window.partitionBy(*partition_cols).orderBy("run")),
        )
    )


def _merge_runs_across_slices(runs: DataFrame) -> DataFrame:
    """Merge per-slice runs into complete status periods."""
    return (
        runs.join(_compute_slice_boundaries(runs), ["order_id", SLICE])
        .groupBy(
            "order_id", (col("first_version") + col("run")).alias("version"), "status"
        )
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by(coalesce("valid_to", "next_slice_starts"), SLICE).alias("valid_to"),
            F.sum("changes").alias("changes"),
        )
    )


def _compute_slice_boundaries(runs: DataFrame) -> DataFrame:
    """Return the version of the first run and the start time of the next slice, for each order and slice."""
    slice_window = Window.partitionBy("order_id").orderBy(SLICE)
    starts_new_period = (row_number().over(slice_window) == 1) | ~col(
        "first_status"
    ).eqNullSafe(lag("last_status").over(slice_window))
    return (
        runs.groupBy("order_id", SLICE)
        .agg(
            min_by("status", "run").alias("first_status"),
            max_by("status", "run").alias("last_status"),
            F.min("valid_from").alias("starts"),
            F.max("run").alias("turns"),
        )
        .withColumn("new_periods", starts_new_period.cast("long") + col("turns"))
        .select(
            "order_id",
            SLICE,
            (F.sum("new_periods").over(slice_window) - col("turns")).alias(
                "first_version"
            ),
            lead("starts").over(slice_window).alias("next_slice_starts"),
        )
    )
