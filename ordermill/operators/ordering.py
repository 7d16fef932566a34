"""Running totals and ranks over tables, or groups, that are too large to sort in one task.

A window sends its whole partition to one task. These operators range-partition the rows into slices instead, work
within each slice, and pass only one summary row per slice and group between them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, size, spark_partition_id

from ordermill.sources.scratch import materialise

SLICE = "_slice"


def with_range_slices(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition `df` into roughly equal slices and add the partition id as `SLICE`. Tied rows share a slice.

    Spark picks the boundaries by sampling, so the result is materialised: every later step must see the same slices.
    """
    return materialise(
        df.repartitionByRange(*order_by).withColumn(SLICE, spark_partition_id()),
        "slices",
    )


def _slice_totals(
    sliced_df: DataFrame, group_by: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    """Sum each measure over a group's preceding slices (`name`), this slice (`name_own`) and all (`name_total`)."""
    running_window = Window.partitionBy(*group_by).orderBy(SLICE)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        sliced_df.groupBy(*group_by, SLICE)
        .agg(
            *(F.sum(measure).alias(f"{name}_own") for name, measure in measures.items())
        )
        .withColumns(
            {
                name: F.sum(f"{name}_own").over(running_window) - col(f"{name}_own")
                for name in measures
            }
        )
        .withColumns(
            {
                f"{name}_total": F.sum(f"{name}_own").over(full_window)
                for name in measures
            }
        )
    )


def _slice_window(
    order_by: Sequence[Column | str], group_by: Sequence[str]
) -> WindowSpec:
    window = Window.partitionBy(*group_by, SLICE).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
    **measures: Column,
) -> DataFrame:
    """For each keyword `name=measure`, add the inclusive running total `name` and the group total `name_total`.

    `order_by` must be unique within each group. Group keys and measures must not be null.
    """
    sliced_df = with_range_slices(df, [*group_by, *order_by])
    running_window = _slice_window(order_by, group_by)
    return (
        sliced_df.join(_slice_totals(sliced_df, group_by, measures), [*group_by, SLICE])
        .withColumns(
            {
                name: col(name) + F.sum(measure).over(running_window)
                for name, measure in measures.items()
            }
        )
        .drop(SLICE, *(f"{name}_own" for name in measures))
    )


def get_values_at_positions(
    df: DataFrame,
    value_cols: Sequence[str],
    group_by: Sequence[str],
    positions: Sequence[Column],
) -> DataFrame:
    """Return `value_cols` at the given positions of each sorted group, one row per entry of `positions`.

    Positions are zero-based expressions over `group_size`; the result includes `position` and `group_size`. Duplicate
    values are aggregated into counts before sorting, and only the slices containing a requested position are sorted.
    """
    value_counts = df.groupBy(*group_by, *value_cols).agg(count("*").alias("copies"))
    sliced_df = with_range_slices(value_counts, [*group_by, *value_cols])

    def is_in_slice(position: Column) -> Column:
        return position.between(col("seen"), col("seen") + col("seen_own") - 1)

    target_slices = (
        _slice_totals(sliced_df, group_by, {"seen": col("copies")})
        .withColumnRenamed("seen_total", "group_size")
        .withColumn("positions", F.filter(array(*positions), is_in_slice))
        .filter(size("positions") > 0)
    )
    return (
        sliced_df.join(target_slices, [*group_by, SLICE])
        .withColumn(
            "seen",
            col("seen") + F.sum("copies").over(_slice_window(value_cols, group_by)),
        )
        .withColumn("position", explode("positions"))
        .filter(col("position").between(col("seen") - col("copies"), col("seen") - 1))
        .select(*group_by, "group_size", "position", *value_cols)
    )
