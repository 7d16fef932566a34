"""DataFrame utilities shared by the corpus operators. All of them run in the JVM."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    floor,
    from_json,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from ordermill.functions.draws import KeyedRandom
from ordermill.session import FORCE_SKEW_JOINS, temporary_conf, get_shuffle_partitions
from ordermill.sources.scratch import scratch_path, scratch_scope, write_and_reload

ROW = "row"
POSITION = "position"

# A `POSITION` holds the partition id in its upper bits and the row index within the partition in this many lower bits.
ROW_INDEX_BITS = 33

# Hash partitioning is balanced only if each partition gets several keys.
KEYS_PER_PARTITION = 8

# Checkpoints force skew join handling, even at the cost of an extra shuffle, and clean up shuffle files afterwards.
_CHECKPOINT_CONF = {
    FORCE_SKEW_JOINS: "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def nest_columns(df: DataFrame, **inputs: Column | str) -> DataFrame:
    """Select an operator's `inputs` and nest all original columns in the `ROW` struct to avoid name collisions."""
    fields = [f"_{index}" for index in range(len(df.columns))]
    return (
        df.select("*", *inputs.values())
        .toDF(*fields, *inputs)
        .select(struct(*fields).alias(ROW), *inputs)
    )


def unnest_columns(df: DataFrame, original_df: DataFrame, *outputs: str) -> DataFrame:
    """Undo `nest_columns(original_df)` and add `outputs`, which replace any original columns with the same name."""
    restored = [
        (index, name)
        for index, name in enumerate(original_df.columns)
        if name.lower() not in outputs
    ]
    return df.select(
        *(col(ROW)[f"_{index}"].alias(name) for index, name in restored), *outputs
    )


def get_nested_field(original_df: DataFrame, column: str) -> str:
    """Return the name of the `ROW` field that holds `column` after `nest_columns(original_df)`."""
    return f"_{[name.lower() for name in original_df.columns].index(column)}"


def coalesce_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def checkpoint_to_scratch(df: DataFrame, label: str) -> DataFrame:
    """Eagerly write `df` to shared scratch space with zstd compression and read it back, truncating its lineage."""
    return _checkpoint_to_path(df, scratch_path(df.sparkSession, label))


def checkpoint_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Like `checkpoint_to_scratch`, for a multi-step computation. Intermediate scratch data is deleted afterwards."""
    path = scratch_path(spark, label)
    with scratch_scope(spark):
        return _checkpoint_to_path(compute(), path)


def _checkpoint_to_path(df: DataFrame, path: str) -> DataFrame:
    with temporary_conf(df.sparkSession, _CHECKPOINT_CONF):
        return write_and_reload(df, path, "zstd")


def store_bucketed(df: DataFrame, key: str, path: str) -> DataFrame:
    """Write `df` to a new `path`, bucketed by `key` so later joins and aggregations on that key avoid a shuffle."""
    spark = df.sparkSession
    table = f"ordermill_{uuid4().hex}"
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    writer = df.write.bucketBy(min(get_shuffle_partitions(spark), max_buckets), key)
    writer.saveAsTable(table, "parquet", path=path, compression="zstd")
    try:
        return spark.table(table)
    finally:
        # Bucketing requires a catalog table. It is external, so the resolved DataFrame remains valid after the drop.
        spark.sql(f"DROP TABLE {table}")


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Embed a small table in the query plan, so reading it starts no Python worker. Pass binary values as Base64."""
    row_type = StructType.fromDDL(schema)
    rows_json = json.dumps([dict(zip(row_type.names, row)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), ArrayType(row_type)))
    )


def literal_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in a single call, regardless of its length."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def count_at_most(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements <= `value` in an ascending array of size `length`, using binary search."""
    strides = literal_array(
        [1 << bit for bit in reversed(range(length.bit_length()))], "int"
    )

    def advance(count: Column, stride: Column) -> Column:
        return when(
            get(sorted_array, count + stride - 1) <= value, count + stride
        ).otherwise(count)

    return aggregate(strides, lit(0), advance)


def checkpoint_with_positions(df: DataFrame, label: str) -> DataFrame:
    """Add a unique `POSITION` to each row and checkpoint the result, so task retries cannot change the values."""
    return checkpoint_to_scratch(
        df.withColumn(POSITION, monotonically_increasing_id()), label
    )


def with_random_ranks(
    df: DataFrame, group_col: str, group_sizes: Sequence[int], seed: int
) -> DataFrame:
    """Add a dense, zero-based `rank` that orders the rows of each group uniformly at random.

    `df` must come from `checkpoint_with_positions`, with zero-based group ids that index `group_sizes`. Each group is
    range-bucketed on a random key, with more buckets for larger groups. Ranking a bucket needs only the number of rows
    in earlier buckets, so no task has to hold a whole group.
    """
    bucket_size = max(
        1.0,
        sum(group_sizes)
        / (KEYS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)),
    )
    num_buckets = literal_array(
        [math.ceil(size / bucket_size) for size in group_sizes], "long"
    )[col(group_col)]
    random_key = KeyedRandom(seed, POSITION).uniform("rank")
    bucketed = df.withColumn("lane", floor(random_key * num_buckets))
    rows_before = F.sum("count").over(
        Window.partitionBy(group_col).orderBy("lane")
    ) - col("count")
    offsets = (
        bucketed.groupBy(group_col, "lane")
        .count()
        .select(group_col, "lane", rows_before.alias("rank"))
    )
    local_rank = (
        row_number().over(
            Window.partitionBy(group_col, "lane").orderBy(random_key, POSITION)
        )
        - 1
    )
    return (
        bucketed.join(offsets, [group_col, "lane"])
        .withColumn("rank", col("rank") + local_rank)
        .drop("lane")
    )
