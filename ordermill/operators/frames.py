"""DataFrame utilities shared by several operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from heapq import nlargest
from itertools import pairwise
from math import ceil
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    count,
    floor,
    isnotnull,
    isnull,
    lit,
    pmod,
    rpad,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, DateType, StringType, StructType

from ordermill.sources.scratch import materialise

MAX_RANGES = 32
_KEY_BANDS = 4096

# A sort or an aggregation holds this many narrow rows in well under 100 MB.
ROWS_PER_TASK = 400_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def prepend_literals(df: DataFrame, **literals: object) -> DataFrame:
    """Prepend literal columns, to identify each row's source after a union."""
    return df.select(*(lit(value).alias(name) for name, value in literals.items()), "*")


def select_key_with_flag(df: DataFrame, key: str, flag_col: str) -> DataFrame:
    """Select `key` and a `flag_col` set to true. After a left join the flag is null for unmatched rows."""
    return df.select(key, lit(True).alias(flag_col))


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select(*(col(field.name).cast(field.dataType) for field in schema))


def repeated_keys(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Return duplicate `keys` with their minimum `order_col` (`earliest`) and row count (`members`).

    Joining this back replaces a window over the keys, which would send a skewed group to one task. The result is
    materialised so Spark knows its size and can broadcast it (it is usually small) or else split skewed partitions.
    """
    key_counts = df.groupBy(*keys).agg(
        F.min(order_col).alias("earliest"), count("*").alias("members")
    )
    return materialise(key_counts.filter(col("members") > 1), "repeated-keys")


def _task_count(source_df: DataFrame) -> int:
    return max(
        ceil(source_df.count() / ROWS_PER_TASK),
        source_df.sparkSession.sparkContext.defaultParallelism,
    )


def repartition_by_row_count(
    df: DataFrame, source_df: DataFrame, *keys: str
) -> DataFrame:
    """Repartition `df` by `keys`, with one partition per `ROWS_PER_TASK` rows of its upstream table `source_df`.

    Spark sizes partitions by compressed bytes, which for ids and amounts means millions of rows each. When the grouping
    keys are nearly unique, every aggregation and window in such a task holds all of those rows in memory.
    """
    return df.repartition(_task_count(source_df), *keys)


def sum_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Group by `keys` and sum all other columns, keeping their names."""
    return df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in df.drop(*keys).columns)
    )


def sum_with_skew_handling(
    df: DataFrame,
    source_df: DataFrame,
    key: str,
    *subkeys: str,
    keep_null: bool = False,
) -> DataFrame:
    """Sum `df` by `key` and `subkeys`, repartitioned by `key`. Rows with a null `key` are dropped unless `keep_null`.

    Hot keys, those with more than `ROWS_PER_TASK` rows in `source_df`, are pre-aggregated before the repartition.
    """
    num_partitions = _task_count(source_df)
    key_filter = isnotnull(key) | lit(keep_null)
    balanced_df = df.filter(key_filter)
    if hot_keys := _find_hot_keys(source_df.filter(key_filter), key, num_partitions):
        non_null_hot_keys = [value for value in hot_keys if value is not None]
        is_hot = when(isnull(key), None in hot_keys).otherwise(
            col(key).isin(non_null_hot_keys)
        )
        balanced_df = balanced_df.filter(~is_hot).unionByName(
            sum_by_keys(balanced_df.filter(is_hot), key, *subkeys)
        )
    return cast_to_schema(
        sum_by_keys(balanced_df.repartition(num_partitions, key), key, *subkeys),
        sum_by_keys(df, key, *subkeys).schema,
    )


def _find_hot_keys(source_df: DataFrame, key: str, num_partitions: int) -> list:
    """Return the keys with more than `ROWS_PER_TASK` rows. There are fewer than `num_partitions` of them.

    Rows are counted per hash bucket first, then per key only in the buckets large enough to contain a hot key.
    """

    def find_large_groups(df: DataFrame, group_col: Column | str) -> list:
        return [
            row[0]
            for row in df.groupBy(group_col)
            .count()
            .filter(col("count") > ROWS_PER_TASK)
            .collect()
        ]

    bucket = pmod(xxhash64(key), lit(4 * num_partitions))
    return find_large_groups(
        source_df.filter(bucket.isin(find_large_groups(source_df, bucket))), key
    )


def cluster_by_key(df: DataFrame, key: str) -> DataFrame:
    """Range-partition and sort `df` so each output file holds one range of `key`. A hot key spans several files."""
    return df.repartitionByRange(key, xxhash64(*df.columns)).sortWithinPartitions(key)


def filter_by_key_ranges(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter `df` to at most `MAX_RANGES` ranges of `key` that cover the keys in `keys_df`.

    Applied before a join with `keys_df`, this leaves the result unchanged but pushes the ranges down to the scan. If
    `df` is clustered by the key, Parquet statistics skip the files between ranges, so one old key does not force a scan
    of all later history.
    """
    predicates = (
        col(key).between(lit(lower), lit(upper))
        for lower, upper in _key_ranges(keys_df, key)
    )
    return df.filter(reduce(or_, predicates, lit(False)))


def _key_ranges(keys_df: DataFrame, key: str) -> list[tuple]:
    """Bucket the keys into `_KEY_BANDS` equal-width bands and return (min, max) ranges split at the widest gaps."""
    ordinals = keys_df.select(
        key, _key_to_ordinal(col(key), keys_df.schema[key].dataType).alias("at")
    ).dropna()
    start, end = ordinals.agg(F.min("at"), F.max("at")).first()
    if start is None:
        return []
    band = floor((col("at") - start) / max((end - start) / _KEY_BANDS, 1))
    bands, min_keys, max_keys = zip(
        *sorted(ordinals.groupBy(band).agg(F.min(key), F.max(key)).collect())
    )
    gaps = {i: bands[i] - bands[i - 1] for i in range(1, len(bands))}
    split_indices = sorted(
        i for i in nlargest(MAX_RANGES - 1, gaps, key=gaps.get) if gaps[i] > 1
    )
    return [
        (min_keys[first], max_keys[stop - 1])
        for first, stop in pairwise([0, *split_indices, len(bands)])
    ]


def _key_to_ordinal(key: Column, data_type: DataType) -> Column:
    """Map a numeric, date or string key to a double that is monotonically non-decreasing in the key."""
    if isinstance(data_type, StringType):
        return conv(rpad(F.hex(key), 16, "0"), 16, 10).cast("double")
    return (unix_date(key) if isinstance(data_type, DateType) else key).cast("double")


def matching(df: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
    """Semi-join `df` with `keys_df` on `keys`, pruning the scan with `filter_by_key_ranges` on the first key."""
    return filter_by_key_ranges(df, keys_df, keys[0]).join(
        keys_df, list(keys), "left_semi"
    )
