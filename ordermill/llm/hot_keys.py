"""Salted join of per-key results back to their rows, for skewed data where one key may cover much of the corpus.

Spark's adaptive skew handling uses the compressed size of a shuffle partition. Duplicate texts compress to almost
nothing, so the hottest keys can go undetected. This module splits hot keys by row count instead.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    log2,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from ordermill.session import get_shuffle_partitions

SALT_BUCKET = "lane"


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key_counts: DataFrame,
    how: str = "inner",
    salt: Column | None = None,
) -> DataFrame:
    """Inner or left join `df` to a `lookup` with few rows per key, salting hot keys to spread them across tasks.

    `key_counts` holds the key columns followed by each key's row count in `df`. It is read twice, may omit rare keys,
    and affects only the partitioning, never the result. A hot key's rows are assigned to buckets by the integer
    `salt`, and its `lookup` rows are replicated to each bucket. The default salt is the source partition ID, which
    can separate even identical rows and is stable across task retries.
    """
    join_keys = key_counts.columns[:-1]
    num_buckets = _salt_buckets_per_key(key_counts)
    salt = spark_partition_id() if salt is None else salt
    # Null keys never match, so their rows need no replicated lookup rows and can go to any bucket.
    has_null_key = reduce(or_, map(isnull, join_keys))
    salted = df.withColumn(
        SALT_BUCKET, when(has_null_key, salt).otherwise(pmod(salt, num_buckets))
    )
    replicated = lookup.withColumn(
        SALT_BUCKET, explode(sequence(lit(0), num_buckets - 1))
    )
    return salted.join(replicated, [*join_keys, SALT_BUCKET], how).drop(SALT_BUCKET)


def _salt_buckets_per_key(key_counts: DataFrame) -> Column:
    """Return the smallest power of two that splits a key into buckets no larger than an average shuffle partition.

    The number of keys above that size is less than the partition count, which bounds the collect and the replication.
    """
    *join_keys, count_col = key_counts.columns
    rows_per_partition = max(
        1.0,
        (key_counts.agg(F.sum(count_col)).first()[0] or 0)
        / get_shuffle_partitions(key_counts.sparkSession),
    )
    key_hash = xxhash64(*join_keys)
    skew_ratio = col(count_col) / rows_per_partition
    hashes_by_bucket_count = defaultdict(list)
    for hot_key_hash, exponent in (
        key_counts.filter(skew_ratio > 1)
        .select(key_hash, ceil(log2(skew_ratio)))
        .collect()
    ):
        hashes_by_bucket_count[1 << exponent].append(hot_key_hash)
    return coalesce(
        *(
            when(key_hash.isin(hashes), num_buckets)
            for num_buckets, hashes in hashes_by_bucket_count.items()
        ),
        lit(1),
    )
