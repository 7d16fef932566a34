"""Tests that a salted join matches an unsalted join and spreads hot keys across partitions."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from ordermill.llm.host_quality import MEASURES, with_quality_flags
from ordermill.llm.hot_keys import salted_join
from ordermill.session import temporary_conf
from tests.llm.corpus import assert_same_rows
from tests.support import fail_first_task_attempt, create_df

pytestmark = pytest.mark.usefixtures("like_a_cluster")

ROWS = 30_000


@pytest.fixture
def without_skew_handling(spark):
    with temporary_conf(
        spark,
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.enabled": "false",
        },
    ):
        yield


def skewed_rows(spark, hot_key, partitions=32):
    """Create a DataFrame in which a third of the rows share `hot_key` and the rest have unique keys."""
    key = when(col("id") % 3 == 0, lit(hot_key)).otherwise(col("id"))
    return spark.range(ROWS, numPartitions=partitions).select("id", key.alias("key"))


def assert_balanced_partitions(result):
    sizes = Counter(
        row.task for row in result.withColumn("task", spark_partition_id()).collect()
    ).values()
    assert sum(sizes) == ROWS and max(sizes) < ROWS / 8


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    "counts",
    [[], [("a", 1, 40), (None, 1, 9)], [("b", 2, 10**12)]],
    ids=["no", "true", "false"],
)
def test_salted_join_matches_unsalted_join_regardless_of_key_counts(spark, how, counts):
    keys = (
        [("a", 1)] * 40 + [(None, 1)] * 9 + [("a", None), ("a", 2), ("b", 2), ("c", 3)]
    )
    left_df = create_df(spark, keys, "host string, port int").repartition(5)
    right_rows = [
        ("a", 1, "x"),
        ("b", 2, "y"),
        ("b", 2, "z"),
        (None, 1, "n"),
        ("d", 4, "u"),
    ]
    right_df = create_df(spark, right_rows, "host string, port int, finding string")
    joined = salted_join(
        left_df,
        right_df,
        create_df(spark, counts, "host string, port int, rows long"),
        how,
    )
    assert_same_rows(
        joined, map(tuple, left_df.join(right_df, ["host", "port"], how).collect())
    )


def test_per_row_salt_balances_input_with_few_partitions(spark, without_skew_handling):
    df = skewed_rows(spark, -1, partitions=2)
    counts = df.groupBy("key").count()
    assert_balanced_partitions(salted_join(df, counts, counts, salt=F.hash("id")))


@pytest.mark.parametrize("hot_key", [-1, None])
def test_with_quality_flags_spreads_hot_host_across_partitions(
    spark, without_skew_handling, hot_key
):
    measures_df = skewed_rows(spark, hot_key).select(
        "key", *(lit(0).alias(name) for name in MEASURES)
    )
    assert_balanced_partitions(with_quality_flags(measures_df, "key"))


def test_task_retries_do_not_drop_or_duplicate_rows(spark):
    df = skewed_rows(spark, -1, partitions=4).filter("id % 100 = 0")
    counts = df.groupBy("key").count()
    assert_same_rows(
        salted_join(fail_first_task_attempt(df), counts, counts),
        map(tuple, df.join(counts, "key").collect()),
    )
