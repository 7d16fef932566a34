"""Test frequent product pairs and itemsets against brute-force counts of every combination in every basket."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import col, explode, lit

from ordermill.operators.baskets import (
    Baskets,
    frequent_pairs,
    frequent_sets,
    product_families,
)
from tests.support import ExecutionTracker, assert_rows, create_df


def random_baskets(seed):
    rng = Random(seed)
    return [
        rng.choices(
            range(-3, 15), [6, 3] + [1] * 16, k=rng.choice([1, 2, 3, 5, 12, 20])
        )
        for _ in range(30)
    ]


def create_order_lines(spark, baskets):
    rows = [
        (order_id, product_id)
        for order_id, basket in enumerate(baskets)
        for product_id in basket
    ]
    return create_df(spark, rows, "order_id long, product_id long")


def create_baskets(lines_df, small_limit):
    return Baskets.of(lines_df.select("order_id").distinct(), lines_df, small_limit)


def count_frequent_itemsets(baskets, sizes, min_orders):
    sorted_baskets = [sorted(set(basket)) for basket in baskets]
    counts = Counter(
        itemset
        for basket in sorted_baskets
        for size in sizes
        for itemset in combinations(basket, size)
    )
    return {itemset: count for itemset, count in counts.items() if count >= min_orders}


@pytest.mark.parametrize(
    ("small_limit", "min_orders"), [(1, 3), (2, 1), (3, 2), (4, 6), (32, 3)]
)
def test_pairs_match_brute_force_across_basket_size_thresholds(
    spark, small_limit, min_orders
):
    baskets = random_baskets(small_limit)
    pairs_df = frequent_pairs(
        create_baskets(create_order_lines(spark, baskets), small_limit), min_orders
    )
    expected = [
        (*pair, count)
        for pair, count in count_frequent_itemsets(baskets, [2], min_orders).items()
    ]
    assert_rows(pairs_df.select("product_a", "product_b", "orders"), expected)


@pytest.mark.parametrize("small_limit", [2, 32])
def test_finds_frequent_itemsets_of_all_sizes(spark, small_limit):
    baskets = random_baskets(small_limit) + [range(20, 26)] * 5
    itemsets_df = frequent_sets(
        create_baskets(create_order_lines(spark, baskets), small_limit), min_orders=5
    )
    expected = [
        (",".join(map(str, itemset)), len(itemset), count, count / len(baskets) * 100)
        for itemset, count in count_frequent_itemsets(baskets, range(2, 19), 5).items()
    ]
    assert_rows(itemsets_df, expected)


def test_bulk_orders_below_min_support_avoid_pair_explosion(spark):
    bulk_df = spark.range(100_000).select(
        explode(lit([-1, -2])).alias("order_id"), col("id").alias("product_id")
    )
    pairs_df = frequent_pairs(
        create_baskets(
            create_order_lines(spark, [[1, 2], [1, 2, 3], [4, 500_000]]).union(bulk_df),
            32,
        ),
        min_orders=3,
    )
    assert_rows(
        pairs_df.select("product_a", "product_b", "orders"),
        [(1, 2, 4), (1, 3, 3), (2, 3, 3)],
    )


def brute_force_product_families(baskets, min_orders, min_jaccard):
    order_counts = Counter(product for basket in baskets for product in set(basket))
    families = {product: {product} for product in order_counts}
    for (a, b), pair_count in count_frequent_itemsets(baskets, [2], min_orders).items():
        if (
            Fraction(pair_count, order_counts[a] + order_counts[b] - pair_count)
            >= min_jaccard
        ):
            families |= dict.fromkeys(merged := families[a] | families[b], merged)
    return [
        (product, order_counts[product], min(members), len(members))
        for product, members in families.items()
    ]


@pytest.mark.parametrize(("small_limit", "tenths"), [(1, 5), (4, 4), (32, 6)])
def test_families_match_brute_force_across_basket_size_thresholds(
    spark, small_limit, tenths
):
    rng = Random(small_limit)
    baskets = []
    min_jaccard = Fraction(tenths, 10)
    for start in range(0, 400, 10):
        product_ids = range(start, start + 12)
        baskets += [
            rng.sample(product_ids, rng.choice([1, 1, 2, 3, 6, 11]))
            for _ in range(rng.randint(4, 16))
        ]
    expected = brute_force_product_families(baskets, 3, min_jaccard)
    assert 20 < sum(size > 1 for *_, size in expected) < len(expected)
    assert_rows(
        product_families(
            create_baskets(create_order_lines(spark, baskets), small_limit),
            3,
            min_jaccard,
        ),
        expected,
    )


def test_identical_bulk_orders_form_one_family_without_pair_explosion(spark):
    bulk_df = spark.range(20_000).select(
        explode(lit([-1, -2, -3])).alias("order_id"), col("id").alias("product_id")
    )
    lines_df = create_order_lines(
        spark, [[product] for product in range(5000)] + [[0]] * 30
    ).union(bulk_df)
    tracker = ExecutionTracker(spark)
    families_df = (
        product_families(create_baskets(lines_df, 32))
        .select("family_id", "family_size")
        .distinct()
    )
    assert_rows(families_df, [(0, 1), (1, 19_999)])
    assert 60_000 <= tracker.most_rows() < 200_000


def test_duplicate_baskets_do_not_inflate_intermediate_row_counts(spark):
    lines_df = (
        spark.range(100_000)
        .toDF("order_id")
        .withColumn("product_id", explode(lit([*range(10)])))
    )
    baskets = create_baskets(lines_df, 32)
    tracker = ExecutionTracker(spark)
    assert_rows(
        frequent_sets(baskets).groupBy("orders").count(), [(100_000, 2**10 - 11)]
    )
    assert tracker.most_rows() == 100_000


def test_baskets_differing_only_in_infrequent_items_are_expanded_once(spark):
    baskets = create_baskets(
        create_order_lines(
            spark, [[*range(10), extra_id] for extra_id in range(10, 2010)]
        ),
        32,
    )
    tracker = ExecutionTracker(spark)
    assert_rows(frequent_sets(baskets).groupBy("orders").count(), [(2000, 2**10 - 11)])
    assert tracker.most_rows() == 2000 * 55
