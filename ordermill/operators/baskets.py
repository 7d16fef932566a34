"""Market basket analysis: frequent pairs, frequent itemsets and product families. All counts are exact.

A basket is the set of products on an order. A small basket generates a bounded number of pairs per line, but the pair
count of a bulk order is quadratic in its size. Large baskets therefore use the prefix filter from set-similarity joins
(Chaudhuri, Ganti and Kaushik, ICDE 2006): to find pairs that share t baskets, each product's t - 1 largest baskets are
excluded from candidate generation. Such a pair still co-occurs in the smallest basket it shares, and the excluded
baskets are then checked for the candidate pairs only. As a result, the t - 1 largest orders generate no pairs, and the
next largest generates only pairs that are in the result.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_join,
    array_size,
    array_union,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ordermill.functions.numbers import coalesce_zero, percent, safe_divide, sum_or_zero
from ordermill.operators.components import with_components
from ordermill.operators.frames import union_by_name
from ordermill.session import run_concurrently, get_shuffle_partitions
from ordermill.sources.scratch import materialise, materialise_all

MAX_SMALL_BASKET_SIZE = 32
PAIRS_PER_TASK = 2_000_000
_PAIR_COLUMNS = ["product_a", "product_b"]


@dataclass(frozen=True)
class Baskets:
    """Materialised baskets, plus `product_orders`, the number of `orders` containing each `product_id`.

    `small` has one row per basket with its sorted `products`, representing `weight` orders. `large` has one row per
    order and product, with the order's line count as `size`, so no single row or task has to hold a bulk order.
    """

    small: DataFrame
    large: DataFrame
    product_orders: DataFrame
    small_limit: int

    @classmethod
    def of(
        cls,
        orders: DataFrame,
        lines: DataFrame,
        small_limit: int = MAX_SMALL_BASKET_SIZE,
    ) -> Baskets:
        """Build baskets for `orders`. `small_limit` selects between two exact methods and does not affect results."""
        order_ids = orders.select("order_id")
        items = lines.select("order_id", "product_id")
        sizes = items.groupBy("order_id").agg(F.count("*").alias("size"))
        bulk = materialise(sizes.filter(col("size") > small_limit), "bulk-orders")
        products = sort_array(collect_set("product_id")).alias("products")
        small, large = materialise_all(
            small=items.join(bulk, "order_id", "left_anti")
            .groupBy("order_id")
            .agg(products)
            .join(order_ids, "order_id"),
            large=items.join(bulk, "order_id").distinct().join(order_ids, "order_id"),
        )
        basket_items = small.select(explode("products").alias("product_id")).union(
            large.select("product_id")
        )
        product_orders = materialise(
            basket_items.groupBy("product_id").agg(F.count("*").alias("orders")),
            "product-orders",
        )
        return cls(
            small.withColumn("weight", lit(1)), large, product_orders, small_limit
        )

    def count(self) -> int:
        weights = self.small.select("weight").union(
            self.large.select("order_id").distinct().select(lit(1))
        )
        return weights.agg(sum_or_zero("weight")).first()[0]

    def with_equal_ones_merged(self) -> Baskets:
        """Return a copy with identical small baskets deduplicated and their weights summed."""
        distinct_baskets = self.small.groupBy("products").agg(
            F.min("order_id").alias("order_id"), sum_or_zero("weight").alias("weight")
        )
        return replace(self, small=materialise(distinct_baskets, "distinct-baskets"))


def _pairs_in_small_baskets(baskets: Baskets) -> DataFrame:
    exploded = baskets.small.select(
        "*", posexplode("products").alias("place", "product_a")
    )
    later_products = F.slice("products", col("place") + 2, baskets.small_limit)
    return exploded.select(
        "order_id", "weight", "product_a", explode(later_products).alias("product_b")
    )


def _pairs_in_large_baskets(baskets: Baskets, excluded_baskets: DataFrame) -> DataFrame:
    """Pair the products that pass the prefix filter. The self-join is salted to spread a basket across tasks."""
    is_excluded = coalesce(array_contains("sat_out", col("order_id")), lit(False))
    prefix_items = baskets.large.join(excluded_baskets, "product_id", "left").filter(
        ~is_excluded
    )
    num_salts = ceil(col("size") / baskets.small_limit**2)
    # Spark would size the join's partitions by its small input, so derive their number from the estimated output.
    estimated_pairs = (
        prefix_items.groupBy("order_id")
        .count()
        .agg(sum_or_zero(col("count") ** 2))
        .first()[0]
    )
    num_partitions = min(
        1 + int(estimated_pairs // PAIRS_PER_TASK),
        get_shuffle_partitions(prefix_items.sparkSession),
    )

    def build_join_side(product_col: str, salt: Column) -> DataFrame:
        salted = prefix_items.select(
            "order_id", col("product_id").alias(product_col), salt.alias("strip")
        )
        return salted.repartition(num_partitions, "order_id", "strip")

    left = build_join_side("product_a", pmod(xxhash64("product_id"), num_salts))
    right = build_join_side("product_b", explode(sequence(lit(0), num_salts - 1)))
    pairs = left.join(right, ["order_id", "strip"]).filter(
        col("product_a") < col("product_b")
    )
    return pairs.select("order_id", lit(1).alias("weight"), *_PAIR_COLUMNS)


def _find_pairs(baskets: Baskets, min_orders: int) -> tuple[DataFrame, DataFrame]:
    """Return `frequent_pairs` and distinct (order_id, weight, product_a, product_b) rows covering their occurrences."""
    size_window = Window.partitionBy("product_id").orderBy(desc("size"), "order_id")
    excluded_baskets = materialise(
        baskets.large.withColumn("place", row_number().over(size_window))
        .filter(col("place") < min_orders)
        .groupBy("product_id")
        .agg(collect_list("order_id").alias("sat_out")),
        "sat-out-baskets",
    )
    occurrences = _pairs_in_small_baskets(baskets).unionByName(
        _pairs_in_large_baskets(baskets, excluded_baskets)
    )
    max_extra_orders = least(
        coalesce_zero(array_size("sat_out_a")), coalesce_zero(array_size("sat_out_b"))
    )
    candidates = materialise(
        occurrences.groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("weight").alias("orders"))
        .join(excluded_baskets.toDF("product_a", "sat_out_a"), "product_a", "left")
        .join(excluded_baskets.toDF("product_b", "sat_out_b"), "product_b", "left")
        .filter(col("orders") + max_extra_orders >= min_orders),
        "candidate-pairs",
    )
    extra_occurrences = candidates.select(
        *_PAIR_COLUMNS, explode(array_union("sat_out_a", "sat_out_b")).alias("order_id")
    )
    for product_col in _PAIR_COLUMNS:
        basket_items = baskets.large.withColumnRenamed("product_id", product_col)
        extra_occurrences = extra_occurrences.join(
            basket_items, ["order_id", product_col], "left_semi"
        )
    frequent = (
        union_by_name([candidates, extra_occurrences.withColumn("orders", lit(1))])
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("orders").alias("orders"))
        .filter(col("orders") >= min_orders)
        .join(baskets.product_orders.toDF("product_a", "orders_a"), "product_a")
        .join(baskets.product_orders.toDF("product_b", "orders_b"), "product_b")
    )
    return frequent, occurrences.unionByName(
        extra_occurrences.withColumn("weight", lit(1))
    )


def frequent_pairs(baskets: Baskets, min_orders: int = 3) -> DataFrame:
    """Return pairs (`product_a` < `product_b`) with `orders` >= `min_orders`, plus totals `orders_a` and `orders_b`."""
    return _find_pairs(baskets, min_orders)[0]


def basket_pairs(baskets: Baskets, min_orders: int = 3) -> DataFrame:
    """Return frequent pairs with their lift and association rule confidence in both directions."""
    return frequent_pairs(baskets, min_orders).select(
        *_PAIR_COLUMNS,
        "orders",
        safe_divide("orders", "orders_a").alias("confidence_a"),
        safe_divide("orders", "orders_b").alias("confidence_b"),
        safe_divide(
            col("orders") * 1.0 * baskets.count(),
            col("orders_a") * 1.0 * col("orders_b"),
        ).alias("lift"),
    )


def frequent_sets(baskets: Baskets, min_orders: int = 10) -> DataFrame:
    """Return every itemset of two or more products that occurs in at least `min_orders` baskets.

    Itemsets grow by one product per pass: two frequent itemsets with the same prefix (`stem`) in the same basket form a
    candidate. Each prefix starts with the itemset's least frequent product, so a best seller never has to be combined
    with every co-occurring product. Identical baskets are deduplicated first, so repeat sales of a bundle add no work.
    """
    pairs, pair_occurrences = _find_pairs(baskets.with_equal_ones_merged(), min_orders)
    a_is_rarer = col("orders_a") <= col("orders_b")
    pair_itemsets = pairs.select(
        *_PAIR_COLUMNS,
        array(when(a_is_rarer, col("product_a")).otherwise(col("product_b"))).alias(
            "stem"
        ),
        when(a_is_rarer, col("product_b")).otherwise(col("product_a")).alias("tip"),
        "orders",
    )
    levels = [materialise(pair_itemsets, "frequent-sets")]
    occurrences = _deduplicate_baskets(pair_occurrences.join(levels[0], _PAIR_COLUMNS))
    while not levels[-1].isEmpty():
        candidates = materialise(_extend_itemsets(occurrences), "set-occurrences")
        support_counts = candidates.groupBy("stem", "tip").agg(
            F.sum("weight").alias("orders")
        )
        levels.append(
            materialise(
                support_counts.filter(col("orders") >= min_orders), "frequent-sets"
            )
        )
        occurrences = candidates.join(levels[-1], ["stem", "tip"], "left_semi")
    products = sort_array(array_append("stem", col("tip")))
    return union_by_name(
        level.select("stem", "tip", "orders") for level in levels
    ).select(
        array_join(products.cast("array<string>"), ",").alias("product_ids"),
        size(products).alias("set_size"),
        "orders",
        percent("orders", lit(baskets.count())).alias("support_pct"),
    )


def _fingerprint(*columns: str) -> Column:
    """Aggregate a group's distinct values into a 128-bit hash, since the full set may be too large for one row."""
    return struct(
        *(bit_xor(xxhash64(lit(salt), *columns)).alias(salt) for salt in "xy")
    )


def _deduplicate_baskets(pair_occurrences: DataFrame) -> DataFrame:
    """Merge baskets with the same frequent pairs into one weighted basket, since they generate the same itemsets."""
    pair_occurrences = materialise(
        pair_occurrences.select("order_id", "weight", "stem", "tip"), "set-occurrences"
    )
    fingerprints = pair_occurrences.groupBy("order_id", "weight").agg(
        _fingerprint("stem", "tip").alias("pairs")
    )
    representatives = fingerprints.groupBy("pairs").agg(
        F.min("order_id").alias("order_id"), F.sum("weight").alias("weight")
    )
    return pair_occurrences.drop("weight").join(representatives, "order_id")


def _extend_itemsets(occurrences: DataFrame) -> DataFrame:
    itemsets = occurrences.select("order_id", "weight", "stem", "tip")
    return (
        itemsets.withColumnRenamed("tip", "joint")
        .join(itemsets, ["order_id", "weight", "stem"])
        .filter(col("joint") < col("tip"))
        .select(
            "order_id",
            "weight",
            array_append("stem", col("joint")).alias("stem"),
            "tip",
        )
    )


def product_families(
    baskets: Baskets, min_orders: int = 3, min_overlap: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Group products into families: (product_id, orders, family_id, family_size).

    Two products have an edge if they share at least `min_orders` baskets and the Jaccard similarity of their basket
    sets is at least `min_overlap`. Families are the connected components of this graph.

    Pairs in bulk orders are never enumerated. Products that occur in exactly the same large baskets form a group
    (`lot`), represented by its least frequent product, and only groups are paired. If two products have an edge based
    on large baskets alone, each also has one to the other's representative, and the representatives to each other.
    Edges to representatives therefore produce the same components.
    """

    def meets_thresholds(shared_orders: Column) -> Column:
        union_size = col("orders_a") + col("orders_b") - shared_orders
        return (shared_orders >= min_orders) & (
            shared_orders * min_overlap.denominator
            >= union_size * min_overlap.numerator
        )

    groups = _group_by_large_baskets(baskets)
    small_basket_edges, group_edges = run_concurrently(
        groups.sparkSession,
        lambda: _edges_in_small_baskets(baskets, groups, meets_thresholds),
        lambda: _edges_between_groups(baskets, groups, meets_thresholds, min_orders),
    )
    return with_components(
        baskets.product_orders,
        "product_id",
        small_basket_edges.union(group_edges),
        "family",
    )


def _group_by_large_baskets(baskets: Baskets) -> DataFrame:
    """Group products that occur in the same large baskets: (product_id, orders, bulk, lot).

    `bulk` is the number of large baskets containing the product, and `lot` is its group's least frequent product.
    """
    product_stats = baskets.large.groupBy("product_id").agg(
        F.count("*").alias("bulk"), _fingerprint("order_id").alias("baskets")
    )
    product_stats = product_stats.join(baskets.product_orders, "product_id")
    representatives = product_stats.groupBy("baskets").agg(
        F.min(struct("orders", "product_id"))["product_id"].alias("lot")
    )
    return materialise(
        product_stats.join(representatives, "baskets").select(
            "product_id", "orders", "bulk", "lot"
        ),
        "lots",
    )


def _edges_in_small_baskets(
    baskets: Baskets, groups: DataFrame, meets_thresholds: Callable[[Column], Column]
) -> DataFrame:
    """Return edges between products that share a small basket.

    Large baskets are checked only for pairs where they could change the outcome.
    """
    products = baskets.product_orders.join(
        groups.select("product_id", "bulk"), "product_id", "left"
    ).fillna(0)
    pairs = (
        _pairs_in_small_baskets(baskets)
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("weight").alias("orders"))
    )
    for side in "ab":
        pairs = pairs.join(
            products.toDF(f"product_{side}", f"orders_{side}", f"bulk_{side}"),
            f"product_{side}",
        )
    pairs = materialise(
        pairs.filter(meets_thresholds(col("orders") + least("bulk_a", "bulk_b"))),
        "candidate-links",
    )

    rarer_first = when(col("bulk_a") <= col("bulk_b"), array(*_PAIR_COLUMNS)).otherwise(
        array(*reversed(_PAIR_COLUMNS))
    )
    basket_items = baskets.large.select("order_id", "product_id")
    extra_edges = (
        pairs.filter(~meets_thresholds(col("orders")))
        .withColumns({"rarer": rarer_first[0], "other": rarer_first[1]})
        .join(basket_items.toDF("order_id", "rarer"), "rarer")
        .join(
            basket_items.toDF("order_id", "other"), ["order_id", "other"], "left_semi"
        )
        .groupBy(*pairs.columns)
        .count()
        .filter(meets_thresholds(col("orders") + col("count")))
    )
    return (
        pairs.filter(meets_thresholds(col("orders")))
        .select(*_PAIR_COLUMNS)
        .union(extra_edges.select(*_PAIR_COLUMNS))
    )


def _edges_between_groups(
    baskets: Baskets,
    groups: DataFrame,
    meets_thresholds: Callable[[Column], Column],
    min_orders: int,
) -> DataFrame:
    """Return edges from each product to its own or another group's representative, based on large baskets only."""
    representatives = groups.filter(col("product_id") == col("lot"))
    # Prune most best sellers: they miss the thresholds even against their best possible match, a product that occurs
    # only in the same large baskets.
    representatives = representatives.withColumns(
        {"orders_a": col("orders"), "orders_b": col("bulk")}
    ).filter(meets_thresholds(col("bulk")))
    if representatives.isEmpty():
        return representatives.select("product_id", "lot")
    representative_items = baskets.large.join(
        representatives, "product_id", "left_semi"
    )
    representative_baskets = replace(
        baskets, small=baskets.small.limit(0), large=representative_items
    )
    directions = (
        struct(
            col(f"product_{src}").alias("lot"),
            col(f"product_{dst}").alias("product_b"),
            "orders",
        )
        for src, dst in ("ab", "ba")
    )
    group_pairs = frequent_pairs(representative_baskets, min_orders).select(
        inline(array(*directions))
    )
    return (
        group_pairs.union(representatives.select("lot", "product_id", "bulk"))
        .join(baskets.product_orders.toDF("product_b", "orders_b"), "product_b")
        .join(
            groups.select(
                "lot",
                col("product_id").alias("product_a"),
                col("orders").alias("orders_a"),
            ),
            "lot",
        )
        .filter(meets_thresholds(col("orders")))
        .select(*_PAIR_COLUMNS)
    )
