"""Recommend products a buyer has not yet purchased, ranked by product family affinity and overall popularity.

A product's score is its share of all baskets, plus its share of its family's sales times that family's share of the
buyer's recency-weighted purchases. The ranking within a family is therefore the same for every buyer, so each ranked
list (per family or catalogue-wide) is read only as deep as needed to fill the top N. This pruning is exact and bounds
the number of candidates scored per purchase, regardless of order or family size.
"""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from ordermill.functions.numbers import safe_divide, round_half_even
from ordermill.operators import enrich
from ordermill.operators.baskets import Baskets, product_families
from ordermill.operators.ordering import with_running_totals
from ordermill.session import run_concurrently
from ordermill.sources.scratch import materialise
from ordermill.sources.shop import Shop

HALF_LIFE_DAYS = 180
FAMILY_WEIGHT = 0.5
# Minimum Jaccard similarity between two products' baskets to group them into the same family.
MIN_OVERLAP = Fraction(1, 20)

_ALL_PRODUCTS = "all"
_RANKS_PER_BLOCK = 1024


def recommend(shop: Shop, cutoff: dt.date, top_n: int = 10) -> DataFrame:
    """Return (customer_id, position, product_id, score) for every buyer as of `cutoff`, using purchases up to then."""
    history = shop.with_tables(
        shop_orders=enrich.completed(shop.orders).filter(col("order_date") <= cutoff)
    )
    baskets = Baskets.of(history.orders, history.lines)
    purchases, ranked_lists = run_concurrently(
        shop.lines.sparkSession,
        lambda: materialise(_get_weighted_purchases(history, cutoff), "bought"),
        lambda: materialise(
            _build_ranked_lists(baskets, shop.products), "ranked-lists"
        ),
    )
    # Round so that floating-point summation order does not affect how tied scores are ranked.
    score = round_half_even(
        safe_divide("orders", lit(baskets.count())) + FAMILY_WEIGHT * col("pull"), 12
    )
    rank_window = Window.partitionBy("customer_id").orderBy(desc("score"), "product_id")
    return (
        _generate_candidates(purchases, ranked_lists, top_n)
        .groupBy("customer_id", "product_id")
        .agg(F.max(score).alias("score"))
        .join(purchases, ["customer_id", "product_id"], "left_anti")
        .select(
            "customer_id",
            row_number().over(rank_window).alias("position"),
            "product_id",
            "score",
        )
        .filter(col("position") <= top_n)
    )


def _get_weighted_purchases(history: Shop, cutoff: dt.date) -> DataFrame:
    """Return (customer_id, product_id, weight) for known products. Purchase weights halve every `HALF_LIFE_DAYS`."""
    age = datediff(lit(cutoff), "order_date")
    return (
        enrich.completed_lines(history)
        .groupBy("customer_id", "product_id")
        .agg(F.sum(greatest(0.5 ** (age / HALF_LIFE_DAYS), lit(1e-9))).alias("weight"))
        .join(history.products, "product_id", "left_semi")
    )


def _build_ranked_lists(baskets: Baskets, products: DataFrame) -> DataFrame:
    """Rank products by order count within each family and across the whole catalogue.

    Returns (list, rank, rank_total, product_id, orders, share). `share` is zero in the catalogue-wide list.
    """
    families = product_families(baskets, min_overlap=MIN_OVERLAP).join(
        products, "product_id", "left_semi"
    )
    family_list_id = when(col("family_size") > 1, col("family_id").cast("string"))
    list_entries = families.withColumn(
        "list", explode(array_compact(array(lit(_ALL_PRODUCTS), family_list_id)))
    )
    sort_order = [desc("orders"), "product_id"]
    ranked = with_running_totals(
        list_entries, sort_order, ["list"], rank=lit(1), sold=col("orders")
    )
    share = when(col("list") == _ALL_PRODUCTS, 0.0).otherwise(
        safe_divide("orders", "sold_total")
    )
    return ranked.select(
        "list", "rank", "rank_total", "product_id", "orders", share.alias("share")
    )


def _generate_candidates(
    purchases: DataFrame, ranked_lists: DataFrame, top_n: int
) -> DataFrame:
    """Select enough candidates from each list a buyer purchased from to include `top_n` new products, if available.

    A guest account can cover most of the catalogue, so ranks are split into blocks and repartitioned to avoid skew.
    """
    buyer_totals = purchases.groupBy("customer_id").agg(
        count("*").alias("products"), F.sum("weight").alias("all_weight")
    )
    may_displace_candidate = col("rank") < col("products") + top_n
    return (
        purchases.join(materialise(buyer_totals, "buyers"), "customer_id")
        .join(ranked_lists, "product_id")
        .groupBy("customer_id", "list")
        .agg(
            least(top_n + count_if(may_displace_candidate), F.max("rank_total")).alias(
                "depth"
            ),
            F.sum(col("weight") / col("all_weight")).alias("affinity"),
        )
        .withColumn("block", explode(sequence(lit(1), "depth", lit(_RANKS_PER_BLOCK))))
        .repartition("customer_id", "list", "block")
        .withColumn(
            "rank",
            explode(
                sequence("block", least(col("block") + _RANKS_PER_BLOCK - 1, "depth"))
            ),
        )
        .join(ranked_lists, ["list", "rank"])
        .select(
            "customer_id",
            "product_id",
            "orders",
            (col("affinity") * col("share")).alias("pull"),
        )
    )


def hit_rate(recommended: DataFrame, shop: Shop, cutoff: dt.date) -> DataFrame:
    """Compute the number and share of customers who purchased a recommended product after `cutoff`."""
    join_keys = ["customer_id", "product_id"]
    holdout_purchases = (
        enrich.completed_lines(shop)
        .filter(col("order_date") > cutoff)
        .select(*join_keys)
        .distinct()
    )
    hits = recommended.join(holdout_purchases, join_keys).agg(
        count_distinct("customer_id")
    )
    return (
        recommended.agg(count_if(col("position") == 1).alias("customers"))
        .withColumn("hits", hits.scalar())
        .withColumn("hit_rate", safe_divide("hits", "customers"))
    )
