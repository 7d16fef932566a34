"""Detect duplicate accounts and orders that have different ids and so are not caught by key constraints."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnotnull,
    lit,
    regexp_replace,
    shiftright,
    struct,
    when,
    xxhash64,
)

from ordermill.functions.parsing import trim_and_lower
from ordermill.operators.components import with_components
from ordermill.operators.frames import repeated_keys, union_by_name
from ordermill.sources.scratch import materialise
from ordermill.sources.shop import Shop

_ORDER_HEADER = ("customer_id", "order_date", "payment_method")
_LINE_CONTENT = ("product_id", "quantity", "line_total")


def group_duplicate_customers(customers: DataFrame) -> DataFrame:
    """Group accounts that belong to the same person: (customer_id, group_id, group_size).

    Accounts match on normalised email, ignoring any `+tag`, or on name, age and region. Matches are transitive. Each
    account is linked only to the lowest id with the same match key, rather than to every matching account.
    """
    normalised_email = regexp_replace(
        trim_and_lower("email"), r"\A([^+@]*)\+[^@]*@", "$1@"
    )
    null_demographics = (
        lit(None).cast("int").alias("age"),
        lit(None).cast("string").alias("region"),
    )
    has_demographics = isnotnull("age") & isnotnull("region")
    match_keys = array(
        struct(normalised_email.alias("text"), *null_demographics),
        when(
            has_demographics,
            struct(trim_and_lower("name").alias("text"), "age", "region"),
        ),
    )
    customer_keys = customers.select(
        "customer_id", explode(match_keys).alias("trait")
    ).filter(col("trait.text") != "")
    edges = (
        customer_keys.join(
            repeated_keys(customer_keys, ["trait"], "customer_id"), "trait"
        )
        .filter(col("customer_id") != col("earliest"))
        .select("customer_id", "earliest")
    )
    return with_components(
        customers.select("customer_id"), "customer_id", edges, "group"
    )


def find_duplicate_orders(shop: Shop, fingerprint_bits: int = 64) -> DataFrame:
    """Return orders that duplicate one with a lower id: same customer, date, payment method and lines, in any status.

    An order's lines are never collected into one row. Their hashes are summed into a fingerprint, and orders with the
    same fingerprint are then compared line by line. A group with a hash collision is split by rehashing with a new seed.
    """
    confirmed = []
    orders = shop.orders
    for seed in count():
        candidates = materialise(
            _find_duplicate_candidates(orders, shop.lines, seed, fingerprint_bits),
            "suspect-orders",
        )
        mismatched_groups = materialise(
            _find_mismatched_groups(candidates, shop.lines), "mixed-groups"
        )
        confirmed.append(candidates.join(mismatched_groups, "earliest", "left_anti"))
        if mismatched_groups.isEmpty():
            break
        orders = candidates.join(mismatched_groups, "earliest", "left_semi")
    return (
        union_by_name(confirmed)
        .filter(col("order_id") != col("earliest"))
        .withColumnRenamed("earliest", "original_order_id")
        .select(
            "order_id",
            "original_order_id",
            "customer_id",
            "order_date",
            "lines",
            "order_revenue",
        )
    )


def _find_duplicate_candidates(
    orders: DataFrame, lines: DataFrame, seed: int, bits: int
) -> DataFrame:
    """Return orders sharing a header, line count, revenue and fingerprint, with the group's lowest id as `earliest`."""
    line_hash = shiftright(xxhash64(lit(seed), *_LINE_CONTENT), 64 - bits)
    summaries = lines.groupBy("order_id").agg(
        F.count("*").alias("lines"),
        F.sum("line_total").alias("order_revenue"),
        F.sum(line_hash.cast("decimal(19,0)")).alias("fingerprint"),
    )
    match_key = struct(*_ORDER_HEADER, "lines", "order_revenue", "fingerprint").alias(
        "likeness"
    )
    headers = orders.select("order_id", *_ORDER_HEADER)
    order_keys = materialise(
        headers.join(summaries, "order_id").select("order_id", match_key),
        "order-likeness",
    )
    groups = repeated_keys(order_keys, ["likeness"], "order_id")
    return order_keys.join(groups, "likeness").select(
        "order_id", "earliest", "members", "likeness.*"
    )


def _find_mismatched_groups(candidates: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the candidate groups in which some line does not occur the same number of times on every order."""
    return (
        lines.join(candidates, "order_id")
        .groupBy("earliest", "members", "order_id", *_LINE_CONTENT)
        .agg(F.count("*").alias("copies"))
        .groupBy("earliest", "members", *_LINE_CONTENT, "copies")
        .agg(F.count("*").alias("holders"))
        .filter(col("holders") != col("members"))
        .select("earliest")
        .distinct()
    )
