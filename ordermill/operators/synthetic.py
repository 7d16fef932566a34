"""Synthetic shop data of any size for load tests. Output is deterministic for a seed, regardless of partitioning."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    col,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    get,
    initcap,
    least,
    lit,
    lower,
    posexplode,
    sequence,
    translate,
    when,
)

from ordermill.functions.dates import subtract_months
from ordermill.functions.draws import KeyedRandom
from ordermill.functions.numbers import coalesce_zero, sum_or_zero, integer_divide
from ordermill.operators.frames import cast_to_schema
from ordermill.operators.ordering import with_running_totals
from ordermill.schema import CUSTOMERS, LINES, MONEY, ORDERS, PRODUCTS
from ordermill.sources.scratch import materialise
from ordermill.sources.shop import Shop

SEED = 42

# Value distributions for generated rows. Sequences are sampled uniformly; mappings give each value's weight.
AGES = (18, 70)
GENDERS = ("M", "F", "Other")
REGIONS = ("North", "South", "East", "West", "Central")
CHANNELS = (
    "Organic Search",
    "Paid Search",
    "Social Media",
    "Email",
    "Direct",
    "Referral",
)
PAYMENT_METHODS = ("Credit Card", "Debit Card", "PayPal", "Apple Pay", "Bank Transfer")
STATUS_WEIGHTS = {"Completed": 90, "Returned": 6, "Cancelled": 4}
DISCOUNT_WEIGHTS = {0: 3, 5: 1, 10: 1, 15: 1, 20: 1}
LINE_COUNT_WEIGHTS = {1: 50, 2: 25, 3: 13, 4: 8, 5: 4}
QUANTITIES = (1, 4)
COST_SHARES = (0.4, 0.7)
SIGNUP_MONTHS = 36
ORDERS_PER_CUSTOMER = 7.5
# A customer's weight is a uniform value to this power, so a tenth of the customers place over a third of the orders.
CUSTOMER_SKEW_EXPONENT = 1 / 0.3

# (category, minimum price, maximum price)
CATEGORIES = (
    ("Electronics", 49.99, 1299.99),
    ("Clothing", 9.99, 149.99),
    ("Home & Kitchen", 19.99, 349.99),
    ("Books", 7.99, 49.99),
    ("Sports", 9.99, 199.99),
)

_SYLLABLES = tuple(consonant + vowel for consonant in "bdklmnrstv" for vowel in "aeio")
_MAX_TICKETS = 2**20
_TICKETS_PER_CELL = 2**18


def _random_word(rng: KeyedRandom, salt: str, num_syllables: int) -> Column:
    return initcap(
        concat(*(rng.one_of(f"{salt} {i}", _SYLLABLES) for i in range(num_syllables)))
    )


def _generate_ids(spark: SparkSession, id_column: str, num_rows: int) -> DataFrame:
    return spark.range(1, num_rows + 1).toDF(id_column)


def customers(
    spark: SparkSession, num_rows: int, as_of: dt.date, seed: int = SEED
) -> DataFrame:
    """Generate customers 1 to `num_rows` with unique, id-based emails and signups in the three years before `as_of`."""
    rng = KeyedRandom(seed, "customer_id")
    first_signup = subtract_months(as_of, SIGNUP_MONTHS)
    last_signup = as_of - dt.timedelta(days=1)
    customers_df = _generate_ids(spark, "customer_id", num_rows).withColumns(
        {
            "name": concat_ws(
                " ",
                _random_word(rng, "given name", 2),
                _random_word(rng, "family name", 3),
            ),
            "age": rng.between("age", *AGES),
            "gender": rng.one_of("gender", GENDERS),
            "region": rng.one_of("region", REGIONS),
            "acquisition_channel": rng.one_of("channel", CHANNELS),
            "signup_date": rng.day("signup", lit(first_signup), lit(last_signup)),
        }
    )
    username = concat(
        translate(lower("name"), " ", "."), col("customer_id").cast("string")
    )
    return cast_to_schema(
        customers_df.withColumn("email", concat(username, lit("@example.com"))),
        CUSTOMERS.schema,
    )


def products(spark: SparkSession, per_category: int, seed: int = SEED) -> DataFrame:
    """Generate products with `per_category` consecutive ids per category, priced uniformly within its range."""
    rng = KeyedRandom(seed, "product_id")
    category_index = integer_divide(col("product_id") - 1, per_category).cast("int")
    category, min_price, max_price = (
        get(lit(list(values)), category_index) for values in zip(*CATEGORIES)
    )
    products_df = _generate_ids(
        spark, "product_id", per_category * len(CATEGORIES)
    ).withColumns(
        {
            "name": concat_ws(
                " ",
                _random_word(rng, "brand", 3),
                rng.between("model", 100, 999).cast("string"),
            ),
            "category": category,
            "unit_price": rng.uniform("price", min_price, max_price).cast(MONEY),
        }
    )
    cost = col("unit_price") * rng.uniform("cost", *COST_SHARES)
    return cast_to_schema(products_df.withColumn("cost_price", cost), PRODUCTS.schema)


def orders(
    customers_df: DataFrame,
    as_of: dt.date,
    num_rows: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Generate orders 1 to `num_rows` for customers who signed up by `as_of`.

    `num_rows` defaults to `ORDERS_PER_CUSTOMER` per eligible customer. Customers are chosen by weighted sampling: each
    covers a range of the cumulative weight, and each order draws a random offset (`ticket`) within the total. Offsets
    are grouped into fixed-width buckets (`cell`), which turns the range join into an equi-join with a few candidates
    per order.
    """
    weight = F.pow(
        KeyedRandom(seed, "customer_id").uniform("loyalty"), CUSTOMER_SKEW_EXPONENT
    )
    eligible_df = customers_df.filter(col("signup_date") <= as_of).select(
        "customer_id",
        "signup_date",
        (floor(weight * _MAX_TICKETS) + 1).alias("tickets"),
    )
    num_customers, total_weight = eligible_df.agg(
        count("*"), sum_or_zero("tickets")
    ).first()
    if num_rows is None:
        num_rows = int(num_customers * ORDERS_PER_CUSTOMER)
    elif num_rows and not num_customers:
        raise ValueError(
            f"No customer had signed up by {as_of}, so there is nobody to place {num_rows} orders."
        )

    range_start = col("issued") - col("tickets")
    range_end = col("issued") - 1
    buckets = sequence(
        integer_divide(range_start, _TICKETS_PER_CELL),
        integer_divide(range_end, _TICKETS_PER_CELL),
    )
    ranges_df = with_running_totals(
        eligible_df, ["customer_id"], issued=col("tickets")
    ).withColumn("cell", explode(buckets))
    rng = KeyedRandom(seed, "order_id")
    orders_df = (
        _generate_ids(customers_df.sparkSession, "order_id", num_rows)
        .withColumn("ticket", rng.below("buyer", max(total_weight, 1)))
        .withColumn("cell", integer_divide("ticket", _TICKETS_PER_CELL))
        .join(ranges_df, "cell")
        .filter(col("ticket").between(range_start, range_end))
        .withColumns(
            {
                "order_date": rng.day("order date", col("signup_date"), lit(as_of)),
                "status": rng.weighted("status", STATUS_WEIGHTS),
                "payment_method": rng.one_of("payment", PAYMENT_METHODS),
                "discount_pct": rng.weighted("discount", DISCOUNT_WEIGHTS),
            }
        )
    )
    return cast_to_schema(orders_df, ORDERS.schema)


def order_items(
    orders_df: DataFrame, products_df: DataFrame, seed: int = SEED
) -> DataFrame:
    """Generate correctly priced lines with distinct products per order, numbered from 1 in `order_id` order."""
    num_products = products_df.count()
    rng = KeyedRandom(seed, "order_id")
    line_counts_df = orders_df.select(
        "order_id",
        coalesce_zero("discount_pct").alias("discount_pct"),
        least(rng.weighted("lines", LINE_COUNT_WEIGHTS), lit(num_products))
        .cast("int")
        .alias("lines"),
    )
    item_offsets_df = with_running_totals(
        line_counts_df, ["order_id"], last_item=col("lines")
    )
    product_index_df = with_running_totals(
        products_df.select("product_id", "unit_price"), ["product_id"], slot=lit(1)
    )
    line_total = (
        col("unit_price")
        * col("quantity")
        * (100 - col("discount_pct"))
        * lit(Decimal("0.01"))
    )
    lines_df = (
        _sample_distinct_slots(item_offsets_df, rng, num_products)
        .join(product_index_df, "slot")
        .withColumn("item_id", col("last_item") - col("lines") + col("place") + 1)
        .withColumn(
            "quantity",
            KeyedRandom(seed, "order_id", "place").between("quantity", *QUANTITIES),
        )
        .withColumn("line_total", bround(line_total, 2))
    )
    return cast_to_schema(lines_df, LINES.schema)


def _sample_distinct_slots(
    df: DataFrame, rng: KeyedRandom, num_products: int
) -> DataFrame:
    """Return one row per order line with its position in the order (`place`) and a product index (`slot`).

    Uses Floyd's algorithm to sample each order's products without replacement.
    """
    sample_columns = [f"pick_{i}" for i in range(max(LINE_COUNT_WEIGHTS))]
    for i, name in enumerate(sample_columns):
        max_index = num_products - col("lines") + i + 1
        index = rng.below(name, max_index) + 1
        df = df.withColumn(
            name,
            when(index.isin(*map(col, sample_columns[:i])), max_index).otherwise(index),
        )
    return df.select(
        "*",
        posexplode(F.slice(array(*sample_columns), 1, col("lines"))).alias(
            "place", "slot"
        ),
    )


def shop(
    spark: SparkSession,
    as_of: dt.date,
    customer_count: int = 2000,
    products_per_category: int = 8,
    order_count: int | None = None,
    seed: int = SEED,
) -> Shop:
    """Generate a synthetic shop whose four tables satisfy all constraints."""
    customers_df = customers(spark, customer_count, as_of, seed)
    products_df = products(spark, products_per_category, seed)
    orders_df = materialise(
        orders(customers_df, as_of, order_count, seed), "invented-orders"
    )
    lines_df = order_items(orders_df, products_df, seed)
    return Shop.of(
        customers=customers_df,
        products=products_df,
        shop_orders=orders_df,
        order_items=lines_df,
    )
