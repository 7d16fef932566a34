"""Synthetic tables for load tests, based on an existing shop's row counts or keys.

Each table is also written as CSV with a header row.
"""

from __future__ import annotations

import datetime as dt
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators import synthetic
from ordermill.queries.common import AS_OF, load_shop, normalise_numeric_types
from ordermill.schema import CUSTOMERS, LINES, ORDERS, PRODUCTS, Table
from ordermill.sources.csv_files import read_csv, write_csv
from ordermill.sources.scratch import scratch_path


def _round_trip_csv(df: DataFrame, table: Table, folder: str | None) -> DataFrame:
    spark = df.sparkSession
    folder = folder or scratch_path(spark, "invented")
    write_csv(df, folder, table.name)
    return normalise_numeric_types(read_csv(spark, folder, table.name, table.schema))


def gen_customers(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = AS_OF,
    folder: str | None = None,
) -> DataFrame:
    """Generate synthetic customers, matching the shop's customer count."""
    num_rows = load_shop(spark, data_dir).customers.count()
    return _round_trip_csv(
        synthetic.customers(spark, num_rows, as_of), CUSTOMERS, folder
    )


def gen_products(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Generate at least as many synthetic products as the shop has, split evenly across categories."""
    per_category = ceil(
        load_shop(spark, data_dir).products.count() / len(synthetic.CATEGORIES)
    )
    return _round_trip_csv(synthetic.products(spark, per_category), PRODUCTS, folder)


def gen_orders(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = AS_OF,
    folder: str | None = None,
) -> DataFrame:
    """Generate synthetic orders for the shop's customers, skewed toward repeat buyers."""
    return _round_trip_csv(
        synthetic.orders(load_shop(spark, data_dir).customers, as_of), ORDERS, folder
    )


def gen_order_items(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Generate correctly priced synthetic order lines for the shop's orders and products."""
    shop = load_shop(spark, data_dir)
    return _round_trip_csv(
        synthetic.order_items(shop.orders, shop.products), LINES, folder
    )
