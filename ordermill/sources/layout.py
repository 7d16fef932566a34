"""Lay out orders and order lines on disk for partition pruning and data skipping with Parquet statistics.

The primary key is the last range partitioning column, so skew from a guest account or a bulk order is spread across
evenly sized files.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size
from pyspark.sql.types import StructType

from ordermill.functions.dates import month_label
from ordermill.schema import BASE_TABLES, LINES, ORDERS, TEXT, Table, optional_fields
from ordermill.session import get_shuffle_partitions, map_concurrently
from ordermill.sources.catalog import refuse_managed
from ordermill.sources.files import Folder
from ordermill.sources.shop import Shop

_SCHEMAS = {
    ORDERS.name: StructType(ORDERS.schema.fields + optional_fields(year_month=TEXT)),
    LINES.name: LINES.schema,
}


def write_layout(shop: Shop, base_path: str) -> None:
    """Write new copies of the orders and lines tables under `base_path`, superseding earlier copies.

    Orders are partitioned by `year_month` and sorted by customer: a month filter reads one partition, and a customer
    filter skips files and pages. Lines are clustered by both order and product: each file covers one order id range and
    one product id range, so a filter on either key reads about sqrt(n) of the n files.
    """
    sort_keys = ("year_month", "customer_id", "order_id")
    orders = shop.orders.withColumn(
        "year_month", month_label("order_date")
    ).repartitionByRange(*sort_keys)
    lines = shop.lines.repartitionByRange(
        _order_id_range_bucket(shop.lines), "product_id", "order_id", "item_id"
    )
    writers = {
        ORDERS.name: orders.sortWithinPartitions(*sort_keys).write.partitionBy(
            "year_month"
        ),
        LINES.name: lines.sortWithinPartitions("product_id", "order_id").write,
    }

    def write_table(name: str) -> None:
        with Folder(orders.sparkSession, base_path).new_copy(f"{name}.parquet") as path:
            writers[name].parquet(path)

    map_concurrently(orders.sparkSession, write_table, writers)


def _order_id_range_bucket(lines: DataFrame) -> Column:
    """Return each line's `order_id` quantile bucket, using as many buckets as there will be files per bucket."""
    num_buckets = isqrt(get_shuffle_partitions(lines.sparkSession))
    bounds = lines.approxQuantile(
        "order_id", [i / num_buckets for i in range(num_buckets)], 0.1 / num_buckets
    )
    return size(
        F.filter(
            lit([int(bound) for bound in bounds]),
            lambda bound: bound <= col("order_id"),
        )
    )


def read_layout(spark: SparkSession, base_path: str) -> Shop:
    """Read the latest output of `write_layout`. Orders include the extra partition column `year_month`."""
    folder = Folder(spark, base_path)
    return Shop(
        lambda name: spark.read.schema(_SCHEMAS[name]).parquet(
            folder.current_copy(f"{name}.parquet")
        )
    )


def write_bucketed(shop: Shop, database: str, base_path: str, num_buckets: int) -> None:
    """Save the base tables to a catalog database, with orders and lines bucketed identically by order id.

    Reports using `Shop.from_catalog` can then aggregate and join the two without a shuffle. Each bucket is read by one
    task, so this suits data in which no single order dominates a bucket; `write_layout` has no such limitation.

    The tables are external, backed by new copies under `base_path`. Fails if a managed table has one of their names.
    """

    def write_table(table: Table) -> None:
        df = shop.table(table.name)
        if "order_id" in table.columns:
            writer = (
                df.repartition(num_buckets, "order_id")
                .write.bucketBy(num_buckets, "order_id")
                .sortBy("order_id")
            )
        else:
            writer = df.write
        with folder.new_copy(f"{table.name}.parquet") as path:
            writer.saveAsTable(
                f"{database}.{table.name}", "parquet", "overwrite", path=path
            )

    spark = shop.orders.sparkSession
    # Qualify the path, because the catalog would resolve a relative path against its own directory.
    folder = Folder(spark, Folder(spark, base_path).qualified(""))
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database})
    for table in BASE_TABLES:
        refuse_managed(spark, f"{database}.{table.name}")
    map_concurrently(spark, write_table, BASE_TABLES)
