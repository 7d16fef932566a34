"""Shared helpers for the built-in queries and their reference SQL."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DecimalType, IntegerType

from ordermill.session import enable_skew_join_optimisation
from ordermill.sources.scratch import scratch_path
from ordermill.sources.shop import Shop
from ordermill.sources.warehouse import Warehouse

# Default reporting date for the built-in queries. A fixed date keeps their results reproducible.
AS_OF = dt.date(2025, 12, 31)

_OUTPUT_TYPE_CASTS = {DecimalType: "double", IntegerType: "bigint"}


def load_shop(spark: SparkSession, data_dir: str) -> Shop:
    """Load the shop tables from a warehouse, falling back to a plain folder of Parquet tables."""
    enable_skew_join_optimisation(spark)
    warehouse = Warehouse(spark, data_dir)
    return (
        warehouse.shop() if warehouse.exists() else Shop.from_parquet(spark, data_dir)
    )


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, scratch_path(spark, "warehouse"))


def get_output_warehouse(spark: SparkSession, folder: str | None) -> Warehouse:
    """Return the output warehouse at `folder`, or a scratch warehouse if no folder is given."""
    return Warehouse(spark, folder) if folder else create_scratch_warehouse(spark)


def normalise_numeric_types(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double and int columns to bigint, as the last step of a query."""
    target_types = {
        column.name: _OUTPUT_TYPE_CASTS.get(type(column.dataType))
        for column in df.schema
    }
    return df.withColumns(
        {
            name: col(name).cast(data_type)
            for name, data_type in target_types.items()
            if data_type
        }
    )


def ratio_sql(dividend: str, divisor: str) -> str:
    return f"(({dividend})::DOUBLE / nullif({divisor}, 0)::DOUBLE)"


def percent_sql(part: str, total: str) -> str:
    return f"({ratio_sql(part, total)} * 100)"


def rounded_sql(value: str, scale: int) -> str:
    return f"(round_even(({value}) * {10**scale}, 0) / {10**scale})"


def money_mean_sql(amount: str, count: str) -> str:
    """Build SQL for an exact mean rounded to two decimal places, with ties rounded away from zero."""
    return f"(sign({amount}) * (((abs({amount}) * 200)::HUGEINT + {count}) // (2 * {count})) / 100.0)::DOUBLE"


COMPLETED_ORDERS_SQL = "(FROM shop_orders WHERE status = 'Completed')"

ORDER_VALUES_SQL = f"""(
    FROM {COMPLETED_ORDERS_SQL}
    LEFT JOIN (SELECT order_id, sum(line_total) AS amount FROM order_items GROUP BY ALL) USING (order_id)
)"""

COSTED_LINES_SQL = """(
    SELECT line.*, name, category, cost_price, quantity::DECIMAL(20) AS units, cost_price * units AS outlay,
           line_total - outlay AS gain
    FROM order_items line LEFT JOIN products USING (product_id)
)"""

SOLD_LINES_SQL = f"""(
    SELECT line.*, customer_id, order_date, strftime(order_date, '%Y-%m') AS year_month
    FROM {COSTED_LINES_SQL} line JOIN {COMPLETED_ORDERS_SQL} USING (order_id)
    WHERE category IS NOT NULL
)"""
