"""Schemas and constraints for the shop's tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(38, 2)

COMPLETED = "Completed"
RETURNED = "Returned"

# A row's position in an export, used to identify the first occurrence when deduplicating.
ROW_NO = "row_no"
# The raw text of a malformed export record whose fields do not match the header; null for all other records.
BROKEN_RECORD = "broken_record"


def required_fields(**columns: DataType) -> list[StructField]:
    return [
        StructField(name, data_type, nullable=False)
        for name, data_type in columns.items()
    ]


def optional_fields(**columns: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in columns.items()]


@dataclass(frozen=True, eq=False)
class Table:
    """A base table definition. The first column is the primary key, and non-nullable columns are required.

    `control_column` is summed as a control total to verify that a copy is complete. `defaults` fill columns missing
    from the input schema. `parents` maps foreign keys to their referenced tables; they are audited but not enforced.
    `other_names` lists alternative file names for the export.
    """

    name: str
    export_name: str
    schema: StructType
    control_column: str
    unique: tuple[str, ...] = ()
    defaults: Mapping[str, object] = field(default_factory=dict)
    parents: Mapping[str, Table] = field(default_factory=dict)
    other_names: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def required_columns(self) -> list[str]:
        return [column.name for column in self.schema if not column.nullable]

    @property
    def export_schema(self) -> StructType:
        """The raw export schema: a row number followed by every column as an unvalidated string."""
        return StructType(
            optional_fields(**{ROW_NO: BIGINT}, **dict.fromkeys(self.columns, TEXT))
        )


CUSTOMERS = Table(
    "customers",
    "raw_customers",
    StructType(
        required_fields(customer_id=BIGINT, name=TEXT, email=TEXT)
        + optional_fields(
            age=INT,
            gender=TEXT,
            region=TEXT,
            acquisition_channel=TEXT,
            signup_date=DATE,
        )
    ),
    control_column="age",
    unique=("email",),
)

PRODUCTS = Table(
    "products",
    "raw_products",
    StructType(
        required_fields(
            product_id=BIGINT,
            name=TEXT,
            category=TEXT,
            unit_price=MONEY,
            cost_price=MONEY,
        )
    ),
    control_column="unit_price",
)

ORDERS = Table(
    "shop_orders",
    "raw_orders",
    StructType(
        required_fields(
            order_id=BIGINT, customer_id=BIGINT, order_date=DATE, status=TEXT
        )
        + optional_fields(payment_method=TEXT, discount_pct=INT)
    ),
    control_column="discount_pct",
    defaults={"discount_pct": 0},
    parents={"customer_id": CUSTOMERS},
    other_names=("orders",),
)

LINES = Table(
    "order_items",
    "raw_order_items",
    StructType(
        required_fields(
            item_id=BIGINT,
            order_id=BIGINT,
            product_id=BIGINT,
            quantity=INT,
            unit_price=MONEY,
        )
        + optional_fields(discount_pct=INT)
        + required_fields(line_total=MONEY)
    ),
    control_column="line_total",
    defaults={"discount_pct": 0},
    parents={"order_id": ORDERS, "product_id": PRODUCTS},
)

# In foreign key dependency order: parent tables first.
BASE_TABLES = (CUSTOMERS, PRODUCTS, ORDERS, LINES)

FEEDS = {
    "order_csv": StructType(
        required_fields(
            record_id=BIGINT, file_name=TEXT, header_line=TEXT, record_text=TEXT
        )
    ),
    "order_changes": StructType(
        required_fields(change_id=BIGINT, op=TEXT)
        + ORDERS.schema.fields
        + required_fields(changed_at=TIMESTAMP, received_at=TIMESTAMP)
    ),
    "cost_changes": StructType(
        required_fields(
            cost_change_id=BIGINT,
            product_id=BIGINT,
            effective_date=DATE,
            cost_price=MONEY,
        )
    ),
}

INPUT_SCHEMAS = {
    **{table.name: table.schema for table in BASE_TABLES},
    **{table.export_name: table.export_schema for table in BASE_TABLES},
    **FEEDS,
}

MART_SCHEMAS = {
    "items_enriched": StructType(
        LINES.schema.fields
        + optional_fields(name=TEXT, category=TEXT, cost_price=MONEY)
        + optional_fields(
            cost_total=MONEY_TOTAL, gross_profit=MONEY_TOTAL, margin_pct=DOUBLE
        )
    ),
    "orders_enriched": StructType(
        ORDERS.schema.fields
        + optional_fields(
            order_revenue=MONEY_TOTAL, order_cost=MONEY_TOTAL, order_profit=MONEY_TOTAL
        )
        + optional_fields(n_items=BIGINT, n_line_items=BIGINT)
        + optional_fields(region=TEXT, acquisition_channel=TEXT, signup_date=DATE)
        + optional_fields(
            year=INT,
            month=INT,
            year_month=TEXT,
            days_since_signup=INT,
            is_completed=INT,
        )
    ),
    "monthly_revenue": StructType(
        optional_fields(
            year_month=TEXT,
            revenue=MONEY_TOTAL,
            profit=MONEY_TOTAL,
            orders=BIGINT,
            unique_customers=BIGINT,
        )
        + optional_fields(
            avg_order_value=DOUBLE, profit_margin_pct=DOUBLE, revenue_mom_pct=DOUBLE
        )
    ),
    "customer_metrics": StructType(
        optional_fields(
            customer_id=BIGINT,
            last_order_date=DATE,
            frequency=BIGINT,
            monetary=MONEY_TOTAL,
            recency_days=INT,
        )
        + optional_fields(
            r_score=INT, f_score=INT, m_score=INT, rfm_score=INT, segment=TEXT
        )
        + optional_fields(
            name=TEXT, region=TEXT, acquisition_channel=TEXT, age=INT, gender=TEXT
        )
    ),
    "product_performance": StructType(
        optional_fields(product_id=BIGINT, name=TEXT, category=TEXT)
        + optional_fields(
            units_sold=BIGINT, revenue=MONEY_TOTAL, profit=MONEY_TOTAL, orders=BIGINT
        )
        + optional_fields(margin_pct=DOUBLE, avg_order_qty=DOUBLE)
    ),
}
