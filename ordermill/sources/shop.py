"""Access to a shop's tables by name, independent of the data source."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from ordermill.schema import CUSTOMERS, INPUT_SCHEMAS, LINES, ORDERS, PRODUCTS


class Shop:
    """Loads tables lazily, so a job requires only the tables that it reads.

    `bucket_keys` returns a table's bucketing columns, if any.
    """

    def __init__(
        self,
        load_table: Callable[[str], DataFrame],
        bucket_keys: Callable[[str], list[str]] = lambda _: [],
    ):
        self.table = cache(load_table)
        self.bucket_keys = cache(bucket_keys)

    @classmethod
    def of(cls, **tables: DataFrame) -> Shop:
        """Create a shop from existing DataFrames, keyed by table name."""
        return cls(tables.__getitem__)

    @classmethod
    def from_parquet(cls, spark: SparkSession, path: str) -> Shop:
        """Read each table from its `<table>.parquet` file or directory under `path`, using the declared schema."""
        return cls(
            lambda name: spark.read.schema(INPUT_SCHEMAS[name]).parquet(
                f"{path}/{name}.parquet"
            )
        )

    @classmethod
    def from_inbox(
        cls, spark: SparkSession, path: str, max_files_per_trigger: int = 1000
    ) -> Shop:
        """Stream each table from the files that land in its `<table>.parquet` directory under `path`."""

        def read_stream(name: str) -> DataFrame:
            # By default Spark would silently skip a file that lands with a timestamp over a week old.
            reader = spark.readStream.options(
                maxFilesPerTrigger=max_files_per_trigger, maxFileAge="36500d"
            )
            return reader.schema(INPUT_SCHEMAS[name]).parquet(f"{path}/{name}.parquet")

        return cls(read_stream)

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> Shop:
        """Read tables from a database in the session catalog."""

        def get_bucket_keys(name: str) -> list[str]:
            return [
                column.name
                for column in spark.catalog.listColumns(f"{database}.{name}")
                if column.isBucket
            ]

        return cls(lambda name: spark.table(f"{database}.{name}"), get_bucket_keys)

    def with_tables(self, **tables: DataFrame) -> Shop:
        """Return a copy of this shop with the given tables added or replaced."""
        return Shop(
            lambda name: tables[name] if name in tables else self.table(name),
            lambda name: [] if name in tables else self.bucket_keys(name),
        )

    @property
    def customers(self) -> DataFrame:
        return self.table(CUSTOMERS.name)

    @property
    def products(self) -> DataFrame:
        return self.table(PRODUCTS.name)

    @property
    def orders(self) -> DataFrame:
        return self.table(ORDERS.name)

    @property
    def lines(self) -> DataFrame:
        return self.table(LINES.name)

    @property
    def changes(self) -> DataFrame:
        return self.table("order_changes")
