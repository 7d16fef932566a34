"""Parallel JDBC reads and writes of the base tables in a relational database."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ordermill.operators.frames import cast_to_schema
from ordermill.schema import BASE_TABLES, Table
from ordermill.session import is_local_mode
from ordermill.sources.shop import Shop

URL_SETTING = "spark.ordermill.jdbc.url"
CONNECTIONS_SETTING = "spark.ordermill.jdbc.connections"
PROPERTY_PREFIX = "spark.ordermill.jdbc.property."


@dataclass(frozen=True)
class Database:
    """A database at a JDBC `url`, with connection `properties`. `connections` caps concurrent connections per table.

    `names` maps table names to their database names where the two differ, such as `{"shop_orders": "orders"}`.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_size: int = 5000
    names: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_session(cls, spark: SparkSession) -> Database:
        """Return the database configured by `spark.ordermill.jdbc.url`.

        Under the same prefix, `.connections` sets the connection limit and `.property.*` sets properties like `user`.
        Without a URL, local mode falls back to Spark's bundled in-memory Derby, which other processes cannot access.
        """
        if url := spark.conf.get(URL_SETTING, None):
            settings = {
                name: value
                for name, value in spark.conf.getAll.items()
                if name.startswith(PROPERTY_PREFIX)
            }
            properties = {
                name.removeprefix(PROPERTY_PREFIX): value
                for name, value in settings.items()
            }
            return cls(
                url,
                properties,
                int(spark.conf.get(CONNECTIONS_SETTING, str(cls.connections))),
            )
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {URL_SETTING} to a database that every executor can reach."
            )
        return cls("jdbc:derby:memory:ordermill;create=true")

    def refill(self, shop: Shop) -> None:
        """Truncate and reload the four base tables, creating missing ones and preserving existing definitions.

        Child tables are truncated first and parent tables are loaded first, so foreign keys are never violated.
        """
        table_dfs = {
            table: cast_to_schema(shop.table(table.name), table.schema)
            for table in BASE_TABLES
        }
        for table, df in reversed(table_dfs.items()):
            self._create_if_absent(df.sparkSession, table)
            self._empty(df.sparkSession, table)
        for table, df in table_dfs.items():
            df.write.save(format="jdbc", mode="append", **self._options(table))

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        """Read a full table, partitioned by primary key range, and cast it to its declared schema."""
        reader = spark.read.format("jdbc").options(**self._options(table))
        # Connect through Spark first so that a JDBC driver passed with --jars is registered with DriverManager.
        reader.load()
        with self._statement(spark) as (statement, quote):
            key = f"{quote}{table.key}{quote}"
            bounds = statement.executeQuery(
                f"SELECT MIN({key}), MAX({key}) FROM {self._name(table)}"
            )
            bounds.next()
            lower = bounds.getLong(1)
            upper = bounds.getLong(2)
        return cast_to_schema(
            reader.load(partitionColumn=table.key, lowerBound=lower, upperBound=upper),
            table.schema,
        )

    def shop(self, spark: SparkSession) -> Shop:
        """Return the database's tables as a `Shop` for use with the operators."""
        tables = {table.name: table for table in BASE_TABLES}
        return Shop(lambda name: self.read(spark, tables[name]))

    def _name(self, table: Table) -> str:
        return self.names.get(table.name, table.name)

    def _options(self, table: Table) -> dict[str, object]:
        limits = {
            "numPartitions": self.connections,
            "batchsize": self.batch_size,
            "fetchsize": self.batch_size,
        }
        return {
            "url": self.url,
            "dbtable": self._name(table),
            **limits,
            **self.properties,
        }

    def _create_if_absent(self, spark: SparkSession, table: Table) -> None:
        """Create a missing table. Its primary key indexes range reads and prevents duplicates from task retries."""
        empty_df = spark.createDataFrame([], table.schema).limit(0)
        try:
            empty_df.write.save(
                format="jdbc", mode="errorifexists", **self._options(table)
            )
        except AnalysisException as error:
            if "already exists" in str(error):
                return
            raise
        with self._statement(spark) as (statement, quote):
            statement.executeUpdate(
                f"ALTER TABLE {self._name(table)} ADD PRIMARY KEY ({quote}{table.key}{quote})"
            )

    def _empty(self, spark: SparkSession, table: Table) -> None:
        """Delete all rows. TRUNCATE is faster, but some databases lack it and most reject it for a parent table."""
        with self._statement(spark) as (statement, _):
            try:
                statement.executeUpdate(f"TRUNCATE TABLE {self._name(table)}")
            except Py4JJavaError:
                statement.executeUpdate(f"DELETE FROM {self._name(table)}")

    @contextmanager
    def _statement(self, spark: SparkSession) -> Iterator[tuple]:
        """Yield a JDBC statement, for SQL that Spark has no API for, and the database's identifier quote string."""
        jdbc_properties = spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            jdbc_properties.setProperty(name, value)
        with closing(
            spark._jvm.java.sql.DriverManager.getConnection(self.url, jdbc_properties)
        ) as connection:
            with closing(connection.createStatement()) as statement:
                yield statement, connection.getMetaData().getIdentifierQuoteString().strip()
