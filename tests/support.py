"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal
from itertools import takewhile
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermill import Shop
from ordermill.schema import INPUT_SCHEMAS

Tables = Mapping[str, Sequence[tuple]]

# Make Spark plan small tables like large ones: multiple shuffle partitions and no automatic broadcast joins.
CLUSTER_LIKE_CONF = {
    "spark.sql.shuffle.partitions": "7",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

day = dt.date.fromisoformat


def _arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows],
        to_arrow_schema(schema.toNullable()),
    )


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_arrow_table(rows, schema), schema.toNullable())


def create_shop(spark: SparkSession, **tables: Sequence[tuple]) -> Shop:
    """Create a Shop from the given rows. Omitted tables are empty."""
    return Shop(
        lambda name: create_df(spark, tables.get(name, []), INPUT_SCHEMAS[name])
    )


def write_parquet(path: Path, table: str, rows: Iterable[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_arrow_table(rows, INPUT_SCHEMAS[table]), path)


def write_tables(data_dir: Path, tables: Tables) -> str:
    """Write Parquet input tables for the built-in queries. Omitted tables are empty."""
    for name in INPUT_SCHEMAS:
        write_parquet(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in the directory."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        connection.sql(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples, converting decimals to floats."""
    return [
        tuple(float(value) if isinstance(value, Decimal) else value for value in row)
        for row in df.collect()
    ]


def assert_rows(
    result: DataFrame | Sequence[tuple],
    expected: Iterable[tuple],
    ordered: bool = False,
) -> None:
    """Assert that rows match, comparing floats with a tolerance far below a cent and all other values exactly."""

    def sort_key(row: tuple) -> tuple:
        return tuple(
            (value is not None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        )

    def values_match(actual_value: object, expected_value: object) -> bool:
        if isinstance(actual_value, float) and expected_value is not None:
            return math.isclose(
                actual_value, expected_value, rel_tol=1e-12, abs_tol=1e-9
            )
        return actual_value == expected_value

    actual = collect_rows(result) if isinstance(result, DataFrame) else list(result)
    expected = list(expected)
    if not ordered:
        actual = sorted(actual, key=sort_key)
        expected = sorted(expected, key=sort_key)
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} is not {expected_row}"


def assert_matches_sql(
    result: DataFrame, sql: str, data_dir: str, ordered: bool = False
) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert result.columns == expected.columns
        assert_rows(result, expected.fetchall(), ordered)


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the rows unchanged, but fail each task's first attempt after it has emitted all of its rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError("This task fails on purpose.")

    return df.mapInArrow(yield_then_fail, df.schema)


def final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


class ExecutionTracker:
    """Track Spark SQL executions since this object was created, including intermediate materializations."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._store = spark._jsparkSession.sharedState().statusStore()
        self._last_before = -1
        self._last_before = max(
            (execution.executionId() for execution in self._runs(most=1)), default=-1
        )

    def plans(self) -> str:
        return "\n".join(
            execution.physicalPlanDescription() for execution in self._runs()
        )

    def most_rows(self, operator: str = "") -> int:
        """Return the maximum output row count among operators whose name starts with the given prefix."""
        counts = [0]
        for graph in self._graphs():
            matches = re.findall(
                rf"<b>{operator}[^\n]*?number of output rows: ([0-9,]+)", graph
            )
            counts += [int(count.replace(",", "")) for count in matches]
        return max(counts)

    def most_task_bytes(self, operator: str) -> float:
        """Return the highest per-task peak memory, in bytes, among operators with the given name."""
        task_max_prefix = r"(?:: | total [^\n]*?<br>[^(]*\([^,]*, [^,]*, )"
        pattern = (
            rf"<b>{operator}</b>[^\n]*?peak memory{task_max_prefix}([0-9.]+) ([KMG])iB"
        )
        sizes = (
            size for graph in self._graphs() for size in re.findall(pattern, graph)
        )
        return max(
            float(value) * 1024 ** ("KMG".index(unit) + 1) for value, unit in sizes
        )

    def _graphs(self) -> Iterable[str]:
        for execution in self._runs():
            metrics = self._store.executionMetrics(execution.executionId())
            yield self._store.planGraph(execution.executionId()).makeDotFile(metrics)

    def _runs(self, most: int = 1000) -> list:
        self._spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = self._store.executionsList().takeRight(most)
        newest_first = (
            executions.apply(index) for index in reversed(range(executions.size()))
        )
        return list(
            takewhile(
                lambda execution: execution.executionId() > self._last_before,
                newest_first,
            )
        )
