"""Built-in queries: functions of (spark, data_dir) over a warehouse or a folder of `<table>.parquet` tables.

Results use bigint and double instead of int and decimal for client compatibility. Queries that write tables use a new
scratch warehouse that lasts for the lifetime of the application. To keep the tables, pass a `warehouse` folder where
supported (e.g. the prediction queries), or otherwise use the corresponding job in `ordermill.plans`.

Most queries have a `*_SQL` constant with a reference implementation in plain DuckDB SQL, not optimised for scale.
It documents the query, and the tests compare the two.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all built-in queries in this package, keyed by name."""
    queries = {}
    for module in pkgutil.iter_modules(__path__):
        for name, function in inspect.getmembers(
            import_module(f"{__name__}.{module.name}"), inspect.isfunction
        ):
            signature = inspect.signature(function)
            has_query_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
            if (
                has_query_params
                and signature.return_annotation == "DataFrame"
                and not name.startswith("_")
            ):
                queries[name] = function
    return dict(sorted(queries.items()))
