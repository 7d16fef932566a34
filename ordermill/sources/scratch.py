"""Scratch storage for intermediate results, under the shared `spark.checkpoint.dir` so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ordermill.session import is_local_mode, map_concurrently
from ordermill.sources.files import Folder

CHECKPOINT_DIR = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}
_lock = Lock()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if checkpoint_dir := spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir():
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ordermill-"))
    return sc.getCheckpointDir()


def _get_application_folder(spark: SparkSession) -> str:
    with _lock:
        shared_dir = _get_shared_folder(spark)
        cache_key = (spark.sparkContext.applicationId, shared_dir)
        if cache_key not in _application_folders:
            _application_folders[cache_key] = Folder(
                spark, shared_dir
            ).make_for_application("ordermill")
        return _application_folders[cache_key]


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path, valid until the innermost `scratch_scope` exits or, without one, the application ends."""
    return (
        f"{_scope_folder.get() or _get_application_folder(spark)}/{label}-{uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit, so that micro-batches do not accumulate temporary files."""
    with Folder(spark, _get_application_folder(spark)).temporary("scope") as scope_dir:
        token = _scope_folder.set(scope_dir)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def write_and_reload(
    df: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    """Write `df` to a new path as Parquet and read it back."""
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Eagerly compute `df` once and return it with its lineage truncated.

    It is written as Parquet rather than checkpointed, so downstream steps benefit from column pruning and Spark has
    accurate size statistics when planning broadcast joins.
    """
    return write_and_reload(df, scratch_path(df.sparkSession, label))


def materialise_all(**dfs: DataFrame) -> list[DataFrame]:
    """Materialise independent DataFrames concurrently, labelled by keyword, and return them in argument order."""
    spark = next(iter(dfs.values())).sparkSession
    return list(
        map_concurrently(
            spark, lambda label: materialise(dfs[label], label), dfs
        ).values()
    )
