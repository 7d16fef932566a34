"""SparkSession configuration and helpers for running independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Event
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")

FORCE_SKEW_JOINS = "spark.sql.adaptive.forceOptimizeSkewedJoin"
MAX_PARALLEL_JOBS = 5

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # A refresh generates several hundred classes, and with the default of 100 it would compile many of them repeatedly.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave `master` unset under spark-submit, which supplies it."""
    builder = SparkSession.builder.appName("ordermill").config(
        map=_DEFAULTS | dict(settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    enable_skew_join_optimisation(spark)
    return spark


def enable_skew_join_optimisation(spark: SparkSession) -> None:
    """Force AQE skew join optimisation even when an aggregation on the join key follows, unless already configured.

    By default Spark skips such joins to avoid a shuffle, so a single task processes all rows of a hot key such as a
    bulk order or guest account. With this setting the extra shuffle occurs only when a partition is actually skewed.
    """
    if spark.conf.get(FORCE_SKEW_JOINS, None) is None:
        spark.conf.set(FORCE_SKEW_JOINS, "true")


@contextmanager
def temporary_conf(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override session config values, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_values.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether tasks run in the driver JVM and therefore share its disk and memory."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def map_concurrently(
    spark: SparkSession, job: Callable[[Key], Result], keys: Iterable[Key]
) -> dict[Key, Result]:
    """Run `job` for each key concurrently, so that one job's straggler tasks do not leave the cluster idle.

    If a job fails, running jobs finish, pending jobs are skipped, and the exception is re-raised.
    """
    failed = Event()

    def run_unless_failed(key: Key) -> Result | None:
        try:
            return None if failed.is_set() else job(key)
        except BaseException:
            failed.set()
            raise

    with ThreadPoolExecutor(MAX_PARALLEL_JOBS) as pool:
        futures = {
            key: pool.submit(
                copy_context().run,
                inheritable_thread_target(spark)(run_unless_failed),
                key,
            )
            for key in keys
        }
    return {key: future.result() for key, future in futures.items()}


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run `jobs` with `map_concurrently` and return their results in input order."""
    return list(map_concurrently(spark, lambda job: job(), jobs).values())
