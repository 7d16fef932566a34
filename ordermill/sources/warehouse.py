"""Named Parquet tables under one root directory, with atomic multi-table commits.

Overwriting a Parquet directory deletes the old rows before the new ones exist, so a failed job loses the table.
Instead, every write goes to a new directory (a part), and a small versioned JSON manifest lists each table's parts.
Readers use the latest manifest and never see a partial commit.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from copy import deepcopy
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import row_number
from pyspark.sql.types import StructType

from ordermill.operators.frames import cluster_by_key, union_by_name, cast_to_schema
from ordermill.sources.files import Folder
from ordermill.sources.shop import Shop

MAX_COMMIT_ATTEMPTS = 20

_VERSIONS_DIR = "_versions"
_commit_lock = Lock()


class MissingTableError(LookupError):
    """Raised when a job requires a table that has not been written yet."""


class ConcurrentWriteError(RuntimeError):
    """Raised when a commit conflicts with another job's. Nothing was committed, so the job is safe to retry."""


class Snapshot:
    """A point-in-time view of a warehouse's tables and `notes`, the small JSON values in which jobs record progress."""

    def __init__(self, spark: SparkSession, folder: Folder, manifest: dict):
        self.spark = spark
        self._folder = folder
        self._tables = dict(manifest["tables"])
        self.notes = deepcopy(manifest["notes"])

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(self._entry(name)["schema"])

    def parts(self, name: str) -> list[str]:
        """Return a table's data directories, oldest first, relative to the warehouse root. Each write creates one."""
        return list(self._entry(name)["parts"])

    def location(self, name: str) -> str:
        """Return the directory of a single-part table, which any Parquet reader can open."""
        if len(self._whole_parts(name)) != 1:
            raise ValueError(
                f"{name!r} does not lie in one folder; replace it by itself first."
            )
        return self._folder.qualified(self.parts(name)[0])

    def read(self, name: str) -> DataFrame:
        return self._read_parts(name, self._whole_parts(name))

    def read_in_order(self, name: str, row_number_col: str | None = None) -> DataFrame:
        """Read a sorted report in its stored order, optionally adding 1-based row numbers as `row_number_col`."""
        df = self.read(name)
        sort_keys = ("_metadata.file_name", "_metadata.row_index")
        if row_number_col is None:
            return df.orderBy(*sort_keys)
        return df.withColumn(
            row_number_col, row_number().over(Window.orderBy(*sort_keys))
        )

    def shop(self) -> Shop:
        """Return the tables as a `Shop` for use with the operators."""
        return Shop(self.read)

    def _entry(self, name: str) -> dict:
        if name not in self._tables:
            raise MissingTableError(
                f"{self._folder.location} has no table {name!r}; run the job that saves it first."
            )
        return self._tables[name]

    def _whole_parts(self, name: str) -> list[str]:
        """Return a table's parts. Reject legacy per-file exclusions, since ignoring them would restore deleted rows."""
        if self._entry(name).get("dropped"):
            raise ValueError(
                f"{name!r} was merged file by file; load it anew, or replace it using the older release."
            )
        return self.parts(name)

    def _read_parts(self, name: str, parts: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema(name)).parquet(
            *map(self._folder.path, parts)
        )


class Transaction(Snapshot):
    """A writable snapshot whose reads include its own uncommitted writes."""

    def define(self, name: str, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        self._tables.setdefault(name, {"schema": schema.jsonValue(), "parts": []})

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table's data and schema, and return the written table."""
        return self._set(name, df.schema, [self._write(name, df)])

    def refill(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table's data, preserving its schema, and return the written table."""
        return self._add(name, [], df)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append `df` as a new part, creating the table if needed, and return only the appended rows as stored."""
        self.define(name, df.schema)
        self._add(name, self._whole_parts(name), df)
        return self._read_parts(name, self.parts(name)[-1:])

    def compact(
        self, name: str, num_parts: int, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Compact the latest `num_parts` parts into one, applying `combine` to their rows."""
        parts = self._whole_parts(name)
        self._add(
            name,
            parts[:-num_parts],
            combine(self._read_parts(name, parts[-num_parts:])),
        )

    def merge(
        self, name: str, delete_keys: DataFrame, source_df: DataFrame
    ) -> DataFrame:
        """Delete rows matching the single-column `delete_keys`, insert `source_df`, and return the deleted keys.

        The full table is rewritten to one new directory, clustered by the key.
        """
        target_df, (key,) = self.read(name), delete_keys.columns
        self.refill(
            name,
            cluster_by_key(
                union_by_name(
                    [target_df.join(delete_keys, key, "left_anti"), source_df]
                ),
                key,
            ),
        )
        return target_df.select(key).join(delete_keys, key, "left_semi")

    def _add(self, name: str, retained_parts: list[str], df: DataFrame) -> DataFrame:
        schema = self.schema(name)
        return self._set(
            name,
            schema,
            [*retained_parts, self._write(name, cast_to_schema(df, schema))],
        )

    def _write(self, name: str, df: DataFrame) -> str:
        if not name.isidentifier() or name.startswith("_"):
            raise ValueError(
                f"{name!r} is not a table name: use letters, digits and inner underscores."
            )
        part = f"{name}/{uuid4().hex}"
        df.write.parquet(self._folder.path(part))
        return part

    def _set(self, name: str, schema: StructType, parts: list[str]) -> DataFrame:
        self._tables[name] = {"schema": schema.jsonValue(), "parts": parts}
        return self.read(name)

    def _contents(self) -> dict:
        return {"tables": self._tables, "notes": self.notes}


def _version_file(version: int) -> str:
    return f"{_VERSIONS_DIR}/{version:012d}.json"


class Warehouse:
    """A collection of versioned tables under `root`.

    Jobs that write to different tables may run concurrently. Across applications, this requires a rename that fails if
    the destination exists, as on HDFS; on other storage, use a single writer application per warehouse.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)
        self._last_seen = 0

    def exists(self) -> bool:
        """Return whether anything has been committed to this warehouse."""
        return self.folder.exists(_VERSIONS_DIR)

    def snapshot(self) -> Snapshot:
        return Snapshot(self.spark, self.folder, self._latest()[1])

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    def shop(self) -> Shop:
        """Return the current snapshot as a `Shop` for use with the operators."""
        return self.snapshot().shop()

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite one table's data and schema, and return the written table."""
        with self.change() as txn:
            return txn.replace(name, df)

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction and commit its writes atomically if the block exits without an error."""
        _, base_manifest = self._latest()
        txn = Transaction(self.spark, self.folder, base_manifest)
        yield txn
        self._commit(base_manifest, txn._contents())

    def create_views(self) -> None:
        """Register every table as a temporary view of the same name."""
        snapshot = self.snapshot()
        for name in snapshot:
            snapshot.read(name).createOrReplaceTempView(name)

    def retired_paths(
        self, retention: dt.timedelta = dt.timedelta(days=7)
    ) -> list[str]:
        """List the data directories and manifests unused for at least `retention`, for a retention job to expire.

        The period must exceed the runtime of any job or reader, since each keeps using the version that it opened.
        """
        cutoff = time.time() - retention.total_seconds()
        current = self.snapshot()
        versions = [
            f"{_VERSIONS_DIR}/{name}"
            for name in self.folder.matching(f"{_VERSIONS_DIR}/*.json", cutoff)
        ]
        if not versions:
            return []
        at_cutoff = Snapshot(
            self.spark, self.folder, json.loads(self.folder.read_text(versions.pop()))
        )
        in_use = {
            part.split("/")[1]
            for snap in (at_cutoff, current)
            for name in snap
            for part in snap.parts(name)
        }
        part_dirs = [
            (name, part_dir)
            for name in current
            for part_dir in self.folder.matching(f"{name}/*", cutoff)
        ]
        expired = versions + [
            f"{name}/{part_dir}"
            for name, part_dir in part_dirs
            if part_dir not in in_use
        ]
        return [self.folder.path(name) for name in expired]

    def _latest(self) -> tuple[int, dict]:
        """Return the latest version and its manifest. Only the first call lists versions; later calls probe forward."""
        version = self._last_seen
        if not self.folder.exists(_version_file(version)):
            version = int(
                (
                    self.folder.last_matching(f"{_VERSIONS_DIR}/*.json") or "0"
                ).removesuffix(".json")
            )
        while self.folder.exists(_version_file(version + 1)):
            version += 1
        self._last_seen = version
        if version == 0:
            return version, {"tables": {}, "notes": {}}
        return version, json.loads(self.folder.read_text(_version_file(version)))

    def _commit(self, base: dict, staged: dict) -> None:
        changed_entries = [
            (kind, name)
            for kind in staged
            for name, value in staged[kind].items()
            if value != base[kind].get(name)
        ]
        if not changed_entries:
            return
        with _commit_lock:
            # Optimistic concurrency: if another application commits the next version first, retry unless it conflicts.
            for _ in range(MAX_COMMIT_ATTEMPTS):
                version, latest = self._latest()
                for kind, name in changed_entries:
                    if latest[kind].get(name) != base[kind].get(name):
                        raise ConcurrentWriteError(
                            f"{name!r} was changed by another job in the meantime."
                        )
                    latest[kind][name] = staged[kind][name]
                if self.folder.publish_text(
                    _version_file(version + 1), json.dumps(latest)
                ):
                    return
        raise ConcurrentWriteError(
            f"Other applications stored their changes first {MAX_COMMIT_ATTEMPTS} times in a row."
        )
