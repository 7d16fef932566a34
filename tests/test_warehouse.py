"""Tests for atomic warehouse commits and scratch storage in the shared checkpoint directory."""

from __future__ import annotations

import datetime as dt
import json
import os
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, desc, isnull, lit

from ordermill import Warehouse
from ordermill.session import MAX_PARALLEL_JOBS, map_concurrently
from ordermill.sources.scratch import (
    CHECKPOINT_DIR,
    materialise,
    materialise_all,
    scratch_path,
    scratch_scope,
)
from ordermill.sources.warehouse import ConcurrentWriteError, MissingTableError
from tests.support import assert_rows, create_df


def test_replace_overwrites_schema_and_refill_preserves_it(spark, warehouse):
    warehouse.replace("things", spark.range(3))
    warehouse.replace("things", create_df(spark, [("a", 1)], "label string, size long"))
    with warehouse.change() as txn:
        txn.define("things", spark.range(1).schema)
        txn.refill(
            "things",
            create_df(spark, [(2, "b", True)], "size int, label string, extra boolean"),
        )
    reloaded_df = Warehouse(spark, warehouse.folder.location).read("things")
    assert reloaded_df.dtypes == [("label", "string"), ("size", "bigint")]
    assert_rows(reloaded_df, [("b", 2)])


def test_failed_write_rolls_back_all_tables(spark, warehouse):
    warehouse.replace("first", spark.range(1))
    with pytest.raises(PySparkException), warehouse.change() as txn:
        txn.replace("first", spark.range(5))
        txn.replace("second", spark.range(5).filter(isnull(assert_true(col("id") < 4))))
    assert_rows(warehouse.read("first"), [(0,)])
    with pytest.raises(MissingTableError, match="second"):
        warehouse.read("second")


def test_replaced_data_stays_readable_during_retention_period(spark, warehouse):
    original_df = warehouse.replace("things", spark.range(1))
    for path in Path(warehouse.folder.location).glob("*/*"):
        os.utime(path, (0, 0))
    warehouse.replace("things", original_df.select((col("id") + 1).alias("id")))
    assert_rows(original_df, [(0,)])
    assert warehouse.retired_paths() == []
    expired_names = [
        Path(path).name for path in warehouse.retired_paths(dt.timedelta(0))
    ]
    assert expired_names == [
        "000000000001.json",
        Path(original_df.inputFiles()[0]).parent.name,
    ]


def test_concurrent_writes_conflict_only_on_same_table(spark, warehouse):
    with warehouse.change() as txn:
        txn.replace("mine", spark.range(1))
        warehouse.replace("theirs", spark.range(2))
    assert set(warehouse.snapshot()) == {"mine", "theirs"}
    with pytest.raises(ConcurrentWriteError), warehouse.change() as txn:
        txn.replace("theirs", spark.range(3))
        warehouse.replace("theirs", spark.range(4))
    assert warehouse.read("theirs").count() == 4


def test_merge_rewrites_table_to_single_plain_parquet_directory(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "a folder with 100% odd name"))
    before = warehouse.replace(
        "things", spark.range(0, 40, 1, 4).withColumn("state", lit("old"))
    )
    with warehouse.change() as txn:
        updates = create_df(spark, [(31, "new"), (99, "new")], before.schema)
        assert_rows(
            txn.merge(
                "things", create_df(spark, [(30,), (31,), (99,)], "id long"), updates
            ),
            [(30,), (31,)],
        )
    after = warehouse.read("things")
    assert (
        before.select("_metadata.file_path")
        .intersect(after.select("_metadata.file_path"))
        .count()
        == 0
    )
    assert_rows(
        after,
        [(key, "old") for key in range(40) if key not in (30, 31)]
        + [(31, "new"), (99, "new")],
    )
    assert_rows(
        spark.read.parquet(warehouse.snapshot().location("things")), after.collect()
    )
    assert_rows(before, [(key, "old") for key in range(40)])


def test_manifest_omits_data_files_and_pre_merge_directory(spark, warehouse):
    def merge_and_read_manifest(keys):
        with warehouse.change() as txn:
            txn.merge(
                "things", updates := create_df(spark, zip(keys), "id long"), updates
            )
        assert_rows(warehouse.read("things"), zip(range(400)))
        return max(Path(warehouse.folder.location).glob("_versions/*.json")).read_text()

    warehouse.replace("things", spark.range(0, 400, 1, 40))
    (original_dir,) = warehouse.snapshot().parts("things")
    for keys in ([5], [5, 15], range(0, 300, 10)):
        manifest_text = merge_and_read_manifest(keys)
        assert original_dir not in manifest_text and ".parquet" not in manifest_text
        assert len(warehouse.snapshot().parts("things")) == 1


def test_table_with_file_exclusions_is_rejected_until_replaced(spark, warehouse):
    data_file = Path(warehouse.replace("things", spark.range(4)).inputFiles()[0])
    manifest_path = max(Path(warehouse.folder.location).glob("_versions/*.json"))
    manifest = json.loads(manifest_path.read_text())
    manifest["tables"]["things"]["dropped"] = {
        f"things/{data_file.parent.name}": [data_file.name]
    }
    manifest_path.with_name("000000000002.json").write_text(json.dumps(manifest))
    with pytest.raises(ValueError, match="file by file"):
        warehouse.read("things")
    with pytest.raises(ValueError, match="file by file"), warehouse.change() as txn:
        txn.append("things", spark.range(1))
    assert_rows(warehouse.replace("things", spark.range(1)), [(0,)])


def test_commit_retries_after_concurrent_commit_to_another_table(
    spark, warehouse, monkeypatch
):
    warehouse.replace("theirs", spark.range(1))
    publish = warehouse.folder.publish_text

    def publish_after_concurrent_commit(name, text):
        other_manifest = warehouse.folder.read_text(
            "_versions/000000000001.json"
        ).replace('"theirs":', '"renamed":')
        monkeypatch.undo()
        return publish(name, other_manifest) and publish(name, text)

    monkeypatch.setattr(
        warehouse.folder, "publish_text", publish_after_concurrent_commit
    )
    warehouse.replace("mine", spark.range(2))
    assert set(warehouse.snapshot()) == {"renamed", "mine"}
    assert not list(Path(warehouse.folder.location).glob("_versions/*.draft"))


@pytest.mark.usefixtures("like_a_cluster")
def test_read_in_order_preserves_sort_order(spark, warehouse):
    warehouse.replace("report", spark.range(50).orderBy(desc("id")))
    assert_rows(
        warehouse.snapshot().read_in_order("report", "place"),
        [(50 - rank, rank) for rank in range(1, 51)],
    )


def test_rejects_path_traversal_in_table_name(spark, warehouse):
    with pytest.raises(ValueError, match="not a table name"):
        warehouse.replace("../elsewhere", spark.range(1))


def test_materialise_writes_to_checkpoint_directory(spark):
    materialised_df = materialise(spark.range(3), "numbers")
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialised_df.inputFiles()
    )


def test_scratch_scope_deletes_files_on_exit(spark):
    with scratch_scope(spark):
        (materialised_df,) = materialise_all(numbers=spark.range(3))
        path = Path(urlparse(materialised_df.inputFiles()[0]).path)
        assert path.exists()
    assert not path.exists()


def test_scratch_path_requires_checkpoint_directory_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        scratch_path(SimpleNamespace(conf={}, sparkContext=context), "anything")


def test_map_concurrently_skips_pending_jobs_after_failure(spark):
    started = []

    def fail(key):
        started.append(key)
        raise KeyError(key)

    with pytest.raises(KeyError):
        map_concurrently(spark, fail, range(50))
    assert len(started) <= MAX_PARALLEL_JOBS
