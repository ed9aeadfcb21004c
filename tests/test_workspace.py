"""Tests for intermediate result storage, output publishing and parallelism helpers."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from foldwise import paths, workspace
from foldwise.parallel import map_concurrently, task_count
from tests.support import collect_sorted_rows, write_files


def test_intermediate_results_are_written_to_shared_dir(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        shared_dir in path
        for path in workspace.materialize(spark.range(3)).inputFiles()
    )
    existing_checkpoints = set(Path(shared_dir).glob("*/rdd-*"))
    checkpointed_df = workspace.checkpoint(spark.range(3))
    assert set(Path(shared_dir).glob("*/rdd-*")) - existing_checkpoints
    assert checkpointed_df.count() == 3


def test_scratch_table_deletes_only_its_own_dir(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_dirs = set(shared_dir.glob("foldwise-*"))
    with workspace.ScratchTable(spark.range(3)) as scratch_df:
        [scratch_dir] = set(shared_dir.glob("foldwise-*")) - existing_dirs
        doubled_df = workspace.materialize(scratch_df.selectExpr("id * 2 AS id"))
    assert not scratch_dir.exists()
    assert existing_dirs < set(shared_dir.glob("foldwise-*"))
    assert collect_sorted_rows(doubled_df) == [(0,), (2,), (4,)]


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.ensure_shared_dir(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )


def test_replace_table_can_overwrite_its_source(spark, tmp_path):
    path = str(tmp_path / "table")
    original_df = workspace.replace_table(spark.range(3), path)
    updated_df = workspace.replace_table(original_df.selectExpr("id * 2 AS id"), path)
    assert collect_sorted_rows(updated_df) == [(0,), (2,), (4,)]
    assert paths.list_dir(spark, str(tmp_path)) == ["table"]
    assert list(tmp_path.glob("_replaced-table-*/part-*"))


def test_replace_table_overwrites_only_table_dirs(spark, tmp_path):
    for size in (0, 2):
        assert (
            workspace.replace_table(spark.range(size), str(tmp_path / "table")).count()
            == size
        )
    with pytest.raises(FileExistsError):
        workspace.replace_table(
            spark.range(1), write_files(tmp_path / "notes", {"a.txt": ["a"]})
        )


def test_failed_publish_preserves_previous_output(spark, tmp_path):
    path = str(tmp_path / "table")
    workspace.write_table(spark.range(1), path)
    with pytest.raises(KeyError), workspace.publishing(
        spark, path, replace=True
    ) as staging_path:
        spark.range(5).write.parquet(staging_path)
        raise KeyError("this failure is made up for the test")
    assert (
        spark.read.option("recursiveFileLookup", True).parquet(str(tmp_path)).count()
        == 1
    )


def test_publishing_fails_fast_if_output_exists(spark, tmp_path):
    with pytest.raises(FileExistsError), workspace.publishing(spark, str(tmp_path)):
        pytest.fail("the block must not run")


def test_task_count_respects_task_size_limits(spark):
    assert task_count(spark, 0, (10, 100)) == 1
    assert task_count(spark, 19, (10, 100)) == 1
    assert task_count(spark, 10**6, (10, 100)) == 10_000


def test_map_concurrently_preserves_order_and_propagates_errors(spark):
    assert map_concurrently(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda x: 1 / x, [1, 0])
