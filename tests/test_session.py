"""Tests for scratch paths, checkpointing and staging of intermediate results."""

from types import SimpleNamespace

import pytest

from subtally.session import (
    checkpoint,
    run_concurrently,
    new_scratch_path,
    stage,
    temporary_staging,
)
from subtally.sources.files import FileSystemClient


def make_fake_session(master: str, settings: dict[str, str]) -> SimpleNamespace:
    """Return a fake SparkSession, since a test can have only one real session."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_scratch_paths_are_unique_and_under_configured_checkpoint_dir():
    cluster_session = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    first = new_scratch_path(cluster_session, "job")
    second = new_scratch_path(cluster_session, "job")
    assert first.startswith("hdfs:///shared/job-") and first != second


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_fake_session("yarn", {}), "job")


@pytest.mark.parametrize("keep", [checkpoint, stage])
def test_checkpoint_and_stage_materialize_to_files_not_executor_cache(spark, keep):
    cached_rdds_before = spark.sparkContext._jsc.getPersistentRDDs().size()
    materialized_df = keep(
        spark.range(100).selectExpr("reflect('java.lang.System', 'nanoTime') AS drawn")
    )
    assert sorted(materialized_df.collect()) == sorted(
        materialized_df.repartition(3).collect()
    )
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= cached_rdds_before


def test_temporary_staging_deletes_only_files_staged_in_its_scope(spark):
    before_df = stage(spark.range(1))
    with temporary_staging(spark):
        temporary_dfs = run_concurrently(spark, stage, [spark.range(2), spark.range(3)])
    staged_dfs = [before_df, *temporary_dfs, stage(spark.range(4))]
    files_exist = [
        FileSystemClient(spark).exists(df.inputFiles()[0]) for df in staged_dfs
    ]
    assert files_exist == [True, False, False, True]
