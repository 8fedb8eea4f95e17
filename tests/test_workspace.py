from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tallycast import workspace


def test_materialize_writes_to_configured_checkpoint_dir(spark, setting, tmp_path):
    workspace.get_checkpoint_folder(spark)
    setting("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    setting(workspace.CHECKPOINT_DIR_KEY, str(tmp_path))
    materialized_df = workspace.materialize(spark.range(5))
    assert materialized_df.count() == 5
    assert all(str(tmp_path) in file for file in materialized_df.inputFiles())


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_DIR_KEY):
        workspace.get_checkpoint_folder(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )


def test_run_concurrently_propagates_exceptions(spark):
    assert workspace.run_concurrently(
        spark, [spark.range(2).count, spark.range(1).count]
    ) == [2, 1]
    with pytest.raises(ZeroDivisionError):
        workspace.run_concurrently(spark, [spark.range(2).count, lambda: 1 / 0])


def test_cached_unpersists_on_exit(spark):
    with workspace.cached(spark.range(3)) as df:
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = workspace.materialize(spark.range(2))
    with workspace.scratch_scope(spark) as retain:
        (inner_df,) = workspace.run_concurrently(
            spark, [lambda: workspace.materialize(spark.range(3))]
        )
        retained_df = retain(inner_df)
    assert not any(Path(urlparse(file).path).exists() for file in inner_df.inputFiles())
    assert (outer_df.count(), retained_df.count()) == (2, 3)
