"""Session helpers: concurrent actions, lineage cuts, the shared checkpoint folder."""

import os
from types import SimpleNamespace

import pytest

from reelstack import session as SS


def test_run_concurrently_returns_results_and_raises(spark):
    out = SS.run_concurrently([lambda: spark.range(10).count(), lambda: spark.range(5).count()])
    assert out == [10, 5]

    def boom():
        raise RuntimeError("made-up failure for the test")

    with pytest.raises(RuntimeError):
        SS.run_concurrently([lambda: spark.range(3).count(), boom])


def test_cut_lineage_writes_under_checkpoint_root(spark):
    df = SS.cut_lineage(spark.range(100).selectExpr("id", "id * 2 AS twice"))
    assert df.count() == 100
    files = df.inputFiles()
    assert files and all(SS.checkpoint_root(spark).split("://")[-1] in f for f in files)


def test_checkpoint_root_keeps_a_named_folder(spark):
    named = spark.conf.get(SS.CHECKPOINT_CONF)
    assert SS.checkpoint_root(spark) == named.rstrip("/")
    assert SS.new_run_dir(spark, "job").startswith(named.rstrip("/") + "/reelstack/job/")


def test_temporary_tables_are_deleted_after_use(spark, tmp_path):
    kept = SS.cut_lineage(spark.range(5))
    with SS.temporary_tables(spark):
        made = SS.run_concurrently([lambda: SS.cut_lineage(spark.range(7)), lambda: SS.cut_lineage(spark.range(3))])
        folders = [os.path.dirname(df.inputFiles()[0].removeprefix("file://")) for df in made]
        assert all(map(os.path.isdir, folders))
        made[0].union(made[1]).write.parquet(f"{tmp_path}/result")
    assert not any(map(os.path.exists, folders))
    assert spark.read.parquet(f"{tmp_path}/result").count() == 10 and kept.count() == 5


def test_a_cluster_without_a_shared_folder_is_refused():
    settings = {"spark.master": "yarn"}
    cluster = SimpleNamespace(
        conf=SimpleNamespace(get=lambda key, default=None: settings.get(key, default)),
        sparkContext=SimpleNamespace(getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="share"):
        SS.checkpoint_root(cluster)
    settings[SS.CHECKPOINT_CONF] = "hdfs://made-up/folder/"
    assert SS.checkpoint_root(cluster) == "hdfs://made-up/folder"


def test_tasks_follow_the_row_count(spark):
    assert SS.tasks_for(spark.range(100), 10) == 11
