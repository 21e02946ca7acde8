"""Tests for shared scratch storage and parallel Spark actions."""

from functools import partial
from threading import Barrier
from types import SimpleNamespace

import pytest

from tallydesk.session import run_in_parallel
from tallydesk.sources import scratch, storage


def test_scratch_scope_deletes_only_its_own_folders(spark):
    unscoped_dir = scratch.create_scratch_folder(spark, "kept")
    with scratch.scratch_scope(spark):
        (scoped_dir,) = run_in_parallel(
            spark, lambda: scratch.create_scratch_folder(spark, "freed")
        )
        assert scoped_dir.startswith(scratch.shared_root(spark)) and storage.exists(
            spark, scoped_dir
        )
    assert storage.exists(spark, unscoped_dir) and not storage.exists(spark, scoped_dir)


def test_parallel_actions_inherit_isolated_local_properties(spark):
    sc = spark.sparkContext
    write_barrier = Barrier(2, timeout=30)

    def set_and_get_owner(owner):
        inherited = sc.getLocalProperty("owner")
        sc.setLocalProperty("owner", owner)
        write_barrier.wait()
        return inherited, sc.getLocalProperty("owner")

    sc.setLocalProperty("owner", "parent")
    results = run_in_parallel(
        spark, partial(set_and_get_owner, "a"), partial(set_and_get_owner, "b")
    )
    assert results == [("parent", "a"), ("parent", "b")]


def test_shared_root_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:/shared"}, sparkContext=sc
    )
    assert scratch.shared_root(configured_spark) == "hdfs:/shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_root(SimpleNamespace(conf={}, sparkContext=sc))
