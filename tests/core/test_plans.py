"""Tests for scratch storage, size estimation, session configuration and lazy reports."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallymill.plans import sizing
from tallymill.plans.reports import Reports
from tallymill.plans.scratch import materialize, shared_root
from tallymill.plans.sizing import fits_broadcast, shuffle_partitions
from tallymill.session import overridden
from tests.support import rows


def _fake_session(master, conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_materialize_writes_to_shared_root_and_avoids_recomputation(spark):
    materialized_df = materialize(
        spark.range(3).select(F.current_timestamp().alias("now")), "clock"
    )
    assert all(shared_root(spark) in file for file in materialized_df.inputFiles())
    assert rows(materialized_df) == rows(materialized_df)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_root_requires_checkpoint_dir_on_cluster(master):
    configured_session = _fake_session(
        master, {"spark.checkpoint.dir": "hdfs:///scratch"}
    )
    assert shared_root(configured_session) == "hdfs:///scratch"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(_fake_session(master, {}))


def test_shared_root_falls_back_to_warehouse_dir_in_local_mode():
    session = _fake_session("local[2]", {"spark.sql.warehouse.dir": "file:/lake"})
    assert shared_root(session) == "file:/lake"


def test_fits_broadcast_respects_session_threshold(spark):
    assert fits_broadcast(spark.range(10))
    assert not fits_broadcast(spark.range(10**9))
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not fits_broadcast(spark.range(10))


def test_estimate_partitions_scales_with_input_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sizing, "INPUT_BYTES_PER_PARTITION", 10)
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text("x" * 5_000)
    missing_path = str(tmp_path / "new-table")
    assert (
        sizing.estimate_partitions(spark, [f"{tmp_path}/*.csv", missing_path]) == 1_000
    )
    assert (
        sizing.estimate_partitions(spark, [missing_path])
        == spark.sparkContext.defaultParallelism
    )


def test_overridden_restores_config_on_exit(spark):
    with overridden(
        spark, {"spark.sql.adaptive.coalescePartitions.initialPartitionNum": "64"}
    ):
        assert shuffle_partitions(spark) == 64
    assert shuffle_partitions(spark) == 8


def test_reports_are_built_lazily_and_memoized():
    build_calls = []
    reports = Reports(
        a=lambda: build_calls.append("a"), b=lambda: build_calls.append("b")
    )
    assert list(reports) == ["a", "b"] and "b" in reports and not build_calls
    assert reports["a"] is reports["a"]
    assert build_calls == ["a"]
