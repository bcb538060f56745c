"""Tests for Spark session configuration and scratch space."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from tallyrail.scratch import ScratchSpace
from tallyrail.session import (
    configure,
    new_scratch_path,
    run_concurrently,
    repartition_if_small,
)


def fake_cluster_session(conf: dict) -> SimpleNamespace:
    """Return a stub of a SparkSession running on a YARN cluster."""
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_cluster_scratch_path_requires_shared_checkpoint_dir():
    session = fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    first_path, second_path = (new_scratch_path(session, "step") for _ in range(2))
    assert (
        first_path.startswith("hdfs:///shared/tallyrail-step-")
        and first_path != second_path
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(fake_cluster_session({}), "step")


def test_configure_overrides_only_user_settings_that_affect_results(spark):
    session = spark.newSession()
    user_conf = {
        "spark.sql.session.timeZone": "Asia/Kolkata",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    for key, value in user_conf.items():
        session.conf.set(key, value)
    configure(session)
    configure(spark)
    assert [session.conf.get(key) for key in user_conf] == ["UTC", "false"]


def test_only_small_inputs_are_repartitioned(spark):
    small_df = spark.range(0, 100_000, 1, 1)
    large_df = spark.range(0, 10**12, 1, 1)
    assert repartition_if_small(small_df).rdd.getNumPartitions() == min(
        spark.sparkContext.defaultParallelism, 12
    )
    assert repartition_if_small(large_df) is large_df


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(5).count())]
        )
    assert counts == [5]


def test_scratch_space_deletes_intermediates_and_keeps_result(spark):
    def exists(paths: list[str]) -> bool:
        return Path(paths[0].removeprefix("file:")).exists()

    with ScratchSpace(spark) as scratch:
        materialized_dfs = [scratch.store(spark.range(3)) for _ in range(3)]
        input_files = [df.inputFiles() for df in materialized_dfs]
        scratch.drop(materialized_dfs[0], spark.range(1))
        assert list(map(exists, input_files)) == [False, True, True]
        result_df = scratch.keep(materialized_dfs[2])
    assert (
        list(map(exists, input_files)) == [False, False, True]
        and result_df.count() == 3
    )
