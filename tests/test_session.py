"""Tests for session config, the shared directory, and recovery from lost shuffle output."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import collect_multiset
from tillhouse.operators.joins import materialize_with_stats
from tillhouse.operators.windows import row_position, range_partitioned_window
from tillhouse.session import (
    apply_defaults,
    scratch_location,
    shared_folder,
    run_concurrently,
)
from tillhouse.sources.folders import Folder
from tillhouse.workspace import Workspace


def test_apply_defaults_preserves_user_config(spark):
    session = spark.newSession()
    skew_factor_key = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
    session.conf.set(skew_factor_key, "9")
    apply_defaults(session)
    assert session.conf.get(skew_factor_key) == "9"
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_scratch_locations_are_unique_and_under_checkpoint_dir(spark):
    first_path, second_path = (scratch_location(spark, "rows") for _ in range(2))
    assert spark.conf.get("spark.checkpoint.dir") in first_path
    assert first_path != second_path


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_workspace_cleans_up_only_its_own_tables(spark):
    shared_dir = Folder(spark, shared_folder(spark))
    external_df = materialize_with_stats(spark.range(3))
    names_before = shared_dir.names("*")
    with pytest.raises(ZeroDivisionError), Workspace(spark) as workspace:
        first_df = workspace.store(external_df.distinct())
        second_df = workspace.store(first_df)
        workspace.discard(first_df)
        assert len(Folder(spark, workspace.location("")).names("*")) == 1
        assert second_df.count() / 0
    assert shared_dir.names("*") == names_before and external_df.count() == 3


def test_run_concurrently_completes_other_jobs_when_one_fails(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]


def test_row_numbers_are_stable_after_shuffle_output_loss(spark, spread_out):
    df = spark.range(5000).withColumn("group", F.col("id") % 3)
    numbered_df = range_partitioned_window(
        df, ["group"], [F.xxhash64("id")], position=row_position()
    )
    rows_before = collect_multiset(numbered_df)
    tracker = spark._jsc.sc().env().mapOutputTracker()
    tracker.removeOutputsOnExecutor(spark.conf.get("spark.executor.id"))
    assert collect_multiset(numbered_df) == rows_before
    assert len({(group, position) for _, group, position in rows_before}) == 5000
