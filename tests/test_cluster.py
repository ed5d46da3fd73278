"""Tests for checkpoints, temporary session settings and concurrent actions."""

from contextlib import ExitStack
from pathlib import Path

import pytest

from streamguard.cluster import (
    checkpoint,
    new_work_dir,
    session_default,
    session_settings,
    run_concurrently,
)


def test_checkpoints_and_work_dirs_use_shared_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    assert checkpoint(spark.range(5)).count() == 5
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert Path(new_work_dir(spark, "test")).is_relative_to(checkpoint_dir)


def test_session_settings_are_restored_after_failure(spark):
    settings = {"spark.sql.shuffle.partitions": "3", "spark.streamguard.other": "1"}
    with pytest.raises(KeyError), session_settings(spark, settings):
        raise KeyError
    assert [spark.conf.get(key, None) for key in settings] == ["8", None]


def test_session_default_lasts_until_last_context_exits_and_respects_explicit_setting(
    spark,
):
    key = "spark.streamguard.other"
    first_context = ExitStack()
    first_context.enter_context(session_default(spark, key, "default"))
    with session_default(spark, key, "default"):
        first_context.close()
        assert spark.conf.get(key) == "default"
    assert spark.conf.get(key, None) is None
    with session_settings(spark, {key: "chosen"}), session_default(
        spark, key, "default"
    ):
        assert spark.conf.get(key) == "chosen"


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(
        spark, spark.range(3).count, spark.range(1).count, spark.range(2).count
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
