"""Tests for the checkpoint and scratch directories that store intermediate results."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from tapeline.workspace import materialize, new_scratch_path, get_shared_dir


def make_unconfigured_session(master: str) -> Mock:
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert Path(new_scratch_path(spark, "x")).parent == Path(checkpoint_dir)
    checkpoints_before = set(Path(checkpoint_dir).glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - checkpoints_before
    assert materialized_df.count() == 3


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_unconfigured_session("yarn"))


def test_local_session_defaults_to_temp_dir():
    session = make_unconfigured_session("local[2]")
    shared_dir = get_shared_dir(session)
    assert Path(shared_dir).is_dir()
    session.sparkContext.setCheckpointDir.assert_called_once_with(shared_dir)
