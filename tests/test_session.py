"""Tests for the scratch paths that hold intermediate results, using a mocked cluster session."""

from unittest import mock

import pytest

from airlens.session import new_scratch_path


def session(master: str, **conf: str) -> mock.Mock:
    spark = mock.Mock()
    spark.conf.get = conf.get
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_scratch_paths_use_configured_checkpoint_dir():
    spark = session("yarn", **{"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_scratch_path(spark).startswith("hdfs:///shared/airlens-")
    assert new_scratch_path(spark) != new_scratch_path(spark)
    spark.sparkContext.setCheckpointDir.assert_called_with("hdfs:///shared/")
