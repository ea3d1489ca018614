"""Tests for staging intermediate results and restoring the caller's session settings."""

from types import SimpleNamespace

import pytest

from seismolake.session import session_settings, get_shared_folder, staged
from seismolake.sources.filesystem import exists


def make_fake_cluster_session(settings: dict):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_cluster_session_requires_checkpoint_dir():
    assert (
        get_shared_folder(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:/x"})
        )
        == "hdfs:/x"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_cluster_session({}))


def test_settings_are_restored_after_exception(spark):
    original_conf = spark.conf.getAll
    overrides = {"spark.sql.shuffle.partitions": "3", "spark.sql.caseSensitive": "true"}
    with pytest.raises(ZeroDivisionError), session_settings(spark, overrides):
        raise ZeroDivisionError
    assert spark.conf.getAll == original_conf


def test_staged_data_is_written_to_shared_folder_and_deleted_on_exit(spark):
    with staged(spark.range(3)) as staged_df:
        path = staged_df.inputFiles()[0]
        assert (
            staged_df.count() == 3
            and get_shared_folder(spark).removeprefix("file:") in path
        )
    assert not exists(spark, path)
