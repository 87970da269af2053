from unittest import mock

import pytest

from shopstrata import session


def _make_mock_session(master, checkpoint_dir=None):
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = checkpoint_dir
    mock_spark.sparkContext.master = master
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    return mock_spark


def test_shared_dir_comes_from_cluster_config():
    mock_spark = _make_mock_session("yarn", "hdfs:///scratch/")
    assert session.get_shared_dir(mock_spark) == "hdfs:///scratch"
    mock_spark.sparkContext.setCheckpointDir.assert_not_called()


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(_make_mock_session("yarn"))


def test_materialize_writes_to_shared_dir(spark):
    materialized_df = session.materialize(spark.range(3))
    shared_dir = session.get_shared_dir(spark).removeprefix("file:")
    assert materialized_df.count() == 3
    assert all(shared_dir in path for path in materialized_df.inputFiles())


def test_settings_are_restored_after_failure(spark):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "5",
    }
    before = [spark.conf.get(key, None) for key in settings]
    with pytest.raises(ZeroDivisionError), session.settings_applied(spark, settings):
        assert session.get_shuffle_partitions(spark) == 3
        raise ZeroDivisionError
    assert [spark.conf.get(key, None) for key in settings] == before
