"""Tests for how the library uses a caller-provided SparkSession."""

from unittest.mock import Mock

import pytest

from poolsight.session import session_config, run_concurrently
from poolsight.sources.files import get_shared_dir


def test_session_config_is_restored_after_exception(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "5",
    }
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    with pytest.raises(RuntimeError), session_config(spark, overrides):
        raise RuntimeError
    assert {key: spark.conf.get(key, None) for key in overrides} == original_conf


def test_concurrent_actions_inherit_caller_job_group(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    results = run_concurrently(
        spark, {"group": lambda: sc.getLocalProperty("spark.jobGroup.id")}
    )
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert results == {"group": "nightly"}


def session_without_shared_folder(master):
    spark = Mock()
    spark.conf.get.return_value = None
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.sparkContext.master = master
    return spark


def test_shared_dir_falls_back_to_temp_dir_only_in_local_mode():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session_without_shared_folder("yarn"))
    local_spark = session_without_shared_folder("local[2]")
    shared_dir = get_shared_dir(local_spark)
    local_spark.sparkContext.setCheckpointDir.assert_called_once_with(shared_dir)
