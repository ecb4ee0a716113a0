import pytest
from pyspark.errors import PySparkException

from linelytics.llm.workspace import (
    SHUFFLE_CLEANUP,
    SHUFFLE_CLEANUP_SETTING,
    write_and_reread,
)


def test_shuffle_cleanup_stays_enabled_until_last_writer_exits(spark):
    first = SHUFFLE_CLEANUP.held_in(spark)
    second = SHUFFLE_CLEANUP.held_in(spark)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "true"

    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"


def test_failed_write_restores_shuffle_cleanup_setting(spark, tmp_path):
    with pytest.raises(PySparkException, match="PATH_ALREADY_EXISTS"):
        write_and_reread(spark.range(1), str(tmp_path))

    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"
