"""Tests that a key lookup reads a roughly constant amount of data as the table grows."""

import pytest
from pyspark.sql import SparkSession

from linelytics.session import with_settings
from linelytics.sources.layouts import BUCKETS_SETTING
from linelytics.sources.store import Store
from linelytics.streaming.buckets import (
    BUCKET_BYTES_SETTING,
    BUCKETS_METADATA_KEY,
    MEASURE_EVERY,
    bucketed_table,
)
from linelytics.streaming.increments import INCREMENT_METADATA_KEY

BUCKET_BYTES = 50_000


def create_populated_store(
    spark: SparkSession, path, row_count: int, key: str = "id"
) -> Store:
    store = Store(
        with_settings(
            spark, {BUCKETS_SETTING: "4", BUCKET_BYTES_SETTING: str(BUCKET_BYTES)}
        ),
        str(path),
    )
    bucketed_table(store, "labels", "key").append(
        spark.range(row_count).selectExpr(f"{key} AS key", "md5(string(id)) AS label")
    )
    return store


def get_bucket_count(store: Store) -> int:
    return store.contents()["notes"][BUCKETS_METADATA_KEY]["labels"]


def test_lookup_cost_stays_constant_as_table_grows(spark, tmp_path):
    keys_df = spark.range(7, 8).toDF("key")
    row_counts = (4000, 64_000)
    small, large = (
        bucketed_table(
            create_populated_store(spark, tmp_path / str(count), count), "labels", "key"
        )
        for count in row_counts
    )

    assert large.beside(keys_df).count() == small.beside(keys_df).count() == 1000
    assert large.beside(keys_df).where("key = 7").count() == 1
    assert large.read().count() == large.read().distinct().count() == 64_000


def test_single_hot_key_does_not_increase_bucket_count(spark, tmp_path):
    store = create_populated_store(spark, tmp_path, 64_000, key="IF(id < 2000, id, 0)")

    assert bucketed_table(store, "labels", "key").part_bytes("0") > 10 * BUCKET_BYTES
    assert get_bucket_count(store) == 4


def test_bucket_count_is_preserved_when_reopened_with_different_settings(
    spark, tmp_path
):
    create_populated_store(spark, tmp_path, 100)
    table = bucketed_table(Store(spark, str(tmp_path)), "labels", "key")
    new_df = spark.sql("SELECT 7L AS key, 'new' AS label")
    table.append(new_df)

    assert table.beside(new_df).where("key = 7").count() == 2


def test_rebucketing_applies_only_at_check_interval_and_on_commit(spark, tmp_path):
    store = create_populated_store(spark, tmp_path, 16_000)

    def get_bucket_count_after(increment: int, should_fail: bool = False) -> int:
        with store.transaction() as contents:
            contents["notes"][INCREMENT_METADATA_KEY] = increment
            bucketed_table(store, "labels", "key")
            if should_fail:
                raise OSError("The job was stopped")
        return get_bucket_count(store)

    with pytest.raises(OSError, match="stopped"):
        get_bucket_count_after(0, should_fail=True)

    assert [get_bucket_count_after(increment) for increment in (1, MEASURE_EVERY)] == [
        4,
        16,
    ]
    assert store.read("labels").count() == 16_000
