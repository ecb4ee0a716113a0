"""Tests for reading source tables and committing output tables."""

import json
from datetime import date, timedelta
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from linelytics.session import checkpoint_folder, materialize
from linelytics.sources import database
from linelytics.sources import store as store_module
from linelytics.sources.layouts import monthly_partition
from linelytics.sources.records import CorrectedSource
from linelytics.sources.source import SchemaMismatchError, Source
from linelytics.sources.store import Store
from tests.support.tables import (
    START,
    write_source_files,
    at,
    frame,
    rows_of,
    collect_sorted_values,
)

JULY_1 = date(2026, 7, 1)
JULY_2 = date(2026, 7, 2)
AUGUST_1 = date(2026, 8, 1)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path))


@pytest.fixture
def runs(spark):
    return lambda *rows: frame(spark, "id bigint, made date, briks bigint", *rows)


def test_missing_and_mistyped_columns_raise_schema_mismatch(spark, tmp_path):
    pq.write_table(
        pa.table({"numbit": [48], "extra": ["x"]}), tmp_path / "wms_products.parquet"
    )

    for read in (Source.read, Source.stream):
        with pytest.raises(
            SchemaMismatchError,
            match="product_id .* is missing; numbit should be string but is bigint",
        ):
            read(Source(spark, str(tmp_path)), "wms_products")


def test_empty_directory_reads_as_empty_table(spark, tmp_path):
    (tmp_path / "wms_products.parquet").mkdir()
    source = Source(spark, str(tmp_path))

    assert source.read("wms_products").isEmpty()
    assert source.stream("wms_products").columns == ["product_id", "numbit"]


def test_reads_table_partitioned_by_column_outside_schema(spark, tmp_path):
    products = pa.table({"product_id": ["P"], "numbit": ["48"], "site": ["north"]})
    pq.write_to_dataset(
        products, tmp_path / "wms_products.parquet", partition_cols=["site"]
    )
    source = Source(spark, str(tmp_path))

    assert rows_of(source.read("wms_products")) == [{"product_id": "P", "numbit": "48"}]
    assert source.stream("wms_products").columns == ["product_id", "numbit"]


def test_jdbc_read_is_partitioned_and_cast_to_schema(spark):
    load_calls = []
    schema = "HEADER_ID int, kind string, machine string, product_date timestamp, product_id int, created_at timestamp"

    # Stub the JDBC reader with fixed rows.
    def fake_load(**options):
        load_calls.append(options)
        if "query" in options:
            return frame(spark, "lowest bigint, highest bigint", (3, 90))
        return frame(spark, schema, (3, "PAPER", "M1", START, 7, START))

    headers_df = database.read_table(fake_load, "run_headers")

    partition_options = {
        "partitionColumn": "header_id",
        "lowerBound": "3",
        "upperBound": "90",
    }
    assert load_calls[-1] == {"dbtable": "run_headers"} | partition_options
    assert collect_sorted_values(
        headers_df, "header_id", "product_date", "product_id"
    ) == [(3, START.date(), "7")]


def test_connection_options_come_from_session_config(spark):
    session = spark.newSession()
    session.conf.set("spark.linelytics.jdbc.numPartitions", "4")

    options = database.connection_options(session, "jdbc:example")

    assert options == {"url": "jdbc:example", "numPartitions": "4", "fetchsize": "5000"}


def test_materialize_uses_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))

    assert materialize(session.range(5)).count() == 5
    assert list(tmp_path.glob("*/rdd-*/part-*"))


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_failed_rebuild_preserves_existing_tables(spark, store):
    store.write_all(first=spark.range(1), second=spark.range(2))
    failing_df = spark.range(1).selectExpr("int(raise_error('disk is full')) AS id")

    with pytest.raises(Exception, match="disk is full"):
        store.write_all(first=spark.range(5), second=failing_df)

    reopened = Store(spark, store.folder.path)
    assert (reopened.read("first").count(), reopened.read("second").count()) == (1, 2)
    assert len(reopened.table("first").unused_folders()) == 1


def test_transaction_is_visible_to_other_readers_only_after_commit(spark, store):
    reader = Store(spark, store.folder.path)
    with store.transaction():
        assert store.write("ids", spark.range(3)).count() == 3
        assert not reader.table("ids").exists()
    assert reader.read("ids").count() == 3


def test_conflicting_commit_fails_without_overwriting_concurrent_write(spark, store):
    with pytest.raises(FileExistsError), store.transaction() as slow_txn:
        slow_txn["notes"]["writer"] = "slow"
        with Store(spark, store.folder.path).transaction() as fast_txn:
            fast_txn["notes"]["writer"] = "fast"

    assert store.contents()["notes"] == {"writer": "fast"}


def test_new_and_existing_readers_see_latest_commit(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "FULL_COMMIT_EVERY", 5)
    reader = Store(spark, store.folder.path)
    for commit_index in range(12):
        notes = {
            "constant": [1],
            "nested": {"number": commit_index},
            f"only in {commit_index}": True,
        }
        with store.transaction() as contents:
            contents["notes"] = dict(notes)
        assert (
            Store(spark, store.folder.path).contents()
            == reader.contents()
            == {"tables": {}, "notes": notes}
        )


def test_commit_records_only_changed_partitions(store, runs):
    table = store.table("runs", "made")
    table.overwrite(runs(*((i, JULY_1 + timedelta(i), 0) for i in range(20))))

    table.upsert(runs((1, JULY_2, 5)), ["id"])

    partitions = store.contents()["tables"]["runs"]["parts"]
    commit = json.loads(store.folder.read_text("_commits/0000000002.json"))
    assert len(partitions) == 20 and commit == {
        "tables": {"runs": {"parts": {"2026-07-02": partitions["2026-07-02"]}}}
    }


def test_upsert_rewrites_only_changed_partitions(store, runs):
    table = store.table("runs", "made")
    table.overwrite(runs((1, JULY_1, 10), (2, JULY_2, 20), (3, None, 30)))
    unchanged_partition = store.contents()["tables"]["runs"]["parts"]["2026-07-01"]
    changes_df = runs((1, JULY_1, 10), (2, AUGUST_1, 21), (4, None, None))

    merged_df = table.upsert(changes_df, ["id"])

    expected_rows = [(1, JULY_1, 10), (2, AUGUST_1, 21), (3, None, 30), (4, None, None)]
    assert collect_sorted_values(merged_df, "id", "made", "briks") == expected_rows
    partitions = store.contents()["tables"]["runs"]["parts"]
    assert (
        partitions["2026-07-01"] == unchanged_partition
        and "2026-07-02" not in partitions
    )
    table.upsert(changes_df, ["id"])
    assert store.contents()["tables"]["runs"]["parts"] == partitions


def test_read_from_date_prunes_only_earlier_partitions(store, runs):
    table = store.table("runs", monthly_partition("made"))
    table.overwrite(runs((1, JULY_2, 0), (2, AUGUST_1, 0), (3, None, 0)))

    assert collect_sorted_values(table.read(JULY_2), "id") == [(1,), (2,), (3,)]
    assert collect_sorted_values(table.read(AUGUST_1), "id") == [(2,), (3,)]


def test_appends_are_compacted_without_losing_rows(store, runs, monkeypatch):
    monkeypatch.setattr(store_module, "APPENDS_PER_COMPACTION", 3)
    table = store.table("runs", "made")
    table.append(runs())
    assert table.read().isEmpty()

    for _ in range(4):
        table.append(runs((1, JULY_1, 10)))

    assert table.read().count() == 4
    assert len(store.contents()["tables"]["runs"]["parts"]["2026-07-01"]) == 2


def test_upsert_rejects_mismatched_partitioning(store, runs):
    store.table("runs", "made").overwrite(runs((1, JULY_1, 10)))

    with pytest.raises(ValueError, match="is split by made"):
        store.table("runs").upsert(runs((1, JULY_1, 11)), ["id"])


def test_corrections_accumulate_without_modifying_source(spark, tmp_path):
    segments = [
        {"segment_id": i, "in_feed_seg": 0, "log_time": at(i * 3e6)} for i in range(4)
    ]
    batches = [{"batch_id": i, "in_feed_mc": 0} for i in range(3)]
    source_dir = write_source_files(
        tmp_path, segment_records=segments, batch_records=batches
    )
    corrected_source = CorrectedSource(spark, source_dir, str(tmp_path / "out"))

    for i in (0, 1):
        corrected_source.save_removals(
            corrected_source.read("segment_records").where(f"segment_id = {i}")
        )
        corrected_source.save_updates(
            "batch_records", frame(spark, "batch_id bigint, in_feed_mc bigint", (i, 7))
        )

    for reader in (corrected_source, corrected_source.store):
        assert collect_sorted_values(reader.read("segment_records"), "segment_id") == [
            (2,),
            (3,),
        ]
        assert collect_sorted_values(
            reader.read("batch_records"), "batch_id", "in_feed_mc"
        ) == [(0, 7), (1, 7), (2, 0)]
    assert Source(spark, source_dir).read("segment_records").count() == 4
