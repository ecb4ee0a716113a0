"""Tests for rerunning and chaining correction jobs on one output folder while the source changes."""

import re
from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from linelytics.plans import corrections, marts, tracker
from linelytics.sources.store import Store
from tests.support.duck import run_reference_query
from tests.support.metrics import executed_plans, measure
from tests.support.tables import (
    write_source_files,
    get_arrow_schema,
    assert_same_rows,
    at,
    rows_of,
    collect_sorted_values,
)

DAY = date(2026, 7, 13)
BEGAN = at(-2 * 86_400)
ENDED = at(-2 * 86_400 + 3600)
# Job name -> (table, key column, corrected column).
CORRECTION_TARGETS = {
    "live_counter_sync": ("batch_records", "batch_id", "in_feed_mc"),
    "tracker_refresh": ("tracker_records", "machine", "in_feed_mc"),
    "late_scan_updates": ("tracker_records", "machine", "scanned_briks"),
    "scan_backfill": ("tracker_records", "machine", "scanned_briks"),
    "segment_cleanup": ("segment_records", "segment_id", "in_feed_seg"),
    "counter_repair": ("batch_records", "batch_id", "in_feed_mc"),
}


def make_plant_tables(*machine_numbers: int) -> dict[str, list[dict]]:
    """Build one open batch per machine, with a valid segment of 30, an invalid one of 500, and a late scan."""
    tables = {name: [] for name in ("wms_transactions", "wms_resends", "wms_products")}
    for number in machine_numbers:
        run = {
            "machine": f"M{number}",
            "batch_id": number,
            "product_date": DAY,
            "start_time": BEGAN,
        }
        tracker_fields = {
            "run_key": f"20260713M{number}",
            "in_feed_mc": 100,
            "scanned_briks": 1,
            "last_updated": ENDED,
        }
        segment = run | {"log_time": ENDED, "ended_by": "BREAKDOWN"}
        rows_by_table = {
            "batch_records": [run | {"in_feed_mc": 630, "scanned_briks": 700}],
            "tracker_records": [run | tracker_fields],
            "segment_records": [
                segment
                | {"segment_id": 10 * number, "in_feed_seg": 30, "reset_time": ENDED},
                segment
                | {
                    "segment_id": 10 * number + 1,
                    "in_feed_seg": 500,
                    "reset_time": BEGAN - timedelta(1),
                },
            ],
            "batch_writes": [
                run | {"write_no": number, "ts": at(0), "scanned_briks": 800}
            ],
            "machine_state": [run | {"seq": number, "ts": at(0), "infeed": 900}],
        }
        for name, rows in rows_by_table.items():
            tables.setdefault(name, []).extend(rows)
    return tables


@pytest.fixture(scope="module")
def reruns(spark, run_jobs, tmp_path_factory) -> list[dict[str, dict[str, list[dict]]]]:
    """Snapshot each job's tables after an initial run, a run with new and changed source rows, and a rerun."""
    updated_tables = make_plant_tables(1, 2, 3)
    # Machine 1 has started a new batch, and the source data that triggered its corrections is gone.
    updated_tables["batch_records"][0] |= {
        "product_id": "renamed",
        "product_date": None,
    }
    updated_tables["batch_records"].append({"batch_id": 4, "machine": "M1"})
    updated_tables["machine_state"][0]["infeed"] = 950
    # Machine 2 has since been corrected directly in the source.
    updated_tables["batch_records"][1] |= {
        "in_feed_mc": 777,
        "end_time": ENDED,
        "product_date": None,
    }
    updated_tables["tracker_records"][1] |= {"in_feed_mc": 222, "scanned_briks": 333}
    updated_tables["segment_records"][3]["reset_time"] = ENDED

    initial_source = write_source_files(
        tmp_path_factory.mktemp("first"), **make_plant_tables(1, 2)
    )
    updated_source = write_source_files(
        tmp_path_factory.mktemp("grown"), **updated_tables
    )
    output = tmp_path_factory.mktemp("out")
    snapshots = []
    for source in (initial_source, updated_source, updated_source):
        snapshots.append({})
        for job, result in run_jobs(CORRECTION_TARGETS, source, output).items():
            result.result()
            store = Store(spark, str(output / job))
            snapshots[-1][job] = {
                name: rows_of(store.read(name)) for name in store.contents()["tables"]
            }
    return snapshots


@pytest.mark.parametrize(
    ("job", "wanted"),
    [
        ("live_counter_sync", {1: 900, 2: 777, 3: 900, 4: 950}),
        ("tracker_refresh", {"M1": 630, "M2": 222, "M3": 630}),
        ("late_scan_updates", {"M1": 800, "M2": 333, "M3": 800}),
        ("scan_backfill", {"M1": 700, "M2": 333, "M3": 700}),
        ("segment_cleanup", {10: 30, 20: 30, 21: 500, 30: 30}),
        ("counter_repair", {1: 130, 2: 777, 3: 130, 4: None}),
    ],
)
def test_rerun_preserves_corrections_and_applies_source_changes(reruns, job, wanted):
    table, key, column = CORRECTION_TARGETS[job]
    second_run = reruns[1][job]
    third_run = reruns[2][job]

    assert {row[key]: row[column] for row in second_run[table]} == wanted
    assert table != "batch_records" or [
        row["batch_id"] for row in second_run[table] if row["product_id"]
    ] == [1]
    for name in second_run:
        assert_same_rows(third_run[name], second_run[name])


def test_cleanup_repair_and_report_run_in_sequence(spark, plant_dir, tmp_path):
    output = str(tmp_path)
    expected_rows = run_reference_query(plant_dir, "repair_and_report")

    corrections.segment_cleanup(spark, plant_dir, output)
    assert_same_rows(
        corrections.counter_repair(spark, plant_dir, output),
        run_reference_query(plant_dir, "counter_repair"),
    )
    assert_same_rows(
        corrections.repair_and_report(spark, plant_dir, output), expected_rows
    )

    store = Store(spark, output)
    repaired_ids = {row["batch_id"] for row in expected_rows if row["repaired"]}
    reconciliation_df = corrections.counter_reconciliation(
        spark, plant_dir, days=1000, corrected_by=output
    )
    assert {
        delta
        for batch_id, delta in collect_sorted_values(
            reconciliation_df, "batch_id", "delta"
        )
        if batch_id in repaired_ids
    } - {None} == {0}
    assert set(collect_sorted_values(store.read("segment_verdicts"), "verdict")) == {
        ("looks legitimate",)
    }
    mart_df = marts.production_runs_mart(spark, plant_dir, corrected_by=output)
    assert_same_rows(mart_df, rows_of(store.read("production_runs")))


def test_explicit_segment_and_batch_ids_override_selection_rule(spark, tmp_path):
    source = write_source_files(tmp_path, **make_plant_tables(1, 2, 3))
    output = str(tmp_path / "out")

    report_df = corrections.repair_and_report(
        spark, source, output, segment_ids=(10, 21), batch_ids=(1, 3)
    )

    columns = ("batch_id", "repaired", "removed_segments", "in_feed_mc", "delta_after")
    assert collect_sorted_values(report_df, *columns) == [
        (1, True, 1, 600, 0),
        (2, False, 1, 630, 500),
        (3, True, 0, 630, 0),
    ]
    assert (
        collect_sorted_values(Store(spark, output).read("segment_removals"), "verdict")
        == [("HAND-PICKED",)] * 2
    )


def test_sync_reads_reel_columns_only_from_new_and_changed_source_files(
    spark, tmp_path
):
    def make_batches(start_id: int, supplier: str) -> list[dict]:
        return [
            {"batch_id": start_id + offset, "machine": "M1", "supplier_1": supplier}
            for offset in range(100)
        ]

    def run_sync(infeed: int) -> tuple[str, int]:
        write_source_files(
            tmp_path,
            machine_state=[
                {"seq": infeed, "ts": at(infeed), "machine": "M1", "infeed": infeed}
            ],
        )
        with executed_plans(spark) as plans:
            metrics = measure(
                spark,
                lambda: tracker.live_counter_sync(
                    spark, str(tmp_path), output
                ).collect(),
            )
        return (
            " ".join(re.findall("ReadSchema: .*", "".join(plans))),
            metrics.rows_written,
        )

    def count_merged_rows() -> list[tuple]:
        counts_df = (
            Store(spark, output)
            .read("batch_records")
            .groupBy("supplier_1", "in_feed_mc")
            .count()
        )
        return collect_sorted_values(counts_df, "supplier_1", "in_feed_mc", "count")

    output = str(tmp_path / "out")
    for start_id in (0, 100, 200):
        write_source_files(tmp_path, batch_records=make_batches(start_id, "first"))
    assert "order_1" in run_sync(1)[0]

    read_schemas, rows_written = run_sync(2)
    assert (
        "in_feed_mc" in read_schemas
        and "order_1" not in read_schemas
        and rows_written == 1
    )
    assert count_merged_rows() == [("first", None, 299), ("first", 2, 1)]

    replacement_table = pa.Table.from_pylist(
        make_batches(0, "respelled")[:50], get_arrow_schema("batch_records")
    )
    pq.write_table(
        replacement_table, tmp_path / "batch_records.parquet" / "part-000.parquet"
    )
    write_source_files(tmp_path, batch_records=make_batches(300, "later"))
    run_sync(3)
    unchanged = [("first", None, 199), ("first", 2, 1)]
    added = [("later", None, 99), ("later", 3, 1)]
    assert count_merged_rows() == [*unchanged, *added, ("respelled", None, 50)]
