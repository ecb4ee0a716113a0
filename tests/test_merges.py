"""Tests that merge jobs write the changes they report and are idempotent."""

import pytest

from linelytics.plans import corrections
from linelytics.sources.store import Store
from tests.support.duck import run_reference_query
from tests.support.sequential import pick_columns
from tests.support.tables import assert_same_rows, read_rows, rows_of

TIMES = ("start_time", "end_time", "end_time_cip")
COUNTERS = ("in_feed_mc", "out_feed_mc")
# Job name -> (target table, merge key, updatable columns).
UPDATE_TARGETS = {
    "tracker_refresh": (
        "tracker_records",
        "run_key",
        (*TIMES, *COUNTERS, "scanned_briks", "last_updated"),
    ),
    "late_scan_updates": (
        "tracker_records",
        "run_key",
        ("scanned_briks", "last_updated"),
    ),
    "scan_backfill": ("tracker_records", "run_key", ("scanned_briks",)),
    "live_counter_sync": ("batch_records", "batch_id", COUNTERS),
    "counter_repair": ("batch_records", "batch_id", COUNTERS),
}
JOBS = (
    *UPDATE_TARGETS,
    "segment_cleanup",
    "basket_renumber",
    "counter_guard",
    "run_tracker",
)


@pytest.fixture(scope="module")
def runs(
    spark, run_jobs, plant_dir, tmp_path_factory
) -> list[dict[str, dict[str, list[dict]]]]:
    """Run each job twice in the same output directory and snapshot its `result` and tables after each run."""
    output_dir = tmp_path_factory.mktemp("merges")
    snapshots = []
    for _ in range(2):
        snapshots.append({})
        for job, future in run_jobs(JOBS, plant_dir, output_dir).items():
            store = Store(spark, str(output_dir / job))
            tables = {
                name: rows_of(store.read(name)) for name in store.contents()["tables"]
            }
            snapshots[-1][job] = tables | {"result": rows_of(future.result())}
    return snapshots


@pytest.mark.parametrize("job", UPDATE_TARGETS)
def test_writes_only_reported_changes(runs, plant_dir, job):
    (table, key, columns), first_run = UPDATE_TARGETS[job], runs[0][job]
    reported = first_run["result"]
    if job == "counter_repair":
        reported = [
            row | {"in_feed_mc": row["new_in_feed"], "out_feed_mc": row["new_out_feed"]}
            for row in reported
        ]
    changes = {row[key]: pick_columns(row, *columns) for row in reported}
    original_rows = read_rows(plant_dir, table)

    expected_rows = [row | changes.get(row[key], {}) for row in original_rows]

    assert expected_rows != original_rows
    assert_same_rows(first_run[table], expected_rows)


@pytest.mark.parametrize("job", JOBS)
def test_job_is_idempotent(runs, job):
    first_run, second_run = runs[0][job], runs[1][job]
    assert len(first_run) > 1
    for table in first_run.keys() - {"result"}:
        assert_same_rows(second_run[table], first_run[table])


@pytest.mark.parametrize("job", ["scan_backfill", "counter_repair", "basket_renumber"])
def test_rerun_reports_no_changes(runs, job):
    assert runs[0][job]["result"] and not runs[1][job]["result"]


@pytest.mark.parametrize("job", ["segment_cleanup", "counter_repair"])
def test_writes_one_audit_record_per_removed_segment(runs, plant_dir, job):
    removed_ids = sorted(
        row["segment_id"]
        for row in run_reference_query(plant_dir, "segment_cleanup")
        if row["removed"]
    )
    remaining_rows = [
        row
        for row in read_rows(plant_dir, "segment_records")
        if row["segment_id"] not in removed_ids
    ]

    assert_same_rows(runs[0][job]["segment_records"], remaining_rows)
    assert (
        sorted(row["segment_id"] for row in runs[0][job]["segment_removals"])
        == removed_ids
    )


def test_merged_basket_numbers_match_backfill(runs, plant_dir):
    def drop_null_products(baskets: list[dict]) -> list[dict]:
        return [row for row in baskets if row["product_id"] is not None]

    merged_rows = drop_null_products(runs[0]["basket_renumber"]["baskets"])
    assert_same_rows(
        merged_rows,
        drop_null_products(run_reference_query(plant_dir, "basket_numbers")),
        ignore=["edited_at"],
    )


def test_counter_guard_writes_effective_counters_and_restore_log(
    runs, plant_dir, expected
):
    tables = runs[0]["counter_guard"]
    expected_results = expected(plant_dir)

    assert_same_rows(
        tables["effective_counters"],
        expected_results["stream_counter_guard"],
        ignore=["last_write_time"],
    )
    assert_same_rows(tables["restore_log"], expected_results["counter_restores"])


def test_repair_preview_writes_nothing_and_can_skip_uncleaned_batches(
    spark, plant_dir, tmp_path
):
    cleaned_ids = {
        row["batch_id"]
        for row in read_rows(plant_dir, "batch_records")
        if row["end_time_cip"]
    }

    preview_df = corrections.counter_repair(
        spark, plant_dir, str(tmp_path), preview=True, cleaned_only=True
    )

    assert_same_rows(
        preview_df,
        [
            row
            for row in run_reference_query(plant_dir, "counter_repair")
            if row["batch_id"] in cleaned_ids
        ],
    )
    assert not list(tmp_path.iterdir())
