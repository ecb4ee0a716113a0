"""Edge-case tests for empty inputs, heavily duplicated rows, and thousands of rows sharing one timestamp."""

import pytest

from linelytics.sources.schemas import SCHEMAS
from tests.support import erratic
from tests.support.tables import write_source_files, assert_same_rows

EMPTY_INPUT_JOBS = (
    "stream_line_events",
    "state_to_production_runs",
    "tracker_board",
    "incident_correlation",
    "recall_clusters",
    "segment_verdicts",
    "counter_repair",
    "repair_and_report",
    "hard_cut_outages",
    "reel_warehouse_reconciliation",
    "preparation_yield",
    "basket_renumber",
    "warehouse_reset_reload",
    "stream_warehouse_ingest",
)
DUPLICATE_INPUT_JOBS = (
    "stop_log",
    "feed_health_audit",
    "polled_strip_runs",
    "counter_guard",
)


@pytest.fixture(scope="module")
def empty_results(run_jobs, tmp_path_factory):
    return run_jobs(
        EMPTY_INPUT_JOBS,
        write_source_files(
            tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, [])
        ),
    )


@pytest.fixture(scope="module")
def flooded_dir(tmp_path_factory) -> str:
    tables = erratic.generate_line_tables(
        seed=3, updates=2000, machines=erratic.MACHINES
    )
    motor_start = next(
        row
        for row in tables["machine_state"]
        if row["step"] == 10 and row["machine"] == "M1"
    )
    tables["machine_state"] += [motor_start] * 2000
    renumbered_rows = enumerate(tables["machine_state"][:1000], 1_000_000)
    tables["machine_state"] += [
        row | {"seq": seq, "machine": "M1", "ts": motor_start["ts"]}
        for seq, row in renumbered_rows
    ]
    tables["batch_writes"] += tables["batch_writes"][:1] * 2000
    return write_source_files(tmp_path_factory.mktemp("flooded"), **tables)


@pytest.fixture(scope="module")
def flooded_results(run_jobs, hot_from, flooded_dir):
    with hot_from(1500):
        return run_jobs(DUPLICATE_INPUT_JOBS, flooded_dir)


@pytest.mark.parametrize("job", EMPTY_INPUT_JOBS)
def test_empty_tables_produce_empty_result(empty_results, job):
    assert empty_results[job].result().num_rows == 0


@pytest.mark.parametrize("job", DUPLICATE_INPUT_JOBS)
def test_duplicate_rows_are_counted_once(flooded_results, flooded_dir, expected, job):
    assert_same_rows(flooded_results[job].result(), expected(flooded_dir)[job])
