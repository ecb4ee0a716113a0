"""Tests comparing order-dependent jobs with sequential reference implementations on the same input."""

import pytest

from linelytics.events import lifecycle
from linelytics.plans import line
from linelytics.sources.store import Store
from tests.support import erratic
from tests.support.by_hand import group_rows
from tests.support.tables import write_source_files, assert_same_rows, rows_of

REPLAY_OUTPUT_TABLES = (
    "stop_log",
    "breakdowns",
    "de_episodes",
    "feed_segments",
    "paper_splices",
    "strip_runs",
    "strip_splices",
    "cip_log",
    "event_log",
)
OTHER_JOBS = (
    "debounced_pulses",
    "batch_lifecycle",
    "batch_ownership",
    "reel_boundaries",
    "polled_strip_runs",
    "inroll_snapshots",
    "stop_totals",
    "stop_dwell",
    "stop_classes",
    "de_signal_episodes",
    "reset_segments",
    "powercut_segments",
    "wrong_batch_resets",
    "hard_cut_outages",
    "batch_counters",
    "tracker_samples",
    "run_tracker",
    "tracker_efficiency",
    "tracker_board",
    "group_run_summary",
    "counter_restores",
    "feed_health_audit",
    "heartbeat_gaps",
    "audit_volume",
    "incident_correlation",
    "phantom_breakdowns",
    "shadow_diff",
    "counter_guard",
)
SLICED_JOBS = (
    "event_log",
    "tracker_board",
    "shadow_diff",
    "de_signal_episodes",
    "stop_dwell",
    "debounced_pulses",
    "heartbeat_gaps",
    "incident_correlation",
    "counter_guard",
)


@pytest.fixture(scope="module")
def erratic_results(run_jobs, erratic_dir):
    return run_jobs((*REPLAY_OUTPUT_TABLES, *OTHER_JOBS), erratic_dir)


@pytest.fixture(scope="module")
def sliced_results(run_jobs, erratic_dir, hot_from):
    with hot_from(20):
        return run_jobs(SLICED_JOBS, erratic_dir)


@pytest.mark.parametrize("job", REPLAY_OUTPUT_TABLES + OTHER_JOBS)
def test_job_matches_reference_on_erratic_data(
    erratic_results, erratic_dir, expected, job
):
    assert_same_rows(
        erratic_results[job].result(), expected(erratic_dir)[job], ignore=["txt"]
    )


@pytest.mark.parametrize("job", SLICED_JOBS)
def test_slicing_hot_keys_preserves_results(sliced_results, erratic_dir, expected, job):
    assert_same_rows(
        sliced_results[job].result(), expected(erratic_dir)[job], ignore=["txt"]
    )


@pytest.mark.parametrize("crowded", ["M1", None])
def test_only_ended_batches_and_cleanings_of_cip_machines_are_queued(
    spark, expected, tmp_path, monkeypatch, crowded
):
    tables = erratic.generate_line_tables(
        seed=4, updates=3000, machines=erratic.MACHINES
    )
    for header in tables["run_headers"][::3]:
        header["machine"] = crowded
    source = write_source_files(tmp_path, **tables)
    queued_rows = []
    original_serve_highest = lifecycle.serve_highest
    monkeypatch.setattr(
        lifecycle,
        "serve_highest",
        lambda df, *args: queued_rows.extend(rows_of(df))
        or original_serve_highest(df, *args),
    )

    batches = rows_of(line.batch_lifecycle(spark, source))

    assert_same_rows(batches, expected(source)["batch_lifecycle"])
    ended_batch_ids = {
        row["batch_id"]
        for row in batches
        if row["first_end_time"] and row["machine"][0] in "ABDM"
    }
    assert {
        row["queued_id"] for row in queued_rows if not row["serves"]
    } == ended_batch_ids
    assert all(row["machine"][0] in "ABDM" for row in queued_rows)


def test_replay_writes_all_event_tables(spark, plant_dir, expected, tmp_path):
    batches_df = line.line_event_replay(spark, plant_dir, str(tmp_path))

    assert_same_rows(batches_df, expected(plant_dir)["line_event_replay"])
    store = Store(spark, str(tmp_path))
    for table in REPLAY_OUTPUT_TABLES:
        assert_same_rows(store.read(table), expected(plant_dir)[table], ignore=["txt"])
    assert all(
        row["txt"].startswith(f"{row['machine']}_{row['code']}:")
        for row in rows_of(store.read("event_log"))
    )


def test_stop_duration_quantiles_are_within_rank_tolerance(spark, plant_dir, expected):
    stops_by_group = group_rows(
        expected(plant_dir)["completed_stops"], lambda stop: stop["machine"][0]
    )

    estimates = rows_of(line.stop_duration_quantiles(spark, plant_dir))

    assert {row["machine_group"] for row in estimates} == set(stops_by_group)
    for row in estimates:
        durations = sorted(
            stop["seconds"] for stop in stops_by_group[row["machine_group"]]
        )
        assert (row["stop_count"], row["max_seconds"]) == (
            len(durations),
            durations[-1],
        )
        for percentile in (50, 90, 99):
            acceptable_values = [
                value
                for rank, value in enumerate(durations, 1)
                if abs(rank - percentile / 100 * len(durations)) <= 1
            ]
            assert row[f"p{percentile}_seconds"] in acceptable_values
