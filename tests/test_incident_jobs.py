"""End-to-end tests comparing incident response and cutover jobs with reference implementations."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import pairwise

import pytest

from linelytics import cli
from linelytics.config import Plant
from linelytics.events.dry_run import CIP_MACHINES, RUN_END_MACHINES, MachineConfig
from linelytics.plans import audits, corrections, diagnostics, line
from linelytics.quality.reading_order import ReportSortOrder
from linelytics.sources.store import Store
from tests.support.by_hand import GUARDED_COUNTERS
from tests.support.duck import run_reference_query
from tests.support.sequential import (
    MachineSimulator,
    get_run_id,
    pick_columns,
    rises,
    group_runs_by_machine,
    find_latest_run,
    group_updates_by_machine,
)
from tests.support.tables import (
    write_source_files,
    assert_same_rows,
    at,
    read_rows,
    rows_of,
    collect_sorted_values,
)

# Report name -> (subject ID column, sort column).
ORDERING_COLUMNS = {
    "counter_inflation": ("batch_id", "inflation"),
    "counter_reconciliation": ("batch_id", "delta"),
    "cip_lag": ("batch_id", "gap_minutes"),
    "stale_open_batches": ("batch_id", "hours_open"),
    "phantom_breakdowns": ("open_seq", "duration_seconds"),
    "segment_verdicts": ("segment_id", "log_time"),
    "null_overwrites": ("write_no", "log_time"),
    "bundled_writes": ("write_id", "log_time"),
    "feed_health_audit": ("seq", "log_time"),
    "missing_counters": ("batch_id", "end_time"),
    "heartbeat_gaps": (None, "silence_start"),
}
TIMELINE_COLUMNS = ("end_time", "silence_start")


@pytest.fixture(scope="module")
def ran(spark, run_jobs, erratic_dir, tmp_path_factory):
    """Run the jobs and return a function that maps a job name to its result rows and output store."""
    output = tmp_path_factory.mktemp("incidents")
    results = run_jobs(
        ("diagnostic_report", "poller_dry_run", "wiped_counter_recovery"),
        erratic_dir,
        output,
    )
    return lambda job: (rows_of(results[job].result()), Store(spark, str(output / job)))


@pytest.mark.parametrize("report", ORDERING_COLUMNS)
def test_report_writes_all_rows_numbered_in_sort_order(
    ran, erratic_dir, expected, report
):
    id_column, sort_column = ORDERING_COLUMNS[report]
    expected_rows = expected(erratic_dir).get(report) or run_reference_query(
        erratic_dir, report
    )
    expected_rows = [
        row for row in expected_rows if row.get("event_kind") != "HEARTBEAT"
    ]
    if report == "segment_verdicts":
        log_times = {
            row["segment_id"]: row["log_time"]
            for row in read_rows(erratic_dir, "segment_records")
        }
        expected_rows = [
            row | {"log_time": log_times[row["segment_id"]]} for row in expected_rows
        ]

    def get_sort_key(row: dict):
        return (
            row[sort_column] and abs(row[sort_column])
            if sort_column in ("inflation", "delta")
            else row[sort_column]
        )

    expected_rows = sorted(
        expected_rows, key=lambda row: (row.get(id_column, 0), row.get("machine"))
    )
    non_null_rows = sorted(
        (row for row in expected_rows if get_sort_key(row) is not None),
        key=get_sort_key,
        reverse=sort_column not in TIMELINE_COLUMNS,
    )
    expected_rows = [
        row | {"line_no": line_no}
        for line_no, row in enumerate(
            non_null_rows + [row for row in expected_rows if get_sort_key(row) is None],
            1,
        )
    ]
    output_column = (
        "event_time" if sort_column in ("log_time", *TIMELINE_COLUMNS) else "measure"
    )
    expected_summary = [
        {
            "report": report,
            "line_no": row["line_no"],
            "subject_id": row.get(id_column),
            "machine": row.get("machine"),
        }
        | {"measure": None, "event_time": None, output_column: get_sort_key(row)}
        for row in expected_rows
    ]

    actual_summary, store = ran("diagnostic_report")
    assert expected_rows
    assert_same_rows(
        [row for row in actual_summary if row["report"] == report], expected_summary
    )
    assert_same_rows(store.read(report), expected_rows)


def test_large_report_is_numbered_in_slices(spark, hot_from):
    df = spark.range(3000).selectExpr(
        "id", "'M1' AS machine", "IF(id % 3 = 0, NULL, id % 7) AS gap"
    )

    with hot_from(100):
        numbered_df = ReportSortOrder("id", measure="gap").numbered(df)

    expected_ids = sorted(
        range(3000), key=lambda row_id: -(row_id % 7) if row_id % 3 else 1
    )
    assert "_slice" in numbered_df._jdf.queryExecution().executedPlan().toString()
    assert collect_sorted_values(numbered_df, "line_no", "id") == list(
        enumerate(expected_ids, 1)
    )


def test_cli_shows_most_severe_findings_first(spark, tmp_path, capsys):
    age_hours = {1: 10, 2: 900, 3: 50}
    source = write_source_files(
        tmp_path,
        batch_records=[
            {"batch_id": n, "machine": "M1", "end_time": at(-3600 * age_hours[n])}
            for n in age_hours
        ],
    )
    report_options = [
        str(tmp_path / "out"),
        "--reports",
        "stale_open_batches",
        "cip_lag",
        "--since",
        "2026-07-01",
    ]

    for job, options in (
        ("stale_open_batches", []),
        ("diagnostic_report", report_options),
    ):
        args = cli.build_parser().parse_args(
            [job, source, *options, "--as-of", str(at(0)), "--show", "2"]
        )
        cli.show(spark, args, cli.run(spark, args))
        lines = [line for line in capsys.readouterr().out.splitlines() if "M1" in line]
        assert [int(line.split("|")[-2]) for line in lines] == [900, 50]
    assert set(Store(spark, report_options[0]).contents()["tables"]) == {
        "stale_open_batches",
        "cip_lag",
    }
    with pytest.raises(ValueError, match="No such reports: typo"):
        diagnostics.diagnostic_report(spark, source, reports=("typo",))


def reference_poll_actions(source_dir: str) -> list[dict]:
    runs = group_runs_by_machine(read_rows(source_dir, "run_headers"))
    actions = []
    for name, updates in group_updates_by_machine(
        read_rows(source_dir, "machine_state")
    ).items():
        polls = {
            update["ts"].replace(microsecond=0): update
            for update in updates
            if name[0] in "ABDMFGHK"
        }
        prev_poll_by_seq = {
            poll["seq"]: prev_poll for prev_poll, poll in pairwise(polls.values())
        }
        machine = MachineSimulator(name, runs[name], defaultdict(list))
        last_write_times = defaultdict(lambda: datetime.min)
        for poll in updates:
            machine.apply(poll)
            if not (prev_poll := prev_poll_by_seq.get(poll["seq"])):
                continue
            entered_step = poll["step"] != prev_poll["step"] and poll["step"]
            strip_runs = [
                run
                for run in runs[name]
                if run.kind == "STRIP" and run.created_at <= poll["ts"]
            ]
            for action, is_triggered, target, cooldown_seconds in (
                ("START", entered_step == 10, None, 0),
                ("END", entered_step == 13 and not machine.is_cip, None, 0),
                (
                    "CIP",
                    machine.is_cleaning,
                    find_latest_run(machine.batches, lambda run: run.end_time),
                    3600,
                ),
                ("PAPER", rises(poll, prev_poll, "end_roll"), machine.unended, 30),
                (
                    "STRIP",
                    rises(poll, prev_poll, "strip_splice"),
                    find_latest_run(strip_runs, lambda run: not run.end_time),
                    30,
                ),
            ):
                if is_triggered:
                    outcome = (
                        "NO TARGET" if cooldown_seconds and not target else "COOLDOWN"
                    )
                    if outcome == "COOLDOWN" and poll["ts"] - last_write_times[
                        action
                    ] >= timedelta(seconds=cooldown_seconds):
                        outcome, last_write_times[action] = "WRITE", poll["ts"]
                    action_fields = {
                        "action": action,
                        "target_id": get_run_id(target),
                        "outcome": outcome,
                    }
                    listed_field = {"listed": name in CIP_MACHINES + RUN_END_MACHINES}
                    actions.append(
                        pick_columns(poll, "seq", "machine", "ts")
                        | action_fields
                        | listed_field
                    )
    return actions


def test_dry_run_logs_listed_machines_and_reports_skipped_machines(ran, erratic_dir):
    (actual_rows, store), expected_rows = ran("poller_dry_run"), reference_poll_actions(
        erratic_dir
    )

    assert len({(row["action"], row["outcome"]) for row in expected_rows}) == 2 + 3 * 3
    assert_same_rows(actual_rows, expected_rows)
    assert_same_rows(
        store.read("poller_actions"), [row for row in expected_rows if row["listed"]]
    )
    write_counts = Counter(
        row["machine"] for row in expected_rows if row["outcome"] == "WRITE"
    )
    expected_skipped = set(
        group_updates_by_machine(read_rows(erratic_dir, "machine_state"))
    ) - {*CIP_MACHINES, *RUN_END_MACHINES}
    actual_skipped = collect_sorted_values(
        store.read("skipped_machines"), "machine", "missed_writes"
    )
    assert actual_skipped == [
        (name, write_counts[name]) for name in sorted(expected_skipped)
    ]
    assert set(store.contents()["tables"]) == {"poller_actions", "skipped_machines"}


def test_explicit_machine_list_overrides_machine_group(spark, tmp_path):
    updates = [
        (machine, step) for machine in ("A1", "A2", "X1") for step in (11, 13, 14)
    ]
    state_rows = [
        {"seq": seq, "ts": at(seq), "machine": machine, "step": step, "final_cip": True}
        for seq, (machine, step) in enumerate(updates)
    ]
    headers = [
        {"header_id": n, "kind": "STRIP", "machine": f"A{n}", "created_at": at(0)}
        for n in (1, 2)
    ]
    source = write_source_files(tmp_path, machine_state=state_rows, run_headers=headers)

    actions_df = audits.poller_dry_run(
        spark, source, cip_machines=("X1",), run_end_machines=("A1",)
    )

    expected_actions = [("A1", "END", True), ("A2", "CIP", False), ("X1", "CIP", True)]
    assert (
        collect_sorted_values(actions_df, "machine", "action", "listed")
        == expected_actions
    )
    polled_df = line.polled_strip_runs(
        spark, source, plant=Plant(polled_machines=("A1",))
    )
    assert collect_sorted_values(polled_df, "machine") == [("A1",)]
    with pytest.raises(ValueError, match="only one end rule"):
        MachineConfig(cip=("F1",))


def test_recovery_restores_only_empty_counters_logs_each_batch_and_is_idempotent(
    spark, ran, erratic_dir, expected
):
    (actual_rows, store), source_batches = ran("wiped_counter_recovery"), read_rows(
        erratic_dir, "batch_records"
    )
    guarded_by_batch = {
        row["batch_id"]: row for row in expected(erratic_dir)["stream_counter_guard"]
    }

    def restore_counters(batch: dict) -> dict:
        is_wiped = batch["end_time"] and not (
            batch["in_feed_mc"] and batch["out_feed_mc"]
        )
        saved_counters = guarded_by_batch.get(batch["batch_id"], {}) if is_wiped else {}
        return batch | {
            name: saved_counters[name]
            for name in GUARDED_COUNTERS
            if not batch[name] and saved_counters.get(name) is not None
        }

    assert {row["cause"] for row in actual_rows} == {
        "NO STAMP",
        "EMPTY STAMP",
        "OVERWRITTEN",
        "UNEXPLAINED",
    }
    assert_same_rows(
        actual_rows, run_reference_query(erratic_dir, "wiped_counter_recovery")
    )
    recovery_log = rows_of(store.read("counter_recoveries"))
    assert sorted(row["batch_id"] for row in recovery_log) == [
        row["batch_id"] for row in source_batches if restore_counters(row) != row
    ]
    attributed_entry = next(
        row
        for row in recovery_log
        if row["app_name"] and row["restored_columns"].startswith("in_feed_mc")
    )
    assert (
        f"app_name={attributed_entry['app_name']}" in attributed_entry["txt"]
        and f">{attributed_entry['in_feed_mc']}" in attributed_entry["txt"]
    )

    rerun_df = corrections.wiped_counter_recovery(spark, erratic_dir, store.folder.path)

    assert rerun_df.where("restored_columns <> ''").isEmpty()
    assert_same_rows(
        store.read("batch_records"), [restore_counters(row) for row in source_batches]
    )
    assert_same_rows(store.read("counter_recoveries"), recovery_log)
