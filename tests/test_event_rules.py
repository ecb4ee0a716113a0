"""Scenario tests for the event rules. Each scenario uses its own machine, and all are replayed together."""

from itertools import count

import pytest

from linelytics.events.polling import polled_batches
from linelytics.plans import audits, line
from linelytics.sources.source import Source
from linelytics.sources.store import Store
from tests.support.tables import START, write_source_files, at, rows_of

IDLE_SIGNALS = dict.fromkeys(
    ("final_cip", "in_roll", "end_roll", "strip_splice", "de_not_ready"), False
)
RUNNING = {-100: {"step": 10}, -90: {"step": 11}}
MINOR_STOP = {100: 8, 140: 9, 155: 10, 175: 11}
POWER_RECOVERY = {
    5: 0,
    500: {"step": 1, "infeed": 1500},
    570: 8,
    580: 9,
    590: 10,
    600: 11,
}
FINAL_CLEANING = {"step": 14, "final_cip": True}


def make_signal_updates(signal: str, *intervals: tuple[float, float]) -> dict:
    return {
        second: {signal: is_on}
        for interval in intervals
        for second, is_on in zip(interval, (True, False))
    }


# Machine -> {second: changed fields}; a bare number sets the step. Every machine starts with one batch.
SCENARIOS = {
    "M-STOP": RUNNING | MINOR_STOP,
    "M-STARTUP": {-5: 7, 0: 8, 10: 9, 20: 10, 30: 11},
    "M-ABORT": RUNNING | {0: 8, 40: 9, 50: 7, 60: 12, 1000: 11},
    "M-PLANNED": RUNNING | {0: 8, 10: 7, 20: 12, 30: 13, 900: FINAL_CLEANING},
    "M-CUT-8": RUNNING | {0: 8} | POWER_RECOVERY,
    "M-CUT-7": RUNNING | {0: 7} | POWER_RECOVERY,
    "F-CUT": RUNNING | {0: 8} | POWER_RECOVERY,
    "M-CUT-AND-RESET": RUNNING | {0: 8, 6: {"infeed": 0}} | POWER_RECOVERY,
    "M-REST": RUNNING | MINOR_STOP | {5000: 0},
    "M-RESET": RUNNING
    | {
        0: {"infeed": 130_000},
        1: {"infeed": 0},
        2: {"infeed": 150_000},
        100: 13,
        110: 13,
    },
    "F-TWO-ENDS": RUNNING | {100: 13, 110: 13},
    "M-BETWEEN": RUNNING | {0: 13, 100: 1, 200: 0, 300: {"infeed": 0}},
    "M-BOUNCE": RUNNING
    | make_signal_updates(
        "end_roll", *((second, second + 0.01) for second in (0, 20, 40, 60, 70))
    ),
    "M-STALL-INTO": RUNNING
    | MINOR_STOP
    | make_signal_updates("de_not_ready", (90, 120)),
    "M-STALL-AROUND": RUNNING
    | MINOR_STOP
    | make_signal_updates("de_not_ready", (90, 200)),
    "M-STALL-INSIDE": RUNNING
    | MINOR_STOP
    | make_signal_updates("de_not_ready", (110, 112), (130, 131)),
    "M-STALL-OUT-OF": RUNNING
    | MINOR_STOP
    | make_signal_updates("de_not_ready", (110, 200)),
    "M-STALL-AT-END": RUNNING
    | {330: 13}
    | make_signal_updates("de_not_ready", (300, 400)),
}
NEXT_BATCH = {
    "header_id": 999,
    "kind": "PAPER",
    "machine": "M-BETWEEN",
    "created_at": at(50),
}


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    state_rows = [{"seq": -1, "write_id": -1, "ts": START, "machine": "  "}] * 2
    seq_counter = count()
    for machine, scenario in SCENARIOS.items():
        row = IDLE_SIGNALS | {"machine": machine, "infeed": 359_250, "outfeed": 359_000}
        for (second, change), seq in zip(sorted(scenario.items()), seq_counter):
            row = row | (change if isinstance(change, dict) else {"step": change})
            state_rows.append(row | {"ts": at(second), "seq": seq, "write_id": seq})
    headers = [
        {
            "header_id": header_id,
            "kind": "PAPER",
            "machine": machine,
            "created_at": at(-200),
        }
        for header_id, machine in enumerate(SCENARIOS)
    ]
    return write_source_files(
        tmp_path_factory.mktemp("examples"),
        machine_state=state_rows[::-1],
        run_headers=[*headers, NEXT_BATCH],
    )


@pytest.fixture(scope="module")
def written(spark, source, tmp_path_factory):
    """Return a lookup for one machine's rows in an output table, with timestamps as seconds since START."""
    output = str(tmp_path_factory.mktemp("replayed"))
    line.line_event_replay(spark, source, output)
    store = Store(spark, output)
    tables = {name: rows_of(store.read(name)) for name in store.contents()["tables"]}

    def normalize_value(value):
        return (
            (value - START).total_seconds() if isinstance(value, type(START)) else value
        )

    def lookup(table: str, machine: str, *columns: str) -> list[tuple]:
        rows = sorted(
            (row for row in tables[table] if row["machine"] == machine),
            key=lambda row: row.get("seq", 0),
        )
        return [
            tuple(normalize_value(row[column]) for column in columns) for row in rows
        ]

    return lookup


def get_downtime(lookup, machine: str) -> list[tuple]:
    return lookup("batches", machine, "downtime_count", "total_downtime_seconds")


def get_outages(lookup, machine: str) -> list[tuple]:
    return lookup("breakdowns", machine, "status", "start_time", "duration_seconds")


def get_counter_losses(lookup, machine: str) -> list[tuple]:
    return lookup("feed_segments", machine, "ended_by", "in_feed_seg")


def test_minor_stop_logs_each_step_transition(written):
    expected_events = [("START", None), ("SEGMENT", 40), ("SEGMENT", 15), ("END", 20)]
    assert (
        written("stop_log", "M-STOP", "event_kind", "duration_seconds")
        == expected_events
    )
    assert get_downtime(written, "M-STOP") == [(1, 75)]
    assert get_counter_losses(written, "M-STOP") == []


def test_startup_is_not_logged_as_stop(written):
    assert written("batches", "M-STARTUP", "start_time") == [(20,)]
    assert written("stop_log", "M-STARTUP", "seq") == []


def test_aborted_stop_becomes_breakdown_starting_at_last_segment(written):
    assert get_downtime(written, "M-ABORT") == [(0, 0)]
    assert get_outages(written, "M-ABORT") == [("CLOSED", 40, 960)]


def test_final_cip_voids_breakdown_from_planned_shutdown(written):
    assert get_outages(written, "M-PLANNED") == [("VOID", 0, None)]
    assert written("batches", "M-PLANNED", "end_time", "end_time_cip") == [(30, 900)]
    assert written("cip_log", "M-PLANNED", "outcome", "batch_end_time") == [
        ("LOGGED", 30)
    ]


@pytest.mark.parametrize("machine", ["M-CUT-8", "M-CUT-7", "M-CUT-AND-RESET"])
def test_power_cut_saves_counters_once(written, machine):
    assert get_downtime(written, machine) == [(0, 0)]
    assert get_outages(written, machine) == [("CLOSED", 0, 600)]
    assert get_counter_losses(written, machine) == [("POWERCUT", 359_250)]


def test_power_cut_counts_as_single_stop_for_other_machine_groups(written):
    assert get_downtime(written, "F-CUT") == [(1, 600)]
    assert get_outages(written, "F-CUT") == get_counter_losses(written, "F-CUT") == []


def test_recovery_clears_saved_stop_state(written):
    assert get_counter_losses(written, "M-REST") == []
    assert get_outages(written, "M-REST") == [("OPEN", 5000, None)]


def test_repeated_batch_end_does_not_double_count_segments(written):
    assert get_counter_losses(written, "M-RESET") == [("BREAKDOWN", 130_000)]
    assert written("batches", "M-RESET", "end_time", "in_feed_mc") == [(110, 280_000)]
    assert written("batches", "F-TWO-ENDS", "end_time") == [(100,)]


def test_idle_time_between_batches_reports_phantom_breakdown_without_inflating_counters(
    spark, source, written
):
    assert get_counter_losses(written, "M-BETWEEN") == []
    assert [
        row.batch_id for row in audits.phantom_breakdowns(spark, source).collect()
    ] == [999]


def test_signal_bounces_update_slot_time_without_extending_cooldown(written):
    splices = written(
        "paper_splices", "M-BOUNCE", "splice_no", "splice_time", "slot_time"
    )
    assert splices == [(1, 0, 20), (2, 40, 60), (3, 70, 70)]


@pytest.mark.parametrize(
    ("machine", "episode"),
    [
        ("M-STALL-INTO", ("SIGNAL", 90, 175)),
        ("M-STALL-AROUND", ("SIGNAL", 90, 200)),
        ("M-STALL-INSIDE", ("FILLING", 100, 175)),
        ("M-STALL-OUT-OF", ("FILLING", 100, 200)),
        ("M-STALL-AT-END", ("SIGNAL", 300, 330)),
    ],
)
def test_overlapping_stall_and_stop_merge_into_one_episode(written, machine, episode):
    assert written("de_episodes", machine, "origin", "start_time", "end_time") == [
        episode
    ]


def test_poller_uses_first_poll_as_baseline_and_misses_short_pulses(spark, source):
    reader = Source(spark, source)

    batches = rows_of(
        polled_batches(reader.read("machine_state"), reader.read("run_headers"))
    )

    polled_by_machine = {
        row["machine"]: (row["start_time"], row["splicing_count"]) for row in batches
    }
    assert (polled_by_machine["M-STOP"], polled_by_machine["M-BOUNCE"]) == (
        (at(155), 0),
        (None, 0),
    )


def test_audit_lines_are_readable(written):
    assert written("event_log", "M-STOP", "txt")[-1] == (
        "M-STOP_DT:END:id=0:from=10:to=11:stops=1:seconds=20",
    )


def test_row_with_blank_machine_name_is_quarantined_once(written):
    assert written("quarantine", "  ", "seq") == [(-1,)]
