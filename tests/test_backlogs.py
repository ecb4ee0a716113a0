"""Tests that a stream's first micro-batch, which contains the entire backlog, avoids redundant scans."""

import pytest

from linelytics.config import PLANT
from linelytics.events.updates import (
    build_machine_sequencer,
    filter_valid_rows,
    filter_significant_updates,
)
from linelytics.plans import streams
from linelytics.sources.source import Source
from linelytics.sources.store import Store
from linelytics.streaming.history import UpdateHistory
from linelytics.streaming.replays import LineHistory
from tests.support.metrics import executed_plans, measure
from tests.support.tables import (
    write_source_files,
    assert_same_rows,
    at,
    rows_of,
    collect_sorted_values,
)

UPDATE_COUNT = 3000
HEADER = {
    "header_id": 1,
    "kind": "PAPER",
    "machine": "F1",
    "created_at": at(0),
    "product_date": at(0).date(),
}
# Synthetic data: malformed and missing machine names, null timestamps, duplicates, and different rows sharing a seq.
EDGE_CASE_ROWS = [
    {
        "seq": seq,
        "machine": machine,
        "ts": None if second is None else at(second),
        "step": step,
    }
    for seq, machine, second, step in [
        (1, "M1", 0, 10),
        (2, " m1", 5, 11),
        (3, "M1", 5, 8),
        (3, "M1", 5, 8),
        (4, "m1 ", 86_400, 13),
        (5, "M1", None, 9),
        (None, "F1", 7, 10),
        (6, None, 1, 11),
        (6, None, 1, 11),
        (6, None, 1, 8),
        (7, "  ", 2, 11),
        (8, "  ", 3, 11),
        (9, "", None, None),
        (None, None, None, None),
    ]
]


def make_single_run(machine: str, update_count: int, first_seq: int = 0) -> list[dict]:
    """Build the state updates for one run with a single splice pulse at second 100."""
    steps = [10, *[11] * (update_count - 2), 13]
    return [
        {
            "seq": first_seq + i,
            "ts": at(i),
            "machine": machine,
            "step": step,
            "end_roll": i == 100,
            "infeed": i,
        }
        for i, step in enumerate(steps)
    ]


def test_line_events_scan_backlog_at_most_four_times_and_sample_once(spark, tmp_path):
    source = write_source_files(
        tmp_path,
        machine_state=make_single_run("F1", UPDATE_COUNT),
        run_headers=[HEADER],
    )
    output = str(tmp_path / "out")

    with executed_plans(spark) as plans:
        metrics = measure(
            spark, lambda: streams.stream_line_events(spark, source, output)
        )

    assert metrics.rows_read < 4.1 * UPDATE_COUNT
    assert sum("Sample" in plan and "Scan parquet" in plan for plan in plans) == 1
    assert collect_sorted_values(
        Store(spark, output).read("batches"), "in_feed_mc", "splicing_count"
    ) == [(UPDATE_COUNT - 1, 1)]


def test_tracker_samples_backlog_once_with_edge_case_rows(spark, tmp_path):
    # Synthetic data: headers with a null machine or date, a duplicate scan and a scan with a null batch ID.
    headers = [
        HEADER,
        HEADER | {"header_id": 2, "machine": None},
        HEADER | {"header_id": 0, "product_date": None},
    ]
    scan = {
        "write_no": 1,
        "ts": at(2 * UPDATE_COUNT),
        "batch_id": 1,
        "scanned_briks": 90,
    }
    writes = [scan, scan, scan | {"write_no": 2, "batch_id": None, "scanned_briks": 5}]
    state_rows = EDGE_CASE_ROWS + make_single_run("F1", UPDATE_COUNT, first_seq=100)
    source = write_source_files(
        tmp_path, machine_state=state_rows, run_headers=headers, batch_writes=writes
    )
    output = tmp_path / "out"

    with executed_plans(spark) as plans:
        tracker_df = streams.stream_run_tracker(spark, source, str(output))

    assert collect_sorted_values(
        tracker_df, "run_key", "in_feed_mc", "scanned_briks", "waste_op"
    ) == [("20260715F1", 100, 90, -10)]
    assert (
        sum(
            "Sample" in plan and "Scan parquet" in plan and "xxhash64(machine" in plan
            for plan in plans
        )
        == 1
    )


def test_hot_machine_filter_is_pushed_down_to_slice_boundary_and_seed_scans(
    spark, tmp_path, hot_from
):
    state_rows = make_single_run("F1", UPDATE_COUNT) + make_single_run(
        "F2", 200, first_seq=UPDATE_COUNT
    )
    source = Source(
        spark, write_source_files(tmp_path, machine_state=state_rows, run_headers=[])
    )
    store = Store(spark)
    history = LineHistory(store, PLANT)
    valid_df = filter_valid_rows(source.read("machine_state"))

    with hot_from(1000), store.transaction(), executed_plans(spark) as plans:
        history.absorb(source.read("machine_state"), source.read("run_headers"))

    slicing_plans = [
        plan
        for plan in plans
        if "Sample" in plan or "_slice" in plan and "max_by" in plan
    ]
    assert len(slicing_plans) == 2 and all(
        "EqualTo(machine,F1)" in plan for plan in slicing_plans
    )
    assert_same_rows(
        history.changes.read(),
        rows_of(
            filter_significant_updates(
                valid_df, build_machine_sequencer(valid_df), PLANT
            )
        ),
    )


@pytest.mark.parametrize(
    ("rows", "day_ends", "nameless"),
    [(EDGE_CASE_ROWS, 4, 6), ([], 0, 0)],
    ids=["odd", "empty"],
)
def test_line_history_preserves_day_ends_and_quarantined_rows(
    spark, tmp_path, rows, day_ends, nameless
):
    source = Source(
        spark, write_source_files(tmp_path, machine_state=rows, run_headers=[])
    )
    line_store = Store(spark)
    reference_store = Store(spark)

    with line_store.transaction(), reference_store.transaction():
        LineHistory(line_store, PLANT).absorb(
            source.read("machine_state"), source.read("run_headers")
        )
        UpdateHistory(reference_store).absorb(source.read("machine_state"))

    for table, expected_count in (
        ("received_day_ends", day_ends),
        ("quarantine", nameless),
    ):
        expected = rows_of(reference_store.read(table))
        assert len(expected) == expected_count
        assert line_store.read(table).schema == reference_store.read(table).schema
        assert_same_rows(line_store.read(table), expected)
