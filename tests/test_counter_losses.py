"""Tests for reel lengths and batch counters across resets and power cuts, using hand-calculated values."""

from itertools import count

import pytest

from linelytics.plans import line
from tests.support.tables import write_source_files, at, rows_of, collect_sorted_values

SPLICE = "splice"
# Machine -> (second, step, infeed) for each update. The outfeed is the infeed minus 10, floored at 0.
SCENARIOS = {
    "M-FIRST": [
        (100, 11, 2414),
        (110, 11, 0),
        (200, SPLICE, 4531),
        (300, SPLICE, 9531),
    ],
    "M-OVERTAKES": [
        (100, SPLICE, 1010),
        (150, 11, 3010),
        (160, 11, 0),
        (300, SPLICE, 4010),
    ],
    "F-OVERTAKES": [
        (100, SPLICE, 1010),
        (150, 11, 3010),
        (160, 11, 0),
        (300, SPLICE, 4010),
    ],
    "M-POWER": [
        (100, SPLICE, 5010),
        (150, 11, 7010),
        (160, 8, 7010),
        (165, 0, 7010),
        (300, 11, 60),
        (400, SPLICE, 3010),
    ],
    "F-HARD": [
        (100, 11, 5010),
        (281, 11, 40),
        (400, 11, 5010),
        (1000, 7, 20),
        (1100, 13, 810),
    ],
    "F-HARD-OPEN": [(100, 11, 5010), (500, 11, 40)],
    "F-SHORT-SILENCE": [(100, 11, 5010), (280, 11, 40)],
    "F-WROTE-ZERO": [(100, 11, 5010), (110, 0, 5010), (900, 1, 40)],
    "F-AFTER-END": [(100, 13, 5010), (900, 1, 40)],
    "M-LOGGED": [(100, 11, 5010), (900, 11, 0)],
    "M-CUT-OVERTAKES": [
        (100, SPLICE, 1010),
        (150, 11, 3010),
        (900, 11, 40),
        (950, SPLICE, 4010),
    ],
    "M-CUT-STAYS-LOW": [
        (100, SPLICE, 5010),
        (150, 11, 7010),
        (900, 11, 40),
        (950, SPLICE, 910),
    ],
    "F-CUT-TO-ZERO": [
        (100, SPLICE, 5010),
        (150, 11, 7010),
        (900, 11, 0),
        (950, SPLICE, 910),
    ],
}


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    state_rows, seq_counter = [], count()
    for machine, scenario in SCENARIOS.items():
        for second, step, infeed in [(0, 10, 10), *scenario]:
            row = {
                "machine": machine,
                "infeed": infeed,
                "outfeed": max(infeed - 10, 0),
                "end_roll": False,
            }
            row["step"] = 11 if step == SPLICE else step
            updates = [row | {"end_roll": True}, row] if step == SPLICE else [row]
            state_rows += [
                update | {"ts": at(second), "seq": next(seq_counter)}
                for update in updates
            ]
    headers = [
        {
            "header_id": header_id,
            "kind": "PAPER",
            "machine": machine,
            "created_at": at(0),
        }
        for header_id, machine in enumerate(SCENARIOS)
    ]
    return write_source_files(
        tmp_path_factory.mktemp("losses"),
        machine_state=state_rows * 2,
        run_headers=headers,
    )


@pytest.fixture(scope="module")
def reels(spark, source) -> list[dict]:
    return rows_of(line.reel_boundaries(spark, source).sort("reel_seq"))


@pytest.mark.parametrize(
    ("machine", "lengths"),
    [
        ("M-FIRST", [2404 + 4521, 5000]),
        ("M-OVERTAKES", [1000, 2000 + 4000]),
        ("F-OVERTAKES", [1000, 2000 + 4000]),
        ("M-POWER", [5000, 2000 + 3000]),
        ("M-CUT-OVERTAKES", [1000, 2000 + 4000]),
        ("M-CUT-STAYS-LOW", [5000, 2000 + 900]),
        ("F-CUT-TO-ZERO", [5000, 2000 + 900]),
    ],
)
def test_reel_length_includes_briks_counted_before_reset(reels, machine, lengths):
    actual = [
        (row["measured_briks"], row["start_assumed"])
        for row in reels
        if row["machine"] == machine
    ]

    assert actual == list(zip(lengths, [True, False]))


def test_hard_cut_requires_unlogged_counter_drop_after_gap_in_running_batch(
    spark, source
):
    columns = (
        "machine",
        "duration_seconds",
        "start_time",
        "lost_infeed",
        "corrected_in_feed",
        "corrected_out_feed",
    )

    assert collect_sorted_values(line.hard_cut_outages(spark, source), *columns) == [
        ("F-CUT-TO-ZERO", 750, at(150), 7010, None, None),
        ("F-HARD", 181, at(100), 5010, 810 + 2 * 5010, 800 + 2 * 5000),
        ("F-HARD", 600, at(400), 5010, 810 + 2 * 5010, 800 + 2 * 5000),
        ("F-HARD-OPEN", 400, at(100), 5010, None, None),
        ("M-CUT-OVERTAKES", 750, at(150), 3010, None, None),
        ("M-CUT-STAYS-LOW", 750, at(150), 7010, None, None),
    ]
