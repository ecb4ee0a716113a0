"""Synthetic plant data generators for fuzz testing.

The data includes out-of-sequence steps, noisy signals, tied timestamps, overlapping headers and nulls in any
optional column, so rare rule combinations occur thousands of times more often than on a real production line.
"""

import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from tests.support.tables import START, at

MACHINES = ("M1", "M1", "M1", "M2", "A1", "B1", "B2", "D1", "F1", "K1", "E1")
# Machines with only a few updates each, to exercise first- and last-update edge cases frequently.
SHORT_LOG_MACHINES = tuple(
    f"{group}{number}" for group in "AMF" for number in range(100, 200)
)
STEP_TRANSITIONS = {
    0: (1, 7, 8, 11, 0),
    7: (8, 12, 12, 0, 11, 7),
    8: (9, 9, 9, 9, 7, 0, 11, 8),
    9: (10, 10, 10, 10, 7, 0, 9),
    10: (11, 11, 11, 11, 7, 10),
    11: (11, 11, 11, 11, 11, 11, 8, 8, 8, 7, 7, 13, 0),
    12: (13, 11, 11, 7, 7, 8),
    13: (13, 14, 14, 7, 11, 10),
    14: (14, 14, 7, 13, 11, 10),
}
UPDATE_GAP_SECONDS = (
    0,
    0,
    0.001,
    0.4,
    0.6,
    1,
    10,
    20,
    29.999,
    30,
    60,
    181,
    600,
    600,
    1800,
)


class RandomDataGenerator(random.Random):
    def maybe(self, value, null_probability: float = 0.08):
        return None if self.random() < null_probability else value

    def spelling(self, machine: str) -> str | None:
        return self.choices(
            (machine, machine.lower(), f" {machine}  ", " ", None), (90, 4, 4, 1, 1)
        )[0]

    def counter(self) -> int | None:
        return self.choice(
            (
                None,
                0,
                -5,
                1000,
                1000,
                5000,
                self.randrange(1, 300_000),
                self.randrange(1, 300_000),
            )
        )

    def moment(self, days: int = 40) -> datetime:
        """Return a random timestamp around the reporting time, often on the hour to test boundary conditions."""
        offset = timedelta(
            hours=self.randrange(-24 * days, 48),
            microseconds=self.choice((0, 0, 1, 1_800_000_000)),
        )
        return START + offset

    def redelivered(self, rows: list[dict]) -> list[dict]:
        return rows + self.sample(rows, len(rows) // 20)


def generate_line_tables(
    seed: int, updates: int, machines: Sequence[str]
) -> dict[str, list[dict]]:
    """Generate a machine state log with its run headers and batch writes."""
    rng, state, headers, writes = RandomDataGenerator(seed), [], [], []
    clocks = dict.fromkeys(machines, 0.0)
    steps = {machine: rng.choice([*STEP_TRANSITIONS]) for machine in machines}
    header_ids = {machine: [] for machine in machines}
    for seq in rng.sample(range(updates), updates):
        machine = rng.choice(machines)
        clocks[machine] += rng.choice(UPDATE_GAP_SECONDS)
        steps[machine] = rng.choice(
            STEP_TRANSITIONS.get(steps[machine], (7, 0))
            if rng.random() < 0.97
            else [*STEP_TRANSITIONS]
        )
        signal_probs = {
            "final_cip": 0.6,
            "in_roll": 0.2,
            "end_roll": 0.4,
            "strip_splice": 0.4,
            "de_not_ready": 0.35,
        }
        state.append(
            {
                "seq": seq,
                "ts": at(clocks[machine]),
                "write_id": seq - seq % rng.choice((1, 1, 1, 4)),
                "machine": rng.spelling(machine),
                "step": rng.maybe(steps[machine], 0.02),
                **{
                    name: rng.maybe(rng.random() < prob)
                    for name, prob in signal_probs.items()
                },
                **{name: rng.counter() for name in ("infeed", "outfeed", "infeed_de")},
            }
        )
        if rng.random() < (0.06 if header_ids[machine] else 0.5):
            created_at = at(clocks[machine] + rng.choice((0, 0, -900, 0.5, 900)))
            headers.append(
                {
                    "header_id": (
                        len(headers) + rng.randrange(min(3 * len(machines), 200))
                    )
                    * 100_000
                    + len(headers),
                    "kind": rng.choices(("PAPER", "STRIP", "paper"), (60, 38, 2))[0],
                    "machine": rng.spelling(machine),
                    "product_date": rng.maybe(
                        START.date()
                        + timedelta(clocks[machine] // 20_000 - rng.randrange(2))
                    ),
                    "product_id": rng.maybe(f"run-{len(headers)}"),
                    "created_at": created_at,
                }
            )
            header_ids[machine].append(headers[-1]["header_id"])
        if header_ids[machine] and rng.random() < 0.15:
            written_at = at(clocks[machine] + rng.choice((0, 0, 0.5, -7200)))
            writes.append(
                _write(
                    rng,
                    rng.choice(header_ids[machine][-rng.choice((2, 4, 40)) :]),
                    written_at,
                )
            )
    writes = [
        row | {"write_no": write_no}
        for write_no, row in enumerate(rng.sample(writes, len(writes)))
    ]
    return {
        "machine_state": rng.redelivered(state),
        "run_headers": headers,
        "batch_writes": rng.redelivered(writes),
    }


def _write(rng: RandomDataGenerator, batch_id: int, written_at: datetime) -> dict:
    counter_cols = (
        "in_feed_mc",
        "out_feed_mc",
        "in_feed_de_mc",
        "sampling_waste",
        "scanned_briks",
    )
    return {
        "ts": written_at,
        "batch_id": batch_id,
        "machine": rng.spelling("M1"),
        **{
            name: rng.counter() if rng.random() < 0.6 else None for name in counter_cols
        },
        "end_time": rng.choice((None, None, START)),
        "is_trusted": rng.random() < 0.25,
        # Synthetic app, login and host names.
        **{
            name: rng.maybe(f"{name}-{rng.randrange(3)}")
            for name in ("app_name", "login_name", "host_name")
        },
    }


def basket_edits(seed: int, count: int) -> list[dict]:
    rng = RandomDataGenerator(seed)
    edits = [
        {
            "edit_no": edit_no,
            "ts": rng.moment(days=3),
            "edit_kind": rng.choice(("INSERT", "INSERT", "UPDATE", "DELETE", "delete")),
            "basket_id": rng.randrange(count // 2),
            "product_id": rng.maybe(
                rng.choice(("big", "big", "Big", f"small-{rng.randrange(60)}"))
            ),
            "basket_type": rng.choice(("GOOD", "GOOD", "good", None)),
            "barcode": rng.maybe(f"code-{edit_no}"),
        }
        for edit_no in range(count)
    ]
    return rng.redelivered(edits)


def generate_all_tables(
    seed: int,
    updates: int,
    machines: Sequence[str] = MACHINES * 100 + SHORT_LOG_MACHINES,
) -> dict[str, list[dict]]:
    """Generate all source tables except sensor readings."""
    rng = RandomDataGenerator(seed)
    tables = generate_line_tables(seed, updates, machines)
    batches = [_generate_batch(rng, batch_id) for batch_id in range(500)]
    run_keys = sorted(
        {
            (row["product_date"], rng.choice(MACHINES))
            for row in batches
            if row["product_date"]
        }
    )
    writes = [
        _write(rng, rng.randrange(520), rng.moment()) | {"write_no": -1 - i}
        for i in range(1200)
    ]
    pack_sizes = [
        ("P0", "48"),
        ("P1", "24"),
        ("P1", "12"),
        ("P2", "0.5"),
        ("P3", "x"),
        ("P4", None),
        (None, "6"),
    ]
    return tables | {
        "batch_records": batches,
        "tracker_records": [
            _generate_tracker_row(rng, *run_key) for run_key in run_keys
        ],
        "segment_records": [
            _generate_segment(rng, segment_id, rng.choice(batches))
            for segment_id in range(400)
        ],
        "batch_writes": tables["batch_writes"] + rng.redelivered(writes),
        "wms_transactions": rng.redelivered(
            [_generate_stock_move(rng) for _ in range(2500)]
        ),
        "wms_resends": rng.redelivered([_generate_stock_move(rng) for _ in range(600)]),
        "wms_receipts": rng.redelivered(
            [_generate_stock_move(rng) for _ in range(200)]
        ),
        "wms_products": [
            {"product_id": product, "numbit": size} for product, size in pack_sizes
        ],
        "basket_edits": basket_edits(seed, 600),
    }


def _generate_run_times(rng: RandomDataGenerator, day: date) -> dict:
    start = datetime.combine(day, START.time()) + timedelta(
        seconds=rng.choice((0, 59, 1800.5))
    )
    end = start + timedelta(seconds=rng.choice((0, 1, -3600, 28_800, 59_400, 200_000)))
    cip_end = end + timedelta(seconds=rng.choice((-90, 0, 5400)))
    return {
        "start_time": rng.maybe(start),
        "end_time": rng.maybe(end, 0.1),
        "end_time_cip": rng.maybe(cip_end, 0.4),
    }


def _generate_batch(rng: RandomDataGenerator, batch_id: int) -> dict:
    day = rng.moment(rng.choice((5, 30, 30, 220))).date()
    counter_cols = (
        "in_feed_mc",
        "out_feed_mc",
        "in_feed_de_mc",
        "sampling_waste",
        "scanned_briks",
        "downtime_count",
    )
    downtime_cols = (
        "total_downtime_seconds",
        "de_downtime_count",
        "total_de_downtime_seconds",
    )
    row = {
        "batch_id": batch_id,
        "machine": rng.spelling(rng.choice(MACHINES)),
        "product_date": rng.maybe(day, 0.03),
        "product_id": rng.choice((None, "Oat", "oat ", "Oat-1.2", "1x2", "Café")),
        **_generate_run_times(rng, day),
        **{name: rng.counter() for name in (*counter_cols, *downtime_cols)},
    }
    edge_case_values = (None, float("nan"), float("inf"), 1e40, 2.5, -0.4)
    for slot in (*range(1, rng.randrange(9)), 45):
        order = rng.choice((4e10 + batch_id, 4e10 + batch_id + 1, 4e10 + batch_id + 2))
        row[f"order_{slot}"] = (
            rng.choice(edge_case_values) if rng.random() < 0.1 else order
        )
        row[f"reel_{slot}"] = (
            rng.choice(edge_case_values)
            if rng.random() < 0.15
            else float(rng.randrange(2))
        )
        row[f"supplier_{slot}"] = rng.choice(("S1", "S1", "S1", "S1", "s1", "S2", None))
        row[f"var_count_{slot}"] = rng.choice(
            (None, 0, -7000, 100, 4800, 6000, 9600, 50_000)
        )
    return row


def _generate_tracker_row(rng: RandomDataGenerator, day: date, machine: str) -> dict:
    return {
        "run_key": f"{day:%Y%m%d}{machine}",
        "machine": rng.spelling(machine),
        "product_date": rng.maybe(day),
        **_generate_run_times(rng, day),
        **{
            name: rng.counter()
            for name in ("in_feed_mc", "out_feed_mc", "scanned_briks")
        },
        "last_updated": rng.maybe(rng.moment()),
    }


def _generate_segment(rng: RandomDataGenerator, segment_id: int, batch: dict) -> dict:
    return {
        "segment_id": segment_id,
        "machine": batch["machine"],
        "batch_id": rng.choices(
            (batch["batch_id"], batch["batch_id"] % 20, 9999, None), (70, 20, 5, 5)
        )[0],
        "segment_no": rng.maybe(rng.randrange(3)),
        "in_feed_seg": rng.counter(),
        "out_feed_seg": rng.counter(),
        "reset_time": rng.choice(
            (batch["start_time"], batch["end_time"], rng.moment(), rng.moment())
        ),
        "ended_by": rng.choice(
            ("BREAKDOWN", "BREAKDOWN", "POWERCUT", "powercut", None)
        ),
        "log_time": rng.maybe(rng.moment()),
    }


def _generate_stock_move(rng: RandomDataGenerator) -> dict:
    """Generate a row with the columns of all three WMS tables. The edge-case amounts are synthetic."""
    edge_case_amounts = (
        "12.125",
        "-0.005",
        " 7 ",
        "+3.",
        ".5",
        ".",
        "9 ctn",
        "4,0",
        "5e0",
        "",
        "1\n",
        "\t2",
        "٣",
        "9" * 17,
    )
    machine = rng.choice((*MACHINES, "Z2"))
    created_at = rng.moment(20)
    produced_at = rng.choices(
        (rng.moment(), datetime(2025, 12, 31), datetime(2026, 1, 1)), (90, 5, 5)
    )[0]
    return {
        "received_no": rng.maybe(f"R{rng.randrange(50)}"),
        "transaction_type_id": rng.choices(("1", "2", " 1", None), (85, 5, 5, 5))[0],
        "tag_type": rng.choices((1, 0, None), (80, 10, 10))[0],
        "product_id": rng.choice(
            ("P0", "P0", "P0", "P1", "P2", "P3", "P4", "p0", None)
        ),
        "production_date": rng.maybe(produced_at, 0.03),
        "plan_production_date": rng.maybe(rng.moment()),
        "group_code": rng.maybe(machine[0], 0.03),
        "machine_code": rng.maybe(machine[1], 0.03),
        **dict.fromkeys(
            ("in_carton_amount", "first_amount_carton"),
            rng.maybe(
                rng.choice(edge_case_amounts)
                if rng.random() < 0.3
                else str(rng.randrange(900))
            ),
        ),
        "create_date": rng.maybe(created_at),
        "posted_at": created_at + timedelta(days=rng.choice((0, 0, 0, 5))),
    }
