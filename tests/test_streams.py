"""Streaming results must match batch results after every micro-batch, however the input is split or delayed."""

import json
import random
import time
from bisect import bisect
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from linelytics.config import Plant
from linelytics.functions.machines import SIGNALS
from linelytics.plans import streams
from linelytics.session import with_settings
from linelytics.sources.layouts import BUCKETS_SETTING
from linelytics.sources.source import Source
from linelytics.sources.store import Store
from linelytics.streaming.buckets import BUCKET_BYTES_SETTING, BUCKETS_METADATA_KEY
from linelytics.streaming.history import WriteHistory
from linelytics.streaming.increments import Pacing, process_micro_batches
from linelytics.streaming.replays import LineHistory
from linelytics.streaming.stamps import BatchStamps
from tests.support import by_hand, erratic
from tests.support.duck import run_reference_query
from tests.support.sequential import normalize_name
from tests.support.tables import (
    START,
    write_source_files,
    assert_same_rows,
    at,
    read_rows,
    collect_sorted_values,
)

MICRO_BATCH_COUNT = 4
# Maps each stream to the batch result it must match.
STREAMS = {
    "stream_run_tracker": "stream_run_tracker",
    "stream_line_events": "line_event_replay",
    "polled_batches": "polled_batches",
    "stream_live_counters": "stream_live_counters",
    "stream_signal_edges": "stream_signal_edges",
    "stream_feed_health": "feed_health_audit",
    "stream_counter_guard": "stream_counter_guard",
    "stream_two_hour_performance": "two_hour_performance",
    "stream_machine_state": "current_machine_state",
    "stream_basket_numbers": "stream_basket_numbers",
    "stream_warehouse_ingest": "stream_warehouse_ingest",
}
SIDE_TABLES = [
    *(
        ("stream_line_events", table)
        for table in ("stop_log", "paper_splices", "strip_splices", "feed_segments")
    ),
    ("stream_line_events", "breakdowns"),
    ("stream_line_events", "de_episodes"),
    ("polled_batches", "polled_strip_runs"),
    ("stream_counter_guard", "write_audit"),
    ("stream_counter_guard", "restore_log"),
]
# Streams that persist state across micro-batches.
STATEFUL_STREAMS = (
    "stream_line_events",
    "polled_batches",
    "stream_live_counters",
    "stream_counter_guard",
)


def update(seq: int, second: float, step: int = 11, machine: str | None = "M1") -> dict:
    return {
        "seq": seq,
        "write_id": seq,
        "ts": at(second),
        "machine": machine,
        "step": step,
        "infeed": seq,
    }


def generate_micro_batches(seed: int) -> list[dict[str, list[dict]]]:
    """Split many short machine logs by arrival time. Some rows are up to an hour late, and a few several hours."""
    rng = random.Random(seed)
    machines = [f"{group}{number}" for group in "ABMFKE" for number in range(12)]
    tables = erratic.generate_all_tables(seed, updates=20_000, machines=machines)
    micro_batches = [{table: [] for table in tables} for _ in range(MICRO_BATCH_COUNT)]
    for table, rows in tables.items():
        for row in rows:
            if (
                table in ("machine_state", "run_headers")
                or row.get("write_no", -1) >= 0
            ):
                delay = rng.random() * rng.choices((0, 1, 12), (900, 98, 2))[0]
                index = (
                    int(
                        ((row.get("ts") or row["created_at"]) - START)
                        / timedelta(hours=1)
                        + delay
                    )
                    // 5
                )
            else:
                index = rng.randrange(MICRO_BATCH_COUNT)
            micro_batches[min(max(index, 0), MICRO_BATCH_COUNT - 1)][table].append(row)

    # A cleaning signal during cooldown invalidates a breakdown of batch 1, long after batch 3 has superseded it.
    for number, second in ((1, 0), (2, 0), (3, 300)):
        header = {
            "header_id": number - 10,
            "kind": "PAPER",
            "machine": "M99",
            "created_at": at(second),
        }
        micro_batches[0]["run_headers"].append(header)
    for index, second, step in (
        (0, 10, 10),
        (0, 20, 13),
        (0, 100, 14),
        (0, 200, 0),
        (1, 400, 14),
    ):
        micro_batches[index]["machine_state"].append(
            dict.fromkeys(SIGNALS, True) | update(-second, second, step, "M99")
        )
    for micro_batch in micro_batches:
        micro_batch["machine_state"].append(update(-1, 0, machine=None))
    return micro_batches


def generate_on_time_micro_batches(
    seed: int, update_count: int, machines: list[str], count: int
) -> list[dict[str, list[dict]]]:
    """Split each machine's log at independent times, with no late data, so every kind of state spans micro-batches."""
    rng = random.Random(seed)
    tables = erratic.generate_line_tables(seed, update_count, machines)
    rows_by_machine = by_hand.group_rows(
        tables["machine_state"], lambda row: normalize_name(row["machine"])
    )
    cutoffs = {
        machine: sorted(row["ts"] for row in rng.sample(rows, count - 1))
        for machine, rows in rows_by_machine.items()
    }
    micro_batches = [{table: [] for table in tables} for _ in range(count)]
    for table, rows in tables.items():
        for row in rows:
            machine = (
                "M1" if table == "batch_writes" else normalize_name(row["machine"])
            )
            micro_batches[bisect(cutoffs[machine], row.get("ts") or row["created_at"])][
                table
            ].append(row)
    return micro_batches


def compute_batch_results(
    source_dir: str, table_names: list[str]
) -> dict[str, list[dict]]:
    inputs = (
        read_rows(source_dir, table)
        for table in ("machine_state", "run_headers", "batch_writes")
    )
    expected = by_hand.compute_expected_tables(*inputs)
    expected["restore_log"] = expected["counter_restores"]
    return {
        name: expected.get(name) or run_reference_query(source_dir, name)
        for name in table_names
    }


@pytest.fixture(scope="module")
def history(run_jobs, tmp_path_factory) -> tuple[Path, list[tuple[dict, dict]]]:
    """Restart every stream as each micro-batch arrives, recording both the streaming and batch results."""
    source = tmp_path_factory.mktemp("arrivals")
    output = tmp_path_factory.mktemp("streams")
    snapshots = []
    table_names = [*STREAMS.values(), *(table for _, table in SIDE_TABLES)]
    for micro_batch in generate_micro_batches(seed=2):
        source_dir = write_source_files(source, **micro_batch)
        snapshots.append(
            (
                run_jobs(STREAMS, source_dir, output),
                compute_batch_results(source_dir, table_names),
            )
        )
    return output, snapshots


@pytest.mark.parametrize("delivery", range(MICRO_BATCH_COUNT))
@pytest.mark.parametrize("stream", STREAMS)
def test_stream_equals_batch(history, stream, delivery):
    results, expected = history[1][delivery]
    assert_same_rows(results[stream].result(), expected[STREAMS[stream]])


@pytest.mark.parametrize(("stream", "table"), SIDE_TABLES)
def test_side_table_equals_batch(spark, history, stream, table):
    output, snapshots = history
    assert_same_rows(
        Store(spark, str(output / stream)).read(table), snapshots[-1][1][table]
    )


@pytest.fixture(scope="module")
def continued(run_jobs, tmp_path_factory) -> tuple[Path, dict, dict]:
    """Run the stateful streams over on-time micro-batches, none of which may trigger a history lookup."""
    source = tmp_path_factory.mktemp("punctual")
    output = tmp_path_factory.mktemp("continued")
    with pytest.MonkeyPatch.context() as patch:
        patch.delattr(BatchStamps, "since")
        patch.delattr(WriteHistory, "of")
        machines = [f"{group}{number}" for group in "AMF" for number in range(300)]
        for micro_batch in generate_on_time_micro_batches(3, 36_000, machines, count=4):
            source_dir = write_source_files(source, **micro_batch)
            results = run_jobs(STATEFUL_STREAMS, source_dir, output)
    table_names = [
        *(STREAMS[stream] for stream in STATEFUL_STREAMS),
        *(table for _, table in SIDE_TABLES),
    ]
    return output, results, compute_batch_results(source_dir, table_names)


@pytest.mark.parametrize(
    ("stream", "table"),
    [*((stream, None) for stream in STATEFUL_STREAMS), *SIDE_TABLES],
)
def test_stateful_stream_equals_batch_without_reading_history(
    spark, continued, stream, table
):
    output, results, expected = continued
    actual = (
        Store(spark, str(output / stream)).read(table)
        if table
        else results[stream].result()
    )

    assert_same_rows(actual, expected[table or STREAMS[stream]])


def test_skewed_machines_resume_from_state_in_slices(run_jobs, hot_from, tmp_path):
    first_batch, second_batch = generate_on_time_micro_batches(
        4, 3000, ["M1"] * 5 + ["M2", "A1", "A2", "F1", "F2"], count=2
    )
    stream_names = ("stream_line_events", "stream_counter_guard")
    run_jobs(stream_names, write_source_files(tmp_path, **first_batch), tmp_path)

    with hot_from(10):
        results = run_jobs(
            stream_names, write_source_files(tmp_path, **second_batch), tmp_path
        )

    expected = compute_batch_results(
        str(tmp_path), [STREAMS[stream] for stream in stream_names]
    )
    for stream in stream_names:
        assert_same_rows(results[stream].result(), expected[STREAMS[stream]])


def test_live_counters_restamp_only_when_batch_assignment_can_change(
    spark, tmp_path, monkeypatch
):
    header = {"header_id": 0, "kind": "PAPER", "machine": "M1", "created_at": START}
    source = write_source_files(tmp_path, run_headers=[header])
    output = str(tmp_path / "out")

    def ingest_and_get_counters(*updates: dict) -> list[tuple]:
        write_source_files(tmp_path, machine_state=list(updates))
        return collect_sorted_values(
            streams.stream_live_counters(spark, source, output),
            "batch_id",
            "in_feed_mc",
        )

    assert ingest_and_get_counters(update(1, 10, step=10)) == [(0, 1)]
    with monkeypatch.context() as patch:
        patch.delattr(BatchStamps, "restamp")
        assert ingest_and_get_counters(
            update(2, 20, step=10), update(3, 50), update(4, 60, step=13, machine="M2")
        ) == [(0, 3)]
        assert ingest_and_get_counters(update(5, 30)) == [(0, 3)]
    assert ingest_and_get_counters(update(6, 40, step=13)) == [(0, 5)]
    assert ingest_and_get_counters(update(7, 70)) == [(0, 5)]


def test_run_tracker_replays_stop_only_when_followed_by_pulse(
    spark, tmp_path, monkeypatch
):
    header = {
        "header_id": 0,
        "kind": "PAPER",
        "machine": "M1",
        "created_at": START,
        "product_date": START.date(),
    }
    source = write_source_files(tmp_path, run_headers=[header], batch_writes=[])
    output = str(tmp_path / "out")

    def ingest_and_get_downtime(
        steps: dict[int, int], pulse_at: int | None = None
    ) -> list[tuple]:
        rows = [
            update(second, second, step) | {"end_roll": second == pulse_at}
            for second, step in steps.items()
        ]
        write_source_files(tmp_path, machine_state=rows)
        return collect_sorted_values(
            streams.stream_run_tracker(spark, source, output),
            "downtime_count",
            "total_downtime_seconds",
        )

    assert ingest_and_get_downtime({10: 10, 20: 11, 30: 11, 40: 11}, pulse_at=30) == [
        (0, 0)
    ]
    with monkeypatch.context() as patch:
        patch.delattr(LineHistory, "replay")
        assert ingest_and_get_downtime({200: 8, 210: 9, 220: 10, 230: 11}) == [(0, 0)]
    assert ingest_and_get_downtime({300: 11}, pulse_at=300) == [(1, 30)]
    assert ingest_and_get_downtime({100: 8, 101: 9, 102: 10, 103: 11}) == [(2, 33)]


def test_run_tracker_equals_batch_with_sparse_micro_batches(spark, tmp_path):
    rng = random.Random(5)
    machines = [f"{group}{number}" for group in "AMF" for number in range(100)]
    tables = erratic.generate_line_tables(5, 12_000, machines)
    micro_batches = [{table: [] for table in tables} for _ in range(3)]
    for rows in by_hand.group_rows(
        tables["machine_state"], lambda row: normalize_name(row["machine"])
    ).values():
        *earlier_rows, second_last, last = sorted(
            rows, key=lambda row: (row["ts"], row["seq"])
        )
        for micro_batch, row in zip(micro_batches[1:], (second_last, last)):
            micro_batch["machine_state"] += (
                [row, earlier_rows.pop(rng.randrange(len(earlier_rows)))]
                if rng.random() < 0.3
                else [row]
            )
        micro_batches[0]["machine_state"] += earlier_rows
    for table in ("run_headers", "batch_writes"):
        for row in tables[table]:
            rng.choices(micro_batches, (96, 2, 2))[0][table].append(row)

    for micro_batch in micro_batches:
        source = write_source_files(tmp_path, **micro_batch)
        result = streams.stream_run_tracker(spark, source, str(tmp_path / "out"))
        assert_same_rows(
            result,
            compute_batch_results(source, ["stream_run_tracker"])["stream_run_tracker"],
        )


def test_stream_equals_batch_when_bucket_count_grows(spark, tmp_path):
    small_bucket_session = with_settings(
        spark, {BUCKETS_SETTING: "1", BUCKET_BYTES_SETTING: "1000"}
    )
    stream_names = (
        "stream_basket_numbers",
        "stream_counter_guard",
        "stream_run_tracker",
    )

    def run_stream(stream: str):
        return getattr(streams, stream)(
            small_bucket_session, str(tmp_path), str(tmp_path / stream)
        ).toArrow()

    with ThreadPoolExecutor(len(stream_names)) as pool:
        for micro_batch in generate_micro_batches(seed=6)[:2]:
            write_source_files(tmp_path, **micro_batch)
            results = list(pool.map(run_stream, stream_names))

    expected = compute_batch_results(str(tmp_path), list(stream_names))
    for stream, result in zip(stream_names, results):
        assert_same_rows(result, expected[stream])
        assert (
            min(
                Store(spark, str(tmp_path / stream))
                .contents()["notes"][BUCKETS_METADATA_KEY]
                .values()
            )
            > 1
        )


def test_rows_without_machine_name_are_quarantined_once(spark, history):
    state_rows = (
        row
        for micro_batch in generate_micro_batches(seed=2)
        for row in micro_batch["machine_state"]
    )
    invalid_seqs = {
        row["seq"] for row in state_rows if not (row["machine"] or "").strip(" ")
    }

    quarantine = Store(spark, str(history[0] / "stream_line_events")).read("quarantine")

    assert collect_sorted_values(quarantine, "seq") == [
        (seq,) for seq in sorted(invalid_seqs)
    ]


def test_late_row_rewrites_only_affected_date_partitions(spark, tmp_path):
    day_seconds = 86_400
    output = str(tmp_path / "out")
    source = write_source_files(
        tmp_path,
        machine_state=[
            update(1, 0),
            update(2, 2 * day_seconds + 30),
            update(3, 3 * day_seconds),
        ],
    )
    streams.stream_feed_health(spark, source, output)
    before = Store(spark, output).contents()["tables"]["feed_audit"]["parts"]

    write_source_files(tmp_path, machine_state=[update(4, 2 * day_seconds)])
    write_source_files(tmp_path, machine_state=[update(5, 0, machine=None)])
    feed_audit = streams.stream_feed_health(
        spark, source, output, pacing=Pacing(max_files=1)
    )

    assert collect_sorted_values(feed_audit, "seq") == [(1,), (3,), (4,)]
    after = Store(spark, output).contents()["tables"]["feed_audit"]["parts"]
    assert [name for name in before if before[name] != after[name]] == ["2026-07-17"]
    assert collect_sorted_values(Store(spark, output).read("quarantine"), "seq") == [
        (5,)
    ]


def test_headers_may_arrive_after_all_updates(spark, tmp_path):
    state_rows = [
        update(1, 10, 10, "K1"),
        update(2, 20, 11, "K1"),
        update(3, 30, 13, "K1"),
        update(4, 20),
    ]
    source = write_source_files(tmp_path, machine_state=state_rows, run_headers=[])
    output = str(tmp_path / "out")
    plant = Plant(live_counter_machines=("K1",))
    assert streams.stream_live_counters(spark, source, output, plant=plant).isEmpty()

    header = {"header_id": 0, "kind": "PAPER", "machine": "k1", "created_at": START}
    write_source_files(
        tmp_path, run_headers=[header, header | {"header_id": 1, "machine": "M1"}]
    )

    counters = streams.stream_live_counters(spark, source, output, plant=plant)
    assert collect_sorted_values(counters, "batch_id", "machine", "in_feed_mc") == [
        (0, "K1", 2)
    ]


@pytest.mark.parametrize("stops", ["before its commit", "after its commit"])
def test_interrupted_micro_batch_is_committed_exactly_once(
    spark, tmp_path, monkeypatch, stops
):
    source = Source(spark, write_source_files(tmp_path, machine_state=[update(1, 0)]))
    running_count = source.stream("machine_state").groupBy("machine").count()
    store = Store(spark, str(tmp_path / "out"))
    append = store.table("counts").append
    publish = store.folder.publish_text

    def fail_publish(name: str, text: str) -> None:
        assert json.loads(text)["notes"] == {"increment": 0}
        if stops == "after its commit":
            publish(name, text)
        raise OSError("The job was stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="The job was stopped"
    ):
        patch.setattr(store.folder, "publish_text", fail_publish)
        process_micro_batches(running_count, store, append, Pacing())
    write_source_files(tmp_path, machine_state=[update(2, 1)])
    process_micro_batches(running_count, store, append, Pacing())

    assert collect_sorted_values(store.read("counts"), "count") == [(1,), (2,)]


def test_processing_time_trigger_ingests_new_files_until_stopped(spark, tmp_path):
    source = write_source_files(tmp_path, machine_state=[update(1, 10)])
    output = str(tmp_path / "out")

    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(
            streams.stream_machine_state,
            spark,
            source,
            output,
            pacing=Pacing("1 second"),
        )
        while not (spark.streams.active or job.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            query.processAllAvailable()
            write_source_files(tmp_path, machine_state=[update(2, 20), update(3, 0)])
            query.processAllAvailable()
            query.stop()

    assert collect_sorted_values(job.result(), "machine", "seq") == [("M1", 2)]
