"""Streaming version of the run tracker, which applies scans as soon as they are saved.

A scan can reference a batch of any age. Two small lookup tables identify what to recompute without
reading the full history: one maps a batch ID to its machine and date, the other a date to its batches.

A row changes only on a tracker event (a pulse, run end or final cleaning) or a scan. Stops and stalls
are far more frequent, so they are only stored until the next tracker event takes them into account.
"""

from functools import partial

from pyspark.sql import DataFrame

from linelytics.config import Plant
from linelytics.events.lifecycle import filter_batch_headers
from linelytics.events.replay import Replay
from linelytics.functions.machines import in_groups, is_batch_lifecycle_event
from linelytics.functions.sql import value_if
from linelytics.operators.rows import latest_per_key, union_by_name
from linelytics.session import run_concurrently, materialize
from linelytics.sources.layouts import daily_partition
from linelytics.sources.store import Store
from linelytics.streaming.buckets import bucketed_table, id_block
from linelytics.streaming.history import WriteHistory
from linelytics.streaming.replays import LineHistory, extend_rewind_to_runs
from linelytics.streaming.rewind import Rewind
from linelytics.tracker.runs import build_tracker_from_replay
from linelytics.tracker.samples import is_tracker_event
from linelytics.tracker.scans import get_scan_changes


def update_run_tracker(
    store: Store, plant: Plant, state: DataFrame, headers: DataFrame, writes: DataFrame
) -> None:
    """Incrementally update `run_tracker` by recomputing the dates that new input can affect."""
    spark = store.spark
    line_history = LineHistory(store, plant)
    write_history = WriteHistory(store)
    batches_by_id = bucketed_table(store, "batches_by_id", id_block("batch_id"))
    batches_by_date = store.table("batches_by_date", daily_partition("product_date"))
    is_closed = f"IF({in_groups(plant.cip_groups)}, end_time_cip, end_time) IS NOT NULL"
    # Rows are looked up by both close time and product date, so partition by the later of the two.
    table = store.table(
        "run_tracker",
        value_if(
            is_closed, f"greatest({daily_partition('last_updated')}, product_date)"
        ),
    )

    new_batches = (
        filter_batch_headers(headers)
        .where("machine IS NOT NULL AND product_date IS NOT NULL")
        .drop("product_id")
    )
    (rewind, diff_df), *_ = run_concurrently(
        spark,
        partial(line_history.absorb, state, headers),
        partial(write_history.absorb, writes),
        *(
            partial(lookup.append, new_batches)
            for lookup in (batches_by_id, batches_by_date)
        ),
    )
    if rewind.is_total:
        sequencer = line_history.order(filter_batch_headers(headers))
        stamped_batches = line_history.stamps.restamp(rewind, headers, sequencer)
        table.overwrite(
            _rebuild_tracker(
                line_history.replay(rewind, stamped_batches, order=sequencer), writes
            )
        )
        return

    write_times = writes.selectExpr("batch_id", "ts AS since")
    scanned = materialize(batches_by_id.beside(writes).join(write_times, "batch_id"))
    updates = union_by_name(rewind.tail(line_history.changes), diff_df)
    restamp_rewind, rewind = run_concurrently(
        spark,
        partial(
            _narrow_rewind,
            rewind,
            updates.where(
                f"{is_tracker_event(plant)} OR {is_batch_lifecycle_event(plant)}"
            ),
            headers,
            scanned,
        ),
        partial(
            _narrow_rewind,
            rewind,
            updates.where(is_tracker_event(plant)),
            headers,
            scanned,
        ),
    )
    if restamp_rewind.is_empty:
        return
    stamped_batches = line_history.stamps.restamp(restamp_rewind, headers)
    if rewind.is_empty:
        return
    batches = rewind.with_since(stamped_batches)
    date_rewind = _earliest_affected_dates(
        rewind.tail(table, value_if(is_closed, "last_updated")), batches, scanned
    )
    affected_batches = date_rewind.tail(batches_by_date, "product_date")
    horizon = extend_rewind_to_runs(rewind, affected_batches)
    replay_batches, scans = run_concurrently(
        spark,
        partial(line_history.stamps.since, horizon),
        partial(write_history.of, affected_batches),
    )
    date_rewind.replace_tail(
        table,
        _rebuild_tracker(line_history.replay(horizon, replay_batches), scans),
        "product_date",
        ["run_key"],
    )


def _narrow_rewind(
    rewind: Rewind, updates: DataFrame, headers: DataFrame, scanned: DataFrame
) -> Rewind:
    """Restrict the rewind to machines in `updates` or with a new batch, then add the scans' rewind points."""
    machines = union_by_name(
        updates.select("machine"), filter_batch_headers(headers).select("machine")
    )
    return Rewind.to_earliest(
        rewind.with_since(machines), scanned.select("machine", "since")
    )


def _earliest_affected_dates(
    open_runs: DataFrame, batches: DataFrame, scanned: DataFrame
) -> Rewind:
    """Return each machine's earliest date whose tracker row a rewound close event, sample or scan can affect."""
    latest_prior_batches = latest_per_key(
        batches.where("created_at < since"), ["machine"], ["batch_id"]
    )
    candidates = (
        open_runs,
        latest_prior_batches,
        batches.where("created_at >= since"),
        scanned,
    )
    return Rewind.to_earliest(
        *(
            df.selectExpr("machine", "timestamp(product_date) AS since")
            for df in candidates
        )
    )


def _rebuild_tracker(replay: Replay, writes: DataFrame) -> DataFrame:
    return build_tracker_from_replay(
        replay, writes, get_scan_changes(writes, replay.batches)
    )
