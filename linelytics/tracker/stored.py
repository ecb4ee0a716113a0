"""Sync the stored tracker and batch tables with each other and with current machine state."""

from datetime import date, datetime

from pyspark.sql import DataFrame

from linelytics.config import Plant
from linelytics.events.updates import get_current_state, filter_valid_rows
from linelytics.functions.clock import clock_minutes
from linelytics.functions.machines import machine_name_like, run_key
from linelytics.functions.sql import to_columns, literal
from linelytics.operators.rows import latest_per_key, merge
from linelytics.session import materialize

# The duration of an open run is measured up to its last tracker update.
STORED_RUN_MINUTES = clock_minutes("start_time", "coalesce(end_time, last_updated)")


def get_latest_batches(batches: DataFrame, *columns: str) -> DataFrame:
    """Return the batch with the highest ID per machine and day, including the given columns."""
    valid_batches = filter_valid_rows(
        batches.selectExpr("machine", "product_date", "batch_id", *columns)
    )
    return latest_per_key(
        valid_batches.where("product_date IS NOT NULL"),
        ["machine", "product_date"],
        ["batch_id"],
    )


def refresh_tracker(
    tracker: DataFrame, batches: DataFrame, day: date, as_of: datetime
) -> DataFrame:
    """Recompute one day's tracker rows from their latest batch, open or closed, and flag them as `refreshed`.

    A batch's counters already include its reset segments, while the tracker's normally do not. A
    report that adds segments to refreshed rows therefore double-counts them.
    """
    time_cols = ("start_time", "end_time", "end_time_cip")
    counter_cols = ("in_feed_mc", "out_feed_mc")
    latest_batches = get_latest_batches(
        batches.where(f"product_date = {literal(day)}"),
        *time_cols,
        *counter_cols,
        "scanned_briks",
    )
    update_exprs = {
        **{column: f"change.{column}" for column in time_cols},
        **{
            column: f"IF(change.{column} > 0, change.{column}, {column})"
            for column in counter_cols
        },
        "scanned_briks": "coalesce(change.scanned_briks, 0)",
        "last_updated": literal(as_of),
    }
    return merge(
        tracker,
        latest_batches.selectExpr("*", f"{run_key()} AS run_key"),
        ["run_key"],
        update_exprs,
        flag="refreshed",
    )


def sync_live_counters(
    batches: DataFrame, machine_state: DataFrame, as_of: datetime, plant: Plant
) -> DataFrame:
    """Copy each live-counter machine's current counters to its latest open batch and flag it as `synced`."""
    machine_filter = machine_name_like(plant.live_counter_machines)
    counters = filter_valid_rows(
        machine_state.selectExpr("machine", "ts", "seq", "infeed", "outfeed")
    ).where(machine_filter)
    open_batches = filter_valid_rows(
        batches.where("end_time IS NULL").selectExpr("machine", "batch_id")
    ).where(machine_filter)
    latest_batches = open_batches.groupBy("machine").agg(
        *to_columns("max(batch_id) AS batch_id")
    )
    update_exprs = {"in_feed_mc": "change.infeed", "out_feed_mc": "change.outfeed"}
    changes = materialize(
        latest_batches.join(get_current_state(counters, as_of), "machine")
    )
    return merge(batches, changes, ["batch_id"], update_exprs, flag="synced")
