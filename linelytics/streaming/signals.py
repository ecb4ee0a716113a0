"""Streams that depend only on a machine's recent updates: signal edges, feed health and performance."""

from pyspark.sql import DataFrame

from linelytics.config import Plant
from linelytics.events.edges import PULSE_RISE, debounced_pulses, detect_value_changes
from linelytics.events.updates import build_machine_sequencer, deduplicate_with_lag
from linelytics.functions.clock import window_start
from linelytics.functions.machines import SIGNALS
from linelytics.operators.rows import union_by_name
from linelytics.quality.feed import health_candidates, health_events
from linelytics.reports.performance import WINDOW_SECONDS, two_hour_performance
from linelytics.sources.layouts import daily_partition
from linelytics.sources.store import Store
from linelytics.streaming.history import UpdateHistory
from linelytics.streaming.rewind import Rewind


def update_edges(store: Store, plant: Plant, state: DataFrame) -> None:
    """Incrementally update `edges` with step changes, signal edges and each pulse's debounce result."""
    table = store.table("edges", daily_partition("ts"))
    tracked_cols = ("step", *SIGNALS)
    rewind, updates = UpdateHistory(store).absorb(state)
    sequencer = build_machine_sequencer(updates)
    changes, sequencer = sequencer.settle(
        detect_value_changes(
            deduplicate_with_lag(updates, sequencer, tracked_cols), tracked_cols
        )
    )

    candidates = changes
    if not rewind.is_total:
        # A pulse accepted just before the rewind point still suppresses later pulses during its cooldown.
        candidates = union_by_name(
            changes,
            rewind.lead_in(table, plant.splice_cooldown_seconds).where("accepted"),
        )
    key_cols = ("seq", "signal_name", "machine", "ts")
    debounced_df = debounced_pulses(candidates, sequencer, plant)
    pulses = debounced_df.selectExpr(
        *key_cols, "0 AS old_value", "1 AS new_value", "accepted"
    )
    other_edges = changes.where(f"NOT {PULSE_RISE}").selectExpr(
        *key_cols, "old_value", "new_value"
    )
    rewind.replace_tail(table, union_by_name(pulses, other_edges))


def update_feed_health(store: Store, plant: Plant, state: DataFrame) -> None:
    """Incrementally update `feed_audit`."""
    table = store.table("feed_audit", daily_partition("log_time"))
    rewind, updates = UpdateHistory(store).absorb(state)
    candidates = health_candidates(rewind.after(updates))
    if not rewind.is_total:
        recent_events = rewind.lead_in(table, plant.heartbeat_seconds, "log_time")
        candidates = union_by_name(
            candidates, recent_events.withColumnRenamed("log_time", "ts")
        )
    rewind.replace_tail(
        table,
        health_events(candidates, build_machine_sequencer(updates), plant),
        "log_time",
    )


def update_performance(store: Store, plant: Plant, state: DataFrame) -> None:
    """Incrementally update `two_hour_performance`.

    A new update shortens or extends the previous update's filling interval, so recomputation starts
    at the window containing that previous update.
    """
    history = UpdateHistory(store)
    rewind, updates = history.absorb(state)
    if not rewind.is_total:
        rewind = Rewind.to_earliest(
            updates.selectExpr(
                "machine", f"{window_start('ts', WINDOW_SECONDS)} AS since"
            )
        )
        updates = history.since(rewind)
    table = store.table("two_hour_performance", daily_partition("window_start"))
    rewind.replace_tail(
        table,
        two_hour_performance(updates, build_machine_sequencer(updates), plant),
        "window_start",
    )
