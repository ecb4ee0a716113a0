"""Detect stalls of the adjoining line (DE), which idle the filler but are not attributed to it."""

from pyspark.sql import DataFrame

from linelytics.functions.clock import clock_seconds
from linelytics.functions.machines import RUN_END, STALL_CHANGED
from linelytics.functions.sql import value_if
from linelytics.operators.queues import serve_highest
from linelytics.operators.rows import union_by_name
from linelytics.operators.sequences import (
    Sequencer,
    last,
    lowest,
    lag_value,
    running_sum,
)
from linelytics.session import materialize

_OUTCOME_EXPRS = (
    "end_time",
    f"{clock_seconds('start_time', 'end_time')} AS duration_seconds",
    "IF(end_time IS NULL, 'OPEN', 'CLOSED') AS status",
)


def _detect_stall_edges(enriched_updates: DataFrame) -> DataFrame:
    """Return not-ready signal edges, assigning rising edges to the running batch and falling edges to the unended batch, if any."""
    return enriched_updates.where(STALL_CHANGED).selectExpr(
        "machine",
        "IF(de_not_ready, running_id, unended_id) AS batch_id",
        "ts",
        "seq",
        "IF(de_not_ready, 'RISE', 'FALL') AS event_kind",
        "de_not_ready",
        "run_ends",
    )


def build_signal_episodes(
    enriched_updates: DataFrame,
    batch_sequencer: Sequencer,
    machine_sequencer: Sequencer,
) -> DataFrame:
    """Build stall episodes from the signal alone: a rising edge opens one and the batch's next falling edge closes it.

    A falling edge between batches closes the machine's open episode with the highest batch id instead.
    """
    edges = materialize(_detect_stall_edges(enriched_updates))
    transitions = batch_sequencer.scan(
        edges.where("batch_id IS NOT NULL"), was_open=lag_value("de_not_ready")
    )
    transitions = batch_sequencer.backwards().scan(
        transitions.where("de_not_ready <> (was_open IS TRUE)"),
        fall_time=lag_value("ts"),
    )
    episodes = materialize(
        transitions.where("de_not_ready").selectExpr(
            "machine", "batch_id", "ts", "seq", "fall_time"
        )
    )

    open_episodes = episodes.where("fall_time IS NULL").selectExpr(
        "machine", "ts", "seq", "batch_id AS queued_id"
    )
    unassigned_falls = edges.where("batch_id IS NULL AND NOT de_not_ready").selectExpr(
        "machine", "ts", "seq"
    )
    matched_falls = _match_falls_between_batches(
        union_by_name(open_episodes, unassigned_falls), machine_sequencer
    )
    return (
        episodes.join(matched_falls, "batch_id", "left")
        .selectExpr(
            "*", "ts AS start_time", "coalesce(fall_time, late_fall_time) AS end_time"
        )
        .selectExpr(
            "seq AS open_seq", "machine", "batch_id", "start_time", *_OUTCOME_EXPRS
        )
    )


def _match_falls_between_batches(
    queue: DataFrame, machine_sequencer: Sequencer
) -> DataFrame:
    queue, machine_sequencer = machine_sequencer.narrow(
        queue.selectExpr("*", "queued_id IS NULL AS serves")
    )
    # The queue is empty at a falling edge exactly when that edge takes the running balance to a new
    # minimum. Dropping those edges leaves at most one per batch to match sequentially.
    queue = machine_sequencer.scan(queue, balance=running_sum("IF(serves, -1, 1)"))
    queue = machine_sequencer.scan(queue, low=lowest("balance").before).where(
        "balance >= least(low, 0)"
    )
    matches = serve_highest(queue.drop("balance", "low"), ["machine"])
    return matches.where("serves").selectExpr(
        "served_id AS batch_id", "ts AS late_fall_time"
    )


def stall_events(
    enriched_updates: DataFrame, stop_events: DataFrame, batch_sequencer: Sequencer
) -> DataFrame:
    """Return the events that open or close a batch's DE episodes, taking stops into account.

    During a stop, signal edges do not open or close episodes. A stall at any point in the stop
    attributes the whole stop to the line. Its END then opens an episode backdated to the stop's
    start, unless one is already open, and closes it unless the line is still down. A run end closes
    all episodes and clears all attributions, so state is only tracked between a machine's run ends.

    Rows that open an episode have `opens` and `start_time` set, plus `closing` if the episode has closed.
    """
    run_sequencer = batch_sequencer.then("is_edge").within("run_ends")
    timeline = run_sequencer.scan(
        _with_stop_attribution(enriched_updates, stop_events, batch_sequencer),
        blamed=last("blames").before,
    )
    episode_events = timeline.where(
        "IF(is_edge, stopped IS NOT TRUE, event_kind = 'END' AND blamed)"
    )
    episode_events = run_sequencer.scan(episode_events, was_open=lag_value("stalled"))
    recovery_expr = value_if("NOT stalled", "struct(ts, seq, event_kind)")
    episode_events = run_sequencer.backwards().scan(
        episode_events, recovery=last(recovery_expr)
    )

    backdated_start_expr = (
        f"ts - make_dt_interval(0, 0, 0, {clock_seconds('stop_start', 'ts')})"
    )
    return episode_events.join(
        _get_next_run_ends(enriched_updates), ["machine", "run_ends"], "left"
    ).selectExpr(
        "machine",
        "batch_id",
        "ts",
        "seq",
        "event_kind",
        "stalled",
        "event_kind <> 'FALL' AND was_open IS NOT TRUE AS opens",
        f"IF(opens, IF(is_edge, ts, {backdated_start_expr}), NULL) AS start_time",
        "IF(opens, coalesce(recovery, next_run_end), NULL) AS closing",
    )


def get_attributions_since_run_end(
    enriched_updates: DataFrame, stop_events: DataFrame, batch_sequencer: Sequencer
) -> DataFrame:
    """Return the events since the machine's last run end that set or clear a stop's attribution to the line (`blames`)."""
    attributions = _with_stop_attribution(
        enriched_updates, stop_events, batch_sequencer
    ).where("blames IS NOT NULL")
    return attributions.join(
        _get_next_run_ends(enriched_updates), ["machine", "run_ends"], "left_anti"
    )


def _with_stop_attribution(
    enriched_updates: DataFrame, stop_events: DataFrame, batch_sequencer: Sequencer
) -> DataFrame:
    """Union stop events with signal edges, adding the batch's `stopped` state and the `blames` attribution flag."""
    stops = stop_events.selectExpr(
        "machine",
        "batch_id",
        "ts",
        "seq",
        "event_kind",
        "de_not_ready",
        "run_ends",
        "stop_start",
    )
    timeline = union_by_name(
        stops, _detect_stall_edges(enriched_updates).where("batch_id IS NOT NULL")
    )
    timeline = timeline.selectExpr(
        "*", "stop_start IS NULL AS is_edge", "de_not_ready IS TRUE AS stalled"
    )
    is_stopped = last(value_if("NOT is_edge", "event_kind IN ('START', 'SEGMENT')"))
    attribution_expr = """CASE WHEN event_kind IN ('START', 'RISE') AND stalled AND stopped THEN true
                     WHEN event_kind IN ('END', 'ABORT') THEN false END AS blames"""
    return (
        batch_sequencer.then("is_edge")
        .scan(timeline, stopped=is_stopped)
        .selectExpr("*", attribution_expr)
    )


def _get_next_run_ends(enriched_updates: DataFrame) -> DataFrame:
    """Return the next run end for each machine and running count of `run_ends`."""
    return enriched_updates.where(RUN_END).selectExpr(
        "machine",
        "run_ends - 1 AS run_ends",
        "struct(ts, seq, 'RUN_END' AS event_kind) AS next_run_end",
    )


def de_episodes(events: DataFrame) -> DataFrame:
    """Return one row per episode in `stall_events`, with origin SIGNAL for a stall or FILLING for a stop attributed to the line."""
    return (
        events.where("opens")
        .selectExpr(
            "*",
            "IF(event_kind = 'RISE', 'SIGNAL', 'FILLING') AS origin",
            "closing.ts AS end_time",
        )
        .selectExpr(
            "seq AS open_seq",
            "machine",
            "batch_id",
            "origin",
            "start_time",
            *_OUTCOME_EXPRS,
        )
    )
