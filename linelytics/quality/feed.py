"""Health checks for the machine feed, and correlation of feed events with batches that are missing counters."""

from datetime import date

from pyspark.sql import DataFrame

from linelytics.config import Plant
from linelytics.events.updates import filter_valid_rows
from linelytics.functions.clock import clock_seconds
from linelytics.functions.machines import RUN_END, normalize_machine_name
from linelytics.functions.sql import to_columns, literal
from linelytics.operators.cooldown import throttle
from linelytics.operators.ranges import summarize_nearby_events
from linelytics.operators.rows import lookup, union_by_name
from linelytics.operators.sequences import Sequencer, lag_value
from linelytics.sources.store import Store


def health_candidates(updates: DataFrame) -> DataFrame:
    """Emit a HEARTBEAT for every update, plus a NULLDATA event if its infeed is null in a working step."""
    kinds_expr = "IF(infeed IS NULL AND step BETWEEN 8 AND 13, array('HEARTBEAT', 'NULLDATA'), array('HEARTBEAT'))"
    return updates.selectExpr(
        "seq",
        f"explode({kinds_expr}) AS event_kind",
        "machine",
        "ts",
        "step",
        "infeed",
        "outfeed",
        "infeed_de",
    )


def health_events(
    candidates: DataFrame, sequencer: Sequencer, plant: Plant
) -> DataFrame:
    """Throttle candidates to at most one of each kind per machine and heartbeat interval.

    A redelivered update falls within the original's cooldown, so no separate deduplication is needed.
    """
    throttled = throttle(
        sequencer.thin_copies(candidates),
        sequencer.within("event_kind"),
        plant.heartbeat_seconds,
    )
    return throttled.withColumnRenamed("ts", "log_time")


def heartbeat_gaps(updates: DataFrame, sequencer: Sequencer, plant: Plant) -> DataFrame:
    """Return gaps longer than `plant.silence_seconds` between a machine's consecutive heartbeats."""
    candidates = sequencer.thin_copies(
        updates.selectExpr("machine", "ts", "seq", "step")
    )
    heartbeats, sequencer = sequencer.narrow(
        throttle(candidates, sequencer, plant.heartbeat_seconds)
    )
    return (
        sequencer.scan(
            heartbeats, silence_start=lag_value("ts"), step_before=lag_value("step")
        )
        .selectExpr(
            "machine",
            "silence_start",
            "ts AS silence_end",
            f"{clock_seconds('silence_start', 'ts')} AS gap_seconds",
            "step_before",
            "step AS step_after",
        )
        .where(f"gap_seconds > {plant.silence_seconds}")
    )


def multirow_statements(state: DataFrame) -> DataFrame:
    """Return statements that wrote more than one distinct row, using a fixed-size aggregation buffer."""
    statements = state.groupBy("write_id").agg(
        *to_columns("min(ts) AS log_time", "min(seq) < max(seq) AS is_bundle")
    )
    return statements.where("is_bundle").drop("is_bundle")


def bundled_writes(state: DataFrame) -> DataFrame:
    """Return `multirow_statements` with a `detail` string listing their rows, such as `2|A4:11|F7:13`.

    Only the few rows from multi-row statements are collected, and each collected list is itself the output.
    """
    updates = state.selectExpr(
        "write_id",
        "seq",
        f"coalesce({normalize_machine_name()}, '?') AS machine",
        "step",
    )
    entry = "struct(machine, seq, concat('|', machine, ':', coalesce(string(step), 'NULL')) AS text)"
    # Write to files so Spark has size statistics. Otherwise it shuffles the whole log before finding this side is small.
    statements = Store(state.sparkSession).write(
        "bundled_statements", multirow_statements(state)
    )
    aggregated = (
        lookup(updates, statements, ["write_id"])
        .groupBy("write_id", "log_time")
        .agg(
            *to_columns(
                f"sort_array(collect_set({entry})) AS entries",
                f"count_if({RUN_END}) > 0 AS has_step_13",
            )
        )
    )
    return aggregated.selectExpr(
        "write_id",
        "log_time",
        "bigint(size(entries)) AS row_count",
        "concat(row_count, array_join(entries.text, '')) AS detail",
        "has_step_13",
    )


def audit_events(state: DataFrame, sequencer: Sequencer, plant: Plant) -> DataFrame:
    """Union `health_events` with multi-row statements, which have kind MULTIROW and a null machine."""
    candidates = health_candidates(filter_valid_rows(state)).selectExpr(
        "event_kind", "machine", "ts", "seq"
    )
    health = health_events(candidates, sequencer, plant)
    multirow_events = multirow_statements(state).selectExpr(
        "'MULTIROW' AS event_kind", "log_time"
    )
    return union_by_name(
        health.selectExpr("event_kind", "machine", "log_time"), multirow_events
    )


def audit_volume(events: DataFrame) -> DataFrame:
    """Return the count and time range of `audit_events` per event kind."""
    return events.groupBy("event_kind").agg(
        *to_columns(
            "count(*) AS rows_logged",
            "min(log_time) AS first_event",
            "max(log_time) AS last_event",
        )
    )


def correlate_incidents(
    batches: DataFrame, events: DataFrame, since: date, plant: Plant
) -> DataFrame:
    """Summarize fleet-wide `audit_events` around the end time of each ended batch with a null counter.

    Every event counts once for the fleet and once for its own machine, so a single range join with
    `scope` in the join key produces both counts.
    """
    affected_batches = batches.where(
        f"end_time >= {literal(since)} AND (raw_infeed IS NULL OR raw_outfeed IS NULL)"
    )
    scope_expr = "explode(array_distinct(array(NULL, machine))) AS scope"
    kind_expr = "explode(array('HEARTBEAT', 'NULLDATA', 'MULTIROW')) AS event_kind"
    incidents = affected_batches.selectExpr(
        "batch_id", "machine", "end_time AS time", kind_expr
    ).selectExpr("*", scope_expr)
    scoped_events = events.selectExpr("event_kind", "log_time AS time", scope_expr)
    nearby = summarize_nearby_events(
        incidents, scoped_events, ["event_kind", "scope"], plant.incident_radius_seconds
    )
    return nearby.groupBy(
        *to_columns("batch_id", "event_kind", "machine", "time AS end_time")
    ).agg(
        *to_columns(
            "max(event_count) AS event_count",
            "sum(IF(scope IS NULL, 0, event_count)) AS own_event_count",
            "min(first_event) AS first_event",
            "max(last_event) AS last_event",
        )
    )
