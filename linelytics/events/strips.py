"""Sealing-strip runs. Unlike batches, only a machine's latest strip run is ever assigned start and end times."""

from pyspark.sql import DataFrame

from linelytics.events.updates import MIN_SEQ
from linelytics.functions.machines import MOTOR_START, RUN_END, normalize_machine_name
from linelytics.functions.sql import to_columns, value_if
from linelytics.operators.rows import union_by_name
from linelytics.operators.sequences import Sequencer, running_max, last

STRIP_HEADER_COLUMNS = ("strip_id", "machine", "created_at")
IS_STRIP_LIFECYCLE_EVENT = f"({MOTOR_START} OR {RUN_END})"


def strip_headers(headers: DataFrame) -> DataFrame:
    """Select the headers that create a strip run."""
    return headers.where("kind = 'STRIP'").selectExpr(
        "header_id AS strip_id", f"{normalize_machine_name()} AS machine", "created_at"
    )


def with_latest_strip(
    updates: DataFrame, strips: DataFrame, sequencer: Sequencer
) -> DataFrame:
    """Add the latest `strip_id` and that run's `strip_started` and `strip_ended` flags.

    `updates` must include all motor starts and run ends. The result also has one row per strip
    header, identified by a non-null `created_id`.
    """
    header_events = strips.selectExpr(
        "machine", "created_at AS ts", f"{MIN_SEQ} AS seq", "strip_id AS created_id"
    )
    events, sequencer = sequencer.narrow(union_by_name(updates, header_events))
    events = sequencer.scan(events, strip_id=running_max("created_id"))
    events = sequencer.scan(events, started_id=last(value_if(MOTOR_START, "strip_id")))
    events = sequencer.scan(
        events,
        ended_id=last(value_if(f"{RUN_END} AND started_id = strip_id", "strip_id")),
    )
    return events.selectExpr(
        "* EXCEPT (started_id, ended_id)",
        "(started_id = strip_id) IS TRUE AS strip_started",
        "(ended_id = strip_id) IS TRUE AS strip_ended",
    )


def compute_strip_lifecycle(
    updates: DataFrame, strips: DataFrame, sequencer: Sequencer
) -> DataFrame:
    """Find each strip run's first motor start and the first run end after it, while it was the latest run."""
    events = sequencer.thin_copies(
        updates.where(IS_STRIP_LIFECYCLE_EVENT).selectExpr(
            "machine", "ts", "seq", "step"
        )
    )
    agg_exprs = to_columns(
        "min(ts) FILTER (WHERE created_id IS NOT NULL) AS created_at",
        f"min(struct(ts AS start_time, seq AS start_seq)) FILTER (WHERE {MOTOR_START}) AS started",
        f"min(struct(ts AS end_time, seq AS end_seq)) FILTER (WHERE {RUN_END} AND strip_started) AS ended",
    )
    return (
        with_latest_strip(events, strips, sequencer)
        .where("strip_id IS NOT NULL")
        .groupBy(*to_columns("coalesce(created_id, strip_id) AS strip_id", "machine"))
        .agg(*agg_exprs)
        .selectExpr("strip_id", "machine", "created_at", "started.*", "ended.*")
    )


def get_strip_lifecycle_updates(runs: DataFrame) -> DataFrame:
    """Return the updates that started and ended the runs from `compute_strip_lifecycle`."""
    unpivot_expr = (
        "stack(2, 10, start_time, start_seq, 13, end_time, end_seq) AS (step, ts, seq)"
    )
    return runs.selectExpr("machine", unpivot_expr).where("ts IS NOT NULL")


def strip_runs(
    updates: DataFrame, strips: DataFrame, sequencer: Sequencer
) -> DataFrame:
    """Select the reporting columns from `compute_strip_lifecycle`."""
    return compute_strip_lifecycle(updates, strips, sequencer).selectExpr(
        "strip_id", "machine", "start_time", "end_time"
    )
