"""Detect minor stops, where production halts (step 11 to 8) and resumes via restart (9) and motor start (10)."""

from pyspark.sql import DataFrame

from linelytics.config import Plant
from linelytics.functions.clock import clock_seconds
from linelytics.functions.kpis import lost_briks
from linelytics.functions.machines import POWER_DOWN, in_groups, machine_group
from linelytics.functions.sql import to_columns, value_if, zero_fill_exprs
from linelytics.operators.sequences import Sequencer, last, lag_value, running_sum

IS_STOP_SEGMENT = "event_kind IN ('SEGMENT', 'END')"
# Update columns passed through on stop events for use by breakdowns and DE episodes.
CONTEXT_COLUMNS = ("running_id", "run_ends", "de_not_ready")


def stop_events(
    enriched_updates: DataFrame, batch_sequencer: Sequencer, plant: Plant
) -> DataFrame:
    """Return the step transitions that start, continue, end or abort a batch's stop.

    A stop is active from a START until the next END or ABORT; outside a stop, only START is kept.
    An ABORT (a transition to pre-run, or a CIP machine's power-down) rolls back the stop and its segments.
    `timer` is the start time of the current segment. `stops_so_far` and `seconds_so_far` are the
    batch's running totals after the event, and the two `_change` columns are the event's deltas.
    """
    event_kind_expr = f"""CASE WHEN prev_step = 11 AND step = 8 THEN 'START'
                    WHEN prev_step IN (8, 9) AND step = prev_step + 1 THEN 'SEGMENT'
                    WHEN prev_step = 10 AND step = 11 THEN 'END'
                    WHEN prev_step IN (8, 9, 10) AND step = 7 THEN 'ABORT'
                    WHEN {POWER_DOWN} AND {in_groups(plant.cip_groups)} THEN 'ABORT' END"""
    candidates = enriched_updates.selectExpr(
        "seq",
        "machine",
        f"IF(step = 0, {plant.outage_owner}, unended_id) AS batch_id",
        "ts",
        f"{event_kind_expr} AS event_kind",
        "prev_step AS step_from",
        "step AS step_to",
        *(column for column in CONTEXT_COLUMNS if column in enriched_updates.columns),
    ).where("event_kind IS NOT NULL AND batch_id IS NOT NULL")
    lagged_candidates = batch_sequencer.scan(
        candidates,
        boundary=last(
            value_if(
                "event_kind <> 'SEGMENT'",
                "struct(event_kind = 'START' AS is_start, ts)",
            )
        ).before,
        timer=lag_value("ts"),
    )
    events = lagged_candidates.where(
        "event_kind = 'START' OR boundary.is_start"
    ).selectExpr(
        "* EXCEPT (boundary)",
        "IF(event_kind = 'START', ts, boundary.ts) AS stop_start",
        f"IF({IS_STOP_SEGMENT}, {clock_seconds('timer', 'ts')}, NULL) AS duration_seconds",
        "CASE event_kind WHEN 'START' THEN 1 WHEN 'ABORT' THEN -1 ELSE 0 END AS stops_change",
        f"""IF(event_kind = 'ABORT', -{clock_seconds("stop_start", "timer")}, coalesce(duration_seconds, 0))
            AS seconds_change""",
    )
    return batch_sequencer.scan(
        events,
        stops_so_far=running_sum("stops_change"),
        seconds_so_far=running_sum("seconds_change"),
    )


def stop_log(events: DataFrame) -> DataFrame:
    """Format `stop_events` as the operator-facing log. An ABORT shows the number of the stop it rolls back."""
    return events.selectExpr(
        "seq",
        "machine",
        "batch_id",
        "ts",
        "event_kind",
        "step_from",
        "step_to",
        "stops_so_far + int(event_kind = 'ABORT') AS downtime_count",
        "duration_seconds",
        f"IF({IS_STOP_SEGMENT}, seconds_so_far, NULL) AS total_downtime_seconds",
    )


def stop_totals(batches: DataFrame, events: DataFrame, plant: Plant) -> DataFrame:
    """Compute stop count, downtime and lost briks per batch. Completed segments of unfinished stops are included."""
    totals = events.groupBy("machine", "batch_id").agg(
        *to_columns(
            "sum(stops_change) AS downtime_count",
            "sum(seconds_change) AS total_downtime_seconds",
        )
    )
    return _fill_missing_batch_totals(batches, totals).selectExpr(
        "*", f"{lost_briks('total_downtime_seconds', plant)} AS downtime_lost_briks"
    )


def stop_dwell(
    batches: DataFrame, enriched_updates: DataFrame, batch_sequencer: Sequencer
) -> DataFrame:
    """Compute each batch's dwell time in step 8, excluding the restart segments."""
    transitions = enriched_updates.where(
        "(prev_step, step) IN ((11, 8), (8, 9), (8, 7)) AND unended_id IS NOT NULL"
    )
    lagged_transitions = batch_sequencer.scan(
        transitions.selectExpr(
            "machine", "unended_id AS batch_id", "ts", "seq", "step"
        ),
        timer=lag_value(value_if("step = 8", "ts")),
    )
    totals = lagged_transitions.groupBy("machine", "batch_id").agg(
        *to_columns(
            "count_if(step = 8) - count_if(step = 7 AND timer IS NOT NULL) AS dwell_count",
            f"sum({clock_seconds('timer', 'ts')}) FILTER (WHERE step = 9) AS dwell_seconds",
        )
    )
    return _fill_missing_batch_totals(batches, totals)


def _fill_missing_batch_totals(batches: DataFrame, totals: DataFrame) -> DataFrame:
    joined = batches.join(totals.drop("machine"), "batch_id", "left")
    return joined.selectExpr(
        "batch_id", "machine", *zero_fill_exprs(*totals.columns[2:])
    )


def completed_stops(events: DataFrame) -> DataFrame:
    """Return one row per stop after which production resumed, with its duration."""
    return events.where("event_kind = 'END'").selectExpr(
        "machine",
        "batch_id",
        "stop_start",
        f"{clock_seconds('stop_start', 'ts')} AS seconds",
    )


def stop_classes(stops: DataFrame, plant: Plant) -> DataFrame:
    """Aggregate the output of `completed_stops` by machine, day and class. Long stops are classified as breakdowns."""
    stop_class_expr = (
        f"IF(seconds > {plant.long_stop_seconds}, 'BREAKDOWN', 'MINOR') AS stop_class"
    )
    return stops.groupBy(
        *to_columns("machine", "date(stop_start) AS stop_date", stop_class_expr)
    ).agg(
        *to_columns(
            "count(*) AS stop_count",
            "sum(seconds) AS total_seconds",
            "max(seconds) AS longest_seconds",
        )
    )


def compute_stop_duration_quantiles(stops: DataFrame) -> DataFrame:
    """Compute approximate p50, p90 and p99 durations of completed stops per machine group, with a rank error of 0.01%."""
    duration_stats = stops.groupBy(
        *to_columns(f"{machine_group()} AS machine_group")
    ).agg(
        *to_columns(
            "count(*) AS stop_count",
            "percentile_approx(seconds, array(0.5, 0.9, 0.99), 10000) AS quantiles",
            "max(seconds) AS max_seconds",
        )
    )
    return duration_stats.selectExpr(
        "machine_group",
        "stop_count",
        "quantiles[0] AS p50_seconds",
        "quantiles[1] AS p90_seconds",
        "quantiles[2] AS p99_seconds",
        "max_seconds",
    )
