"""Detect long outages and power cuts on CIP machines.

Each batch tracks a *pending start*, the time it left production. A breakdown *opens* when the
machine then enters the end sequence, or on any power-down, and is backdated to the pending start.
It is CLOSED when production resumes, and VOID when a final cleaning shows it was a planned end.

Whether an update opens a breakdown depends on the pending start, which is only cleared when a
breakdown opens. To resolve this circular dependency, each batch is split into *spans* at production
resumptions and cleanings. A span opens at most one breakdown, so it is evaluated for both initial
states (with and without a pending start), and a window over the spans selects the applicable result.
"""

from pyspark.sql import DataFrame

from linelytics.config import Plant
from linelytics.events.ownership import batch_to_clean_expr
from linelytics.functions.clock import clock_seconds
from linelytics.functions.machines import (
    POWER_DOWN,
    PRODUCING,
    STEP_CHANGED,
    is_final_cleaning,
    in_groups,
)
from linelytics.functions.sql import to_columns, value_if
from linelytics.operators.rows import lookup, union_by_name
from linelytics.operators.sequences import (
    Sequencer,
    last,
    lowest,
    lag_value,
    running_sum,
)

SETS_PENDING_START = "mark IN ('EXIT', 'ABORT')"
CAN_OPEN_BREAKDOWN = "mark IN ('END_SEQUENCE', 'POWER_DOWN')"
RESOLVES_BREAKDOWN = "mark IN ('CLOSED', 'VOID')"


def breakdowns(
    updates_df: DataFrame, aborts_df: DataFrame, by_batch: Sequencer, plant: Plant
) -> DataFrame:
    """Return one row per breakdown. `aborts_df` holds the `stop_events` that abort a stop.

    In addition to the reported columns, `settled_seq` identifies the update that closed or voided the
    breakdown, and `cut_batch_id` is the batch that was running if a power-down opened it at `opened_at`.
    """
    spans_df = _aggregate_spans(
        _build_breakdown_markers(updates_df, aborts_df, plant), by_batch
    )
    spans_df = by_batch.scan(
        spans_df,
        entered_pending=last(
            value_if("stays_pending = gets_pending", "gets_pending")
        ).before,
    )
    openings_df = spans_df.selectExpr(
        "*", "IF(entered_pending, first_opener, sure_opener) AS opener"
    )
    openings_df = by_batch.scan(
        openings_df.where("opener IS NOT NULL"), earlier=lag_value("opener")
    )

    # After the previous opening, an abort overwrites the pending start, while an exit only sets it if unset.
    pending_start_expr = """CASE WHEN earlier IS NULL THEN coalesce(opener.last_abort.timer, opener.first_exit.ts)
                      WHEN opener.last_abort.at > earlier.at THEN opener.last_abort.timer
                      WHEN earlier.next_exit < opener.at THEN earlier.next_exit.ts END"""
    return openings_df.selectExpr(
        "opener.at.seq AS open_seq",
        "machine",
        "batch_id",
        f"coalesce(opener.timer, {pending_start_expr}, opener.at.ts) AS start_time",
        "IF(settled.mark = 'CLOSED', settled.at.ts, NULL) AS end_time",
        f"{clock_seconds('start_time', 'end_time')} AS duration_seconds",
        "coalesce(settled.mark, 'OPEN') AS status",
        "coalesce(settled.at.ts, opener.at.ts) AS log_time",
        "opener.at.ts AS opened_at",
        "settled.at.seq AS settled_seq",
        "opener.cut_batch_id",
    )


def build_breakdown_log(breakdowns_df: DataFrame) -> DataFrame:
    """Drop the internal columns from the output of `breakdowns`."""
    return breakdowns_df.drop("opened_at", "settled_seq", "cut_batch_id")


def get_pending_starts(
    updates_df: DataFrame, aborts_df: DataFrame, breakdowns_df: DataFrame, plant: Plant
) -> DataFrame:
    """Return each batch's pending `start_time` after its last breakdown, and the update that set it."""
    last_openings_df = breakdowns_df.groupBy("batch_id").agg(
        *to_columns("max(struct(opened_at AS ts, open_seq AS seq)) AS cleared_at")
    )
    candidates_df = lookup(
        _build_breakdown_markers(updates_df, aborts_df, plant).where(
            SETS_PENDING_START
        ),
        last_openings_df,
        ["batch_id"],
        "left",
    )
    start_expr = "struct(ts, seq, coalesce(timer, ts) AS start_time)"
    pending_aggs = to_columns(
        f"coalesce(max({start_expr}) FILTER (WHERE mark = 'ABORT'), min({start_expr})) AS pending"
    )
    uncleared_df = candidates_df.where("(at > cleared_at) IS NOT FALSE")
    return (
        uncleared_df.groupBy("batch_id")
        .agg(*pending_aggs)
        .selectExpr("batch_id", "pending.*")
    )


def _build_breakdown_markers(
    updates_df: DataFrame, aborts_df: DataFrame, plant: Plant
) -> DataFrame:
    """Label each relevant update with its breakdown marker and the batch it affects.

    A power-down that aborts a stop produces two rows, one of which has the stop's `timer`.
    """
    marker_expr = f"""CASE WHEN prev_step = 11 AND step = 7 THEN 'EXIT'
                    WHEN prev_step = 7 AND step = 12 THEN 'END_SEQUENCE'
                    WHEN {POWER_DOWN} THEN 'POWER_DOWN'
                    WHEN {STEP_CHANGED} AND {PRODUCING} THEN 'CLOSED'
                    WHEN {is_final_cleaning(plant)} THEN 'VOID' END"""
    steps_df = updates_df.selectExpr(
        "machine",
        "ts",
        "seq",
        f"{marker_expr} AS mark",
        f"IF(mark = 'VOID', {batch_to_clean_expr(plant)}, {plant.outage_owner}) AS batch_id",
        f"IF({POWER_DOWN}, running_id, NULL) AS cut_batch_id",
    )
    aborts_df = aborts_df.selectExpr(
        "machine",
        "ts",
        "seq",
        "IF(step_to = 0, 'POWER_DOWN', 'ABORT') AS mark",
        "batch_id",
        "IF(step_to = 0, running_id, NULL) AS cut_batch_id",
        "timer",
    )
    is_relevant = (
        f"{in_groups(plant.cip_groups)} AND mark IS NOT NULL AND batch_id IS NOT NULL"
    )
    return (
        union_by_name(steps_df, aborts_df)
        .where(is_relevant)
        .selectExpr("*", "struct(ts, seq) AS at")
    )


def _aggregate_spans(markers_df: DataFrame, by_batch: Sequencer) -> DataFrame:
    """Return one row per span, with its opening event and whether it ends with a pending start.

    `first_opener` and `stays_pending` apply if the span begins with a pending start; `sure_opener` and
    `gets_pending` apply otherwise. The two flags differ only when the span leaves its initial state unchanged.
    """
    exit_at_expr = value_if("mark = 'EXIT'", "at")
    markers_df = by_batch.backwards().scan(markers_df, next_exit=last(exit_at_expr))
    markers_df = by_batch.scan(
        markers_df,
        span=running_sum(f"int({RESOLVES_BREAKDOWN})"),
        pending_in_span=last(value_if(f"NOT {CAN_OPEN_BREAKDOWN}", SETS_PENDING_START)),
        first_exit=lowest(exit_at_expr),
        last_abort=last(value_if("mark = 'ABORT'", "struct(at, timer)")),
    )
    opener_expr = "struct(at, timer IS NULL AS untimed, timer, cut_batch_id, last_abort, first_exit, next_exit)"
    spans_df = markers_df.groupBy(
        *to_columns("machine", "batch_id", f"span - int({RESOLVES_BREAKDOWN})")
    ).agg(
        *to_columns(
            "min(at) AS begins",
            f"min({opener_expr}) FILTER (WHERE {CAN_OPEN_BREAKDOWN}) AS first_opener",
            f"min({opener_expr}) FILTER (WHERE {CAN_OPEN_BREAKDOWN} AND (mark = 'POWER_DOWN' OR pending_in_span)) AS sure_opener",
            f"max(at) FILTER (WHERE {SETS_PENDING_START}) AS last_set",
            f"max(struct(at, mark)) FILTER (WHERE {RESOLVES_BREAKDOWN}) AS settled",
        )
    )
    return spans_df.where(
        "first_opener IS NOT NULL OR last_set IS NOT NULL"
    ).selectExpr(
        "machine",
        "batch_id",
        "begins.*",
        "first_opener",
        "sure_opener",
        "settled",
        "first_opener IS NULL OR (last_set > first_opener.at) IS TRUE AS stays_pending",
        "last_set IS NOT NULL AND (last_set > sure_opener.at) IS NOT FALSE AS gets_pending",
    )
