"""Assign machine updates to batches.

Operators create batch headers manually, so headers can be early, late, duplicated or missing. A
machine's batches can therefore overlap, and an event's batch depends on their state at event time.
"""

from pyspark.sql import DataFrame

from linelytics.config import Plant
from linelytics.events.updates import MIN_SEQ
from linelytics.functions.clock import clock_seconds
from linelytics.functions.machines import RUN_END, is_final_cleaning
from linelytics.functions.sql import value_if
from linelytics.operators.rows import union_by_name
from linelytics.operators.sequences import (
    Sequencer,
    running_max,
    last,
    lag_value,
    running_sum,
)


def with_batch_ids(
    updates: DataFrame,
    batches: DataFrame,
    sequencer: Sequencer,
    *,
    distinct: bool = False,
) -> DataFrame:
    """As-of join updates to batches, adding the highest batch id in each state just after the update.

    - `latest_id`: created
    - `unended_id`: not ended, whether or not it has started
    - `running_id`: started and not ended
    - `awaiting_cip_id`: ended and not cleaned
    - `uncleaned_id`: not cleaned

    Also adds the machine's `last_cleaning`, `last_end_time` and running count of `run_ends`.
    With `distinct`, redelivered updates are deduplicated. Duplicates sort together, so this needs no extra shuffle.
    """
    unpivot_expr = f"""stack(4,
        'CREATED', created_at, {MIN_SEQ},
        'STARTED', start_time, start_seq,
        'ENDED', first_end_time, first_end_seq,
        'CLEANED', end_time_cip, cip_seq) AS (stamp, ts, seq)"""
    lifecycle_events = batches.selectExpr(
        "machine", "struct(*) AS batch", unpivot_expr
    ).where("machine IS NOT NULL AND ts IS NOT NULL")
    dedup_columns = (
        {"prev_update": lag_value(value_if("is_update", "struct(ts, seq)"))}
        if distinct
        else {}
    )
    timeline = (
        sequencer.then("is_update")
        .bounded()
        .scan(
            union_by_name(updates, lifecycle_events).selectExpr(
                "*", "stamp IS NULL AS is_update"
            ),
            latest_id=running_max("batch.batch_id"),
            unstarted=running_max(
                value_if("stamp = 'CREATED'", _state_interval_expr("start"))
            ),
            running=running_max(
                value_if("stamp = 'STARTED'", _state_interval_expr("first_end"))
            ),
            awaiting=last(
                """CASE stamp WHEN 'ENDED' THEN struct(batch.awaiting_after_end AS id)
                          WHEN 'CLEANED' THEN struct(batch.awaiting_after_cip AS id) END"""
            ),
            highest_ended=running_max(value_if("stamp = 'ENDED'", "batch.batch_id")),
            last_cleaning=last(
                value_if("stamp = 'CLEANED'", "struct(batch.batch_id, ts, seq)")
            ),
            last_end_time=last(value_if(RUN_END, "ts")),
            run_ends=running_sum(f"IF({RUN_END}, 1, 0)"),
            **dedup_columns,
        )
    )
    if distinct:
        timeline = timeline.where("prev_update IS DISTINCT FROM struct(ts, seq)").drop(
            "prev_update"
        )
    return timeline.where("is_update").selectExpr(
        "* EXCEPT (batch, stamp, is_update, unstarted, running, awaiting, highest_ended)",
        f"{_active_batch_id_expr('running')} AS running_id",
        f"greatest(running_id, {_active_batch_id_expr('unstarted')}) AS unended_id",
        "IF(last_cleaning IS NULL, highest_ended, awaiting.id) AS awaiting_cip_id",
        "greatest(unended_id, awaiting_cip_id) AS uncleaned_id",
    )


def _state_interval_expr(end_prefix: str) -> str:
    """Return a SQL struct for a batch's interval in one state, ordered by interval end and then batch id.

    A single update starts all unstarted batches, and a single update ends all running ones. The batches
    currently in a state therefore share the latest interval end, and a running maximum finds the highest id.
    """
    return f"""struct(batch.{end_prefix}_time IS NULL AS endless, batch.{end_prefix}_time AS ts, batch.{end_prefix}_seq AS seq,
                      batch.batch_id)"""


def _active_batch_id_expr(interval_col: str) -> str:
    return value_if(
        f"{interval_col}.endless OR ({interval_col}.ts, {interval_col}.seq) > (ts, seq)",
        f"{interval_col}.batch_id",
    )


def batch_to_clean_expr(plant: Plant) -> str:
    """Return a SQL expression for the batch awaiting cleaning on a final-cleaning row of `with_batch_ids`."""
    return value_if(
        is_final_cleaning(plant),
        "IF(last_cleaning.seq = seq, last_cleaning.batch_id, awaiting_cip_id)",
    )


def cip_log(enriched_updates: DataFrame, plant: Plant) -> DataFrame:
    """Return each final-cleaning signal that matched a batch, and whether it was logged or suppressed by the cooldown."""
    remaining_seconds_expr = (
        f"{plant.cip_cooldown_seconds} - {clock_seconds('last_cleaning.ts', 'ts')}"
    )
    return enriched_updates.selectExpr(
        "seq",
        "machine",
        f"{batch_to_clean_expr(plant)} AS batch_id",
        "IF(last_cleaning.seq = seq, 'LOGGED', 'COOLDOWN') AS outcome",
        f"IF(last_cleaning.seq <> seq, {remaining_seconds_expr}, NULL) AS remaining_seconds",
        "last_end_time AS batch_end_time",
        "ts AS log_time",
    ).where("batch_id IS NOT NULL")
