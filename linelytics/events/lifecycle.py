"""Start, end and cleaning times for each batch."""

from pyspark.sql import DataFrame

from linelytics.config import Plant
from linelytics.events.updates import MIN_SEQ, EVENT_ORDER
from linelytics.functions.machines import (
    COUNTERS,
    MOTOR_START,
    RUN_END,
    normalize_machine_name,
    in_groups,
    is_batch_lifecycle_event,
)
from linelytics.functions.sql import to_columns, value_if
from linelytics.operators.queues import serve_highest
from linelytics.operators.rows import union_by_name
from linelytics.operators.sequences import Sequencer, running_max, last, lag_value


def filter_batch_headers(headers: DataFrame) -> DataFrame:
    """Return the headers that create a batch. Headers without a machine are kept but never get lifecycle times."""
    return headers.where("kind = 'PAPER'").selectExpr(
        "header_id AS batch_id",
        f"{normalize_machine_name()} AS machine",
        "product_date",
        "product_id",
        "created_at",
    )


def compute_batch_lifecycle(
    updates: DataFrame, headers: DataFrame, order: Sequencer, plant: Plant
) -> DataFrame:
    """Add the time and `seq` of each batch's start, ends and cleaning to the output of `filter_batch_headers`.

    A batch starts at the first motor start at or after its creation, and first ends at the next run
    end. On a CIP machine, each later run end advances `end_time` until a final cleaning is matched
    to the batch. Cleanings match the highest ended batch id first and are subject to a cooldown.
    The `raw_` counters come from the update that last set the end time. On CIP machines, the two
    `awaiting_after_` columns hold the highest ended, uncleaned batch id immediately after this
    batch's first end and after its cleaning.
    """
    counter_columns = [counter for counter in COUNTERS if counter in updates.columns]
    run_end_expr = value_if(
        RUN_END, f"struct({', '.join([*EVENT_ORDER, *counter_columns])})"
    )
    lifecycle_updates = updates.where(is_batch_lifecycle_event(plant))
    lifecycle_events = order.thin_copies(
        lifecycle_updates.selectExpr(
            "machine", "ts", "seq", "step", f"{run_end_expr} AS run_end"
        )
    )
    creation_events = headers.selectExpr(
        "machine", "created_at AS ts", f"{MIN_SEQ} AS seq", "struct(*) AS header"
    )
    timeline, order = order.narrow(union_by_name(lifecycle_events, creation_events))

    timeline = order.scan(timeline, last_end=last("run_end"))
    timeline = order.backwards().scan(
        timeline, next_end=last("run_end"), final_end=running_max("run_end")
    )
    timeline = order.backwards().scan(
        timeline, start=last(value_if(MOTOR_START, "struct(ts, seq, next_end)"))
    )
    timeline, order = order.settle(
        timeline.where("header IS NOT NULL OR step = 14").drop("run_end", "next_end")
    )
    cleaning_matches = serve_highest(
        _build_cleaning_queue(timeline, order, plant),
        ["machine"],
        plant.cip_cooldown_seconds,
    )
    final_end_expr = (
        f"{value_if('start.next_end IS NOT NULL', 'final_end')} AS final_end"
    )
    batch_intervals = timeline.where("header IS NOT NULL").selectExpr(
        "header", "start", final_end_expr
    )
    return _merge_batch_rows(batch_intervals, cleaning_matches, counter_columns, plant)


def _build_cleaning_queue(
    timeline: DataFrame, order: Sequencer, plant: Plant
) -> DataFrame:
    """Select the rows needed to match cleanings to batches: first ends and cleaning signals on CIP machines.

    Each signal includes `last_end`, the run end that becomes the final end of the batch it cleans.
    """
    queue = timeline.where(
        f"header IS NULL OR (start.next_end IS NOT NULL AND {in_groups(plant.cip_groups)})"
    ).selectExpr(
        "machine",
        "IF(header IS NULL, ts, start.next_end.ts) AS ts",
        "IF(header IS NULL, seq, start.next_end.seq) AS seq",
        "header.batch_id AS queued_id",
        "header IS NULL AS serves",
        "IF(header IS NULL, last_end, NULL) AS last_end",
    )
    # The cooldown uses whole seconds, so consecutive signals within a second can be deduplicated.
    # This bounds a machine's queue size by its batch count and cleaning time, not by its write rate.
    queue = order.scan(
        queue, repeated_second=lag_value(value_if("serves", "unix_seconds(ts)"))
    )
    return queue.where("NOT (serves AND unix_seconds(ts) <=> repeated_second)").drop(
        "repeated_second"
    )


def _merge_batch_rows(
    batch_intervals: DataFrame,
    cleaning_matches: DataFrame,
    counter_columns: list[str],
    plant: Plant,
) -> DataFrame:
    """Merge each batch's header, queue entry and matched cleaning into a single row."""
    merged = (
        union_by_name(batch_intervals, cleaning_matches)
        .groupBy(*to_columns("coalesce(header.batch_id, queued_id, served_id)"))
        .agg(
            *to_columns(
                "max(struct(header, start, final_end)) FILTER (WHERE header IS NOT NULL) AS batch",
                "max(waiting_id) FILTER (WHERE NOT serves) AS awaiting_after_end",
                "max(struct(ts, seq, last_end, waiting_id)) FILTER (WHERE serves) AS cleaning",
            )
        )
    )
    end_event_expr = f"IF({in_groups(plant.cip_groups)}, coalesce(cleaning.last_end, batch.final_end), batch.start.next_end)"
    return (
        merged.selectExpr("batch.header.*", "batch", "cleaning", "awaiting_after_end")
        .selectExpr("*", f"{end_event_expr} AS ending")
        .selectExpr(
            "* EXCEPT (batch, cleaning, ending)",
            "batch.start.ts AS start_time",
            "batch.start.seq AS start_seq",
            "batch.start.next_end.ts AS first_end_time",
            "batch.start.next_end.seq AS first_end_seq",
            "ending.ts AS end_time",
            "ending.seq AS end_seq",
            *(f"ending.{counter} AS raw_{counter}" for counter in counter_columns),
            "cleaning.ts AS end_time_cip",
            "cleaning.seq AS cip_seq",
            "cleaning.waiting_id AS awaiting_after_cip",
        )
    )
