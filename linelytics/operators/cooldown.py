"""Accept an event only when enough time has passed since the last *accepted* one.

Rejected events do not extend the cooldown, so acceptance is a recurrence that neither `lag` nor
a session window can express. Given events at seconds 0, 20, 40, 60 and 70, a 30-second cooldown
accepts those at 0, 40 and 70.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from linelytics.functions.sql import to_columns
from linelytics.operators import recurrences
from linelytics.operators.rows import union_by_name
from linelytics.operators.sequences import SLICE_COLUMN, Sequencer, last


def cooldown(events_df: DataFrame, sequencer: Sequencer, seconds: int) -> DataFrame:
    """Add an `accepted` flag and `anchor_seq`, the `seq` of the latest accepted event at or before each row.

    `events_df` must have `ts` and `seq` columns, and `sequencer` must sort by `ts` first. Groups are
    streamed rather than held in memory, and skewed groups are split into slices processed in parallel.
    """
    return _apply_cooldown(events_df, sequencer, seconds, recurrences.apply_cooldown)


def throttle(events_df: DataFrame, sequencer: Sequencer, seconds: int) -> DataFrame:
    """Return only the events that `cooldown` accepts, without adding columns."""
    return _apply_cooldown(
        events_df, sequencer, seconds, recurrences.keep_accepted
    ).drop("accepted", "anchor_seq")


def _apply_cooldown(
    events_df: DataFrame, sequencer: Sequencer, seconds: int, recurrence: Callable
) -> DataFrame:
    if seconds <= 0:
        raise ValueError("A cooldown must last at least one second")
    wait = seconds * 1_000_000
    added_schema = "accepted boolean, anchor_seq bigint"
    if not sequencer.cuts:
        return _run_recurrence(
            events_df, sequencer.keys, sequencer.order, recurrence, wait, added_schema
        )
    sliced_df = sequencer.sliced(events_df)
    seeded_df = union_by_name(sliced_df, _incoming_anchors(sliced_df, sequencer, wait))
    flagged_df = _run_recurrence(
        seeded_df,
        (*sequencer.keys, SLICE_COLUMN),
        sequencer.order,
        recurrence,
        wait,
        added_schema,
    )
    return flagged_df.where("_is_seed IS NULL").drop(SLICE_COLUMN, "_is_seed")


def _incoming_anchors(
    sliced_df: DataFrame, sequencer: Sequencer, wait: int
) -> DataFrame:
    """Return the last event accepted before each slice of a skewed group.

    Each slice computes its routes, which map a candidate first accepted event (entry) to the
    resulting last accepted event (exit). Only these routes, at most one cooldown period of events
    per slice, are then chained sequentially across slices.
    """
    slice_keys = (*sequencer.keys, SLICE_COLUMN)
    skewed_df = sliced_df.where(sequencer.hot).selectExpr(*slice_keys, "ts", "seq")
    route_schema = "entry_micros bigint, exit_micros bigint, exit_seq bigint"
    routes_df = _run_recurrence(
        skewed_df,
        slice_keys,
        ("ts", "seq"),
        recurrences.cooldown_routes,
        wait,
        route_schema,
        kept=slice_keys,
    )
    chained_df = _run_recurrence(
        routes_df,
        sequencer.keys,
        (SLICE_COLUMN, "entry_micros"),
        recurrences.follow_routes,
        wait,
        "taken boolean",
    )
    exit_event = "struct(timestamp_micros(exit_micros) AS ts, exit_seq AS seq)"
    exits_df = chained_df.groupBy(*slice_keys).agg(
        *to_columns(f"max({exit_event}) FILTER (WHERE taken) AS last_accepted")
    )
    anchors_df = Sequencer(sequencer.keys, (SLICE_COLUMN,)).scan(
        exits_df, incoming=last("last_accepted").before
    )
    return anchors_df.where("incoming IS NOT NULL").selectExpr(
        *slice_keys, "incoming.*", "true AS _is_seed"
    )


def _run_recurrence(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    recurrence: Callable,
    wait: int,
    added_schema: str,
    kept: Sequence[str] = ("*",),
) -> DataFrame:
    """Apply `recurrence` to each sorted group. It must output the `kept` columns followed by those in `added_schema`."""
    schema = f"{df.selectExpr(*kept).schema.toNullable().toDDL()}, {added_schema}"
    sorted_df = df.repartition(*keys).sortWithinPartitions(*keys, *order_by)
    return sorted_df.mapInArrow(partial(recurrence, keys=keys, wait=wait), schema)
