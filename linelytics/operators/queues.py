"""Match events to the highest pending id in a priority queue."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from linelytics.operators import recurrences


def serve_highest(
    rows: DataFrame, keys: Sequence[str], cooldown_seconds: int = 0
) -> DataFrame:
    """Replay one priority queue per group in `(ts, seq)` order.

    A row with a `queued_id` enqueues that id. A row where `serves` is true dequeues the highest id,
    unless the group's last dequeue was less than `cooldown_seconds` ago, comparing timestamps
    truncated to seconds. Returns the rows that changed the queue, with `served_id` (the dequeued
    id) and `waiting_id` (the highest id still queued).

    Each result depends on all earlier ones, so a group is streamed through a single task. Callers
    should first use window functions to filter their events to the few that could dequeue an id.
    """
    schema = f"{rows.schema.toNullable().toDDL()}, served_id bigint, waiting_id bigint"
    # Enqueue simultaneous ids in descending order so that they all report the same `waiting_id`.
    sorted_df = rows.repartition(*keys).sortWithinPartitions(
        *keys, "ts", "seq", desc("queued_id")
    )
    return sorted_df.mapInArrow(
        partial(recurrences.serve_queue, keys=keys, wait_seconds=cooldown_seconds),
        schema,
    )
