"""Range join aggregations that avoid materializing the matching pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from linelytics.functions.sql import to_columns, value_if
from linelytics.operators.rows import filter_by_keys, union_by_name
from linelytics.operators.sequences import (
    Sequencer,
    running_max,
    last,
    lowest,
    running_sum,
)
from linelytics.session import materialize

# Timestamps are mapped to non-negative integer positions, two per microsecond, so that
# even a zero-length interval has distinct endpoints.
_POSITION_OFFSET = 1 << 61
_OPEN_END = (1 << 62) - 1


def max_covering_interval(
    points_df: DataFrame, intervals_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the highest `id` among the intervals containing each distinct `(keys, time)` in `points_df`.

    `intervals_df` must have the key columns, `id`, `start_time` and `end_time`. Both bounds are
    inclusive, and a null end is unbounded. Null keys never match. Uncovered points are dropped.

    Each interval is split at the highest bit in which its endpoints differ. The left part is then a
    suffix of a power-of-two-aligned block and the right part a prefix of the next, so within a block
    the highest covering id is a running maximum. Each point probes one block per block size used by
    its key, at most 62, regardless of how many intervals overlap.
    """
    endpoints_df = (
        intervals_df.where("start_time <= coalesce(end_time, start_time)")
        .selectExpr(
            *keys,
            "id",
            f"{_time_to_position('start_time')} AS low",
            f"coalesce({_time_to_position('end_time')} + 1, {_OPEN_END}) AS high",
        )
        .selectExpr(
            *keys,
            "id",
            "length(bin(low ^ high)) - 1 AS level",
            "explode(array(low, high)) AS position",
        )
    )
    levels_df = endpoints_df.selectExpr(*keys, "level").distinct()
    probes_df = (
        points_df.where("time IS NOT NULL")
        .selectExpr(*keys, "time", f"{_time_to_position('time')} AS position")
        .join(levels_df, list(keys))
    )
    blocks_df = union_by_name(endpoints_df, probes_df).selectExpr(
        *keys,
        "id",
        "time",
        "level",
        "shiftright(position, level) AS block",
        "IF(block % 2 = 0, position, -position) AS towards_split",
        "time IS NOT NULL AS is_probe",
    )
    blocks_df = materialize(blocks_df)
    sequencer = Sequencer.fit(
        [*keys, "level", "block"], ["towards_split", "is_probe"], blocks_df
    )
    covered_df = sequencer.scan(blocks_df, covering=running_max("id")).where(
        "is_probe AND covering IS NOT NULL"
    )
    return covered_df.groupBy(*keys, "time").agg(*to_columns("max(covering) AS id"))


def _time_to_position(time_expr: str) -> str:
    return f"(unix_micros({time_expr}) * 2 + {_POSITION_OFFSET})"


def summarize_nearby_events(
    points_df: DataFrame, events_df: DataFrame, keys: Sequence[str], radius_seconds: int
) -> DataFrame:
    """For each point, aggregate the events with the same keys whose `time` is within `radius_seconds` of the point's.

    Returns each distinct row of `points_df` that has a matching event, with `event_count`,
    `first_event` and `last_event`. Keys are compared with null-safe equality.

    Time is bucketed into blocks as wide as the search window, so each window is a suffix of one
    block plus a prefix of the next, and both are running aggregates within their block.
    """
    radius_micros = radius_seconds * 1_000_000
    block_exprs = (
        f"unix_micros(time) + side * {radius_micros}L AS position",
        f"position - pmod(position, {2 * radius_micros}L) AS block",
    )
    bounds_df = points_df.selectExpr(
        *keys, "time", "struct(*) AS point", "explode(array(-1, 1)) AS side"
    )
    bounds_df = materialize(
        bounds_df.where("time IS NOT NULL").selectExpr("*", *block_exprs)
    )
    probed_blocks_df = bounds_df.selectExpr(*keys, "block").distinct()
    candidates_df = filter_by_keys(
        events_df.selectExpr(*keys, "time", "0 AS side", *block_exprs), probed_blocks_df
    )
    combined_df = materialize(union_by_name(candidates_df, bounds_df))

    sequencer = Sequencer.fit([*keys, "block"], ["position", "side"], combined_df)
    event_flag = "IF(side = 0, 1, 0)"
    event_time = value_if("side = 0", "time")
    prefix_df = sequencer.scan(
        combined_df,
        head_count=running_sum(event_flag),
        head_last=last(event_time),
        head_first=lowest(event_time),
    )
    prefix_suffix_df = sequencer.backwards().scan(
        prefix_df,
        tail_count=running_sum(event_flag),
        tail_first=last(event_time),
        tail_last=running_max(event_time),
    )
    aggregates = to_columns(
        "sum(IF(side < 0, tail_count, head_count)) DIV count_if(side < 0) AS event_count",
        "min(IF(side < 0, tail_first, head_first)) AS first_event",
        "max(IF(side < 0, tail_last, head_last)) AS last_event",
    )
    matched_df = (
        prefix_suffix_df.where("side <> 0")
        .groupBy("point")
        .agg(*aggregates)
        .where("event_count > 0")
    )
    return matched_df.selectExpr("point.*", "* EXCEPT (point)")
