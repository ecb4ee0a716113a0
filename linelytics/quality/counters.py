"""Reconcile stored counters with the tracker and remove segments assigned to the wrong batch.

A batch's infeed should equal the tracker's raw reading plus the batch's reset segments. A segment
from outside the batch's run inflates the infeed by the full count of another run.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from linelytics.events.updates import with_normalized_machine_names
from linelytics.functions.machines import normalize_machine_name, run_key
from linelytics.functions.sql import (
    to_columns,
    literal,
    is_in,
    sum_exprs,
    zero_fill_exprs,
)
from linelytics.operators.ranges import max_covering_interval
from linelytics.quality.batches import within_last_days
from linelytics.session import materialize

LEGITIMATE_VERDICT = "looks legitimate"
IS_POWERCUT = "ended_by = 'POWERCUT'"
CLASSIFIED_SEGMENT_COLUMNS = (
    "segment_id",
    "machine",
    "batch_id",
    "segment_no",
    "ended_by",
    "in_feed_seg",
    "out_feed_seg",
    "reset_time",
)


def classify_segments(
    segments: DataFrame, batches: DataFrame, as_of: datetime, days: int
) -> DataFrame:
    """Add a `verdict` to recent segments and all power-cut segments: whether they fall within their batch's run."""
    verdict = f"""CASE WHEN start_time IS NULL THEN 'BATCH NEVER STARTED'
                       WHEN reset_time < start_time THEN 'SEGMENT PREDATES BATCH'
                       WHEN reset_time > end_time THEN 'SEGMENT AFTER BATCH ENDED'
                       ELSE '{LEGITIMATE_VERDICT}' END"""
    return (
        with_normalized_machine_names(
            segments.where(
                f"log_time >= {literal(as_of - timedelta(days))} OR {IS_POWERCUT}"
            )
        )
        .join(batches.selectExpr("batch_id", "start_time", "end_time"), "batch_id")
        .selectExpr(*CLASSIFIED_SEGMENT_COLUMNS, f"{verdict} AS verdict")
    )


def flag_segments_by_id(segments: DataFrame, segment_ids: Sequence[int]) -> DataFrame:
    """Flag manually selected segments as invalid, using the same schema as `classify_segments`."""
    return with_normalized_machine_names(
        segments.where(is_in("segment_id", segment_ids))
    ).selectExpr(*CLASSIFIED_SEGMENT_COLUMNS, "'HAND-PICKED' AS verdict")


def with_expected_batch(segments: DataFrame, batches: DataFrame) -> DataFrame:
    """Add `should_be`, the highest batch ID running on the machine at the reset time."""
    intervals = batches.selectExpr(
        f"{normalize_machine_name()} AS machine",
        "batch_id AS id",
        "start_time",
        "end_time",
    )
    matches = max_covering_interval(
        segments.selectExpr("machine", "reset_time AS time"), intervals, ["machine"]
    )
    matches = matches.toDF("machine", "reset_time", "should_be")
    return segments.join(matches, ["machine", "reset_time"], "left").selectExpr(
        *segments.columns, "should_be"
    )


def misbooked_segments(classified: DataFrame) -> DataFrame:
    """Return the segments to remove, each with a human-readable audit message."""
    audit_columns = ("segment_id", "batch_id", "in_feed_seg", "verdict")
    details = ", ".join(f"concat('{column}=', {column})" for column in audit_columns)
    message = (
        f"concat_ws(':', concat(coalesce(machine, '?'), '_SEGMENT_REMOVED'), {details})"
    )
    return classified.where(f"verdict <> '{LEGITIMATE_VERDICT}'").selectExpr(
        "*", f"{message} AS txt"
    )


def _join_tracker(batches: DataFrame, tracker: DataFrame) -> DataFrame:
    """Inner join batches to the tracker on `run_key`, keeping both sets of counters."""
    keyed_batches = batches.selectExpr(
        "batch_id",
        f"{normalize_machine_name()} AS machine",
        "product_date",
        f"{run_key(machine=normalize_machine_name())} AS run_key",
        "end_time_cip",
        "in_feed_mc AS batch_infeed",
        "out_feed_mc AS batch_outfeed",
    )
    readings = tracker.selectExpr(
        "run_key", "in_feed_mc AS tracker_infeed", "out_feed_mc AS tracker_outfeed"
    )
    return keyed_batches.join(readings, "run_key")


def counter_inflation(
    batches: DataFrame,
    tracker: DataFrame,
    segments: DataFrame,
    as_of: datetime,
    days: int,
    tolerance: int,
) -> DataFrame:
    """Return recent batches with infeed outside `tolerance` of the tracker's, and all with a power-cut segment."""
    segment_totals = segments.groupBy("batch_id").agg(
        *to_columns(
            "sum(in_feed_seg) AS segment_infeed",
            f"sum(in_feed_seg) FILTER (WHERE {IS_POWERCUT}) AS powercut_infeed",
            f"count_if({IS_POWERCUT}) > 0 AS has_powercut",
        )
    )
    flagged = materialize(
        _join_tracker(batches, tracker)
        .selectExpr(
            "*",
            "batch_infeed - tracker_infeed AS inflation",
            f"({within_last_days(days, as_of)} AND abs(inflation) > {tolerance}) IS TRUE AS large_gap",
        )
        .join(segment_totals, "batch_id", "left")
        .where("large_gap OR has_powercut")
    )
    # listagg collects all of a batch's segments in one task, so compute it only for flagged batches.
    kinds_expr = "listagg(ended_by, ',') WITHIN GROUP (ORDER BY segment_no, segment_id) AS segment_kinds"
    kinds = (
        segments.join(flagged, "batch_id", "left_semi")
        .groupBy("batch_id")
        .agg(*to_columns(kinds_expr))
    )
    return flagged.join(kinds, "batch_id", "left").selectExpr(
        "batch_id",
        "machine",
        "product_date",
        "batch_infeed",
        "tracker_infeed",
        "inflation",
        "large_gap",
        *zero_fill_exprs("segment_infeed", "powercut_infeed"),
        "segment_kinds",
    )


def reconcile_counters(
    batches: DataFrame, tracker: DataFrame, segments: DataFrame
) -> DataFrame:
    """Compare each batch's infeed with the sum of its tracker reading and its segments."""
    segment_totals = segments.groupBy("batch_id").agg(
        *to_columns(*sum_exprs("in_feed_seg"))
    )
    return (
        _join_tracker(batches, tracker)
        .join(segment_totals, "batch_id", "left")
        .selectExpr(
            "batch_id",
            "machine",
            "product_date",
            "batch_infeed",
            "tracker_infeed + coalesce(in_feed_seg, 0) AS expected_infeed",
            "batch_infeed - expected_infeed AS delta",
        )
    )


def mark_removed(segments: DataFrame, removals: DataFrame) -> DataFrame:
    """Add a `removed` flag. Segments are never reassigned to another batch or renumbered."""
    joined = segments.join(
        removals.selectExpr("segment_id", "verdict"), "segment_id", "left"
    )
    return joined.selectExpr("* EXCEPT (verdict)", "verdict IS NOT NULL AS removed")


def repaired_counters(
    batches: DataFrame,
    tracker: DataFrame,
    marked_segments: DataFrame,
    cleaned_only: bool = False,
) -> DataFrame:
    """Return old and new counters for batches with a tracker row, recomputed as tracker plus remaining segments.

    `cleaned_only` skips batches not yet cleaned (CIP), whose counters the controller may still overwrite.
    """
    segment_totals = marked_segments.groupBy("batch_id").agg(
        *to_columns(
            "count_if(removed) AS removed_segments",
            "sum(in_feed_seg) FILTER (WHERE NOT removed) AS in_feed_seg",
            "sum(out_feed_seg) FILTER (WHERE NOT removed) AS out_feed_seg",
        )
    )
    return (
        _join_tracker(batches, tracker)
        .where("end_time_cip IS NOT NULL" if cleaned_only else "true")
        .join(segment_totals, "batch_id", "left")
        .selectExpr(
            "batch_id",
            "run_key",
            *zero_fill_exprs("removed_segments"),
            "batch_infeed AS old_in_feed",
            "tracker_infeed + coalesce(in_feed_seg, 0) AS new_in_feed",
            "batch_outfeed AS old_out_feed",
            "tracker_outfeed + coalesce(out_feed_seg, 0) AS new_out_feed",
        )
    )
