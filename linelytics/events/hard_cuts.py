"""Detect abrupt power cuts where the controller never logged step 0.

No event rule catches these. They appear only as a gap in the log followed by a lower infeed counter.
"""

from pyspark.sql import DataFrame

from linelytics.events import ownership, segments
from linelytics.events.replay import Replay
from linelytics.events.updates import build_machine_sequencer, deduplicate_with_lag
from linelytics.functions.clock import clock_seconds
from linelytics.functions.sql import to_columns
from linelytics.operators.rows import lookup, union_by_name
from linelytics.session import materialize


def hard_cut_outages(log_df: DataFrame, replay: Replay) -> DataFrame:
    """Return the output of `find_unlogged_cuts`, with each batch's counters corrected for the lost counts."""
    cuts_df = materialize(find_unlogged_cuts(log_df, replay))
    corrected_df = _compute_corrected_counters(cuts_df, replay)
    return lookup(cuts_df, corrected_df, ["batch_id"]).select(
        *cuts_df.columns, "corrected_in_feed", "corrected_out_feed"
    )


def compute_counter_losses(log_df: DataFrame, replay: Replay) -> DataFrame:
    """Return all outfeed counter losses of running batches as segments, including those the plant does not log.

    A cut that leaves the counter at exactly zero is also a reset, and is counted only once.
    """
    cuts_df = find_unlogged_cuts(log_df, replay).selectExpr(
        "seq",
        "machine",
        "batch_id",
        "end_time AS reset_time",
        "lost_outfeed AS out_feed_seg",
    )
    resets_df = segments.find_unlogged_resets(replay.owned, replay.plant)
    return union_by_name(
        replay.feed_segments,
        resets_df,
        cuts_df.join(resets_df, ["batch_id", "seq"], "left_anti"),
    )


def find_unlogged_cuts(log_df: DataFrame, replay: Replay) -> DataFrame:
    """Return power cuts in running batches whose counter loss is not recorded in any feed segment."""
    sequencer = build_machine_sequencer(log_df)
    readings_df = log_df.selectExpr(
        "machine",
        "ts",
        "seq",
        "step",
        "infeed",
        "struct(ts, seq, step, infeed, outfeed) AS state",
    )
    has_gap = f"{clock_seconds('prev_state.ts', 'ts')} > {replay.plant.silence_seconds}"
    is_hard_cut = f"{has_gap} AND step <> 0 AND prev_state.step <> 0 AND infeed < prev_state.infeed"
    pre_cut_df = (
        deduplicate_with_lag(readings_df, sequencer, ["state"])
        .where(is_hard_cut)
        .selectExpr("machine", "prev_state.*", "ts AS resumed_at", "seq AS resumed_seq")
    )
    assigned_df = ownership.with_batch_ids(
        pre_cut_df, replay.batches, replay.by_machine
    ).where("running_id IS NOT NULL")
    outages_df = assigned_df.selectExpr(
        "resumed_seq AS seq",
        "machine",
        "running_id AS batch_id",
        "ts AS start_time",
        "resumed_at AS end_time",
        f"{clock_seconds('ts', 'resumed_at')} AS duration_seconds",
        "infeed AS lost_infeed",
        "outfeed AS lost_outfeed",
    )
    replay.keep("owned", "feed_segments")
    logged_losses_df = replay.feed_segments.selectExpr(
        "batch_id", "in_feed_seg AS lost_infeed"
    )
    return outages_df.join(
        logged_losses_df, ["batch_id", "lost_infeed"], "left_anti"
    ).select(*outages_df.columns)


def _compute_corrected_counters(outages_df: DataFrame, replay: Replay) -> DataFrame:
    losses_df = outages_df.groupBy("batch_id").agg(
        *to_columns("sum(lost_infeed) AS lost_in", "sum(lost_outfeed) AS lost_out")
    )
    segment_totals_df = segments.sum_segments_by_batch(replay.feed_segments)
    batches_df = replay.batches.join(losses_df, "batch_id").join(
        segment_totals_df, "batch_id", "left"
    )
    return segments.with_corrected_counters(batches_df).selectExpr(
        "batch_id",
        "in_feed_mc + lost_in AS corrected_in_feed",
        "out_feed_mc + coalesce(lost_out, 0) AS corrected_out_feed",
    )
