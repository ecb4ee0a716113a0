"""Detect paper and strip splices from short pulses, using a cooldown to filter out contact bounce."""

from pyspark.sql import DataFrame

from linelytics.config import Plant
from linelytics.events.strips import IS_STRIP_LIFECYCLE_EVENT, with_latest_strip
from linelytics.functions.machines import PRODUCING, in_groups, rises
from linelytics.functions.sql import to_columns
from linelytics.operators.cooldown import cooldown, throttle
from linelytics.operators.rows import union_by_name
from linelytics.operators.sequences import Sequencer, lag_value, running_sum


def paper_splices(
    enriched_updates: DataFrame, batch_sequencer: Sequencer, plant: Plant
) -> DataFrame:
    """Return reel changes during production, with the outfeed counter at each reel boundary."""
    batch_id_expr = f"IF({in_groups(plant.cip_groups)}, uncleaned_id, unended_id)"
    pulses = (
        enriched_updates.where(f"{rises('end_roll')} AND {PRODUCING}")
        .selectExpr("machine", f"{batch_id_expr} AS batch_id", "ts", "seq", "outfeed")
        .where("batch_id IS NOT NULL")
    )
    outfeed_expr = "max(outfeed) FILTER (WHERE accepted) AS counter_outfeed"
    return _debounce_and_number_splices(
        pulses, batch_sequencer, "batch_id", plant, outfeed_expr
    )


def reel_boundaries(
    splices: DataFrame, counter_losses: DataFrame, batch_sequencer: Sequencer
) -> DataFrame:
    """Return one row per reel ended by a paper splice, with the briks measured between its boundaries.

    Boundaries are corrected for the batch's `counter_losses`: the cumulative outfeed lost before a
    splice is added to its reading. A batch's first reel is assumed to start at zero and is flagged
    with `start_assumed`. The length is null if the count decreased or a loss within the reel is unknown.
    """
    loss_events = counter_losses.selectExpr(
        "machine",
        "batch_id",
        "reset_time AS ts",
        "seq",
        "out_feed_seg",
        "0 AS splice_no",
    )
    timeline, batch_sequencer = batch_sequencer.narrow(
        union_by_name(splices.withColumnRenamed("splice_time", "ts"), loss_events)
    )
    with_cumulative_losses = batch_sequencer.then("splice_no").scan(
        timeline,
        lost=running_sum("coalesce(out_feed_seg, 0)"),
        unknown=running_sum("int(splice_no = 0 AND out_feed_seg IS NULL)"),
    )
    boundaries = with_cumulative_losses.where("splice_no > 0").selectExpr(
        "*", "counter_outfeed + lost AS end_outfeed"
    )
    is_measurable = (
        "end_outfeed >= start_outfeed AND unknown = coalesce(earlier_unknown, 0)"
    )
    return batch_sequencer.scan(
        boundaries,
        earlier=lag_value("end_outfeed"),
        earlier_unknown=lag_value("unknown"),
    ).selectExpr(
        "batch_id",
        "splice_no AS reel_seq",
        "machine",
        "ts AS splice_time",
        "IF(splice_no = 1, 0, earlier) AS start_outfeed",
        "end_outfeed",
        f"IF({is_measurable}, end_outfeed - start_outfeed, NULL) AS measured_briks",
        "splice_no = 1 AS start_assumed",
    )


def strip_splices(
    lagged_updates: DataFrame,
    strip_headers: DataFrame,
    sequencer: Sequencer,
    plant: Plant,
) -> DataFrame:
    """Return strip splices during production, assigned to the latest strip run while it is active."""
    is_pulse = f"{rises('strip_splice')} AND {PRODUCING}"
    strip_events = lagged_updates.where(
        f"{is_pulse} OR {IS_STRIP_LIFECYCLE_EVENT}"
    ).selectExpr("machine", "ts", "seq", "step")
    pulses = with_latest_strip(strip_events, strip_headers, sequencer).where(
        f"{PRODUCING} AND strip_started AND NOT strip_ended"
    )
    pulses, strip_sequencer = sequencer.within("strip_id").narrow(
        pulses.selectExpr("machine", "strip_id", "ts", "seq")
    )
    return _debounce_and_number_splices(pulses, strip_sequencer, "strip_id", plant)


def _debounce_and_number_splices(
    pulses: DataFrame, sequencer: Sequencer, id_col: str, plant: Plant, *extra_aggs: str
) -> DataFrame:
    """Return one numbered row per accepted pulse. Suppressed pulses only advance its `slot_time`."""
    numbered_pulses = sequencer.scan(
        cooldown(pulses, sequencer, plant.splice_cooldown_seconds),
        splices=running_sum("int(accepted)"),
    )
    return numbered_pulses.groupBy(
        *to_columns(id_col, "int(splices) AS splice_no", "machine", "anchor_seq AS seq")
    ).agg(*to_columns("min(ts) AS splice_time", "max(ts) AS slot_time", *extra_aggs))


def inroll_snapshots(
    enriched_updates: DataFrame, batch_sequencer: Sequencer, plant: Plant
) -> DataFrame:
    """Snapshot the counters at each in-roll pulse, at any step, using a cooldown shared with end-roll pulses.

    If both signals rise on the same update, the in-roll pulse takes precedence, so the update is a single candidate.
    """
    pulses = enriched_updates.where(
        f"({rises('in_roll')} OR {rises('end_roll')}) AND unended_id IS NOT NULL"
    ).selectExpr(
        "seq",
        "machine",
        "unended_id AS batch_id",
        "ts",
        "infeed AS in_feed_mc",
        "outfeed AS out_feed_mc",
        f"{rises('in_roll')} AS is_in_roll",
    )
    return (
        throttle(pulses, batch_sequencer, plant.splice_cooldown_seconds)
        .where("is_in_roll")
        .drop("is_in_roll")
    )
