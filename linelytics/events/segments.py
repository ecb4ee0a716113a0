"""Recover counter values lost to resets and power cuts, and use them to correct batch counters."""

from pyspark.sql import DataFrame

from linelytics.config import Plant
from linelytics.functions.machines import COUNTER_RESET, STEP_CHANGED, in_groups
from linelytics.functions.sql import to_columns, sum_exprs
from linelytics.operators.rows import earliest_per_key, union_by_name
from linelytics.operators.sequences import Sequencer, lag_value, running_sum


def _filter_cip_resets(enriched_updates: DataFrame, plant: Plant) -> DataFrame:
    return enriched_updates.where(f"{COUNTER_RESET} AND {in_groups(plant.cip_groups)}")


def reset_segments(enriched_updates: DataFrame, plant: Plant) -> DataFrame:
    """Return the counter values just before each infeed reset to zero during a running batch on a CIP machine."""
    return _resets_to_segments(_filter_cip_resets(enriched_updates, plant))


def find_unlogged_resets(enriched_updates: DataFrame, plant: Plant) -> DataFrame:
    """Return the equivalent of `reset_segments` for non-CIP machines, which do not record segments."""
    return _resets_to_segments(
        enriched_updates.where(f"{COUNTER_RESET} AND NOT {in_groups(plant.cip_groups)}")
    )


def _resets_to_segments(resets: DataFrame) -> DataFrame:
    return resets.where("running_id IS NOT NULL").selectExpr(
        "seq",
        "machine",
        "running_id AS batch_id",
        "prev_infeed AS in_feed_seg",
        "prev_outfeed AS out_feed_seg",
        "ts AS reset_time",
    )


def wrong_batch_resets(enriched_updates: DataFrame, plant: Plant) -> DataFrame:
    """Return the resets that would be misattributed if assigned to the uncleaned batch instead of the running one."""
    return (
        _filter_cip_resets(enriched_updates, plant)
        .where("uncleaned_id IS NOT NULL AND running_id IS DISTINCT FROM uncleaned_id")
        .selectExpr(
            "seq",
            "machine",
            "ts AS reset_time",
            "prev_infeed AS in_feed_seg",
            "running_id",
            "uncleaned_id",
        )
    )


def build_counter_snapshot_actions(
    enriched_updates: DataFrame, breakdowns: DataFrame, plant: Plant
) -> DataFrame:
    """Build the actions that save, clear or commit a batch's counter snapshot, one row per update and `phase`.

    Leaving production saves the counters for the running batch, in `stashes`. A reset clears that
    snapshot, and a transition to any step other than 0, 7 or 8 clears the uncleaned batch's. A
    power-down that opens a breakdown commits the snapshot, which exists if and only if the batch's
    previous action was a save.
    """
    leaves_production = "prev_step = 11 AND step IN (7, 8) AND prev_infeed > 0"
    clears_snapshot = f"{STEP_CHANGED} AND step NOT IN (0, 7, 8)"
    actions = enriched_updates.where(in_groups(plant.cip_groups)).selectExpr(
        "machine",
        "ts",
        "seq",
        f"""stack(3,
            1, IF({COUNTER_RESET}, running_id, NULL), NULL,
            2, IF({leaves_production}, running_id, NULL), struct(prev_infeed, prev_outfeed),
            3, IF({clears_snapshot}, uncleaned_id, NULL), NULL) AS (phase, batch_id, stashes)""",
    )
    commits = breakdowns.selectExpr(
        "machine",
        "opened_at AS ts",
        "open_seq AS seq",
        "4 AS phase",
        "cut_batch_id AS batch_id",
    )
    return union_by_name(actions, commits).where("batch_id IS NOT NULL")


def powercut_segments(
    enriched_updates: DataFrame,
    breakdowns: DataFrame,
    batch_sequencer: Sequencer,
    plant: Plant,
) -> DataFrame:
    """Return the committed snapshots: counter values lost to a power cut before a drop to zero could be logged."""
    lagged_actions = batch_sequencer.then("phase").scan(
        build_counter_snapshot_actions(enriched_updates, breakdowns, plant),
        stash=lag_value("stashes"),
    )
    return lagged_actions.where("phase = 4 AND stash IS NOT NULL").selectExpr(
        "seq",
        "machine",
        "batch_id",
        "stash.prev_infeed AS in_feed_seg",
        "stash.prev_outfeed AS out_feed_seg",
        "ts AS reset_time",
    )


def feed_segments(
    resets: DataFrame, powercuts: DataFrame, batch_sequencer: Sequencer
) -> DataFrame:
    """Union and number reset and power-cut segments. A loss can appear in both, so each batch is deduplicated by infeed value."""
    candidates = union_by_name(
        resets.selectExpr("*", "'BREAKDOWN' AS ended_by"),
        powercuts.selectExpr("*", "'POWERCUT' AS ended_by"),
    ).withColumnRenamed("reset_time", "ts")
    deduplicated = earliest_per_key(
        candidates, ["machine", "batch_id", "in_feed_seg"], ["ts", "seq", "ended_by"]
    )
    return batch_sequencer.scan(deduplicated, place=running_sum("1")).selectExpr(
        "batch_id",
        "int(place) AS segment_no",
        "machine",
        "seq",
        "in_feed_seg",
        "out_feed_seg",
        "ts AS reset_time",
        "ended_by",
    )


def sum_segments_by_batch(segments: DataFrame) -> DataFrame:
    """Sum the lost infeed and outfeed counts for each batch that has segments."""
    return segments.groupBy("batch_id").agg(
        *to_columns(*sum_exprs("in_feed_seg", "out_feed_seg"))
    )


def with_corrected_counters(batches: DataFrame) -> DataFrame:
    """Add each batch's totals from `sum_segments_by_batch` to its final raw counter readings.

    The correction always starts from the raw reading, so updating a batch's end never double-counts a loss.
    """
    return batches.selectExpr(
        "*",
        "raw_infeed + coalesce(in_feed_seg, 0) AS in_feed_mc",
        "raw_outfeed + coalesce(out_feed_seg, 0) AS out_feed_mc",
        "raw_infeed_de AS in_feed_de_mc",
        "raw_outfeed - raw_infeed_de AS sampling_waste",
    )
