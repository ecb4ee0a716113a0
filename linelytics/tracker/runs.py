"""Aggregate the output of `tracker_samples` into tracker rows.

The first sample of a started batch inserts a row. Later samples keep updating its duration, scans
and downtime. They update its counters only with positive readings, and only while the row is *live*
(not yet ended). Every column is therefore the latest value from some subset of samples and closing
events, so the row can be computed in one aggregation instead of a chain of upserts.
"""

from pyspark.sql import DataFrame

from linelytics.config import Plant
from linelytics.events.replay import Replay
from linelytics.functions.clock import clock_minutes
from linelytics.functions.kpis import filler_waste, operator_waste
from linelytics.functions.machines import in_groups
from linelytics.functions.sql import to_columns, value_if
from linelytics.operators.rows import latest_per_key, merge
from linelytics.operators.sequences import Sequencer, running_max, lowest
from linelytics.tracker.samples import METRIC_COLUMNS, build_samples_with_closings

TRACKER_COLUMNS = (
    "run_key",
    "machine",
    "product_date",
    "product_id",
    "start_time",
    "end_time",
    "end_time_cip",
    "run_duration_minutes",
    "in_feed_mc",
    "out_feed_mc",
    "waste_tba",
    "scanned_briks",
    "waste_op",
    "downtime_count",
    "total_downtime_seconds",
    "de_downtime_count",
    "de_downtime_seconds",
    "last_updated",
)
RUN_KEY_COLUMNS = ("machine", "product_date", "run_key")


def build_tracker_from_replay(
    replay: Replay, writes: DataFrame, scans: DataFrame | None = None
) -> DataFrame:
    """Build the tracker table. Scan totals in `writes` apply at the next sample, while `scans` apply immediately."""
    samples, _ = build_merged_samples(replay, writes)
    tracker_rows = aggregate_tracker_rows(samples, replay.plant)
    return (
        tracker_rows if scans is None else _apply_scan_updates(tracker_rows, scans)
    ).selectExpr(*TRACKER_COLUMNS)


def build_merged_samples(
    replay: Replay, writes: DataFrame
) -> tuple[DataFrame, Sequencer]:
    """Return the samples from each row's insert onward, with `inserts` and `live` flags, and a per-run sequencer."""
    samples, run_sequencer = replay.by_machine.within("product_date").narrow(
        build_samples_with_closings(replay, writes)
    )
    annotated_samples = run_sequencer.scan(
        samples,
        inserted=lowest(
            value_if(
                "start_time IS NOT NULL", "struct(at, next_end.closing.at AS ends_at)"
            )
        ),
        sampled_as_ended=running_max("end_time IS NOT NULL").before,
    )
    merged_samples = annotated_samples.where("inserted IS NOT NULL").selectExpr(
        "* EXCEPT (inserted, sampled_as_ended)",
        "at = inserted.at AS inserts",
        "sampled_as_ended IS NOT TRUE AND (at < inserted.ends_at) IS NOT FALSE AS live",
    )
    return merged_samples, run_sequencer


def last_sample_value(value: str, condition: str) -> str:
    """Return a SQL aggregate for `value` on the last sample that matches `condition`, even if the value is null."""
    return f"max_by({value}, at) FILTER (WHERE {condition})"


def aggregate_tracker_rows(merged_samples: DataFrame, plant: Plant) -> DataFrame:
    """Aggregate the output of `build_merged_samples` into one row of `TRACKER_COLUMNS` per run.

    Also adds `end_stamp`, the last run end that set the row's end time, and the times at which a
    sample last updated the scan total (`sampled_at`) and the operator waste (`counted_at`).
    """
    runs = merged_samples.groupBy(*RUN_KEY_COLUMNS).agg(
        *to_columns(
            "min(struct(at, product_id, start_time, next_end, final_end)) FILTER (WHERE inserts) AS opening",
            "min(struct(at, end_time AS time, next_cleaning)) FILTER (WHERE end_time IS NOT NULL) AS seen_ended",
            "min(struct(at, end_time_cip AS time, last_end)) FILTER (WHERE end_time_cip IS NOT NULL) AS seen_cleaned",
            f"max(struct(at, run_duration_minutes, struct({', '.join(METRIC_COLUMNS)}) AS figures)) AS latest",
            f"{last_sample_value('in_feed_mc', 'inserts OR live AND in_feed_mc > 0')} AS in_feed_mc",
            f"{last_sample_value('out_feed_mc', 'inserts OR live AND out_feed_mc > 0')} AS out_feed_mc",
            f"{last_sample_value(filler_waste(), f'live AND {filler_waste()} IS NOT NULL')} AS waste_tba",
            f"{last_sample_value(operator_waste(), 'live AND in_feed_mc > 0')} AS waste_op",
            "max(ts) FILTER (WHERE live AND in_feed_mc > 0) AS counted_at",
        )
    )
    # On CIP machines, every run end updates the row until it is cleaned. On others, only the first does.
    last_run_end_expr = f"""CASE WHEN {in_groups(plant.cip_groups)}
                                THEN IF(cleaning IS NULL, opening.final_end, cleaning.last_end)
                            WHEN (opening.next_end.closing.at <= seen_ended.at) IS NOT FALSE
                                THEN opening.next_end.closing END"""
    runs_with_closings = runs.selectExpr(
        "*",
        "least(opening.next_end.next_cleaning, seen_ended.next_cleaning, seen_cleaned) AS cleaning",
        f"{last_run_end_expr} AS last_run_end",
        "IF(last_run_end.at > opening.at, last_run_end, NULL) AS end_stamp",
    )
    duration_at_end_expr = clock_minutes("opening.start_time", "end_stamp.time")
    return runs_with_closings.selectExpr(
        "*",
        "opening.product_id",
        "opening.start_time",
        "coalesce(end_stamp.time, seen_ended.time) AS end_time",
        "cleaning.time AS end_time_cip",
        f"IF(end_stamp.at > latest.at, {duration_at_end_expr}, latest.run_duration_minutes) AS run_duration_minutes",
        "latest.figures.*",
        "greatest(latest.at.ts, end_stamp.at.ts, cleaning.at.ts) AS last_updated",
    ).selectExpr(
        *TRACKER_COLUMNS, "end_stamp", "latest.at.ts AS sampled_at", "counted_at"
    )


def _apply_scan_updates(tracker_rows: DataFrame, scans: DataFrame) -> DataFrame:
    """Merge `get_scan_changes` output into the tracker rows without waiting for the next sample.

    A sample always overwrites the scan total, so only a run's latest scan can affect the result.
    """
    update_exprs = {
        "scanned_briks": "IF(change.ts > sampled_at, change.scanned_briks, scanned_briks)",
        "waste_op": "IF(change.ts > counted_at, change.scanned_briks - in_feed_mc, waste_op)",
        "last_updated": "greatest(change.ts, last_updated)",
    }
    return merge(
        tracker_rows,
        latest_per_key(scans, ["run_key"], ["ts", "write_no"]),
        ["run_key"],
        update_exprs,
    ).drop("merged")
