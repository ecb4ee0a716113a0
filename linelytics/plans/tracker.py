"""Jobs that build the live run tracker or update the stored tracker.

Jobs that merge into a stored table reread it from the source on every run, and write their
corrections and the merged table to `output_dir`.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from linelytics.config import PLANT, REPORTING_TIME, Plant
from linelytics.events.replay import Replay
from linelytics.functions.kpis import filler_waste, operator_waste
from linelytics.functions.machines import normalize_machine_name
from linelytics.reports import groups
from linelytics.session import materialize
from linelytics.sources.layouts import monthly_partition
from linelytics.sources.records import CorrectedSource
from linelytics.sources.source import Source
from linelytics.sources.store import Store
from linelytics.tracker import ratios, runs, samples, scans, stored


def tracker_samples(
    spark: SparkSession, source_dir: str, *, plant: Plant = PLANT
) -> DataFrame:
    """Return a snapshot of the latest batch's counters, scans and downtime at each splice pulse.

    The tracker samples machines at these points, so use the snapshots to trace any of its values.
    """
    source = Source(spark, source_dir)
    return samples.tracker_samples(
        Replay.of_source(source, plant), source.read("batch_writes")
    )


def run_tracker(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    plant: Plant = PLANT,
) -> DataFrame:
    """Compute live metrics per machine and day, and upsert them into `run_tracker` by run key.

    Does not depend on warehouse data, so results are available hours before the production runs mart.
    Zero counters are ignored, and counters stop updating once the run has ended.
    """
    source = Source(spark, source_dir)
    tracker_df = runs.build_tracker_from_replay(
        Replay.of_source(source, plant), source.read("batch_writes")
    )
    return (
        Store(spark, output_dir)
        .table("run_tracker", monthly_partition("product_date"))
        .upsert(tracker_df, ["run_key"])
    )


def tracker_board(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: datetime = REPORTING_TIME,
    plant: Plant = PLANT,
) -> DataFrame:
    """Return the full live tracker for dashboards, with metrics, ratios and downtime by cause."""
    source = Source(spark, source_dir)
    tracker_df = ratios.build_tracker_with_ratios(
        Replay.of_source(source, plant), source.read("batch_writes")
    )
    return ratios.tracker_board(tracker_df, as_of, plant)


def tracker_efficiency(
    spark: SparkSession, source_dir: str, *, plant: Plant = PLANT
) -> DataFrame:
    """Return the tracker's waste and efficiency ratios, falling back to scans when the outfeed is zero."""
    return tracker_board(spark, source_dir, plant=plant).selectExpr(
        "run_key", *ratios.RATIO_COLUMNS
    )


def group_run_summary(
    spark: SparkSession, source_dir: str, *, plant: Plant = PLANT
) -> DataFrame:
    """Compute daily totals and losses per machine group from the machine log.

    Registers a temp view of the same name, which also includes lost briks by cause and `last_updated`.
    """
    source = Source(spark, source_dir)
    replay = Replay.of_source(
        source, plant, groups=plant.pooled_groups + plant.itemised_groups
    )
    replay.keep("owned", "stop_events", "breakdowns", "stall_events")
    tracker_df = runs.build_tracker_from_replay(replay, source.read("batch_writes"))
    summary_df = groups.group_run_summary(
        tracker_df, replay.batches, replay.feed_segments, replay.breakdowns, plant
    )
    summary_df.createOrReplaceTempView("group_run_summary")
    return summary_df.drop("last_updated", *groups.LOST_BRIKS)


def tracker_refresh(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    day: date = date(2026, 7, 13),
    as_of: datetime = REPORTING_TIME,
) -> DataFrame:
    """Recompute one day of `tracker_records` from each machine's latest batch, including closed rows.

    Run this after correcting batches manually, since closed rows are not otherwise recomputed.
    """
    corrected_source = CorrectedSource(spark, source_dir, output_dir)
    tracker_df = corrected_source.read("tracker_records")
    batches_df = corrected_source.read("batch_records")
    merged_df = materialize(stored.refresh_tracker(tracker_df, batches_df, day, as_of))
    corrected_source.save_updates("tracker_records", merged_df.where("refreshed"))
    return merged_df.selectExpr(
        "run_key",
        "start_time",
        "end_time",
        "end_time_cip",
        f"{stored.STORED_RUN_MINUTES} AS run_duration_minutes",
        "in_feed_mc",
        "out_feed_mc",
        "scanned_briks",
        f"{filler_waste()} AS waste_tba",
        f"{operator_waste()} AS waste_op",
        "last_updated",
        "refreshed",
    )


def late_scan_updates(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    plant: Plant = PLANT,
) -> DataFrame:
    """Apply late-arriving operator scan totals to `tracker_records`, including closed runs.

    Reels are often scanned after the last splice, when there is no later sample to capture the total.
    """
    corrected_source = CorrectedSource(spark, source_dir, output_dir)
    tracker_df = corrected_source.read("tracker_records")
    scan_changes_df = scans.get_scan_changes(
        corrected_source.read("batch_writes"), corrected_source.read("batch_records")
    )
    merged_df = materialize(scans.apply_late_scans(tracker_df, scan_changes_df, plant))
    corrected_source.save_updates("tracker_records", merged_df.where("updated"))
    return merged_df.selectExpr(
        "run_key", *scans.SCAN_METRIC_COLUMNS, "last_updated", "updated"
    )


def scan_backfill(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    plant: Plant = PLANT,
) -> DataFrame:
    """Correct `tracker_records` rows whose scan total does not match their latest batch.

    Backfills scans that `late_scan_updates` missed and returns only the corrected rows.
    """
    corrected_source = CorrectedSource(spark, source_dir, output_dir)
    tracker_df = corrected_source.read("tracker_records")
    corrections_df = materialize(
        scans.compute_scan_corrections(
            tracker_df, corrected_source.read("batch_records"), plant
        )
    )
    corrected_source.save_updates("tracker_records", corrections_df)
    return corrections_df


def live_counter_sync(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = REPORTING_TIME,
    plant: Plant = PLANT,
) -> DataFrame:
    """Merge each live-counter machine's current counters into its latest open row in `batch_records`.

    Without this sync, a batch has no counters until it ends.
    """
    corrected_source = CorrectedSource(spark, source_dir, output_dir)
    batches_df = corrected_source.read("batch_records").select(
        "batch_id", "machine", "end_time", "in_feed_mc", "out_feed_mc"
    )
    merged_df = stored.sync_live_counters(
        batches_df, corrected_source.read("machine_state"), as_of, plant
    )
    corrected_source.save_updates("batch_records", merged_df.where("synced"))
    return merged_df.selectExpr(
        "batch_id",
        f"{normalize_machine_name()} AS machine",
        "in_feed_mc",
        "out_feed_mc",
        "synced",
    )
