"""Jobs that validate the stored counters against their segments and the tracker, and repair them.

Repair jobs persist their corrections in `output_dir` and can run against the same directory in any
order. The checks, like the marts, apply those corrections when that directory is passed as `corrected_by`.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from linelytics.config import PLANT, REPORTING_TIME, Plant
from linelytics.functions.sql import to_columns, is_in, zero_fill_exprs
from linelytics.quality import counters, recovery, repairs
from linelytics.quality.batches import within_last_days
from linelytics.reports.runs import production_runs
from linelytics.session import materialize
from linelytics.sources.records import CorrectedSource, open_source
from linelytics.sources.source import Source
from linelytics.warehouse.staging import Staging

COUNTER_TABLES = ("batch_records", "tracker_records", "segment_records")
VERDICT_DAYS = 30
INFLATION_DAYS = 14
RECONCILIATION_DAYS = 5
INFLATION_TOLERANCE = 1000


def _classify_source_segments(source: Source, as_of: datetime, days: int) -> DataFrame:
    batches_df = source.read("batch_records")
    classified_df = counters.classify_segments(
        source.read("segment_records"), batches_df, as_of, days
    )
    return counters.with_expected_batch(materialize(classified_df), batches_df)


def segment_verdicts(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: datetime = REPORTING_TIME,
    days: int = VERDICT_DAYS,
    corrected_by: str | None = None,
    with_log_time: bool = False,
) -> DataFrame:
    """Check whether each stored feed segment falls within its batch, and identify its expected batch.

    A segment outside its batch inflates that batch's counters; `counter_repair` corrects this.
    """
    source = open_source(spark, source_dir, corrected_by)
    verdicts_df = _classify_source_segments(source, as_of, days)
    log_times_df = source.read("segment_records").select("segment_id", "log_time")
    return (
        verdicts_df.join(log_times_df, "segment_id") if with_log_time else verdicts_df
    )


def counter_inflation(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: datetime = REPORTING_TIME,
    days: int = INFLATION_DAYS,
    tolerance: int = INFLATION_TOLERANCE,
    corrected_by: str | None = None,
) -> DataFrame:
    """Find stored batches whose infeed differs from the tracker's beyond `tolerance`, or with a power-cut segment.

    Review these batches before running a repair.
    """
    source = open_source(spark, source_dir, corrected_by)
    return counters.counter_inflation(
        *map(source.read, COUNTER_TABLES), as_of, days, tolerance
    )


def counter_reconciliation(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: datetime = REPORTING_TIME,
    days: int = RECONCILIATION_DAYS,
    corrected_by: str | None = None,
) -> DataFrame:
    """Reconcile each recent stored batch's infeed with the tracker's raw reading plus the batch's segments.

    The two are recorded independently, so a `delta` far from zero means that one of them is wrong.
    """
    source = open_source(spark, source_dir, corrected_by)
    return counters.reconcile_counters(*map(source.read, COUNTER_TABLES)).where(
        within_last_days(days, as_of)
    )


def segment_cleanup(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = REPORTING_TIME,
    days: int = VERDICT_DAYS,
    segment_ids: tuple[int, ...] = (),
) -> DataFrame:
    """Remove segments that fall outside their batch from `segment_records`, logging each in `segment_removals`.

    If `segment_ids` is given, those are removed instead. Returns every source segment with a `removed` flag.
    """
    source = CorrectedSource(spark, source_dir, output_dir)
    removals_df = repairs.plan_removals(source, as_of, days, segment_ids)
    source.save_removals(removals_df)
    flagged_df = counters.mark_removed(
        source.uncorrected("segment_records"), removals_df
    )
    return flagged_df.selectExpr(
        "segment_id", "batch_id", "segment_no", "in_feed_seg", "out_feed_seg", "removed"
    )


def counter_repair(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = REPORTING_TIME,
    days: int = VERDICT_DAYS,
    segment_ids: tuple[int, ...] = (),
    batch_ids: tuple[int, ...] = (),
    cleaned_only: bool = False,
    preview: bool = False,
) -> DataFrame:
    """Perform `segment_cleanup` and correct the inflated counters in `batch_records` in a single commit.

    Includes batches that had a segment removed by an earlier cleanup. If `batch_ids` is given, those are
    repaired instead. Returns their old and new counters. With `preview`, nothing is written.
    """
    source = CorrectedSource(spark, source_dir, output_dir)
    removals_df = repairs.plan_removals(source, as_of, days, segment_ids)
    repairs_df = repairs.plan_repairs(source, removals_df, batch_ids, cleaned_only)
    if not preview:
        repairs.apply_repairs(source, removals_df, repairs_df)
    return repairs_df


def wiped_counter_recovery(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    preview: bool = False,
) -> DataFrame:
    """Find ended batches with wiped counters, distinguish controller faults from overwrites, and restore the values.

    Restored values are merged into `batch_records`, and `counter_recoveries` gets one row per restored batch
    with the old values, new values and writer. With `preview`, nothing is written.
    """
    source = CorrectedSource(spark, source_dir, output_dir)
    diagnosed_df = materialize(
        recovery.diagnose_wiped_batches(
            *map(source.read, ("batch_records", "batch_writes"))
        )
    )
    if not preview:
        restored_df = recovery.recovery_log(diagnosed_df)
        with source.store.transaction():
            source.save_updates("batch_records", restored_df)
            source.store.table("counter_recoveries").upsert(restored_df, ["batch_id"])
    return diagnosed_df.drop(*recovery.OLD_COUNTER_COLUMNS)


def repair_and_report(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    as_of: datetime = REPORTING_TIME,
    days: int = VERDICT_DAYS,
    segment_ids: tuple[int, ...] = (),
    batch_ids: tuple[int, ...] = (),
    plant: Plant = PLANT,
) -> DataFrame:
    """Perform `counter_repair`, then run the three checks and build the run mart from the corrected tables.

    All outputs are written in one commit: the checks under their job names and the mart as `production_runs`.
    Returns each batch's corrected metrics and its delta from the tracker before and after the repair.
    """
    source = CorrectedSource(spark, source_dir, output_dir)
    removals_df = repairs.plan_removals(source, as_of, days, segment_ids)
    with source.store.transaction():
        removals_df = repairs.apply_repairs(
            source, removals_df, repairs.plan_repairs(source, removals_df, batch_ids)
        )
        corrected_dfs = [source.read(table) for table in COUNTER_TABLES]
        staging = Staging(source, plant)
        after_df = counters.reconcile_counters(*corrected_dfs)
        source.store.write_all(
            segment_verdicts=_classify_source_segments(source, as_of, days),
            counter_inflation=counters.counter_inflation(
                *corrected_dfs, as_of, INFLATION_DAYS, INFLATION_TOLERANCE
            ),
            counter_reconciliation=after_df.where(
                within_last_days(RECONCILIATION_DAYS, as_of)
            ),
            production_runs=production_runs(
                staging.batches, staging.transactions, staging.resends, plant
            ),
        )
    before_df = counters.reconcile_counters(*map(source.uncorrected, COUNTER_TABLES))
    removal_counts_df = removals_df.groupBy("batch_id").agg(
        *to_columns("count(*) AS removed_segments", "any(repaired) AS repaired")
    )
    return (
        source.store.read("production_runs")
        .join(removal_counts_df, "batch_id", "left")
        .join(
            before_df.selectExpr(
                "batch_id", "delta AS delta_before", "true AS tracked"
            ),
            "batch_id",
            "left",
        )
        .join(
            after_df.selectExpr("batch_id", "expected_infeed", "delta AS delta_after"),
            "batch_id",
            "left",
        )
        .selectExpr(
            "batch_id",
            "run_key",
            "machine",
            "product_date",
            f"(repaired OR (tracked AND {is_in('batch_id', batch_ids)})) IS TRUE AS repaired",
            *zero_fill_exprs("removed_segments"),
            "in_feed_mc",
            "out_feed_mc",
            "expected_infeed",
            "delta_before",
            "delta_after",
            *(
                "waste_tba",
                "waste_op",
                "fg_briks_amount",
                "waste_de",
                "efficiency",
                "loss_efficiency",
                "tba_target",
            ),
        )
    )
