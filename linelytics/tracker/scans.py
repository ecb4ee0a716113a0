"""Handling of operators' scan totals, which can arrive days after a run has closed."""

from pyspark.sql import DataFrame

from linelytics.config import Plant
from linelytics.functions.kpis import efficiency, operator_waste
from linelytics.functions.machines import normalize_machine_name, run_key
from linelytics.functions.sql import value_if
from linelytics.operators.rows import latest_per_key, merge
from linelytics.quality.writes import WRITE_ORDER, with_previous_write
from linelytics.tracker.stored import STORED_RUN_MINUTES, get_latest_batches

SCAN_METRIC_COLUMNS = ("scanned_briks", "waste_op", "efficiency_scanned")


def get_scan_changes(writes: DataFrame, batches: DataFrame) -> DataFrame:
    """Return the writes that change a batch's scan total to a non-zero value, with the batch's run key."""
    writes_with_previous = with_previous_write(writes, ["scanned_briks"])
    scan_changes = writes_with_previous.where(
        "scanned_briks NOT IN (0, coalesce(prev_scanned_briks, 0))"
    )
    run_keys = batches.selectExpr(
        "batch_id", f"{run_key(machine=normalize_machine_name())} AS run_key"
    ).where("run_key IS NOT NULL")
    return scan_changes.join(run_keys, "batch_id").selectExpr(
        "run_key", *WRITE_ORDER, "scanned_briks"
    )


def apply_late_scans(tracker: DataFrame, scans: DataFrame, plant: Plant) -> DataFrame:
    """Update each stored tracker row with its run's latest scan if that is newer, and flag it as `updated`."""
    merged = merge(
        tracker.selectExpr("*", f"{STORED_RUN_MINUTES} AS minutes"),
        latest_per_key(scans, ["run_key"], WRITE_ORDER),
        ["run_key"],
        {"scanned_briks": "change.scanned_briks", "last_updated": "change.ts"},
        update_if="last_updated IS NULL OR last_updated < change.ts",
        flag="updated",
    )
    return merged.selectExpr(
        "* EXCEPT (minutes)", *_scan_metric_exprs("minutes", plant)
    )


def compute_scan_corrections(
    tracker: DataFrame, batches: DataFrame, plant: Plant
) -> DataFrame:
    """Compute corrections for stored tracker rows whose latest batch has a different, positive scan total."""
    tracker_rows = tracker.selectExpr(
        "run_key",
        f"{normalize_machine_name()} AS machine",
        "product_date",
        "in_feed_mc",
        "scanned_briks AS old_scanned_briks",
        f"{STORED_RUN_MINUTES} AS minutes",
    )
    return (
        tracker_rows.join(
            get_latest_batches(batches, "scanned_briks"), ["machine", "product_date"]
        )
        .where("scanned_briks > 0 AND scanned_briks <> old_scanned_briks")
        .selectExpr(
            "run_key",
            "batch_id",
            "old_scanned_briks",
            "scanned_briks",
            *_scan_metric_exprs("minutes", plant),
        )
    )


def _scan_metric_exprs(minutes_expr: str, plant: Plant) -> tuple[str, str]:
    scan_efficiency_expr = value_if(
        f"scanned_briks > 0 AND {minutes_expr} > 0",
        efficiency("scanned_briks", minutes_expr, plant),
    )
    return (
        f"{operator_waste()} AS waste_op",
        f"{scan_efficiency_expr} AS efficiency_scanned",
    )
