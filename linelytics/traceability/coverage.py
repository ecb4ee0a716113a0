"""Reconciliation of recorded reels against warehouse receipts."""

from pyspark.sql import DataFrame

from linelytics.config import Plant
from linelytics.functions.machines import in_groups
from linelytics.functions.sql import to_columns, sum_exprs, zero_fill_exprs
from linelytics.reports.runs import RECEIVED_BRIKS_EXPR

REEL_TOTAL_COLUMNS = ("reel_count", "unknown_reels", "declared_briks")


def reconcile_reels(
    batches: DataFrame, ranges: DataFrame, transactions: DataFrame, plant: Plant
) -> DataFrame:
    """Compare supplier-declared and received brik counts for each run of a traced machine.

    `batches` and `transactions` are staged tables, and `ranges` is the output of `compute_reel_pallet_ranges`.
    """
    reel_totals = ranges.groupBy("batch_id").agg(
        *to_columns(
            "count(*) AS reel_count",
            "count_if(supplier_barcode IS NULL) AS unknown_reels",
            "sum(end_count - start_count) AS declared_briks",
        )
    )
    run_totals = (
        batches.where(in_groups(plant.traced_groups))
        .join(reel_totals, "batch_id", "left")
        .groupBy("run_key", "machine", "product_date")
        .agg(
            *to_columns(
                "count(*) AS batch_count",
                *sum_exprs("out_feed_mc", *REEL_TOTAL_COLUMNS),
            )
        )
        .selectExpr(
            f"* EXCEPT ({', '.join(REEL_TOTAL_COLUMNS)})",
            *zero_fill_exprs(*REEL_TOTAL_COLUMNS),
        )
    )
    received_totals = transactions.groupBy("run_key").agg(
        *to_columns(f"{RECEIVED_BRIKS_EXPR} AS received_briks")
    )
    return run_totals.join(received_totals, "run_key", "left").selectExpr(
        "*",
        "declared_briks - received_briks AS gap_briks",
        """CASE WHEN received_briks IS NULL THEN 'NOT RECEIVED'
                WHEN reel_count = 0 THEN 'NO REELS'
                WHEN gap_briks < 0 THEN 'SHORT'
                WHEN unknown_reels > 0 THEN 'UNKNOWN REEL'
                ELSE 'COVERED' END AS coverage""",
    )
