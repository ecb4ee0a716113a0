"""Daily KPIs per machine group. Ratios are computed from sums, never by averaging per-run ratios."""

from datetime import datetime

from pyspark.sql import DataFrame

from linelytics.config import Plant
from linelytics.functions.clock import day_label
from linelytics.functions.kpis import efficiency, lost_briks, filler_downtime, ratio
from linelytics.functions.machines import in_groups, machine_group
from linelytics.functions.sql import to_columns, sum_exprs
from linelytics.operators.rows import union_by_name
from linelytics.reports.runs import date_labels, loss_ratios

# A product ID containing digit-dot-digit marks a later loop of the day, which shares the first loop's run key.
IS_FIRST_LOOP = "product_id NOT RLIKE '[0-9][.][0-9]'"
# Maps each lost-briks column in the management summary to the downtime column it is derived from.
LOST_BRIKS = {
    "downtime_lost_briks": "total_downtime_seconds",
    "big_downtime_lost_briks": "big_downtime_seconds",
    "de_downtime_lost_briks": "de_downtime_seconds",
}


def group_daily_kpis(runs: DataFrame, as_of: datetime, plant: Plant) -> DataFrame:
    """Aggregate finished `production_runs` by group and day.

    Reported finished goods and line waste include first loops only, to avoid double counting a day's
    warehouse total. The ratios use the sums over all runs.
    """
    volume_columns = (
        "downtime_count",
        "de_downtime_count",
        "in_feed_mc",
        "out_feed_mc",
        "scanned_briks",
    )
    daily_totals = (
        runs.where("end_time IS NOT NULL")
        .groupBy(*to_columns(f"{machine_group()} AS machine_group", "product_date"))
        .agg(
            *to_columns(
                "count(*) AS run_count",
                *sum_exprs(*volume_columns, "waste_tba", "waste_op"),
                f"sum(IF({IS_FIRST_LOOP}, fg_briks_amount, 0)) AS fg_briks_amount",
                f"sum(IF({IS_FIRST_LOOP}, waste_de, 0)) AS waste_de",
                "sum(fg_briks_amount) AS all_fg",
                "sum(waste_de) AS all_waste_de",
                "sum(run_duration_minutes) AS total_run_minutes",
                "sum(total_downtime_seconds) / 60 AS total_downtime_minutes",
                "sum(total_de_downtime_seconds) / 60 AS de_downtime_minutes",
                "sum(tba_actual_downtime_seconds) / 60 AS tba_actual_downtime_minutes",
            )
        )
    )
    return daily_totals.selectExpr(
        "machine_group",
        "product_date",
        *date_labels(as_of),
        "run_count",
        *volume_columns,
        "fg_briks_amount",
        "waste_tba",
        "waste_op",
        "waste_de",
        "total_run_minutes",
        "total_downtime_minutes",
        "de_downtime_minutes",
        "tba_actual_downtime_minutes",
        f"{efficiency('all_fg', 'total_run_minutes', plant)} AS efficiency",
        f"{ratio('waste_tba + waste_op + all_waste_de', 'all_fg')} AS waste_pct",
        *loss_ratios("total_run_minutes", "total_downtime_minutes", plant),
    )


def group_run_summary(
    tracker: DataFrame,
    batches: DataFrame,
    segments: DataFrame,
    breakdowns: DataFrame,
    plant: Plant,
) -> DataFrame:
    """Aggregate tracker rows by group and day, adding back reset segments and closed breakdowns."""
    adjustments = (
        union_by_name(
            segments.selectExpr("batch_id", "in_feed_seg", "out_feed_seg"),
            breakdowns.where("status = 'CLOSED'").selectExpr(
                "batch_id", "duration_seconds"
            ),
        )
        .join(batches, "batch_id")
        .groupBy("machine", "product_date")
        .agg(*to_columns(*sum_exprs("in_feed_seg", "out_feed_seg", "duration_seconds")))
    )
    group = f"""CASE WHEN {in_groups(plant.pooled_groups)} THEN concat('Group ', {machine_group()})
                     WHEN {in_groups(plant.itemised_groups)} THEN machine END AS machine_group"""
    segment_infeed = "coalesce(in_feed_seg, 0)"
    segment_outfeed = "coalesce(out_feed_seg, 0)"
    filler_downtime_expr = filler_downtime(
        "total_downtime_seconds", "de_downtime_seconds"
    )
    daily_totals = (
        tracker.join(adjustments, ["machine", "product_date"], "left")
        .groupBy(*to_columns(group, "product_date"))
        .agg(
            *to_columns(
                *sum_exprs("run_duration_minutes"),
                f"sum(in_feed_mc + {segment_infeed}) AS in_feed_mc",
                f"sum(out_feed_mc + {segment_outfeed}) AS out_feed_mc",
                f"sum(waste_tba + {segment_infeed} - {segment_outfeed}) AS waste_tba",
                *sum_exprs(
                    "scanned_briks",
                    "waste_op",
                    "downtime_count",
                    "total_downtime_seconds",
                ),
                "coalesce(sum(duration_seconds), 0) AS big_downtime_seconds",
                *sum_exprs("de_downtime_count", "de_downtime_seconds"),
                f"sum({filler_downtime_expr}) AS tba_actual_downtime_seconds",
                "max(last_updated) AS last_updated",
            )
        )
        .where("machine_group IS NOT NULL")
    )
    loss_columns = {
        "efficiency_lost_downtime": "total_downtime_seconds",
        "efficiency_lost_big_downtime": "big_downtime_seconds",
        "efficiency_lost_de": "de_downtime_seconds",
    }
    latest_day = "max(product_date) OVER (PARTITION BY machine_group)"
    return daily_totals.selectExpr(
        "*",
        *(
            f"{lost_briks(seconds, plant)} AS {name}"
            for name, seconds in LOST_BRIKS.items()
        ),
        f"{ratio('waste_tba', 'out_feed_mc')} AS waste_tba_pct",
        f"{efficiency('out_feed_mc', 'run_duration_minutes', plant)} AS efficiency_outfeed",
        f"{efficiency('scanned_briks', 'run_duration_minutes', plant)} AS efficiency_scanned",
        *(
            f"{ratio(lost_briks(seconds, plant), 'out_feed_mc')} AS {name}"
            for name, seconds in loss_columns.items()
        ),
        f"{day_label('product_date', latest_day, 'yyyy-MM-dd')} AS date_status",
    )
