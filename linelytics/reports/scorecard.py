"""Weekly KPIs against their targets, and volumes per product."""

from pyspark.sql import DataFrame

from linelytics.config import Plant
from linelytics.functions.clock import week_start
from linelytics.functions.kpis import efficiency, filler_downtime, ratio
from linelytics.functions.machines import machine_group
from linelytics.functions.sql import to_columns, literal, sum_exprs, zero_fill_exprs

WEEK_START_EXPR = f"{week_start('product_date')} AS week_start"
MACHINE_GROUP_EXPR = f"{machine_group()} AS machine_group"


def weekly_scorecard(runs: DataFrame, plant: Plant) -> DataFrame:
    """Compute weekly efficiency and waste of finished `production_runs` for each machine and each group."""
    measures = zero_fill_exprs(
        "fg_briks_amount", "run_duration_minutes", "waste_tba", "waste_op", "waste_de"
    )
    finished_runs = runs.where("end_time IS NOT NULL").selectExpr(
        WEEK_START_EXPR, MACHINE_GROUP_EXPR, "machine", *measures
    )
    group_keys = ["week_start", "machine_group"]
    weekly_totals = finished_runs.groupingSets(
        [[*group_keys, "machine"], group_keys], *group_keys, "machine"
    ).agg(
        *to_columns(
            "count(*) AS run_count",
            *sum_exprs("fg_briks_amount"),
            "sum(run_duration_minutes) AS run_minutes",
            "sum(waste_tba + waste_op + waste_de) AS waste_briks",
        )
    )
    return weekly_totals.selectExpr(
        "week_start",
        "IF(machine IS NULL, 'GROUP', 'MACHINE') AS unit_kind",
        "coalesce(machine, machine_group) AS unit",
        "* EXCEPT (week_start, machine)",
        f"{ratio('fg_briks_amount', 'run_minutes / 60')} AS briks_per_hour",
        f"{efficiency('fg_briks_amount', 'run_minutes', plant)} AS efficiency",
        f"coalesce({ratio('waste_briks', 'fg_briks_amount')}, 0) AS waste_pct",
        f"efficiency >= {literal(plant.efficiency_target)} AS efficiency_met",
        f"waste_pct <= {literal(plant.waste_target)} AS waste_met",
    )


def yield_variance(runs: DataFrame, plant: Plant) -> DataFrame:
    """Compare each group's weekly yield (finished goods per brik of material issued) with the expected yield.

    Material issued is the operators' scan total, which unlike the machine counters is not affected
    by resets. The warehouse reports per machine and day, so yield is measured at that grain: a day
    counts once, and only when it has finished goods and all its started batches are ended and
    scanned. `unmeasured_days` counts the machine days that could not be measured.
    """
    is_complete = (
        "end_time IS NOT NULL AND scanned_briks > 0 AND fg_briks_amount IS NOT NULL"
    )
    daily_aggs = to_columns(
        *sum_exprs("scanned_briks"),
        "max(fg_briks_amount) AS fg_briks_amount",
        f"every(({is_complete}) IS TRUE) AS measured",
    )
    daily_totals = (
        runs.where("start_time IS NOT NULL")
        .groupBy(*to_columns(WEEK_START_EXPR, MACHINE_GROUP_EXPR, "run_key"))
        .agg(*daily_aggs)
    )
    weekly_totals = daily_totals.groupBy("week_start", "machine_group").agg(
        *to_columns(
            "count_if(measured) AS measured_days",
            "count_if(NOT measured) AS unmeasured_days",
            "sum(scanned_briks) FILTER (WHERE measured) AS scanned_briks",
            "sum(fg_briks_amount) FILTER (WHERE measured) AS fg_briks_amount",
        )
    )
    return _with_yield_variance(weekly_totals, "scanned_briks", plant)


def preparation_yield(
    runs: DataFrame, preparations: DataFrame, plant: Plant
) -> DataFrame:
    """Compare each group's weekly finished goods per brik of product prepared with the expected yield.

    Machines share a preparation, so yield is measured per group and day. A day counts when it has
    preparation entries, every entry is positive, and all its started batches have ended and have
    finished goods. `unmeasured_days` counts the group's remaining production days.
    """
    finished_expr = (
        "every(end_time IS NOT NULL AND fg_briks_amount IS NOT NULL) AS finished"
    )
    started_runs = runs.where("start_time IS NOT NULL")
    machine_days = started_runs.groupBy(
        *to_columns(MACHINE_GROUP_EXPR, "product_date", "run_key")
    ).agg(*to_columns("max(fg_briks_amount) AS fg_briks_amount", finished_expr))
    produced = machine_days.groupBy("machine_group", "product_date").agg(
        *to_columns(*sum_exprs("fg_briks_amount"), "every(finished) AS finished")
    )
    prepared = preparations.groupBy(
        *to_columns("upper(trim(machine_group)) AS machine_group", "product_date")
    ).agg(
        *to_columns(
            *sum_exprs("prepared_briks"),
            "every((prepared_briks > 0) IS TRUE) AS entered",
        )
    )
    daily_totals = produced.join(prepared, ["machine_group", "product_date"], "left")
    is_measured = "(finished AND entered) IS TRUE"
    weekly_totals = daily_totals.groupBy(
        *to_columns(WEEK_START_EXPR, "machine_group")
    ).agg(
        *to_columns(
            f"count_if({is_measured}) AS measured_days",
            f"count_if(NOT {is_measured}) AS unmeasured_days",
            f"sum(prepared_briks) FILTER (WHERE {is_measured}) AS prepared_briks",
            f"sum(fg_briks_amount) FILTER (WHERE {is_measured}) AS fg_briks_amount",
        )
    )
    return _with_yield_variance(weekly_totals, "prepared_briks", plant)


def _with_yield_variance(
    weekly_totals: DataFrame, input_column: str, plant: Plant
) -> DataFrame:
    return weekly_totals.selectExpr(
        "*",
        f"{ratio('fg_briks_amount', input_column)} AS actual_yield",
        f"{literal(plant.yield_target)} AS expected_yield",
        "actual_yield - expected_yield AS yield_variance",
        "yield_variance >= 0 AS yield_met",
    )


def top_downtime_machines(batches: DataFrame, top_n: int) -> DataFrame:
    """Return each week's `top_n` machines by total downtime in the staged `batches`."""
    weekly_totals = batches.groupBy(*to_columns(WEEK_START_EXPR, "machine")).agg(
        *to_columns(
            "count(*) AS run_count",
            *sum_exprs(
                "downtime_count", "total_downtime_seconds", "total_de_downtime_seconds"
            ),
            f"sum({filler_downtime('total_downtime_seconds', 'total_de_downtime_seconds')}) AS own_downtime_seconds",
        )
    )
    rank_expr = "row_number() OVER (PARTITION BY week_start ORDER BY total_downtime_seconds DESC, machine) AS downtime_rank"
    return weekly_totals.selectExpr(
        "week_start", rank_expr, "* EXCEPT (week_start)"
    ).where(f"downtime_rank <= {top_n}")


def product_volumes(runs: DataFrame) -> DataFrame:
    """Sum scanned, infeed, outfeed and finished goods counts per product, to show which stage lost briks."""
    volume_exprs = sum_exprs(
        "scanned_briks", "in_feed_mc", "out_feed_mc", "fg_briks_amount"
    )
    return runs.groupBy("product_id").agg(
        *to_columns("count(*) AS run_count", *volume_exprs)
    )
