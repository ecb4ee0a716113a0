"""Production run data mart: finished goods (FG), waste and efficiency per batch."""

from datetime import datetime

from pyspark.sql import DataFrame

from linelytics.config import Plant
from linelytics.events.updates import get_current_state, filter_valid_rows
from linelytics.functions.clock import clock_minutes, day_label, week_label
from linelytics.functions.kpis import efficiency, lost_briks, filler_downtime, ratio
from linelytics.functions.machines import in_groups
from linelytics.functions.sql import to_columns, literal
from linelytics.operators.rows import lookup, union_by_name

# Extracts the date and group letter from a run key.
GROUP_DAY_EXPR = "left(run_key, 9)"
RECEIVED_BRIKS_EXPR = "try_cast(try_sum(total_briks_amount) AS bigint)"


def production_runs(
    batches: DataFrame, transactions: DataFrame, resends: DataFrame, plant: Plant
) -> DataFrame:
    """Join the staged batches with the warehouse receipts for their run, net of resends.

    Stock movements are aggregated by run key before the join. The warehouse does not distinguish between
    a day's batches, so batches that share a run key each get its full amounts, and a resend counts against
    the day it was sent.
    """
    movements = union_by_name(
        transactions.selectExpr(
            "run_key", "total_briks_amount", "plan_production_date"
        ),
        resends.selectExpr("resend_run_key AS run_key", "resend_briks_amount"),
        # Include runs without stock movements so they still get the plan date of their group and day.
        batches.selectExpr("run_key"),
    )
    run_totals = movements.groupBy("run_key").agg(
        *to_columns(
            f"{RECEIVED_BRIKS_EXPR} AS transaction_briks",
            "try_cast(try_sum(resend_briks_amount) AS bigint) AS resend_briks",
            "min(plan_production_date) AS planned",
        )
    )
    plan_date = (
        f"min(planned) OVER (PARTITION BY {GROUP_DAY_EXPR}) AS plan_production_date"
    )
    joined = lookup(batches, run_totals.selectExpr("*", plan_date), ["run_key"], "left")
    allowed_waste = f"out_feed_mc * {literal(plant.filler_waste_target)}"
    return joined.selectExpr(
        "batch_id",
        "run_key",
        "machine",
        "product_date",
        "plan_production_date",
        "product_id",
        "start_time",
        "end_time",
        "end_time_cip",
        f"{clock_minutes('start_time', 'end_time')} AS run_duration_minutes",
        "in_feed_mc",
        "out_feed_mc",
        "waste_tba",
        "scanned_briks",
        "scanned_briks - in_feed_mc AS waste_op",
        "transaction_briks",
        "resend_briks",
        "transaction_briks - coalesce(resend_briks, 0) AS fg_briks_amount",
        "out_feed_mc - fg_briks_amount AS waste_de",
        f"{efficiency('fg_briks_amount', 'run_duration_minutes', plant)} AS efficiency",
        f"{ratio(lost_briks('total_downtime_seconds', plant), 'out_feed_mc')} AS loss_efficiency",
        f"IF({in_groups(plant.filler_waste_groups)}, {allowed_waste}, NULL) AS tba_target",
        "downtime_count",
        "total_downtime_seconds",
        "de_downtime_count",
        "total_de_downtime_seconds",
        f"{filler_downtime('total_downtime_seconds', 'total_de_downtime_seconds')} AS tba_actual_downtime_seconds",
    )


def live_runs(
    runs: DataFrame, state: DataFrame, as_of: datetime, plant: Plant
) -> DataFrame:
    """Return `production_runs` with open runs updated from their machine's counters at `as_of`."""
    counters = get_current_state(
        filter_valid_rows(
            state.selectExpr("machine", "ts", "seq", "infeed", "outfeed")
        ),
        as_of,
    )
    live_minutes = clock_minutes("start_time", literal(as_of))
    # Maps each output column to its (ended run, open run) expressions.
    metric_exprs = {
        "in_feed_mc": ("in_feed_mc", "infeed"),
        "out_feed_mc": ("out_feed_mc", "outfeed"),
        "waste_tba": ("waste_tba", f"infeed + {plant.open_batch_waste} - outfeed"),
        "waste_op": ("waste_op", "scanned_briks - infeed"),
        "waste_de": ("waste_de", "outfeed - fg_briks_amount"),
        "live_duration_minutes": ("run_duration_minutes", live_minutes),
        "efficiency_live": ("efficiency", efficiency("outfeed", live_minutes, plant)),
    }
    key_columns = ("batch_id", "run_key", "machine", "product_date")
    updated_runs = lookup(runs, counters, ["machine"], "left").selectExpr(
        *key_columns,
        "fg_briks_amount",
        "total_downtime_seconds / 60 AS downtime_minutes",
        *(
            f"IF(end_time IS NULL, {live}, {ended}) AS {name}"
            for name, (ended, live) in metric_exprs.items()
        ),
    )
    return updated_runs.selectExpr(
        *key_columns,
        "in_feed_mc",
        "out_feed_mc",
        "waste_tba",
        "waste_op",
        "waste_de",
        "fg_briks_amount",
        "live_duration_minutes",
        "efficiency_live",
        "downtime_minutes",
        f"{ratio('waste_tba + waste_op + waste_de', 'fg_briks_amount')} AS waste_pct",
        *loss_ratios("live_duration_minutes", "downtime_minutes", plant),
        *date_labels(as_of),
    )


def loss_ratios(run_minutes: str, downtime_minutes: str, plant: Plant) -> list[str]:
    """Return SQL expressions for waste per outfeed brik, availability loss and performance loss."""
    return [
        f"{ratio('waste_tba', 'out_feed_mc')} AS waste_tba_pct",
        f"{ratio('waste_op', 'out_feed_mc')} AS waste_op_pct",
        f"{ratio(downtime_minutes, run_minutes)} AS availability_loss",
        f"1 - {efficiency('out_feed_mc', f'{run_minutes} - {downtime_minutes}', plant)} AS performance_loss",
    ]


def date_labels(as_of: datetime) -> list[str]:
    """Return SQL expressions for week and day labels that let a dashboard filter on the current period."""
    return [
        f"{week_label('product_date', as_of)} AS week_label",
        f"{day_label('product_date', literal(as_of.date()), 'yyyy/MM/dd')} AS date_status",
    ]
