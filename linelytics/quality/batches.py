"""Batch quality checks: missing counters, delayed cleaning, spurious breakdowns and pipeline mismatches."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linelytics.config import Plant
from linelytics.events.updates import with_normalized_machine_names
from linelytics.functions.clock import HOUR, clock_hours, clock_minutes, window_start
from linelytics.functions.machines import in_groups, machine_group
from linelytics.functions.sql import to_columns, literal


def within_last_days(days: int, as_of: datetime) -> str:
    """Return a SQL predicate matching batches from the last `days` days, including the `as_of` date."""
    return f"product_date > {literal(as_of.date() - timedelta(days))}"


def missing_counters(batches_df: DataFrame, since: date) -> DataFrame:
    """Return ended batches with a null infeed or outfeed counter. Zero does not count as missing."""
    missing_df = batches_df.where(
        f"end_time >= {literal(since)} AND (in_feed_mc IS NULL OR out_feed_mc IS NULL)"
    )
    time_columns = ("start_time", "end_time", "end_time_cip")
    counter_columns = ("in_feed_mc", "out_feed_mc", "in_feed_de_mc", "sampling_waste")
    return with_normalized_machine_names(
        missing_df.selectExpr("batch_id", "machine", *time_columns, *counter_columns)
    )


def cip_lag(
    batches_df: DataFrame, as_of: datetime, days: int, plant: Plant
) -> DataFrame:
    """Compute the minutes between batch end and final cleaning (CIP) for recent batches."""
    cleaned_df = batches_df.where(
        f"{within_last_days(days, as_of)} AND end_time IS NOT NULL AND end_time_cip IS NOT NULL"
    )
    gap_expr = f"{clock_minutes('end_time', 'end_time_cip')} AS gap_minutes"
    lag_df = cleaned_df.selectExpr(
        "batch_id", "machine", "product_date", "end_time", "end_time_cip", gap_expr
    )
    return with_normalized_machine_names(lag_df).where(in_groups(plant.cip_groups))


def stale_open_batches(
    batches_df: DataFrame, as_of: datetime, hours: int, plant: Plant
) -> DataFrame:
    """Return batches that ended more than `hours` hours before `as_of` and have no final cleaning."""
    stale_df = batches_df.where(
        f"end_time_cip IS NULL AND end_time < {literal(as_of - timedelta(hours=hours))}"
    )
    age_expr = f"{clock_hours('end_time', literal(as_of))} AS hours_open"
    with_age_df = stale_df.selectExpr("batch_id", "machine", "end_time", age_expr)
    return with_normalized_machine_names(with_age_df).where(in_groups(plant.cip_groups))


def phantom_breakdowns(
    breakdowns_df: DataFrame, batches_df: DataFrame, as_of: Column, days: int
) -> DataFrame:
    """Return recent spurious breakdowns, which are idle time recorded before their batch started."""
    batch_intervals_df = batches_df.selectExpr(
        "batch_id", "start_time AS batch_start", "end_time AS batch_end"
    )
    return (
        breakdowns_df.where(F.expr(f"log_time + INTERVAL {days} DAYS") >= as_of)
        .join(batch_intervals_df, "batch_id")
        .where("batch_start IS NULL OR start_time < batch_start")
        .selectExpr(
            "open_seq",
            "machine",
            "batch_id",
            "* EXCEPT (open_seq, machine, batch_id, log_time)",
        )
    )


def shadow_diff(
    candidate_df: DataFrame,
    current_df: DataFrame,
    headers_df: DataFrame,
    window_hours: int,
) -> DataFrame:
    """Compare two pipelines' batch tables per machine group and creation-time window.

    A group is `ready` for cutover when all compared batches in the window match.
    """
    comparison_exprs = {
        "start_diffs": "unix_seconds(start_time)",
        "end_diffs": "unix_seconds(end_time)",
        "counter_diffs": "struct(in_feed_mc, out_feed_mc)",
        "splice_diffs": "splicing_count",
    }
    struct_expr = (
        "struct("
        + ", ".join(f"{expr} AS {name}" for name, expr in comparison_exprs.items())
        + ")"
    )
    joined_df = (
        candidate_df.selectExpr("batch_id", f"{struct_expr} AS candidate")
        .join(
            current_df.selectExpr("batch_id", f"{struct_expr} AS current"), "batch_id"
        )
        .join(headers_df, "batch_id")
    )
    window_expr = f"{window_start('created_at', window_hours * HOUR)} AS window_start"
    return joined_df.groupBy(
        *to_columns(f"{machine_group()} AS machine_group", window_expr)
    ).agg(
        *to_columns(
            "count(*) AS batch_count",
            "count_if(candidate <=> current) AS matching",
            *(
                f"count_if(candidate.{name} IS DISTINCT FROM current.{name}) AS {name}"
                for name in comparison_exprs
            ),
            "every(candidate <=> current) AS ready",
        )
    )
