"""The tracker's waste and efficiency ratios, and the full tracker board for dashboards."""

from datetime import datetime

from pyspark.sql import DataFrame

from linelytics.config import Plant
from linelytics.events.replay import Replay
from linelytics.functions.clock import clock_minutes, day_label
from linelytics.functions.kpis import efficiency, lost_briks, filler_downtime, ratio
from linelytics.functions.sql import to_columns, literal
from linelytics.operators.rows import lookup
from linelytics.operators.sequences import lag_value
from linelytics.session import materialize
from linelytics.tracker.runs import (
    RUN_KEY_COLUMNS,
    TRACKER_COLUMNS,
    last_sample_value,
    build_merged_samples,
    aggregate_tracker_rows,
)

RATIO_COLUMNS = (
    "waste_tba_pct",
    "efficiency_outfeed",
    "efficiency_scanned",
    "efficiency_lost_downtime",
)


def build_tracker_with_ratios(replay: Replay, writes: DataFrame) -> DataFrame:
    """Build the tracker with `TRACKER_COLUMNS` and `RATIO_COLUMNS`.

    Ratios fall back to the scan total when the outfeed is zero. Live samples update a ratio whenever
    it can be computed. After that, each run end that sets the row's end time recomputes the
    efficiencies from the final outfeed and the scan total as of that time.
    """
    samples, run_sequencer = build_merged_samples(replay, writes)
    samples = materialize(
        run_sequencer.backwards().scan(
            samples, next_sample=lag_value("struct(last_end)")
        )
    )
    tracker_rows = materialize(aggregate_tracker_rows(samples, replay.plant))
    run_ends = tracker_rows.selectExpr(
        *RUN_KEY_COLUMNS, "end_stamp", "start_time AS run_start"
    )
    outfeed_efficiency_at_end = efficiency(
        "out_feed_mc", clock_minutes("start_time", "end_stamp.time"), replay.plant
    )
    return tracker_rows.join(
        _get_latest_ratios(lookup(samples, run_ends, RUN_KEY_COLUMNS), replay.plant),
        "run_key",
    ).selectExpr(
        *TRACKER_COLUMNS,
        "waste_tba_pct",
        f"""CASE WHEN end_stamp IS NOT NULL AND out_feed_mc > 0 THEN {outfeed_efficiency_at_end}
                 WHEN stamped IS NOT NULL THEN stamped.scans
                 ELSE sampled_outfeed END AS efficiency_outfeed""",
        "IF(stamped IS NULL, sampled_scans, stamped.scans) AS efficiency_scanned",
        "efficiency_lost_downtime",
    )


def _get_latest_ratios(samples: DataFrame, plant: Plant) -> DataFrame:
    """Return each run's latest ratios from live samples, and the latest scan efficiency set by a run end."""
    # The last run end that updates the row while this sample's scan total is still current.
    run_end_expr = "IF(next_sample IS NULL OR end_stamp < next_sample.last_end, end_stamp, next_sample.last_end)"
    samples = samples.selectExpr(
        "*",
        "CASE WHEN out_feed_mc > 0 THEN out_feed_mc WHEN scanned_briks > 0 THEN scanned_briks END AS base",
        "run_duration_minutes AS minutes",
        "live AND minutes > 0 AS timed",
        f"IF(end_stamp IS NOT NULL, {run_end_expr}, NULL) AS stamp",
    )
    scan_efficiency_at_end = efficiency(
        "scanned_briks", clock_minutes("run_start", "stamp.time"), plant
    )
    # Output column -> (value expression, filter for the samples that update it).
    ratio_specs = {
        "waste_tba_pct": (
            ratio("in_feed_mc - out_feed_mc", "base"),
            "live AND base > 0 AND in_feed_mc > 0",
        ),
        "efficiency_lost_downtime": (
            ratio(lost_briks("total_downtime_seconds", plant), "base"),
            "live AND base > 0",
        ),
        "sampled_outfeed": (
            efficiency("base", "minutes", plant),
            "timed AND base > 0 AND out_feed_mc >= 0",
        ),
        "sampled_scans": (
            efficiency("scanned_briks", "minutes", plant),
            "timed AND scanned_briks > 0",
        ),
        "stamped": (
            f"struct({scan_efficiency_at_end} AS scans)",
            "stamp.at > at AND scanned_briks > 0",
        ),
    }
    agg_exprs = (
        f"{last_sample_value(value, condition)} AS {name}"
        for name, (value, condition) in ratio_specs.items()
    )
    return samples.groupBy("run_key").agg(*to_columns(*agg_exprs))


def tracker_board(tracker: DataFrame, as_of: datetime, plant: Plant) -> DataFrame:
    """Extend `build_tracker_with_ratios` output with downtime in minutes and briks, split by cause, and a date label."""
    return tracker.selectExpr(
        "*",
        "total_downtime_seconds / 60 AS total_downtime_minutes",
        f"{lost_briks('total_downtime_seconds', plant)} AS downtime_lost_briks",
        "de_downtime_seconds / 60 AS de_downtime_minutes",
        f"{filler_downtime('total_downtime_seconds', 'de_downtime_seconds')} AS tba_actual_downtime_seconds",
        "tba_actual_downtime_seconds / 60 AS tba_actual_downtime_minutes",
        f"{day_label('product_date', literal(as_of.date()), 'yyyy-MM-dd')} AS date_status",
    )
