"""Output and filling time within a shift, computed directly from the machine log."""

from pyspark.sql import DataFrame

from linelytics.config import Plant
from linelytics.events.updates import deduplicate_with_lag
from linelytics.functions.clock import HOUR, MINUTE, window_index
from linelytics.functions.kpis import efficiency
from linelytics.functions.sql import to_columns
from linelytics.operators.sequences import Sequencer

WINDOW_SECONDS = 2 * HOUR


def two_hour_performance(
    updates: DataFrame, sequencer: Sequencer, plant: Plant
) -> DataFrame:
    """Compute briks, filling minutes and efficiency per machine and two-hour tumbling window.

    A filling interval runs from an update at step 11 until the machine's next update. Its duration is split
    at window boundaries, while all its briks are attributed to the window in which the counter was read.
    """
    lagged = deduplicate_with_lag(
        updates.selectExpr("machine", "ts", "seq", "step", "outfeed"),
        sequencer,
        ("ts", "step", "outfeed"),
    )
    intervals = lagged.selectExpr(
        "machine",
        "ts",
        "IF(prev_step = 11, prev_ts, ts) AS since",
        "IF(prev_step = 11, greatest(outfeed - prev_outfeed, 0), 0) AS briks",
    )
    first_window = window_index("since", WINDOW_SECONDS)
    last_window = window_index("ts", WINDOW_SECONDS)
    window_micros = f"{WINDOW_SECONDS * 1_000_000}L"
    overlap_micros = f"least(unix_micros(ts), (number + 1) * {window_micros}) - greatest(unix_micros(since), number * {window_micros})"
    windows = (
        intervals.selectExpr(
            "*", f"explode(sequence({first_window}, {last_window})) AS number"
        )
        .groupBy("machine", "number")
        .agg(
            *to_columns(
                f"sum(IF(number = {last_window}, briks, 0)) AS briks",
                f"sum({overlap_micros}) / 60e6 AS fill_minutes",
            )
        )
    )
    return windows.selectExpr(
        "machine",
        f"timestamp_seconds(number * {WINDOW_SECONDS}) AS window_start",
        "briks",
        "fill_minutes",
        f"{efficiency('briks', str(WINDOW_SECONDS // MINUTE), plant)} AS efficiency",
    )


def shift_hour_profile(windows: DataFrame, plant: Plant) -> DataFrame:
    """Average the `two_hour_performance` windows that have filling time, by machine and hour of the shift."""
    avg_exprs = (
        f"avg({column}) AS avg_{column}"
        for column in ("briks", "fill_minutes", "efficiency")
    )
    return (
        windows.where("fill_minutes > 0")
        .groupBy(
            *to_columns(
                "machine", f"hour(window_start) % {plant.shift_hours} AS shift_hour"
            )
        )
        .agg(*to_columns("count(*) AS window_count", *avg_exprs))
    )
