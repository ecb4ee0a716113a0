"""Tracker samples: point-in-time snapshots of the latest batch at every splice pulse."""

from pyspark.sql import DataFrame

from linelytics.config import Plant
from linelytics.events.replay import Replay
from linelytics.events.updates import MIN_SEQ, EVENT_ORDER
from linelytics.functions.clock import clock_minutes, clock_seconds
from linelytics.functions.machines import (
    RUN_END,
    any_pulse,
    is_final_cleaning,
    in_groups,
    run_key,
)
from linelytics.functions.sql import value_if, zero_fill_exprs
from linelytics.operators.rows import union_by_name
from linelytics.operators.sequences import Sequencer, running_max, last, running_sum

METRIC_COLUMNS = (
    "scanned_briks",
    "downtime_count",
    "total_downtime_seconds",
    "de_downtime_count",
    "de_downtime_seconds",
)
SAMPLE_COLUMNS = (
    "seq",
    "ts",
    "batch_id",
    "run_key",
    "machine",
    "product_date",
    "product_id",
    "start_time",
    "end_time",
    "end_time_cip",
    "run_duration_minutes",
    "in_feed_mc",
    "out_feed_mc",
    *METRIC_COLUMNS,
)


def is_tracker_event(plant: Plant) -> str:
    """Return a SQL predicate for the updates that can change a tracker row: pulses, run ends and final cleanings."""
    return f"({any_pulse()} OR {RUN_END} OR {is_final_cleaning(plant)})"


def tracker_samples(replay: Replay, writes: DataFrame) -> DataFrame:
    """Build one row of `SAMPLE_COLUMNS` per pulse whose latest batch has a date, regardless of step or cooldown."""
    return _build_samples(_add_batch_timestamps(replay), replay, writes).selectExpr(
        *SAMPLE_COLUMNS
    )


def build_samples_with_closings(replay: Replay, writes: DataFrame) -> DataFrame:
    """Build the same samples as `tracker_samples`, each with its machine's closing events.

    A *closing event* is a run end or a final cleaning, stored as a struct of its position `at` and
    the `time` it would set on a tracker row. `last_end`, `next_end`, `final_end` and `next_cleaning`
    are relative to the sample. A cleaning also includes the preceding `last_end`, and `next_end` the
    following `next_cleaning`, so a run's end state can be derived from its samples alone.
    """
    return _build_samples(
        _add_closing_events(_add_batch_timestamps(replay), replay), replay, writes
    )


def _build_samples(events: DataFrame, replay: Replay, writes: DataFrame) -> DataFrame:
    samples = events.where("is_pulse AND product_date IS NOT NULL").selectExpr(
        "* EXCEPT (is_pulse, is_cleaning, is_end)",
        f"{run_key()} AS run_key",
        f"{clock_minutes('start_time', 'coalesce(end_time, ts)')} AS run_duration_minutes",
    )
    return _join_batch_metrics(samples, replay, writes)


def _add_batch_timestamps(replay: Replay) -> DataFrame:
    """Return pulses, run ends and cleanings with their latest batch's timestamps as of each event."""
    replay.keep("owned")
    is_cleaning = is_final_cleaning(replay.plant)
    events = replay.owned.where(
        f"{is_tracker_event(replay.plant)} AND latest_id IS NOT NULL"
    )
    joined = events.withColumnRenamed("latest_id", "batch_id").join(
        replay.batches.drop("machine"), "batch_id"
    )
    is_cleaned = "(end_time_cip IS NOT NULL AND (end_time_cip, cip_seq) <= (ts, seq))"
    is_awaiting_cip = f"{in_groups(replay.plant.cip_groups)} AND NOT {is_cleaned}"
    is_ended = (
        "first_end_time IS NOT NULL AND (first_end_time, first_end_seq) <= (ts, seq)"
    )
    return joined.selectExpr(
        "seq",
        "ts",
        "struct(ts, seq) AS at",
        "batch_id",
        "machine",
        "product_date",
        "product_id",
        "IF((start_time, start_seq) <= (ts, seq), start_time, NULL) AS start_time",
        f"IF({is_ended}, IF({is_awaiting_cip}, last_end_time, end_time), NULL) AS end_time",
        f"IF({is_cleaned}, end_time_cip, NULL) AS end_time_cip",
        "infeed AS in_feed_mc",
        "outfeed AS out_feed_mc",
        f"{any_pulse()} AS is_pulse",
        f"{RUN_END} AS is_end",
        f"{is_cleaning} AS is_cleaning",
    )


def _add_closing_events(events: DataFrame, replay: Replay) -> DataFrame:
    # Within one update the closing event applies before the sample, so lookaheads exclude the current row.
    run_end_expr = value_if("is_end", "struct(at, coalesce(end_time, ts) AS time)")
    cleaning_expr = value_if(
        "is_cleaning", "struct(at, coalesce(end_time_cip, ts) AS time, last_end)"
    )
    descending_sequencer = replay.by_machine.backwards()
    events = replay.by_machine.scan(events, last_end=last(run_end_expr))
    events = descending_sequencer.scan(
        events,
        final_end=running_max(run_end_expr).before,
        next_cleaning=last(cleaning_expr).before,
    )
    return descending_sequencer.scan(
        events,
        next_end=last(
            value_if("is_end", "struct(last_end AS closing, next_cleaning)")
        ).before,
    )


def _join_batch_metrics(
    samples: DataFrame, replay: Replay, writes: DataFrame
) -> DataFrame:
    """As-of join each sample to its batch's scans, stops and DE downtime episodes."""
    replay.keep("stop_events")
    scans = writes.selectExpr(
        "batch_id",
        "ts",
        f"{MIN_SEQ} AS seq",
        "write_no AS turn",
        "coalesce(scanned_briks, 0) AS scan_total",
    )
    stops = replay.stop_events.selectExpr(
        "batch_id", "ts", "seq", "0 AS turn", "stops_change", "seconds_change"
    )
    stall_deltas_expr = f"""stack(2,
        ts, seq, 1, 0L,
        closing.ts, closing.seq, 0, {clock_seconds("start_time", "closing.ts")}) AS (ts, seq, stalls, stall_seconds)"""
    stalls = replay.stall_events.where("opens").selectExpr(
        "batch_id", "0 AS turn", stall_deltas_expr
    )
    sample_events = samples.selectExpr(
        "batch_id", "ts", "seq", "1 AS turn", "struct(*) AS sample"
    )

    pulses = replay.owned.where(f"{any_pulse()} AND latest_id IS NOT NULL").selectExpr(
        "latest_id AS batch_id", "ts"
    )
    batch_sequencer = Sequencer.fit(
        ["batch_id"], [*EVENT_ORDER, "turn"], pulses, scans, stops
    )
    running_totals = batch_sequencer.scan(
        union_by_name(sample_events, scans, stops, stalls.where("ts IS NOT NULL")),
        scanned_briks=last("scan_total"),
        downtime_count=running_sum("stops_change"),
        total_downtime_seconds=running_sum("seconds_change"),
        de_downtime_count=running_sum("stalls"),
        de_downtime_seconds=running_sum("stall_seconds"),
    )
    return running_totals.where("sample IS NOT NULL").selectExpr(
        "sample.*", *zero_fill_exprs(*METRIC_COLUMNS)
    )
