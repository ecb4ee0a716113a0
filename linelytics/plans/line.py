"""Jobs that replay the machine log against the operators' run headers."""

from pyspark.sql import DataFrame, SparkSession

from linelytics.config import PLANT, Plant
from linelytics.events import (
    audit_lines,
    hard_cuts,
    lifecycle,
    ownership,
    polling,
    segments,
    splices,
    stalls,
    stops,
    strips,
    updates,
)
from linelytics.events.breakdowns import build_breakdown_log
from linelytics.events.replay import READING_COLUMNS, Replay
from linelytics.functions.machines import COUNTERS
from linelytics.operators.sequences import Sequencer
from linelytics.quality.constraints import check_constraints
from linelytics.session import materialize
from linelytics.sources.source import Source
from linelytics.sources.store import Store
from linelytics.warehouse.staging import EVENT_LOG_RULES, stage_event_log


def _load_inputs(
    spark: SparkSession, source_dir: str
) -> tuple[DataFrame, DataFrame, Sequencer]:
    source = Source(spark, source_dir)
    valid_df = updates.filter_valid_rows(source.read("machine_state"))
    headers_df = source.read("run_headers")
    return valid_df, headers_df, updates.build_machine_sequencer(valid_df, headers_df)


def _build_replay(
    spark: SparkSession, source_dir: str, plant: Plant, *readings: str
) -> Replay:
    """Build a replay of the machine steps and the given reading columns."""
    return Replay.of_source(Source(spark, source_dir), plant, readings=readings)


def _build_cip_replay(
    spark: SparkSession, source_dir: str, plant: Plant, *readings: str
) -> Replay:
    """Build a replay restricted to CIP machines, for events that occur only on them."""
    return Replay.of_source(
        Source(spark, source_dir), plant, groups=plant.cip_groups, readings=readings
    )


def line_event_replay(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    plant: Plant = PLANT
) -> DataFrame:
    """Replay the log into final batch rows and write all related event tables.

    `batches`, the event tables, `event_log` and `quarantine` are overwritten in a single commit.
    """
    source = Source(spark, source_dir)
    store = Store(spark, output_dir)
    replay = Replay.of_source(source, plant)
    store.write_all(
        **replay.batch_event_tables(),
        batches=replay.batch_rows,
        strip_runs=replay.strip_runs,
        strip_splices=replay.strip_splices,
        cip_log=replay.cip_log,
        event_log=audit_lines.event_log(replay),
        quarantine=updates.get_quarantine_rows(source.read("machine_state")),
    )
    return store.read("batches")


def event_log(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    plant: Plant = PLANT
) -> DataFrame:
    """Build a human-readable audit entry for each event derived from the log.

    Writes `event_log`, registers its text and timestamp as the temp view `stage_event_log`, and writes
    that view's constraint check results to `event_log_checks`.
    """
    store = Store(spark, output_dir)
    with store.transaction():
        event_log_df = store.write(
            "event_log",
            audit_lines.event_log(
                _build_replay(spark, source_dir, plant, *READING_COLUMNS)
            ),
        )
        staged_df = stage_event_log(event_log_df)
        store.write(
            "event_log_checks",
            check_constraints({"stage_event_log": staged_df}, EVENT_LOG_RULES),
        )
    staged_df.createOrReplaceTempView("stage_event_log")
    return event_log_df


def batch_lifecycle(
    spark: SparkSession, source_dir: str, *, plant: Plant = PLANT
) -> DataFrame:
    """Return each batch's start time, first and last end times, and final cleaning (CIP) time.

    The two end times differ on CIP machines, where every run end updates the batch until it is cleaned.
    """
    valid_df, headers_df, sequencer = _load_inputs(spark, source_dir)
    lifecycle_columns = (
        "start_time",
        "first_end_time",
        "end_time",
        "end_seq",
        "end_time_cip",
    )
    batches_df = lifecycle.compute_batch_lifecycle(
        valid_df.drop(*COUNTERS),
        lifecycle.filter_batch_headers(headers_df),
        sequencer,
        plant,
    )
    return batches_df.selectExpr(
        "batch_id", "machine", "product_date", "product_id", *lifecycle_columns
    )


def batch_ownership(
    spark: SparkSession, source_dir: str, *, plant: Plant = PLANT
) -> DataFrame:
    """Return the batch that owned each update at the time, under each of five attribution rules.

    Batches overlap, so this explains why an event was attributed to one batch rather than another.
    """
    valid_df, headers_df, sequencer = _load_inputs(spark, source_dir)
    steps_df = valid_df.selectExpr("seq", "machine", "ts", "step", "final_cip")
    batches_df = materialize(
        lifecycle.compute_batch_lifecycle(
            steps_df, lifecycle.filter_batch_headers(headers_df), sequencer, plant
        )
    )
    attributed_df = ownership.with_batch_ids(
        sequencer.thin_copies(steps_df), batches_df, sequencer, distinct=True
    )
    batch_id_columns = (
        "latest_id",
        "unended_id",
        "running_id",
        "uncleaned_id",
        "awaiting_cip_id",
    )
    return attributed_df.selectExpr("seq", "machine", "ts", *batch_id_columns)


def cip_log(spark: SparkSession, source_dir: str, *, plant: Plant = PLANT) -> DataFrame:
    """Return every final CIP signal that matched a batch, and whether it passed the cooldown check.

    Shows why a batch was cleaned late or not at all.
    """
    return _build_cip_replay(spark, source_dir, plant).cip_log


def strip_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the start and end of each sealing-strip run."""
    valid_df, headers_df, sequencer = _load_inputs(spark, source_dir)
    return strips.strip_runs(valid_df, strips.strip_headers(headers_df), sequencer)


def strip_splices(
    spark: SparkSession, source_dir: str, *, plant: Plant = PLANT
) -> DataFrame:
    """Return the debounced sealing-strip splices of each strip run."""
    valid_df, headers_df, sequencer = _load_inputs(spark, source_dir)
    lagged_df = updates.deduplicate_with_lag(valid_df, sequencer, ["strip_splice"])
    return splices.strip_splices(
        lagged_df, strips.strip_headers(headers_df), sequencer, plant
    )


def polled_strip_runs(
    spark: SparkSession, source_dir: str, *, plant: Plant = PLANT
) -> DataFrame:
    """Return strip runs and splice counts as observed by the polling service, which samples once per second."""
    source = Source(spark, source_dir)
    return polling.build_polled_strips(
        source.read("machine_state"), source.read("run_headers"), plant
    )


def paper_splices(
    spark: SparkSession, source_dir: str, *, plant: Plant = PLANT
) -> DataFrame:
    """Return each batch's debounced paper reel changes, with the outfeed counter at each reel boundary."""
    return _build_replay(spark, source_dir, plant, "end_roll", "outfeed").paper_splices


def reel_boundaries(
    spark: SparkSession, source_dir: str, *, plant: Plant = PLANT
) -> DataFrame:
    """Return the batch outfeed at the start and end of each finished paper reel, and the briks counted in between.

    Counts lost to resets and power cuts are added back, even if the power cut never logged step 0.
    """
    valid_df = updates.filter_valid_rows(
        Source(spark, source_dir).read("machine_state")
    )
    replay = _build_replay(spark, source_dir, plant, "end_roll", "infeed", "outfeed")
    losses_df = hard_cuts.compute_counter_losses(valid_df, replay)
    return splices.reel_boundaries(replay.paper_splices, losses_df, replay.by_batch)


def inroll_snapshots(
    spark: SparkSession, source_dir: str, *, plant: Plant = PLANT
) -> DataFrame:
    """Return a snapshot of the open batch's counters at each in-roll pulse.

    Snapshots provide a last known reading for batches whose final counters were lost.
    """
    replay = _build_replay(
        spark, source_dir, plant, "in_roll", "end_roll", "infeed", "outfeed"
    )
    return splices.inroll_snapshots(replay.owned, replay.by_batch, plant)


def stop_log(
    spark: SparkSession, source_dir: str, *, plant: Plant = PLANT
) -> DataFrame:
    """Return each phase of every minor stop, with the batch's cumulative stop count and downtime."""
    return stops.stop_log(_build_replay(spark, source_dir, plant).stop_events)


def stop_totals(
    spark: SparkSession, source_dir: str, *, plant: Plant = PLANT
) -> DataFrame:
    """Compute each batch's minor stop count, downtime in seconds and lost briks.

    Aborted stops are excluded because their time is attributed to a breakdown or to the end of the run.
    """
    replay = _build_replay(spark, source_dir, plant)
    return stops.stop_totals(replay.batches, replay.stop_events, plant)


def stop_dwell(
    spark: SparkSession, source_dir: str, *, plant: Plant = PLANT
) -> DataFrame:
    """Compute each batch's time in the stopped state, excluding restart phases.

    Compare with `stop_totals` to separate operator wait time from the machine's own restart time.
    """
    replay = _build_replay(spark, source_dir, plant)
    return stops.stop_dwell(replay.batches, replay.owned, replay.by_batch)


def stop_classes(
    spark: SparkSession, source_dir: str, *, plant: Plant = PLANT
) -> DataFrame:
    """Aggregate completed stops per machine and day, classified by duration as minor stops or breakdowns.

    This is the reporting definition of a breakdown, independent of the detection logic in `breakdowns`.
    """
    return stops.stop_classes(
        stops.completed_stops(_build_replay(spark, source_dir, plant).stop_events),
        plant,
    )


def stop_duration_quantiles(
    spark: SparkSession, source_dir: str, *, plant: Plant = PLANT
) -> DataFrame:
    """Compute quantiles of stop duration for each machine group."""
    return stops.compute_stop_duration_quantiles(
        stops.completed_stops(_build_replay(spark, source_dir, plant).stop_events)
    )


def breakdowns(
    spark: SparkSession, source_dir: str, *, plant: Plant = PLANT
) -> DataFrame:
    """Return long outages and power cuts on CIP machines, backdated to the stop. Planned run ends are voided."""
    return build_breakdown_log(_build_cip_replay(spark, source_dir, plant).breakdowns)


def de_signal_episodes(
    spark: SparkSession, source_dir: str, *, plant: Plant = PLANT
) -> DataFrame:
    """Return stalls of the downstream line, derived only from its not-ready signal.

    Unlike `de_episodes`, this ignores stops and run ends, so it shows what the line itself reported.
    """
    replay = _build_replay(spark, source_dir, plant, "de_not_ready")
    return stalls.build_signal_episodes(
        replay.owned, replay.by_batch, replay.by_machine
    )


def de_episodes(
    spark: SparkSession, source_dir: str, *, plant: Plant = PLANT
) -> DataFrame:
    """Return downtime attributed to the downstream line: its stalls and every minor stop during which it stalled.

    Subtract this from a batch's downtime to get the downtime caused by the filler itself.
    """
    return stalls.de_episodes(
        _build_replay(spark, source_dir, plant, "de_not_ready").stall_events
    )


def reset_segments(
    spark: SparkSession, source_dir: str, *, plant: Plant = PLANT
) -> DataFrame:
    """Return the counter values immediately before each reset to zero in a running batch.

    Without these, a batch would only count the briks produced after its last reset.
    """
    return _build_cip_replay(
        spark, source_dir, plant, "infeed", "outfeed"
    ).reset_segments


def powercut_segments(
    spark: SparkSession, source_dir: str, *, plant: Plant = PLANT
) -> DataFrame:
    """Return the counter values lost in power cuts, recovered from the reading when the machine left production.

    Counters may resume above zero after a power cut, so reset detection would miss these losses.
    """
    return _build_cip_replay(
        spark, source_dir, plant, "infeed", "outfeed"
    ).powercut_segments


def feed_segments(
    spark: SparkSession, source_dir: str, *, plant: Plant = PLANT
) -> DataFrame:
    """Combine counter resets and power cuts into one numbered log, without double-counting losses."""
    return _build_cip_replay(
        spark, source_dir, plant, "infeed", "outfeed"
    ).feed_segments


def hard_cut_outages(
    spark: SparkSession, source_dir: str, *, plant: Plant = PLANT
) -> DataFrame:
    """Return power cuts that never logged step 0, with batch counters corrected for the lost counts.

    They appear only as a feed gap followed by a lower infeed, so `breakdowns` and `batch_counters` miss them.
    """
    valid_df = updates.filter_valid_rows(
        Source(spark, source_dir).read("machine_state")
    )
    return hard_cuts.hard_cut_outages(
        valid_df, _build_replay(spark, source_dir, plant, *COUNTERS)
    )


def wrong_batch_resets(
    spark: SparkSession, source_dir: str, *, plant: Plant = PLANT
) -> DataFrame:
    """Find counter resets that would be misattributed if they were assigned to the uncleaned batch.

    Each would inflate that batch by a whole run, so this quantifies the error in data recorded under that rule.
    """
    return segments.wrong_batch_resets(
        _build_cip_replay(spark, source_dir, plant, "infeed").owned, plant
    )


def batch_counters(
    spark: SparkSession, source_dir: str, *, plant: Plant = PLANT
) -> DataFrame:
    """Compute each ended batch's corrected counters: the final raw reading plus all counts lost to resets."""
    replay = _build_replay(spark, source_dir, plant, *COUNTERS)
    ended_df = replay.batches.where("end_time IS NOT NULL")
    corrected_df = segments.with_corrected_counters(
        ended_df.join(
            segments.sum_segments_by_batch(replay.feed_segments), "batch_id", "left"
        )
    )
    counter_columns = (
        "raw_infeed",
        "raw_outfeed",
        "in_feed_mc",
        "out_feed_mc",
        "in_feed_de_mc",
        "sampling_waste",
    )
    return corrected_df.selectExpr("batch_id", "machine", "end_time", *counter_columns)
