"""Jobs that depend only on the machine state log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from linelytics.config import PLANT, Plant
from linelytics.events import edges, updates
from linelytics.functions.machines import PULSES, SIGNALS
from linelytics.reports import performance
from linelytics.sources.source import Source
from linelytics.sources.store import Store


def _read_state_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return updates.filter_valid_rows(Source(spark, source_dir).read("machine_state"))


def _read_state_with_previous(
    spark: SparkSession, source_dir: str, columns: Sequence[str]
) -> DataFrame:
    state_df = _read_state_rows(spark, source_dir)
    return updates.deduplicate_with_lag(
        state_df, updates.build_machine_sequencer(state_df), columns
    )


def machine_state_load(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the raw log into one numbered row per update, quarantining rows with no machine name.

    Writes `machine_updates` and `quarantine`.
    """
    raw_df = Source(spark, source_dir).read("machine_state")
    store = Store(spark, output_dir)
    valid_df = updates.filter_valid_rows(raw_df)
    numbered_df = updates.number_updates(
        valid_df, updates.build_machine_sequencer(valid_df)
    )
    store.write_all(
        machine_updates=numbered_df, quarantine=updates.get_quarantine_rows(raw_df)
    )
    return store.read("machine_updates")


def current_machine_state(
    spark: SparkSession, source_dir: str, *, plant: Plant = PLANT
) -> DataFrame:
    """Return each machine's latest state, group and batch-end rule.

    Nulls are not forward-filled, because an older reading would mask an empty feed.
    """
    return updates.build_machine_overview(_read_state_rows(spark, source_dir), plant)


def step_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every change of a machine's step.

    Stops and breakdowns are all built from these, so this is where to start when one looks wrong.
    """
    return edges.detect_step_transitions(
        _read_state_with_previous(spark, source_dir, ["step"])
    )


def abnormal_exits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return transitions out of production that bypass the stop step.

    These exits do not start a minor stop, so the time that follows is missing from the stop totals.
    """
    return edges.detect_abnormal_exits(
        _read_state_with_previous(spark, source_dir, ["step"])
    )


def signal_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the rising and falling edges of the five machine signals."""
    return edges.detect_signal_edges(
        _read_state_with_previous(spark, source_dir, SIGNALS)
    )


def debounced_pulses(
    spark: SparkSession, source_dir: str, *, plant: Plant = PLANT
) -> DataFrame:
    """Return every splice pulse, flagged as accepted or rejected as contact bounce.

    Contact bounce produces several rising edges per splice. Many rejected pulses suggest a worn sensor.
    """
    state_df = _read_state_rows(spark, source_dir)
    sequencer = updates.build_machine_sequencer(state_df)
    changes_df = edges.detect_value_changes(
        updates.deduplicate_with_lag(state_df, sequencer, PULSES), PULSES
    )
    return edges.debounced_pulses(changes_df, sequencer, plant)


def two_hour_performance(
    spark: SparkSession, source_dir: str, *, plant: Plant = PLANT
) -> DataFrame:
    """Compute output, filling minutes and efficiency per machine and two-hour window.

    Does not depend on batch or warehouse data, so results are available during the shift.
    """
    state_df = _read_state_rows(spark, source_dir)
    return performance.two_hour_performance(
        state_df, updates.build_machine_sequencer(state_df), plant
    )


def shift_hour_profile(
    spark: SparkSession, source_dir: str, *, plant: Plant = PLANT
) -> DataFrame:
    """Compute each machine's average output and filling minutes by hour of the shift.

    Idle windows are excluded, so a dip indicates slower filling rather than a machine that was off.
    """
    return performance.shift_hour_profile(
        two_hour_performance(spark, source_dir, plant=plant), plant
    )
