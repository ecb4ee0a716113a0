"""Detect step transitions and signal edges between consecutive updates.

The input is the output of `updates.deduplicate_with_lag`. A transition to or from null is not a
change, and values are not forward-filled across nulls.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from linelytics.config import Plant
from linelytics.functions.machines import PULSES, SIGNALS, STEP_CHANGED
from linelytics.functions.sql import is_in
from linelytics.operators.cooldown import cooldown
from linelytics.operators.sequences import Sequencer

PULSE_RISE = f"({is_in('signal_name', PULSES)} AND new_value = 1)"


def detect_step_transitions(lagged_df: DataFrame) -> DataFrame:
    """Return one row per update whose step differs from the previous step."""
    return lagged_df.where(STEP_CHANGED).selectExpr(
        "seq", "machine", "ts", "prev_step AS step_from", "step AS step_to"
    )


def detect_abnormal_exits(lagged_df: DataFrame) -> DataFrame:
    """Return transitions from production (step 11) to any step other than the stop step (8)."""
    return (
        detect_step_transitions(lagged_df)
        .where("step_from = 11 AND step_to <> 8")
        .drop("step_from")
    )


def detect_value_changes(lagged_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per update and changed column, with the old and new values cast to integers."""
    stack_args = ", ".join(
        f"'{column}', int(prev_{column}), int({column})" for column in columns
    )
    unpivot_expr = (
        f"stack({len(columns)}, {stack_args}) AS (signal_name, old_value, new_value)"
    )
    return (
        lagged_df.where(" OR ".join(f"{column} <> prev_{column}" for column in columns))
        .selectExpr("seq", "machine", "ts", "step", unpivot_expr)
        .where("old_value <> new_value")
    )


def detect_signal_edges(lagged_df: DataFrame) -> DataFrame:
    """Return one RISE or FALL row per update and changed signal."""
    return detect_value_changes(lagged_df, SIGNALS).selectExpr(
        "seq",
        "signal_name",
        "IF(new_value = 1, 'RISE', 'FALL') AS edge",
        "machine",
        "ts",
        "step",
    )


def debounced_pulses(
    changes_df: DataFrame, sequencer: Sequencer, plant: Plant
) -> DataFrame:
    """Flag splice pulses from `detect_value_changes` as real or contact bounce, per machine and signal."""
    rising_edges_df, sequencer = sequencer.narrow(
        changes_df.where(PULSE_RISE).selectExpr("seq", "signal_name", "machine", "ts")
    )
    return cooldown(
        rising_edges_df, sequencer.within("signal_name"), plant.splice_cooldown_seconds
    )
