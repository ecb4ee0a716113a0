"""Clean, deduplicate and order the machine state log.

An *update* is a distinct log row with a machine name. A machine's updates are processed in
`(ts, seq)` order, regardless of arrival time.
"""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linelytics.config import Plant
from linelytics.functions.machines import (
    COUNTER_RESET,
    COUNTERS,
    PULSES,
    STALL_CHANGED,
    STEP_CHANGED,
    normalize_machine_name,
    in_groups,
    is_polled,
    machine_group,
    rises,
    is_batch_lifecycle_event,
)
from linelytics.functions.sql import literal
from linelytics.operators.rows import latest_per_key
from linelytics.operators.sequences import Sequencer, lag_value, running_sum

EVENT_ORDER = ("ts", "seq")
# Sentinel `seq` that sorts a header or a scan before updates with the same timestamp.
MIN_SEQ = literal(-(2**63))


def with_normalized_machine_names(df: DataFrame) -> DataFrame:
    """Normalize the `machine` column without dropping any rows."""
    return df.withColumn("machine", F.expr(normalize_machine_name()))


def filter_valid_rows(state_log: DataFrame) -> DataFrame:
    """Keep log rows with a non-blank machine name and normalize it. Duplicates are not removed."""
    return with_normalized_machine_names(state_log.where("trim(machine) <> ''"))


def get_quarantine_rows(state_log: DataFrame) -> DataFrame:
    """Return the distinct log rows with a null or blank machine name, unmodified."""
    return state_log.where("machine IS NULL OR trim(machine) = ''").distinct()


def build_machine_sequencer(
    updates: DataFrame, *headers: DataFrame, keep_sample: bool = False
) -> Sequencer:
    """Build a sequencer that orders events per machine and splits skewed machines into time slices."""
    header_events = (
        df.selectExpr(f"{normalize_machine_name()} AS machine", "created_at AS ts")
        for df in headers
    )
    return Sequencer.fit(
        ["machine"], EVENT_ORDER, updates, *header_events, keep_sample=keep_sample
    )


def deduplicate_with_lag(
    df: DataFrame, sequencer: Sequencer, columns: Iterable[str]
) -> DataFrame:
    """Drop redelivered rows and add the previous update's `columns` as `prev_<column>`.

    Duplicates are adjacent once sorted, so one window does both without a second shuffle.
    """
    lag_exprs = {f"prev_{column}": lag_value(column) for column in ("seq", *columns)}
    lagged = sequencer.bounded().scan(sequencer.thin_copies(df), **lag_exprs)
    return lagged.where("seq IS DISTINCT FROM prev_seq").drop("prev_seq")


def number_updates(df: DataFrame, sequencer: Sequencer) -> DataFrame:
    """Deduplicate updates and add `update_no`, the row number within each machine."""
    numbered = sequencer.scan(
        deduplicate_with_lag(df, sequencer, ()), update_no=running_sum("1")
    )
    return numbered.selectExpr(
        "seq", "machine", "update_no", "* EXCEPT (seq, machine, update_no)"
    )


def filter_significant_updates(
    df: DataFrame, sequencer: Sequencer, plant: Plant
) -> DataFrame:
    """Keep the updates that can trigger an event rule, with the lagged values those rules read.

    Most writes only increment the counters, so downstream stages process a fraction of the log.
    Signals and counters missing from `df` are not tracked.
    """
    triggers = {
        "step": STEP_CHANGED,
        "de_not_ready": STALL_CHANGED,
        "infeed": COUNTER_RESET,
    }
    triggers |= {pulse: rises(pulse) for pulse in PULSES}
    tracked_cols = [column for column in (*triggers, "outfeed") if column in df.columns]
    predicates = [
        is_batch_lifecycle_event(plant),
        *(expr for column, expr in triggers.items() if column in tracked_cols),
    ]
    return deduplicate_with_lag(df.drop("write_id"), sequencer, tracked_cols).where(
        " OR ".join(predicates)
    )


def get_current_state(df: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return each machine's latest update, at or before `as_of` if given. Nulls are not forward-filled."""
    if as_of is not None:
        df = df.where(f"ts <= {literal(as_of)}")
    return latest_per_key(df, ["machine"], EVENT_ORDER)


def build_machine_overview(df: DataFrame, plant: Plant) -> DataFrame:
    """Return each machine's current state with its group, batch end policy and polling flag."""
    return get_current_state(
        df.selectExpr("machine", "seq", "ts", "step", "final_cip", *COUNTERS)
    ).selectExpr(
        "machine",
        f"{machine_group()} AS machine_group",
        f"IF({in_groups(plant.cip_groups)}, 'CIP', 'STEP13') AS end_policy",
        f"{is_polled(plant)} AS polled",
        "* EXCEPT (machine)",
    )
