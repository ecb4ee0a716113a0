"""Dry run of the polling service: report the writes it would make against the event replay's tables.

Nothing is committed, so each poll sees the replay's batches and strip runs as of just after the
polled update. Cooldowns are the only state that the poller tracks itself.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from linelytics.config import Plant
from linelytics.events import lifecycle, polling, strips
from linelytics.events.updates import build_machine_sequencer, deduplicate_with_lag
from linelytics.functions.machines import MOTOR_START, RUN_END, in_groups, rises
from linelytics.functions.sql import to_columns, is_in, value_if
from linelytics.operators.cooldown import cooldown
from linelytics.operators.rows import union_by_name
from linelytics.operators.sequences import Sequencer, running_max
from linelytics.session import run_concurrently, materialize

# Machines configured in the polling service, grouped by the rule that ends their batches.
CIP_MACHINES = ("A1", "A4", "A5", "B1", "B2", "D1", "D2", "D3", "M1", "M2", "M3")
RUN_END_MACHINES = (
    "F1",
    "F2",
    "F3",
    "F4",
    "G1",
    "G2",
    "G3",
    "H1",
    "H2",
    "H3",
    "K1",
    "K2",
)


@dataclass(frozen=True)
class MachineConfig:
    """Normalized machine names by batch end rule: a final cleaning (`cip`) or step 13 (`run_end`)."""

    cip: tuple[str, ...] = CIP_MACHINES
    run_end: tuple[str, ...] = RUN_END_MACHINES

    def __post_init__(self) -> None:
        if duplicates := sorted(set(self.cip) & set(self.run_end)):
            raise ValueError(
                f"A machine can have only one end rule, unlike {', '.join(duplicates)}"
            )

    @property
    def listed(self) -> str:
        return is_in("machine", (*self.cip, *self.run_end))

    def ends_by_cleaning(self, plant: Plant) -> str:
        """Return a SQL predicate for machines whose batches end with a final cleaning.

        Unlisted machines fall back to their group's rule, to preview the effect of listing them.
        """
        return f"IF({self.listed}, {is_in('machine', self.cip)}, {in_groups(plant.cip_groups)})"


def poller_actions(
    log_df: DataFrame,
    headers_df: DataFrame,
    machine_config: MachineConfig,
    plant: Plant,
) -> DataFrame:
    """Return one row per poll and `action` for listed machines and polled groups, with `target_id` and `outcome`.

    The outcome of START and END is always WRITE. CIP, PAPER and STRIP can also result in NO TARGET,
    or in COOLDOWN if they occur too soon after the machine's last write of that action.
    """
    log_df = log_df.where(
        f"{machine_config.listed} OR {in_groups(plant.polled_groups)}"
    )
    sequencer = build_machine_sequencer(log_df, headers_df)
    steps_df = log_df.select("machine", "ts", "seq", "step", "final_cip")
    (actions_df, by_machine), batches_df, strip_runs_df = run_concurrently(
        log_df.sparkSession,
        lambda: sequencer.settle(
            _detect_actions(log_df, sequencer, machine_config.ends_by_cleaning(plant))
        ),
        lambda: materialize(
            lifecycle.compute_batch_lifecycle(
                steps_df, lifecycle.filter_batch_headers(headers_df), sequencer, plant
            )
        ),
        lambda: materialize(
            strips.compute_strip_lifecycle(
                steps_df, strips.strip_headers(headers_df), sequencer
            )
        ),
    )
    pulses_df = actions_df.selectExpr(
        "*", "action = 'PAPER' AS paper_pulse", "action = 'STRIP' AS strip_pulse"
    )
    cooldown_inputs = {
        "CIP": (
            _assign_cleanings_to_batches(actions_df, batches_df, by_machine),
            plant.cip_cooldown_seconds,
        ),
        "PAPER": (
            polling.assign_paper_pulses(pulses_df, batches_df, by_machine),
            plant.splice_cooldown_seconds,
        ),
        "STRIP": (
            polling.assign_strip_pulses(pulses_df, strip_runs_df, by_machine),
            plant.splice_cooldown_seconds,
        ),
    }
    debounced_dfs = (
        cooldown(assigned_df, by_machine, cooldown_seconds).selectExpr(
            "seq", f"'{action}' AS action", "run_id", "accepted"
        )
        for action, (assigned_df, cooldown_seconds) in cooldown_inputs.items()
    )
    outcome_expr = """CASE WHEN action IN ('START', 'END') OR accepted THEN 'WRITE'
                      WHEN run_id IS NULL THEN 'NO TARGET'
                      ELSE 'COOLDOWN' END AS outcome"""
    return actions_df.join(
        union_by_name(*debounced_dfs), ["seq", "action"], "left"
    ).selectExpr(
        "seq",
        "action",
        "machine",
        "ts",
        "run_id AS target_id",
        outcome_expr,
        f"{machine_config.listed} AS listed",
    )


def skipped_machines(
    log_df: DataFrame, actions_df: DataFrame, machine_config: MachineConfig
) -> DataFrame:
    """Return each unlisted machine in the log, with its last-seen timestamp and number of missed writes."""
    unlisted_df = union_by_name(
        log_df.select("machine", "ts"), actions_df.select("machine", "outcome")
    ).where(f"NOT {machine_config.listed}")
    return unlisted_df.groupBy("machine").agg(
        *to_columns(
            "max(ts) AS last_seen", "count_if(outcome = 'WRITE') AS missed_writes"
        )
    )


def _detect_actions(
    log_df: DataFrame, sequencer: Sequencer, ends_by_cleaning: str
) -> DataFrame:
    lag_columns = ("ts", "step", "end_roll", "strip_splice")
    lagged_df = deduplicate_with_lag(
        polling.sample_polls(
            log_df.select("machine", "seq", "final_cip", *lag_columns), sequencer
        ),
        sequencer,
        lag_columns,
    )
    conditions = {
        "START": f"{MOTOR_START} AND step IS DISTINCT FROM prev_step",
        "END": f"{RUN_END} AND step IS DISTINCT FROM prev_step AND NOT {ends_by_cleaning}",
        "CIP": f"step = 14 AND final_cip AND {ends_by_cleaning}",
        "PAPER": rises("end_roll"),
        "STRIP": rises("strip_splice"),
    }
    action_exprs = ", ".join(
        value_if(condition, f"'{action}'") for action, condition in conditions.items()
    )
    return lagged_df.where("prev_ts IS NOT NULL").selectExpr(
        "machine",
        "ts",
        "seq",
        "step",
        f"explode(array_compact(array({action_exprs}))) AS action",
    )


def _assign_cleanings_to_batches(
    actions_df: DataFrame, batches_df: DataFrame, sequencer: Sequencer
) -> DataFrame:
    """Set each CIP poll's `run_id` to the highest batch id ended so far, even if that batch is already cleaned."""
    batch_ends_df = batches_df.where("first_end_time IS NOT NULL").selectExpr(
        "machine", "first_end_time AS ts", "first_end_seq AS seq", "batch_id"
    )
    cip_polls_df = actions_df.where("action = 'CIP'").select("machine", "ts", "seq")
    timeline_df = sequencer.scan(
        union_by_name(cip_polls_df, batch_ends_df), run_id=running_max("batch_id")
    )
    return timeline_df.where("batch_id IS NULL AND run_id IS NOT NULL").drop("batch_id")
