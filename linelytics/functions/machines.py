"""Expressions for machine names and groups, and predicates on controller steps.

Steps: 0 powered down, 1-5 warming up, 7 pre-run, 8 stopped, 9 restart, 10 motor start,
11 producing, 12 end sequence, 13 run end, 14 cleaning. Change-detection predicates read the
`prev_` columns added by `events.updates.deduplicate_with_lag`.
"""

from collections.abc import Iterable

from linelytics.config import Plant
from linelytics.functions.sql import literal, is_in

MOTOR_START = "step = 10"
PRODUCING = "step = 11"
RUN_END = "step = 13"
STEP_CHANGED = "step <> prev_step"
POWER_DOWN = f"({STEP_CHANGED} AND step = 0)"
COUNTER_RESET = "(infeed = 0 AND prev_infeed > 0)"
STALL_CHANGED = "de_not_ready <> prev_de_not_ready"

PULSES = ("in_roll", "end_roll", "strip_splice")
SIGNALS = ("final_cip", *PULSES, "de_not_ready")
COUNTERS = ("infeed", "outfeed", "infeed_de")


def normalize_machine_name(machine: str = "machine") -> str:
    """Trim and uppercase the machine name, returning null if it is blank."""
    return f"nullif(upper(trim({machine})), '')"


def machine_group(machine: str = "machine") -> str:
    return f"left({machine}, 1)"


def in_groups(groups: Iterable[str]) -> str:
    return is_in(machine_group(), groups)


def is_polled(plant: Plant) -> str:
    return (
        in_groups(plant.polled_groups)
        if plant.polled_machines is None
        else is_in("machine", plant.polled_machines)
    )


def machine_name_like(patterns: Iterable[str]) -> str:
    return (
        "("
        + (
            " OR ".join(f"machine LIKE {literal(pattern)}" for pattern in patterns)
            or "false"
        )
        + ")"
    )


def run_key(day: str = "product_date", machine: str = "machine") -> str:
    """Build the warehouse join key for a machine and day, such as `20260513M3`."""
    return f"concat(date_format({day}, 'yyyyMMdd'), {machine})"


def rises(signal: str) -> str:
    return f"({signal} AND NOT prev_{signal})"


def any_pulse() -> str:
    return "(" + " OR ".join(rises(signal) for signal in PULSES) + ")"


def is_final_cleaning(plant: Plant) -> str:
    """Match a CIP machine's end-of-batch cleaning, as opposed to cleaning after a breakdown."""
    return f"(step = 14 AND final_cip AND {in_groups(plant.cip_groups)})"


def is_batch_lifecycle_event(plant: Plant) -> str:
    """Match updates that can mark a batch's start, end or cleaning, even when the step is unchanged."""
    return f"({MOTOR_START} OR {RUN_END} OR {is_final_cleaning(plant)})"
