"""Plant configuration. Every job takes a `Plant` and defaults to `PLANT`."""

import json
from dataclasses import dataclass
from datetime import datetime
from pathlib import Path

# Default `as_of` timestamp for reports. Jobs never read the wall clock, so reruns are
# deterministic; the CLI passes the current time.
REPORTING_TIME = datetime(2026, 7, 15, 9, 30)


@dataclass(frozen=True)
class Plant:
    """Machine groups, physical constants, cooldowns and targets.

    A machine's group is the first character of its name. A brik is one filled carton.
    """

    # Groups whose batches finish with a final clean-in-place (CIP) instead of at the run end.
    cip_groups: tuple[str, ...] = ("A", "B", "D", "M")
    # Groups handled by the polling service.
    polled_groups: tuple[str, ...] = ("A", "B", "D", "M", "F", "G", "H", "K")
    # Optional allowlist of normalized machine names. If set, the polling service skips all other machines.
    polled_machines: tuple[str, ...] | None = None
    # Groups whose paper reels are traced to pallets.
    traced_groups: tuple[str, ...] = ("M",)
    # The management summary aggregates pooled groups and reports itemised groups per machine.
    pooled_groups: tuple[str, ...] = ("A", "D", "M")
    itemised_groups: tuple[str, ...] = ("B",)
    # LIKE patterns matching the machines whose live counters are copied to their open batch.
    live_counter_machines: tuple[str, ...] = ("M%",)
    # Batch id column used to attribute outages. "running_id" excludes idle time between runs from the next batch.
    outage_owner: str = "uncleaned_id"
    # Placeholder filler code that the warehouse uses for stock not produced by any filler.
    virtual_filler: str = "Z2"

    rated_briks_per_minute: int = 400
    briks_per_pallet: int = 4800
    # Filler waste assigned to a batch while it is open.
    open_batch_waste: int = 150
    shift_hours: int = 8

    splice_cooldown_seconds: int = 30
    cip_cooldown_seconds: int = 3600
    heartbeat_seconds: int = 60
    silence_seconds: int = 180
    incident_radius_seconds: int = 600
    long_stop_seconds: int = 1800

    efficiency_target: float = 0.9322
    waste_target: float = 0.0065
    yield_target: float = 0.9856
    # Allowed filler waste as a fraction of outfeed, and the groups that this target applies to.
    filler_waste_target: float = 0.0044
    filler_waste_groups: tuple[str, ...] = ("M",)

    def __post_init__(self) -> None:
        if self.outage_owner not in ("uncleaned_id", "running_id"):
            raise ValueError(
                f"outage_owner must be uncleaned_id or running_id, not {self.outage_owner!r}"
            )
        if invalid_machines := [
            name
            for name in self.polled_machines or ()
            if name[:1] not in self.polled_groups
        ]:
            raise ValueError(
                f"polled_machines must be in polled_groups, unlike {', '.join(invalid_machines)}"
            )


PLANT = Plant()


def read_settings[Settings](settings_cls: type[Settings], path: str) -> Settings:
    """Instantiate a settings class such as `Plant`, overriding its defaults with values from a JSON file."""
    overrides = json.loads(Path(path).read_text())
    return settings_cls(
        **{
            name: tuple(value) if isinstance(value, list) else value
            for name, value in overrides.items()
        }
    )
