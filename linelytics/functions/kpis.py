"""KPI expressions shared across reports. Ratios are null for a null operand or a zero divisor."""

from linelytics.config import Plant
from linelytics.functions.sql import value_if


def ratio(numerator: str, denominator: str) -> str:
    return f"try_divide(double({numerator}), {denominator})"


def efficiency(briks: str, minutes: str, plant: Plant) -> str:
    """Return `briks` as a fraction of the machine's output at rated speed over `minutes`."""
    return ratio(briks, f"({minutes}) * {plant.rated_briks_per_minute}")


def lost_briks(downtime_seconds: str, plant: Plant) -> str:
    """Return the number of briks the machine would have filled at rated speed during the downtime."""
    return f"(({downtime_seconds}) / 60 * {plant.rated_briks_per_minute})"


def filler_downtime(total_seconds: str, de_seconds: str) -> str:
    """Return the downtime attributable to the filler rather than the adjoining line, clamped at zero."""
    return f"greatest({total_seconds} - {de_seconds}, 0)"


def filler_waste(infeed: str = "in_feed_mc", outfeed: str = "out_feed_mc") -> str:
    """Return the briks lost in the filler, or null if either counter is zero, which indicates a reset."""
    return value_if(f"{infeed} > 0 AND {outfeed} > 0", f"{infeed} - {outfeed}")


def operator_waste(scanned: str = "scanned_briks", infeed: str = "in_feed_mc") -> str:
    """Return the number of briks that were scanned but never reached the filler."""
    return value_if(f"{infeed} > 0", f"{scanned} - {infeed}")
