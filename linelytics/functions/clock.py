"""Durations, time windows and calendar labels.

Plant reports use *clock* durations, which count the boundaries crossed: both timestamps are
truncated to the unit and then subtracted, so 10:00:59 to 10:01:00 is one clock minute.
"""

from datetime import datetime

from linelytics.functions.sql import literal

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def clock_seconds(start: str, end: str) -> str:
    return f"(unix_seconds({end}) - unix_seconds({start}))"


def clock_minutes(start: str, end: str) -> str:
    return f"({window_index(end, MINUTE)} - {window_index(start, MINUTE)})"


def clock_hours(start: str, end: str) -> str:
    return f"({window_index(end, HOUR)} - {window_index(start, HOUR)})"


def window_index(timestamp: str, window_seconds: int) -> str:
    """Return the index of the tumbling window containing `timestamp`, counted from the Unix epoch."""
    return f"floor(unix_seconds({timestamp}) / {window_seconds})"


def window_start(timestamp: str, window_seconds: int) -> str:
    return f"timestamp_seconds({window_index(timestamp, window_seconds)} * {window_seconds})"


def week_start(day: str) -> str:
    """Return the Sunday on or before `day`."""
    return f"date_sub({day}, dayofweek({day}) - 1)"


def week_number(day: str) -> str:
    """Return the week of the year. Unlike ISO `weekofyear`, weeks start on Sunday and week 1 contains 1 January."""
    return f"((dayofyear({day}) + dayofweek(trunc({day}, 'year')) - 2) DIV 7 + 1)"


def week_label(day: str, as_of: datetime) -> str:
    """Label `day` as 'Current Week' or 'Week N', relative to `as_of`."""
    today = literal(as_of.date())
    is_current = (
        f"year({day}) = year({today}) AND {week_number(day)} = {week_number(today)}"
    )
    return f"IF({is_current}, 'Current Week', concat('Week ', {week_number(day)}))"


def day_label(day: str, today: str, pattern: str) -> str:
    """Label `day` as 'Today', or format it with `pattern` if it is any other date."""
    return f"IF({day} = {today}, 'Today', date_format({day}, {literal(pattern)}))"
