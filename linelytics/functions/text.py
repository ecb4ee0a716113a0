"""Parse and format numbers and timestamps that external systems store as strings."""

from linelytics.functions.sql import literal, value_if

# An optional sign and ASCII digits with at most one decimal point, optionally padded with spaces.
DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *\z"


def parse_amount(text: str) -> str:
    """Parse a quantity as `decimal(18, 2)`, returning null for invalid input such as `9 ctn`, `4,0` or `5e0`."""
    return value_if(
        f"{text} RLIKE {literal(DECIMAL_PATTERN)}",
        f"try_cast({text} AS decimal(18, 2))",
    )


def fits_integer_string(number: str) -> str:
    """Check that a double is finite and fits in 38 digits. NaN fails because Spark sorts it above every number."""
    return f"abs({number}) < 1e38"


def format_integer(number: str) -> str:
    """Round a double to an integer string without scientific notation (`4.0E10`), or null if not representable.

    Most values are small integers, which take a fast path that avoids the much slower decimal cast.
    """
    is_small_integer = f"abs({number}) < 1e15 AND {number} = rint({number})"
    return f"IF({is_small_integer}, string(bigint({number})), string(try_cast({number} AS decimal(38, 0))))"


def format_timestamp(timestamp: str) -> str:
    """Format a timestamp to the second, including microseconds only when they are non-zero."""
    return f"replace(date_format({timestamp}, 'yyyy-MM-dd HH:mm:ss.SSSSSS'), '.000000')"
