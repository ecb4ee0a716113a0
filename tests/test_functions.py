from datetime import date, datetime
from decimal import Decimal

import pytest

from linelytics.functions import clock, kpis, machines, text
from linelytics.functions.sql import literal, is_in

BEFORE = literal(datetime(2026, 7, 15, 10, 59, 59, 999_999))
AFTER = literal(datetime(2026, 7, 15, 11))
SPECIAL_CHAR_TEXT = "it's a \\ backslash"

CASES = [
    (clock.clock_seconds(BEFORE, AFTER), 1),
    (clock.clock_minutes(BEFORE, AFTER), 1),
    (clock.clock_hours(AFTER, BEFORE), -1),
    (clock.week_start("DATE '2026-07-12'"), date(2026, 7, 12)),
    (clock.week_start("DATE '2026-07-11'"), date(2026, 7, 5)),
    (clock.week_number("DATE '2026-01-03'"), 1),
    (clock.week_number("DATE '2026-01-04'"), 2),
    (clock.week_number("DATE '2028-12-31'"), 54),
    (clock.week_label("DATE '2025-12-31'", datetime(2026, 1, 1)), "Week 53"),
    (clock.week_label("DATE '2026-01-03'", datetime(2026, 1, 1)), "Current Week"),
    (machines.normalize_machine_name("' m1  '"), "M1"),
    (machines.normalize_machine_name("'  '"), None),
    (machines.run_key("DATE '2026-05-13'", "'M3'"), "20260513M3"),
    (kpis.ratio("1", "0"), None),
    (kpis.filler_downtime("10", "30"), 0),
    (text.parse_amount("' -12.125 '"), Decimal("-12.13")),
    (text.parse_amount("'5e0'"), None),
    (text.parse_amount(literal("9" * 16 + ".995")), None),
    (text.format_integer("4.00000000005e10"), "40000000001"),
    (text.format_integer("double('nan')"), None),
    (text.format_timestamp(AFTER), "2026-07-15 11:00:00"),
    (
        text.format_timestamp("TIMESTAMP '2026-07-15 11:00:00.5'"),
        "2026-07-15 11:00:00.500000",
    ),
    (literal(SPECIAL_CHAR_TEXT), SPECIAL_CHAR_TEXT),
    (is_in("1", []), False),
]


@pytest.fixture(scope="module")
def values(spark) -> dict:
    expressions = [expression for expression, _ in CASES]
    return dict(zip(expressions, spark.range(1).selectExpr(*expressions).first()))


@pytest.mark.parametrize(("expression", "value"), CASES)
def test_expression_evaluates_to_expected_value(values, expression, value):
    assert values[expression] == value
