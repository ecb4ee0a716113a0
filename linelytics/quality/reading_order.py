"""Sort orders for diagnostic reports: worst first, newest first, or chronological."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from linelytics.functions.sql import literal
from linelytics.operators.sequences import Sequencer, running_sum

_SORT_COLUMNS = ("_place", "_subject", "_machine")
_NULLS_LAST_SENTINEL = literal(2**63 - 1)


@dataclass(frozen=True)
class ReportSortOrder:
    """SQL expressions for a report row's subject ID and its sort key, either `measure` or `event_time`.

    Null sort keys come last. Ties are broken by subject ID and then by machine.
    """

    subject_id: str = "NULL"
    measure: str = "NULL"
    event_time: str = "NULL"
    descending: bool = True
    machine: str = "machine"

    def sort(self, df: DataFrame) -> DataFrame:
        return self._placed(df).sort(*_SORT_COLUMNS).drop(*_SORT_COLUMNS)

    def numbered(self, df: DataFrame) -> DataFrame:
        """Prepend `line_no` to a materialized `df`. Large reports are numbered in slices rather than in one task."""
        keyed_df = self._placed(df).selectExpr("*", "0 AS _report")
        numbered_df = Sequencer.fit(["_report"], _SORT_COLUMNS, keyed_df).scan(
            keyed_df, line_no=running_sum("1")
        )
        return numbered_df.select("line_no", *df.columns)

    def summary(self, report_name: str, numbered_df: DataFrame) -> DataFrame:
        """Project a numbered report onto the schema shared by all reports."""
        return numbered_df.selectExpr(
            f"{literal(report_name)} AS report",
            "line_no",
            f"bigint({self.subject_id}) AS subject_id",
            f"string({self.machine}) AS machine",
            f"bigint({self.measure}) AS measure",
            f"timestamp({self.event_time}) AS event_time",
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        sort_key = f"coalesce(bigint({self.measure}), unix_micros(timestamp({self.event_time})))"
        return df.selectExpr(
            "*",
            f"coalesce({'-' if self.descending else ''}{sort_key}, {_NULLS_LAST_SENTINEL}) AS _place",
            f"coalesce(bigint({self.subject_id}), {_NULLS_LAST_SENTINEL}) AS _subject",
            f"coalesce(string({self.machine}), '') AS _machine",
        )
