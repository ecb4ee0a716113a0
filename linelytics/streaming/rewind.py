"""Per-machine ranges of stored history that must be reprocessed for a micro-batch."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from linelytics.functions.sql import to_columns, literal
from linelytics.operators.rows import union_by_name
from linelytics.session import materialize
from linelytics.sources.store import Table

# Up to this many rewound machines are inlined as literals. Above that, a join is used.
MAX_IN_LIST_MACHINES = 64
# This many of the earliest machines get their own scan predicate, so they do not widen the scan for the rest.
MAX_STRAGGLERS = 8

# Column holding the time until which a stored row can change or affect results. Null while unknown.
VALID_UNTIL = "_until"

_EPOCH = date(1970, 1, 1)


@dataclass(frozen=True)
class Rewind:
    """Per-machine timestamp, `since`, from which results must be recomputed.

    Unlisted machines are skipped. `Rewind()` represents a full recompute of all machines, as needed
    for the first micro-batch. A null row timestamp means "not yet", so such rows are always recomputed.
    """

    points: DataFrame | None = None
    # Earliest points as (machine, epoch microseconds), capped at `MAX_IN_LIST_MACHINES` + 1 to detect overflow.
    earliest: tuple[tuple[str | None, int], ...] = ()

    @classmethod
    def to_earliest(cls, *points: DataFrame) -> "Rewind":
        """Rewind each machine to the earliest of its `(machine, since)` points."""
        min_since_df = (
            union_by_name(*points)
            .where("since IS NOT NULL")
            .groupBy("machine")
            .agg(*to_columns("min(since) AS since"))
        )
        earliest = (
            min_since_df.sort("since")
            .selectExpr("machine", "unix_micros(since)")
            .take(MAX_IN_LIST_MACHINES + 1)
        )
        if len(earliest) > MAX_IN_LIST_MACHINES:
            return cls(materialize(min_since_df), tuple(earliest))
        values_sql = ", ".join(
            f"({_name(machine)}, {_timestamp_literal(micros)})"
            for machine, micros in earliest
        )
        inline_df = (
            min_since_df.sparkSession.sql(f"VALUES {values_sql}").toDF(
                "machine", "since"
            )
            if earliest
            else min_since_df.limit(0)
        )
        return cls(inline_df, tuple(earliest))

    @property
    def is_total(self) -> bool:
        return self.points is None

    @property
    def is_empty(self) -> bool:
        return not (self.is_total or self.earliest)

    def further(self, *points: DataFrame) -> "Rewind":
        return Rewind.to_earliest(self.points, *points)

    def earlier(self, seconds: int) -> "Rewind":
        if self.is_total:
            return self
        points = self.points.selectExpr(
            "machine", f"since - INTERVAL {seconds} SECONDS AS since"
        )
        return Rewind(
            points,
            tuple(
                (machine, micros - seconds * 1_000_000)
                for machine, micros in self.earliest
            ),
        )

    def first_day(self) -> date:
        """Return the date of the earliest rewind point, or `date.max` if the rewind is empty."""
        return (
            date.max
            if self.is_empty
            else _EPOCH + timedelta(microseconds=self.earliest[0][1])
        )

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows of machines that are not rewound."""
        return df if self.is_empty else df.join(self.points, "machine", "left_anti")

    def with_since(self, df: DataFrame) -> DataFrame:
        """Filter to the rewound machines and add each machine's `since` column."""
        if self.is_empty or len(self.earliest) > MAX_IN_LIST_MACHINES:
            points = self.points.withColumnRenamed("machine", "rewound")
            return df.join(points, expr("machine <=> rewound")).drop("rewound")
        map_entries = ", ".join(
            f"{literal(machine or '')}, {_timestamp_literal(micros)}"
            for machine, micros in self.earliest
        )
        return df.selectExpr(
            "*", f"map({map_entries})[coalesce(machine, '')] AS since"
        ).where("since IS NOT NULL")

    def after(self, df: DataFrame, time_col: str = "ts") -> DataFrame:
        if self.is_total:
            return df
        return (
            self.with_since(df.where(self._scan_filter(time_col)))
            .where(f"({time_col} < since) IS NOT TRUE")
            .drop("since")
        )

    def before(self, df: DataFrame, time_col: str = "ts") -> DataFrame:
        return self.with_since(df).where(f"{time_col} < since").drop("since")

    def tail(self, table: Table, time_col: str = "ts") -> DataFrame:
        """Read the rewound rows of a date-partitioned table, pruning earlier partitions and files."""
        return (
            table.read()
            if self.is_total
            else self.after(table.read(self.first_day()), time_col)
        )

    def lead_in(self, table: Table, seconds: int, time_col: str = "ts") -> DataFrame:
        """Read a date-partitioned table's rows in a lookback window of `seconds` before each rewind point."""
        return self.before(self.earlier(seconds).tail(table, time_col), time_col)

    def replace_tail(
        self,
        table: Table,
        df: DataFrame,
        time_col: str = "ts",
        keys: Sequence[str] | None = None,
    ) -> DataFrame:
        """Replace the table's `tail` with the rewound rows of `df` and return the rows that differ."""
        if self.is_total:
            table.overwrite(df)
            return table.read()
        return table.replace(self.tail(table, time_col), self.after(df, time_col), keys)

    def _scan_filter(self, time_col: str) -> str:
        """Build a predicate that all rewound rows satisfy, comparing only to literals to allow Parquet pushdown."""
        predicates = [f"{time_col} IS NULL"]
        for index, (machine, micros) in enumerate(self.earliest[: MAX_STRAGGLERS + 1]):
            time_predicate = f"{time_col} >= {_timestamp_literal(micros)}"
            predicates.append(
                f"machine <=> {_name(machine)} AND {time_predicate}"
                if index < MAX_STRAGGLERS
                else time_predicate
            )
        return " OR ".join(predicates)


def _name(machine: str | None) -> str:
    return "string(NULL)" if machine is None else literal(machine)


def _timestamp_literal(micros: int) -> str:
    return f"timestamp_micros({literal(micros)})"
