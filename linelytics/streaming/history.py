"""Persisted history of a stream's input rows."""

from pyspark.sql import DataFrame

from linelytics.events.updates import (
    EVENT_ORDER,
    filter_valid_rows,
    get_quarantine_rows,
)
from linelytics.functions.sql import to_columns
from linelytics.operators.rows import latest_per_key, union_by_name
from linelytics.session import run_concurrently, materialize
from linelytics.sources.layouts import daily_partition, weekly_partition
from linelytics.sources.store import Store
from linelytics.streaming.buckets import bucketed_table, id_block
from linelytics.streaming.rewind import Rewind

_END_OF_DAY = "timestamp(day + 1) - INTERVAL 1 MICROSECOND"


def daily_summary(state: DataFrame) -> DataFrame:
    """Return the latest row and `row_count` per raw machine name and day, plus every row with no machine name."""
    # Give each row with no machine name a unique grouping key so it is never merged with another.
    period_expr = "IF(trim(machine) <> '', unix_date(date(ts)), monotonically_increasing_id()) AS period"
    latest_expr = f"max_by(struct({', '.join(state.drop('machine').columns)}), struct({', '.join(EVENT_ORDER)})) AS latest"
    daily_df = (
        state.selectExpr("*", period_expr)
        .groupBy("machine", "period")
        .agg(*to_columns(latest_expr, "count(*) AS row_count"))
    )
    return daily_df.selectExpr("machine", "latest.*", "row_count")


class UpdateHistory:
    """Log of all state rows received for machines matching `condition`, partitioned by day.

    A second table holds each machine's last update per day, partitioned by `until`, the end of the
    day of its next update's predecessor period (that is, the last day before the next update). Each
    machine has one row with a null `until`, which is enough to resume it when its rows arrive in
    order. Only late-arriving rows require reading the log.
    """

    def __init__(self, store: Store, condition: str = "true"):
        self.store, self.condition = store, condition
        self.log = store.table("received_updates", daily_partition("ts"))
        self.day_ends = store.table("received_day_ends", daily_partition("until"))

    def absorb(
        self, state: DataFrame, since: str = "ts", digest: DataFrame | None = None
    ) -> tuple[Rewind, DataFrame]:
        """Append new rows to the log and quarantine those with no machine name.

        Returns a rewind to each machine's earliest `since`, and the rows from that point on together
        with their `predecessors`. Pass the state's `daily_summary` as `digest` to avoid rescanning it
        for end-of-day rows and rows to quarantine.
        """
        valid_df = filter_valid_rows(state).where(self.condition)
        lookup_df = state if digest is None else digest.select(*state.columns)
        rewind = Rewind()
        if self.log.exists():
            rewind = Rewind.to_earliest(
                valid_df.selectExpr("machine", f"{since} AS since")
            )
        # This reads a snapshot of the log from before the append, so the two can run concurrently.
        reprocess_df = (
            None
            if rewind.is_total
            else union_by_name(
                valid_df, rewind.tail(self.log), self.predecessors(rewind)
            )
        )
        *_, reprocess_df = run_concurrently(
            self.store.spark,
            lambda: self.log.append(valid_df),
            lambda: self._update_day_ends(
                filter_valid_rows(lookup_df).where(self.condition), rewind
            ),
            lambda: self._quarantine(get_quarantine_rows(lookup_df)),
            lambda: None if rewind.is_total else materialize(reprocess_df),
        )
        return rewind, self.log.read() if rewind.is_total else reprocess_df

    def predecessors(self, rewind: Rewind) -> DataFrame:
        """Return each rewound machine's last update before its rewind point."""
        day_ends_df = rewind.tail(self.day_ends, "until").drop("until")
        mid_day_df = rewind.with_since(day_ends_df).where(
            "ts >= since AND date(ts) = date(since)"
        )
        same_day_df = Rewind.to_earliest(
            mid_day_df.selectExpr("machine", "date_trunc('day', since) AS since")
        ).tail(self.log)
        return latest_per_key(
            rewind.before(union_by_name(day_ends_df, same_day_df)),
            ["machine"],
            EVENT_ORDER,
        )

    def since(self, rewind: Rewind) -> DataFrame:
        """Return the rewound rows, plus each machine's preceding update for comparison with the first of them."""
        return materialize(
            union_by_name(rewind.tail(self.log), self.predecessors(rewind))
        )

    def _update_day_ends(self, df: DataFrame, rewind: Rewind) -> None:
        def build_day_ends(candidates_df: DataFrame) -> DataFrame:
            latest_df = latest_per_key(
                candidates_df.selectExpr("*", "date(ts) AS day"),
                ["machine", "day"],
                EVENT_ORDER,
            )
            return latest_df.selectExpr(
                "* EXCEPT (day)",
                f"lead({_END_OF_DAY}) OVER (PARTITION BY machine ORDER BY day) AS until",
            )

        if rewind.is_total:
            self.day_ends.overwrite(build_day_ends(df))
        else:
            stored_df = rewind.tail(self.day_ends, "until")
            self.day_ends.replace(
                stored_df,
                build_day_ends(union_by_name(stored_df.drop("until"), df)),
                ["seq"],
            )

    def _quarantine(self, invalid_df: DataFrame) -> None:
        table = self.store.table("quarantine", weekly_partition("ts"))
        if not table.exists():
            table.overwrite(invalid_df)
        elif not invalid_df.isEmpty():
            table.append(invalid_df.join(table.beside(invalid_df), "seq", "left_anti"))


class WriteHistory:
    """Log of all batch writes received, bucketed by batch ID."""

    def __init__(self, store: Store):
        self.log = bucketed_table(store, "received_writes", id_block("batch_id"))

    def absorb(self, writes: DataFrame) -> None:
        self.log.append(writes)

    def of(self, batches: DataFrame) -> DataFrame:
        """Return all writes for the given batches, reading only their buckets."""
        return materialize(
            self.log.beside(batches).join(batches, "batch_id", "left_semi")
        )
