"""Shared replay logic for streams that track production batches.

Most updates only advance counters and cannot change any event, so their machines are skipped.
Otherwise, a batch's events depend on its full history. Where no carryover state is available, the
stream extends the rewind to a *horizon*: the creation time of the oldest batch that the new rows can
affect. Earlier batches keep their stored results and are not read.
"""

from dataclasses import replace

from pyspark.sql import DataFrame

from linelytics.config import Plant
from linelytics.events.replay import Replay
from linelytics.events.updates import (
    build_machine_sequencer,
    filter_valid_rows,
    filter_significant_updates,
    with_normalized_machine_names,
)
from linelytics.functions.sql import to_columns, is_in
from linelytics.operators.rows import union_by_name
from linelytics.operators.sequences import Sequencer, hot_keys
from linelytics.session import materialize
from linelytics.sources.layouts import daily_partition
from linelytics.sources.store import Store
from linelytics.streaming.history import UpdateHistory, daily_summary
from linelytics.streaming.rewind import Rewind
from linelytics.streaming.stamps import BatchStamps, rewind_to_earliest_change

IS_OPEN_AT_REWIND = "(first_end_time < since) IS NOT TRUE"


class LineHistory:
    """Stores the significant updates and batch lifecycle timestamps needed to replay any batch."""

    def __init__(self, store: Store, plant: Plant):
        self.plant = plant
        self.received = UpdateHistory(store)
        self.changes = store.table("significant_updates", daily_partition("ts"))
        self.stamps = BatchStamps(store, self.changes, plant)

    def absorb(self, state: DataFrame, headers: DataFrame) -> tuple[Rewind, DataFrame]:
        """Store new rows and rewind the machines that have changed significant updates or a new header.

        Returns that rewind and the diff of significant updates (see `diff_rows`).
        """
        # The first micro-batch holds the whole backlog, so compute everything needed besides the log in one pass.
        summary_df = (
            None if self.received.log.exists() else materialize(daily_summary(state))
        )
        rewind, updates = self.received.absorb(state, digest=summary_df)
        sequencer = (
            _log_sequencer(updates, summary_df)
            if rewind.is_total
            else build_machine_sequencer(updates)
        )
        diff_df = rewind.replace_tail(
            self.changes, filter_significant_updates(updates, sequencer, self.plant)
        )
        return (
            rewind
            if rewind.is_total
            else rewind_to_earliest_change(
                diff_df, with_normalized_machine_names(headers)
            )
        ), diff_df

    def late_machines(self, rewind: Rewind, diff_df: DataFrame) -> Rewind:
        """Restrict the rewind to machines whose rewound range contains a previously stored significant update."""
        unchanged_df = rewind.tail(self.changes).join(diff_df, "seq", "left_anti")
        late_machines_df = union_by_name(
            unchanged_df.select("machine"),
            diff_df.where("surplus < 0").select("machine"),
        )
        return Rewind.to_earliest(rewind.with_since(late_machines_df))

    def order(self, headers: DataFrame) -> Sequencer:
        """Build a machine sequencer over all significant updates, to be shared by the steps of a full recompute."""
        return build_machine_sequencer(self.changes.read(), headers)

    def replay(
        self,
        horizon: Rewind,
        batches: DataFrame,
        strips: DataFrame | None = None,
        order: Sequencer | None = None,
    ) -> Replay:
        """Build a replay that is exact for batches and strip runs created at or after the horizon."""
        changes = horizon.tail(self.changes)
        return Replay(
            changes,
            batches,
            strips,
            order or build_machine_sequencer(changes, batches),
            self.plant,
        )


def _log_sequencer(log_df: DataFrame, summary_df: DataFrame) -> Sequencer:
    """Build a machine sequencer for the stored log, using its `daily_summary` to identify hot keys.

    Log files are sorted by machine, so listing the hot machines lets the scans that compute slice
    boundaries and initial state skip all other machines.
    """
    hot_machines, row_count = hot_keys(filter_valid_rows(summary_df), "machine")
    is_hot = is_in("machine", hot_machines)
    return replace(
        build_machine_sequencer(log_df.where(is_hot), keep_sample=bool(hot_machines)),
        hot=is_hot,
        measured_rows=row_count,
    )


def extend_rewind_to_runs(rewind: Rewind, *runs: DataFrame) -> Rewind:
    """Extend the rewind back to the creation time of the given batches and strip runs."""
    return rewind.further(
        *(df.selectExpr("machine", "created_at AS since") for df in runs)
    )


def filter_from_min_batch_id(
    batches: DataFrame, target_batches: DataFrame
) -> DataFrame:
    """Return each machine's batches with an ID at or above its minimum ID in `target_batches`."""
    min_ids = target_batches.groupBy("machine").agg(
        *to_columns("min(batch_id) AS lowest_id")
    )
    filtered_df = batches.join(min_ids, "machine").where("batch_id >= lowest_id")
    return filtered_df.selectExpr("machine", "batch_id", "created_at")
