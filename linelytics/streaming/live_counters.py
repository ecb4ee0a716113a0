"""Streaming snapshots of machine counters for each machine's open batch.

The open batch changes only a few times a day. `live_owners` maps each machine to it, so a typical
micro-batch is just a last-value aggregate joined to that table. Batch timestamps are recomputed only
after a new header, an effective start or end, or a late row from before the last such change.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from linelytics.config import Plant
from linelytics.events.ownership import with_batch_ids
from linelytics.events.updates import (
    get_current_state,
    build_machine_sequencer,
    filter_valid_rows,
    with_normalized_machine_names,
)
from linelytics.functions.machines import MOTOR_START, RUN_END, machine_name_like
from linelytics.functions.sql import to_columns
from linelytics.operators.rows import latest_per_key, union_by_name
from linelytics.session import run_concurrently, materialize
from linelytics.sources.layouts import OPEN, daily_partition
from linelytics.sources.store import Store
from linelytics.streaming.rewind import VALID_UNTIL, Rewind
from linelytics.streaming.stamps import BatchStamps, rewind_to_earliest_change

SNAPSHOT_ORDER = ("last_updated", "last_seq")
_COUNTER_EXPRS = ("infeed AS in_feed_mc", "outfeed AS out_feed_mc")
_SNAPSHOT_EXPRS = (
    "batch_id",
    "machine",
    *_COUNTER_EXPRS,
    "seq AS last_seq",
    "ts AS last_updated",
)


class LiveCounters:
    """Incrementally maintains `live_counters`, the latest counter values recorded while each batch was open."""

    def __init__(self, store: Store, plant: Plant):
        self.spark = store.spark
        self.watched = machine_name_like(plant.live_counter_machines)
        self.log = store.table("received_updates", daily_partition("ts"))
        self.counters = store.table("live_counters", daily_partition(VALID_UNTIL))
        self.owners = store.table("live_owners")
        # CIP cleaning is irrelevant here, so every batch is final at its first end.
        self.stamps = BatchStamps(store, self.log, replace(plant, cip_groups=()))

    def update(self, state: DataFrame, headers: DataFrame) -> None:
        updates = filter_valid_rows(state).where(self.watched)
        headers = with_normalized_machine_names(headers).where(self.watched)
        headers = headers.where("kind = 'PAPER'")
        append_to_log = partial(self.log.append, updates)
        if not self.log.exists():
            append_to_log()
            self._reassign(Rewind(), headers)
        elif run_concurrently(
            self.spark, partial(self._owners_stay, updates, headers), append_to_log
        )[0]:
            self._copy_last_values(updates)
        else:
            self._reassign(rewind_to_earliest_change(updates, headers), headers)

    def _owners_stay(self, updates: DataFrame, headers: DataFrame) -> bool:
        affects_assignment = f"ts <= changed_at OR {MOTOR_START} AND awaits_start OR {RUN_END} AND is_running"
        invalidating_updates = updates.join(self.owners.read(), "machine").where(
            affects_assignment
        )
        return union_by_name(
            invalidating_updates.select("machine"), headers.select("machine")
        ).isEmpty()

    def _copy_last_values(self, updates: DataFrame) -> None:
        snapshots = get_current_state(updates).join(
            self.owners.read().where("batch_id IS NOT NULL"), "machine"
        )
        candidates = union_by_name(
            self.counters.read_parts([OPEN]), snapshots.selectExpr(*_SNAPSHOT_EXPRS)
        )
        self.counters.append(
            latest_per_key(candidates, ["batch_id"], SNAPSHOT_ORDER), in_place_of=[OPEN]
        )

    def _reassign(self, rewind: Rewind, headers: DataFrame) -> None:
        batches = self.stamps.restamp(rewind, headers)
        snapshots = _latest_counter_snapshots(rewind.tail(self.log), batches)
        if not rewind.is_total:
            snapshots = materialize(snapshots)
            stored_snapshots = rewind.tail(self.counters, VALID_UNTIL).drop(VALID_UNTIL)
            # Look further back only for batches whose snapshot was reassigned to another batch and not replaced.
            invalidated_snapshots = rewind.after(stored_snapshots, "last_updated").join(
                snapshots, "batch_id", "left_anti"
            )
            horizon = Rewind.to_earliest(
                batches.join(invalidated_snapshots, "batch_id", "left_semi").selectExpr(
                    "machine", "created_at AS since"
                )
            )
            backfill_dfs = (
                []
                if horizon.is_empty
                else [
                    _latest_counter_snapshots(
                        horizon.tail(self.log), self.stamps.since(horizon)
                    )
                ]
            )
            candidates = union_by_name(
                snapshots,
                rewind.before(stored_snapshots, "last_updated"),
                *backfill_dfs,
            )
            snapshots = latest_per_key(candidates, ["batch_id"], SNAPSHOT_ORDER)
        snapshots_with_expiry = snapshots.join(
            batches.select("batch_id", VALID_UNTIL), "batch_id"
        )
        save_counters = partial(
            rewind.replace_tail,
            self.counters,
            snapshots_with_expiry,
            VALID_UNTIL,
            ["batch_id"],
        )
        run_concurrently(
            self.spark, save_counters, partial(self._save_owners, rewind, batches)
        )

    def _save_owners(self, rewind: Rewind, batches: DataFrame) -> None:
        lifecycle_df = batches.selectExpr(
            "*", "greatest(created_at, start_time, first_end_time) AS changed_at"
        )
        unchanged_dfs = []
        if not rewind.is_total:
            stored_owners = self.owners.read()
            lifecycle_df = union_by_name(
                lifecycle_df,
                rewind.with_since(stored_owners).select("machine", "changed_at"),
            )
            unchanged_dfs.append(rewind.others(stored_owners))
        owners = lifecycle_df.groupBy("machine").agg(
            *to_columns(
                "max(batch_id) FILTER (WHERE first_end_time IS NULL) AS batch_id",
                "any(batch_id IS NOT NULL AND start_time IS NULL) AS awaits_start",
                "any(start_time IS NOT NULL AND first_end_time IS NULL) AS is_running",
                "max(changed_at) AS changed_at",
            )
        )
        self.owners.overwrite(union_by_name(owners, *unchanged_dfs).hint("rebalance"))


def _latest_counter_snapshots(updates: DataFrame, batches: DataFrame) -> DataFrame:
    sequencer = build_machine_sequencer(updates)
    counters = sequencer.thin_copies(
        updates.selectExpr("machine", "ts", "seq", "step", "infeed", "outfeed")
    )
    assigned_df = with_batch_ids(counters, batches, sequencer).withColumnRenamed(
        "unended_id", "batch_id"
    )
    return latest_per_key(
        assigned_df.where("batch_id IS NOT NULL").selectExpr(*_SNAPSHOT_EXPRS),
        ["batch_id"],
        SNAPSHOT_ORDER,
    )
