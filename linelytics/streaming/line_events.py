"""Streaming updates to the batch table and its event tables.

Each stored batch row includes its in-progress carryover state. A machine whose significant updates
arrive in order resumes from that state, however long its batches have run. A machine with a late
update is instead replayed from its horizon, which also rebuilds the state. A single replay handles both.
"""

from functools import partial

from pyspark.sql import DataFrame

from linelytics.config import Plant
from linelytics.events.continuation import (
    CARRYOVER_COLUMN,
    IncrementalReplay,
    ReplayCheckpoint,
    get_totals_and_carryover,
)
from linelytics.events.replay import SEGMENT_TOTALS, Replay, build_batch_table
from linelytics.events.strips import STRIP_HEADER_COLUMNS
from linelytics.events.updates import build_machine_sequencer
from linelytics.functions.clock import clock_seconds
from linelytics.functions.machines import COUNTER_RESET, POWER_DOWN, in_groups
from linelytics.functions.sql import to_columns
from linelytics.operators.rows import union_by_name
from linelytics.operators.sequences import lag_value
from linelytics.session import run_concurrently, materialize
from linelytics.sources.layouts import daily_partition
from linelytics.sources.store import Store
from linelytics.streaming.replays import (
    IS_OPEN_AT_REWIND,
    LineHistory,
    filter_from_min_batch_id,
    extend_rewind_to_runs,
)
from linelytics.streaming.rewind import VALID_UNTIL, Rewind
from linelytics.streaming.stamps import StripStamps

# Per table, the column recording when a row became final. While it is null, the row is in the open partition.
FINALIZED_AT_COLUMNS = {
    "batches": VALID_UNTIL,
    "stop_log": "ts",
    "breakdowns": VALID_UNTIL,
    "de_episodes": "end_time",
    "feed_segments": "reset_time",
    "paper_splices": VALID_UNTIL,
    "strip_splices": VALID_UNTIL,
}


class LineEvents:
    """Incrementally maintains `batches` and the event tables. Stored batches also include their segment totals."""

    def __init__(self, store: Store, plant: Plant):
        self.spark, self.plant = store.spark, plant
        self.line = LineHistory(store, plant)
        self.strips = StripStamps(store, self.line.changes, settled="created_at")
        self.tables = {
            name: store.table(name, daily_partition(time_col))
            for name, time_col in FINALIZED_AT_COLUMNS.items()
        }

    def update(self, state: DataFrame, headers: DataFrame) -> None:
        rewind, diff_df = self.line.absorb(state, headers)
        if rewind.is_empty:
            return
        sequencer = self.line.order(headers) if rewind.is_total else None
        restamp_tasks = [
            partial(stamps.restamp, rewind, headers, sequencer)
            for stamps in (self.line.stamps, self.strips)
        ]
        if rewind.is_total:
            batches, strips = run_concurrently(self.spark, *restamp_tasks)
            self._store(
                rewind,
                self.line.replay(
                    rewind, batches, strips.select(*STRIP_HEADER_COLUMNS), sequencer
                ),
                batches,
            )
            return

        old_batches = self.line.stamps.runs.since(rewind)
        old_strips = self.strips.runs.since(rewind)
        batches, strips, stored_batches, late_rewind, segments = run_concurrently(
            self.spark,
            *restamp_tasks,
            partial(materialize, self._stored(rewind, "batches")),
            partial(self.line.late_machines, rewind, diff_df),
            partial(self._segments_to_compare, rewind, old_batches),
        )
        horizon = rewind
        replay_batches = batches
        unaffected_batches = None
        if not late_rewind.is_empty:
            affected_batches = materialize(
                _affected_batches(
                    *map(late_rewind.with_since, (old_batches, batches)), self.plant
                )
            )
            horizon = extend_rewind_to_runs(
                rewind, affected_batches, late_rewind.with_since(strips)
            )
            # A batch with a higher ID may have committed an open batch's pending state before being finalized itself.
            horizon = extend_rewind_to_runs(
                horizon,
                filter_from_min_batch_id(
                    self.line.stamps.runs.since(horizon), affected_batches
                ),
            )
            replay_batches = self.line.stamps.since(horizon)
            unaffected_batches = late_rewind.with_since(stored_batches).join(
                affected_batches, "batch_id", "left_anti"
            )

        checkpoint = ReplayCheckpoint(
            late_rewind.others(stored_batches),
            late_rewind.others(old_strips),
            late_rewind.others(self._stored(rewind, "strip_splices")),
            late_rewind.others(segments),
        )
        changes = horizon.tail(self.line.changes)
        sequencer = build_machine_sequencer(changes, replay_batches)
        replay = IncrementalReplay(
            checkpoint,
            changes,
            replay_batches,
            strips.select(*STRIP_HEADER_COLUMNS),
            sequencer,
            self.plant,
        )
        self._store(rewind, replay, batches, unaffected_batches)

    def _stored(self, rewind: Rewind, table_name: str) -> DataFrame:
        return rewind.tail(self.tables[table_name], FINALIZED_AT_COLUMNS[table_name])

    def _segments_to_compare(self, rewind: Rewind, batches: DataFrame) -> DataFrame:
        """Read the running batch's segments where counters may reset, since a batch logs each infeed value only once."""
        reset_events = rewind.tail(self.line.changes).where(
            f"{COUNTER_RESET} OR {POWER_DOWN}"
        )
        running_batches = (
            rewind.with_since(batches)
            .where(IS_OPEN_AT_REWIND)
            .join(reset_events, "machine", "left_semi")
        )
        return self._stored(
            Rewind.to_earliest(
                running_batches.selectExpr("machine", "start_time AS since")
            ),
            "feed_segments",
        )

    def _store(
        self,
        rewind: Rewind,
        replay: Replay,
        batches: DataFrame,
        unaffected_batches: DataFrame | None = None,
    ) -> None:
        """Replace all rows that were not final at the rewind point, preserving results for `unaffected_batches`."""
        outputs = replay.batch_event_tables() | {"strip_splices": replay.strip_splices}
        breakdowns = outputs["breakdowns"].selectExpr(
            "*", f"IF(status = 'OPEN', NULL, log_time) AS {VALID_UNTIL}"
        )
        totals = get_totals_and_carryover(replay)
        if not rewind.is_total:
            recomputed_batches = (
                batches
                if unaffected_batches is None
                else batches.join(unaffected_batches, "batch_id", "left_anti")
            )
            breakdowns = union_by_name(
                breakdowns.join(recomputed_batches, "batch_id", "left_semi"),
                self._stored(rewind, "breakdowns").join(
                    recomputed_batches, "batch_id", "left_anti"
                ),
            )
            if unaffected_batches is not None:
                outputs["paper_splices"] = outputs["paper_splices"].join(
                    recomputed_batches, "batch_id", "left_semi"
                )
                totals = union_by_name(
                    totals.join(recomputed_batches, "batch_id", "left_semi"),
                    unaffected_batches.select(*totals.columns),
                )
        outputs |= {
            "breakdowns": breakdowns,
            "batches": build_batch_table(
                batches, totals, *SEGMENT_TOTALS, CARRYOVER_COLUMN, VALID_UNTIL
            ),
        }

        def write_table(table_name: str, df: DataFrame) -> None:
            if table_name.endswith("_splices"):
                self._replace_splices(rewind, table_name, df, replay)
            else:
                rewind.replace_tail(
                    self.tables[table_name], df, FINALIZED_AT_COLUMNS[table_name]
                )

        run_concurrently(
            self.spark, *(partial(write_table, *output) for output in outputs.items())
        )

    def _replace_splices(
        self, rewind: Rewind, table_name: str, splices: DataFrame, replay: Replay
    ) -> None:
        """Replace the rewound splices, keeping each one open until its machine's next splice.

        Signal bounce can change a splice's `slot_time` for up to one cooldown period.
        """
        cooldown_rewind = rewind.earlier(self.plant.splice_cooldown_seconds)
        if not rewind.is_total:
            splices = cooldown_rewind.after(splices, "splice_time")
            existing_splices = rewind.before(
                self._stored(cooldown_rewind, table_name).drop(VALID_UNTIL),
                "splice_time",
            )
            splices = union_by_name(
                splices, existing_splices.join(splices, "seq", "left_anti")
            )
        splices_with_expiry = replay.by_machine.backwards().scan(
            splices.selectExpr("*", "splice_time AS ts"),
            **{VALID_UNTIL: lag_value("splice_time")},
        )
        cooldown_rewind.replace_tail(
            self.tables[table_name],
            splices_with_expiry.drop("ts"),
            VALID_UNTIL,
            ["seq"],
        )


def _affected_batches(
    old_batches: DataFrame, new_batches: DataFrame, plant: Plant
) -> DataFrame:
    """Return the batches from the lowest ID that a rewound update can belong to, under old or new timestamps.

    Candidates are batches not yet ended or cleaned (CIP) at the rewind point, except that a batch
    that is never cleaned masks all lower IDs. A signal can only bypass it during the CIP cooldown,
    to void a breakdown of the highest *ended* batch. Higher IDs are always included, because their
    breakdowns commit a lower batch's pending state.
    """
    is_awaiting_cip = f"{in_groups(plant.cip_groups)} AND end_time_cip IS NULL"
    in_cip_cooldown = (
        f"any({clock_seconds('end_time_cip', 'since')} < {plant.cip_cooldown_seconds})"
    )
    min_id_expr = f"""least(
        min(batch_id) FILTER (WHERE {IS_OPEN_AT_REWIND} OR end_time_cip >= since),
        max(batch_id) FILTER (WHERE {is_awaiting_cip} AND created_at < since),
        IF({in_cip_cooldown}, max(batch_id) FILTER (WHERE {is_awaiting_cip} AND first_end_time < since), NULL)
    ) AS batch_id"""
    return filter_from_min_batch_id(
        new_batches,
        union_by_name(
            *(
                df.groupBy("machine").agg(*to_columns(min_id_expr))
                for df in (old_batches, new_batches)
            )
        ),
    )
