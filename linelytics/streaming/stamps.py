"""Incremental lifecycle tables for batches and strip runs, which reuse stored timestamps to avoid a full replay."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from linelytics.config import Plant
from linelytics.events import strips
from linelytics.events.lifecycle import filter_batch_headers, compute_batch_lifecycle
from linelytics.events.updates import EVENT_ORDER, build_machine_sequencer
from linelytics.functions.machines import RUN_END, in_groups
from linelytics.functions.sql import to_columns
from linelytics.operators.rows import latest_per_key, union_by_name
from linelytics.operators.sequences import Sequencer, lowest
from linelytics.session import materialize
from linelytics.sources.layouts import daily_partition
from linelytics.sources.store import Store, Table
from linelytics.streaming.rewind import VALID_UNTIL, Rewind

HEADER_COLUMNS = ("batch_id", "machine", "product_date", "product_id", "created_at")


class RunTable:
    """A table of batches or strip runs, partitioned by each run's `VALID_UNTIL` time.

    A run stays active until its `settled` time (a nullable SQL timestamp expression) has passed and
    its machine has a run with a higher `key`. An incremental update therefore reads only the active
    runs. Other tables with one row per run use the same partitioning, so they need no lookup by id.
    """

    def __init__(self, store: Store, name: str, key: str, settled: str):
        self.table = store.table(name, daily_partition(VALID_UNTIL))
        self.key = key
        self.settled = settled

    def since(self, rewind: Rewind) -> DataFrame:
        """Return the rewound machines' runs that are active at or after the rewind point."""
        return rewind.tail(self.table, VALID_UNTIL).drop(VALID_UNTIL)

    def replace(
        self, rewind: Rewind, runs: DataFrame, unstored: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the runs active since the rewind point with `runs`, and return them with `VALID_UNTIL`."""
        descending_sequencer = Sequencer.fit(["machine"], [self.key], runs).backwards()
        runs_with_validity = descending_sequencer.scan(
            runs, overtaken=lowest("created_at").before
        ).selectExpr(
            "* EXCEPT (overtaken)",
            f"CASE {self.settled} > overtaken WHEN true THEN {self.settled} WHEN false THEN overtaken END AS {VALID_UNTIL}",
        )
        rewind.replace_tail(
            self.table, runs_with_validity.drop(*unstored), VALID_UNTIL, [self.key]
        )
        return runs_with_validity


def rewind_to_earliest_change(updates: DataFrame, headers: DataFrame) -> Rewind:
    """Rewind each machine to the earliest timestamp among its updates and headers."""
    return Rewind.to_earliest(
        updates.selectExpr("machine", "ts AS since"),
        headers.selectExpr("machine", "created_at AS since"),
    )


class StripStamps:
    """Maintains the output of `compute_strip_lifecycle` incrementally.

    `updates` is a date-partitioned table with at least the updates that can set a run's timestamps.
    """

    def __init__(self, store: Store, updates: Table, settled: str):
        self.updates = updates
        self.runs = RunTable(store, "strip_stamps", "strip_id", settled)

    def restamp(
        self, rewind: Rewind, headers: DataFrame, sequencer: Sequencer | None = None
    ) -> DataFrame:
        """Recompute and return the runs active since the rewind point.

        Updates from before that point are reconstructed from the stored timestamps.
        """
        updates = rewind.tail(self.updates)
        strip_headers = strips.strip_headers(headers)
        if not rewind.is_total:
            stored_runs = self.runs.since(rewind)
            updates = union_by_name(
                updates, rewind.before(strips.get_strip_lifecycle_updates(stored_runs))
            )
            strip_headers = union_by_name(
                strip_headers, stored_runs.select(*strips.STRIP_HEADER_COLUMNS)
            )
        strip_runs = strips.compute_strip_lifecycle(
            updates,
            strip_headers,
            sequencer or build_machine_sequencer(updates, strip_headers),
        )
        return self.runs.replace(rewind, materialize(strip_runs))


class BatchStamps:
    """Maintains the output of `compute_batch_lifecycle` incrementally.

    `updates` is a date-partitioned table with at least the updates that can set a batch's timestamps.
    By default, a batch is final when it ends, or on a CIP machine when its post-cleaning cooldown expires.
    """

    def __init__(
        self, store: Store, updates: Table, plant: Plant, settled: str | None = None
    ):
        self.updates, self.plant = updates, plant
        cooldown_end_expr = (
            f"end_time_cip + INTERVAL {plant.cip_cooldown_seconds} SECONDS"
        )
        settled = (
            settled
            or f"IF({in_groups(plant.cip_groups)}, {cooldown_end_expr}, first_end_time)"
        )
        self.runs = RunTable(
            store,
            "batch_stamps",
            "batch_id",
            f"IF(machine IS NULL, created_at, {settled})",
        )

    def restamp(
        self, rewind: Rewind, headers: DataFrame, sequencer: Sequencer | None = None
    ) -> DataFrame:
        """Insert the new batches in `headers`, recompute those active since the rewind point, and return them.

        Timestamps before that point are final, so replaying only the updates that set them reproduces them.
        """
        if rewind.is_total:
            batches = self._stamp(
                self.updates.read(), filter_batch_headers(headers), sequencer
            )
        else:
            stored_batches = self.runs.since(rewind)
            prior_updates = union_by_name(
                rewind.before(_stamping_updates(stored_batches)),
                self._last_run_ends(rewind, stored_batches),
            )
            updates = materialize(
                union_by_name(prior_updates, rewind.tail(self.updates))
            )
            batches = self._stamp(
                updates,
                union_by_name(
                    stored_batches.select(*HEADER_COLUMNS),
                    filter_batch_headers(headers),
                ),
                sequencer,
            )
        # These two columns are not persisted because they depend on which batches were processed together.
        return self.runs.replace(
            rewind, batches, unstored=("awaiting_after_end", "awaiting_after_cip")
        )

    def since(self, horizon: Rewind) -> DataFrame:
        """Return the batches needed to assign each update at or after `horizon` to its batch."""
        stored_batches = self.runs.since(horizon)
        return self._stamp(
            _stamping_updates(stored_batches), stored_batches.select(*HEADER_COLUMNS)
        )

    def _last_run_ends(self, rewind: Rewind, stored_batches: DataFrame) -> DataFrame:
        """Return each machine's last run end before the rewind point, where a later one has overwritten it.

        A late-arriving cleaning would make that earlier run end the final one.
        """
        extended_batches = rewind.with_since(stored_batches).where(
            "first_end_time < since AND end_time >= since"
        )
        lookback = Rewind.to_earliest(
            extended_batches.groupBy("machine").agg(
                *to_columns("max(first_end_time) AS since")
            )
        )
        return latest_per_key(
            rewind.before(lookback.tail(self.updates).where(RUN_END)),
            ["machine"],
            EVENT_ORDER,
        )

    def _stamp(
        self, updates: DataFrame, headers: DataFrame, sequencer: Sequencer | None = None
    ) -> DataFrame:
        return materialize(
            compute_batch_lifecycle(
                updates,
                headers,
                sequencer or build_machine_sequencer(updates, headers),
                self.plant,
            )
        )


def _stamping_updates(batches: DataFrame) -> DataFrame:
    """Reconstruct the updates that set the lifecycle timestamps of `batches`."""
    unpivot_expr = """stack(4,
        10, start_time, start_seq, NULL,
        13, first_end_time, first_end_seq, NULL,
        13, end_time, end_seq, struct(raw_infeed AS infeed, raw_outfeed AS outfeed, raw_infeed_de AS infeed_de),
        14, end_time_cip, cip_seq, NULL) AS (step, ts, seq, counters)"""
    return (
        batches.selectExpr("machine", unpivot_expr)
        .where("ts IS NOT NULL")
        .groupBy("machine", "ts", "seq", "step")
        .agg(*to_columns("max(counters) AS counters"))
        .selectExpr("* EXCEPT (counters)", "step = 14 AS final_cip", "counters.*")
    )
