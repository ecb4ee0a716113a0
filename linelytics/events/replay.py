"""Event pipeline that derives every table from a single replay of the log.

log -> significant updates -> batch lifecycle -> enriched updates -+-> splices, resets, CIP log
                                                                   +-> stops -+-> DE episodes
                                                                              +-> breakdowns -> power cuts
"""

from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame

from linelytics.config import PLANT, Plant
from linelytics.events import (
    breakdowns,
    lifecycle,
    ownership,
    segments,
    splices,
    stalls,
    stops,
    strips,
    updates,
)
from linelytics.functions.machines import COUNTERS, PULSES, in_groups
from linelytics.functions.sql import to_columns, sum_exprs, zero_fill_exprs
from linelytics.operators.rows import union_by_name
from linelytics.operators.sequences import Sequencer
from linelytics.session import run_concurrently, materialize
from linelytics.sources.source import Source

READING_COLUMNS = (*PULSES, "de_not_ready", *COUNTERS)
SEGMENT_TOTALS = ("in_feed_seg", "out_feed_seg")
EVENT_TOTALS = (
    "splicing_count",
    "downtime_count",
    "total_downtime_seconds",
    "de_downtime_count",
    "total_de_downtime_seconds",
)
# Tables that `keep` can materialize, grouped into stages that depend only on earlier stages.
MATERIALIZATION_STAGES = (
    ("owned",),
    ("stop_events", "paper_splices", "strip_splices"),
    ("breakdowns", "stall_events"),
    ("feed_segments",),
)


class Replay:
    """Lazily derived event tables.

    `significant_updates` is the output of `filter_significant_updates` and `batches` is the output
    of `compute_batch_lifecycle`. `strip_headers` is only required for the strip tables. Use
    `Replay.of_log` to start from the raw tables.
    """

    def __init__(
        self,
        significant_updates: DataFrame,
        batches: DataFrame,
        strip_headers: DataFrame | None,
        machine_sequencer: Sequencer,
        plant: Plant,
    ):
        self.batches = batches
        self.strip_headers = strip_headers
        self.by_machine = machine_sequencer
        self.plant = plant
        self._kept = set()
        self.owned = self._with_owners(significant_updates)
        self.by_batch = self._batch_order()

    @classmethod
    def of_log(
        cls,
        state: DataFrame,
        headers: DataFrame,
        plant: Plant = PLANT,
        *,
        groups: Sequence[str] | None = None,
        readings: Sequence[str] = READING_COLUMNS,
        keep_sample: bool = False,
    ) -> "Replay":
        """Build a replay from the raw tables, using the full log by default.

        Machines are independent, so `groups` can safely restrict the replay to some machine groups.
        `readings` lists the columns needed in addition to the steps; the rest are pruned from the read.
        `keep_sample` is passed to `Sequencer.fit` when profiling the log.
        """
        valid_updates = updates.filter_valid_rows(
            state.selectExpr("machine", "ts", "seq", "step", "final_cip", *readings)
        )
        if groups is not None:
            valid_updates = valid_updates.where(in_groups(groups))
            headers = updates.with_normalized_machine_names(headers).where(
                in_groups(groups)
            )
        sequencer = updates.build_machine_sequencer(
            valid_updates, headers, keep_sample=keep_sample
        )
        significant_updates = materialize(
            updates.filter_significant_updates(valid_updates, sequencer, plant)
        )
        if sequencer.cuts:
            # Re-estimate skew: a machine with a high write rate may still have few events.
            sequencer = updates.build_machine_sequencer(significant_updates, headers)
        batches = materialize(
            lifecycle.compute_batch_lifecycle(
                significant_updates,
                lifecycle.filter_batch_headers(headers),
                sequencer,
                plant,
            )
        )
        return cls(
            significant_updates,
            batches,
            strips.strip_headers(headers),
            sequencer,
            plant,
        )

    @classmethod
    def of_source(
        cls, source: Source, plant: Plant = PLANT, **options: Sequence[str] | bool
    ) -> "Replay":
        """Build a replay from a source's tables, forwarding `options` to `of_log`."""
        return cls.of_log(
            source.read("machine_state"), source.read("run_headers"), plant, **options
        )

    def keep(self, *table_names: str) -> None:
        """Eagerly materialize the given tables once, so downstream tables can reuse them."""
        for stage in MATERIALIZATION_STAGES:
            pending_tables = [
                name for name in stage if name in table_names and name not in self._kept
            ]
            actions = [
                partial(materialize, getattr(self, name)) for name in pending_tables
            ]
            for name, df in zip(
                pending_tables, run_concurrently(self.batches.sparkSession, *actions)
            ):
                setattr(self, name, df)
                self._kept.add(name)

    def keep_all(self) -> None:
        self.keep(*(name for stage in MATERIALIZATION_STAGES for name in stage))

    def _with_owners(self, significant_updates: DataFrame) -> DataFrame:
        return ownership.with_batch_ids(
            significant_updates, self.batches, self.by_machine
        )

    def _batch_order(self) -> Sequencer:
        """Build the per-batch sequencer. Skew is re-estimated, as a hot machine usually splits into normal-sized batches."""
        if not self.by_machine.cuts:
            return self.by_machine.within("batch_id")
        self.keep("owned")
        batch_ids_expr = "explode(array_compact(array_distinct(array(running_id, unended_id, uncleaned_id)))) AS batch_id"
        events = self.owned.selectExpr("machine", "ts", "seq", batch_ids_expr)
        return Sequencer.fit(["machine", "batch_id"], updates.EVENT_ORDER, events)

    @cached_property
    def cip_log(self) -> DataFrame:
        return ownership.cip_log(self.owned, self.plant)

    @cached_property
    def strip_runs(self) -> DataFrame:
        return strips.strip_runs(self.owned, self.strip_headers, self.by_machine)

    @cached_property
    def strip_splices(self) -> DataFrame:
        return splices.strip_splices(
            self.owned, self.strip_headers, self.by_machine, self.plant
        )

    @cached_property
    def paper_splices(self) -> DataFrame:
        return splices.paper_splices(self.owned, self.by_batch, self.plant)

    @cached_property
    def stop_events(self) -> DataFrame:
        return stops.stop_events(self.owned, self.by_batch, self.plant)

    @property
    def aborts(self) -> DataFrame:
        return self.stop_events.where("event_kind = 'ABORT'")

    @cached_property
    def breakdowns(self) -> DataFrame:
        self.keep("owned")
        return breakdowns.breakdowns(self.owned, self.aborts, self.by_batch, self.plant)

    @cached_property
    def stall_events(self) -> DataFrame:
        self.keep("owned")
        return stalls.stall_events(self.owned, self.stop_events, self.by_batch)

    @cached_property
    def reset_segments(self) -> DataFrame:
        return segments.reset_segments(self.owned, self.plant)

    @cached_property
    def powercut_segments(self) -> DataFrame:
        self.keep("owned")
        return segments.powercut_segments(
            self.owned, self.breakdowns, self.by_batch, self.plant
        )

    @cached_property
    def feed_segments(self) -> DataFrame:
        self.keep("owned")
        return segments.feed_segments(
            self.reset_segments, self.powercut_segments, self.by_batch
        )

    @property
    def segment_numbers(self) -> DataFrame:
        return self.feed_segments.select("batch_id", "segment_no")

    @property
    def contributions(self) -> DataFrame:
        """Per-event increments to the batch totals."""
        self.keep("owned", "stop_events")
        return union_by_name(
            self.feed_segments.selectExpr("batch_id", *SEGMENT_TOTALS),
            self.paper_splices.selectExpr("batch_id", "1 AS splicing_count"),
            self.stop_events.selectExpr(
                "batch_id",
                "stops_change AS downtime_count",
                "seconds_change AS total_downtime_seconds",
            ),
            stalls.de_episodes(self.stall_events).selectExpr(
                "batch_id",
                "1 AS de_downtime_count",
                "duration_seconds AS total_de_downtime_seconds",
            ),
        )

    @cached_property
    def batch_totals(self) -> DataFrame:
        return self.contributions.groupBy("batch_id").agg(
            *to_columns(*sum_exprs(*SEGMENT_TOTALS, *EVENT_TOTALS))
        )

    @cached_property
    def batch_rows(self) -> DataFrame:
        return build_batch_table(self.batches, self.batch_totals)

    @cached_property
    def counted_batches(self) -> DataFrame:
        """Batches with corrected counters and splice counts, for reports that do not need downtime."""
        counter_losses = self.feed_segments.selectExpr("batch_id", *SEGMENT_TOTALS)
        contributions = union_by_name(
            counter_losses, self.paper_splices.selectExpr("batch_id", "1 AS splices")
        )
        totals = contributions.groupBy("batch_id").agg(
            *to_columns(*sum_exprs(*SEGMENT_TOTALS, "splices"))
        )
        corrected_batches = segments.with_corrected_counters(
            self.batches.join(totals, "batch_id", "left")
        )
        return corrected_batches.selectExpr(
            "*", "coalesce(splices, 0) AS splicing_count"
        )

    def batch_event_tables(self) -> dict[str, DataFrame]:
        """Return the output tables whose rows belong to a batch, keyed by table name."""
        self.keep_all()
        return {
            "stop_log": stops.stop_log(self.stop_events),
            "breakdowns": breakdowns.build_breakdown_log(self.breakdowns),
            "de_episodes": stalls.de_episodes(self.stall_events),
            "feed_segments": self.feed_segments,
            "paper_splices": self.paper_splices,
        }


def build_batch_table(
    batches: DataFrame, totals: DataFrame, *extra_columns: str
) -> DataFrame:
    """Build the batch table from lifecycle times, corrected counters and event totals."""
    return segments.with_corrected_counters(
        batches.join(totals, "batch_id", "left")
    ).selectExpr(
        "batch_id",
        "machine",
        "product_date",
        "product_id",
        "start_time",
        "end_time",
        "end_time_cip",
        "in_feed_mc",
        "out_feed_mc",
        "in_feed_de_mc",
        "sampling_waste",
        *zero_fill_exprs(*EVENT_TOTALS),
        *extra_columns,
    )
