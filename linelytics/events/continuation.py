"""Resume a replay from each batch's checkpointed state instead of reprocessing its full history.

A batch's *carryover* is all the state that can still affect later events:

    stop      the open stop: when it and its current segment began, and whether it is attributed to the adjoining line
    outage    the open breakdown
    pending   the time to which the next breakdown will be backdated
    stash     the counter snapshot that a power cut would commit
    stall     the open DE episode
    splice    the last paper splice, whose cooldown may still be active

Incremental replay reuses the full replay's rules. Each carryover field is converted into one or two
synthetic *seed rows* that reproduce it, with batch ids set so that only the matching rule fires. The
replay's operators process the seed rows together with the new updates, and each batch's previously
completed totals are added to the results.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from linelytics.config import Plant
from linelytics.events import breakdowns, segments, stalls
from linelytics.events.replay import EVENT_TOTALS, SEGMENT_TOTALS, Replay
from linelytics.events.strips import get_strip_lifecycle_updates
from linelytics.functions.clock import clock_seconds
from linelytics.functions.sql import to_columns, value_if, sum_exprs
from linelytics.operators.rows import filter_by_keys, merge, union_by_name
from linelytics.operators.sequences import Sequencer

CARRYOVER_COLUMN = "_carry"
TOTAL_COLUMNS = (*SEGMENT_TOTALS, *EVENT_TOTALS)


@dataclass(frozen=True)
class ReplayCheckpoint:
    """Replay state for a set of machines, as of just before their first new update."""

    # Batches that are still relevant, with `TOTAL_COLUMNS` and `CARRYOVER_COLUMN`.
    batches: DataFrame
    # The latest timestamped strip runs, and each machine's last strip splice.
    strips: DataFrame
    strip_splices: DataFrame
    # Existing segments of the batches that may receive new ones.
    segments: DataFrame


def get_totals_and_carryover(replay: Replay) -> DataFrame:
    """Return `TOTAL_COLUMNS` and `CARRYOVER_COLUMN` as of the replay's last update, for each batch with events."""
    replay.keep_all()
    updates_df = replay.owned
    stops_df = replay.stop_events
    plant = replay.plant
    openings_df = replay.breakdowns.selectExpr(
        "*", "opened_at AS ts", "open_seq AS seq"
    )
    # Only the latest row per batch is used from each source.
    sources = {
        "stop_began": (stops_df.where("event_kind = 'START'"), "ts, seq"),
        "stop_event": (stops_df, "ts, seq, event_kind"),
        "blame": (
            stalls.get_attributions_since_run_end(
                updates_df, stops_df, replay.by_batch
            ),
            "ts, seq, is_edge, blames",
        ),
        "outage": (openings_df.where("status = 'OPEN'"), "ts, seq, start_time"),
        "pending": (
            breakdowns.get_pending_starts(
                updates_df, replay.aborts, replay.breakdowns, plant
            ),
            "ts, seq, start_time",
        ),
        "stash_action": (
            segments.build_counter_snapshot_actions(
                updates_df, replay.breakdowns, plant
            ),
            "ts, seq, phase, stashes",
        ),
        "stall": (
            replay.stall_events.where("opens AND closing IS NULL"),
            "ts, seq, event_kind, start_time",
        ),
        "splice": (
            replay.paper_splices,
            "splice_time, seq, slot_time, counter_outfeed",
        ),
        "segment": (replay.segment_numbers, "segment_no"),
    }
    state_dfs = (
        df.selectExpr("batch_id", f"struct({fields}) AS {name}")
        for name, (df, fields) in sources.items()
    )
    agg_columns = to_columns(
        *sum_exprs(*TOTAL_COLUMNS), *(f"max({name}) AS {name}" for name in sources)
    )
    stop_expr = "struct(stop_began AS began, stop_event.ts, stop_event.seq, blame.blames IS TRUE AS blamed)"
    carryover_expr = f"""struct(
        {value_if("stop_event.event_kind IN ('START', 'SEGMENT')", stop_expr)} AS stop,
        outage,
        pending,
        {value_if("stash_action.stashes IS NOT NULL", "stash_action")} AS stash,
        stall,
        splice,
        coalesce(segment.segment_no, 0) AS segments) AS {CARRYOVER_COLUMN}"""
    return (
        union_by_name(replay.contributions, *state_dfs)
        .groupBy("batch_id")
        .agg(*agg_columns)
        .selectExpr("batch_id", *TOTAL_COLUMNS, carryover_expr)
    )


class IncrementalReplay(Replay):
    """Replay new updates on top of a `ReplayCheckpoint`. Machines without checkpointed state are replayed as usual.

    The output tables also contain the seed rows' events, which all predate their machine's first new
    update: the current state of open breakdowns, open episodes and last splices, plus placeholders for open stops.
    """

    def __init__(
        self,
        checkpoint: ReplayCheckpoint,
        changes_df: DataFrame,
        batches: DataFrame,
        strip_headers_df: DataFrame,
        by_machine: Sequencer,
        plant: Plant,
    ):
        self._past = checkpoint
        self._carried = checkpoint.batches.selectExpr(
            "machine", "batch_id", *TOTAL_COLUMNS, f"{CARRYOVER_COLUMN}.*"
        )
        # Subtract what the seed rows contribute when replayed, to avoid double counting.
        self._completed = self._carried.selectExpr(
            "batch_id",
            *SEGMENT_TOTALS,
            "coalesce(segments, 0) AS segments",
            "splicing_count - int(splice IS NOT NULL) AS splicing_count",
            "downtime_count - int(stop IS NOT NULL) AS downtime_count",
            f"""total_downtime_seconds - coalesce({clock_seconds("stop.began.ts", "stop.ts")}, 0)
                AS total_downtime_seconds""",
            "de_downtime_count - int(stall IS NOT NULL) AS de_downtime_count",
            "total_de_downtime_seconds",
        )
        super().__init__(changes_df, batches, strip_headers_df, by_machine, plant)

    def _with_owners(self, changes_df: DataFrame) -> DataFrame:
        pulse_ts_expr = "explode(array_distinct(array(splice_time, slot_time))) AS ts"
        seed_df = union_by_name(
            self._part("stop").selectExpr(
                "machine",
                "batch_id AS unended_id",
                "began.*",
                "11 AS prev_step",
                "8 AS step",
                "blamed AS de_not_ready",
            ),
            self._part("stop")
            .where("seq <> began.seq")
            .selectExpr(
                "machine",
                "batch_id AS unended_id",
                "ts",
                "seq",
                "8 AS prev_step",
                "9 AS step",
            ),
            self._part("stash").selectExpr(
                "machine",
                "batch_id AS running_id",
                "ts",
                "seq",
                "11 AS prev_step",
                "8 AS step",
                "stashes.*",
            ),
            self._part("stall").selectExpr(
                "machine",
                "batch_id AS running_id",
                "ts",
                "seq",
                *_rising_edge_exprs("de_not_ready"),
            ),
            self._part("splice")
            .selectExpr(
                "*",
                "batch_id AS unended_id",
                "batch_id AS uncleaned_id",
                "counter_outfeed AS outfeed",
            )
            .selectExpr(
                "machine",
                "unended_id",
                "uncleaned_id",
                pulse_ts_expr,
                "seq",
                "outfeed",
                *_pulse_exprs("end_roll"),
            ),
            get_strip_lifecycle_updates(self._past.strips),
            self._past.strip_splices.selectExpr(
                "machine", pulse_ts_expr, "seq", *_pulse_exprs("strip_splice")
            ),
        )
        return union_by_name(
            super()._with_owners(changes_df), seed_df.selectExpr("*", "0L AS run_ends")
        )

    def _part(self, field: str) -> DataFrame:
        return self._carried.where(f"{field} IS NOT NULL").selectExpr(
            "machine", "batch_id", f"{field}.*"
        )

    @cached_property
    def stop_events(self) -> DataFrame:
        return _apply_changes(
            super().stop_events,
            self._completed,
            ["batch_id"],
            stops_so_far="stops_so_far + change.downtime_count",
            seconds_so_far="seconds_so_far + change.total_downtime_seconds",
        )

    @property
    def aborts(self) -> DataFrame:
        """Stop aborts, plus seed aborts that restore open breakdowns and pending starts.

        A power-down abort opens a breakdown at the stop's timer; any other abort only sets the pending start.
        """
        seed_dfs = (
            self._part(field).selectExpr(
                "* EXCEPT (start_time)", "start_time AS timer", f"{step} AS step_to"
            )
            for field, step in (("outage", 0), ("pending", 7))
        )
        return union_by_name(super().aborts, *seed_dfs)

    @cached_property
    def stall_events(self) -> DataFrame:
        """Stall events, with the original kind and start time restored for carried-over episodes.

        A seed row reopens an episode as a plain stall, even if it began as a stop attributed to the adjoining line.
        """
        original_values = {
            "event_kind": "change.event_kind",
            "start_time": "change.start_time",
        }
        return _apply_changes(
            super().stall_events,
            self._part("stall"),
            ["batch_id", "seq"],
            **original_values,
        )

    @cached_property
    def paper_splices(self) -> DataFrame:
        splice_no_expr = "int(splice_no + change.splicing_count)"
        return _apply_changes(
            super().paper_splices,
            self._completed,
            ["batch_id"],
            splice_no=splice_no_expr,
        )

    @cached_property
    def strip_splices(self) -> DataFrame:
        splice_no_expr = "splice_no + change.splice_no - 1"
        return _apply_changes(
            super().strip_splices,
            self._past.strip_splices,
            ["strip_id"],
            splice_no=splice_no_expr,
        )

    @cached_property
    def feed_segments(self) -> DataFrame:
        self.keep("owned")
        existing_keys_df = self._past.segments.select("batch_id", "in_feed_seg")
        new_segment_dfs = (
            filter_by_keys(df, existing_keys_df, "left_anti")
            for df in (self.reset_segments, self.powercut_segments)
        )
        numbered_df = segments.feed_segments(*new_segment_dfs, self.by_batch)
        return _apply_changes(
            numbered_df,
            self._completed,
            ["batch_id"],
            segment_no="segment_no + change.segments",
        )

    @property
    def segment_numbers(self) -> DataFrame:
        return super().segment_numbers.union(
            self._completed.select("batch_id", "segments")
        )

    @property
    def contributions(self) -> DataFrame:
        return union_by_name(super().contributions, self._completed.drop("segments"))


def _rising_edge_exprs(signal: str) -> tuple[str, ...]:
    return f"false AS prev_{signal}", f"true AS {signal}"


def _pulse_exprs(signal: str) -> tuple[str, ...]:
    return "11 AS step", *_rising_edge_exprs(signal)


def _apply_changes(
    target_df: DataFrame, changes_df: DataFrame, keys: list[str], **assignments: str
) -> DataFrame:
    return merge(target_df, changes_df, keys, assignments).drop("merged")
