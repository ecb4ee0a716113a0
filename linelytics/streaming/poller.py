"""Streaming version of the polling service. Poll and cooldown state is persisted in tables to survive restarts."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from linelytics.config import Plant
from linelytics.events import polling
from linelytics.events.updates import (
    build_machine_sequencer,
    with_normalized_machine_names,
)
from linelytics.functions.machines import in_groups, is_polled
from linelytics.functions.sql import to_columns, sum_exprs
from linelytics.operators.rows import union_by_name
from linelytics.operators.sequences import Sequencer
from linelytics.session import run_concurrently
from linelytics.sources.layouts import daily_partition
from linelytics.sources.store import Store
from linelytics.streaming.history import UpdateHistory
from linelytics.streaming.rewind import VALID_UNTIL, Rewind
from linelytics.streaming.stamps import (
    BatchStamps,
    StripStamps,
    rewind_to_earliest_change,
)


def update_polled_runs(
    store: Store, plant: Plant, state: DataFrame, headers: DataFrame
) -> None:
    """Incrementally update the `polled_batches` and `polled_strip_runs` tables."""
    polled_filter = is_polled(plant)
    never_ends = in_groups(plant.cip_groups)
    headers, event_table = with_normalized_machine_names(headers).where(
        polled_filter
    ), store.table("poll_events", daily_partition("ts"))
    # A late update can change which row is polled for its second, so reprocess the whole second.
    rewind, updates = UpdateHistory(store, polled_filter).absorb(
        state, since="date_trunc('second', ts)"
    )
    diff_df = rewind.replace_tail(
        event_table,
        polling.detect_poll_events(updates, build_machine_sequencer(updates), plant),
    )
    rewind = rewind if rewind.is_total else rewind_to_earliest_change(diff_df, headers)
    if rewind.is_empty:
        return
    events = rewind.tail(event_table)
    sequencer = build_machine_sequencer(events, headers)
    recount = partial(_recount_pulses, store, rewind, sequencer, plant)

    def update_batches() -> None:
        stamps = BatchStamps(
            store,
            event_table,
            plant,
            settled=f"IF({never_ends}, start_time, first_end_time)",
        )
        batches = stamps.restamp(rewind, headers)
        recount(
            "polled_batches",
            "batch_id",
            batches,
            polling.assign_paper_pulses(events, batches, sequencer),
            polling.batch_table,
        )

    def update_strips() -> None:
        stamps = StripStamps(
            store, event_table, settled=f"IF({never_ends}, created_at, end_time)"
        )
        runs = stamps.restamp(rewind, headers)
        recount(
            "polled_strip_runs",
            "strip_id",
            runs,
            polling.assign_strip_pulses(events, runs, sequencer),
            polling.strip_table,
        )

    run_concurrently(store.spark, update_batches, update_strips)


def _recount_pulses(
    store: Store,
    rewind: Rewind,
    order: Sequencer,
    plant: Plant,
    name: str,
    key: str,
    runs: DataFrame,
    pulses: DataFrame,
    with_counts: Callable[..., DataFrame],
) -> None:
    """Debounce the rewound pulses and apply the resulting delta to the stored splice counts of the open `runs`."""
    run_table = store.table(name, daily_partition(VALID_UNTIL))
    splice_table = store.table(f"{name}_splices", daily_partition("ts"))
    if rewind.is_total:
        splice_table.overwrite(polling.debounce_splices(pulses, order, plant))
        counts = polling.count_splices_per_run(splice_table.read())
    else:
        candidates = union_by_name(
            pulses, rewind.lead_in(splice_table, plant.splice_cooldown_seconds)
        )
        diff_df = rewind.replace_tail(
            splice_table, polling.debounce_splices(candidates, order, plant)
        )
        stored_counts = rewind.tail(run_table, VALID_UNTIL).selectExpr(
            f"{key} AS run_id", "splicing_count"
        )
        counts_and_deltas = union_by_name(
            stored_counts, diff_df.selectExpr("run_id", "surplus AS splicing_count")
        )
        counts = counts_and_deltas.groupBy("run_id").agg(
            *to_columns(*sum_exprs("splicing_count"))
        )
    rewind.replace_tail(
        run_table, with_counts(runs, counts, VALID_UNTIL), VALID_UNTIL, [key]
    )
