"""Streaming jobs.

Each job processes all available input and returns its main table, or runs indefinitely if `pacing`
sets a trigger interval. Restarting with the same `output_dir` resumes from the checkpoint. Each
stream needs its own output directory.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from linelytics.config import PLANT, Plant
from linelytics.events.replay import SEGMENT_TOTALS
from linelytics.events.updates import build_machine_overview, filter_valid_rows
from linelytics.session import scratch_folder
from linelytics.sources.source import Source
from linelytics.sources.store import Store
from linelytics.streaming import (
    baskets,
    guard,
    landing,
    line_events,
    live_counters,
    poller,
    run_tracker,
    signals,
)
from linelytics.streaming.increments import (
    AVAILABLE_NOW,
    Pacing,
    process_micro_batches,
    process_table_streams,
)
from linelytics.warehouse.extracts import RESENDS, TRANSACTIONS

LOG_TABLES = ("machine_state",)
LOG_AND_HEADER_TABLES = ("machine_state", "run_headers")
LOG_HEADER_AND_WRITE_TABLES = ("machine_state", "run_headers", "batch_writes")


def stream_machine_state(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    pacing: Pacing = AVAILABLE_NOW,
    plant: Plant = PLANT,
) -> DataFrame:
    """Upsert each machine's latest state into `current_machine_state`.

    This is a streaming aggregation with one state row per machine. Late-arriving rows cannot change
    the result, so it needs no history and suits the shortest trigger intervals.
    """
    state_df = filter_valid_rows(
        Source(spark, source_dir).stream("machine_state", pacing.max_files)
    )
    table = Store(spark, output_dir).table("current_machine_state")
    process_micro_batches(
        build_machine_overview(state_df, plant),
        table.store,
        partial(table.upsert, keys=["machine"]),
        pacing,
    )
    return table.read()


def stream_signal_edges(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    pacing: Pacing = AVAILABLE_NOW,
    plant: Plant = PLANT,
) -> DataFrame:
    """Incrementally update `edges` with step transitions, signal edges and debounced splice pulses."""
    source = Source(spark, source_dir)
    store = Store(spark, output_dir)
    process_table_streams(
        source, LOG_TABLES, store, partial(signals.update_edges, store, plant), pacing
    )
    return store.read("edges")


def stream_feed_health(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    pacing: Pacing = AVAILABLE_NOW,
    plant: Plant = PLANT,
) -> DataFrame:
    """Incrementally update `feed_audit` with heartbeats and empty payloads."""
    source = Source(spark, source_dir)
    store = Store(spark, output_dir)
    process_table_streams(
        source,
        LOG_TABLES,
        store,
        partial(signals.update_feed_health, store, plant),
        pacing,
    )
    return store.read("feed_audit")


def stream_two_hour_performance(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    pacing: Pacing = AVAILABLE_NOW,
    plant: Plant = PLANT,
) -> DataFrame:
    """Incrementally update `two_hour_performance` with output and efficiency per machine and window."""
    source = Source(spark, source_dir)
    store = Store(spark, output_dir)
    process_table_streams(
        source,
        LOG_TABLES,
        store,
        partial(signals.update_performance, store, plant),
        pacing,
    )
    return store.read("two_hour_performance")


def stream_line_events(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    pacing: Pacing = AVAILABLE_NOW,
    plant: Plant = PLANT,
) -> DataFrame:
    """Incrementally update batches, splices, stops, breakdowns, segments and DE episodes."""
    source = Source(spark, source_dir)
    store = Store(spark, output_dir)
    process_table_streams(
        source,
        LOG_AND_HEADER_TABLES,
        store,
        line_events.LineEvents(store, plant).update,
        pacing,
    )
    return store.read("batches").drop(*SEGMENT_TOTALS)


def stream_run_tracker(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    pacing: Pacing = AVAILABLE_NOW,
    plant: Plant = PLANT,
) -> DataFrame:
    """Incrementally update `run_tracker`, applying operator scans whenever they arrive."""
    source = Source(spark, source_dir)
    store = Store(spark, output_dir)
    process_table_streams(
        source,
        LOG_HEADER_AND_WRITE_TABLES,
        store,
        partial(run_tracker.update_run_tracker, store, plant),
        pacing,
    )
    return store.read("run_tracker")


def stream_live_counters(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    pacing: Pacing = AVAILABLE_NOW,
    plant: Plant = PLANT,
) -> DataFrame:
    """Update `live_counters` for the latest open batch of each machine in `plant.live_counter_machines`."""
    source = Source(spark, source_dir)
    store = Store(spark, output_dir)
    process_table_streams(
        source,
        LOG_AND_HEADER_TABLES,
        store,
        live_counters.LiveCounters(store, plant).update,
        pacing,
    )
    return store.read("live_counters")


def polled_batches(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    pacing: Pacing = AVAILABLE_NOW,
    plant: Plant = PLANT,
) -> DataFrame:
    """Apply the polling service's rules to `plant.polled_groups`. Writes `polled_batches` and `polled_strip_runs`."""
    source = Source(spark, source_dir)
    store = Store(spark, output_dir)
    process_table_streams(
        source,
        LOG_AND_HEADER_TABLES,
        store,
        partial(poller.update_polled_runs, store, plant),
        pacing,
    )
    return store.read("polled_batches")


def stream_counter_guard(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    pacing: Pacing = AVAILABLE_NOW,
) -> DataFrame:
    """Apply the counter guard to batch writes. Updates `effective_counters`, `restore_log` and `write_audit`."""
    source = Source(spark, source_dir)
    store = Store(spark, output_dir)
    process_table_streams(
        source, ["batch_writes"], store, partial(guard.update_guard, store), pacing
    )
    return store.read("effective_counters").drop("last_write_time")


def stream_basket_numbers(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    pacing: Pacing = AVAILABLE_NOW,
) -> DataFrame:
    """Apply streaming inserts, updates and deletes to `baskets`, keeping basket numbers gapless."""
    source = Source(spark, source_dir)
    store = Store(spark, output_dir)
    process_table_streams(
        source, ["basket_edits"], store, partial(baskets.update_baskets, store), pacing
    )
    return store.read("baskets").drop("barcode", "edited_at")


def stream_warehouse_ingest(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    pacing: Pacing = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest new transactions and resends exactly once, typically with `Pacing("5 minutes")`.

    `raw_transactions` and `raw_resends` are plain file sink directories; read them with `spark.read.parquet`.
    """
    sink_dir = str(output_dir or scratch_folder(spark))
    return landing.ingest_raw_streams(
        Source(spark, source_dir), [TRANSACTIONS, RESENDS], sink_dir, pacing
    )
