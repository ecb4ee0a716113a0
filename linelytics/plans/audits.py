"""Jobs that audit the machine feed, writes to batch rows and the stored batches."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from linelytics.config import PLANT, REPORTING_TIME, Plant
from linelytics.events import dry_run, lifecycle, polling
from linelytics.events.breakdowns import build_breakdown_log
from linelytics.events.replay import Replay
from linelytics.events.updates import build_machine_sequencer, filter_valid_rows
from linelytics.functions.machines import COUNTERS
from linelytics.functions.sql import to_columns
from linelytics.quality import batches, feed, writes
from linelytics.session import run_concurrently, materialize
from linelytics.sources.layouts import monthly_partition
from linelytics.sources.source import Source
from linelytics.sources.store import Store

MISSING_SINCE = date(2026, 6, 29)


def feed_health_audit(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    plant: Plant = PLANT,
) -> DataFrame:
    """Write `feed_audit` with at most one heartbeat and one empty-payload event per machine and minute."""
    valid_df = filter_valid_rows(Source(spark, source_dir).read("machine_state"))
    events_df = feed.health_events(
        feed.health_candidates(valid_df), build_machine_sequencer(valid_df), plant
    )
    return Store(spark, output_dir).write("feed_audit", events_df)


def heartbeat_gaps(
    spark: SparkSession, source_dir: str, *, plant: Plant = PLANT
) -> DataFrame:
    """Find periods in which a machine's feed sent no updates.

    A hard power cut writes no rows, so a gap may be the only evidence of it.
    """
    valid_df = filter_valid_rows(Source(spark, source_dir).read("machine_state"))
    return feed.heartbeat_gaps(
        valid_df, build_machine_sequencer(valid_df, keep_sample=True), plant
    )


def bundled_writes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find statements that wrote multiple machine rows, flagging those that contain a run end.

    These suggest the collector is flushing a backlog, which is when run ends arrive without counters.
    """
    return feed.bundled_writes(Source(spark, source_dir).read("machine_state"))


def audit_volume(
    spark: SparkSession, source_dir: str, *, plant: Plant = PLANT
) -> DataFrame:
    """Count feed audit events by kind, with their first and last timestamps.

    Shows whether the audit is running and how fast its table is growing.
    """
    state_df = Source(spark, source_dir).read("machine_state")
    return feed.audit_volume(
        feed.audit_events(
            state_df, build_machine_sequencer(filter_valid_rows(state_df)), plant
        )
    )


def incident_correlation(
    spark: SparkSession,
    source_dir: str,
    *,
    since: date = date(2026, 7, 2),
    plant: Plant = PLANT,
) -> DataFrame:
    """Correlate each batch that ended without counters with fleet-wide feed audit events around its end time.

    Events on many machines indicate a network or collector fault; events on only one indicate a machine fault.
    """
    source = Source(spark, source_dir)
    state_df = source.read("machine_state")
    headers_df = source.read("run_headers")
    valid_df = filter_valid_rows(state_df)
    sequencer = build_machine_sequencer(valid_df, headers_df)
    batches_df = lifecycle.compute_batch_lifecycle(
        valid_df, lifecycle.filter_batch_headers(headers_df), sequencer, plant
    )
    return feed.correlate_incidents(
        batches_df, feed.audit_events(state_df, sequencer, plant), since, plant
    )


def phantom_breakdowns(
    spark: SparkSession, source_dir: str, *, days: int = 14, plant: Plant = PLANT
) -> DataFrame:
    """Find breakdowns in the last `days` days of the log that are actually idle time before their batch started.

    These overstate the batch's outages and can be prevented with `Plant.outage_owner`.
    """
    source = Source(spark, source_dir)
    replay = Replay.of_source(
        source, plant, groups=plant.cip_groups, readings=(), keep_sample=True
    )
    log_end = source.read("machine_state").agg(*to_columns("max(ts)")).scalar()
    return batches.phantom_breakdowns(
        build_breakdown_log(replay.breakdowns), replay.batches, log_end, days
    )


def shadow_diff(
    spark: SparkSession,
    source_dir: str,
    *,
    window_hours: int = 48,
    plant: Plant = PLANT,
) -> DataFrame:
    """Compare the polling service's batches with the event replay's, per machine group and time window.

    Only switch a group to polling once its windows are `ready`.
    """
    source = Source(spark, source_dir)
    state_df = source.read("machine_state")
    headers_df = source.read("run_headers")
    reading_columns = ("end_roll", *COUNTERS)
    polled_df, replayed_df = run_concurrently(
        spark,
        lambda: polling.polled_batches(state_df, headers_df, plant),
        lambda: Replay.of_log(
            state_df,
            headers_df,
            plant,
            groups=plant.polled_groups,
            readings=reading_columns,
        ).counted_batches,
    )
    return batches.shadow_diff(
        polled_df, replayed_df, lifecycle.filter_batch_headers(headers_df), window_hours
    )


def poller_dry_run(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    cip_machines: tuple[str, ...] = dry_run.CIP_MACHINES,
    run_end_machines: tuple[str, ...] = dry_run.RUN_END_MACHINES,
    plant: Plant = PLANT,
) -> DataFrame:
    """Simulate the polling service's writes for an allowlist of machines, without modifying any batch.

    Writes `poller_actions` for the listed machines, plus `skipped_machines`, since a new machine is ignored
    until it is listed. Returns the actions for all polled groups, with a `listed` flag.
    """
    source = Source(spark, source_dir)
    machine_config = dry_run.MachineConfig(cip_machines, run_end_machines)
    valid_df = filter_valid_rows(source.read("machine_state"))
    actions_df = materialize(
        dry_run.poller_actions(
            valid_df, source.read("run_headers"), machine_config, plant
        )
    )
    Store(spark, output_dir).write_all(
        poller_actions=actions_df.where("listed"),
        skipped_machines=dry_run.skipped_machines(valid_df, actions_df, machine_config),
    )
    return actions_df


def counter_guard(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the effective counters after each write, rejecting untrusted nulls and zeros.

    Upserts `effective_counters` by batch and writes `restore_log`.
    """
    store = Store(spark, output_dir)
    validated_df = materialize(
        writes.validate_writes(Source(spark, source_dir).read("batch_writes"))
    )
    counters_table = store.table(
        "effective_counters", monthly_partition("last_write_time")
    )
    with store.transaction():
        run_concurrently(
            spark,
            lambda: counters_table.upsert(
                writes.effective_counters(validated_df), ["batch_id"]
            ),
            lambda: store.write("restore_log", writes.restore_log(validated_df)),
        )
    return writes.guarded_writes(validated_df)


def counter_restores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each counter value rejected by the guard, with the retained value and the writer."""
    return writes.restore_log(
        writes.validate_writes(Source(spark, source_dir).read("batch_writes"))
    )


def write_audit(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log the old values, new values and writer of each change to counters or end time in `write_audit`.

    The guard is not applied, so the audit shows what each application attempted to write.
    """
    lagged_df = writes.with_previous_write(
        Source(spark, source_dir).read("batch_writes"), writes.AUDITED_COLUMNS
    )
    return Store(spark, output_dir).write("write_audit", writes.write_audit(lagged_df))


def null_overwrites(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the writers that overwrote a batch's infeed counter with null.

    The usual cause is a form that was opened before the run ended and later saved its stale values.
    """
    writes_df = Source(spark, source_dir).read("batch_writes")
    return writes.null_overwrites(writes.with_previous_write(writes_df, ["in_feed_mc"]))


def missing_counters(
    spark: SparkSession, source_dir: str, *, since: date = MISSING_SINCE
) -> DataFrame:
    """Find stored batches that ended without an infeed or outfeed counter.

    These have no waste or efficiency metrics. Use `null_overwrites` and `incident_correlation` to find
    the root cause.
    """
    return batches.missing_counters(
        Source(spark, source_dir).read("batch_records"), since
    )


def cip_lag(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: datetime = REPORTING_TIME,
    days: int = 14,
    plant: Plant = PLANT,
) -> DataFrame:
    """Compute the lag between end time and final cleaning (CIP) for recent stored batches.

    The longer the lag, the more likely it is that the next batch already exists and events are
    misattributed to it.
    """
    return batches.cip_lag(
        Source(spark, source_dir).read("batch_records"), as_of, days, plant
    )


def stale_open_batches(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: datetime = REPORTING_TIME,
    hours: int = 8,
    plant: Plant = PLANT,
) -> DataFrame:
    """Find stored batches that remain uncleaned `hours` hours after they ended.

    Until such a batch is cleaned, every later run overwrites its end time and counters.
    """
    return batches.stale_open_batches(
        Source(spark, source_dir).read("batch_records"), as_of, hours, plant
    )
