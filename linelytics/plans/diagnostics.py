"""A single job that runs all of the plant's diagnostic reports, each with its own sort order."""

from collections.abc import Callable
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from linelytics.config import PLANT, REPORTING_TIME, Plant
from linelytics.events.updates import build_machine_sequencer, filter_valid_rows
from linelytics.operators.rows import union_by_name
from linelytics.plans import audits, corrections
from linelytics.quality import feed
from linelytics.quality.reading_order import ReportSortOrder
from linelytics.session import run_concurrently, materialize
from linelytics.sources.source import Source
from linelytics.sources.store import Store

READING_ORDERS = {
    "counter_inflation": ReportSortOrder("batch_id", measure="abs(inflation)"),
    "counter_reconciliation": ReportSortOrder("batch_id", measure="abs(delta)"),
    "cip_lag": ReportSortOrder("batch_id", measure="gap_minutes"),
    "stale_open_batches": ReportSortOrder("batch_id", measure="hours_open"),
    "phantom_breakdowns": ReportSortOrder("open_seq", measure="duration_seconds"),
    "segment_verdicts": ReportSortOrder("segment_id", event_time="log_time"),
    "null_overwrites": ReportSortOrder("write_no", event_time="log_time"),
    "bundled_writes": ReportSortOrder(
        "write_id", event_time="log_time", machine="NULL"
    ),
    "feed_health_audit": ReportSortOrder("seq", event_time="log_time"),
    "missing_counters": ReportSortOrder(
        "batch_id", event_time="end_time", descending=False
    ),
    "heartbeat_gaps": ReportSortOrder(event_time="silence_start", descending=False),
}


def diagnostic_report(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    reports: tuple[str, ...] = tuple(READING_ORDERS),
    as_of: datetime = REPORTING_TIME,
    since: date = audits.MISSING_SINCE,
    plant: Plant = PLANT,
) -> DataFrame:
    """Run the selected diagnostics (all by default) and rank their findings by severity, recency or time order.

    Each report is written in full under its job name with a `line_no` column, all in one commit. The feed audit
    reports only empty payloads. `since` is passed to `missing_counters`. Returns one row per finding.
    """
    if unknown_reports := sorted(set(reports) - set(READING_ORDERS)):
        raise ValueError(
            f"No such reports: {', '.join(unknown_reports)}. Choose from {', '.join(READING_ORDERS)}"
        )
    store = Store(spark, output_dir)
    builders = _report_builders(as_of, since, plant)

    def write_report(name: str) -> DataFrame:
        sort_order = READING_ORDERS[name]
        return sort_order.summary(
            name,
            store.write(
                name,
                sort_order.numbered(materialize(builders[name](spark, source_dir))),
            ),
        )

    with store.transaction():
        return union_by_name(
            *run_concurrently(
                spark,
                *(
                    partial(write_report, name)
                    for name in dict.fromkeys(reports or builders)
                ),
            )
        )


def _report_builders(
    as_of: datetime, since: date, plant: Plant
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        "counter_inflation": partial(corrections.counter_inflation, as_of=as_of),
        "counter_reconciliation": partial(
            corrections.counter_reconciliation, as_of=as_of
        ),
        "cip_lag": partial(audits.cip_lag, as_of=as_of, plant=plant),
        "stale_open_batches": partial(
            audits.stale_open_batches, as_of=as_of, plant=plant
        ),
        "phantom_breakdowns": partial(audits.phantom_breakdowns, plant=plant),
        "segment_verdicts": partial(
            corrections.segment_verdicts, as_of=as_of, with_log_time=True
        ),
        "null_overwrites": audits.null_overwrites,
        "bundled_writes": audits.bundled_writes,
        "feed_health_audit": partial(_empty_payload_events, plant=plant),
        "missing_counters": partial(audits.missing_counters, since=since),
        "heartbeat_gaps": partial(audits.heartbeat_gaps, plant=plant),
    }


def _empty_payload_events(
    spark: SparkSession, source_dir: str, plant: Plant
) -> DataFrame:
    null_infeed_df = filter_valid_rows(
        Source(spark, source_dir).read("machine_state").where("infeed IS NULL")
    )
    candidates_df = materialize(
        feed.health_candidates(null_infeed_df).where("event_kind = 'NULLDATA'")
    )
    return feed.health_events(
        candidates_df, build_machine_sequencer(candidates_df), plant
    )
