"""Tests that a multi-table stream reads new files once and each step scans only the spooled data it needs."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from linelytics.plans.catalog import JOBS
from linelytics.sources.source import Source
from linelytics.sources.store import Store
from linelytics.streaming.increments import AVAILABLE_NOW, process_table_streams
from tests.support import erratic
from tests.support.metrics import executed_plans
from tests.support.tables import (
    write_source_files,
    assert_same_rows,
    read_rows,
    rows_of,
)

TABLES = ("machine_state", "run_headers", "batch_writes")
# Streaming job -> job whose expected result it must match.
STREAMS = {
    "stream_run_tracker": "stream_run_tracker",
    "polled_batches": "polled_batches",
    "stream_line_events": "line_event_replay",
    "stream_live_counters": "stream_live_counters",
}


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    tables = erratic.generate_line_tables(
        seed=4, updates=500, machines=erratic.MACHINES
    )
    return write_source_files(tmp_path_factory.mktemp("arrivals"), **tables)


def test_step_scans_only_required_table_and_columns(spark, source, capsys):
    received_tables = []

    def process_batch(*table_dfs: DataFrame) -> None:
        table_dfs[0].select("seq").explain("formatted")
        received_tables.extend(map(rows_of, table_dfs))

    process_table_streams(
        Source(spark, source), TABLES, Store(spark), process_batch, AVAILABLE_NOW
    )

    plan = capsys.readouterr().out
    assert "EqualTo(origin,machine_state)" in plan
    assert "ReadSchema: struct<origin:string,machine_state:struct<seq:bigint>>" in plan
    for table, rows in zip(TABLES, received_tables, strict=True):
        assert_same_rows(rows, read_rows(source, table))


def test_spooled_micro_batch_is_deleted_on_success_and_failure(spark, source):
    store, spool_dirs = Store(spark), []

    def fail_once(state_df: DataFrame, *_: DataFrame) -> None:
        spool_dirs.append(Path(urlparse(state_df.inputFiles()[0]).path).parent)
        if len(spool_dirs) == 1:
            raise RuntimeError("interrupted")

    with pytest.raises(StreamingQueryException, match="interrupted"):
        process_table_streams(
            Source(spark, source), TABLES, store, fail_once, AVAILABLE_NOW
        )
    process_table_streams(
        Source(spark, source), TABLES, store, fail_once, AVAILABLE_NOW
    )

    assert [spool_dir.exists() for spool_dir in spool_dirs] == [False, False]


@pytest.mark.parametrize("stream", STREAMS)
def test_no_step_scans_cached_micro_batch(spark, source, expected, stream):
    with executed_plans(spark) as plans:
        actual_df = JOBS[stream](spark, source)

    assert plans and not any("InMemoryRelation" in plan for plan in plans)
    assert_same_rows(actual_df, expected(source)[STREAMS[stream]])
