"""Tests that diagnostic reports reuse intermediate results instead of rescanning source tables."""

import pytest

from linelytics.plans.audits import bundled_writes
from linelytics.plans.diagnostics import diagnostic_report
from linelytics.session import with_settings
from linelytics.sources.store import Store
from tests.support.metrics import executed_plans
from tests.support.tables import write_source_files, at, collect_sorted_values

RUNNING_ROWS = [
    {"seq": i, "write_id": i, "ts": at(i), "machine": "M1", "step": 11, "infeed": i}
    for i in range(2000)
]
EMPTY_PAYLOAD = {
    "seq": 2000,
    "write_id": 2000,
    "ts": at(3000),
    "machine": " m1",
    "step": 11,
}
SEGMENT = {
    "segment_id": 1,
    "machine": "M1",
    "batch_id": 1,
    "reset_time": at(5),
    "log_time": at(6),
}
# Synthetic data: a hot machine with a heartbeat gap and a power cut, plus duplicates and null names, keys and times.
TABLES = {
    "machine_state": [
        *RUNNING_ROWS,
        EMPTY_PAYLOAD,
        EMPTY_PAYLOAD,
        {"seq": 2001, "write_id": 2001, "ts": at(3001), "machine": "M1", "step": 0},
        {"seq": 2002, "write_id": 2001, "ts": at(3001), "machine": None, "step": 11},
    ],
    "run_headers": [
        {"header_id": 1, "kind": "PAPER", "machine": "M1", "created_at": at(0)}
    ],
    "batch_records": [{"batch_id": 1, "machine": "M1", "start_time": at(0)}],
    "segment_records": [
        SEGMENT,
        SEGMENT | {"segment_id": 2, "machine": None, "reset_time": None},
        SEGMENT | {"segment_id": 3, "batch_id": None},
    ],
}
# Report -> (plan text identifying its expensive scan, number of queries running that scan, column, expected values).
READ_CASES = {
    "heartbeat_gaps": ("machine_state.parquet", 2, "silence_end", [(at(3000),)]),
    "phantom_breakdowns": ("machine_state.parquet", 4, "open_seq", [(2001,)]),
    "feed_health_audit": ("machine_state.parquet", 1, "seq", [(2000,)]),
    "segment_verdicts": ("EqualTo(ended_by,POWERCUT)", 1, "should_be", [(None,), (1,)]),
}


@pytest.mark.parametrize("report", READ_CASES)
def test_report_avoids_redundant_scans(spark, tmp_path, hot_from, report):
    scan_marker, expected_scans, column, expected_values = READ_CASES[report]
    source = write_source_files(tmp_path, **TABLES)
    output = str(tmp_path / "out")

    with hot_from(1000), executed_plans(spark) as plans:
        diagnostic_report(spark, source, output, reports=(report,), as_of=at(4000))

    assert (
        collect_sorted_values(Store(spark, output).read(report), column)
        == expected_values
    )
    assert sum(scan_marker in plan for plan in plans) == expected_scans


# The multi-row writes fit within the larger broadcast threshold, but the full log does not.
@pytest.mark.parametrize(
    ("broadcast_limit", "join"), [("3KB", "BroadcastHashJoin"), ("1", "SortMergeJoin")]
)
def test_join_shuffles_log_only_when_multirow_writes_exceed_broadcast_threshold(
    spark, tmp_path, broadcast_limit, join
):
    # Synthetic data: add two rows with a null write_id.
    state_rows = [
        *TABLES["machine_state"],
        {"seq": 3000, "ts": at(0)},
        {"seq": 3001, "ts": at(0)},
    ]
    session = with_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    )

    multirow_writes_df = bundled_writes(
        session, write_source_files(tmp_path, machine_state=state_rows)
    )

    assert join in multirow_writes_df._jdf.queryExecution().executedPlan().toString()
    assert collect_sorted_values(
        multirow_writes_df, "write_id", "log_time", "detail"
    ) == [(2001, at(3001), "2|?:11|M1:0")]


def test_empty_tables_produce_no_findings(spark, tmp_path):
    source = write_source_files(tmp_path, **{table: [] for table in TABLES})

    assert diagnostic_report(
        spark, source, reports=(*READ_CASES, "bundled_writes")
    ).isEmpty()
