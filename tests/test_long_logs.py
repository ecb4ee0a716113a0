"""Tests that window operations over the full log scale by adding tasks rather than growing partitions."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from linelytics.events.polling import sample_polls
from linelytics.events.updates import build_machine_sequencer, deduplicate_with_lag
from linelytics.operators import sequences
from tests.support.tables import rows_of

SECONDS, ROWS_PER_TASK = 10_000, 500


@pytest.fixture(
    params=["second % 1000", "IF(second % 10 = 0, 0, second % 1000)"],
    ids=["even", "hot"],
)
def log(request, spark, hot_from, monkeypatch):
    """Yield a log in which one of many machines writes two updates each second."""
    monkeypatch.setattr(sequences, "ROWS_PER_TASK", ROWS_PER_TASK)
    updates_df = spark.range(2 * SECONDS).selectExpr("id AS seq", "id DIV 2 AS second")
    with hot_from(1000):
        yield updates_df.selectExpr(
            f"concat('M', {request.param}) AS machine",
            "timestamp_millis(seq * 500) AS ts",
            "seq",
            "int(seq) AS step",
        )


def get_max_partition_rows(df: DataFrame) -> int:
    return max(
        row_count for _, row_count in df.groupBy(spark_partition_id()).count().collect()
    )


def test_deduplicate_with_lag_bounds_partition_size(log):
    expected, last_steps = [], {}
    for row in sorted(rows_of(log), key=lambda row: row["seq"]):
        expected.append((row["seq"], last_steps.get(row["machine"])))
        last_steps[row["machine"]] = row["step"]
    with_duplicates_df = log.union(log.where("seq % 7 = 0"))

    lagged_df = deduplicate_with_lag(
        with_duplicates_df, build_machine_sequencer(with_duplicates_df), ["step"]
    )

    assert (
        sorted((row["seq"], row["prev_step"]) for row in rows_of(lagged_df)) == expected
    )
    assert get_max_partition_rows(lagged_df) < 3 * ROWS_PER_TASK


def test_sample_polls_bounds_partition_size(log):
    polled_df = sample_polls(log, build_machine_sequencer(log))

    assert sorted(row["seq"] for row in rows_of(polled_df)) == list(
        range(1, 2 * SECONDS, 2)
    )
    assert 2 * get_max_partition_rows(polled_df) < 3 * ROWS_PER_TASK
