"""Tests that batch ownership scales to larger logs by adding tasks rather than increasing task size."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from linelytics.operators import sequences
from linelytics.plans.line import batch_ownership
from tests.support import erratic
from tests.support.tables import write_source_files, assert_same_rows, at


@pytest.fixture(scope="module")
def redelivered_dir(tmp_path_factory) -> str:
    tables = erratic.generate_line_tables(
        seed=5, updates=3000, machines=erratic.MACHINES
    )
    tables["machine_state"] += tables["machine_state"][::2]
    return write_source_files(tmp_path_factory.mktemp("redelivered"), **tables)


@pytest.mark.parametrize("hot_rows", [1000, 3000])
def test_assigns_batches_and_deduplicates_in_one_shuffle(
    spark, hot_from, redelivered_dir, expected, monkeypatch, capsys, hot_rows
):
    monkeypatch.setattr(sequences, "ROWS_PER_TASK", 200)
    with hot_from(hot_rows):
        ownership_df = batch_ownership(spark, redelivered_dir)
    ownership_df.explain("formatted")
    plan = capsys.readouterr().out

    assert (sequences.SLICE_COLUMN in plan) == (hot_rows == 1000)
    assert re.findall(r"^\(\d+\) (Exchange|\w*Aggregate)", plan, re.MULTILINE) == [
        "Exchange"
    ]
    assert_same_rows(ownership_df, expected(redelivered_dir)["batch_ownership"])


def test_partition_size_stays_bounded_for_large_log(
    spark, hot_from, tmp_path, monkeypatch
):
    monkeypatch.setattr(sequences, "ROWS_PER_TASK", 500)
    state_rows = [
        {"seq": seq, "ts": at(seq), "machine": f"M{seq % 1000 if seq % 10 else 0}"}
        for seq in range(20_000)
    ]
    with hot_from(1000):
        ownership_df = batch_ownership(
            spark,
            write_source_files(tmp_path, machine_state=state_rows, run_headers=[]),
        )

    partition_sizes = [
        size for _, size in ownership_df.groupBy(spark_partition_id()).count().collect()
    ]

    assert sum(partition_sizes) == len(state_rows)
    assert max(partition_sizes) < 1500
