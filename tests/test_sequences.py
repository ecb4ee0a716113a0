import random
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pytest

from linelytics.operators.sequences import (
    SLICE_COLUMN,
    Sequencer,
    running_max,
    last,
    lowest,
    lag_value,
    running_sum,
)
from tests.support.by_hand import group_rows
from tests.support.tables import assert_same_rows, rows_of


@pytest.fixture(scope="module")
def readings() -> list[dict]:
    """Generate skewed rows (a third with a null key, a third with one hot key) with tied positions and many nulls."""
    rng = random.Random(0)
    return [
        {
            "key": rng.choice((None, "hot", f"cold-{rng.randrange(200)}")),
            "position": rng.randrange(1000) ** 2,
            "turn": seq,
            "value": rng.randrange(-50, 50) if rng.random() < 0.05 else None,
        }
        for seq in range(3000)
    ]


def reference_running_values(readings: list[dict], descending: bool) -> list[dict]:
    expected_rows = []
    for group in group_rows(readings, lambda row: row["key"]).values():
        rows = sorted(
            group, key=lambda row: (row["position"], row["turn"]), reverse=descending
        )
        prefixes = list(
            accumulate(
                ([] if row["value"] is None else [row["value"]] for row in rows),
                initial=[],
            )
        )
        for row, previous_row, preceding_values, running_values in zip(
            rows, [{}, *rows], prefixes, prefixes[1:]
        ):
            window_columns = {
                "before": previous_row.get("value"),
                "filled": running_values[-1] if running_values else None,
                "sum": sum(running_values) if running_values else None,
                "high": max(preceding_values, default=None),
                "low": min(running_values, default=None),
            }
            expected_rows.append(row | window_columns)
    return expected_rows


@pytest.mark.parametrize("backwards", [False, True])
@pytest.mark.parametrize("hot_rows", [500, 100_000])
def test_running_values_match_reference_with_and_without_slicing(
    spark, hot_from, readings, hot_rows, backwards
):
    df = spark.createDataFrame(pa.Table.from_pylist(readings))
    with hot_from(hot_rows):
        sequencer = Sequencer.fit(["key"], ["position", "turn"], df)

    actual_df = (sequencer.backwards() if backwards else sequencer).scan(
        df,
        before=lag_value("value"),
        filled=last("value"),
        sum=running_sum("value"),
        high=running_max("value").before,
        low=lowest("value"),
    )

    assert bool(sequencer.cuts) == (hot_rows == 500)
    assert_same_rows(actual_df, reference_running_values(readings, backwards))


def test_only_hot_keys_are_split_into_balanced_slices(spark, hot_from, readings):
    df = spark.createDataFrame(pa.Table.from_pylist(readings))
    with hot_from(500):
        sliced_rows = rows_of(Sequencer.fit(["key"], ["position"], df).sliced(df))

    slice_sizes = Counter((row["key"], row[SLICE_COLUMN]) for row in sliced_rows)
    assert {key for key, slice_id in slice_sizes if slice_id} == {None, "hot"}
    assert max(slice_sizes.values()) < len(readings) / 40


def test_sampling_detects_hot_key_at_default_threshold(spark):
    df = spark.range(600_000).selectExpr("IF(id % 3 = 0, -1, id % 1000) AS key", "id")

    sequencer = Sequencer.fit(["key"], ["id"], df)

    assert rows_of(df.where(sequencer.hot).select("key").distinct()) == [{"key": -1}]
    assert sequencer.thin_copies(df) is df


def test_large_groups_without_skew_are_not_sliced(spark):
    df = spark.range(8_000_000).selectExpr("id % 40 AS key", "id")

    assert not Sequencer.fit(["key"], ["id"], df).cuts


def test_heavily_duplicated_rows_are_deduplicated_before_shuffle(spark, hot_from):
    df = spark.range(3000).selectExpr("'hot' AS key", "least(id, 2000) AS position")
    with hot_from(500):
        sequencer = Sequencer.fit(["key"], ["position"], df)

    assert sequencer.thin_copies(df).count() == 2001


def test_tied_rows_are_sliced_by_secondary_sort_column(spark, hot_from):
    df = spark.range(6000).selectExpr(
        "'hot' AS key", "IF(id BETWEEN 1000 AND 5000, 1000, id) AS position", "id"
    )
    with hot_from(500):
        sequencer = Sequencer.fit(["key"], ["position", "id"], df)

    assert (
        max(
            Counter(row[SLICE_COLUMN] for row in rows_of(sequencer.sliced(df))).values()
        )
        < 400
    )
    assert (
        sequencer.scan(df, number=running_sum("1")).where("number <> id + 1").isEmpty()
    )
