"""Tests for the generic operators against brute-force reference results."""

import random
from datetime import datetime

import pytest

from linelytics.operators.components import connected_components
from linelytics.operators.queues import serve_highest
from linelytics.operators.ranges import summarize_nearby_events, max_covering_interval
from linelytics.operators.rows import diff_rows, filter_by_keys, merge
from tests.support.by_hand import group_rows
from tests.support.tables import (
    assert_same_rows,
    at,
    frame,
    rows_of,
    collect_sorted_values,
)


def test_merge_applies_conditional_updates_and_inserts(spark):
    target_df = frame(
        spark,
        "id bigint, count bigint, note string",
        (1, 10, "a"),
        (2, 20, "b"),
        (3, 30, "c"),
    )
    changes_df = frame(
        spark, "id bigint, count bigint", (1, 5), (2, None), (4, 7), (5, 0)
    )

    condition = "change.count > 0"
    merged_df = merge(
        target_df,
        changes_df,
        ["id"],
        {"count": "count + change.count"},
        update_if=condition,
        insert_if=condition,
    )

    assert collect_sorted_values(merged_df, "id", "count", "note", "merged") == [
        (1, 15, "a", True),
        (2, 20, "b", False),
        (3, 30, "c", False),
        (4, 7, None, True),
    ]


def test_filter_by_keys_and_diff_rows_are_null_safe(spark):
    left_df = frame(spark, "key string", ("a",), ("a",), (None,), ("b",))
    right_df = frame(spark, "key string", ("a",), (None,), ("c",))

    assert collect_sorted_values(filter_by_keys(left_df, right_df), "key") == [
        (None,),
        ("a",),
        ("a",),
    ]
    assert collect_sorted_values(diff_rows(left_df, right_df), "key", "surplus") == [
        ("a", 1),
        ("b", 1),
        ("c", -1),
    ]


def test_queue_serves_highest_id_and_respects_cooldown(spark):
    events = [
        (0, None),
        (1, 5),
        (1, 9),
        (2.9, None),
        (11.9, None),
        (12, None),
        (13, 7),
        (30, None),
        (50, None),
    ]
    rows = [
        ("M1", at(second), seq, queued_id, queued_id is None)
        for seq, (second, queued_id) in enumerate(events)
    ]
    queue_df = frame(
        spark,
        "machine string, ts timestamp, seq bigint, queued_id bigint, serves boolean",
        *rows,
    )

    served_df = serve_highest(queue_df, ["machine"], cooldown_seconds=10).where(
        "served_id IS NOT NULL"
    )

    assert collect_sorted_values(served_df, "seq", "served_id", "waiting_id") == [
        (3, 9, 5),
        (5, 5, None),
        (7, 7, None),
    ]


@pytest.mark.parametrize("hot_rows", [10, 100_000])
def test_max_covering_interval_matches_brute_force(spark, hot_from, hot_rows):
    rng = random.Random(0)
    times = [
        None,
        datetime(1901, 1, 1),
        datetime(9999, 1, 1),
        *(at(rng.random() ** 9 * 1e6) for _ in range(120)),
    ]
    keys = ["a", "a", "b", None]
    intervals = [
        (rng.choice(keys), interval_id, rng.choice(times), rng.choice(times))
        for interval_id in range(150)
    ]
    intervals += [("a", 200, times[9], times[9]), ("b", -1, times[1], None)]
    points = [(key, time) for key in keys for time in times]

    with hot_from(hot_rows):
        actual_df = max_covering_interval(
            frame(spark, "key string, time timestamp", *points),
            frame(
                spark,
                "key string, id bigint, start_time timestamp, end_time timestamp",
                *intervals,
            ),
            ["key"],
        )

    covering_ids = {
        (key, time): [
            n
            for k, n, start, end in intervals
            if k == key and start and start <= time <= (end or time)
        ]
        for key, time in points
        if key and time
    }
    assert_same_rows(
        actual_df,
        [
            {"key": k, "time": time, "id": max(ids)}
            for (k, time), ids in covering_ids.items()
            if ids
        ],
    )


@pytest.mark.parametrize("hot_rows", [3, 100_000])
def test_summarize_nearby_events_uses_inclusive_bounds(spark, hot_from, hot_rows):
    rng = random.Random(0)
    events, points = (
        [(rng.choice(("a", None)), rng.randrange(900)) for _ in range(n)]
        for n in (200, 400)
    )

    with hot_from(hot_rows):
        points_df, events_df = (
            frame(
                spark,
                "key string, time timestamp",
                ("a", None),
                *((key, at(second)) for key, second in rows),
            )
            for rows in (points, events)
        )
        actual_df = summarize_nearby_events(
            points_df, events_df, ["key"], radius_seconds=10
        )

    nearby = {
        (key, second): [s for k, s in events if k == key and abs(s - second) <= 10]
        for key, second in points
    }
    expected_rows = [
        {
            "key": key,
            "time": at(second),
            "event_count": len(s),
            "first_event": at(min(s)),
            "last_event": at(max(s)),
        }
        for (key, second), s in nearby.items()
        if s
    ]
    assert_same_rows(actual_df, expected_rows)


def test_connected_components_span_partitions(spark):
    nodes = [f"n{node_id}" for node_id in random.Random(0).sample(range(1000), 1000)]
    chain = nodes[:700]
    star = nodes[700:999]
    isolated = nodes[999]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        (isolated, isolated),
        (chain[1], chain[0]),
    ]

    labels = rows_of(
        connected_components(
            frame(spark, "a string, b string", *edges), edges_per_task=150
        )
    )

    components = [
        sorted(row["node"] for row in rows)
        for rows in group_rows(labels, lambda row: row["root"]).values()
    ]
    assert sorted(components) == sorted([sorted(chain), sorted(star), [isolated]])
