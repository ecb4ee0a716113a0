import random
from datetime import UTC

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linelytics.operators import recurrences
from linelytics.operators.cooldown import cooldown
from linelytics.operators.sequences import Sequencer
from tests.support.tables import at, collect_sorted_values

COOLDOWN_SECONDS = 30
SCHEMA = pa.schema(
    {"key": pa.string(), "ts": pa.timestamp("us", "UTC"), "seq": pa.int64()}
)


def reference_anchors(events: list[tuple[str | None, int]]) -> list[int]:
    """For each ordered `(key, second)` event, return the index of its key's last accepted event at or before it."""
    last_accepted, anchors = {}, []
    for index, (key, second) in enumerate(events):
        if (
            key not in last_accepted
            or second - events[last_accepted[key]][1] >= COOLDOWN_SECONDS
        ):
            last_accepted[key] = index
        anchors.append(last_accepted[key])
    return anchors


def to_arrow_table(events: list[tuple[str | None, int]]) -> pa.Table:
    rows = [
        {"key": key, "ts": at(second), "seq": index}
        for index, (key, second) in enumerate(events)
    ]
    return pa.Table.from_pylist(rows, SCHEMA)


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.sampled_from([None, "a", "b"]), st.integers(0, 200))),
    st.integers(1, 9),
)
def test_apply_cooldown_preserves_anchor_across_batch_boundaries(events, batch_size):
    events = sorted(events, key=lambda event: (event[0] or "", event[1]))

    result_batches = recurrences.apply_cooldown(
        to_arrow_table(events).to_batches(batch_size),
        ["key"],
        COOLDOWN_SECONDS * 1_000_000,
    )

    assert [
        anchor for batch in result_batches for anchor in batch["anchor_seq"].to_pylist()
    ] == reference_anchors(events)


@pytest.mark.parametrize("slice_seconds", [7, 30, 450, None])
def test_sustained_burst_matches_reference_for_any_slice_length(spark, slice_seconds):
    rng = random.Random(0)
    seconds = sorted(
        [*range(0, 1500, 4), *rng.choices(range(1600, 2000), k=3000), 2100, 9000]
    )
    events = [(rng.choice((None, None, None, "cold")), second) for second in seconds]
    boundary_offsets = range(0, 2200, slice_seconds) if slice_seconds else ()
    boundaries = [
        at(second).replace(tzinfo=UTC).timestamp() for second in boundary_offsets
    ]

    sequencer = Sequencer(
        ("key",), ("ts", "seq"), hot="key IS NULL", cuts=tuple(boundaries)
    )
    result_df = cooldown(
        spark.createDataFrame(to_arrow_table(events)), sequencer, COOLDOWN_SECONDS
    )

    expected = [
        (seq, anchor == seq, anchor)
        for seq, anchor in enumerate(reference_anchors(events))
    ]
    assert collect_sorted_values(result_df, "seq", "accepted", "anchor_seq") == expected


def test_cooldown_rejects_zero_duration(spark):
    with pytest.raises(ValueError, match="at least one second"):
        cooldown(
            spark.createDataFrame(to_arrow_table([])), Sequencer(("key",), ("ts",)), 0
        )
