"""Stateful streaming deduplication that tracks each text's smallest id and retracts counts when a smaller one arrives.

Rows are `(digest, doc_id, part, mask, good, toxic)`. The last four columns form the *counter key*, which
identifies the counter a row increments. A row whose text also occurs with a smaller id is a duplicate
and is counted with `copy_bit` set in its mask.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

_DELTA_FIELDS = {
    "part": "string",
    "mask": "int",
    "good": "boolean",
    "toxic": "boolean",
    "n": "bigint",
}
_CANDIDATE_FIELDS = {"digest": "binary", "doc_id": "bigint"} | _DELTA_FIELDS
# Sentinel digest for rows whose counter key is final: known duplicates and rows with a null id.
_KNOWN_DUPLICATE_DIGEST = b""


class DeduplicationState:
    """Tracks the smallest id per digest with its row counts per counter key, and accumulates deltas in `changes`."""

    def __init__(self, copy_bit: int, state_rows: Iterable[tuple] = ()):
        self._copy_bit = copy_bit
        self._holders = {}
        self.changes = Counter()
        for digest, doc_id, *counter_key, n in state_rows:
            self._holders.setdefault(bytes(digest), (doc_id, {}))[1][
                tuple(counter_key)
            ] = n

    def add(self, candidates: Iterable[tuple]) -> None:
        for digest, doc_id, part, mask, good, toxic, n in candidates:
            counter_key = part, mask, good, toxic
            if digest != _KNOWN_DUPLICATE_DIGEST:
                min_doc_id, counts = self._holders.get(digest, (doc_id, {}))
                if doc_id > min_doc_id:
                    self.changes[self._as_copy(counter_key)] += n
                    continue
                if doc_id < min_doc_id:
                    self._retract(counts)
                counts[counter_key] = counts.get(counter_key, 0) + n
                self._holders[digest] = doc_id, counts
            self.changes[counter_key] += n

    def held(self) -> list[tuple]:
        entries = self._holders.items()
        return [
            (digest, doc_id, *counter_key, n)
            for digest, (doc_id, counts) in entries
            for counter_key, n in counts.items()
        ]

    def _retract(self, counts: dict[tuple, int]) -> None:
        while counts:
            counter_key, n = counts.popitem()
            self.changes[counter_key] -= n
            self.changes[self._as_copy(counter_key)] += n

    def _as_copy(self, counter_key: tuple) -> tuple:
        part, mask, good, toxic = counter_key
        return part, mask | self._copy_bit, good, toxic


def stream_counter_deltas(
    rows: DataFrame, copy_bit: int, num_state_keys: int
) -> DataFrame:
    """Return a stream of signed deltas `(part, mask, good, toxic, n)` that always sum to the current row counts.

    Texts are hash-partitioned by digest into `num_state_keys` groups, because each Python call costs far
    more than processing one text. Rows with a null id are excluded from duplicate detection.
    """
    candidates = rows.selectExpr(
        "IF(doc_id IS NULL, X'', digest) AS digest",
        "coalesce(doc_id, 0L) AS doc_id",
        *list(_DELTA_FIELDS)[:-1],
        "1L AS n",
    )
    preaggregated = candidates.mapInArrow(
        partial(_preaggregate_duplicates, copy_bit=copy_bit),
        _to_schema_ddl(_CANDIDATE_FIELDS),
    )
    salted_hash = "xxhash64(digest, IF(digest = X'', struct(spark_partition_id(), part, mask), NULL))"

    def update_state(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        dedup_state = DeduplicationState(copy_bit, state.get[0] if state.exists else ())
        for batch in batches:
            dedup_state.add(zip(*(batch[name].tolist() for name in _CANDIDATE_FIELDS)))
        state.update((dedup_state.held(),))
        if deltas := [
            (*counter_key, n) for counter_key, n in dedup_state.changes.items() if n
        ]:
            yield pd.DataFrame(deltas, columns=list(_DELTA_FIELDS))

    state_schema = f"held array<struct<{_to_schema_ddl(_CANDIDATE_FIELDS)}>>"
    grouped = preaggregated.selectExpr(
        "*", f"pmod({salted_hash}, {num_state_keys}) AS state_key"
    ).groupBy("state_key")
    return grouped.applyInPandasWithState(
        update_state,
        _to_schema_ddl(_DELTA_FIELDS),
        state_schema,
        "update",
        GroupStateTimeout.NoTimeout,
    )


def _preaggregate_duplicates(
    batches: Iterator[pa.RecordBatch], copy_bit: int
) -> Iterator[pa.RecordBatch]:
    """Reduce each batch before the shuffle to the smallest id per text, plus counts of the other rows per counter key."""
    for batch in filter(len, batches):
        dedup_state = DeduplicationState(copy_bit)
        dedup_state.add(zip(*(column.to_pylist() for column in batch.columns)))
        candidates = dedup_state.held()
        for _, _, *counter_key, n in candidates:
            dedup_state.changes[tuple(counter_key)] -= n
        candidates += [
            (_KNOWN_DUPLICATE_DIGEST, 0, *counter_key, n)
            for counter_key, n in dedup_state.changes.items()
            if n
        ]
        yield pa.record_batch(list(zip(*candidates)), schema=batch.schema)


def _to_schema_ddl(fields: dict[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
