"""Executor-side `mapInArrow` functions for iterative logic that window functions cannot express.

Each one streams the Arrow batches of a partition that Spark has already grouped and sorted.
The module is pickled by value, so the library does not need to be installed on executors.
"""

import heapq
import sys
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]


def _int64_column(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return batch.column(column).cast(pa.int64()).to_numpy()


def _key_at(batch: pa.RecordBatch, keys: Sequence[str], row: int) -> tuple:
    return tuple(batch.column(key)[row] for key in keys)


def _with_group_starts(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each non-empty batch with a boolean mask marking the first row of each group."""
    previous_key = None
    for batch in filter(len, batches):
        group_starts = np.zeros(len(batch), bool)
        group_starts[0] = _key_at(batch, keys, 0) != previous_key
        for key in keys:
            previous = batch.column(key)[:-1]
            current = batch.column(key)[1:]
            key_changed = pc.coalesce(
                pc.not_equal(previous, current),
                pc.xor(previous.is_null(), current.is_null()),
            )
            group_starts[1:] |= key_changed.to_numpy(zero_copy_only=False)
        previous_key = _key_at(batch, keys, -1)
        yield batch, group_starts


def apply_cooldown(batches: Batches, keys: Sequence[str], wait: int) -> Batches:
    """Append `accepted` and `anchor_seq`, skipping directly from each accepted row to the next."""
    anchor_time = anchor_seq = 0
    for batch, group_starts in _with_group_starts(batches, keys):
        times = _int64_column(batch, "ts")
        # Advance a synthetic clock by a full cooldown at each group start so that one binary search covers all groups.
        clock = np.where(
            group_starts, wait, np.minimum(np.diff(times, prepend=anchor_time), wait)
        ).cumsum()
        next_eligible = np.searchsorted(clock, clock + wait).tolist()
        accepted_indices = []
        row = int(np.searchsorted(clock, wait))
        while row < len(next_eligible):
            accepted_indices.append(row)
            row = next_eligible[row]
        accepted = np.zeros(len(batch), bool)
        accepted[accepted_indices] = True
        anchors = np.append(anchor_seq, _int64_column(batch, "seq")[accepted])[
            accepted.cumsum()
        ]
        if accepted_indices:
            anchor_time = times[accepted_indices[-1]]
            anchor_seq = anchors[-1]
        yield batch.append_column("accepted", pa.array(accepted)).append_column(
            "anchor_seq", pa.array(anchors)
        )


def keep_accepted(batches: Batches, keys: Sequence[str], wait: int) -> Batches:
    """Run `apply_cooldown` and drop the rejected rows so that they are not sent back to the JVM."""
    return (
        batch.filter(batch["accepted"]) for batch in apply_cooldown(batches, keys, wait)
    )


def cooldown_routes(batches: Batches, keys: Sequence[str], wait: int) -> Batches:
    """Map each slice's candidate first accepted rows (entries) to the resulting last accepted rows (exits).

    A cooldown carried over from an earlier slice expires within `wait` of this slice's first row,
    so only the rows in that period, and the first row after it, can be entries.
    """
    segments = (
        batch[begin:end]
        for batch, group_starts in _with_group_starts(batches, keys)
        for begin, end in pairwise(
            [0, *(np.flatnonzero(group_starts[1:]) + 1), len(batch)]
        )
    )
    for key, group in groupby(segments, lambda segment: _key_at(segment, keys, 0)):
        entry_times = exit_times = exit_seqs = np.empty(0, np.int64)
        for segment in group:
            times = _int64_column(segment, "ts")
            seqs = _int64_column(segment, "seq")
            entry_cutoff = (entry_times[0] if len(entry_times) else times[0]) + wait
            if not len(entry_times) or entry_times[-1] < entry_cutoff:
                count = np.searchsorted(times, entry_cutoff) + 1
                entry_times = np.append(entry_times, times[:count])
                exit_times = np.append(exit_times, times[:count])
                exit_seqs = np.append(exit_seqs, seqs[:count])
            while (can_advance := exit_times + wait <= times[-1]).any():
                indices = np.searchsorted(times, exit_times[can_advance] + wait)
                exit_times[can_advance], exit_seqs[can_advance] = (
                    times[indices],
                    seqs[indices],
                )
        # Deduplicate: only the first row per timestamp can be accepted, and of entries sharing an exit only the last is needed.
        indices = np.unique(entry_times, return_index=True)[1]
        indices = indices[np.append(np.diff(exit_times[indices]) != 0, True)]
        routes = {
            "entry_micros": entry_times[indices],
            "exit_micros": exit_times[indices],
            "exit_seq": exit_seqs[indices],
        }
        yield pa.record_batch(
            {name: pa.repeat(value, len(indices)) for name, value in zip(keys, key)}
            | routes
        )


def follow_routes(batches: Batches, keys: Sequence[str], wait: int) -> Batches:
    """Append a `taken` flag marking the route that applies to each slice, given the exit of the previous route taken."""
    cooldown_end = 0
    for batch, group_starts in _with_group_starts(batches, keys):
        taken = []
        entry_times = batch["entry_micros"].to_pylist()
        exit_times = batch["exit_micros"].to_pylist()
        for is_start, entry_time, exit_time in zip(
            group_starts.tolist(), entry_times, exit_times
        ):
            taken.append(is_start or entry_time >= cooldown_end)
            if taken[-1]:
                cooldown_end = exit_time + wait
        yield batch.append_column("taken", pa.array(taken))


def serve_queue(batches: Batches, keys: Sequence[str], wait_seconds: int) -> Batches:
    """Yield the rows that push to or pop from their group's heap, with `served_id` and `waiting_id`. Skip all others."""
    heap, cooldown_end = [], -np.inf
    for batch, group_starts in _with_group_starts(batches, keys):
        seconds = _int64_column(batch, "ts") // 1_000_000
        is_dequeue = batch["serves"].to_numpy(zero_copy_only=False)
        skip_boundaries = np.append(
            np.flatnonzero(group_starts | ~is_dequeue), len(batch)
        )
        changes, row = [], 0
        while row < len(batch):
            if group_starts[row]:
                heap, cooldown_end = [], -np.inf
            if not is_dequeue[row]:
                heapq.heappush(heap, -batch["queued_id"][row].as_py())
                changes.append((row, None, -heap[0]))
                row += 1
            elif heap and seconds[row] >= cooldown_end:
                served_id = -heapq.heappop(heap)
                cooldown_end = seconds[row] + wait_seconds
                changes.append((row, served_id, -heap[0] if heap else None))
                row += 1
            else:
                next_boundary = skip_boundaries[
                    np.searchsorted(skip_boundaries, row, side="right")
                ]
                row = (
                    row + np.searchsorted(seconds[row:next_boundary], cooldown_end)
                    if heap
                    else next_boundary
                )
        if changes:
            indices, served_ids, waiting_ids = (
                pa.array(values, pa.int64()) for values in zip(*changes)
            )
            yield batch.take(indices).append_column(
                "served_id", served_ids
            ).append_column("waiting_id", waiting_ids)


def local_roots(batches: Batches, chunk_size: int) -> Batches:
    """For each chunk of edges, map every node to its root: the lowest-ranked node in its connected component."""
    for edges in _rebatch(batches, chunk_size):
        endpoints = pa.concat_arrays([edges["a"], edges["b"]]).dictionary_encode()
        nodes = endpoints.dictionary
        node_indices = endpoints.indices.to_numpy()
        ranks = np.empty(len(nodes), np.int64)
        ranks[node_indices] = np.concatenate(
            [_int64_column(edges, "a_rank"), _int64_column(edges, "b_rank")]
        )
        rank_order = np.argsort(ranks)
        roots = rank_order[
            _min_reachable_nodes(
                np.argsort(rank_order)[node_indices].reshape(2, -1), len(nodes)
            )
        ]
        yield pa.record_batch(
            {
                "node": nodes.take(rank_order),
                "root": nodes.take(roots),
                "rank": ranks[roots],
            }
        )


def _rebatch(batches: Batches, size: int) -> Batches:
    """Regroup the rows into batches of `size`. The last batch may be smaller."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while len(buffer) >= size:
            yield buffer[:size]
            buffer = buffer[size:]
    if buffer:
        yield buffer


def _min_reachable_nodes(edges: np.ndarray, node_count: int) -> np.ndarray:
    """Return the lowest node reachable from each node, using vectorized union-find with path compression."""
    parents = np.arange(node_count)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        edges = parents[edges]
    return parents
