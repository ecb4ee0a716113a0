"""Cover trees over a single block of vectors, and dual-tree traversal of a query tree and a data tree.

The pruning bound is from Curtin and Ram, "Dual-tree Fast Exact Max-Kernel Search" (2014).
"""

from collections.abc import Iterator

import numpy as np

# The covering radius shrinks by this factor at each level.
EXPANSION_BASE = 1.3
# In high dimensions one level can split a node into singletons; capping the fan-out spreads that over several levels.
MAX_CHILDREN = 16
LEAF_SIZE = 128
# Data leaves are scored in batches of about this many rows; the remaining leaves are pruned again after each batch.
SCAN_ROWS = 1_024
ROUNDING_TOLERANCE = 1e-9


def build_greedy_net(
    points: np.ndarray, first_centre: np.ndarray, reach: float, limit: int
) -> np.ndarray:
    """Select centres more than `reach` apart by farthest-first traversal, starting from `first_centre`.

    Stops when every point is within `reach` of a centre or `limit` centres have been selected.
    """
    centres = [first_centre]
    distances = np.linalg.norm(points - first_centre, axis=1)
    while len(centres) < limit and distances.max() > reach:
        centres.append(points[distances.argmax()])
        distances = np.minimum(distances, np.linalg.norm(points - centres[-1], axis=1))
    return np.stack(centres)


def find_nearest_centres(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centre and the distance to it."""
    nearest = (np.square(centres).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
    return nearest, np.linalg.norm(points - centres[nearest], axis=1)


def compute_score_upper_bounds(
    queries: np.ndarray, query_radius: float, centres: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Return upper bounds on the inner product of points within `query_radius` of each query and points in each ball."""
    query_norms = np.linalg.norm(queries, axis=-1, keepdims=True)
    centre_norms = np.linalg.norm(centres, axis=1)
    max_norm_products = (query_norms + query_radius) * (centre_norms + radii)
    return (
        queries @ centres.T
        + max_norm_products * (1 + ROUNDING_TOLERANCE)
        - query_norms * centre_norms
    )


class CoverTree:
    """A hierarchy of bounding balls over `points`. Node 0 is the root, and a node's first child shares its centre."""

    def __init__(self, points: np.ndarray, leaf_rows: int = LEAF_SIZE):
        self.rows = [np.arange(len(points))]
        self.children = []
        centres = [points[0]]
        radii = [np.linalg.norm(points - points[0], axis=1).max()]
        while (node := len(self.children)) < len(self.rows):
            first_child = len(self.rows)
            if len(rows := self.rows[node]) > leaf_rows:
                for centre, radius, members in _split(
                    points[rows], centres[node], radii[node]
                ):
                    centres.append(centre)
                    radii.append(radius)
                    self.rows.append(rows[members])
            self.children.append(np.arange(first_child, len(self.rows)))
        self.centres = np.stack(centres)
        self.radii = np.array(radii)
        self.sizes = np.array([len(rows) for rows in self.rows])
        self.is_leaf = np.array([len(children) == 0 for children in self.children])


def _split(
    points: np.ndarray, centre: np.ndarray, radius: float
) -> Iterator[tuple[np.ndarray, float, np.ndarray]]:
    """Split a node, yielding the centre, covering radius and member indices of each child."""
    child_centres = build_greedy_net(
        points, centre, radius / EXPANSION_BASE, MAX_CHILDREN
    )
    nearest, distances = find_nearest_centres(points, child_centres)
    if (nearest == nearest[0]).all():
        # Duplicate vectors cannot be separated by distance, so split them evenly between two children.
        child_centres = child_centres[nearest[:2]]
        nearest = np.arange(len(points)) % 2
    for child in np.unique(nearest):
        members = np.flatnonzero(nearest == child)
        yield child_centres[child], distances[members].max(), members


def iter_candidate_pairs(
    query_tree: CoverTree, data_tree: CoverTree, kth_scores: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of query rows and data rows to score against each other, highest upper bound first.

    `kth_scores` holds each query's kth best score so far, and the caller updates it in place as pairs
    are scored. A node pair is pruned when its upper bound is below the lowest such score in the query node.
    """
    stack = [(0, np.array([0]))]
    while stack:
        node, frontier = stack.pop()
        bounds = compute_score_upper_bounds(
            query_tree.centres[node],
            query_tree.radii[node],
            data_tree.centres[frontier],
            data_tree.radii[frontier],
        )
        is_candidate = bounds >= kth_scores[query_tree.rows[node]].min()
        frontier = frontier[is_candidate][np.argsort(-bounds[is_candidate])]
        if not len(frontier):
            continue
        should_expand = ~data_tree.is_leaf[frontier] & (
            query_tree.is_leaf[node]
            | (data_tree.radii[frontier] > query_tree.radii[node])
        )
        if should_expand.any():
            children = [
                data_tree.children[parent] for parent in frontier[should_expand]
            ]
            stack.append((node, np.concatenate([frontier[~should_expand], *children])))
        elif not query_tree.is_leaf[node]:
            stack.extend((child, frontier) for child in query_tree.children[node])
        else:
            num_leaves = (
                np.searchsorted(np.cumsum(data_tree.sizes[frontier]), SCAN_ROWS) + 1
            )
            yield query_tree.rows[node], np.concatenate(
                [data_tree.rows[leaf] for leaf in frontier[:num_leaves]]
            )
            stack.append((node, frontier[num_leaves:]))


def find_top_k_matches(
    queries: np.ndarray,
    data: np.ndarray,
    k: int,
    min_scores: np.ndarray,
    excluded_rows: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query rows, data rows and scores of each query's top `k` inner products at or above its minimum score.

    Ties go to the earlier data row. `excluded_rows` gives the data row each query must not match, to avoid self-matches.
    """
    sentinel_row = len(data)
    best_scores = np.repeat(min_scores[:, None], k, axis=1)
    best_rows = np.full((len(queries), k), sentinel_row)
    for query_rows, data_rows in iter_candidate_pairs(
        CoverTree(queries), CoverTree(data), best_scores[:, -1]
    ):
        is_excluded = excluded_rows[query_rows, None] == data_rows
        scores = np.hstack(
            [
                best_scores[query_rows],
                np.where(is_excluded, -np.inf, queries[query_rows] @ data[data_rows].T),
            ]
        )
        rows = np.hstack(
            [best_rows[query_rows], np.where(is_excluded, sentinel_row, data_rows)]
        )
        candidates = np.nonzero(scores >= np.partition(scores, -k, axis=1)[:, [-k]])
        scores = scores[candidates]
        rows = rows[candidates]
        sort_order = np.lexsort([rows, -scores, candidates[0]])
        top_k = sort_order[
            np.searchsorted(candidates[0], np.arange(len(query_rows)))[:, None]
            + np.arange(k)
        ]
        best_scores[query_rows], best_rows[query_rows] = scores[top_k], rows[top_k]
    matches = np.nonzero(best_rows != sentinel_row)
    return matches[0], best_rows[matches], best_scores[matches]
