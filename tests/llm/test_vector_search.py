import math

import numpy as np

from linelytics.llm import jobs
from linelytics.llm.corpus import read_table
from linelytics.llm.cover_tree import (
    EXPANSION_BASE,
    CoverTree,
    find_top_k_matches,
    iter_candidate_pairs,
)
from linelytics.llm.vector_search import top_k_inner_products
from tests.llm.samples import table

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_top_k(
    vectors: dict[int, list], query_ids: list[int], k: int
) -> list[tuple]:
    rows = []
    for query_id in sorted(query_ids):
        scores = {
            vec_id: sum(x * y for x, y in zip(vectors[query_id], vector))
            for vec_id, vector in vectors.items()
        }
        top_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return rows


def generate_clustered_vectors(num_rows: int, dim: int = 6) -> np.ndarray:
    rng = np.random.default_rng(0)
    return (
        rng.integers(-200, 200, (12, dim))[rng.integers(0, 12, num_rows)]
        + rng.integers(-3, 4, (num_rows, dim))
    ) * 1.0


def test_job_matches_brute_force(spark, plant_dir):
    rows = read_table(spark, plant_dir, "embeddings").collect()
    vectors = {row.vec_id: [math.floor(64 * x) for x in row.embedding] for row in rows}
    expected = brute_force_top_k(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )

    assert sorted(jobs.nearest_embeddings(spark, plant_dir).collect()) == expected


def test_matches_brute_force_with_many_cells_and_skewed_data(spark):
    points = generate_clustered_vectors(1500)
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist(), -700))
    data = table(spark, vectors.items(), VECTOR_SCHEMA)
    result = top_k_inner_products(
        data.where("vec_id % 4 = 0"), data, k=7, block_rows=100
    )

    assert sorted(result.collect()) == brute_force_top_k(
        vectors, [vec_id for vec_id in vectors if vec_id % 4 == 0], 7
    )


def test_handles_edge_case_vectors(spark):
    valid_vectors = {1: [1.0, 2.0], 2: [3.0], 3: [], 4: [-1.0, -1.0, 5.0]}
    excluded_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (None, [9.0]),
        (1, [1.0, 2.0]),
        (2, [4.0]),
    ]
    data = table(
        spark,
        [(*row, "extra") for row in [*valid_vectors.items(), *excluded_rows]],
        f"{VECTOR_SCHEMA}, score string",
    )

    assert sorted(
        top_k_inner_products(data, data, k=20).collect()
    ) == brute_force_top_k(valid_vectors, list(valid_vectors), 20)


def test_empty_inputs_return_no_matches(spark):
    non_empty_df = table(spark, [(1, [1.0])], VECTOR_SCHEMA)
    empty_df = table(spark, [], VECTOR_SCHEMA)

    for queries, data in (
        (non_empty_df, empty_df),
        (empty_df, non_empty_df),
        (empty_df, empty_df),
    ):
        assert top_k_inner_products(queries, data, k=3).collect() == []


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    points = generate_clustered_vectors(2000)
    tree = CoverTree(points, leaf_rows=10)

    for node, children in enumerate(tree.children):
        assert (
            np.linalg.norm(points[tree.rows[node]] - tree.centres[node], axis=1).max()
            <= tree.radii[node]
        )
        if len(children):
            centres = tree.centres[children]
            pairwise_distances = np.linalg.norm(centres[:, None] - centres, axis=2)[
                np.triu_indices(len(children), 1)
            ]
            assert (
                centres[0] == tree.centres[node]
            ).all() and pairwise_distances.min() > tree.radii[node] / EXPANSION_BASE
            assert sorted(
                np.concatenate([tree.rows[child] for child in children])
            ) == sorted(tree.rows[node])


def test_prunes_most_pairs_of_clustered_vectors():
    points = generate_clustered_vectors(20_000)
    queries, data = points[:2000], points[2000:]
    _, _, scores = find_top_k_matches(
        queries, data, 5, np.full(len(queries), -np.inf), np.full(len(queries), -1)
    )
    expected = -np.sort(np.partition(-queries @ data.T, 5)[:, :5])
    num_scored_pairs = sum(
        len(a) * len(b)
        for a, b in iter_candidate_pairs(
            CoverTree(queries), CoverTree(data), expected[:, -1]
        )
    )

    assert (scores.reshape(-1, 5) == expected).all()
    assert num_scored_pairs < 0.2 * len(queries) * len(data)
