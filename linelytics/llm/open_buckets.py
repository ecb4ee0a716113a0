"""Exact search for the near-duplicate edges missed by comparing each document only with its buckets' anchors.

A bucket is open while its members span multiple connected components. Members that cannot reach the
similarity threshold are pruned first, which eliminates buckets that share only boilerplate. The rest
are compared on their full shingle sets in tiles of bounded size. Pairs within the bucket's main
(largest) component need no comparison, and a tile emits at most one edge per document.

An all-pairs comparison is still quadratic in the group size, but a document needs only one edge to
join the main component. So while the full search would shuffle each set more than twice, every member
is first assigned to a single random tile, and the components connected by the resulting edges are merged.

This does not help when members are similar but below the threshold, such as filled-in forms, which
produce a large group in every band. Overlapping groups are then combined into a *family* and repartitioned
into *pools*, one per rare shingle (prefix filtering). Near-duplicates are compared in the pool of their
rarest common shingle. A group that is not repartitioned is a single pool.
"""

import math
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from linelytics.functions.sql import to_columns
from linelytics.llm.fingerprints import MinHashConfig
from linelytics.llm.stars import relabel, star_components
from linelytics.llm.workspace import RowBound, Workspace, broadcast_if_small
from linelytics.operators.rows import lookup

POOL_KEYS = ("main", "pool")
LARGEST_COMPONENT = "max(struct(count, component)).component"
# Sorting sets by shingle frequency costs about as much as shuffling them this many times.
ORDERING_COPIES = 8
# Approximate number of shingles per block. A tile contains two blocks.
BLOCK_SHINGLES = 500_000
# Minimum weight of a document, in shingles. This also caps the number of documents per block.
MIN_DOCUMENT_WEIGHT = 1_000
MATRIX_COLUMNS = 4_096


def find_missed_edges(
    members: DataFrame,
    sets: DataFrame,
    minhash: MinHashConfig,
    block_shingles: int,
    bound: RowBound,
    work: Workspace,
) -> DataFrame:
    """Return edges `(a, b)` between the components of `members`, which has at most `bound` `(bucket, doc_id, component)` rows."""
    percent = minhash.min_percent
    open_members = work.store(bound.packed(_pool_open_buckets(members, bound)))
    member_sets = sets.join(
        broadcast_if_small(open_members.select("doc_id")), "doc_id", "left_semi"
    )
    with_sizes = open_members.join(
        bound.join_side(work.store(_count_shared_shingles(member_sets))), "doc_id"
    ).selectExpr("*", "0L AS pool")
    candidates = work.store(_prune_by_overlap_bound(with_sizes, percent, bound))

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _spanning_links(tile, percent)

    def find_tile_edges(
        assignments: DataFrame, tile: str, bound: RowBound
    ) -> DataFrame:
        tiles = sets.join(bound.join_side(assignments), "doc_id").selectExpr(
            *POOL_KEYS, tile, "component", "shingles"
        )
        return tiles.groupBy(*POOL_KEYS, "tile").applyInArrow(
            compare_tile, "a bigint, b bigint"
        )

    edge_dfs, prev_shuffled_sets = [], math.inf
    while True:
        assignments = _assign_tiles(candidates, block_shingles, bound)
        totals = assignments.selectExpr(
            "count(*)", "approx_count_distinct(doc_id)", "coalesce(sum(partners), 0)"
        )
        num_rows, num_docs, shuffled_sets = totals.first()
        if (
            shuffled_sets <= 2 * num_rows
            or prev_shuffled_sets - shuffled_sets < num_rows
        ):
            break
        random_tile_expr = (
            f"pmod(xxhash64(doc_id, {len(edge_dfs)}), ceil(blocks / 2)) AS tile"
        )
        edge_dfs.append(
            star_components(
                find_tile_edges(
                    assignments.where("blocks > 1"), random_tile_expr, bound
                ),
                work,
            )
        )
        merged = relabel(
            relabel(candidates, "component", edge_dfs[-1]), "main", edge_dfs[-1]
        )
        candidates = work.store(bound.packed(merged.distinct()))
        prev_shuffled_sets = shuffled_sets

    if shuffled_sets > ORDERING_COPIES * num_docs:
        assignments = _split_where_cheaper(
            work.store(bound.packed(assignments)),
            sets,
            percent,
            block_shingles,
            bound,
            work,
        )
        bound = RowBound(assignments.count())
    partner_blocks_expr = (
        "filter(sequence(0, partners - 1), other -> other <> block OR blocks = 1)"
    )
    all_tiles_expr = f"explode(transform({partner_blocks_expr}, other -> least(block, other) * blocks + greatest(block, other)))"
    return reduce(
        DataFrame.union,
        edge_dfs,
        find_tile_edges(assignments, f"{all_tiles_expr} AS tile", bound),
    )


def _pool_open_buckets(members: DataFrame, bound: RowBound) -> DataFrame:
    """Return `(main, doc_id, component)` for open buckets, merging those with the same largest component.

    A group of near-duplicates fills one bucket in every band. Merging the buckets avoids comparing it repeatedly.
    """
    component_counts = members.groupBy("bucket", "component").count()
    main_expr = f"{LARGEST_COMPONENT} AS main"
    buckets = (
        component_counts.groupBy("bucket")
        .agg(*to_columns(main_expr, "count(*) AS parts"))
        .where("parts > 1")
    )
    return (
        bound.lookup(members, buckets, ["bucket"])
        .select("main", "doc_id", "component")
        .distinct()
    )


def _count_shared_shingles(sets: DataFrame) -> DataFrame:
    """Return `(doc_id, size, shared)`: each set's size and how many of its shingles also occur in another set."""
    doc_shingles = sets.selectExpr("doc_id", "explode(shingles) AS shingle")
    doc_frequencies = doc_shingles.groupBy("shingle").agg(
        *to_columns("min(doc_id) AS doc_id", "count(*) AS owners")
    )
    unique_shingles = doc_frequencies.where("owners = 1").selectExpr(
        "doc_id", "0 AS size", "1 AS private"
    )
    set_sizes = sets.selectExpr("doc_id", "size(shingles) AS size", "0 AS private")
    aggregations = to_columns("sum(size) AS size", "sum(size - private) AS shared")
    return set_sizes.unionByName(unique_shingles).groupBy("doc_id").agg(*aggregations)


def _prune_by_overlap_bound(
    members: DataFrame, percent: int, bound: RowBound
) -> DataFrame:
    """Drop members that would miss the threshold even if the pool's smallest set contained all their shared shingles."""
    min_sizes = members.groupBy(*POOL_KEYS).agg(*to_columns("min(size) AS smallest"))
    can_reach_threshold = (
        f"100 * shared >= {percent} * (size + greatest(smallest - shared, 0))"
    )
    candidates = bound.lookup(members, min_sizes, POOL_KEYS).where(can_reach_threshold)
    return candidates.selectExpr(
        *POOL_KEYS,
        "doc_id",
        "component",
        f"greatest(size, {MIN_DOCUMENT_WEIGHT}) AS weight",
    )


def _split_where_cheaper(
    whole: DataFrame,
    sets: DataFrame,
    percent: int,
    block_shingles: int,
    bound: RowBound,
    work: Workspace,
) -> DataFrame:
    """Partition each family by group or by rare shingle, whichever shuffles fewer sets. Neither misses an edge."""
    families = star_components(whole.selectExpr("main AS a", "component AS b"), work)
    whole = work.store(
        relabel(whole.selectExpr("*", "main AS family"), "family", families)
    )
    costs = whole.groupBy("family").agg(
        *to_columns("sum(partners) AS cost", "count(DISTINCT doc_id) AS documents")
    )
    costly_families = work.store(costs.where(f"cost > {ORDERING_COPIES} * documents"))
    members = (
        bound.lookup(whole, costly_families, ["family"])
        .selectExpr("family AS main", "doc_id", "component")
        .distinct()
    )

    prefixes = work.store(
        _explode_prefix_shingles(sets.join(bound.join_side(members), "doc_id"), percent)
    )
    prefix_bound = RowBound(prefixes.count())
    pools = work.store(
        _merge_identical_pools(
            _prune_by_overlap_bound(prefixes, percent, prefix_bound), prefix_bound
        )
    )
    split = work.store(_assign_tiles(pools, block_shingles, prefix_bound))

    cost_deltas = costly_families.selectExpr("family", "cost AS saving").union(
        split.selectExpr("family", "-partners")
    )
    savings = (
        cost_deltas.groupBy("family")
        .agg(*to_columns("sum(saving) AS saving"))
        .where("saving > 0")
    )
    unsplit = bound.lookup(whole, savings, ["family"], "left").where("saving IS NULL")
    return work.store(
        unsplit.unionByName(bound.lookup(split, savings, ["family"])).drop(
            "family", "saving"
        )
    )


def _explode_prefix_shingles(members: DataFrame, percent: int) -> DataFrame:
    """Return a row per member and prefix shingle (`pool`), one that could be the rarest shared with a near-duplicate.

    Such a pair shares at most that shingle and the member's more frequent ones. `shared` holds their count.
    """
    doc_shingles = members.selectExpr(
        "* EXCEPT (shingles)",
        "bigint(size(shingles)) AS size",
        "explode(shingles) AS pool",
    )
    doc_frequencies = (
        doc_shingles.groupBy(*POOL_KEYS)
        .agg(*to_columns("count(*) AS owners"))
        .where("owners > 1")
    )
    shared_expr = "bigint(row_number() OVER (PARTITION BY main, doc_id ORDER BY owners DESC, pool)) AS shared"
    return (
        lookup(doc_shingles, doc_frequencies, POOL_KEYS)
        .selectExpr("* EXCEPT (owners)", shared_expr)
        .where(f"100 * shared >= {percent} * size")
    )


def _merge_identical_pools(members: DataFrame, bound: RowBound) -> DataFrame:
    """Key each pool by a hash of its members, so a passage's shingles form one pool. A collision only merges two pools."""
    component_stats = members.groupBy(*POOL_KEYS, "component").agg(
        *to_columns("count(*) AS count", "bit_xor(xxhash64(doc_id)) AS name")
    )
    pool_hashes = component_stats.groupBy(*POOL_KEYS).agg(
        *to_columns("bit_xor(name) AS name", f"{LARGEST_COMPONENT} AS largest")
    )
    key_exprs = ("main AS family", "largest AS main", "name AS pool")
    return (
        bound.lookup(members, pool_hashes, POOL_KEYS)
        .selectExpr(*key_exprs, "doc_id", "component", "weight")
        .distinct()
    )


def _assign_tiles(
    candidates: DataFrame, block_shingles: int, bound: RowBound
) -> DataFrame:
    """Hash-partition each pool into blocks, main component last. Each row is compared with the first `partners` blocks."""
    pools = candidates.groupBy(*POOL_KEYS).agg(
        *to_columns(
            f"ceil(sum(IF(component <> main, weight, 0)) / {block_shingles}) AS outside",
            f"ceil(sum(IF(component = main, weight, 0)) / {block_shingles}) AS inside",
            "min(component) < max(component) AS is_open",
        )
    )
    return bound.lookup(candidates, pools.where("is_open"), POOL_KEYS).selectExpr(
        "* EXCEPT (weight, outside, inside, is_open)",
        "IF(component = main, outside + pmod(xxhash64(doc_id), inside), pmod(xxhash64(doc_id), outside)) AS block",
        "IF(component = main, outside, outside + inside) AS partners",
        "outside + inside AS blocks",
    )


def _spanning_links(tile: pa.Table, percent: int) -> pa.Table:
    """Return edges between components that give the same connectivity as all near-duplicate pairs in the tile."""
    sets = tile["shingles"].combine_chunks()
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    adjacency = (100 + percent) * _compute_intersection_sizes(
        sets.flatten().to_numpy(), sizes
    ) >= percent * np.add.outer(sizes, sizes)

    roots = np.arange(len(sizes))
    while not np.array_equal(
        min_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1), roots
    ):
        roots = min_roots[min_roots]
    components = tile["component"].to_numpy()
    is_cross_component = components != components[roots]
    return pa.table(
        {
            "a": components[is_cross_component],
            "b": components[roots][is_cross_component],
        }
    )


def _compute_intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute all pairwise intersection sizes by multiplying an incidence matrix by its transpose."""
    order = np.argsort(shingles)
    sorted_shingles = shingles[order]
    doc_indices = np.repeat(np.arange(len(sizes)), sizes)[order]
    is_repeat = np.concatenate([[False], sorted_shingles[1:] == sorted_shingles[:-1]])
    is_shared = is_repeat | np.roll(is_repeat, -1)
    doc_indices = doc_indices[is_shared]
    columns = np.cumsum(~is_repeat[is_shared]) - 1

    intersections = np.zeros((len(sizes), len(sizes)))
    chunk_starts = np.flatnonzero(np.diff(columns // MATRIX_COLUMNS, prepend=-1))
    for start, stop in pairwise([*chunk_starts, len(columns)]):
        chunk_columns = columns[start:stop] % MATRIX_COLUMNS
        incidence = np.zeros((len(sizes), chunk_columns[-1] + 1), np.float32)
        incidence[doc_indices[start:stop], chunk_columns] = 1
        intersections += incidence @ incidence.T
    np.fill_diagonal(intersections, sizes)
    return intersections
