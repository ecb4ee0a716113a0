"""Exact top-k inner-product search with cover trees over both the queries and the data.

The trees share a distributed top level: a net of centres, sampled from both queries and data,
partitions the data into cells, and large cells are split into blocks. Each query first searches its
primary cell, whose kth-best score becomes a pruning threshold. It is then routed only to the other cells whose
score upper bound, given their covering radius, reaches that threshold. For each pair of query and data
blocks, a task builds the lower levels of both trees and runs a dual-tree traversal.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_except, arrow_udf, coalesce, expr

from linelytics.functions.sql import to_columns
from linelytics.llm.corpus import with_struct_fields
from linelytics.llm.cover_tree import (
    find_top_k_matches,
    build_greedy_net,
    find_nearest_centres,
    compute_score_upper_bounds,
)
from linelytics.llm.text_arrays import ragged_indices, sizes_to_offsets
from linelytics.llm.workspace import Workspace
from linelytics.session import materialize

BLOCK_ROWS = 8_192
MAX_CELLS = 1_024
# Maximum sample size for choosing centres. The centres affect performance only, never the result.
SAMPLE_ROWS = 8_192

_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_NO_SCORE_THRESHOLD = "double('-infinity')"


@dataclass(frozen=True)
class _CellIndex:
    """The top-level index: each cell's centre, covering radius and data row count."""

    centres: np.ndarray
    radii: np.ndarray
    sizes: np.ndarray


def top_k_inner_products(
    queries: DataFrame, data: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return each query's top `k` matches, or all if there are fewer, as `(query_id, rank, vec_id, score)`.

    Both inputs have `vec_id` and a numeric array `embedding`; other columns are not read. Ties go
    to the smaller id, and a query never matches its own id. Rows with a null id, a null vector or a
    null or non-finite component are dropped. Rows are deduplicated by id, keeping the lexicographically
    smallest vector. Shorter vectors are zero-padded. If either input is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    with Workspace(data.sparkSession) as workspace:
        queries, data = workspace.store(_clean_vectors(queries)), workspace.store(
            _clean_vectors(data)
        )
        centres = _choose_centres(data.union(queries), block_rows)
        indexed_df = workspace.store(with_struct_fields(data, _assign_cell(centres)))
        cells = _CellIndex(
            centres,
            *(
                _aggregate_per_cell(indexed_df, agg_expr, len(centres))
                for agg_expr in ("max(distance)", "count(*)")
            ),
        )

        primary_queries_df = workspace.store(
            queries.withColumns(
                {
                    "cells": array(_primary_cell(cells)),
                    "floor": expr(_NO_SCORE_THRESHOLD),
                }
            )
        )
        primary_matches_df = workspace.store(
            _rank_top_k(
                _search_cells(primary_queries_df, indexed_df, cells, k, block_rows), k
            )
        )
        kth_scores_df = primary_matches_df.where(f"rank = {k}").selectExpr(
            "query_id AS id", "score"
        )
        with_threshold_df = primary_queries_df.join(
            kth_scores_df, "id", "left"
        ).withColumn("floor", coalesce("score", "floor"))
        secondary_queries_df = workspace.store(
            with_threshold_df.withColumn(
                "cells", array_except(_candidate_cells(cells), "cells")
            )
        )
        secondary_matches_df = _search_cells(
            secondary_queries_df, indexed_df, cells, k, block_rows
        )
        return materialize(
            _rank_top_k(
                secondary_matches_df.unionByName(primary_matches_df.drop("rank")), k
            )
        )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.selectExpr(
        "CAST(vec_id AS bigint) AS id", "CAST(embedding AS array<double>) AS vector"
    )
    valid_df = typed_df.where(
        "id IS NOT NULL AND forall(vector, x -> abs(x) < double('infinity'))"
    )
    return valid_df.groupBy("id").agg(*to_columns("min(vector) AS vector"))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim))
    matrix[ragged_indices(pc.list_value_length(vectors).to_numpy())] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _choose_centres(vectors: DataFrame, block_rows: int) -> np.ndarray:
    row_count, dim = vectors.agg(
        *to_columns("count(*)", "greatest(max(size(vector)), 1)")
    ).first()
    sample_df = vectors.sample(SAMPLE_ROWS / max(row_count, SAMPLE_ROWS), seed=0).limit(
        SAMPLE_ROWS
    )
    sample = (
        _to_matrix(sample_df.toArrow()["vector"], dim)
        if row_count
        else np.zeros((1, dim))
    )
    return build_greedy_net(
        sample,
        sample[0],
        reach=0,
        limit=min(math.ceil(row_count / block_rows), MAX_CELLS),
    )


def _assign_cell(centres: np.ndarray) -> Column:
    def find_nearest_cell(vectors: pa.Array) -> pa.Array:
        cell, distance = find_nearest_centres(
            _to_matrix(vectors, centres.shape[1]), centres
        )
        return pa.StructArray.from_arrays(
            [cell.astype(np.int32), distance], ["cell", "distance"]
        )

    return arrow_udf(find_nearest_cell, "cell int, distance double")("vector")


def _primary_cell(cells: _CellIndex) -> Column:
    def find_best_cell(vectors: pa.Array) -> pa.Array:
        scores = _to_matrix(vectors, cells.centres.shape[1]) @ cells.centres.T
        return pa.array(
            np.where(cells.sizes > 0, scores, -np.inf).argmax(axis=1), pa.int32()
        )

    return arrow_udf(find_best_cell, "int")("vector")


def _candidate_cells(cells: _CellIndex) -> Column:
    def find_candidate_cells(vectors: pa.Array, thresholds: pa.Array) -> pa.Array:
        upper_bounds = compute_score_upper_bounds(
            _to_matrix(vectors, cells.centres.shape[1]), 0, cells.centres, cells.radii
        )
        is_candidate = (upper_bounds >= thresholds.to_numpy()[:, None]) & (
            cells.sizes > 0
        )
        offsets = sizes_to_offsets(is_candidate.sum(axis=1))
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), np.nonzero(is_candidate)[1].astype(np.int32)
        )

    return arrow_udf(find_candidate_cells, "array<int>")("vector", "floor")


def _aggregate_per_cell(df: DataFrame, agg_expr: str, cell_count: int) -> np.ndarray:
    values = np.zeros(cell_count)
    for cell, value in df.groupBy("cell").agg(expr(agg_expr)).collect():
        values[cell] = value
    return values


def _search_cells(
    routed_df: DataFrame,
    indexed_df: DataFrame,
    cells: _CellIndex,
    k: int,
    block_rows: int,
) -> DataFrame:
    """Match each query against the data in its `cells`, cogrouping every query block with every data block of a cell."""
    query_cells_df = routed_df.selectExpr(
        "id", "vector", "floor", "explode(cells) AS cell"
    )
    query_counts = _aggregate_per_cell(query_cells_df, "count(*)", len(cells.centres))
    num_query_blocks, num_data_blocks = (
        f"array({', '.join(str(math.ceil(size / block_rows)) for size in sizes)})[cell]"
        for sizes in (query_counts, cells.sizes)
    )
    query_blocks_df = query_cells_df.where(f"{num_data_blocks} > 0").selectExpr(
        "*",
        f"pmod(hash(id), {num_query_blocks}) AS query_block",
        f"explode(sequence(0, {num_data_blocks} - 1)) AS data_block",
    )
    data_blocks_df = indexed_df.where(f"{num_query_blocks} > 0").selectExpr(
        "*",
        f"pmod(hash(id), {num_data_blocks}) AS data_block",
        f"explode(sequence(0, {num_query_blocks} - 1)) AS query_block",
    )
    dim = cells.centres.shape[1]

    def search(queries: pa.Table, data: pa.Table) -> pa.Table:
        return _search_block(queries, data, k, dim)

    group_keys = ("cell", "query_block", "data_block")
    cogrouped = query_blocks_df.groupBy(*group_keys).cogroup(
        data_blocks_df.groupBy(*group_keys)
    )
    return cogrouped.applyInArrow(
        search, "query_id bigint, vec_id bigint, score double"
    )


def _search_block(queries: pa.Table, data: pa.Table, k: int, dim: int) -> pa.Table:
    if not len(queries) or not len(data):
        return _MATCH_SCHEMA.empty_table()
    data = data.sort_by("id")
    self_match_rows = pc.index_in(queries["id"], data["id"]).fill_null(-1).to_numpy()
    query_rows, data_rows, scores = find_top_k_matches(
        _to_matrix(queries["vector"], dim),
        _to_matrix(data["vector"], dim),
        k,
        queries["floor"].to_numpy(),
        self_match_rows,
    )
    return pa.table(
        [queries["id"].take(query_rows), data["id"].take(data_rows), scores],
        schema=_MATCH_SCHEMA,
    )


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return matches.selectExpr("query_id", rank, "vec_id", "score").where(f"rank <= {k}")
