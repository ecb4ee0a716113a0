"""Cluster near-duplicate documents using MinHash LSH banding and connected components.

1. Collapse documents with identical shingle sets to one representative.
2. Compare each member of an LSH bucket with the bucket's anchor, first by signature and then by full
   shingle set. The cost stays linear however large a group of duplicates is.
3. Compute connected components from the verified edges with the large-star/small-star algorithm.
4. Run an exact search on buckets that still span several components, and merge the components that match.

This misses no near-duplicate pair that shares a band and passes the signature check; see `MinHashConfig.band_miss`.
"""

from pyspark.sql import DataFrame

from linelytics.functions.sql import to_columns
from linelytics.llm.corpus import deduplicate_by_id
from linelytics.llm.fingerprints import (
    MinHashConfig,
    find_shared_buckets,
    verify_jaccard,
    verify_signatures,
    with_fingerprints,
)
from linelytics.llm.open_buckets import BLOCK_SHINGLES, find_missed_edges
from linelytics.llm.stars import relabel, star_components
from linelytics.llm.workspace import RowBound, Workspace, broadcast_if_small
from linelytics.session import materialize


def find_near_duplicates(
    docs: DataFrame,
    minhash: MinHashConfig = MinHashConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return one row per `doc_id` with `n_shingles`, `component_id` and `kept`.

    `component_id` is the smallest id in the document's connected component of near-duplicates, and
    `kept` is true for the document with that id. Texts are never truncated. Null texts and texts with no
    words match nothing. Rows are deduplicated by id, and rows with a null id are excluded. Only `doc_id`
    and `text` are read. Empty input produces an empty result.
    """
    return _find_components(
        deduplicate_by_id(docs.select("doc_id", "text")), minhash, block_shingles
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return one row per id that `find_near_duplicates` marks as `kept`, plus all rows with a null id."""
    unique_docs = deduplicate_by_id(docs)
    duplicates = _find_components(
        unique_docs.select("doc_id", "text"), minhash, BLOCK_SHINGLES
    ).where("NOT kept")
    duplicate_ids = broadcast_if_small(duplicates.selectExpr("doc_id AS copy_id"))
    deduplicated = unique_docs.join(
        duplicate_ids, unique_docs["doc_id"] == duplicate_ids["copy_id"], "left_anti"
    )
    return deduplicated.union(docs.where("doc_id IS NULL"))


def _find_components(
    texts: DataFrame, minhash: MinHashConfig, block_shingles: int
) -> DataFrame:
    with Workspace(texts.sparkSession) as workspace:
        sketches = workspace.store(with_fingerprints(texts, minhash).drop("text"))
        num_docs = sketches.count()
        assignments = workspace.store(_group_equal_sets(sketches, RowBound(num_docs)))
        excluded_ids = assignments.where(
            "n_shingles = 0 OR component_id <> doc_id"
        ).select("doc_id")
        representatives = sketches.join(
            broadcast_if_small(excluded_ids), "doc_id", "left_anti"
        )

        bucket_members = workspace.store(
            RowBound(num_docs * minhash.bands).packed(
                find_shared_buckets(representatives, minhash)
            )
        )
        row_bound = RowBound(bucket_members.count())
        candidate_ids = broadcast_if_small(
            workspace.store(
                row_bound.packed(bucket_members.select("doc_id").distinct())
            )
        )
        shingles = minhash.shingle_set("text").alias("shingles")
        shingle_sets = workspace.store(
            texts.join(candidate_ids, "doc_id", "left_semi").select("doc_id", shingles)
        )

        anchor_pairs = (
            bucket_members.where("doc_id <> anchor")
            .selectExpr("doc_id AS a", "anchor AS b")
            .distinct()
        )
        signature_matches = verify_signatures(
            row_bound.join_side(anchor_pairs),
            sketches.join(candidate_ids, "doc_id", "left_semi"),
            minhash,
        )
        anchor_components = star_components(
            verify_jaccard(
                row_bound.join_side(signature_matches), shingle_sets, minhash
            ),
            workspace,
        )

        # Skip two-member buckets, since the anchor comparison already covered their only pair.
        large_buckets = bucket_members.where("members > 2").selectExpr(
            "bucket", "doc_id", "doc_id AS component"
        )
        missed_edges = find_missed_edges(
            relabel(large_buckets, "component", anchor_components),
            shingle_sets,
            minhash,
            block_shingles,
            row_bound,
            workspace,
        )
        for components in (anchor_components, star_components(missed_edges, workspace)):
            assignments = relabel(assignments, "component_id", components)
        return materialize(assignments.selectExpr("*", "doc_id = component_id AS kept"))


def _group_equal_sets(sketches: DataFrame, row_bound: RowBound) -> DataFrame:
    digest_groups = sketches.groupBy("set_digest").agg(
        *to_columns("min(doc_id) AS first_id", "count_if(n_shingles > 0) AS copies")
    )
    joined = row_bound.lookup(
        sketches, digest_groups.where("copies > 1"), ["set_digest"], "left"
    )
    return joined.selectExpr(
        "doc_id", "n_shingles", "coalesce(first_id, doc_id) AS component_id"
    )
