"""Recall queries over the rows of a `ReelMap`.

A reel is identified by its barcode across batches. Arrays are only collected within a single batch.
Joins use a merge hint because Spark's size estimates ignore `explode`, so it would otherwise
broadcast a map that is far too large.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit

from linelytics.functions.sql import to_columns
from linelytics.operators.components import connected_components
from linelytics.operators.rows import filter_by_keys, lookup, union_by_name
from linelytics.session import materialize
from linelytics.sources.store import Store
from linelytics.traceability.lookups import PALLET_KEY_COLUMNS, Pallets, ReelMap

log = logging.getLogger(__name__)

# Reels that fed more pallets than this are salted to spread their recall lists across tasks.
PALLETS_PER_TASK = 256
# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14


def trace_pallets(reel_map: DataFrame) -> DataFrame:
    """Return the reels that fed each pallet."""
    return reel_map.groupBy(*PALLET_KEY_COLUMNS).agg(
        *to_columns(
            "bigint(size(collect_set(supplier_barcode))) AS reel_count",
            "array_join(sort_array(collect_set(supplier_barcode)), ',') AS supplier_barcodes",
            "any(supplier_barcode IS NULL) AS has_unknown_reel",
        )
    )


def trace_reels(reel_map: DataFrame) -> DataFrame:
    """Return the pallets that each reel fed, grouped by batch and supplier."""
    pallets_by_batch = materialize(
        reel_map.where("supplier_barcode IS NOT NULL")
        .groupBy("supplier_barcode", "batch_id", "supplier_no")
        .agg(
            *to_columns(
                "array_join(CAST(sort_array(collect_set(pallet_no)) AS array<string>), ',') AS pallet_nos",
                "bigint(size(collect_set(pallet_no))) AS pallet_count",
            )
        )
    )
    reel_totals = pallets_by_batch.groupBy("supplier_barcode").agg(
        *to_columns(
            "count(DISTINCT batch_id) AS reel_batch_count",
            "sum(pallet_count) AS reel_pallet_count",
        )
    )
    return lookup(pallets_by_batch.hint("merge"), reel_totals, ["supplier_barcode"])


def recall_scope(
    reel_map: DataFrame,
    bad_pallets: DataFrame | None = None,
    pallets_per_task: int = PALLETS_PER_TASK,
) -> DataFrame:
    """Return the pallets that share a reel with each bad pallet. By default every pallet is treated as bad.

    Every joined row contributes to the result, but widely used reels skew the self-join. The bad
    pallets are therefore salted, and the other side is replicated once per salt value.
    """
    known_reels = reel_map.where("supplier_barcode IS NOT NULL")
    links = materialize(
        known_reels.selectExpr("supplier_barcode", *PALLET_KEY_COLUMNS).distinct()
    )
    salt_counts = links.groupBy("supplier_barcode").agg(
        *to_columns(f"ceil(count(*) / {pallets_per_task}) AS salts")
    )
    links_with_salt_counts = lookup(
        links, salt_counts.where("salts > 1"), ["supplier_barcode"], "left"
    ).fillna({"salts": 1})
    salted_bad_links = (
        links_with_salt_counts
        if bad_pallets is None
        else filter_by_keys(links_with_salt_counts, bad_pallets)
    ).selectExpr(
        "supplier_barcode",
        f"pmod(xxhash64({', '.join(PALLET_KEY_COLUMNS)}), salts) AS salt",
        *(f"{column} AS bad_{column}" for column in PALLET_KEY_COLUMNS),
    )
    replicated_links = links_with_salt_counts.selectExpr(
        "supplier_barcode",
        "explode(sequence(0L, salts - 1)) AS salt",
        *PALLET_KEY_COLUMNS,
    )
    return (
        salted_bad_links.join(
            replicated_links.hint("merge"), ["supplier_barcode", "salt"]
        )
        .groupBy(
            *(f"bad_{column}" for column in PALLET_KEY_COLUMNS), *PALLET_KEY_COLUMNS
        )
        .agg(*to_columns("count(*) AS shared_reels"))
    )


def execute_recall(
    reel_map: ReelMap,
    store: Store,
    bad_pallets: Pallets = (),
    bad_reels: Sequence[str] = (),
) -> DataFrame:
    """Write `suspect_reels` and `hold_list` in one transaction, and return the hold list.

    Suspect reels are the bad reels plus every reel that fed a bad pallet. The hold list has one row
    for each bad pallet and each pallet fed by a suspect reel. Suspicion does not propagate to those
    pallets' other reels, and no pallet pairs are generated. Reported pallets and reels that are
    missing from the map trigger no hold, so they are written to `unmatched_reports`.
    """
    reported_pallets = materialize(reel_map.of_pallets(bad_pallets))
    suspect_rows = union_by_name(
        reported_pallets, reel_map.of_barcodes(bad_reels)
    ).where("supplier_barcode IS NOT NULL")
    with store.transaction():
        suspect_reels = store.write(
            "suspect_reels", suspect_rows.select("supplier_barcode").distinct()
        )
        reported_barcodes = store.spark.range(1).select(
            explode(lit(list(bad_reels)).cast("array<string>"))
        )
        unmatched_reels = reported_barcodes.toDF("supplier_barcode").subtract(
            suspect_reels
        )
        unmatched_pallets = reel_map.as_rows(bad_pallets).subtract(
            reported_pallets.select(*PALLET_KEY_COLUMNS)
        )
        if unmatched_count := store.write(
            "unmatched_reports", union_by_name(unmatched_pallets, unmatched_reels)
        ).count():
            log.warning(
                "%d reported pallets and reels are not in the map; see unmatched_reports",
                unmatched_count,
            )
        held_pallets = union_by_name(
            reported_pallets.selectExpr("*", "true AS reported"),
            reel_map.of_reels(suspect_reels),
        )
        aggregations = to_columns(
            "count(reported) > 0 AS reported",
            "bigint(size(collect_set(supplier_barcode))) AS suspect_reels",
            "array_join(sort_array(collect_set(supplier_barcode)), ',') AS suspect_barcodes",
        )
        return store.write(
            "hold_list",
            held_pallets.groupBy(*PALLET_KEY_COLUMNS, "product_id").agg(*aggregations),
        )


def _shared_pallet_edges(pallets: DataFrame) -> DataFrame:
    """Return the distinct edges from each pallet's lowest reel barcode to its other reels."""
    edges = pallets.selectExpr("node AS a", "explode(reels) AS b").where("a <> b")
    # Reels from one order have adjacent barcodes, so range partitioning keeps most of a cluster in one task.
    return edges.repartitionByRange("a").distinct()


def recall_clusters(reel_map: DataFrame) -> DataFrame:
    """Group reels into connected components linked by shared pallets, and compute each component's size."""
    pallets = materialize(
        reel_map.where("supplier_barcode IS NOT NULL")
        .groupBy(*PALLET_KEY_COLUMNS)
        .agg(
            *to_columns(
                "min(supplier_barcode) AS node",
                "collect_set(supplier_barcode) AS reels",
            )
        )
    )
    components = connected_components(_shared_pallet_edges(pallets))
    all_reels = pallets.selectExpr("explode(reels) AS node").distinct()
    labels = materialize(
        all_reels.join(components, "node", "left").selectExpr(
            "node", "coalesce(root, node) AS root"
        )
    )
    reel_counts = labels.groupBy("root").agg(
        *to_columns("min(node) AS cluster_barcode", "count(*) AS reel_count")
    )
    pallet_counts = (
        pallets.join(labels.hint("merge"), "node")
        .groupBy("root")
        .agg(
            *to_columns(
                "count(*) AS pallet_count", "count(DISTINCT batch_id) AS batch_count"
            )
        )
    )
    members = labels.selectExpr("root", "node AS supplier_barcode").hint("merge")
    return lookup(
        members, reel_counts.join(pallet_counts.hint("merge"), "root"), ["root"]
    ).drop("root")


def estimate_supplier_reach(reel_map: DataFrame) -> DataFrame:
    """Estimate distinct reels, pallets and batches per supplier with fixed-size, mergeable HyperLogLog sketches."""
    key_exprs = {
        "reel": "supplier_barcode",
        "pallet": "xxhash64(batch_id, pallet_no)",
        "batch": "batch_id",
    }
    estimate_exprs = (
        f"hll_sketch_estimate(hll_sketch_agg({expr}, {SKETCH_BITS})) AS {name}_estimate"
        for name, expr in key_exprs.items()
    )
    return reel_map.groupBy("supplier_no").agg(
        *to_columns("count(*) AS map_rows", *estimate_exprs)
    )
