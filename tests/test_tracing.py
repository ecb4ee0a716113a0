"""Example-based tests for reel, pallet and basket traceability."""

import pytest

from linelytics.plans import tracing
from linelytics.sources.store import Store
from linelytics.traceability import recall, reels
from linelytics.traceability.lookups import BY_REEL, Pallet, ReelMap
from tests.support.by_hand import group_rows
from tests.support.duck import run_reference_query
from tests.support.tables import (
    write_source_files,
    assert_same_rows,
    at,
    frame,
    rows_of,
    collect_sorted_values,
)

# Supplier, order, reel and declared brik count. The second slot duplicates the first.
SLOTS = [
    ("S1", 100, 1, 6000),
    ("S1", 100, 1, 6000),
    ("S1", 100, 2, 5000),
    ("S2", 200, 1, 4800),
    ("S2", 200, 2, None),
    ("S1", 100, 3, 100),
]


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    batch = {"batch_id": 1, "machine": "M1"}
    for slot, values in enumerate(SLOTS, 1):
        batch |= {
            f"{name}_{slot}": value
            for name, value in zip(("supplier", "order", "reel", "var_count"), values)
        }
    return write_source_files(
        tmp_path_factory.mktemp("reels"),
        batch_records=[batch, batch | {"batch_id": 2, "machine": "F1"}],
    )


def test_shared_pallet_maps_to_both_reels_and_numbering_restarts_per_supplier(
    spark, source
):
    reel_map = tracing.reel_pallet_map(spark, source)

    expected_pairs = [
        ("1001", 1),
        ("1001", 2),
        ("1002", 2),
        ("1002", 3),
        ("1003", 1),
        ("2001", 1),
    ]
    assert (
        collect_sorted_values(reel_map, "supplier_barcode", "pallet_no")
        == expected_pairs
    )
    assert (
        collect_sorted_values(
            spark.table("pallets_by_reel"), "supplier_barcode", "pallet_no"
        )
        == expected_pairs
    )


def test_lookup_by_pallet_or_reel(spark, source):
    pallet_filter = {"pallets": (Pallet(1, "S1", 2),)}

    assert collect_sorted_values(
        tracing.trace_pallet(spark, source, **pallet_filter), "supplier_barcodes"
    ) == [("1001,1002",)]
    assert collect_sorted_values(
        tracing.trace_reel(spark, source, barcodes=("1002", "none")), "pallet_nos"
    ) == [("2,3",)]
    recalled = tracing.recall_scope(spark, source, **pallet_filter)
    assert collect_sorted_values(
        recalled, "supplier_no", "pallet_no", "shared_reels"
    ) == [("S1", 1, 1), ("S1", 2, 2), ("S1", 3, 1)]


def test_pallet_lookup_matches_on_composite_key(spark, source):
    pallets = tuple(map(Pallet.parse, ("1:S2:1", "1:S1:3", "1:2")))

    traced = tracing.trace_pallet(spark, source, pallets=pallets)

    assert pallets[2] == (1, None, 2)
    assert collect_sorted_values(
        traced, "supplier_no", "pallet_no", "supplier_barcodes"
    ) == [("S1", 3, "1002"), ("S2", 1, "2001")]


def test_recall_reads_published_map_and_stops_after_one_hop(spark, source, tmp_path):
    output = str(tmp_path)
    defective_pallet = Pallet(1, "S1", 3)
    unknown_pallet = Pallet(1, None, 99)
    tracing.reel_pallet_map(spark, source, output)

    hold_list = tracing.recall_hold_list(
        spark,
        "no-source",
        output,
        pallets=(defective_pallet, defective_pallet, unknown_pallet),
        barcodes=("2001", "none"),
    )

    columns = ("supplier_no", "pallet_no", "reported", "suspect_barcodes")
    assert collect_sorted_values(hold_list, *columns) == [
        ("S1", 2, False, "1002"),
        ("S1", 3, True, "1002"),
        ("S2", 1, False, "2001"),
    ]
    assert collect_sorted_values(
        Store(spark, output).read("suspect_reels"), "supplier_barcode"
    ) == [("1002",), ("2001",)]
    unmatched = Store(spark, output).read("unmatched_reports")
    assert collect_sorted_values(unmatched, "pallet_no", "supplier_barcode") == [
        (None, "none"),
        (99, None),
    ]
    assert tracing.recall_hold_list(spark, source).isEmpty()
    with pytest.raises(FileNotFoundError, match="mistyped"):
        tracing.recall_hold_list(spark, source, published_in=str(tmp_path / "mistyped"))


def test_skewed_barcode_is_written_by_multiple_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = session.range(8000).selectExpr(
        "'hot' AS supplier_barcode",
        "id AS batch_id",
        "'S' AS supplier_no",
        "1L AS pallet_no",
    )
    store = Store(session, str(tmp_path))

    ReelMap(skewed_df, skewed_df).publish(store)

    assert len(store.read(BY_REEL).inputFiles()) == 8


def test_large_pallet_range_is_fully_expanded(spark, source):
    ranges = (
        tracing.reel_pallet_ranges(spark, source)
        .limit(1)
        .selectExpr("* EXCEPT (end_pallet)", "200000L AS end_pallet")
    )

    pallet_stats = reels.reel_pallet_map(ranges).selectExpr(
        "count(*)", "count(DISTINCT pallet_no)", "max(pallet_no)"
    )

    assert tuple(pallet_stats.first()) == (200_000,) * 3


def test_recall_clusters_deduplicates_edges_and_drops_self_loops(spark, monkeypatch):
    rows = [
        (1, "S", 1, "a"),
        (1, "S", 1, "b"),
        (1, "S", 2, "a"),
        (1, "S", 2, "b"),
        (1, "S", 3, "lone"),
    ]
    reel_map = frame(
        spark,
        "batch_id bigint, supplier_no string, pallet_no bigint, supplier_barcode string",
        *rows,
    )
    edges = []
    connected_components = recall.connected_components
    monkeypatch.setattr(
        recall,
        "connected_components",
        lambda edges_df: edges.extend(edges_df.collect())
        or connected_components(edges_df),
    )

    clusters = recall.recall_clusters(reel_map)

    assert edges == [("a", "b")]
    assert collect_sorted_values(clusters, "supplier_barcode", "reel_count") == [
        ("a", 2),
        ("b", 2),
        ("lone", 1),
    ]


def test_salting_skewed_reels_preserves_recall_scope(spark, erratic_dir):
    scope = recall.recall_scope(
        tracing.reel_pallet_map(spark, erratic_dir), pallets_per_task=3
    )

    assert_same_rows(scope, run_reference_query(erratic_dir, "recall_scope"))


def test_supplier_reach_approximates_exact_counts(spark, erratic_dir):
    rows_by_supplier = group_rows(
        run_reference_query(erratic_dir, "reel_pallet_map"),
        lambda row: row["supplier_no"],
    )

    estimates = rows_of(tracing.supplier_reach_estimate(spark, erratic_dir))

    assert {row["supplier_no"]: row["map_rows"] for row in estimates} == {
        k: len(v) for k, v in rows_by_supplier.items()
    }
    for estimate in estimates:
        rows = rows_by_supplier[estimate["supplier_no"]]
        exact_counts = {
            "reel_estimate": len({row["supplier_barcode"] for row in rows} - {None}),
            "pallet_estimate": len(
                {(row["batch_id"], row["pallet_no"]) for row in rows}
            ),
            "batch_estimate": len({row["batch_id"] for row in rows}),
        }
        assert {name: estimate[name] for name in exact_counts} == pytest.approx(
            exact_counts, rel=0.02
        )


def test_reel_estimate_is_zero_when_all_barcodes_are_null(spark):
    reel_map = spark.range(200_000).selectExpr(
        "string(NULL) AS supplier_no",
        "string(NULL) AS supplier_barcode",
        "id DIV 4 AS batch_id",
        "id % 4 AS pallet_no",
    )

    (estimates,) = collect_sorted_values(
        recall.estimate_supplier_reach(reel_map),
        "reel_estimate",
        "pallet_estimate",
        "batch_estimate",
    )

    assert estimates == pytest.approx((0, 200_000, 50_000), rel=0.03)


def test_deleting_basket_renumbers_only_subsequent_baskets(spark, tmp_path):
    insert = {"ts": at(-60), "edit_kind": "INSERT", "product_id": "P"}
    edits = [
        insert | {"edit_no": number, "basket_id": number} for number in range(1, 5)
    ]
    edits.append({"edit_no": 5, "ts": at(60), "edit_kind": "DELETE", "basket_id": 2})

    changes = tracing.basket_renumber(
        spark, write_source_files(tmp_path, basket_edits=edits)
    )

    assert collect_sorted_values(
        changes, "basket_id", "change_kind", "old_no", "new_no"
    ) == [
        (2, "DELETED", 2, None),
        (3, "RENUMBERED", 3, 2),
        (4, "RENUMBERED", 4, 3),
    ]
