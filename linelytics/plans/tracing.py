"""Jobs that trace supplier reels to pallets and number bottle baskets.

If `published_in` is set, lookups read the mapping that `reel_pallet_map` published to that
directory. Otherwise they compute it from the source batches.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from linelytics.config import PLANT, Plant
from linelytics.functions.sql import literal
from linelytics.session import materialize
from linelytics.sources.source import Source
from linelytics.sources.store import Store
from linelytics.traceability import baskets, coverage, recall, reels
from linelytics.traceability.lookups import (
    BY_PALLET,
    BY_REEL,
    PALLET_KEY_COLUMNS,
    Pallet,
    ReelMap,
)
from linelytics.warehouse.staging import Staging


def _load_reel_map(
    spark: SparkSession, source_dir: str, plant: Plant, published_in: str | None = None
) -> ReelMap:
    if published_in:
        return ReelMap.published_in(Store(spark, published_in))
    return ReelMap.of(Source(spark, source_dir), None, plant)


def reel_slots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unpivot each stored batch's reel columns into rows with supplier barcodes."""
    return reels.unpivot_reel_slots(Source(spark, source_dir).read("batch_records"))


def reel_outfeed(
    spark: SparkSession,
    source_dir: str,
    *,
    since: date = date(2026, 6, 16),
    plant: Plant = PLANT,
) -> DataFrame:
    """Compute the cumulative declared briks at the end of each reel, for batches not yet cleaned.

    Compare this with the live outfeed counter to identify the reel currently being filled.
    """
    return reels.compute_expected_reel_outfeed(
        Source(spark, source_dir).read("batch_records"), since, plant
    )


def reel_pallet_ranges(
    spark: SparkSession, source_dir: str, *, plant: Plant = PLANT
) -> DataFrame:
    """Compute each reel's brik and pallet ranges. Pallet numbers restart at every supplier change."""
    return reels.compute_reel_pallet_ranges(
        Source(spark, source_dir).read("batch_records"), plant
    )


def reel_pallet_map(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    plant: Plant = PLANT,
) -> DataFrame:
    """Map supplier reels to the finished pallets they were used in.

    Publishes `reels_by_pallet` and `pallets_by_reel` as tables and temp views. Each is sorted by
    its lookup key, so lookups skip nearly all files.
    """
    store = Store(spark, output_dir)
    _load_reel_map(spark, source_dir, plant).publish(store)
    for table_name in (BY_PALLET, BY_REEL):
        store.read(table_name).createOrReplaceTempView(table_name)
    return store.read(BY_PALLET)


def trace_pallet(
    spark: SparkSession,
    source_dir: str,
    *,
    pallets: tuple[Pallet, ...] = (),
    published_in: str | None = None,
    plant: Plant = PLANT,
) -> DataFrame:
    """Return the supplier reels used in each finished pallet, optionally filtered to `pallets`."""
    reel_map = _load_reel_map(spark, source_dir, plant, published_in)
    return recall.trace_pallets(
        reel_map.of_pallets(pallets) if pallets else reel_map.by_pallet
    )


def trace_reel(
    spark: SparkSession,
    source_dir: str,
    *,
    barcodes: tuple[str, ...] = (),
    published_in: str | None = None,
    plant: Plant = PLANT,
) -> DataFrame:
    """Return the pallets produced from each supplier reel across batches, optionally filtered to `barcodes`."""
    reel_map = _load_reel_map(spark, source_dir, plant, published_in)
    return recall.trace_reels(
        reel_map.of_barcodes(barcodes) if barcodes else reel_map.by_reel
    )


def recall_scope(
    spark: SparkSession,
    source_dir: str,
    *,
    pallets: tuple[Pallet, ...] = (),
    published_in: str | None = None,
    plant: Plant = PLANT,
) -> DataFrame:
    """Return each pallet's recall scope (all pallets that share a reel with it), optionally filtered to `pallets`."""
    reel_map = _load_reel_map(spark, source_dir, plant, published_in)
    if not pallets:
        return recall.recall_scope(reel_map.by_reel)
    defective_pallets_df = materialize(reel_map.of_pallets(pallets))
    return recall.recall_scope(
        reel_map.of_reels(defective_pallets_df),
        defective_pallets_df.select(*PALLET_KEY_COLUMNS),
    )


def recall_hold_list(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    pallets: tuple[Pallet, ...] = (),
    barcodes: tuple[str, ...] = (),
    published_in: str | None = None,
    plant: Plant = PLANT,
) -> DataFrame:
    """Execute a recall of defective pallets or reels. Writes `suspect_reels` and `hold_list` (the pallets to hold).

    Pallets and barcodes missing from the mapping are written to `unmatched_reports`, with a warning.
    If `published_in` is not set, any mapping already published in `output_dir` is used.
    """
    store = Store(spark, output_dir)
    if published_in:
        reel_map = ReelMap.published_in(Store(spark, published_in))
    else:
        reel_map = ReelMap.of(Source(spark, source_dir), store, plant)
    return recall.execute_recall(reel_map, store, pallets, barcodes)


def reel_warehouse_reconciliation(
    spark: SparkSession, source_dir: str, *, plant: Plant = PLANT
) -> DataFrame:
    """Reconcile the briks declared for each traced run's reels with those the warehouse received.

    A run with missing reels or reel barcodes contains goods that cannot be traced in a recall.
    """
    source = Source(spark, source_dir)
    staged = Staging(source, plant)
    ranges_df = reels.compute_reel_pallet_ranges(source.read("batch_records"), plant)
    return coverage.reconcile_reels(
        staged.batches, ranges_df, staged.transactions, plant
    )


def recall_clusters(
    spark: SparkSession, source_dir: str, *, plant: Plant = PLANT
) -> DataFrame:
    """Group reels into connected components, where reels are linked by shared pallets.

    A component is the upper bound on a recall when contamination may have spread between reels.
    """
    return recall.recall_clusters(_load_reel_map(spark, source_dir, plant).by_pallet)


def supplier_reach_estimate(
    spark: SparkSession, source_dir: str, *, plant: Plant = PLANT
) -> DataFrame:
    """Estimate how many reels, pallets and batches a recall of each supplier would affect.

    Counts are approximate (within a few percent) to keep memory constant even for the largest supplier.
    """
    return recall.estimate_supplier_reach(
        _load_reel_map(spark, source_dir, plant).by_pallet
    )


def _build_numbered_baskets(edits_df: DataFrame) -> DataFrame:
    return baskets.number_baskets(
        materialize(baskets.surviving_baskets(baskets.latest_edits(edits_df)))
    )


def basket_numbers(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Number all baskets from 1 per product and type, and overwrite the `baskets` table."""
    table = Store(spark, output_dir).table("baskets", baskets.BASKET_PARTITION)
    table.overwrite(
        _build_numbered_baskets(Source(spark, source_dir).read("basket_edits"))
    )
    return table.read().drop("edited_at")


def basket_renumber(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    since: datetime = datetime(2026, 7, 15, 9),
) -> DataFrame:
    """Merge edits after `since` into `baskets`, renumber to remove gaps, and return the changed numbers.

    If the table does not exist, it is first initialized from the earlier edits.
    """
    edits_df = Source(spark, source_dir).read("basket_edits")
    is_new = f"ts > {literal(since)}"
    table = Store(spark, output_dir).table("baskets", baskets.BASKET_PARTITION)
    if not table.exists():
        table.overwrite(_build_numbered_baskets(edits_df.where(f"NOT {is_new}")))
    latest_edits_df = materialize(baskets.latest_edits(edits_df.where(is_new)))
    before_df = materialize(baskets.affected_baskets(table.read(), latest_edits_df))
    after_df = materialize(baskets.apply_edits(before_df, latest_edits_df))
    table.replace(before_df, after_df)
    return baskets.number_changes(before_df, after_df)
