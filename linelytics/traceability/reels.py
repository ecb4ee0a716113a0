"""Map the reels that operators record on a batch to the pallets that they fed.

Every window here is partitioned by batch, and a batch has a fixed number of reel slots, so window
partitions stay bounded as the data grows.
"""

from datetime import date

from pyspark.sql import DataFrame

from linelytics.config import Plant
from linelytics.functions.machines import normalize_machine_name, in_groups
from linelytics.functions.sql import literal, value_if
from linelytics.functions.text import fits_integer_string, format_integer
from linelytics.sources.schemas import REEL_SLOTS

SLOT_WINDOW = "OVER (PARTITION BY batch_id ORDER BY slot)"
PALLETS_PER_BLOCK = 65_536


def unpivot_reel_slots(batches: DataFrame, *batch_columns: str) -> DataFrame:
    """Unpivot wide batch rows to one row per filled reel slot. The barcode concatenates order and reel number."""
    reels_expr = f"array({', '.join(_reel_slot_expr(slot) for slot in range(1, REEL_SLOTS + 1))}) AS reels"
    return (
        batches.selectExpr(
            "batch_id",
            f"{normalize_machine_name()} AS machine",
            *batch_columns,
            reels_expr,
        )
        .selectExpr("* EXCEPT (reels)", "posexplode_outer(reels) AS (place, reel)")
        .where("reel IS NOT NULL")
        .selectExpr(
            "batch_id",
            "place + 1 AS slot",
            "machine",
            f"{format_integer('reel.order_no')} AS order_no",
            f"{format_integer('reel.reel_no')} AS reel_no",
            "concat(order_no, reel_no) AS supplier_barcode",
            "reel.supplier_no",
            "reel.declared_briks",
            *batch_columns,
        )
    )


def _reel_slot_expr(slot: int) -> str:
    reel_struct = f"""struct(order_{slot} AS order_no, reel_{slot} AS reel_no,
                      supplier_{slot} AS supplier_no, var_count_{slot} AS declared_briks)"""
    return value_if(fits_integer_string(f"order_{slot}"), reel_struct)


def _changed_expr(column: str) -> str:
    """Return a SQL predicate for whether `column` differs from the previous slot.

    A change to or from null does not count, because operators omit repeated values.
    """
    return f"{column} <> lag({column}) {SLOT_WINDOW}"


IS_NEW_REEL = f"{_changed_expr('order_no')} OR {_changed_expr('reel_no')}"
IS_NEW_SUPPLIER = (
    f"lag(supplier_no) {SLOT_WINDOW} IS NULL OR {_changed_expr('supplier_no')}"
)


def _deduplicate_consecutive_reels(
    batches: DataFrame, is_new_expr: str, plant: Plant
) -> DataFrame:
    """Return traced machines' reel slots without consecutive duplicates, with a cumulative brik count."""
    slots = unpivot_reel_slots(batches, "product_id").where(
        in_groups(plant.traced_groups)
    )
    return (
        slots.selectExpr(
            "*", f"row_number() {SLOT_WINDOW} = 1 OR {is_new_expr} AS is_new"
        )
        .where("is_new")
        .selectExpr(
            "*",
            f"row_number() {SLOT_WINDOW} AS reel_seq",
            f"sum(coalesce(declared_briks, 0)) {SLOT_WINDOW} AS end_count",
        )
    )


def compute_expected_reel_outfeed(
    batches: DataFrame, since: date, plant: Plant
) -> DataFrame:
    """Compute the expected outfeed at the end of each reel, for batches that are not yet cleaned."""
    open_batches = batches.where(
        f"product_date >= {literal(since)} AND end_time_cip IS NULL"
    )
    return _deduplicate_consecutive_reels(open_batches, IS_NEW_REEL, plant).selectExpr(
        "batch_id", "reel_seq", "product_id", "supplier_barcode", "end_count AS outfeed"
    )


def compute_reel_pallet_ranges(batches: DataFrame, plant: Plant) -> DataFrame:
    """Compute each reel's brik and pallet ranges. Pallet numbers restart with each consecutive run of a supplier."""
    pallet_size = plant.briks_per_pallet
    return (
        _deduplicate_consecutive_reels(
            batches, f"{IS_NEW_SUPPLIER} OR {IS_NEW_REEL}", plant
        )
        .selectExpr(
            "*",
            "end_count - coalesce(declared_briks, 0) AS start_count",
            f"{IS_NEW_SUPPLIER} AS starts_run",
        )
        .selectExpr("*", f"int(count_if(starts_run) {SLOT_WINDOW}) AS supplier_run")
        .selectExpr(
            "*", "min(start_count) OVER (PARTITION BY batch_id, supplier_run) AS base"
        )
        .selectExpr(
            "batch_id",
            "reel_seq",
            "product_id",
            "order_no",
            "supplier_no",
            "supplier_barcode",
            "supplier_run",
            "start_count",
            "end_count",
            f"(start_count - base) DIV {pallet_size} + 1 AS start_pallet",
            f"(end_count - base + pmod(base - end_count, {pallet_size})) DIV {pallet_size} AS end_pallet",
        )
    )


def reel_pallet_map(ranges: DataFrame) -> DataFrame:
    """Explode the ranges into one row per reel and pallet that it fed.

    Empty ranges are filtered out first, because `sequence` would count down. Pallet numbers are
    generated in blocks, so that an implausibly large declared count does not allocate a huge array.
    """
    block_start_expr = f"explode(sequence(start_pallet, end_pallet, {PALLETS_PER_BLOCK})) AS block_start"
    return (
        ranges.where("end_pallet >= start_pallet")
        .selectExpr("*", block_start_expr)
        .selectExpr(
            "batch_id",
            "reel_seq",
            f"explode(sequence(block_start, least(block_start + {PALLETS_PER_BLOCK - 1}, end_pallet))) AS pallet_no",
            "product_id",
            "order_no",
            "supplier_no",
            "supplier_barcode",
            "supplier_run",
        )
    )
