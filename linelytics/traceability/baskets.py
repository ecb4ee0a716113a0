"""Gapless sequence numbers for bottle line baskets, per product and basket type."""

from pyspark.sql import DataFrame

from linelytics.operators.rows import latest_per_key, union_by_name
from linelytics.operators.sequences import Sequencer, running_sum
from linelytics.sources.layouts import monthly_partition

BASKET_COLUMNS = ("basket_id", "product_id", "basket_type", "barcode")
# A product's baskets are edited at about the same time, so renumbering rewrites few monthly partitions.
BASKET_PARTITION = monthly_partition("edited_at")


def latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest edit for each basket."""
    return latest_per_key(edits, ["basket_id"], ["ts", "edit_no"])


def surviving_baskets(deduplicated_edits: DataFrame) -> DataFrame:
    """Return the baskets whose latest edit is not a delete, even if they were never inserted."""
    return deduplicated_edits.where("edit_kind <> 'DELETE'").selectExpr(
        *BASKET_COLUMNS, "ts AS edited_at"
    )


def number_baskets(baskets: DataFrame) -> DataFrame:
    """Add `basket_no`, starting at 1 in id order. A null product or type is treated as a distinct value."""
    sequencer = Sequencer.fit(["product_id", "basket_type"], ["basket_id"], baskets)
    return sequencer.scan(baskets, basket_no=running_sum("1"))


def affected_baskets(baskets: DataFrame, deduplicated_edits: DataFrame) -> DataFrame:
    """Return the stored baskets that `latest_edits` can affect: those edited, and all of their old and new products."""
    edited = baskets.join(deduplicated_edits, "basket_id", "left_semi")
    products = union_by_name(
        edited.selectExpr("product_id"), deduplicated_edits.selectExpr("product_id")
    ).distinct()
    return union_by_name(
        edited.where("product_id IS NULL"),
        baskets.join(products, "product_id", "left_semi"),
    )


def apply_edits(affected: DataFrame, deduplicated_edits: DataFrame) -> DataFrame:
    """Merge the edits into `affected_baskets` and renumber. A basket with no product keeps its old number, if any."""
    merged = union_by_name(
        affected.join(deduplicated_edits, "basket_id", "left_anti").drop("basket_no"),
        surviving_baskets(deduplicated_edits),
    )
    old_numbers = affected.selectExpr("basket_id", "basket_no")
    unassigned = merged.where("product_id IS NULL").join(
        old_numbers, "basket_id", "left"
    )
    return union_by_name(
        number_baskets(merged.where("product_id IS NOT NULL")), unassigned
    )


def number_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the baskets that were inserted, deleted or renumbered."""
    old = before.selectExpr("basket_id", "struct(*) AS old")
    new = after.selectExpr("basket_id", "struct(*) AS new")
    change_kind_expr = """CASE WHEN old IS NULL THEN 'INSERTED'
                   WHEN new IS NULL THEN 'DELETED'
                   WHEN old.basket_no IS DISTINCT FROM new.basket_no THEN 'RENUMBERED' END"""
    return (
        old.join(new, "basket_id", "full")
        .selectExpr(
            "basket_id",
            f"{change_kind_expr} AS change_kind",
            "coalesce(new, old).product_id AS product_id",
            "coalesce(new, old).basket_type AS basket_type",
            "old.basket_no AS old_no",
            "new.basket_no AS new_no",
        )
        .where("change_kind IS NOT NULL")
    )
