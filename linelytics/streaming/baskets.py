"""Streaming basket numbering.

A micro-batch reads only two sets of buckets: by basket, to look up each edited basket's latest
edit and thus its previous product; and by product, to renumber products that gain or lose baskets.
"""

from functools import partial

from pyspark.sql import DataFrame

from linelytics.operators.rows import union_by_name
from linelytics.session import run_concurrently, materialize
from linelytics.sources.store import Store
from linelytics.streaming.buckets import bucketed_table, id_block
from linelytics.traceability import baskets


def update_baskets(store: Store, edits: DataFrame) -> None:
    """Merge edits into `baskets` and renumber the affected products.

    Each basket's latest edit is stored, including deletes, so a late edit cannot overwrite a newer one.
    """
    latest_edits_table = bucketed_table(store, "deciding_edits", id_block("basket_id"))
    # Baskets without a product are not numbered together, so they need not share a bucket.
    baskets_table = bucketed_table(
        store,
        "baskets",
        f"xxhash64(coalesce(product_id, string({id_block('basket_id')})))",
    )
    if not baskets_table.exists():
        latest_edits_df = materialize(baskets.latest_edits(edits))
        numbered_df = _clear_number_if_no_product(
            baskets.number_baskets(baskets.surviving_baskets(latest_edits_df))
        )
        run_concurrently(
            store.spark,
            partial(baskets_table.overwrite, numbered_df),
            partial(latest_edits_table.overwrite, latest_edits_df),
        )
        return

    previous_edits_df = materialize(
        latest_edits_table.beside(edits).join(edits, "basket_id", "left_semi")
    )
    diff_df = latest_edits_table.replace(
        previous_edits_df,
        baskets.latest_edits(union_by_name(edits, previous_edits_df)),
        ["basket_id"],
    )
    latest_edits_df = diff_df.where("surplus > 0").drop("surplus")
    candidates_df = baskets_table.beside(baskets.surviving_baskets(diff_df))
    affected_df = materialize(baskets.affected_baskets(candidates_df, latest_edits_df))
    baskets_table.replace(
        affected_df,
        _clear_number_if_no_product(baskets.apply_edits(affected_df, latest_edits_df)),
        ["basket_id"],
    )


def _clear_number_if_no_product(numbered_df: DataFrame) -> DataFrame:
    return numbered_df.selectExpr(
        "* EXCEPT (basket_no)",
        "IF(product_id IS NOT NULL, basket_no, NULL) AS basket_no",
    )
