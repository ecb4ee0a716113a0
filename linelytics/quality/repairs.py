"""Remove misbooked segments and recompute the counters they inflated, in one run or incrementally."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from linelytics.functions.sql import is_in
from linelytics.operators.rows import filter_by_keys, merge
from linelytics.quality import counters
from linelytics.session import materialize
from linelytics.sources.records import (
    REMOVALS_TABLE,
    REMOVED_SEGMENT_COLUMNS,
    CorrectedSource,
)


def plan_removals(
    source: CorrectedSource, as_of: datetime, days: int, segment_ids: Sequence[int] = ()
) -> DataFrame:
    """Return earlier removals that still apply, plus new ones: `segment_ids` if given, otherwise misbooked segments.

    Each row has an audit message and a `repaired` flag, set once its batch's counters have been recomputed.
    """
    segments = source.read("segment_records")
    if segment_ids:
        classified = counters.flag_segments_by_id(segments, segment_ids)
    else:
        classified = counters.classify_segments(
            segments, source.read("batch_records"), as_of, days
        )
    removals = counters.misbooked_segments(classified).withColumn(
        "repaired", lit(False)
    )
    if source.store.table(REMOVALS_TABLE).exists():
        source_keys = source.uncorrected("segment_records").select(
            *REMOVED_SEGMENT_COLUMNS
        )
        removals = removals.unionByName(
            filter_by_keys(source.store.read(REMOVALS_TABLE), source_keys)
        )
    return materialize(removals)


def plan_repairs(
    source: CorrectedSource,
    removals: DataFrame,
    batch_ids: Sequence[int] = (),
    cleaned_only: bool = False,
) -> DataFrame:
    """Return old and new counters for the batches to repair: `batch_ids` if given, otherwise those with a removal.

    A previously repaired batch is included again only if its counters no longer reconcile.
    """
    marked_segments = counters.mark_removed(
        source.uncorrected("segment_records"), removals
    )
    batches = source.read("batch_records")
    if batch_ids:
        target_batches = batches.where(is_in("batch_id", batch_ids))
    else:
        target_batches = batches.join(removals, "batch_id", "left_semi")
    repairs = counters.repaired_counters(
        target_batches, source.read("tracker_records"), marked_segments, cleaned_only
    )
    pending = (
        removals.where("NOT repaired")
        .selectExpr("batch_id", "true AS pending")
        .distinct()
    )
    needs_repair = "pending OR old_in_feed IS DISTINCT FROM new_in_feed OR old_out_feed IS DISTINCT FROM new_out_feed"
    return materialize(
        repairs.join(pending, "batch_id", "left").where(needs_repair).drop("pending")
    )


def apply_repairs(
    source: CorrectedSource, removals: DataFrame, repairs: DataFrame
) -> DataFrame:
    """Save the removals and new counters in one transaction, and return the removals with `repaired` updated."""
    updated_removals = merge(
        removals, repairs.select("batch_id"), ["batch_id"], {"repaired": "true"}
    ).drop("merged")
    new_counters = repairs.selectExpr(
        "batch_id", "new_in_feed AS in_feed_mc", "new_out_feed AS out_feed_mc"
    )
    with source.store.transaction():
        source.save_removals(updated_removals)
        source.save_updates("batch_records", new_counters)
    return updated_removals
