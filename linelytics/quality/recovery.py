"""Find the root cause, the responsible writer and the correct values for ended batches with missing counters.

A batch's *stamp* is the controller's latest trusted write. If it already lacks the counters, the fault is
in the controller or the feed. If a later write lacks them, that writer overwrote them with a stale copy.
"""

from pyspark.sql import DataFrame

from linelytics.functions.machines import normalize_machine_name
from linelytics.functions.sql import to_columns, value_if
from linelytics.operators.rows import lookup
from linelytics.quality.writes import (
    GUARDED_COLUMNS,
    WRITER_COLUMNS,
    effective_counters,
    validate_writes,
)
from linelytics.session import materialize

HAS_MISSING_COUNTERS = (
    "(in_feed_mc IS NULL OR in_feed_mc = 0 OR out_feed_mc IS NULL OR out_feed_mc = 0)"
)
OLD_COUNTER_COLUMNS = tuple(f"old_{column}" for column in GUARDED_COLUMNS)


def diagnose_wiped_batches(batches: DataFrame, writes: DataFrame) -> DataFrame:
    """Return the `cause`, responsible write and restored counters for ended batches with null or zero infeed or outfeed.

    A missing counter is filled with the value that the write guard would have left in effect, if any.
    The stored values are kept in `OLD_COUNTER_COLUMNS`. Only writes to the affected batches are validated.
    """
    old_exprs = (
        f"{column} AS {old_column}"
        for column, old_column in zip(GUARDED_COLUMNS, OLD_COUNTER_COLUMNS)
    )
    ended = batches.where(f"end_time IS NOT NULL AND {HAS_MISSING_COUNTERS}")
    affected_batches = materialize(
        ended.selectExpr(
            "batch_id", f"{normalize_machine_name()} AS machine", *old_exprs
        )
    )
    validated = materialize(
        validate_writes(writes.join(affected_batches, "batch_id", "left_semi"))
    )

    stamp_expr = f"max(struct(struct(ts, write_no) AS at, {HAS_MISSING_COUNTERS} AS is_bad)) FILTER (WHERE is_trusted) AS stamp"
    effective = effective_counters(validated, stamp_expr)
    bad_writes = lookup(
        validated.where(HAS_MISSING_COUNTERS),
        effective.select("batch_id", "stamp"),
        ["batch_id"],
    )
    overwrites = bad_writes.where(
        "NOT stamp.is_bad AND struct(ts, write_no) > stamp.at"
    )
    first_overwrites = overwrites.groupBy("batch_id").agg(
        *to_columns(
            f"min(struct(ts, write_no, {', '.join(WRITER_COLUMNS)})) AS culprit"
        )
    )

    cause = """CASE WHEN stamp IS NULL THEN 'NO STAMP'
                    WHEN stamp.is_bad THEN 'EMPTY STAMP'
                    WHEN culprit IS NOT NULL THEN 'OVERWRITTEN'
                    ELSE 'UNEXPLAINED' END AS cause"""
    restored_exprs = (
        f"IF(old_{name} <> 0, old_{name}, coalesce({name}, old_{name})) AS {name}"
        for name in GUARDED_COLUMNS
    )
    changed_names = ", ".join(
        value_if(f"{name} IS DISTINCT FROM old_{name}", f"'{name}'")
        for name in GUARDED_COLUMNS
    )
    overwrite_exprs = (
        "culprit.write_no",
        "culprit.ts AS wiped_at",
        *(f"culprit.{column}" for column in WRITER_COLUMNS),
    )
    return (
        affected_batches.join(effective, "batch_id", "left")
        .join(first_overwrites, "batch_id", "left")
        .selectExpr(
            "batch_id",
            "machine",
            cause,
            *overwrite_exprs,
            *restored_exprs,
            *OLD_COUNTER_COLUMNS,
        )
        .selectExpr("*", f"concat_ws(',', {changed_names}) AS restored_columns")
    )


def recovery_log(diagnosed: DataFrame) -> DataFrame:
    """Return the batches with at least one restored counter, each with a human-readable audit message."""
    details = (
        f"concat('{column}=', {column})"
        for column in ("batch_id", "cause", "write_no", *WRITER_COLUMNS)
    )
    changes = (
        value_if(
            f"{name} IS DISTINCT FROM {old_name}",
            f"concat('{name}=', coalesce(string({old_name}), 'NULL'), '>', {name})",
        )
        for name, old_name in zip(GUARDED_COLUMNS, OLD_COUNTER_COLUMNS)
    )
    message = f"concat_ws(':', concat(coalesce(machine, '?'), '_COUNTERS_RESTORED'), {', '.join([*details, *changes])})"
    return diagnosed.where("restored_columns <> ''").selectExpr(
        "*", f"{message} AS txt"
    )
