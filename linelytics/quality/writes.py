"""Validate and audit writes to batch rows.

Several applications write the entire batch row, so one holding a stale copy can overwrite the counters
that the controller has just written.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from linelytics.functions.machines import normalize_machine_name
from linelytics.functions.sql import to_columns, value_if
from linelytics.operators.sequences import Running, Sequencer, last, lag_value

WRITE_ORDER = ("ts", "write_no")
WRITER_COLUMNS = ("app_name", "login_name", "host_name")
GUARDED_COLUMNS = ("in_feed_mc", "out_feed_mc", "in_feed_de_mc", "sampling_waste")
# Maps each audited column to its name in the audit table.
AUDITED_COLUMNS = {
    "in_feed_mc": "infeed",
    "out_feed_mc": "outfeed",
    "in_feed_de_mc": "de",
    "sampling_waste": "sw",
    "end_time": "end_time",
}
HAS_AUDITED_CHANGE = (
    "("
    + " OR ".join(
        f"{column} IS DISTINCT FROM prev_{column}" for column in AUDITED_COLUMNS
    )
    + ")"
)
_LOG_COLUMNS = (
    "write_no",
    "batch_id",
    f"{normalize_machine_name()} AS machine",
    "ts AS log_time",
)


def with_previous_write(
    writes: DataFrame, columns: Iterable[str], **running: Running
) -> DataFrame:
    """Deduplicate redelivered writes, and add `columns` from the batch's previous write plus any `running` values."""
    sequencer = Sequencer.fit(["batch_id"], WRITE_ORDER, writes)
    lags = {f"prev_{column}": lag_value(column) for column in ("write_no", *columns)}
    return sequencer.scan(sequencer.thin_copies(writes), **lags, **running).where(
        "write_no IS DISTINCT FROM prev_write_no"
    )


def validate_writes(writes: DataFrame) -> DataFrame:
    """Add the previous write's values, and `refused_*` and `effective_*` columns for each guarded column.

    An untrusted write may not replace a value with null or a non-zero number with zero. The effective
    value is therefore the last trusted or non-zero one; while that is null, a zero is also accepted.
    """
    history = {}
    for column in GUARDED_COLUMNS:
        value_struct = f"struct({column} AS value)"
        history[f"firm_{column}"] = last(
            value_if(f"is_trusted OR {column} <> 0", value_struct)
        ).before
        history[f"given_{column}"] = last(
            value_if(f"is_trusted OR {column} IS NOT NULL", value_struct)
        ).before
    prior_exprs = (
        f"coalesce(firm_{column}.value, given_{column}.value) AS held_{column}"
        for column in GUARDED_COLUMNS
    )
    rejected_exprs = (
        f"IF({column} IS NULL, held_{column} IS NOT NULL, {column} = 0 AND held_{column} <> 0) IS TRUE"
        f" AND NOT is_trusted AS refused_{column}"
        for column in GUARDED_COLUMNS
    )
    effective_exprs = (
        f"IF(refused_{column}, held_{column}, {column}) AS effective_{column}"
        for column in GUARDED_COLUMNS
    )
    restored_names = ", ".join(
        value_if(f"refused_{column}", f"'{column}'") for column in GUARDED_COLUMNS
    )
    return with_previous_write(writes, AUDITED_COLUMNS, **history).selectExpr(
        f"* EXCEPT ({', '.join(history)})",
        *prior_exprs,
        *rejected_exprs,
        *effective_exprs,
        f"concat_ws(',', {restored_names}) AS restored_columns",
    )


def guarded_writes(reviewed: DataFrame) -> DataFrame:
    """Return the effective counters after each write, and the columns that the write guard restored."""
    counter_exprs = (f"effective_{column} AS {column}" for column in GUARDED_COLUMNS)
    return reviewed.selectExpr(
        "write_no", "batch_id", "ts", *counter_exprs, "restored_columns"
    )


def restore_log(reviewed: DataFrame) -> DataFrame:
    """Return one row per rejected value, with the restored value and the writer."""
    stack_args = ", ".join(
        f"'{column}', refused_{column}, {column}, held_{column}"
        for column in GUARDED_COLUMNS
    )
    unpivot_expr = f"stack({len(GUARDED_COLUMNS)}, {stack_args}) AS (column_name, refused, refused_value, restored_value)"
    restored = reviewed.where("restored_columns <> ''")
    return (
        restored.selectExpr(*_LOG_COLUMNS, unpivot_expr, *WRITER_COLUMNS)
        .where("refused")
        .drop("refused")
    )


def effective_counters(reviewed: DataFrame, *extra_aggs: str) -> DataFrame:
    """Return each batch's latest effective counters, its restored and audited write counts, and any `extra_aggs`."""
    counter_fields = ", ".join(
        f"effective_{column} AS {column}" for column in GUARDED_COLUMNS
    )
    aggs = to_columns(
        f"max_by(struct({counter_fields}, write_no AS last_write_no), struct(ts, write_no)) AS latest",
        "count(*) AS write_count",
        "count_if(restored_columns <> '') AS restored_writes",
        f"count_if({HAS_AUDITED_CHANGE}) AS audited_writes",
        "max(ts) AS last_write_time",
        *extra_aggs,
    )
    return (
        reviewed.groupBy("batch_id")
        .agg(*aggs)
        .selectExpr("batch_id", "latest.*", "* EXCEPT (batch_id, latest)")
    )


def write_audit(paired: DataFrame) -> DataFrame:
    """Return old and new values and the writer for each write that, as submitted, changes an audited column."""
    change_exprs = (
        expr
        for column, alias in AUDITED_COLUMNS.items()
        for expr in (f"prev_{column} AS old_{alias}", f"{column} AS new_{alias}")
    )
    return paired.where(HAS_AUDITED_CHANGE).selectExpr(
        *_LOG_COLUMNS, *change_exprs, *WRITER_COLUMNS
    )


def null_overwrites(paired: DataFrame) -> DataFrame:
    """Return the writes that overwrote a batch's infeed with null, and their writers."""
    overwrites = paired.where("in_feed_mc IS NULL AND prev_in_feed_mc IS NOT NULL")
    return overwrites.selectExpr(
        *_LOG_COLUMNS, "prev_in_feed_mc AS old_infeed", "is_trusted", *WRITER_COLUMNS
    )
