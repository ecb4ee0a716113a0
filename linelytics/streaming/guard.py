"""Streaming counter guard and write audit.

A batch's row in `effective_counters` holds its full state: the effective values and the last attempted
write. In-order writes are validated incrementally from that state. Only batches with a late or
duplicate write are revalidated from their full write history.
"""

from functools import partial

from pyspark.sql import DataFrame

from linelytics.functions.sql import to_columns
from linelytics.operators.rows import merge, union_by_name
from linelytics.quality.writes import (
    AUDITED_COLUMNS,
    GUARDED_COLUMNS,
    effective_counters,
    restore_log,
    validate_writes,
    write_audit,
)
from linelytics.session import run_concurrently, materialize
from linelytics.sources.layouts import weekly_partition
from linelytics.sources.store import Store
from linelytics.streaming.buckets import bucketed_table, id_block
from linelytics.streaming.history import WriteHistory

_LAST_ATTEMPTED_WRITE_EXPR = (
    f"max_by(struct({', '.join(AUDITED_COLUMNS)}), struct(ts, write_no)) AS _offered"
)
_COUNT_COLUMNS = ("write_count", "restored_writes", "audited_writes")


def update_guard(store: Store, writes: DataFrame) -> None:
    """Update `effective_counters`, `restore_log` and `write_audit` with a micro-batch of writes."""
    spark, history = store.spark, WriteHistory(store)
    state_table = bucketed_table(store, "effective_counters", id_block("batch_id"))
    log_builders = {
        store.table(build_log.__name__, weekly_partition("log_time")): build_log
        for build_log in (restore_log, write_audit)
    }
    update_history = partial(history.absorb, writes)
    if not state_table.exists():
        validated_df = materialize(validate_writes(writes))
        init_log_actions = (
            partial(log_table.overwrite, build_log(validated_df))
            for log_table, build_log in log_builders.items()
        )
        run_concurrently(
            spark,
            update_history,
            partial(
                state_table.overwrite,
                effective_counters(validated_df, _LAST_ATTEMPTED_WRITE_EXPR),
            ),
            *init_log_actions,
        )
        return

    first_writes_df = writes.groupBy("batch_id").agg(
        *to_columns("min(struct(ts, write_no)) AS first_new")
    )
    state_df = materialize(state_table.beside(writes).join(first_writes_df, "batch_id"))
    is_late = "first_new <= struct(last_write_time AS ts, last_write_no AS write_no)"
    late_df = state_df.where(is_late)
    in_order_df = state_df.where(f"NOT {is_late}")
    (earliest_late_date,) = late_df.selectExpr("min(date(first_new.ts))").first()
    combined_writes_df = union_by_name(
        writes,
        _seed_writes(in_order_df),
        *([history.of(late_df)] if earliest_late_date else []),
    )
    validated_df = materialize(
        validate_writes(combined_writes_df).where("leads_in IS NULL")
    )

    running_total_exprs = {
        column: f"{column} + change.{column}" for column in _COUNT_COLUMNS
    }
    new_state_df = merge(
        effective_counters(validated_df, _LAST_ATTEMPTED_WRITE_EXPR),
        in_order_df,
        ["batch_id"],
        running_total_exprs,
    ).drop("merged")
    actions = [
        update_history,
        partial(
            state_table.replace, state_df.drop("first_new"), new_state_df, ["batch_id"]
        ),
    ]
    for log_table, build_log in log_builders.items():
        if earliest_late_date:
            old_df, new_df = (
                _filter_from_first_new_write(log_df, first_writes_df)
                for log_df in (
                    log_table.read(earliest_late_date),
                    build_log(validated_df),
                )
            )
            actions.append(partial(log_table.replace, old_df, new_df))
        else:
            actions.append(partial(log_table.append, build_log(validated_df)))
    run_concurrently(spark, *actions)


def _seed_writes(state_df: DataFrame) -> DataFrame:
    """Restore each batch's state with two synthetic writes: the effective values (trusted), then the last attempted write."""
    common_exprs = ("batch_id", "last_write_no AS write_no", "true AS leads_in")
    return union_by_name(
        state_df.selectExpr(
            *common_exprs,
            "last_write_time - INTERVAL 1 MICROSECOND AS ts",
            "true AS is_trusted",
            *GUARDED_COLUMNS,
        ),
        state_df.selectExpr(
            *common_exprs, "last_write_time AS ts", "false AS is_trusted", "_offered.*"
        ),
    )


def _filter_from_first_new_write(
    log_df: DataFrame, first_writes_df: DataFrame
) -> DataFrame:
    return (
        log_df.join(first_writes_df, "batch_id")
        .where("struct(log_time AS ts, write_no) >= first_new")
        .select(*log_df.columns)
    )
