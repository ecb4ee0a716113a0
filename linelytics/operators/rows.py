"""Union, deduplication, join and upsert helpers for keyed DataFrames."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from linelytics.functions.sql import literal, is_in

# Maximum number of keys to inline in an IN list. Larger key sets use a semi join.
MAX_IN_LIST_KEYS = 500


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key. Uses an aggregate, so skewed keys are reduced before the shuffle."""
    return _pick_per_key(df, keys, order_by, "max_by")


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the earliest row for each key."""
    return _pick_per_key(df, keys, order_by, "min_by")


def _pick_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_function: str
) -> DataFrame:
    value_columns = ", ".join(column for column in df.columns if column not in keys)
    agg_expr = expr(
        f"{agg_function}(struct({value_columns}), struct({', '.join(order_by)})) AS picked"
    )
    return df.groupBy(*keys).agg(agg_expr).selectExpr(*keys, "picked.*")


def lookup(
    df: DataFrame, aggregate_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a per-key aggregate onto a DataFrame whose join keys may be skewed.

    By default, Spark runs the final aggregation in the join's stage, where adaptive query execution
    (AQE) can neither measure its size nor split skewed partitions. The rebalance hint adds a shuffle
    boundary, so AQE broadcasts the aggregate if it is small and otherwise spreads the skewed keys
    of `df` across several tasks.
    """
    return df.join(aggregate_df.hint("rebalance"), list(keys), how)


def filter_by_keys(df: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """Return the rows of `df` that match a row of `keys` on all of its columns, using null-safe equality.

    With `how="left_anti"`, return the unmatched rows instead.
    """
    join_condition = " AND ".join(
        f"candidate.{column} <=> wanted.{column}" for column in keys.columns
    )
    return df.alias("candidate").join(keys.alias("wanted"), expr(join_condition), how)


@dataclass(frozen=True)
class Keys:
    """A filter on the values of one integer or string column that supports file skipping via predicate pushdown."""

    condition: str
    unlisted: DataFrame | None = None

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "Keys":
        distinct_df = df.select(column).distinct()
        smallest_values = [
            value for (value,) in distinct_df.sort(column).take(MAX_IN_LIST_KEYS + 1)
        ]
        non_null_values = [value for value in smallest_values if value is not None]
        null_clause = f" OR {column} IS NULL" if None in smallest_values else ""
        if len(smallest_values) <= MAX_IN_LIST_KEYS:
            return cls(is_in(column, non_null_values) + null_clause)
        return cls(
            f"{column} >= {literal(non_null_values[0])}{null_clause}", distinct_df
        )

    def select(self, df: DataFrame) -> DataFrame:
        filtered_df = df.where(self.condition)
        return (
            filtered_df
            if self.unlisted is None
            else filter_by_keys(filtered_df, self.unlisted)
        )


def merge(
    target_df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    update_exprs: Mapping[str, str],
    *,
    update_if: str = "true",
    insert_if: str | None = None,
    flag: str = "merged",
) -> DataFrame:
    """Upsert `changes_df` into `target_df`, like SQL MERGE. Expects at most one change per key.

    Expressions reference target columns by name and change columns as `change.<column>`.
    `update_exprs` maps columns to their new values for matched rows that satisfy `update_if`.
    Unmatched changes are inserted only if `insert_if` is given and evaluates to true. The result
    has the target's columns plus a boolean column, named by `flag`, marking updated or inserted rows.
    """
    change_structs_df = changes_df.selectExpr(*keys, "struct(*) AS change")
    output_exprs = (
        (
            f"IF({flag}, {update_exprs[column]}, {column}) AS {column}"
            if column in update_exprs
            else column
        )
        for column in target_df.columns
    )
    merged_df = (
        target_df.join(change_structs_df, list(keys), "left")
        .selectExpr("*", f"change IS NOT NULL AND ({update_if}) IS TRUE AS {flag}")
        .selectExpr(*output_exprs, flag)
    )
    if insert_if is None:
        return merged_df
    insert_columns = (
        f"change.{column}"
        for column in changes_df.columns
        if column in target_df.columns
    )
    unmatched_df = change_structs_df.join(target_df, list(keys), "left_anti").where(
        insert_if
    )
    return union_by_name(
        merged_df, unmatched_df.selectExpr(*insert_columns, f"true AS {flag}")
    )


def diff_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ between the inputs, with `surplus` as left count minus right count."""
    signed_df = left.selectExpr("*", "1 AS surplus").unionByName(
        right.selectExpr("*", "-1 AS surplus")
    )
    return (
        signed_df.groupBy(*left.columns)
        .agg(expr("sum(surplus) AS surplus"))
        .where("surplus <> 0")
    )
