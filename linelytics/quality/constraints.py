"""Not-null and uniqueness constraints on tables. Violations are reported without failing the job."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from linelytics.functions.sql import to_columns, literal
from linelytics.operators.rows import union_by_name

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelConstraints:
    """The columns of a model that must be non-null and those that must be unique."""

    not_null: Sequence[str] = ()
    unique: Sequence[str] = ()


def check_constraints(
    models: Mapping[str, DataFrame], constraints: Mapping[str, ModelConstraints]
) -> DataFrame:
    """Return one report row per constraint. A model's not-null checks all run in a single pass."""
    reports = []
    for model_name, model_constraints in constraints.items():
        results = [
            _check_unique(models[model_name], column)
            for column in model_constraints.unique
        ]
        if model_constraints.not_null:
            results.append(
                _check_not_null(models[model_name], model_constraints.not_null)
            )
        reports.append(
            union_by_name(*results).selectExpr(
                f"{literal(model_name)} AS model_name", "*"
            )
        )
    return union_by_name(*reports).selectExpr(
        "model_name",
        "column_name",
        "rule_name",
        "rows_checked",
        "violations",
        "violations = 0 AS passed",
    )


def log_failed_constraints(report_df: DataFrame) -> None:
    """Log a warning for each failed constraint in a stored `check_constraints` report."""
    for failure in report_df.where("NOT passed").collect():
        log.warning(
            "%s.%s breaks %s %d times",
            failure.model_name,
            failure.column_name,
            failure.rule_name,
            failure.violations,
        )


def _check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    null_count_entries = ", ".join(
        f"{literal(column)}, count_if({column} IS NULL)" for column in columns
    )
    return df.agg(
        *to_columns("count(*) AS rows_checked", f"map({null_count_entries}) AS nulls")
    ).selectExpr(
        "explode(nulls) AS (column_name, violations)",
        "'not_null' AS rule_name",
        "rows_checked",
    )


def _check_unique(df: DataFrame, column: str) -> DataFrame:
    value_counts_df = df.groupBy(*to_columns(f"{column} AS value")).agg(
        *to_columns("count(*) AS copies")
    )
    return value_counts_df.agg(
        *to_columns(
            f"{literal(column)} AS column_name",
            "count_if(value IS NOT NULL AND copies > 1) AS violations",
            "'unique' AS rule_name",
            "coalesce(sum(copies), 0) AS rows_checked",
        )
    )
