"""Evaluation metrics and feature importances for the breakdown model."""

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession

from linelytics.functions.kpis import ratio
from linelytics.functions.sql import to_columns, sum_exprs
from linelytics.maintenance.risk import FEATURES

METRIC_COLUMNS = ("precision_score", "recall_score", "f1_score")


def feature_importance(
    spark: SparkSession, model: RandomForestClassificationModel | None
) -> DataFrame:
    """Return impurity-based feature importances, ranked in descending order. All are 0 if `model` is None."""
    importances = (
        model.featureImportances.toArray().tolist() if model else [0.0] * len(FEATURES)
    )
    ranked = sorted(zip(FEATURES, importances), key=lambda pair: (-pair[1], pair[0]))
    names, scores = zip(*ranked)
    ranks = pa.array(range(1, len(ranked) + 1), pa.int32())
    return spark.createDataFrame(
        pa.table(
            {"feature_name": names, "importance": scores, "importance_rank": ranks}
        )
    )


def classification_report(scored_df: DataFrame) -> DataFrame:
    """Return confusion counts and metrics for labelled, scored readings, per class and as macro and weighted averages."""
    confusion_df = scored_df.agg(
        *to_columns(
            "count_if(breakdown = 0 AND risk <= 0.5) AS true_ok",
            "count_if(breakdown = 0 AND risk > 0.5) AS false_alarms",
            "count_if(breakdown = 1 AND risk <= 0.5) AS missed",
            "count_if(breakdown = 1 AND risk > 0.5) AS caught",
            "count(*) AS readings",
        )
    )
    class_metrics_df = confusion_df.selectExpr(
        """stack(2,
            'OK', true_ok, false_alarms, true_ok, true_ok + missed,
            'Breakdown', missed, caught, caught, caught + false_alarms
        ) AS (label, predicted_ok, predicted_breakdown, correct, predicted)""",
        f"{_ratio_or_zero('true_ok + caught', 'readings')} AS accuracy",
    ).selectExpr(
        "*",
        "predicted_ok + predicted_breakdown AS support",
        f"{_ratio_or_zero('correct', 'predicted')} AS precision_score",
        f"{_ratio_or_zero('correct', 'support')} AS recall_score",
        f"{_ratio_or_zero('2 * correct', 'predicted + support')} AS f1_score",
    )
    # Each class contributes, with a weight, to three report rows: its own, the macro average and the weighted average.
    weights_expr = "stack(3, label, 1L, 'macro avg', 1L, 'weighted avg', support) AS (class_name, weight)"
    avg_exprs = (
        f"{_ratio_or_zero(f'sum({name} * weight)', 'sum(weight)')} AS {name}"
        for name in METRIC_COLUMNS
    )
    return (
        class_metrics_df.selectExpr("*", weights_expr)
        .groupBy("class_name")
        .agg(
            *to_columns(
                *sum_exprs("support", "predicted_ok", "predicted_breakdown"),
                *avg_exprs,
                "max(accuracy) AS accuracy",
            )
        )
    )


def _ratio_or_zero(numerator: str, denominator: str) -> str:
    return f"coalesce({ratio(numerator, denominator)}, 0)"
