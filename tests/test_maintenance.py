"""Tests for the breakdown risk model, evaluated on the holdout set."""

import math
from collections import Counter

import pandas as pd
import pytest

from linelytics.maintenance import evaluation, risk
from linelytics.plans import maintenance
from linelytics.sources.source import Source
from tests.support.by_hand import group_rows
from tests.support.sequential import normalize_name
from tests.support.tables import (
    START,
    write_source_files,
    assert_same_rows,
    read_rows,
    rows_of,
    collect_sorted_values,
)

JOBS = (
    "risk_holdout_split",
    "risk_feature_importance",
    "risk_model_evaluation",
    "breakdown_risk_scores",
    "maintenance_alerts",
)
SMALL_FOREST = risk.RiskSettings(trees=5, max_depth=3)


def is_scorable(reading: dict) -> bool:
    return all(
        reading[name] is not None and math.isfinite(reading[name])
        for name in risk.FEATURES
    )


def compute_auc(rows: list[dict], score_column: str) -> float:
    ranks = pd.Series([row[score_column] for row in rows]).rank()
    positive_ranks = [rank for rank, row in zip(ranks, rows) if row["breakdown"]]
    return (
        sum(positive_ranks) / len(positive_ranks) - (len(positive_ranks) + 1) / 2
    ) / (len(rows) - len(positive_ranks))


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("maintenance")


@pytest.fixture(scope="module")
def results(run_jobs, plant_dir, output) -> dict[str, list[dict]]:
    return {
        job: rows_of(future.result())
        for job, future in run_jobs(JOBS, plant_dir, output).items()
    }


@pytest.fixture(scope="module")
def readings(plant_dir, results) -> list[dict]:
    """Return the sensor readings joined with their risk scores and train/test split."""
    scores = {row["reading_id"]: row for row in results["breakdown_risk_scores"]}
    splits = {
        row["reading_id"]: row["split_name"] for row in results["risk_holdout_split"]
    }
    rows = read_rows(plant_dir, "sensor_readings")
    assert len(scores) == len(rows)
    assert all(
        scores[row["reading_id"]]["machine"] == normalize_name(row["machine"])
        for row in rows
    )
    return [
        row | scores[row["reading_id"]] | {"split": splits.get(row["reading_id"])}
        for row in rows
    ]


@pytest.fixture(scope="module")
def held_out(readings) -> list[dict]:
    return [row for row in readings if row["split"] == "TEST"]


def test_holdout_is_20_percent_of_usable_readings(results, readings, held_out):
    usable = [
        row for row in readings if is_scorable(row) and row["breakdown"] in (0, 1)
    ]

    assert usable == [row for row in readings if row["split"]]
    assert abs(len(held_out) - 0.2 * len(usable)) <= 2 * math.sqrt(len(usable))
    ((count, rate),) = {
        (row["usable_count"], row["breakdown_rate"])
        for row in results["risk_holdout_split"]
    }
    assert (count, rate) == pytest.approx(
        (len(usable), sum(row["breakdown"] for row in usable) / len(usable))
    )


def test_scorable_readings_get_rounded_risk_and_status(readings):
    assert {row["risk_status"] for row in readings} == {
        "OK",
        "MAINTENANCE REQUIRED",
        None,
    }
    for row in readings:
        assert (
            row["scorable"]
            == is_scorable(row)
            == (row["risk_pct"] is not None)
            == (row["risk_status"] is not None)
        )
        if row["scorable"]:
            assert 0 <= row["risk_pct"] == round(row["risk_pct"], 1) <= 100
            assert (row["risk_status"] == "OK") == (row["risk_pct"] < 70)


def test_model_holdout_auc_exceeds_any_single_feature(held_out):
    assert compute_auc(held_out, "risk_pct") > max(
        compute_auc(held_out, name) for name in risk.FEATURES
    )


def test_classification_report_matches_holdout_scores(results, held_out):
    report = {row["class_name"]: row for row in results["risk_model_evaluation"]}
    ok = report["OK"]
    breakdown = report["Breakdown"]
    support = Counter(row["breakdown"] for row in held_out)
    true_positives = breakdown["predicted_breakdown"]
    precision = true_positives / (true_positives + ok["predicted_breakdown"])
    recall = true_positives / support[1]

    assert (ok["support"], breakdown["support"], report["macro avg"]["support"]) == (
        support[0],
        support[1],
        len(held_out),
    )
    positive_scores = [row["risk_pct"] for row in held_out if row["breakdown"]]
    assert (
        sum(score > 50 for score in positive_scores)
        <= true_positives
        <= sum(score >= 50 for score in positive_scores)
    )
    metrics = [breakdown[name] for name in evaluation.METRIC_COLUMNS]
    assert metrics == pytest.approx(
        [precision, recall, 2 * precision * recall / (precision + recall)]
    )
    assert report["macro avg"]["f1_score"] == pytest.approx(
        (ok["f1_score"] + breakdown["f1_score"]) / 2
    )
    assert report["weighted avg"]["recall_score"] == pytest.approx(ok["accuracy"])
    assert ok["accuracy"] > max(support.values()) / len(held_out)


def test_feature_importances_are_ranked_and_sum_to_one(results):
    ranked = sorted(
        results["risk_feature_importance"], key=lambda row: -row["importance"]
    )

    assert [row["importance_rank"] for row in ranked] == [1, 2, 3]
    assert {row["feature_name"] for row in ranked} == set(risk.FEATURES)
    assert sum(row["importance"] for row in ranked) == pytest.approx(1)


def test_alerts_score_latest_reading_per_shift_with_saved_model(
    spark, plant_dir, output, results, readings
):
    def get_shift_key(row: dict) -> tuple:
        return row["machine"], row["ts"].replace(
            hour=row["ts"].hour // 8 * 8, minute=0, second=0, microsecond=0
        )

    expected_rows = []
    for (machine, start), rows in group_rows(
        [r for r in readings if r["scorable"] and r["machine"]], get_shift_key
    ).items():
        latest = max(rows, key=lambda row: (row["ts"], row["reading_id"]))
        scores = {
            name: latest[name] for name in ("reading_id", "risk_pct", "risk_status")
        }
        expected_rows.append(
            {"machine": machine, "shift_start": start, "reading_count": len(rows)}
            | scores
        )

    assert_same_rows(results["maintenance_alerts"], expected_rows)
    # Retraining with these settings would produce a different model, so equal scores show the saved model was reused.
    rerun_df = maintenance.maintenance_alerts(
        spark, plant_dir, str(output / "maintenance_alerts"), settings=SMALL_FOREST
    )
    assert_same_rows(rerun_df, expected_rows)


def test_model_is_independent_of_row_order_and_partitioning(spark, plant_dir):
    readings_df = Source(spark, plant_dir).read("sensor_readings")

    models = [
        risk.train_model(df, SMALL_FOREST)
        for df in (readings_df, readings_df.sort("heat_c").repartition(3))
    ]

    assert models[0].featureImportances == models[1].featureImportances


def test_model_trained_without_breakdowns_predicts_zero_risk(spark, tmp_path):
    rows = [
        {"reading_id": n, "ts": START, "breakdown": 0}
        | dict.fromkeys(risk.FEATURES, n / 2)
        for n in range(40)
    ]
    rows.append(
        {"reading_id": 40, "ts": START, "breakdown": 1}
        | dict.fromkeys(risk.FEATURES, -math.inf)
    )
    readings_df = Source(
        spark, write_source_files(tmp_path, sensor_readings=rows)
    ).read("sensor_readings")

    model = risk.train_model(readings_df, SMALL_FOREST)

    assert set(
        collect_sorted_values(risk.score(model, readings_df), "risk_pct", "risk_status")
    ) == {(0.0, "OK"), (None, None)}
    importance_df = evaluation.feature_importance(spark, model)
    assert collect_sorted_values(
        importance_df, "importance_rank", "feature_name", "importance"
    )[0] == (1, "heat_c", 0.0)
    assert risk.train_model(readings_df.where("reading_id = 40")) is None


def test_run_without_labels_does_not_save_model(spark, plant_dir, results, tmp_path):
    output = str(tmp_path / "out")
    source_dir = write_source_files(tmp_path, sensor_readings=[])
    assert maintenance.maintenance_alerts(spark, source_dir, output).isEmpty()
    assert maintenance.breakdown_risk_scores(spark, source_dir, output).isEmpty()
    assert (
        collect_sorted_values(
            maintenance.risk_feature_importance(spark, source_dir), "importance"
        )
        == [(0.0,)] * 3
    )
    assert (
        collect_sorted_values(
            maintenance.risk_model_evaluation(spark, source_dir), "support"
        )
        == [(0,)] * 4
    )

    unlabelled = {"reading_id": 1, "machine": "M1", "ts": START} | dict.fromkeys(
        risk.FEATURES, 1.0
    )
    with pytest.raises(risk.MissingModelError):
        maintenance.maintenance_alerts(
            spark, write_source_files(tmp_path, sensor_readings=[unlabelled]), output
        )

    assert_same_rows(
        maintenance.maintenance_alerts(spark, plant_dir, output),
        results["maintenance_alerts"],
    )
