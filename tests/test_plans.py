"""Tests for the physical plan properties that jobs need in order to scale to large inputs."""

import re

import pytest
from pyspark.sql import DataFrame

from linelytics.config import PLANT
from linelytics.plans import (
    audits,
    corrections,
    line,
    machines,
    marts,
    tracing,
    warehouse,
)
from linelytics.sources.source import Source
from linelytics.sources.store import Store
from linelytics.traceability.lookups import Pallet, ReelMap


@pytest.fixture
def plan(capsys):
    def capture_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def count_shuffles(plan_text: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan_text, re.MULTILINE))


@pytest.mark.parametrize(
    "job",
    [
        audits.incident_correlation,
        corrections.segment_verdicts,
        audits.phantom_breakdowns,
        marts.live_production_runs,
        tracing.recall_scope,
    ],
)
def test_range_and_lookup_joins_avoid_cartesian_products(spark, plant_dir, plan, job):
    assert not re.search(
        "CartesianProduct|NestedLoop|BatchEvalPython", plan(job(spark, plant_dir))
    )


@pytest.mark.parametrize(
    "job",
    [
        machines.signal_edges,
        machines.two_hour_performance,
        line.stop_log,
        tracing.trace_pallet,
    ],
)
def test_chained_windows_and_aggregates_share_one_shuffle(spark, plant_dir, plan, job):
    assert count_shuffles(plan(job(spark, plant_dir))) == 1


def test_hot_machine_key_is_partitioned_by_slice(spark, plant_dir, plan, hot_from):
    with hot_from(1000):
        plan_text = plan(machines.step_transitions(spark, plant_dir))

    assert count_shuffles(plan_text) == 1
    assert re.search(r"hashpartitioning\(machine#\d+, _slice#\d+", plan_text)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, plant_dir, plan):
    assert "GreaterThanOrEqual(end_time" in plan(
        audits.missing_counters(spark, plant_dir)
    )
    assert "GreaterThan(production_date" in plan(
        warehouse.stage_transactions(spark, plant_dir)
    )
    assert "order_1" not in plan(marts.weekly_scorecard(spark, plant_dir))


def test_recall_lookup_pushes_down_batch_and_barcode_filters(
    spark, plant_dir, plan, tmp_path
):
    barcode = (
        tracing.reel_pallet_map(spark, plant_dir, str(tmp_path))
        .dropna()
        .first()
        .supplier_barcode
    )
    reel_map = ReelMap.of(Source(spark, plant_dir), Store(spark, str(tmp_path)), PLANT)

    assert "EqualTo(batch_id,100)" in plan(
        tracing.trace_pallet(spark, plant_dir, pallets=(Pallet(100, "S", 2),))
    )
    assert f"EqualTo(supplier_barcode,{barcode})" in plan(
        reel_map.of_reels(reel_map.of_barcodes([barcode]))
    )


def test_segment_kinds_are_aggregated_only_for_reported_batches(spark, plant_dir, plan):
    plan_text = plan(corrections.counter_inflation(spark, plant_dir))

    assert plan_text.index("Join type: LeftSemi") < plan_text.index("listagg")


def test_mart_scans_transactions_once(spark, plant_dir, plan):
    assert (
        plan(marts.live_production_runs(spark, plant_dir)).count(
            "wms_transactions.parquet"
        )
        == 1
    )
