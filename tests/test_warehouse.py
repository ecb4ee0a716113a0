"""Tests for ingestion cycles, staging data quality checks and the production runs mart."""

from datetime import date, datetime

import pytest

from linelytics.plans import marts, warehouse
from linelytics.quality.constraints import ModelConstraints, check_constraints
from linelytics.sources.source import Source
from linelytics.sources.store import Store
from linelytics.warehouse.extracts import PRODUCTS, RESENDS, TRANSACTIONS
from linelytics.warehouse.ingest import Ingest
from tests.support.duck import run_reference_query
from tests.support.sequential import deduplicate_and_sort_writes
from tests.support.tables import (
    write_source_files,
    assert_same_rows,
    at,
    frame,
    read_rows,
    rows_of,
    collect_sorted_values,
)

PRODUCTION_DATE = datetime(2026, 5, 13)


def move(offset_seconds: int | None, carton_amount: str = "1") -> dict:
    """Build a row for filler M3 that is valid as both a goods-in transaction and a resend."""
    return {
        "transaction_type_id": "1",
        "tag_type": 1,
        "product_id": "P",
        "production_date": PRODUCTION_DATE,
        "group_code": "M",
        "machine_code": "3",
        "in_carton_amount": carton_amount,
        "first_amount_carton": carton_amount,
        "create_date": None if offset_seconds is None else at(offset_seconds),
        "posted_at": at(0),
    }


@pytest.fixture
def ingest(spark, tmp_path) -> Ingest:
    """Return an Ingest whose first cycle has loaded the rows created at seconds 1 and 2."""
    initial_rows = [move(1, "a"), move(2, "b")]
    source = Source(
        spark,
        write_source_files(
            tmp_path, wms_transactions=initial_rows, wms_resends=initial_rows
        ),
    )
    ingest = Ingest(source, Store(spark, str(tmp_path / "raw")))
    ingest.run_cycle([TRANSACTIONS, RESENDS])
    new_rows = [move(2, "late"), move(None, "undated"), move(3, "c")]
    write_source_files(tmp_path, wms_transactions=new_rows, wms_resends=new_rows)
    return ingest


def landed(ingest: Ingest, job) -> tuple[list[str], datetime]:
    amounts = [
        amount for (amount,) in collect_sorted_values(ingest.landed([job]), "amount")
    ]
    return amounts, ingest.progress()[job.name].watermark.replace(tzinfo=None)


def test_cycle_is_idempotent_and_appends_only_rows_above_watermark(ingest):
    for _ in range(2):
        ingest.run_cycle([TRANSACTIONS])
        assert landed(ingest, TRANSACTIONS) == (["a", "b", "c"], at(3))


def test_rows_and_watermark_commit_atomically(ingest, monkeypatch):
    def fail_publish(*_):
        raise OSError("The job was stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(ingest.store.folder, "publish_text", fail_publish)
        ingest.run_cycle([TRANSACTIONS])
    assert landed(ingest, TRANSACTIONS) == (["a", "b"], at(2))

    ingest.run_cycle([TRANSACTIONS])
    assert landed(ingest, TRANSACTIONS) == (["a", "b", "c"], at(3))


@pytest.mark.parametrize("finished_runs", [1, 2, 3])
def test_interrupted_backfill_resumes_from_next_run(
    spark, plant_dir, tmp_path, finished_runs
):
    interrupted_ingest = Ingest(Source(spark, plant_dir), Store(spark, str(tmp_path)))
    for cutoff in (*warehouse.BACKFILL_CUTOFFS, None)[:finished_runs]:
        interrupted_ingest.run_cycle(warehouse.INCREMENTAL_EXTRACTS, cutoff)

    resumed = warehouse.warehouse_incremental_load(spark, plant_dir, str(tmp_path))

    assert_same_rows(
        resumed, run_reference_query(plant_dir, "warehouse_incremental_load")
    )


def test_preparation_yield_counts_only_completed_days_with_prepared_briks(
    spark, tmp_path
):
    days = [datetime(2026, 5, day) for day in (11, 12, 13, 14)]
    batches = [
        {
            "batch_id": batch_id,
            "machine": "M3",
            "product_date": day.date(),
            "start_time": day,
            "end_time": day,
        }
        for batch_id, day in enumerate([days[0], *days])
    ]
    batches[-1]["end_time"] = None
    prep_rows = [
        (" m", days[0], 600),
        ("M", days[0], 400),
        ("M", days[1], 0),
        ("M", days[3], 500),
        ("Z", days[0], 9),
    ]
    source = write_source_files(
        tmp_path,
        batch_records=batches,
        prep_batches=[
            {"machine_group": group, "product_date": day.date(), "prepared_briks": n}
            for group, day, n in prep_rows
        ],
        wms_transactions=[move(0, "99") | {"production_date": day} for day in days],
        wms_resends=[],
        wms_products=[{"product_id": "P", "numbit": "10"}],
    )

    columns = (
        "machine_group",
        "measured_days",
        "unmeasured_days",
        "prepared_briks",
        "actual_yield",
        "yield_met",
    )
    assert collect_sorted_values(marts.preparation_yield(spark, source), *columns) == [
        ("M", 1, 3, 1000, 0.99, True)
    ]


def test_missing_source_does_not_block_other_jobs(ingest):
    with pytest.raises(ExceptionGroup) as exc_info:
        ingest.run_cycle([PRODUCTS, RESENDS])

    assert len(exc_info.value.exceptions) == 1
    assert landed(ingest, RESENDS) == (["a", "b", "c"], at(3))
    assert PRODUCTS.name not in ingest.progress()


def test_reset_recovers_late_rows_for_that_job_only(ingest):
    ingest.reset(TRANSACTIONS)
    ingest.run_cycle([TRANSACTIONS, RESENDS])

    assert landed(ingest, TRANSACTIONS) == (["a", "b", "c", "late", "undated"], at(3))
    assert landed(ingest, RESENDS) == (["a", "b", "c"], at(3))


def test_job_without_watermark_runs_full_refresh_every_cycle(spark, tmp_path):
    for carton_size in ("24", "48"):
        source = write_source_files(
            tmp_path, wms_products=[{"product_id": "P", "numbit": carton_size}]
        )
        products = warehouse.warehouse_ingest(
            spark, source, str(tmp_path / "raw"), jobs=("products",)
        )

    assert collect_sorted_values(products, "amount") == [("24",), ("48",)]


def test_constraint_violations_are_counted_and_empty_model_passes(spark):
    ids = frame(spark, "id bigint", (1,), (1,), (1,), (2,), (None,), (None,))
    constraints = ModelConstraints(not_null=["id"], unique=["id"])

    report = check_constraints(
        {"full": ids, "empty": ids.limit(0)},
        {"full": constraints, "empty": constraints},
    )

    assert collect_sorted_values(
        report, "model_name", "rule_name", "rows_checked", "violations", "passed"
    ) == [
        ("empty", "not_null", 0, 0, True),
        ("empty", "unique", 0, 0, True),
        ("full", "not_null", 6, 2, False),
        ("full", "unique", 6, 1, False),
    ]


def test_closed_run_metrics_match_worked_example(spark, tmp_path):
    batch = {"batch_id": 1, "machine": "m3", "product_date": date(2026, 5, 13)}
    times = {"start_time": at(0), "end_time": at(36_000)}
    counts = {"in_feed_mc": 230_000, "out_feed_mc": 229_000, "scanned_briks": 230_500}
    downtime = {"total_downtime_seconds": 1200, "total_de_downtime_seconds": 300}
    source = write_source_files(
        tmp_path,
        batch_records=[batch | times | counts | downtime],
        wms_transactions=[move(0, "4750")] * 2,
        wms_resends=[move(0, "10") | {"create_date": PRODUCTION_DATE}, move(0, "99")],
        wms_receipts=[],
        wms_products=[{"product_id": "P", "numbit": "48"}],
        machine_state=[],
    )

    (run,) = rows_of(marts.production_runs_mart(spark, source))
    (live_run,) = rows_of(marts.live_production_runs(spark, source))

    expected_metrics = {
        "transaction_briks": 228_000,
        "resend_briks": 480,
        "fg_briks_amount": 227_520,
        "waste_tba": 1000,
        "waste_op": 500,
        "waste_de": 1480,
        "efficiency": 0.948,
        "loss_efficiency": 0.034934,
        "tba_target": 1007.6,
        "tba_actual_downtime_seconds": 900,
        "waste_pct": 0.013098,
        "availability_loss": 0.033333,
        "performance_loss": 0.012931,
    }
    assert {name: (run | live_run)[name] for name in expected_metrics} == pytest.approx(
        expected_metrics, abs=1e-6
    )
    assert collect_sorted_values(spark.table("stage_transactions"), "run_key") == [
        ("20260513M3",)
    ]
    assert spark.table("live_production_runs").count() == 1


def test_end_to_end_pipeline_builds_mart_from_replayed_batches_idempotently(
    spark, plant_dir, expected, tmp_path
):
    scans = {
        row["batch_id"]: row["scanned_briks"]
        for row in deduplicate_and_sort_writes(read_rows(plant_dir, "batch_writes"))
    }
    batches = [
        row | {"scanned_briks": scans.get(row["batch_id"])}
        for row in expected(plant_dir)["line_event_replay"]
    ]
    wms_tables = {
        table: read_rows(plant_dir, table)
        for table in ("wms_transactions", "wms_resends", "wms_products")
    }
    reference_dir = write_source_files(
        tmp_path, batch_records=batches, wms_receipts=[], **wms_tables
    )

    for _ in range(2):
        mart = marts.state_to_production_runs(spark, plant_dir, str(tmp_path / "out"))
        assert_same_rows(
            mart, run_reference_query(reference_dir, "production_runs_mart")
        )
