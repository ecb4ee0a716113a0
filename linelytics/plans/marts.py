"""Jobs that build the production runs mart and its downstream reports.

Jobs that report counters accept `corrected_by`, the output directory of the counter repair jobs.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from linelytics.config import PLANT, REPORTING_TIME, Plant
from linelytics.events.replay import Replay
from linelytics.operators.rows import latest_per_key
from linelytics.quality.constraints import check_constraints, log_failed_constraints
from linelytics.quality.writes import WRITE_ORDER
from linelytics.reports import groups, runs, scorecard
from linelytics.session import run_concurrently
from linelytics.sources.records import open_source
from linelytics.sources.source import Source
from linelytics.sources.store import Store
from linelytics.warehouse import staging
from linelytics.warehouse.extracts import PRODUCTS, RESENDS, TRANSACTIONS
from linelytics.warehouse.ingest import Ingest


def _build_production_runs(source: Source, plant: Plant) -> DataFrame:
    staged = staging.Staging(source, plant)
    return runs.production_runs(
        staged.batches, staged.transactions, staged.resends, plant
    )


def production_runs_mart(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    corrected_by: str | None = None,
    plant: Plant = PLANT,
) -> DataFrame:
    """Compute finished goods, waste and efficiency per stored batch.

    Registers the four staging models as temp views, and overwrites `production_runs` and
    `staging_checks` in a single commit. Constraint violations are also logged.
    """
    staged = staging.Staging(open_source(spark, source_dir, corrected_by), plant)
    store = Store(spark, output_dir)
    models = staged.models()
    for name, model_df in models.items():
        model_df.createOrReplaceTempView(name)
    store.write_all(
        production_runs=runs.production_runs(
            staged.batches, staged.transactions, staged.resends, plant
        ),
        staging_checks=check_constraints(models, staging.STAGING_RULES),
    )
    log_failed_constraints(store.read("staging_checks"))
    return store.read("production_runs")


def state_to_production_runs(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    plant: Plant = PLANT,
) -> DataFrame:
    """Build the production runs mart end to end from the machine log, scans and warehouse tables.

    The raw warehouse tables, `batches` and `production_runs` are updated in a single commit. The
    extracts are fully reloaded, because the mart must include late-arriving rows.
    """
    source = Source(spark, source_dir)
    store = Store(spark, output_dir)

    def replay_batches() -> DataFrame:
        return store.write("batches", Replay.of_source(source, plant).batch_rows)

    def reload_extracts() -> None:
        ingest = Ingest(source, store)
        extracts = (TRANSACTIONS, RESENDS, PRODUCTS)
        ingest.reset(*extracts)
        ingest.run_cycle(extracts)

    with store.transaction():
        batches_df, _ = run_concurrently(spark, replay_batches, reload_extracts)
        writes_df = source.read("batch_writes").selectExpr(
            "batch_id", *WRITE_ORDER, "scanned_briks"
        )
        batches_with_scans_df = batches_df.join(
            latest_per_key(writes_df, ["batch_id"], WRITE_ORDER), "batch_id", "left"
        )
        products_df = store.read(PRODUCTS.table)
        mart_df = runs.production_runs(
            staging.stage_batches(batches_with_scans_df, plant),
            staging.stage_transactions(
                store.read(TRANSACTIONS.table), products_df, plant
            ),
            staging.stage_resends(store.read(RESENDS.table), products_df, plant),
            plant,
        )
        return store.write("production_runs", mart_df)


def live_production_runs(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: datetime = REPORTING_TIME,
    corrected_by: str | None = None,
    plant: Plant = PLANT,
) -> DataFrame:
    """Return the mart with loss ratios and live counters for open runs. Registers a temp view of the same name."""
    source = open_source(spark, source_dir, corrected_by)
    live_runs_df = runs.live_runs(
        _build_production_runs(source, plant),
        source.read("machine_state"),
        as_of,
        plant,
    )
    live_runs_df.createOrReplaceTempView("live_production_runs")
    return live_runs_df


def group_daily_kpis(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: datetime = REPORTING_TIME,
    corrected_by: str | None = None,
    plant: Plant = PLANT,
) -> DataFrame:
    """Compute daily volumes, waste, downtime and efficiency per machine group. Registers a temp view of the same name."""
    kpis_df = groups.group_daily_kpis(
        _build_production_runs(open_source(spark, source_dir, corrected_by), plant),
        as_of,
        plant,
    )
    kpis_df.createOrReplaceTempView("group_daily_kpis")
    return kpis_df


def weekly_scorecard(
    spark: SparkSession,
    source_dir: str,
    *,
    corrected_by: str | None = None,
    plant: Plant = PLANT,
) -> DataFrame:
    """Compare weekly efficiency and waste with their targets, per machine and per machine group."""
    return scorecard.weekly_scorecard(
        _build_production_runs(open_source(spark, source_dir, corrected_by), plant),
        plant,
    )


def yield_variance(
    spark: SparkSession, source_dir: str, *, plant: Plant = PLANT
) -> DataFrame:
    """Compare each machine group's weekly yield (finished goods per brik issued) with the expected yield."""
    return scorecard.yield_variance(
        _build_production_runs(Source(spark, source_dir), plant), plant
    )


def preparation_yield(
    spark: SparkSession, source_dir: str, *, plant: Plant = PLANT
) -> DataFrame:
    """Compute the share of prepared product that reached the warehouse, per machine group and week.

    This measures product loss, whereas `yield_variance` measures packaging material loss.
    """
    source = Source(spark, source_dir)
    return scorecard.preparation_yield(
        _build_production_runs(source, plant), source.read("prep_batches"), plant
    )


def product_volumes(
    spark: SparkSession,
    source_dir: str,
    *,
    corrected_by: str | None = None,
    plant: Plant = PLANT,
) -> DataFrame:
    """Compute scanned, infeed, outfeed and finished-goods totals for each product run.

    The difference between consecutive counts shows the stage at which briks were lost.
    """
    return scorecard.product_volumes(
        _build_production_runs(open_source(spark, source_dir, corrected_by), plant)
    )


def top_downtime_machines(
    spark: SparkSession, source_dir: str, *, places: int = 5, plant: Plant = PLANT
) -> DataFrame:
    """Return each week's top machines by downtime, split into machine and adjoining-line downtime."""
    return scorecard.top_downtime_machines(
        staging.Staging(Source(spark, source_dir), plant).batches, places
    )
