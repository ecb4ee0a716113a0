"""Jobs that ingest and stage warehouse extracts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from linelytics.config import PLANT, Plant
from linelytics.quality.constraints import check_constraints
from linelytics.sources.source import Source
from linelytics.sources.store import Store
from linelytics.warehouse.extracts import EXTRACTS, RESENDS, TRANSACTIONS
from linelytics.warehouse.ingest import LINEAGE_COLUMNS, Ingest, build_reload_report
from linelytics.warehouse.staging import STAGING_RULES, Staging

INCREMENTAL_EXTRACTS = (TRANSACTIONS, RESENDS)
# A backfill runs one load per posting-time cutoff, then a final load for the remaining rows.
BACKFILL_CUTOFFS = (datetime(2026, 7, 5), datetime(2026, 7, 12))


def warehouse_ingest(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    jobs: tuple[str, ...] = tuple(EXTRACTS),
) -> DataFrame:
    """Run one ingest cycle, writing the string-typed `raw_<job>` tables and `ingest_watermarks`."""
    ingest = Ingest(Source(spark, source_dir), Store(spark, output_dir))
    extracts = [EXTRACTS[job] for job in jobs]
    ingest.run_cycle(extracts)
    return ingest.landed(extracts).drop(*LINEAGE_COLUMNS)


def warehouse_incremental_load(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    steps: tuple[datetime, ...] = BACKFILL_CUTOFFS,
) -> DataFrame:
    """Incrementally append transactions and resends that are newer than their stored watermarks.

    Each load reads the rows posted up to its cutoff in `steps`. Late-arriving rows with an older creation
    time are missed; use `warehouse_reset_reload` to recover them.
    """
    ingest = Ingest(Source(spark, source_dir), Store(spark, output_dir))
    ingest.catch_up(INCREMENTAL_EXTRACTS, steps)
    return ingest.landed(INCREMENTAL_EXTRACTS)


def warehouse_reset_reload(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    job: str = TRANSACTIONS.name,
    steps: tuple[datetime, ...] = BACKFILL_CUTOFFS,
) -> DataFrame:
    """Drop one job's raw table and watermark, reload it, and report row counts before and after.

    An output directory with no previous loads is first populated as in `warehouse_incremental_load`.
    """
    ingest = Ingest(Source(spark, source_dir), Store(spark, output_dir))
    if not ingest.progress():
        ingest.catch_up(INCREMENTAL_EXTRACTS, steps)
    loaded_extracts = [
        extract
        for extract in EXTRACTS.values()
        if ingest.store.table(extract.table).exists()
    ]
    before_df = ingest.landed(loaded_extracts)
    extracts = list(dict.fromkeys([*loaded_extracts, EXTRACTS[job]]))
    with ingest.store.transaction():
        ingest.reset(EXTRACTS[job])
        ingest.run_cycle(extracts)
    return build_reload_report(before_df, ingest.landed(extracts))


def stage_batches(
    spark: SparkSession, source_dir: str, *, plant: Plant = PLANT
) -> DataFrame:
    """Project the wide batch records into a cleaned staging model with a run key and filler waste."""
    return Staging(Source(spark, source_dir), plant).batches


def stage_transactions(
    spark: SparkSession, source_dir: str, *, plant: Plant = PLANT
) -> DataFrame:
    """Deduplicate warehouse goods-in rows, convert cases to briks and add the run key."""
    return Staging(Source(spark, source_dir), plant).transactions


def stage_resends(
    spark: SparkSession, source_dir: str, *, plant: Plant = PLANT
) -> DataFrame:
    """Return deduplicated warehouse resends in briks, keyed by both production date and resend date.

    The mart subtracts them on the resend date, while recalls need the production date.
    """
    return Staging(Source(spark, source_dir), plant).resends


def stage_receipts(
    spark: SparkSession, source_dir: str, *, plant: Plant = PLANT
) -> DataFrame:
    """Return warehouse receipts with a run key derived from the planned date."""
    return Staging(Source(spark, source_dir), plant).receipts


def staging_checks(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    plant: Plant = PLANT,
) -> DataFrame:
    """Validate the staging models against their not-null and uniqueness constraints. Writes `staging_checks`."""
    models = Staging(Source(spark, source_dir), plant).models(STAGING_RULES)
    return Store(spark, output_dir).write(
        "staging_checks", check_constraints(models, STAGING_RULES)
    )
