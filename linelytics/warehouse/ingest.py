"""Ingest cycles: full and incremental loads of warehouse extracts into raw tables."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from linelytics.functions.sql import to_columns, literal
from linelytics.operators.rows import union_by_name
from linelytics.session import run_concurrently
from linelytics.sources.source import Source
from linelytics.sources.store import Store
from linelytics.warehouse.extracts import Extract, cast_to_strings

log = logging.getLogger(__name__)

WATERMARK_TABLE = "ingest_watermarks"
_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
WATERMARK_SCHEMA = pa.schema(
    {
        "job_name": pa.string(),
        "run_no": pa.int32(),
        "watermark": _TIMESTAMP_TYPE,
        "step_reached": _TIMESTAMP_TYPE,
    }
)
# Added to every raw row: the run that ingested it and the watermark after that run.
LINEAGE_COLUMNS = ("run_no", "watermark_after")


@dataclass(frozen=True)
class IngestProgress:
    """Persisted state of an ingest job. `step_reached` is the last posting-time cutoff it ran with."""

    job_name: str
    run_no: int = 0
    watermark: datetime | None = None
    step_reached: datetime | None = None

    def has_reached(self, cutoff: datetime) -> bool:
        return self.step_reached is not None and self.step_reached >= cutoff.replace(
            tzinfo=UTC
        )


class Ingest:
    """Load extracts from a source into a store, which also persists each job's `IngestProgress`."""

    def __init__(self, source: Source, store: Store):
        self.source, self.store = source, store

    def run_cycle(
        self, extracts: Sequence[Extract], cutoff: datetime | None = None
    ) -> None:
        """Run the jobs concurrently and commit their rows and watermarks in one transaction.

        `cutoff` limits incremental jobs to rows posted at or before that time. A failed job changes
        nothing and does not block the others; its error is raised after they are committed.
        """
        with self.store.transaction():
            progress_by_job = self.progress()
            tasks = (
                partial(
                    self._attempt,
                    extract,
                    progress_by_job.get(extract.name, IngestProgress(extract.name)),
                    cutoff,
                )
                for extract in extracts
            )
            results = run_concurrently(self.store.spark, *tasks)
            self._save(
                progress_by_job
                | {
                    result.job_name: result
                    for result in results
                    if isinstance(result, IngestProgress)
                }
            )
        failures = [result for result in results if isinstance(result, Exception)]
        if failures:
            raise ExceptionGroup("Some ingest jobs failed", failures)

    def catch_up(
        self, extracts: Sequence[Extract], cutoffs: Sequence[datetime]
    ) -> None:
        """Backfill with one cycle per posting-time cutoff, then load the remaining rows. Jobs skip completed cutoffs."""
        for cutoff in cutoffs:
            completed_jobs = {
                name
                for name, progress in self.progress().items()
                if progress.has_reached(cutoff)
            }
            if pending_extracts := [
                extract for extract in extracts if extract.name not in completed_jobs
            ]:
                self.run_cycle(pending_extracts, cutoff)
        self.run_cycle(extracts)

    def reset(self, *extracts: Extract) -> None:
        """Drop the jobs' raw tables and watermarks so that their next run is a full reload."""
        progress_by_job = self.progress()
        loaded_extracts = [
            extract for extract in extracts if progress_by_job.pop(extract.name, None)
        ]
        if loaded_extracts:
            with self.store.transaction():
                for extract in loaded_extracts:
                    self.store.table(extract.table).drop()
                self._save(progress_by_job)

    def landed(self, extracts: Sequence[Extract]) -> DataFrame:
        """Return the union of the jobs' raw tables with an added `job_name` column."""
        return union_by_name(
            *(
                self.store.read(e.table).selectExpr(
                    f"{literal(e.name)} AS job_name", "*"
                )
                for e in extracts
            )
        )

    def progress(self) -> dict[str, IngestProgress]:
        table = self.store.table(WATERMARK_TABLE)
        rows = table.read().toArrow().to_pylist() if table.exists() else []
        return {row["job_name"]: IngestProgress(**row) for row in rows}

    def _save(self, progress_by_job: dict[str, IngestProgress]) -> None:
        arrow_table = pa.Table.from_pylist(
            [vars(progress) for progress in progress_by_job.values()], WATERMARK_SCHEMA
        )
        self.store.table(WATERMARK_TABLE).overwrite(
            self.store.spark.createDataFrame(arrow_table).coalesce(1)
        )

    def _attempt(
        self, extract: Extract, progress: IngestProgress, cutoff: datetime | None
    ) -> IngestProgress | Exception:
        try:
            return self._load(extract, progress, cutoff)
        except Exception as error:
            log.exception("Ingest job %s failed", extract.name)
            return error

    def _load(
        self, extract: Extract, progress: IngestProgress, cutoff: datetime | None
    ) -> IngestProgress:
        """Append the rows strictly after the stored watermark, or overwrite the raw table if there is none.

        Late-arriving rows at or before the watermark are skipped by design; `reset` recovers them.
        """
        source_df = self.source.read(extract.source)
        first_load = progress.watermark is None
        if extract.watermark and cutoff:
            source_df = source_df.where(f"posted_at <= {literal(cutoff)}")
        df = extract.select(source_df, first_load)
        watermark = None
        if not first_load:
            df = df.where(f"{extract.watermark} > {literal(progress.watermark)}")
        if extract.watermark:
            watermark = (
                df.agg(*to_columns(f"max({extract.watermark})")).toArrow()[0][0].as_py()
                or progress.watermark
            )
        if watermark:
            # A live source may have received rows since the watermark was computed. Defer them to the next run.
            df = df.where(
                f"{extract.watermark} <= {literal(watermark)} OR {extract.watermark} IS NULL"
            )

        new_progress = IngestProgress(
            extract.name,
            progress.run_no + 1,
            watermark,
            cutoff or progress.step_reached,
        )
        watermark_expr = literal(watermark) if watermark else "timestamp(NULL)"
        raw_df = cast_to_strings(df).selectExpr(
            "*",
            f"{new_progress.run_no} AS run_no",
            f"{watermark_expr} AS watermark_after",
        )
        table = self.store.table(extract.table)
        if first_load:
            table.overwrite(raw_df)
        else:
            table.append(raw_df)
        return new_progress


def build_reload_report(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare row counts between two snapshots of `Ingest.landed` by job, production day and filler."""
    combined_df = union_by_name(
        before_df.selectExpr("*", "true AS is_old"),
        after_df.selectExpr("*", "false AS is_old"),
    )
    return combined_df.groupBy(
        *to_columns(
            "job_name", "date(production_date) AS production_day", "filler_code"
        )
    ).agg(
        *to_columns(
            "count_if(is_old) AS rows_before", "count_if(NOT is_old) AS rows_after"
        )
    )
