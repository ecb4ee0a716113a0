"""Streaming ingestion of raw warehouse tables. Progress is tracked by arrival, so late rows are included."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from linelytics.functions.sql import literal
from linelytics.operators.rows import union_by_name
from linelytics.sources.source import Source
from linelytics.streaming.increments import Pacing, await_queries
from linelytics.warehouse.extracts import Extract, cast_to_strings


def ingest_raw_streams(
    source: Source, extracts: Sequence[Extract], output_dir: str, pacing: Pacing
) -> DataFrame:
    """Append each extract to its raw table under `output_dir` and return the union of the tables.

    The tables are append-only, so Spark's file sink already guarantees exactly-once writes.
    """
    streams = {
        job: cast_to_strings(job.select(source.stream(job.source, pacing.max_files)))
        for job in extracts
    }
    queries = [
        pacing.start(
            df.writeStream.format("parquet").option(
                "path", f"{output_dir}/{job.table}"
            ),
            f"{output_dir}/_checkpoint/{job.name}",
        )
        for job, df in streams.items()
    ]
    await_queries(*queries)
    raw_dfs = (
        source.spark.read.schema(df.schema)
        .parquet(f"{output_dir}/{job.table}")
        .selectExpr(f"{literal(job.name)} AS job_name", "*")
        for job, df in streams.items()
    )
    return union_by_name(*raw_dfs)
