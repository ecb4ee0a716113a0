"""Exactly-once micro-batch processing into a store."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from linelytics.operators.rows import union_by_name
from linelytics.session import spooled
from linelytics.sources.source import Source
from linelytics.sources.store import Store

INCREMENT_METADATA_KEY = "increment"


@dataclass(frozen=True)
class Pacing:
    """Trigger settings for a streaming query.

    `interval` is a processing-time trigger such as "5 minutes". If unset, the query processes all
    available input and stops. `max_files` limits the number of files per table in each micro-batch.
    """

    interval: str | None = None
    max_files: int | None = None

    def start(self, writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


AVAILABLE_NOW = Pacing()


def process_table_streams(
    source: Source,
    tables: Sequence[str],
    store: Store,
    handler: Callable[..., None],
    pacing: Pacing,
) -> None:
    """Read `tables` as one stream, calling `handler` on each micro-batch with one DataFrame of new rows per table."""
    if len(tables) == 1:
        process_micro_batches(
            source.stream(tables[0], pacing.max_files), store, handler, pacing
        )
        return

    def split_and_process(micro_batch_df: DataFrame) -> None:
        # Spool the micro-batch, or every use of one table's rows would reread the new files of all tables.
        with spooled(micro_batch_df) as spooled_df:
            handler(
                *(
                    spooled_df.where(f"origin = '{table}'").selectExpr(f"{table}.*")
                    for table in tables
                )
            )

    def read_tagged_stream(table: str) -> DataFrame:
        return source.stream(table, pacing.max_files).selectExpr(
            f"'{table}' AS origin", f"struct(*) AS {table}"
        )

    process_micro_batches(
        union_by_name(*map(read_tagged_stream, tables)),
        store,
        split_and_process,
        pacing,
    )


def process_micro_batches(
    stream: DataFrame,
    store: Store,
    handler: Callable[[DataFrame], object],
    pacing: Pacing,
) -> None:
    """Call `handler` with each micro-batch's new or changed rows in a single store transaction.

    The micro-batch ID is committed atomically with the results. If the job stops between that
    commit and Spark's checkpoint commit, the retried micro-batch is detected and skipped.
    """

    def process_micro_batch(df: DataFrame, micro_batch_id: int) -> None:
        last_committed_id = store.contents()["notes"].get(INCREMENT_METADATA_KEY, -1)
        if micro_batch_id == last_committed_id:
            # Spark's streaming state only advances when the rows are consumed.
            df.write.format("noop").mode("append").save()
        elif micro_batch_id == last_committed_id + 1:
            with store.transaction() as manifest:
                handler(df)
                manifest["notes"][INCREMENT_METADATA_KEY] = micro_batch_id
        else:
            raise RuntimeError(
                f"The stream is at increment {micro_batch_id}, but its tables are at {last_committed_id}"
            )

    writer = stream.writeStream.outputMode("update").foreachBatch(process_micro_batch)
    await_queries(pacing.start(writer, f"{store.folder.path}/_checkpoint"))


def await_queries(*queries: StreamingQuery) -> None:
    """Block until all queries terminate, stopping all of them on a failure or interrupt."""
    active_queries = queries
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()
