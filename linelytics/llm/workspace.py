"""Intermediate tables persisted to shared storage so that they survive executor loss."""

from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count
from threading import Lock
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from linelytics.operators.rows import lookup
from linelytics.session import scratch_folder

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BROADCAST_ROWS = 1_000_000
ROWS_PER_FILE = 250_000
# Parquet writers and readers buffer a whole row group, so keep row groups small and check their size after every row.
LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}


class RefCountedSetting:
    """A reference-counted session config override. The original value is restored when the last thread releases it."""

    def __init__(self, name: str, value: str):
        self._name, self._value = name, value
        self._lock = Lock()
        self._holders = Counter()
        self._before = {}

    @contextmanager
    def held_in(self, spark: SparkSession) -> Iterator[None]:
        with self._lock:
            if spark not in self._holders:
                self._before[spark] = spark.conf.get(self._name)
                spark.conf.set(self._name, self._value)
            self._holders[spark] += 1
        try:
            yield
        finally:
            with self._lock:
                self._holders[spark] -= 1
                if not self._holders[spark]:
                    del self._holders[spark]
                    spark.conf.set(self._name, self._before.pop(spark))


SHUFFLE_CLEANUP = RefCountedSetting(SHUFFLE_CLEANUP_SETTING, "true")


def write_and_reread(
    df: DataFrame, path: str, *, split_by: Sequence[str] = (), bulky: bool = False
) -> DataFrame:
    """Write `df` as Parquet to a new `path`, clean up the write's shuffle files, and read it back.

    `split_by` lists the partition columns. Set `bulky` if a single row can be megabytes in size.
    """
    spark = df.sparkSession
    with SHUFFLE_CLEANUP.held_in(spark):
        df.write.options(**(LARGE_ROW_WRITE_OPTIONS if bulky else {})).parquet(
            path, partitionBy=split_by or None
        )
    return spark.read.schema(df.schema).parquet(path)


class Workspace:
    """A new folder under `spark.checkpoint.dir` for one operator's steps, removed when the operator ends.

    Unlike a checkpoint, a stored table lets later steps read single columns and tells the
    optimizer its true size. A result that is to outlast the workspace must be materialized.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = scratch_folder(spark)
        self._steps = count()
        self._paths = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._remove(self._folder)

    def store(
        self, df: DataFrame, *, split_by: Sequence[str] = (), bulky: bool = False
    ) -> DataFrame:
        path = f"{self._folder}/step-{next(self._steps)}"
        stored_df = write_and_reread(df, path, split_by=split_by, bulky=bulky)
        self._paths[stored_df] = path
        return stored_df

    def discard(self, stored_df: DataFrame) -> None:
        """Delete a table returned by `store`. No later step may read it."""
        self._remove(self._paths.pop(stored_df))

    def _remove(self, path: str) -> None:
        hadoop_path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(path)
        hadoop_path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def broadcast_if_small(stored_df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow stored table if it has at most `max_rows` rows (default `BROADCAST_ROWS`)."""
    return (
        broadcast(stored_df)
        if stored_df.count() <= (BROADCAST_ROWS if max_rows is None else max_rows)
        else stored_df
    )


@dataclass(frozen=True)
class RowBound:
    """A known upper bound on the row count of narrow tables, used to choose partition counts and join strategies."""

    rows: int

    def packed(self, df: DataFrame) -> DataFrame:
        """Coalesce `df` to the number of partitions the bound requires, to avoid writing small files."""
        return df.coalesce(self.rows // ROWS_PER_FILE + 1)

    def join_side(self, df: DataFrame) -> DataFrame:
        """Broadcast `df` if the bound is within `BROADCAST_ROWS`; otherwise return it unchanged for a shuffle join."""
        return broadcast(self.packed(df)) if self.rows <= BROADCAST_ROWS else df

    def lookup(
        self,
        df: DataFrame,
        aggregate_df: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Join a bounded per-key aggregate onto a possibly skewed `df`, using a broadcast join or a skew join."""
        if self.rows <= BROADCAST_ROWS:
            return df.join(self.join_side(aggregate_df), list(keys), how)
        return lookup(df, aggregate_df, keys, how)
