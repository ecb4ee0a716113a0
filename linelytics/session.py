"""Spark session configuration and the shared directory for checkpoints and scratch output."""

import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

REQUIRED_SETTINGS = {
    # Plant timestamps are timezone-naive UTC; dates and labels must be derived in UTC too.
    "spark.sql.session.timeZone": "UTC",
    # Joins on hot keys rely on skew join optimization, even when it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

TUNED_SETTINGS = {
    "spark.ui.enabled": "false",
    # Unlike the INT96 default, this encoding has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A stream reuses the same few hundred generated classes in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Let Spark clean up checkpoints that a long-running stream no longer references.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a call site for every column makes building large plans several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session configured for these jobs. Under `spark-submit`, leave `master` unset."""
    builder = SparkSession.builder.appName("linelytics")
    builder = builder.config(map=REQUIRED_SETTINGS | TUNED_SETTINGS | (settings or {}))
    return (builder.master(master) if master else builder).getOrCreate()


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the required settings to an existing session."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


def with_settings(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """Clone the session with config overrides, without affecting jobs that share the original."""
    return SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession(), settings
    )


def checkpoint_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a local session may go without the setting: on a cluster every executor must reach the
    folder, and it must outlive any of them.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if posixpath.normpath(urlparse(configured_dir).path) not in (current_dir or ""):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="linelytics-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory, for jobs with no output directory."""
    return f"{checkpoint_folder(spark)}/output-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, so the result survives executor loss."""
    checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def spooled(rows: DataFrame) -> Iterator[DataFrame]:
    """Write `rows` to temporary Parquet files, yield a DataFrame over them, and delete them on exit.

    A cached partition is read in full, uncompressed, on every use. With Parquet, a task reads
    at most one split and benefits from column pruning and row group skipping.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark)
    try:
        rows.write.parquet(path)
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
