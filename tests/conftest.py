import inspect
import os
from collections.abc import Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from linelytics.operators.sequences import HOT_ROWS_SETTING
from linelytics.plans.catalog import JOBS
from linelytics.session import build_session
from tests.support import by_hand, erratic
from tests.support.tables import write_source_files, read_rows


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Row-count tests look up the stages of thousands of recent jobs.
        "spark.ui.retainedJobs": "10000",
        "spark.ui.retainedStages": "10000",
        # Small Arrow batches force per-task loops to carry state across batch boundaries.
        "spark.sql.execution.arrow.maxRecordsPerBatch": "100",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def hot_from(spark):
    """Return a context manager that sets the row count at which a group is treated as skewed and split."""

    @contextmanager
    def override_skew_threshold(min_rows: int) -> Iterator[None]:
        spark.conf.set(HOT_ROWS_SETTING, min_rows)
        try:
            yield
        finally:
            spark.conf.unset(HOT_ROWS_SETTING)

    return override_skew_threshold


@pytest.fixture(scope="session")
def run_jobs(spark):
    """Run jobs concurrently, since one small job leaves most cores idle. Exceptions are captured in the futures."""

    def run(
        names: Iterable[str], source_dir: str, output_dir: Path | None = None
    ) -> dict[str, Future]:
        def run_job(name: str):
            persists_tables = (
                output_dir and "output_dir" in inspect.signature(JOBS[name]).parameters
            )
            return JOBS[name](
                spark,
                source_dir,
                *([str(output_dir / name)] if persists_tables else []),
            ).toArrow()

        with ThreadPoolExecutor(6) as pool:
            return {name: pool.submit(run_job, name) for name in names}

    return run


@pytest.fixture(scope="session")
def plant_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def erratic_dir(tmp_path_factory) -> str:
    return write_source_files(
        tmp_path_factory.mktemp("erratic"),
        **erratic.generate_all_tables(seed=1, updates=20_000),
    )


@pytest.fixture(scope="session")
def expected():
    """Compute the order-dependent jobs' expected results for a source directory with the row-by-row reference."""

    @cache
    def get_expected_tables(source_dir: str) -> dict[str, list[dict]]:
        inputs = (
            read_rows(source_dir, table)
            for table in ("machine_state", "run_headers", "batch_writes")
        )
        return by_hand.compute_expected_tables(*inputs)

    return get_expected_tables
