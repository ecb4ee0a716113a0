"""Helpers for capturing Spark physical plans and input/output row counts."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class WorkloadMetrics(NamedTuple):
    rows_read: int
    rows_written: int


def measure(spark: SparkSession, action: Callable[[], object]) -> WorkloadMetrics:
    """Run `action` and count the rows its jobs read and write, excluding concurrent jobs from other threads."""
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        action()
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty(120_000)
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    stages = []
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # A skipped stage may have been evicted from the status store. It processed no rows, so ignore it.
        with suppress(Py4JJavaError):
            stages.append(jvm_sc.statusStore().lastStageAttempt(stage_id))
    return WorkloadMetrics(
        sum(stage.inputRecords() for stage in stages),
        sum(stage.outputRecords() for stage in stages),
    )


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plans Spark logged for the block's queries."""

    def list_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(120_000)
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        return list(
            spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(executions)
        )

    plans = []
    existing_ids = {execution.executionId() for execution in list_executions()}
    yield plans
    plans += [
        execution.physicalPlanDescription()
        for execution in list_executions()
        if execution.executionId() not in existing_ids
    ]
