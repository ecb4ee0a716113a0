"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from linelytics.plans import (
    audits,
    corrections,
    diagnostics,
    line,
    machines,
    maintenance,
    marts,
    streams,
    tracing,
    tracker,
    warehouse,
)

_MODULES = (
    machines,
    line,
    tracker,
    audits,
    corrections,
    diagnostics,
    warehouse,
    marts,
    tracing,
    maintenance,
    streams,
)
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
