"""Registry of all jobs."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from windrow.plans import (
    alignment,
    decoding,
    delivery,
    forecasting,
    learning,
    maintenance,
    monitoring,
    names,
    querying,
    raw_cells,
    rollups,
    saved_requests,
    signals,
    similarity,
    store_reports,
    streams,
)

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    querying,
    alignment,
    saved_requests,
    decoding,
    raw_cells,
    names,
    delivery,
    maintenance,
    store_reports,
    forecasting,
    rollups,
    signals,
    monitoring,
    similarity,
    learning,
    streams,
)


def all_jobs() -> dict[str, Job]:
    """Return all public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }
