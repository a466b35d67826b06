"""Registry mapping job names to job functions."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from kioskflow.plans import (
    audits,
    dispatch,
    forecast,
    modelling,
    planning,
    reports,
    sales,
    streams,
    warehouse,
    workload,
)

JOB_MODULES = (
    forecast,
    planning,
    sales,
    modelling,
    dispatch,
    workload,
    warehouse,
    audits,
    reports,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
