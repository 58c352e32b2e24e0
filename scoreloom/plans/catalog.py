"""Registry of all batch jobs by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from scoreloom.plans import (
    auditing,
    competition,
    fantasy,
    ingestion,
    maintenance,
    modelling,
    reports,
    scoring,
)

_JOB_MODULES = [
    reports,
    scoring,
    ingestion,
    maintenance,
    auditing,
    fantasy,
    competition,
    modelling,
]

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
