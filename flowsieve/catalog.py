"""Registry of the jobs that run on a directory of tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from flowsieve.plans import (
    attacks,
    flow_preparation,
    live_web,
    log_intake,
    model_evaluation,
    model_training,
    monitoring,
    network_scan,
    upload_intake,
    upload_scan,
    web_scan,
    web_traffic,
)

JOB_MODULES = (
    log_intake,
    web_scan,
    web_traffic,
    network_scan,
    upload_intake,
    upload_scan,
    flow_preparation,
    model_training,
    model_evaluation,
    attacks,
    monitoring,
    live_web,
)


def table_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public job functions whose parameters start with (spark, data_dir), by name."""
    jobs = {}
    for module in JOB_MODULES:
        for name, func in inspect.getmembers(module, inspect.isfunction):
            is_public = func.__module__ == module.__name__ and not name.startswith("_")
            if is_public and list(inspect.signature(func).parameters)[:2] == [
                "spark",
                "data_dir",
            ]:
                jobs[name] = func
    return jobs
