"""Helpers for running jobs in tests."""

from concurrent.futures import ThreadPoolExecutor, wait
from functools import cache

from tests.comparing import collect_rows


class JobRunner:
    """Run jobs and return their rows as dicts, caching the result per job and data directory."""

    def __init__(self, spark, jobs):
        pool = ThreadPoolExecutor(6)
        self._start = cache(
            lambda job, data_dir: pool.submit(
                lambda: collect_rows(jobs[job](spark, data_dir))
            )
        )

    def __call__(self, job, data_dir):
        return self._start(job, data_dir).result()

    def prepare(self, jobs, data_dir):
        """Run jobs concurrently, since a single job on small tables leaves most cores idle."""
        wait([self._start(job, data_dir) for job in jobs])
