"""DuckDB SQL reference implementations of the jobs, using the same input tables.

Each file is named after its job, and tests check the job's output against it. Queries under
`shared` can be referenced as tables. The SQL is written to be easy to verify and is not intended
for large inputs.
"""

import re
from importlib.resources import files


def list_sql_jobs() -> list[str]:
    """List the jobs that have a SQL reference implementation."""
    return sorted(_read_sql_files(files(__name__)))


def build_job_sql(job: str) -> str:
    """Build a job's SQL as a single statement, with the shared queries it uses as CTEs."""
    shared_queries = _read_sql_files(files(__name__) / "shared")
    job_sql = _read_sql_files(files(__name__))[job]
    ctes = []

    def collect_ctes(sql: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
            if query := shared_queries.pop(name, None):
                collect_ctes(query)
                ctes.append(f"{name} AS (\n{query})")

    collect_ctes(job_sql)
    return f"WITH RECURSIVE {', '.join(ctes)}\nSELECT * FROM (\n{job_sql})"


def _read_sql_files(sql_dir) -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_dir.iterdir()
        if file.name.endswith(".sql")
    }
