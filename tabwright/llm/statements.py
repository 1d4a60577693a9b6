"""DuckDB SQL reference implementations of the corpus jobs, used by tests to verify job output."""

from importlib.resources import files


def get_job_sql(job_name: str) -> str:
    """Return a job's reference SQL, which expects each input table as a view of the same name."""
    return (files(__package__) / "sql" / f"{job_name}.sql").read_text(encoding="utf-8")
