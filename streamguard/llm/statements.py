"""Reference SQL for validating query results with DuckDB. Assumes unique document ids."""

from importlib.resources import files


def get_reference_sql(query_name: str) -> str:
    """Return the reference SQL for `exact_dedup` or `near_duplicates`. It is written for clarity, not scalability."""
    return files(__package__).joinpath(f"{query_name}.sql").read_text(encoding="utf-8")
