"""Reference SQL for validating query results with DuckDB.

Each `NAME.sql` next to a query module defines the expected result of query `NAME`. It reads the archive's tables as
views, through the parsed feeds defined in `parsed_feeds.sql`. The SQL favours readability over scalability.
"""

from importlib.resources import files


def with_parsed_feeds(select_sql: str) -> str:
    """Build a complete statement by prepending the parsed feed definitions to `select_sql`."""
    parsed_feeds_sql = (
        files(__package__).joinpath("parsed_feeds.sql").read_text(encoding="utf-8")
    )
    return f"{parsed_feeds_sql}\nSELECT * FROM (\n{select_sql}\n)"


def get_sql_statements() -> dict[str, str]:
    """Return all reference SQL statements, keyed by query name."""
    return {
        file.name.removesuffix(".sql"): with_parsed_feeds(
            file.read_text(encoding="utf-8")
        )
        for subpackage in files(__package__).iterdir()
        if subpackage.is_dir()
        for file in subpackage.iterdir()
        if file.name.endswith(".sql")
    }
