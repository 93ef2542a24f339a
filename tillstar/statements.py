"""Reference SQL implementations of the queries.

Each package's ``sql`` directory holds one DuckDB statement per query, written against the raw tables.
They favor clarity over scalability. No job runs them: the tests use them to verify job output.
"""

from importlib.resources import files


def statement(package: str, name: str) -> str:
    """Load ``sql/<name>.sql`` from the given package and prepend the shared CTEs so that it is ready to run."""
    return prepend_shared_ctes(_text(package, name))


def prepend_shared_ctes(query: str) -> str:
    """Prepend the shared common table expressions, such as ``sales``, to a query."""
    return f"{_text('cleaning', 'shared_tables')}\nSELECT * FROM (\n{query}\n)"


def _text(package: str, name: str) -> str:
    return (
        files(f"tillstar.{package}")
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )
