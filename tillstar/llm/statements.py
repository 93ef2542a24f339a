"""Reference DuckDB SQL for the corpus queries that can be expressed in SQL. No job runs these statements."""

from importlib.resources import files


def statement(name: str) -> str:
    return files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
