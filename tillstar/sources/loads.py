"""Read and write groups of tables that must be mutually consistent, such as the five star schema tables.

A file system cannot replace several directories atomically. Each table therefore gets a marker file with its
load ID, and readers reject the mix of old and new tables left behind by an interrupted load.
"""

from collections.abc import Callable, Iterable, Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillstar.concurrency import run_concurrently
from tillstar.sources.files import exists, read_json, write_record
from tillstar.sources.parquet import read_stored_table, replace_table

_LOAD_MARKER_FILE = "_load.json"

TableWriter = Callable[[DataFrame, str], DataFrame]


def replace_load(
    spark: SparkSession,
    base_dir: str,
    tables: Mapping[str, DataFrame],
    writers: Mapping[str, TableWriter] | None = None,
) -> dict[str, DataFrame]:
    """Overwrite each table at ``base_dir/<name>`` and read them back. ``writers`` overrides the writer per table."""
    load_marker = {"load": uuid4().hex}

    def write_table(name: str) -> None:
        (writers or {}).get(name, replace_table)(tables[name], f"{base_dir}/{name}")
        write_record(spark, f"{base_dir}/{name}/{_LOAD_MARKER_FILE}", load_marker)

    run_concurrently(spark, tables, write_table)
    return read_load(spark, base_dir, tables)


def read_load(
    spark: SparkSession, base_dir: str, table_names: Iterable[str]
) -> dict[str, DataFrame]:
    tables = {
        name: read_stored_table(spark, f"{base_dir}/{name}") for name in table_names
    }
    marker_paths = [f"{base_dir}/{name}/{_LOAD_MARKER_FILE}" for name in tables]
    load_ids = {
        read_json(spark, path)["load"] if exists(spark, path) else None
        for path in marker_paths
    }
    if len(load_ids) > 1:
        raise RuntimeError(
            f"The tables in {base_dir} come from different loads; run the load again"
        )
    return tables
