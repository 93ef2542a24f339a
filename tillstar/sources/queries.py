"""Jobs that ingest, export and store the tables in a directory of Parquet exports.

Each job writes under ``target``, which defaults to a scratch directory that lasts until the application exits.
"""

from pyspark.sql import DataFrame, SparkSession

from tillstar.cleaning.tables import read_clean_star
from tillstar.exploration.profile import column_fingerprints
from tillstar.sources.csv import read_csv_star, write_csv_star
from tillstar.sources.parquet import read_export, read_raw_star
from tillstar.sources.sales_files import ingest_sales_lines
from tillstar.sources.scratch import create_scratch_dir
from tillstar.sources.warehouse import drill_through, store_sales
from tillstar.star import SALES, TABLES


def ingest_sales_files(
    spark: SparkSession, source: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Parse the outlets' sales files, store the valid lines and quarantine the rest."""
    lines = read_export(spark, source, "sales_file_lines")
    return ingest_sales_lines(
        lines, target or create_scratch_dir(spark, "ingest"), strict
    )


def export_star_csv(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export the star schema as CSV, read it back and return column fingerprints for the recipient to verify."""
    target = target or create_scratch_dir(spark, "export")
    write_csv_star(read_raw_star(spark, source), target)
    exported = read_csv_star(spark, target)
    return column_fingerprints({name: exported.table(name) for name in TABLES})


def fact_lookup_layout(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the cleaned fact table in a lookup-optimized layout and drill through from the largest sale."""
    path = f"{target or create_scratch_dir(spark, 'warehouse')}/{SALES}"
    return drill_through(store_sales(read_clean_star(spark, source).sales, path))
