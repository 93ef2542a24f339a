"""Jobs that publish warehouse views to the catalog and dashboard datasets to a directory."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
)
from pyspark.sql.types import NumericType, StructField

from tillstar.bi.dashboards import DATASETS, dashboard_rows, build_dataset
from tillstar.bi.model import read_model
from tillstar.concurrency import run_concurrently
from tillstar.functions.numbers import double, or_zero
from tillstar.marts.catalog import SOURCE_TABLES, VIEWS, publish_views
from tillstar.operators.joins import union_by_name
from tillstar.periods import REPORT_YEARS
from tillstar.sources.literals import create_literal_df
from tillstar.sources.loads import read_load, replace_load
from tillstar.sources.parquet import replace_table
from tillstar.sources.scratch import materialized

NAMESPACE = "sales"

_COLUMN_CHECKS_SCHEMA = "view_name string, column_name string, row_count bigint, null_count bigint, value_total double"
_DATASET_CHECKS_SCHEMA = "bookmark int, dataset string, row_count bigint, control_total double, control_max double"


def run_catalog_publish(
    spark: SparkSession, landing: str, namespace: str = NAMESPACE
) -> DataFrame:
    """Register the seven views over the raw tables in ``landing`` in the session catalog and profile them.

    The views are queried by name from a new session with no temporary views. Returns the row count, null count and,
    for numeric types, the sum of each view column. All views are profiled in one query to reuse common shuffles.
    """
    read_load(spark, landing, [f"raw_{name}" for name in SOURCE_TABLES])
    publish_views(spark, landing, namespace)
    new_session = spark.newSession()
    profiles = run_concurrently(
        spark,
        VIEWS,
        lambda name: _profile_columns(name, new_session.table(f"{namespace}.{name}")),
    )
    return create_literal_df(
        spark, union_by_name(profiles.values()).collect(), _COLUMN_CHECKS_SCHEMA
    )


def _profile_columns(view_name: str, view_df: DataFrame) -> DataFrame:
    def build_column_stats(field: StructField) -> Column:
        total = (
            or_zero(F.sum(field.name))
            if isinstance(field.dataType, NumericType)
            else lit(None)
        )
        return struct(
            lit(field.name), count("*"), count_if(isnull(field.name)), double(total)
        )

    stats_df = view_df.agg(
        array(*map(build_column_stats, view_df.schema)).alias("columns")
    )
    return stats_df.select(lit(view_name).alias("view_name"), inline("columns"))


def run_dashboard_publish(
    spark: SparkSession,
    model: str,
    output: str,
    bookmarks: Sequence[int] = REPORT_YEARS,
    slicers: Mapping[str, Sequence] | None = None,
) -> DataFrame:
    """Write all dashboard datasets for each bookmarked year from the BI model stored in ``model``.

    ``slicers`` filters on quarter, category, city and tier. Each dataset overwrites ``output/<name>``, partitioned
    by bookmark. Returns the row count and the sum and maximum of a control measure per bookmark and dataset.
    """
    star = read_model(spark, model)
    dir_names = {name: name.replace(",", "_") for name in DATASETS}

    def write_partitioned(df: DataFrame, path: str) -> DataFrame:
        return replace_table(df, path, ["bookmark"])

    def collect_control_totals(name: str) -> dict[int, list]:
        control_measure = col(DATASETS[name])
        grouped = written_tables[dir_names[name]].groupBy("bookmark")
        totals_df = grouped.agg(
            count("*"), double(F.sum(control_measure)), double(F.max(control_measure))
        )
        return {year: metrics for year, *metrics in totals_df.collect()}

    with materialized(dashboard_rows(star, slicers or {})) as base_df:
        tables = {
            dir_names[name]: build_dataset(
                name, base_df, star.calendar, bookmarks, slicers or {}
            )
            for name in DATASETS
        }
        written_tables = replace_load(
            spark, output, tables, dict.fromkeys(tables, write_partitioned)
        )
    control_totals = run_concurrently(spark, DATASETS, collect_control_totals)
    years = dict.fromkeys(bookmarks)
    report_rows = [
        (year, name, *control_totals[name].get(year, (0, None, None)))
        for year in years
        for name in DATASETS
    ]
    return create_literal_df(spark, report_rows, _DATASET_CHECKS_SCHEMA)
