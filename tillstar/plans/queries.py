"""Reporting and publishing jobs over a directory of Parquet exports. Each job first loads the tables it needs.

Tables and outputs are written under ``target``, which defaults to a scratch directory deleted on application exit.
"""

from pyspark.sql import DataFrame, SparkSession

from tillstar.bi.model import build_model
from tillstar.cleaning.tables import read_clean_star
from tillstar.marts.catalog import SOURCE_TABLES
from tillstar.plans.publish import NAMESPACE, run_catalog_publish, run_dashboard_publish
from tillstar.plans.reports import (
    REPORT_TABLES,
    run_analysis_export,
    run_eda_report,
    run_kpi_report,
)
from tillstar.sources.loads import replace_load
from tillstar.sources.parquet import read_raw_star
from tillstar.sources.scratch import create_scratch_dir
from tillstar.sources.warehouse import write_warehouse
from tillstar.star import TABLES


def sql_analysis_export(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the sixteen analyses and return the row count of each."""
    return run_analysis_export(spark, *_load_warehouse(spark, source, target))


def eda_report(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the EDA tables and return the bar and line chart data."""
    return run_eda_report(spark, *_load_warehouse(spark, source, target))


def kpi_report(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the KPI report for the current year and return its headline metrics."""
    return run_kpi_report(spark, *_load_warehouse(spark, source, target))


def warehouse_catalog_publish(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    namespace: str = NAMESPACE,
) -> DataFrame:
    """Register the raw tables and the staging and mart views in the catalog, and profile every view column."""
    raw_star = read_raw_star(spark, source)
    target = target or create_scratch_dir(spark, "landing")
    replace_load(
        spark, target, {f"raw_{name}": raw_star.table(name) for name in SOURCE_TABLES}
    )
    return run_catalog_publish(spark, target, namespace)


def bi_dashboard_publish(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write all dashboard datasets for each year and return their control totals."""
    model = build_model(read_raw_star(spark, source))
    target = target or create_scratch_dir(spark, "dashboards")
    replace_load(spark, f"{target}/model", {name: model.table(name) for name in TABLES})
    return run_dashboard_publish(spark, f"{target}/model", f"{target}/dashboards")


def _load_warehouse(
    spark: SparkSession, source: str, target: str | None
) -> tuple[str, str]:
    target = target or create_scratch_dir(spark, "reports")
    write_warehouse(
        read_clean_star(spark, source), f"{target}/warehouse", REPORT_TABLES
    )
    return f"{target}/warehouse", f"{target}/reports"
