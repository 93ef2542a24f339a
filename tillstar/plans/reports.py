"""The analysis, EDA and KPI reporting jobs. Each reads the warehouse and overwrites its tables in an output directory."""

import logging
from collections.abc import Callable, Mapping
from contextlib import AbstractContextManager, nullcontext
from datetime import date
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from tillstar.analysis import (
    cohorts,
    cross_sell,
    customers,
    orders,
    products,
    revenue,
    rfm,
)
from tillstar.cleaning.quality import row_count_audit
from tillstar.cleaning.tables import filter_valid_sales, denormalize_sales
from tillstar.concurrency import run_concurrently
from tillstar.exploration import charts, outliers, profile
from tillstar.kpis.dashboard import INPUT_COLUMNS, kpi_dashboard
from tillstar.kpis.revenue import HEADLINE_METRICS, aggregate_by_customer_year
from tillstar.periods import CURRENT_YEAR
from tillstar.sources.parquet import COMPRESSION, replace_table
from tillstar.sources.scratch import materialized
from tillstar.sources.warehouse import read_warehouse
from tillstar.star import CUSTOMERS, ORDERS, PRODUCTS, SALES, Transform

log = logging.getLogger(__name__)

Input = TypeVar("Input")

REPORT_TABLES = (SALES, ORDERS, CUSTOMERS, PRODUCTS)
KPI_REPORT = "kpi_report"

ANALYSES = {
    "sales_overview": revenue.sales_overview,
    "revenue_by_year": revenue.revenue_by_year,
    "top_products": products.top_products,
    "revenue_by_tier": customers.revenue_by_tier,
    "channel_status_sales": orders.channel_status_sales,
    "monthly_growth": revenue.monthly_growth,
    "ytd_revenue": revenue.ytd_revenue,
    "rfm_segments": rfm.rfm_segments,
    "category_share": products.category_share,
    "discount_impact": orders.discount_impact,
    "category_yoy": products.category_yoy,
    "top_customer_per_city": customers.top_customer_per_city,
    "cohort_retention": cohorts.cohort_retention,
    "channel_rolling_aov": orders.channel_rolling_aov,
    "cross_sell": cross_sell.cross_sell_audience,
    "declining_customers": customers.declining_customers,
}

EDA_REPORTS = {
    "box_statistics": outliers.tier_box_stats,
    "outlier_summary": outliers.outlier_summary,
    "histograms": charts.amount_histograms,
    "column_profile": profile.profile_columns,
    "charts": charts.chart_data,
    "city_tier_matrix": charts.city_tier_matrix,
    "correlations": profile.correlation_matrix,
}


def run_analysis_export(
    spark: SparkSession, warehouse: str, output: str, year: int = CURRENT_YEAR
) -> DataFrame:
    """Write each of the :data:`ANALYSES` to ``output/<name>`` and return the row count of each result.

    Comparisons cover the three years ending with ``year``. Recency is measured as of January 1 of the next year.
    """
    years = range(year - 2, year + 1)
    rfm_order = [desc("total_rfm_score"), "customer_id"]
    analyses = ANALYSES | {
        "rfm_segments": lambda star: rfm.rfm_segments(
            star, as_of=date(year + 1, 1, 1)
        ).orderBy(*rfm_order),
        "category_yoy": partial(products.category_yoy, years=years),
        "declining_customers": partial(customers.declining_customers, years=years),
    }
    results = _write_reports(
        spark, analyses, read_warehouse(spark, warehouse, REPORT_TABLES), output
    )
    return row_count_audit(results).withColumnRenamed("object_name", "query_name")


def materialize_wide_sales(
    spark: SparkSession, warehouse: str, observe_fn: Transform | None = None
) -> AbstractContextManager[DataFrame]:
    """Materialize the denormalized sales for a ``with`` block. ``observe_fn`` can attach metrics to the write."""
    wide_df = denormalize_sales(read_warehouse(spark, warehouse, REPORT_TABLES))
    return materialized(
        observe_fn(wide_df) if observe_fn else wide_df, compression=COMPRESSION
    )


def run_eda_report(
    spark: SparkSession, warehouse: str, output: str, wide: DataFrame | None = None
) -> DataFrame:
    """Denormalize the sales once, write each of the :data:`EDA_REPORTS` to ``output/<name>`` and return the chart data.

    To reuse the join across several reports, pass the DataFrame from :func:`materialize_wide_sales` as ``wide``.
    """
    with (
        materialize_wide_sales(spark, warehouse) if wide is None else nullcontext(wide)
    ) as wide_df:
        with materialized(charts.amount_counts(wide_df)) as counts_df:
            overrides = {
                name: partial(EDA_REPORTS[name], counts=counts_df)
                for name in ("outlier_summary", "histograms")
            }
            return _write_reports(spark, EDA_REPORTS | overrides, wide_df, output)[
                "charts"
            ]


def run_kpi_report(
    spark: SparkSession,
    warehouse: str,
    output: str,
    year: int = CURRENT_YEAR,
    prior_year: int | None = None,
    wide: DataFrame | None = None,
) -> DataFrame:
    """Write the full KPI report to ``output/kpi_report`` and return its five headline metrics.

    See :func:`run_eda_report` for ``wide``.
    """
    with _materialize_valid_sales(spark, warehouse, wide) as sales_df, materialized(
        aggregate_by_customer_year(sales_df)
    ) as customer_year_df:
        report_df = replace_table(
            kpi_dashboard(sales_df, year, prior_year or year - 1, customer_year_df),
            f"{output}/{KPI_REPORT}",
        )
    return report_df.filter(col("metric").isin(*HEADLINE_METRICS)).select(
        "metric", "value", "prior_value", "yoy_pct", "display"
    )


def _materialize_valid_sales(
    spark: SparkSession, warehouse: str, wide: DataFrame | None
) -> AbstractContextManager[DataFrame]:
    if wide is not None:
        return nullcontext(wide.filter("is_valid").select(*INPUT_COLUMNS))
    valid_df = filter_valid_sales(
        read_warehouse(spark, warehouse, REPORT_TABLES)
    ).joined(ORDERS, PRODUCTS)
    return materialized(valid_df.select(*INPUT_COLUMNS), compression=COMPRESSION)


def _write_reports(
    spark: SparkSession,
    reports: Mapping[str, Callable[[Input], DataFrame]],
    data: Input,
    output: str,
) -> dict[str, DataFrame]:
    def write_report(name: str) -> DataFrame:
        written_df = replace_table(reports[name](data), f"{output}/{name}")
        log.info("Wrote %s/%s", output, name)
        return written_df

    return run_concurrently(spark, reports, write_report)
