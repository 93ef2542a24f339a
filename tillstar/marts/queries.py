"""Entry points that build staging views, marts and reconciliations from a directory of Parquet exports."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.marts import marts, reconciliation, staging
from tillstar.sources.parquet import read_raw_star


def stg_fact_sales(spark: SparkSession, source: str) -> DataFrame:
    """Return sales lines that have all required IDs, with a validity flag. Duplicates are kept."""
    return staging.stage_sales(read_raw_star(spark, source).sales)


def stg_dim_orders(spark: SparkSession, source: str) -> DataFrame:
    """Return order headers with trimmed attributes, status flags and a non-null discount tier."""
    return staging.stage_orders(read_raw_star(spark, source).orders)


def stg_dim_customers(spark: SparkSession, source: str) -> DataFrame:
    """Return customer rows with trimmed attributes and a tier rank. Duplicates are kept."""
    return staging.stage_customers(read_raw_star(spark, source).customers)


def mart_sales_enriched(spark: SparkSession, source: str) -> DataFrame:
    """Return valid lines with all dimension attributes and net, gross and per-unit revenue."""
    return marts.sales_enriched(read_raw_star(spark, source))


def mart_monthly_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Return enriched sales aggregated by month."""
    return marts.monthly_revenue(read_raw_star(spark, source))


def mart_product_performance(spark: SparkSession, source: str) -> DataFrame:
    """Return enriched sales aggregated by category and sub-category."""
    return marts.product_performance(read_raw_star(spark, source))


def mart_customer_segments(spark: SparkSession, source: str) -> DataFrame:
    """Return enriched sales aggregated by customer."""
    return marts.customer_segments(read_raw_star(spark, source))


def price_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Check whether each line's billed amount matches its price after the order discount."""
    return reconciliation.price_reconciliation(read_raw_star(spark, source))


def revenue_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Compare monthly revenue as defined by the analyses, the KPIs, the marts and the BI model."""
    return reconciliation.revenue_reconciliation(read_raw_star(spark, source))
