"""Queries that build cleaned tables and data quality reports from a directory of Parquet exports."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.cleaning import calendar, diagnosis, quality, tables
from tillstar.cleaning.tables import read_clean_star
from tillstar.sources.parquet import read_raw_star


def clean_fact_sales(spark: SparkSession, source: str) -> DataFrame:
    """Return each order's first line with all required ids, plus validity flag, date parts and revenue band."""
    return read_clean_star(spark, source).sales


def clean_customers(spark: SparkSession, source: str) -> DataFrame:
    """Return the first row per customer, with normalized city and tier and a tier rank."""
    return read_clean_star(spark, source).customers


def clean_products(spark: SparkSession, source: str) -> DataFrame:
    """Return the first row per product, with trimmed labels and a combined category label."""
    return read_clean_star(spark, source).products


def clean_orders(spark: SparkSession, source: str) -> DataFrame:
    """Return all order headers with trimmed labels, status flags and discount tier."""
    return read_clean_star(spark, source).orders


def clean_calendar(spark: SparkSession, source: str) -> DataFrame:
    """Return the date dimension with display labels for reports."""
    return read_clean_star(spark, source).calendar


def extend_calendar(spark: SparkSession, source: str) -> DataFrame:
    """Return the dates to add to the date dimension so that it covers every sale."""
    raw = read_raw_star(spark, source)
    return calendar.find_missing_days(raw.sales, raw.calendar)


def wide_sales(spark: SparkSession, source: str) -> DataFrame:
    """Return cleaned sales joined to their customer, product and order attributes."""
    return tables.denormalize_sales(read_clean_star(spark, source))


def dq_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count the data quality issues in the raw fact table and the rows removed by cleaning."""
    raw_sales = read_raw_star(spark, source).sales
    return quality.cleaning_audit(raw_sales, tables.first_lines(raw_sales))


def dq_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarize the cleaned fact table: validity, revenue, date range and distinct customers and products."""
    return quality.quality_summary(read_clean_star(spark, source).sales)


def band_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Count cleaned sales per revenue band."""
    return quality.band_distribution(read_clean_star(spark, source).sales)


def duplicate_diagnosis(spark: SparkSession, source: str) -> DataFrame:
    """Classify the sales lines dropped by deduplicating on order id, and report their revenue."""
    return diagnosis.duplicate_diagnosis(read_raw_star(spark, source).sales)


def label_variants(spark: SparkSession, source: str) -> DataFrame:
    """List misspelled dimension labels alongside their canonical spelling."""
    return diagnosis.label_variants(read_raw_star(spark, source))
