"""Dashboard datasets computed directly from a folder of Parquet exports."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.bi import customers, executive, operations, products, slicers
from tillstar.bi.measures import evaluate
from tillstar.bi.model import build_model
from tillstar.sources.parquet import read_raw_star
from tillstar.star import Star


def bi_executive_cards(spark: SparkSession, source: str) -> DataFrame:
    """Return the yearly KPI cards, with progress toward prior-year revenue as of September 30."""
    return executive.executive_cards(_model(spark, source))


def bi_time_intelligence(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly revenue per category, with prior-year, year-to-date and trailing three-month revenue."""
    return executive.time_intelligence(_model(spark, source))


def bi_time_drill(spark: SparkSession, source: str) -> DataFrame:
    """Return the base measures for the year, quarter and month drill-down."""
    return executive.time_drill(_model(spark, source))


def bi_calendar_measures(spark: SparkSession, source: str) -> DataFrame:
    """Return sales per day, week, weekday and weekend flag, with prior-year, YTD and trailing three-month revenue."""
    return executive.calendar_measures(_model(spark, source))


def bi_customer_retention(spark: SparkSession, source: str) -> DataFrame:
    """Return new, returning and repeat customers per month."""
    return customers.customer_retention(_model(spark, source))


def bi_customer_breakdowns(spark: SparkSession, source: str) -> DataFrame:
    """Return sales by tier, by city and by age group."""
    return customers.customer_breakdowns(_model(spark, source))


def bi_customer_table(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per customer, with orders, value and latest order."""
    return customers.customer_summary(_model(spark, source))


def bi_product_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Return the category and sub-category matrix with subtotals, shares and ranks."""
    return products.product_matrix(_model(spark, source))


def bi_top_sub_categories(spark: SparkSession, source: str) -> DataFrame:
    """Return sub-categories sorted by descending revenue, for the bar chart."""
    return products.top_sub_categories(_model(spark, source))


def bi_category_years(spark: SparkSession, source: str) -> DataFrame:
    """Return yearly category measures with year-over-year trend indicators."""
    return products.category_years(_model(spark, source))


def bi_operations_rates(spark: SparkSession, source: str) -> DataFrame:
    """Return fulfillment, cancellation and return rates by channel and status."""
    return operations.operations_rates(_model(spark, source))


def bi_discount_analysis(spark: SparkSession, source: str) -> DataFrame:
    """Return the discount amount and revenue for each discount level."""
    return operations.discount_analysis(_model(spark, source))


def bi_discount_waterfall(spark: SparkSession, source: str) -> DataFrame:
    """Return the waterfall steps from gross to net revenue."""
    return operations.discount_waterfall(_model(spark, source))


def bi_slicer_cube(spark: SparkSession, source: str) -> DataFrame:
    """Return the base measures for every combination of slicers."""
    return slicers.slicer_cube(_model(spark, source))


def bi_measure_query(spark: SparkSession, source: str, **query_args) -> DataFrame:
    """Run an ad hoc measure query, passing ``query_args`` to :func:`tillstar.bi.measures.evaluate`.

    Defaults to all 25 measures per category, sub-category and quarter.
    """
    return evaluate(
        _model(spark, source),
        **(query_args or {"by": ["category", "sub_category"], "grain": "quarter"})
    )


def _model(spark: SparkSession, source: str) -> Star:
    return build_model(read_raw_star(spark, source))
