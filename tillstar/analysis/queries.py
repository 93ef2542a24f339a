"""Entry points that run each analysis on a directory of Parquet exports."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.analysis import (
    cohorts,
    cross_sell,
    customers,
    orders,
    products,
    revenue,
    rfm,
)
from tillstar.cleaning.tables import read_clean_star


def sales_overview(spark: SparkSession, source: str) -> DataFrame:
    """Return one row with total orders, revenue, average order value, and distinct customer and product counts."""
    return revenue.sales_overview(read_clean_star(spark, source))


def revenue_by_year(spark: SparkSession, source: str) -> DataFrame:
    """Return orders, revenue and average order value per calendar year."""
    return revenue.revenue_by_year(read_clean_star(spark, source))


def monthly_growth(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly revenue and its growth over the previous month with sales."""
    return revenue.monthly_growth(read_clean_star(spark, source))


def ytd_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly revenue and its year-to-date running total."""
    return revenue.ytd_revenue(read_clean_star(spark, source))


def top_products(spark: SparkSession, source: str) -> DataFrame:
    """Return the top ten sub-categories by revenue."""
    return products.top_products(read_clean_star(spark, source))


def category_share(spark: SparkSession, source: str) -> DataFrame:
    """Return each category's revenue share and cumulative share, largest first."""
    return products.category_share(read_clean_star(spark, source))


def category_yoy(spark: SparkSession, source: str) -> DataFrame:
    """Return category revenue pivoted by reporting year, with growth from the first year to the last."""
    return products.category_yoy(read_clean_star(spark, source))


def channel_status_sales(spark: SparkSession, source: str) -> DataFrame:
    """Return orders and revenue by channel and order status."""
    return orders.channel_status_sales(read_clean_star(spark, source))


def discount_impact(spark: SparkSession, source: str) -> DataFrame:
    """Return order size and revenue by discount percentage."""
    return orders.discount_impact(read_clean_star(spark, source))


def channel_rolling_aov(spark: SparkSession, source: str) -> DataFrame:
    """Return each channel's monthly average order value and its three-month rolling average."""
    return orders.channel_rolling_aov(read_clean_star(spark, source))


def revenue_by_tier(spark: SparkSession, source: str) -> DataFrame:
    """Return customers, orders, revenue and average order value by loyalty tier."""
    return customers.revenue_by_tier(read_clean_star(spark, source))


def top_customer_per_city(spark: SparkSession, source: str) -> DataFrame:
    """Return the highest-spending customer in each city."""
    return customers.top_customer_per_city(read_clean_star(spark, source))


def declining_customers(spark: SparkSession, source: str) -> DataFrame:
    """Return the twenty customers with the largest percentage drop in spend between the first two reporting years."""
    return customers.declining_customers(read_clean_star(spark, source))


def rfm_segments(spark: SparkSession, source: str) -> DataFrame:
    """Return each buyer's recency, frequency and monetary scores and RFM segment."""
    return rfm.rfm_segments(read_clean_star(spark, source))


def rfm_segment_migration(spark: SparkSession, source: str) -> DataFrame:
    """Return customer counts for each RFM segment transition over the current year."""
    return rfm.segment_migration(read_clean_star(spark, source))


def cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Return active customer counts for each monthly cohort over its first twelve months."""
    return cohorts.cohort_retention(read_clean_star(spark, source))


def cohort_lifetime_value(spark: SparkSession, source: str) -> DataFrame:
    """Return cumulative revenue per customer for each monthly cohort over its first twelve months."""
    return cohorts.cohort_lifetime_value(read_clean_star(spark, source))


def cross_sell_audience(spark: SparkSession, source: str) -> DataFrame:
    """Return customers who bought Electronics but never Clothing."""
    return cross_sell.cross_sell_audience(read_clean_star(spark, source))


def cross_sell_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Return the cross-sell audience size and lift for each ordered category pair."""
    return cross_sell.cross_sell_matrix(read_clean_star(spark, source))
