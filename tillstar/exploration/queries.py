"""Exploratory queries over a directory of Parquet exports.

Each query joins only the dimensions it needs. Orders are always joined, since duplicate headers fan out the sales rows.
"""

from pyspark.sql import DataFrame, SparkSession

from tillstar.cleaning.tables import (
    read_clean_star,
    filter_valid_sales,
    denormalize_sales,
)
from tillstar.exploration import charts, outliers, profile
from tillstar.sources.scratch import materialize
from tillstar.star import CUSTOMERS, ORDERS, PRODUCTS


def profile_columns(spark: SparkSession, source: str) -> DataFrame:
    """Return descriptive statistics for each column of the denormalized sales table."""
    return profile.profile_columns(
        materialize(denormalize_sales(read_clean_star(spark, source)))
    )


def correlation_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Return the pairwise correlations of quantity, price, amount and discount."""
    return profile.correlation_matrix(
        read_clean_star(spark, source).joined(ORDERS, how="inner")
    )


def amount_histograms(spark: SparkSession, source: str) -> DataFrame:
    """Return histograms of order amounts on linear and logarithmic scales."""
    return charts.amount_histograms(read_clean_star(spark, source).joined(ORDERS))


def monthly_trend(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly revenue for the trend line chart."""
    return charts.monthly_trend(read_clean_star(spark, source).joined(ORDERS))


def category_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return revenue (bar chart) and orders (pie chart) by category."""
    return charts.category_summary(
        read_clean_star(spark, source).joined(ORDERS, PRODUCTS)
    )


def age_group_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return revenue, orders and order value by age group."""
    return charts.age_group_summary(
        read_clean_star(spark, source).joined(ORDERS, CUSTOMERS)
    )


def channel_status_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Return the order status breakdown per channel for the stacked bar chart."""
    return charts.channel_status_matrix(
        read_clean_star(spark, source).joined(ORDERS, how="inner")
    )


def category_year_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Return revenue by category and reporting year for the grouped bar chart."""
    return charts.category_year_matrix(
        read_clean_star(spark, source).joined(ORDERS, PRODUCTS)
    )


def city_tier_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Return revenue by city and loyalty tier for the heat map."""
    return charts.city_tier_matrix(
        read_clean_star(spark, source).joined(ORDERS, CUSTOMERS)
    )


def tier_box_stats(spark: SparkSession, source: str) -> DataFrame:
    """Return box plot statistics of order amounts for each loyalty tier."""
    return outliers.tier_box_stats(
        read_clean_star(spark, source).joined(ORDERS, CUSTOMERS)
    )


def iqr_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Return the sales whose amount falls outside the IQR bounds."""
    return outliers.iqr_outliers(read_clean_star(spark, source).joined(ORDERS))


def outlier_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return the outlier thresholds and the share of sales that outliers account for."""
    return outliers.outlier_summary(read_clean_star(spark, source).joined(ORDERS))


def iqr_trim_until_stable(spark: SparkSession, source: str) -> DataFrame:
    """Summarize each category's valid orders after iteratively trimming outliers until none remain."""
    return outliers.trim_outliers_iteratively(
        filter_valid_sales(read_clean_star(spark, source)).joined(PRODUCTS, how="inner")
    )
