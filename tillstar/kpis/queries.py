"""Current-year KPI queries that read directly from a directory of Parquet exports."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.cleaning.tables import read_clean_star, filter_valid_sales
from tillstar.kpis import customers, dashboard, orders, products, revenue
from tillstar.sources.scratch import materialize
from tillstar.star import ORDERS, PRODUCTS


def kpi_discount_leakage(spark: SparkSession, source: str) -> DataFrame:
    """Return the revenue lost to discounts."""
    return revenue.discount_leakage(_valid_sales(spark, source, ORDERS))


def kpi_order_rates(spark: SparkSession, source: str) -> DataFrame:
    """Return order cancellation, return and delivery rates, and units per order."""
    return orders.order_rates(_valid_sales(spark, source, ORDERS))


def kpi_channel_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return the breakdown of orders and revenue by channel."""
    return orders.channel_mix(_valid_sales(spark, source, ORDERS))


def kpi_new_vs_returning(spark: SparkSession, source: str) -> DataFrame:
    """Return the split of active customers into new and returning."""
    return customers.new_vs_returning(_valid_sales(spark, source))


def kpi_customer_lifetime(spark: SparkSession, source: str) -> DataFrame:
    """Return customer lifetime value and repeat purchase metrics across all years."""
    return customers.customer_lifetime(_valid_sales(spark, source, ORDERS))


def kpi_product_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return category shares, top sub-categories and order value by discount."""
    return products.product_mix(_valid_sales(spark, source, ORDERS, PRODUCTS))


def kpi_value_deciles(spark: SparkSession, source: str) -> DataFrame:
    """Return the share of total revenue for each customer value decile."""
    return customers.value_deciles(_valid_sales(spark, source, ORDERS))


def kpi_revenue_bridge(spark: SparkSession, source: str) -> DataFrame:
    """Decompose the year-on-year change in category revenue into volume, mix, price and range effects."""
    return products.revenue_bridge(_valid_sales(spark, source, ORDERS, PRODUCTS))


def kpi_dashboard(spark: SparkSession, source: str) -> DataFrame:
    """Return a report with one row per KPI, including its display text."""
    sales_df = _valid_sales(spark, source, ORDERS, PRODUCTS)
    return dashboard.kpi_dashboard(
        materialize(sales_df.select(*dashboard.INPUT_COLUMNS))
    )


def _valid_sales(spark: SparkSession, source: str, *dimensions: str) -> DataFrame:
    return filter_valid_sales(read_clean_star(spark, source)).joined(*dimensions)
