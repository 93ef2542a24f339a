"""Revenue overall and over time.

Sales are pre-aggregated by month, so window functions process one row per month rather than individual sales.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lag

from tillstar.functions.numbers import (
    decimals_as_doubles,
    percent_change,
    rounded_mean,
    round_to_whole,
)
from tillstar.star import Star


def sales_overview(star: Star) -> DataFrame:
    overview = star.sales.agg(
        count("*").alias("total_orders"),
        F.sum("total_amount").alias("total_revenue"),
        rounded_mean("total_amount").alias("avg_order_value"),
        count_distinct("customer_id").alias("unique_customers"),
        count_distinct("product_id").alias("unique_products"),
    )
    return decimals_as_doubles(overview)


def revenue_by_year(star: Star) -> DataFrame:
    """Aggregate sales by year. Undated sales form a null-year row, so order counts reconcile with the overall total."""
    yearly = star.sales.groupBy("order_year").agg(
        count("*").alias("orders"),
        round_to_whole(F.sum("total_amount")).alias("revenue"),
        rounded_mean("total_amount").alias("avg_order"),
    )
    return decimals_as_doubles(yearly).orderBy("order_year")


def monthly_growth(star: Star) -> DataFrame:
    """Compute growth over the previous month with sales, using the rounded revenue shown in the report."""
    monthly = _monthly_amounts(star).select(
        col("order_year").alias("yr"),
        col("order_month").alias("mo"),
        round_to_whole("amount").alias("revenue"),
    )
    monthly = monthly.withColumn(
        "prev_month_rev", lag("revenue").over(Window.orderBy("yr", "mo"))
    )
    monthly = monthly.withColumn(
        "mom_growth_pct", percent_change("revenue", "prev_month_rev")
    )
    return decimals_as_doubles(monthly).orderBy("yr", "mo")


def ytd_revenue(star: Star) -> DataFrame:
    """Compute year-to-date revenue. It is rounded after summing, so it may differ from the sum of the rounded months."""
    ytd_window = Window.partitionBy("order_year").orderBy("order_month")
    monthly = _monthly_amounts(star).select(
        "order_year",
        "order_month",
        round_to_whole("amount").alias("monthly_rev"),
        round_to_whole(F.sum("amount").over(ytd_window)).alias("ytd_revenue"),
    )
    return decimals_as_doubles(monthly).orderBy("order_year", "order_month")


def _monthly_amounts(star: Star) -> DataFrame:
    dated_sales = star.sales.filter("order_year IS NOT NULL")
    return dated_sales.groupBy("order_year", "order_month").agg(
        F.sum("total_amount").alias("amount")
    )
