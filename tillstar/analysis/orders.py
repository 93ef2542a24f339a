"""Sales by order header attributes. The inner join counts a sale once per matching header and drops unmatched sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from tillstar.functions.numbers import (
    decimals_as_doubles,
    rounded_mean,
    rounded_ratio,
    round_to_whole,
)
from tillstar.star import ORDERS, Star


def channel_status_sales(star: Star) -> DataFrame:
    by_channel_status = star.joined(ORDERS, how="inner").groupBy("channel", "status")
    report = by_channel_status.agg(
        count("*").alias("orders"),
        round_to_whole(F.sum("total_amount")).alias("revenue"),
    )
    return decimals_as_doubles(report).orderBy("channel", desc("orders"))


def discount_impact(star: Star) -> DataFrame:
    """Aggregate sales by discount percentage. Null and out-of-range discounts form their own groups."""
    by_discount = star.joined(ORDERS, how="inner").groupBy("discount_pct")
    report = by_discount.agg(
        count("*").alias("orders"),
        rounded_mean("total_amount").alias("avg_order_value"),
        round_to_whole(F.sum("total_amount")).alias("total_revenue"),
        rounded_mean("qty").alias("avg_qty"),
    )
    return decimals_as_doubles(report).orderBy("discount_pct")


def channel_rolling_aov(star: Star, months: int = 3) -> DataFrame:
    """Compute each channel's monthly average order value and its unweighted rolling average over months with sales."""
    dated_sales = star.joined(ORDERS, how="inner").filter("order_year IS NOT NULL")
    by_channel_month = dated_sales.groupBy(
        "channel", col("order_year").alias("yr"), col("order_month").alias("mo")
    )
    report = by_channel_month.agg(rounded_mean("total_amount").alias("avg_order"))
    rolling_window = (
        Window.partitionBy("channel").orderBy("yr", "mo").rowsBetween(1 - months, 0)
    )
    rolling_avg = rounded_ratio(
        F.sum("avg_order").over(rolling_window), count("avg_order").over(rolling_window)
    )
    return decimals_as_doubles(
        report.withColumn(f"rolling_{months}m_avg", rolling_avg)
    ).orderBy("channel", "yr", "mo")
