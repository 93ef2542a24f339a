"""Monthly cohort analysis, with customers grouped by the month of their first purchase."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    first,
    least,
    lit,
    sequence,
    substring_index,
)

from tillstar.functions.dates import month_index, month_start
from tillstar.functions.numbers import double, or_zero, percent, ratio
from tillstar.operators.grids import fill_grid
from tillstar.periods import CURRENT_YEAR
from tillstar.star import Star


def cohort_retention(star: Star, max_offset: int = 11) -> DataFrame:
    """Count active customers per cohort and month since first purchase. Months with no activity are omitted."""
    activity = _aggregate_cohort_activity(
        star.sales.filter("order_date IS NOT NULL"), max_offset
    )
    report = activity.select(_cohort_month(), "months_since_first", "active_customers")
    return report.orderBy("cohort_month", "months_since_first")


def cohort_lifetime_value(
    star: Star, through: date = date(CURRENT_YEAR, 12, 31), max_offset: int = 11
) -> DataFrame:
    """Compute retention and cumulative revenue per acquired customer from valid sales up to ``through``.

    Each cohort has a row for every elapsed month up to ``max_offset``, including months with no purchases.
    """
    activity = _aggregate_cohort_activity(
        star.sales.filter(col("is_valid") & (col("order_date") <= through)), max_offset
    )
    month_offsets = sequence(
        lit(0), least(lit(max_offset), month_index(lit(through)) - col("cohort"))
    )
    activity = fill_grid(activity, ["cohort"], "months_since_first", month_offsets)
    cumulative_window = Window.partitionBy("cohort").orderBy("months_since_first")
    activity = activity.withColumns(
        {
            "cohort_size": first("active_customers").over(cumulative_window),
            "earned": F.sum("revenue").over(cumulative_window),
        }
    )
    return activity.select(
        _cohort_month(),
        "months_since_first",
        "cohort_size",
        percent(or_zero("active_customers"), "cohort_size").alias("retention_pct"),
        double(or_zero("revenue")).alias("revenue"),
        ratio("earned", "cohort_size").alias("cumulative_value"),
    )


def _aggregate_cohort_activity(sales: DataFrame, max_offset: int) -> DataFrame:
    customer_months = sales.groupBy(
        "customer_id", month_index("order_date").alias("month")
    )
    customer_months = customer_months.agg(F.sum("total_amount").alias("revenue"))
    # With one row per customer and month, window partitions stay small even for high-volume customers.
    customer_months = customer_months.withColumn(
        "cohort", F.min("month").over(Window.partitionBy("customer_id"))
    )
    customer_months = customer_months.withColumn(
        "months_since_first", col("month") - col("cohort")
    )
    grouped = customer_months.filter(col("months_since_first") <= max_offset).groupBy(
        "cohort", "months_since_first"
    )
    return grouped.agg(
        count("*").alias("active_customers"), F.sum("revenue").alias("revenue")
    )


def _cohort_month() -> Column:
    return substring_index(month_start("cohort").cast("string"), "-", 2).alias(
        "cohort_month"
    )
