"""Sales by product attributes. Sales with no match in the product dimension are excluded.

Sales are pre-aggregated per product, so the dimension is joined to the totals rather than the full fact table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, when

from tillstar.functions.numbers import (
    decimals_as_doubles,
    percent_change,
    rounded_ratio,
    round_to_whole,
)
from tillstar.periods import REPORT_YEARS
from tillstar.star import Star


def top_products(star: Star, k: int = 10) -> DataFrame:
    """Return the top ``k`` sub-categories by rounded revenue, breaking ties by category and sub-category name."""
    by_sub_category = _product_totals(star).groupBy("category", "sub_category")
    report = by_sub_category.agg(
        F.sum("orders").alias("orders"),
        F.sum("units").alias("units_sold"),
        round_to_whole(F.sum("amount")).alias("revenue"),
    )
    return decimals_as_doubles(
        report.orderBy(desc("revenue"), "category", "sub_category").limit(k)
    )


def category_share(star: Star) -> DataFrame:
    """Compute each category's revenue share and cumulative share, in descending order of revenue."""
    categories = (
        _product_totals(star).groupBy("category").agg(F.sum("amount").alias("amount"))
    )
    sort_order = [desc("amount"), asc("category")]
    categories = categories.withColumns(
        {
            "total": F.sum("amount").over(Window.partitionBy()),
            "so_far": F.sum("amount").over(Window.orderBy(*sort_order)),
        }
    )
    report = categories.orderBy(*sort_order).select(
        "category",
        round_to_whole("amount").alias("revenue"),
        rounded_ratio(col("amount") * 100, "total").alias("revenue_share_pct"),
        rounded_ratio(col("so_far") * 100, "total").alias("cumulative_pct"),
    )
    return decimals_as_doubles(report)


def category_yoy(star: Star, years: Sequence[int] = REPORT_YEARS) -> DataFrame:
    """Pivot category revenue by year and add growth from the first year to the last. Years with no sales are null."""
    yearly_aggs = [
        round_to_whole(F.sum(when(col("order_year") == year, col("amount")))).alias(
            f"rev_{year}"
        )
        for year in years
    ]
    report = _product_totals(star, "order_year").groupBy("category").agg(*yearly_aggs)
    first_year, last_year = years[0], years[-1]
    report = report.withColumn(
        f"growth_{last_year - first_year}yr_pct",
        percent_change(f"rev_{last_year}", f"rev_{first_year}"),
    )
    return decimals_as_doubles(report).orderBy(desc(f"rev_{last_year}"))


def _product_totals(star: Star, *extra_group_cols: str) -> DataFrame:
    totals = star.sales.groupBy("product_id", *extra_group_cols).agg(
        count("*").alias("orders"),
        F.sum("qty").alias("units"),
        F.sum("total_amount").alias("amount"),
    )
    return totals.join(star.products, "product_id")
