"""Datasets for the product page."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, nullif, signum, when

from tillstar.bi.executive import prior_year_value, yearly_totals
from tillstar.bi.figures import line_revenue, revenue_rank
from tillstar.bi.measures import measure_columns
from tillstar.operators.rollups import aggregate_with_subtotals
from tillstar.star import ORDERS, PRODUCTS, Star

MATRIX_LEVELS = {
    "sub_category": ["category", "sub_category"],
    "category": ["category"],
    "total": [],
}


def product_matrix(model: Star) -> DataFrame:
    """Return revenue and units per sub-category, with subtotals, revenue shares and rank within the category."""
    sums = [F.sum(name).alias(name) for name in ("revenue", "units")]
    matrix = aggregate_with_subtotals(
        _totals_by_labels(model, "category", "sub_category"), MATRIX_LEVELS, *sums
    )
    matrix = matrix.withColumns(
        {
            "all_products": F.sum("revenue").over(Window.partitionBy("level")),
            "all_categories": F.sum("revenue").over(
                Window.partitionBy("level", "sub_category")
            ),
            "sub_category_rank": when(
                col("level") == "sub_category", revenue_rank("level", "category")
            ),
        }
    )
    measures = measure_columns(
        "revenue", "units", "contribution", "category_share", "sub_category_rank"
    )
    return matrix.select("level", "category", "sub_category", *measures)


def top_sub_categories(model: Star) -> DataFrame:
    """Rank all sub-category names by descending revenue, regardless of category."""
    ranked = _totals_by_labels(model, "sub_category").withColumn(
        "sub_category_rank", revenue_rank()
    )
    return ranked.select(
        "sub_category", *measure_columns("revenue", "sub_category_rank")
    ).orderBy(desc("revenue"))


def category_years(model: Star) -> DataFrame:
    """Return revenue and average order value per category and calendar year, with year-over-year trend (1, 0 or -1)."""
    yearly = yearly_totals(model, ["category"]).withColumn(
        "orders", nullif("orders", lit(0))
    )
    revenue = col("revenue")
    orders = col("orders")
    prior_revenue = prior_year_value("revenue", "category")
    prior_orders = prior_year_value("orders", "category")
    return yearly.select(
        "category",
        "year",
        *measure_columns("revenue", "aov"),
        _trend_sign(revenue - prior_revenue).alias("revenue_direction"),
        _trend_sign(revenue * prior_orders - prior_revenue * orders).alias(
            "aov_direction"
        ),
    )


def _trend_sign(exact_difference: Column) -> Column:
    return signum(exact_difference).cast("int")


def _totals_by_labels(model: Star, *group_cols: str) -> DataFrame:
    grouped = model.joined(ORDERS, PRODUCTS).groupBy(*group_cols)
    return grouped.agg(
        F.sum(line_revenue()).alias("revenue"), F.sum("qty").alias("units")
    )
