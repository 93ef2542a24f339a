"""Aggregations for the exploratory charts. Each chart excludes rows with a null in any of its dimensions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    desc,
    expr,
    inline,
    lit,
    log1p,
    struct,
    when,
)

from tillstar.functions.numbers import double, mean, or_zero, percent
from tillstar.functions.rules import TIERS
from tillstar.operators.grids import fill_grid
from tillstar.operators.histogram import histogram
from tillstar.operators.joins import union_by_name
from tillstar.periods import REPORT_YEARS
from tillstar.sources.scratch import materialize

# Chart name -> (label, series) SQL expressions over the wide table. Single-series charts use '' as the series.
CHARTS = {
    "monthly_trend": ("trunc(order_date, 'month')", "''"),
    "category": ("category", "''"),
    "age_group": ("age_group", "''"),
    "channel_status": ("channel", "status"),
    "category_year": ("category", "order_year"),
}


def chart_data(wide: DataFrame, charts: Sequence[str] = tuple(CHARTS)) -> DataFrame:
    """Compute order count, order share, revenue and average order value per chart, label and series.

    All requested :data:`CHARTS` are computed in a single pass. Missing label and series combinations within
    a chart get zero orders and revenue, so that stacked and grouped bars align.
    """
    chart_keys = [
        struct(
            lit(chart).alias("chart"),
            expr(CHARTS[chart][0]).cast("string").alias("label"),
            expr(CHARTS[chart][1]).cast("string").alias("series"),
        )
        for chart in charts
    ]
    exploded = wide.select(inline(array(*chart_keys)), "total_amount").dropna(
        subset=["label", "series"]
    )
    aggregated = exploded.groupBy("chart", "label", "series").agg(
        count("*").alias("orders"),
        F.sum("total_amount").alias("revenue"),
        mean("total_amount").alias("avg_order"),
    )
    chart_window = Window.partitionBy("chart")
    aggregated = aggregated.withColumn(
        "legend", collect_set("series").over(chart_window)
    )
    return fill_grid(aggregated, ["chart", "label"], "series", col("legend")).select(
        "chart",
        "label",
        "series",
        or_zero("orders").alias("orders"),
        percent(or_zero("orders"), F.sum("orders").over(chart_window)).alias(
            "order_share_pct"
        ),
        double(or_zero("revenue")).alias("revenue"),
        "avg_order",
    )


def monthly_trend(wide: DataFrame) -> DataFrame:
    """Return revenue for each month that had sales."""
    months = chart_data(wide, ["monthly_trend"])
    return months.select(
        col("label").cast("date").alias("month_start"), "revenue"
    ).orderBy("month_start")


def category_summary(wide: DataFrame) -> DataFrame:
    """Return revenue, order count and order share per category, sorted by revenue descending."""
    categories = chart_data(wide, ["category"]).orderBy(desc("revenue"))
    return categories.select(
        col("label").alias("category"), "revenue", "orders", "order_share_pct"
    )


def age_group_summary(wide: DataFrame) -> DataFrame:
    """Return revenue, order count and average order value per age group, sorted by revenue descending."""
    age_groups = chart_data(wide, ["age_group"]).orderBy(desc("revenue"))
    return age_groups.select(
        col("label").alias("age_group"), "revenue", "orders", "avg_order"
    )


def channel_status_matrix(wide: DataFrame) -> DataFrame:
    """Count orders per channel and status. Statuses are free text, so the result is not pivoted."""
    return chart_data(wide, ["channel_status"]).selectExpr(
        "label AS channel", "series AS status", "orders"
    )


def category_year_matrix(
    wide: DataFrame, years: Sequence[int] = REPORT_YEARS
) -> DataFrame:
    """Pivot revenue to one row per category and one column per year, filling missing values with 0."""
    return _revenue_matrix(
        wide, "category", "order_year", {f"rev_{year}": year for year in years}
    )


def city_tier_matrix(wide: DataFrame) -> DataFrame:
    """Pivot revenue to one row per city and one column per known tier, filling missing values with 0."""
    return _revenue_matrix(wide, "city", "tier", {tier.lower(): tier for tier in TIERS})


def _revenue_matrix(
    wide: DataFrame, group_col: str, pivot_col: str, pivot_values: Mapping[str, object]
) -> DataFrame:
    revenue_sums = {
        name: F.sum(when(col(pivot_col) == value, col("total_amount")))
        for name, value in pivot_values.items()
    }
    grouped = wide.dropna(subset=[group_col, pivot_col]).groupBy(group_col)
    return grouped.agg(
        *[
            double(or_zero(revenue)).alias(name)
            for name, revenue in revenue_sums.items()
        ]
    )


def amount_counts(wide: DataFrame) -> DataFrame:
    """Return the row count of each distinct ``total_amount``, including null, as ``weight``."""
    return wide.groupBy("total_amount").agg(count("*").alias("weight"))


def amount_histograms(
    wide: DataFrame, bins: int = 60, counts: DataFrame | None = None
) -> DataFrame:
    """Compute histograms of the amount (scale ``linear``) and of ln(1 + amount) where defined (``log``).

    Pass ``counts`` to reuse the already materialized :func:`amount_counts` of ``wide``.
    """
    counts = materialize(amount_counts(wide)) if counts is None else counts
    scales = {"linear": col("total_amount"), "log": log1p("total_amount")}
    return union_by_name(
        histogram(counts, value, bins).select(lit(scale).alias("scale"), "*")
        for scale, value in scales.items()
    )
