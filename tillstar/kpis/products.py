"""Product KPIs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, expr, row_number, when

from tillstar.functions.display import share_bar
from tillstar.functions.numbers import (
    decimals_as_doubles,
    double,
    or_zero,
    percent,
    ratio,
)
from tillstar.kpis.revenue import filter_by_year
from tillstar.operators.rollups import aggregate_by_levels
from tillstar.periods import CURRENT_YEAR

# The discount percentages at which order values are compared.
KEY_DISCOUNTS = (0, 10, 20, 30)

SECTIONS = {
    "category": ["category"],
    "top_sub_category": ["sub_category"],
    "discount": ["discount"],
}


def product_mix(
    valid_sales: DataFrame,
    year: int = CURRENT_YEAR,
    top_n: int = 3,
    discounts: Sequence[int] = KEY_DISCOUNTS,
) -> DataFrame:
    """Compute three report sections in a single pass over the year's sales.

    ``category`` has each category's revenue and share, with uncategorized sales included in the total.
    ``top_sub_category`` has the revenue of the ``top_n`` sub-categories, grouped by name. ``discount`` has the
    average order value at each of the given discounts.
    """
    discount = when(col("discount_pct").isin(*discounts), col("discount_pct")).alias(
        "discount"
    )
    base_agg_df = filter_by_year(valid_sales, year).groupBy(
        "category", "sub_category", discount
    )
    base_agg_df = base_agg_df.agg(
        F.sum("total_amount").alias("amount"), count("*").alias("rows")
    )
    rollup_df = aggregate_by_levels(
        base_agg_df,
        SECTIONS,
        F.sum("amount").alias("amount"),
        F.sum("rows").alias("rows"),
    )
    rollup_df = rollup_df.withColumn(
        "label", coalesce("category", "sub_category", col("discount").cast("string"))
    )

    section_window = Window.partitionBy("level")
    rollup_df = rollup_df.withColumn(
        "total", F.sum("amount").over(section_window)
    ).filter("label IS NOT NULL")
    rollup_df = rollup_df.withColumn(
        "place", row_number().over(section_window.orderBy(desc("amount"), "label"))
    )
    level = col("level")
    return rollup_df.filter(
        (level != "top_sub_category") | (col("place") <= top_n)
    ).select(
        level.alias("section"),
        "label",
        when(level == "discount", ratio("amount", "rows"))
        .otherwise(double("amount"))
        .alias("value"),
        when(level == "category", percent("amount", "total")).alias("share_pct"),
        when(level == "category", share_bar("amount", "total")).alias("bar"),
    )


def revenue_bridge(
    valid_sales: DataFrame, year: int = CURRENT_YEAR, prior_year: int = CURRENT_YEAR - 1
) -> DataFrame:
    """Decompose each category's revenue change into five additive effects (price-volume-mix analysis).

    Products sold in both years contribute three: the change in units at the prior average price (``volume``), the
    shift between lower- and higher-priced products (``mix``), and the change in billed unit price (``price``).
    The remaining products are ``new`` or ``dropped``.
    """
    period_sums = [
        F.sum(when(col("order_year") == period_year, col(column))).alias(
            f"{period}_{metric}"
        )
        for period, period_year in {"old": prior_year, "new": year}.items()
        for metric, column in {"units": "qty", "revenue": "total_amount"}.items()
    ]
    products_df = (
        valid_sales.filter(col("order_year").isin(year, prior_year))
        .groupBy("category", "product_id")
        .agg(*period_sums)
    )
    in_both_years = "FILTER (WHERE old_units > 0 AND new_units > 0)"
    agg_exprs = {
        "prior_revenue": "sum(old_revenue)",
        "revenue": "sum(new_revenue)",
        "kept_before": f"sum(old_revenue) {in_both_years}",
        "kept_after": f"sum(new_revenue) {in_both_years}",
        "unit_growth": f"sum(new_units) {in_both_years} / sum(old_units) {in_both_years}",
        "at_old_prices": "sum(new_units * double(old_revenue) / old_units)",
    }
    categories_df = products_df.groupBy("category").agg(
        *[or_zero(expr(agg_exprs[name])).alias(name) for name in agg_exprs]
    )
    bridge_df = categories_df.selectExpr(
        "category",
        "prior_revenue",
        "kept_before * (unit_growth - 1) AS volume_effect",
        "at_old_prices - kept_before * unit_growth AS mix_effect",
        "kept_after - at_old_prices AS price_effect",
        "revenue - kept_after AS new_products",
        "kept_before - prior_revenue AS dropped_products",
        "revenue",
    )
    return decimals_as_doubles(bridge_df)
