"""Seasonal forecast of monthly revenue by category."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    sequence,
    when,
)

from tillstar.functions.dates import month_index, month_start
from tillstar.functions.numbers import double, or_zero
from tillstar.periods import CURRENT_YEAR, REPORT_YEARS
from tillstar.sources.scratch import materialize

# Number of months before the forecast that are averaged to estimate a category's baseline level.
LEVEL_MONTHS = 3
# Sales count at which a category's own seasonal factor gets the same weight as the overall factor.
_FULL_CREDIBILITY_SALES = 200


def forecast_category_revenue(
    sales: DataFrame,
    first_month: date = date(CURRENT_YEAR, 10, 1),
    months: int = 3,
    history_from: date = date(REPORT_YEARS[0], 1, 1),
) -> DataFrame:
    """Return forecast and actual revenue per category for up to twelve ``months``, starting at ``first_month``.

    The forecast is the category's recent monthly level times a seasonal factor: the ratio of the same month's
    revenue to the corresponding level in prior years. Factors for small and new categories shrink towards the
    overall factor, and a category with no recent sales has a level of zero.
    """
    filtered_sales = sales.filter(
        col("category").isNotNull() & (col("order_date") >= history_from)
    )
    month_offset = (month_index("order_date") - month_index(lit(first_month))).alias(
        "ahead"
    )
    monthly = filtered_sales.groupBy("category", month_offset)
    monthly = materialize(
        monthly.agg(
            double(F.sum("total_amount")).alias("revenue"), count("*").alias("sales")
        )
    )
    history = monthly.filter("ahead < 0")

    recent_revenue = or_zero(F.sum(when(col("ahead") >= -LEVEL_MONTHS, col("revenue"))))
    levels = history.groupBy("category").agg(
        (recent_revenue / least(lit(LEVEL_MONTHS), -F.min("ahead"))).alias("level")
    )
    forecast_grid = levels.withColumn(
        "ahead", explode(sequence(lit(0), lit(months - 1)))
    )
    forecast_grid = forecast_grid.join(
        _seasonal_history(history, months), ["category", "ahead"], "left"
    )

    month_window = Window.partitionBy("ahead")
    overall_factor = coalesce(
        F.sum("then_revenue").over(month_window)
        / F.sum("then_level").over(month_window),
        lit(1.0),
    )
    credibility = col("then_sales") / (col("then_sales") + _FULL_CREDIBILITY_SALES)
    seasonal_factor = overall_factor + or_zero(
        credibility * (col("then_revenue") / col("then_level") - overall_factor)
    )
    return forecast_grid.join(monthly, ["category", "ahead"], "left").select(
        "category",
        month_start(month_index(lit(first_month)) + col("ahead")).alias("month_start"),
        or_zero("revenue").alias("actual_revenue"),
        (col("level") * seasonal_factor).alias("forecast_revenue"),
    )


def _seasonal_history(history: DataFrame, months: int) -> DataFrame:
    """Sum prior-year revenue, baseline levels and sales counts per category and forecast month.

    A year is included only if the category had sales in all of that year's baseline months.
    """
    years_back = explode(sequence(lit(1), ceil(-col("ahead") / 12)))
    shifted = history.withColumn("years_back", years_back).withColumn(
        "ahead", expr("ahead + 12 * years_back")
    )
    level_revenue = when(col("ahead").between(-LEVEL_MONTHS, -1), col("revenue"))
    year_window = Window.partitionBy("category", "years_back")
    level = when(
        count(level_revenue).over(year_window) == LEVEL_MONTHS,
        avg(level_revenue).over(year_window),
    )
    comparable_months = (
        shifted.withColumn("level", level)
        .filter(col("ahead").between(0, months - 1))
        .dropna(subset="level")
    )
    sums = [F.sum(name).alias(f"then_{name}") for name in ("revenue", "level", "sales")]
    return comparable_months.groupBy("category", "ahead").agg(*sums)
