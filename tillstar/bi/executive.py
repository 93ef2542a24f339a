"""Datasets for the executive page: business trends over time. Sales on dates missing from the calendar are excluded."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dayofmonth,
    lag,
    lit,
    struct,
    when,
)

from tillstar.bi.context import DAY_FIELDS, GRAINS, FilterContext
from tillstar.bi.figures import line_revenue, revenue_over_time, totals_by_levels
from tillstar.bi.measures import measure_columns
from tillstar.functions.dates import month_name
from tillstar.functions.numbers import double, growth, or_zero, ratio
from tillstar.operators.grids import fill_grid, distinct_axis_values
from tillstar.operators.joins import outer_join_aggregates
from tillstar.operators.rollups import (
    aggregate_by_levels,
    preaggregate_cells,
    count_distinct_items,
    level_columns,
)
from tillstar.sources.scratch import settle
from tillstar.star import CALENDAR, ORDERS, PRODUCTS, Star


def executive_cards(
    model: Star,
    as_of: tuple[int, int] = (9, 30),
    targets: Mapping[int, float] | None = None,
) -> DataFrame:
    """Return revenue, orders and average order value per calendar year, each with year-over-year growth.

    ``target_progress`` compares revenue through the ``as_of`` month and day with the year's entry in ``targets``,
    falling back to the prior year's total revenue.
    """
    month, day = as_of
    is_ytd = F.month("order_date") * 100 + dayofmonth("order_date") <= month * 100 + day
    yearly = yearly_totals(
        model, [], F.sum(when(is_ytd, line_revenue())).alias("revenue_ytd")
    )
    yearly = yearly.withColumn("aov", ratio("revenue", "orders"))
    target_exprs = [
        when(col("year") == year, float(target))
        for year, target in (targets or {}).items()
    ]
    return yearly.select(
        "year",
        *measure_columns("revenue", "orders", "aov"),
        *[
            growth(measure, prior_year_value(measure)).alias(f"{measure}_yoy")
            for measure in ("revenue", "orders", "aov")
        ],
        *measure_columns("revenue_ytd"),
        ratio(
            "revenue_ytd", coalesce(*target_exprs, double(prior_year_value("revenue")))
        ).alias("target_progress"),
    )


def yearly_totals(
    model: Star, product_cols: list[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate revenue and orders by ``product_cols`` and calendar year, including years without sales."""
    df = model.joined(ORDERS, CALENDAR, *([PRODUCTS] if product_cols else [])).filter(
        "year IS NOT NULL"
    )
    yearly = model.mark_lone_orders(df).groupBy(
        *product_cols, F.year("order_date").alias("year")
    )
    yearly = yearly.agg(
        F.sum(line_revenue()).alias("revenue"),
        count_distinct_items().alias("orders"),
        *extra_aggs,
    )
    if product_cols:
        yearly = fill_grid(
            yearly,
            product_cols,
            "year",
            distinct_axis_values(model.calendar, F.year("date")),
        )
    else:
        yearly = (
            model.calendar.select(F.year("date").alias("year"))
            .distinct()
            .join(yearly, "year", "left")
        )
    return yearly.withColumn("orders", or_zero("orders"))


def prior_year_value(metric: str, *partition_cols: str) -> Column:
    """Return a window expression for the value of ``metric`` in the previous calendar year."""
    return F.max(metric).over(
        Window.partitionBy(*partition_cols).orderBy("year").rangeBetween(-1, -1)
    )


def time_intelligence(model: Star) -> DataFrame:
    """Return revenue and all time-intelligence measures per category for every month in the calendar."""
    context = FilterContext(["category", "month_start"])
    monthly = revenue_over_time(
        model.joined(ORDERS, PRODUCTS, CALENDAR), model.calendar, context
    )
    monthly = fill_grid(
        monthly,
        ["category"],
        "month_start",
        distinct_axis_values(model.calendar, col("month_start")),
    )
    return monthly.select(
        *context.by,
        month_name("month_start").alias("month_name"),
        *measure_columns(
            "revenue", "revenue_py", "revenue_ytd", "revenue_py_ytd", "revenue_3m"
        ),
        *measure_columns("yoy_growth", "mom_growth"),
    )


def time_drill(model: Star) -> DataFrame:
    """Return the base measures per year, quarter and month. Distinct counts are recomputed at each level."""
    period_cols = GRAINS["month"]
    totals = totals_by_levels(
        model.joined(ORDERS, CALENDAR).filter("year IS NOT NULL"), GRAINS
    )
    customer_months = (
        model.joined(CALENDAR, how="inner")
        .select("customer_id", *period_cols)
        .distinct()
    )
    customer_counts = _count_customers_by_grain(
        model.spread(customer_months, "customer_id")
    )
    return outer_join_aggregates(
        [totals, customer_counts], ["level", *period_cols]
    ).select(
        "level",
        *period_cols,
        *measure_columns(
            "revenue", "units", "orders", "customers", "aov", "revenue_per_customer"
        ),
    )


def _count_customers_by_grain(customer_months: DataFrame) -> DataFrame:
    """Count distinct customers per grain by summing flags on each customer's first monthly row in a period."""
    window = Window.partitionBy("customer_id").orderBy(*GRAINS["month"])
    periods = {
        f"first_in_{grain}": struct(*columns) for grain, columns in GRAINS.items()
    }
    flags = {
        name: ~lag(period).over(window).eqNullSafe(period)
        for name, period in periods.items()
    }
    monthly = customer_months.withColumns(flags).groupBy(*GRAINS["month"])
    monthly = monthly.agg(
        *[count(when(col(name), col("customer_id"))).alias(name) for name in flags]
    )
    rollup = aggregate_by_levels(
        monthly, GRAINS, *[F.sum(name).alias(name) for name in flags]
    )
    level_count = coalesce(
        *[when(col("level") == grain, col(name)) for grain, name in zip(GRAINS, flags)]
    )
    return rollup.select("level", *GRAINS["month"], level_count.alias("customers"))


def calendar_measures(model: Star) -> DataFrame:
    """Return sales and time-intelligence measures per day, week, weekday and weekend flag of each calendar year."""
    dated_sales = model.joined(ORDERS, CALENDAR).filter("year IS NOT NULL")
    daily = settle(
        dated_sales.groupBy("order_date", "year").agg(
            F.sum(line_revenue()).alias("net")
        )
    )
    levels = {level: ("year", level) for level in DAY_FIELDS}

    def compute_window_revenue(level: str) -> DataFrame:
        window_revenue = revenue_over_time(
            daily, model.calendar, FilterContext(levels[level]), lambda: col("net")
        )
        return window_revenue.withColumn("level", lit(level))

    def count_distinct_ids(id_col: str, output_col: str) -> DataFrame:
        df = model.joined(CALENDAR, how="inner").withColumnRenamed("order_date", "date")
        cells = preaggregate_cells(df, level_columns(levels), id_col, {"lines": lit(1)})
        return aggregate_by_levels(
            cells, levels, count_distinct_items().alias(output_col)
        )

    all_periods = aggregate_by_levels(model.calendar, levels, count("*").alias("days"))
    counts = [
        count_distinct_ids("order_id", "orders"),
        count_distinct_ids("customer_id", "customers"),
    ]
    label = coalesce(*[col(level).cast("string") for level in levels]).alias("label")
    return outer_join_aggregates(
        [all_periods, *counts, *map(compute_window_revenue, levels)],
        ["level", "year", *levels],
    ).select(
        *("level", "year", label),
        *measure_columns(
            "revenue",
            "orders",
            "customers",
            "revenue_py",
            "revenue_ytd",
            "revenue_py_ytd",
            "revenue_3m",
        ),
        *measure_columns("yoy_growth", "mom_growth"),
    )
