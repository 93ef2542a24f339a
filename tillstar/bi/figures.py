"""Base aggregates used to compute the measures.

``df`` holds fact rows joined to their dimension attributes, before slicers are applied: a measure that covers
another period, or all products, has to ignore those slicers while still applying the others.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_distinct,
    array_max,
    array_min,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    date_from_unix_date,
    desc,
    explode,
    last_day,
    lit,
    sequence,
    transform,
    trunc,
    unix_date,
    when,
)

from tillstar.bi.context import FilterContext
from tillstar.functions.dates import month_index
from tillstar.functions.numbers import or_zero
from tillstar.functions.rules import (
    CANCELLED,
    DELIVERED,
    RETURNED,
    discounted_amount,
    gross_line_amount,
)
from tillstar.operators.joins import join_group_metrics
from tillstar.operators.rollups import (
    DISTINCT_MARKER_COLUMNS,
    GroupingSets,
    aggregate_by_levels,
    preaggregate_cells,
    count_distinct_items,
    level_columns,
    count_repeated_items,
)

# Maps each order count column to the status it counts.
STATUS_COUNTS = {"delivered": DELIVERED, "cancelled": CANCELLED, "returned": RETURNED}
REVENUE_WINDOWS = (
    "revenue_py",
    "revenue_pm",
    "revenue_ytd",
    "revenue_py_ytd",
    "revenue_3m",
)


def line_revenue() -> Column:
    """Compute line revenue from quantity, price and discount. A null discount is treated as zero."""
    return discounted_amount(or_zero("discount_pct"))


def order_count(df: DataFrame) -> Column:
    """Return a distinct order count aggregate, using ``mark_single_row_items`` markers if present, else the ID."""
    return (
        count_distinct_items()
        if set(DISTINCT_MARKER_COLUMNS) <= set(df.columns)
        else count_distinct("order_id")
    )


def totals(df: DataFrame, context: FilterContext) -> DataFrame:
    """Compute the base aggregates per group. Spark prunes any that are unused downstream."""
    grouped = df.filter(context.selects()).groupBy(*context.by)
    return grouped.agg(
        F.sum(line_revenue()).alias("revenue"),
        F.sum(gross_line_amount()).alias("gross_revenue"),
        F.sum("qty").alias("units"),
        order_count(df).alias("orders"),
        count_distinct("customer_id").alias("customers"),
        F.max("order_date").alias("last_order"),
    )


def totals_by_levels(df: DataFrame, levels: GroupingSets) -> DataFrame:
    """Aggregate revenue, units and distinct orders at several levels in a single pass.

    With many levels, prepare ``df`` for those levels with ``Star.mark_short_orders`` first.
    """
    sum_exprs = {"revenue": line_revenue(), "units": col("qty")}
    cells = preaggregate_cells(df, level_columns(levels), "order_id", sum_exprs)
    orders = (
        count_distinct_items() - count_repeated_items()
        if "_repeats_at" in cells.columns
        else count_distinct_items()
    )
    return aggregate_by_levels(
        cells,
        levels,
        *[F.sum(name).alias(name) for name in sum_exprs],
        orders.alias("orders")
    )


def orders_by_status(df: DataFrame, context: FilterContext) -> DataFrame:
    """Count each group's orders for every status in :data:`STATUS_COUNTS`."""
    by_status = df.filter(context.selects()).groupBy(*context.by, "status")
    by_status = by_status.agg(order_count(df).alias("orders"))
    counts = [
        count_orders_with_status(status).alias(name)
        for name, status in STATUS_COUNTS.items()
    ]
    return by_status.groupBy(*context.by).agg(*counts)


def count_orders_with_status(status: str) -> Column:
    return F.sum(when(col("status") == status, col("orders")))


def sub_category_ranks(df: DataFrame, context: FilterContext) -> DataFrame:
    """Rank each group by revenue among all sub-categories, ignoring only the sub-category slicer."""
    rank_context = context.without(["sub_category"])
    group_totals = totals(df, replace(rank_context, by=context.by))
    rank = when(lit("sub_category" in context.by), revenue_rank(*rank_context.by))
    return group_totals.select(*context.by, rank.alias("sub_category_rank"))


def revenue_rank(*partition_cols: str) -> Column:
    """Rank rows by descending revenue, with gaps after ties. Null revenue gets a null rank."""
    return when(
        col("revenue").isNotNull(),
        F.rank().over(Window.partitionBy(*partition_cols).orderBy(desc("revenue"))),
    )


def revenue_over_time(
    df: DataFrame,
    calendar: DataFrame,
    context: FilterContext,
    revenue_fn: Callable[[], Column] = line_revenue,
) -> DataFrame:
    """Compute each group's revenue for its period and for the related :data:`REVENUE_WINDOWS`.

    The windows are prior year, prior month, year to date, prior year to date and trailing three months. Sales are
    pre-aggregated by month, or by day if periods split months. A small bridge table built from the calendar maps
    those months or days to windows, so a month without sales does not shift any window.
    """
    period = context.period
    windows = _day_windows() if context.splits_months else _month_windows()
    bridge = (
        _collect_period_days(calendar, period)
        .withColumns(windows)
        .unpivot(list(period.by), list(windows), "span", "sources")
    )
    bridge = bridge.select(*period.by, "span", explode("sources").alias("source"))

    dated_sales = df.filter(replace(context.timeless, dated=True).selects())
    time_key = _time_key(col("order_date"), context)
    base_revenue = dated_sales.groupBy(
        *context.timeless.by, time_key.alias("source")
    ).agg(F.sum(revenue_fn()).alias("earned"))
    window_sums = [
        F.sum(when(col("span") == name, col("earned"))).alias(name) for name in windows
    ]
    return base_revenue.join(bridge, "source").groupBy(*context.by).agg(*window_sums)


def _month_windows() -> dict[str, Column]:
    months = array_distinct(transform("days", month_index))
    end_month = month_index(array_max("days"))
    year_start = end_month - end_month % 12
    return {
        "revenue": months,
        "revenue_py": transform(months, lambda month: month - 12),
        "revenue_pm": transform(months, lambda month: month - 1),
        "revenue_ytd": sequence(year_start, end_month),
        "revenue_py_ytd": sequence(year_start - 12, end_month - 12),
        "revenue_3m": sequence(end_month - 2, end_month),
    }


def _day_windows() -> dict[str, Column]:
    """Return the dates in each revenue window. Shifted dates are clamped to month end and deduplicated."""
    end_date = array_max("days")
    prior_year_end = add_months(end_date, -12)
    prior_3m_end = add_months(end_date, -3)
    prior_3m_end = when(
        end_date == last_day(end_date), last_day(prior_3m_end)
    ).otherwise(prior_3m_end)

    def date_range(start: Column, end: Column) -> Column:
        # Use epoch days: a sequence of dates depends on the session time zone, and some zones skip a day.
        return transform(
            sequence(unix_date(start), unix_date(end)),
            lambda day: date_from_unix_date(day),
        )

    return {
        "revenue": col("days"),
        "revenue_py": array_distinct(
            transform("days", lambda day: add_months(day, -12))
        ),
        "revenue_pm": array_distinct(
            transform("days", lambda day: add_months(day, -1))
        ),
        "revenue_ytd": date_range(trunc(end_date, "year"), end_date),
        "revenue_py_ytd": date_range(trunc(prior_year_end, "year"), prior_year_end),
        "revenue_3m": date_range(date_add(prior_3m_end, 1), end_date),
    }


def customer_activity(df: DataFrame, context: FilterContext) -> DataFrame:
    """Return each customer's order count and first order date per group, including periods not ``selected``."""
    customer_sales = df.filter(
        context.timeless.selects() & col("customer_id").isNotNull()
    )
    grouped = customer_sales.groupBy(
        *context.by,
        col("customer_id").alias("buyer"),
        context.period.selects().alias("selected")
    )
    return grouped.agg(
        F.min("order_date").alias("earliest"), order_count(df).alias("orders")
    )


def customer_retention_counts(
    activity: DataFrame, calendar: DataFrame, context: FilterContext
) -> DataFrame:
    """Count total, new and repeat customers per group from the output of :func:`customer_activity`.

    A repeat customer has several orders in the group. A customer is new if they have no purchase before the period,
    including dates before the calendar starts, under the same non-time grouping and slicers.
    """
    period = context.period
    non_time_context = context.timeless
    # The input is already aggregated to one row per customer and period, regardless of their sales volume.
    first_purchase = F.min("earliest").over(
        Window.partitionBy(*non_time_context.by, "buyer")
    )
    activity = activity.withColumn(
        "first_bought", _time_key(first_purchase, context)
    ).filter("selected")
    cohorts = activity.groupBy(*context.by, "first_bought")
    cohorts = cohorts.agg(
        count("*").alias("buyers"), count_if(col("orders") > 1).alias("repeaters")
    )

    period_start = _time_key(array_min("days"), context).alias("period_start")
    period_starts = _collect_period_days(calendar, period).select(
        *period.by, period_start
    )
    new_customers = when(col("first_bought") < col("period_start"), 0).otherwise(
        col("buyers")
    )
    grouped = join_group_metrics(cohorts, period_starts, period.by).groupBy(*context.by)
    return grouped.agg(
        F.sum("buyers").alias("customers"),
        F.sum(new_customers).alias("new_customers"),
        F.sum("repeaters").alias("repeat_customers"),
    )


def _collect_period_days(calendar: DataFrame, period: FilterContext) -> DataFrame:
    selected_days = calendar.filter(period.selects())
    return selected_days.groupBy(*period.by).agg(collect_set("date").alias("days"))


def _time_key(date_col: Column, context: FilterContext) -> Column:
    return date_col if context.splits_months else month_index(date_col)
