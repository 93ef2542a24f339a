"""Datasets for the customer dashboard page."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, explode, lit, when

from tillstar.bi.context import FilterContext
from tillstar.bi.figures import (
    customer_retention_counts,
    customer_activity,
    line_revenue,
    order_count,
    totals_by_levels,
)
from tillstar.bi.measures import measure_columns
from tillstar.functions.numbers import double
from tillstar.operators.joins import outer_join_aggregates
from tillstar.sources.scratch import materialize
from tillstar.star import CALENDAR, CUSTOMERS, ORDERS, Star

BREAKDOWNS = ("tier", "city", "age_group")


def customer_retention(model: Star) -> DataFrame:
    """Compute monthly new, returning and repeat buyer metrics, overall (level ``all``) and per channel.

    At channel level, a buyer counts as new on their first purchase through that channel.
    """
    sales = model.joined(ORDERS, CALENDAR)
    sales = materialize(
        sales.select(
            "channel", "month_start", "year", "order_date", "order_id", "customer_id"
        )
    )
    channel_context = FilterContext(["channel", "month_start"], dated=True)
    context = FilterContext(["level", *channel_context.by], dated=True)

    # Each order belongs to one channel, so distinct order counts are additive across channels.
    orders = (
        sales.filter(context.selects())
        .groupBy(*channel_context.by)
        .agg(count_distinct("order_id").alias("orders"))
    )
    orders = (
        _expand_channel_levels(orders)
        .groupBy(*context.by)
        .agg(F.sum("orders").alias("orders"))
    )
    activity = _expand_channel_levels(
        model.spread(customer_activity(sales, channel_context), "buyer")
    )
    activity = activity.groupBy("buyer", "selected", *context.by)
    activity = activity.agg(
        F.min("earliest").alias("earliest"), F.sum("orders").alias("orders")
    )
    return outer_join_aggregates(
        [orders, customer_retention_counts(activity, model.calendar, context)],
        context.by,
    ).select(
        *context.by,
        *measure_columns("customers", "orders", "new_customers", "returning_customers"),
        *measure_columns("retention_rate", "repeat_rate", "orders_per_customer"),
    )


def _expand_channel_levels(channel_df: DataFrame) -> DataFrame:
    exploded = channel_df.withColumn("level", explode(lit(["all", "channel"])))
    return exploded.withColumn(
        "channel", when(col("level") == "channel", col("channel"))
    )


def customer_breakdowns(model: Star) -> DataFrame:
    """Compute revenue, orders and average order value by each of :data:`BREAKDOWNS`. Unmatched customers get a null label."""
    report = totals_by_levels(
        model.joined(CUSTOMERS, ORDERS), {name: [name] for name in BREAKDOWNS}
    )
    return report.select(
        col("level").alias("breakdown"),
        coalesce(*BREAKDOWNS).alias("label"),
        *measure_columns("revenue", "orders", "aov"),
    )


def customer_summary(model: Star) -> DataFrame:
    """Compute orders, revenue and latest order date per customer. Lines with a null customer ID form one row.

    Single-line orders are summed rather than distinct-counted, so each task holds aggregation state per
    customer instead of per order.
    """
    lines = model.mark_lone_orders(model.joined(ORDERS))
    return lines.groupBy("customer_id").agg(
        order_count(lines).alias("orders"),
        double(F.sum(line_revenue())).alias("lifetime_value"),
        F.max("order_date").alias("last_order"),
    )
