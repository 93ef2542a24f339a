"""Datasets for the operations page.

All datasets group by order header attributes, and each order has one header in the model. The fact table is
therefore pre-aggregated to one row per order before the join, and order counts are additive across subtotals.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillstar.bi.figures import STATUS_COUNTS, count_orders_with_status
from tillstar.bi.measures import measure_columns
from tillstar.functions.numbers import double, or_zero
from tillstar.functions.rules import apply_discount, gross_line_amount
from tillstar.operators.rollups import aggregate_with_subtotals
from tillstar.star import ORDERS, SALES, Star

RATE_LEVELS = {"status": ["channel", "status"], "channel": ["channel"], "total": []}
DISCOUNT_LEVELS = {"discount": ["discount_pct"], "total": []}


def operations_rates(model: Star) -> DataFrame:
    """Return order counts and the three status rates in total, per channel, and per channel and status.

    A rate's numerator ignores the row's own status, so on a status row it covers the whole channel.
    """
    order_counts = (
        _orders(model)
        .groupBy("channel", "status")
        .agg(count("order_id").alias("orders"))
    )
    status_aggs = [
        count_orders_with_status(status).alias(name)
        for name, status in STATUS_COUNTS.items()
    ]
    report = aggregate_with_subtotals(
        order_counts, RATE_LEVELS, F.sum("orders").alias("orders"), *status_aggs
    )
    channel_window = Window.partitionBy("level", "channel")
    report = report.withColumns(
        {name: F.sum(name).over(channel_window) for name in STATUS_COUNTS}
    )
    measures = measure_columns(
        "orders", "fulfillment_rate", "cancellation_rate", "return_rate"
    )
    return report.select("level", "channel", "status", *measures)


def discount_analysis(model: Star) -> DataFrame:
    """Return gross revenue, discount amount, net revenue and average order value per discount level and in total."""
    by_discount = _orders(model).groupBy("discount_pct")
    by_discount = by_discount.agg(
        count("order_id").alias("orders"), F.sum("gross_revenue").alias("gross_revenue")
    )
    by_discount = by_discount.withColumn(
        "revenue", apply_discount(col("gross_revenue"), or_zero("discount_pct"))
    )
    sums = [F.sum(name).alias(name) for name in ("orders", "gross_revenue", "revenue")]
    return aggregate_with_subtotals(by_discount, DISCOUNT_LEVELS, *sums).select(
        "level",
        "discount_pct",
        *measure_columns("orders"),
        double("gross_revenue").alias("gross_revenue"),
        *measure_columns("discount_leakage"),
        double("revenue").alias("net_revenue"),
        *measure_columns("aov", "effective_discount"),
    )


def discount_waterfall(model: Star) -> DataFrame:
    """Return the three waterfall steps from gross to net revenue. The discount is a deduction, so it is negative."""
    stack_expr = """
        stack(3, 1, 'gross_revenue', gross_revenue, 2, 'discount', -discount_leakage, 3, 'net_revenue', net_revenue)
        AS (step_no, step, amount)
    """
    return discount_analysis(model).filter("level = 'total'").selectExpr(stack_expr)


def _orders(model: Star) -> DataFrame:
    def aggregate_by_order(lines: DataFrame) -> DataFrame:
        return lines.groupBy("order_id").agg(
            F.sum(gross_line_amount()).alias("gross_revenue")
        )

    return model.derive([SALES], fact_sales=aggregate_by_order).joined(ORDERS)
