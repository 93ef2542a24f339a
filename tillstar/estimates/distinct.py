"""Approximate distinct customer and order counts for any period, computed from daily pre-aggregates.

Each daily summary holds two HyperLogLog sketches of at most 16 KB, with a standard error of about 0.8%.
Sketches merge without double counting, so longer periods can be rolled up without rescanning the sales.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    trunc,
    unix_date,
    when,
    xxhash64,
)

from tillstar.functions.numbers import or_zero
from tillstar.operators.joins import union_by_name
from tillstar.operators.rollups import aggregate_with_subtotals

HLL_LG_CONFIG_K = 14
PERIODS = {"day": ["day"], "month": ["month"], "year": ["year"], "total": []}


def daily_summaries(sales_lines: DataFrame) -> DataFrame:
    """Aggregate sales lines by order date into a line count and HLL sketches of customer and order ids."""

    def build_sketch(column: str) -> Column:
        # Hash the id first: HLL sketches ignore empty strings, which are valid ids.
        return hll_sketch_agg(xxhash64(column), HLL_LG_CONFIG_K)

    by_day = sales_lines.filter("order_date IS NOT NULL").groupBy(
        col("order_date").alias("day")
    )
    return by_day.agg(
        count("*").alias("line_count"),
        build_sketch("customer_id").alias("customers"),
        build_sketch("order_id").alias("orders"),
    )


def distinct_rollup(summaries: DataFrame) -> DataFrame:
    """Roll up line counts and approximate distinct customers and orders by day, month, year and grand total."""
    daily = summaries.withColumns(
        {"month": trunc("day", "month"), "year": trunc("day", "year")}
    )
    metrics = {
        "line_count": or_zero(F.sum("line_count")),
        "approx_customers": _estimate_distinct(col("customers")),
        "approx_orders": _estimate_distinct(col("orders")),
    }
    rollup = aggregate_with_subtotals(
        daily, PERIODS, *[metric.alias(name) for name, metric in metrics.items()]
    )
    return rollup.select(
        "level", coalesce("day", "month", "year").alias("period_start"), *metrics
    )


def rolling_active_customers(
    summaries: DataFrame,
    calendar: DataFrame,
    window_sizes: Sequence[int] = (30, 90, 365),
) -> DataFrame:
    """Estimate distinct customers per calendar date over each trailing window, with sizes given in days.

    The timeline is partitioned into blocks of the window size, so any window is a suffix of one block plus
    a prefix of the next. Both are cumulative sketch unions, so each date needs only a few merges regardless
    of the window size.
    """
    forward, backward = 1, -1
    scans = [
        (size, direction) for size in window_sizes for direction in (forward, backward)
    ]
    scans = inline(
        array(
            *[
                expr(f"struct({size} AS width, {direction} AS way)")
                for size, direction in scans
            ]
        )
    )
    sketches = summaries.select(scans, unix_date("day").alias("at"), "customers")
    window_bound = unix_date("date") - when(col("way") == forward, 0).otherwise(
        col("width") - 1
    )
    query_points = calendar.select(scans, "date").withColumn("at", window_bound)

    timeline = union_by_name([sketches, query_points]).withColumn(
        "block", floor(col("at") / col("width"))
    )
    block_window = Window.partitionBy("width", "way", "block").orderBy(
        col("way") * col("at")
    )
    running_union = when(
        count("customers").over(block_window) > 0,
        hll_union_agg("customers").over(block_window),
    )
    partial_sketches = timeline.select(
        "date", "width", running_union.alias("seen")
    ).filter("date IS NOT NULL")
    active_counts = [
        _estimate_distinct(when(col("width") == size, col("seen"))).alias(
            f"active_{size}d"
        )
        for size in window_sizes
    ]
    return partial_sketches.groupBy("date").agg(*active_counts)


def _estimate_distinct(sketches: Column) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketches))
