"""Order KPIs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, count_distinct, count_if

from tillstar.functions.numbers import double, percent
from tillstar.functions.rules import CANCELLED, DELIVERED, RETURNED
from tillstar.kpis.revenue import filter_by_year
from tillstar.periods import CURRENT_YEAR

# Maps each rate column to the order status it counts.
STATUS_RATES = {
    "cancellation_pct": CANCELLED,
    "return_pct": RETURNED,
    "fulfillment_pct": DELIVERED,
}


def order_rates(valid_sales: DataFrame, year: int = CURRENT_YEAR) -> DataFrame:
    """Compute the year's status rates and units per order. An order with conflicting headers counts towards each status."""
    status_aggs = [
        bool_or(col("status") == status).alias(rate)
        for rate, status in STATUS_RATES.items()
    ]
    orders_df = (
        filter_by_year(valid_sales, year)
        .groupBy("order_id")
        .agg(F.sum("qty").alias("units"), *status_aggs)
    )
    return orders_df.agg(
        count("*").alias("total_orders"),
        *[percent(count_if(rate), count("*")).alias(rate) for rate in STATUS_RATES],
        avg("units").alias("units_per_order"),
    )


def channel_mix(valid_sales: DataFrame, year: int = CURRENT_YEAR) -> DataFrame:
    """Return orders, revenue and revenue share per channel. Sales with a null channel count only towards the total."""
    channels_df = filter_by_year(valid_sales, year).groupBy("channel")
    channels_df = channels_df.agg(
        count_distinct("order_id").alias("orders"),
        F.sum("total_amount").alias("revenue"),
    )
    share = percent("revenue", F.sum("revenue").over(Window.partitionBy()))
    return channels_df.withColumns(
        {"revenue": double("revenue"), "revenue_pct": share}
    ).filter("channel IS NOT NULL")
