"""Sales by customer.

Sales are pre-aggregated per customer to avoid skew: a hot key, such as a walk-in account that holds much
of the fact table, is reduced to one row before any join or ranking.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, when

from tillstar.functions.numbers import (
    decimals_as_doubles,
    or_zero,
    percent_change,
    rounded_ratio,
    round_to_whole,
)
from tillstar.operators.dedup import first_per_key
from tillstar.periods import REPORT_YEARS
from tillstar.star import Star


def revenue_by_tier(star: Star) -> DataFrame:
    by_tier = _known_customer_totals(star).groupBy("tier")
    report = by_tier.agg(
        count("*").alias("customers"),
        F.sum("orders").alias("orders"),
        round_to_whole(F.sum("spend")).alias("revenue"),
        rounded_ratio(F.sum("spend"), F.sum("billed_orders")).alias("avg_order"),
    )
    return decimals_as_doubles(report).orderBy(desc("revenue"))


def top_customer_per_city(star: Star) -> DataFrame:
    """Return the highest-spending customer in each city, breaking ties by lowest customer ID."""
    top_customers = first_per_key(
        _known_customer_totals(star), ["city"], [desc("spend"), "customer_id"]
    )
    report = top_customers.select(
        "city", "customer_id", round_to_whole("spend").alias("ltv")
    )
    return decimals_as_doubles(report).orderBy(desc("ltv"))


def declining_customers(
    star: Star, years: Sequence[int] = REPORT_YEARS, k: int = 20
) -> DataFrame:
    """Return the ``k`` customers with the largest percentage drop in spend from the first year to the second.

    Only customers with positive spend in the second year qualify. Any further years are shown for comparison.
    """
    yearly_spend = {
        f"rev_{year}": when(col("order_year") == year, col("total_amount"))
        for year in years
    }
    customers = star.sales.groupBy("customer_id").agg(
        *[or_zero(F.sum(yearly_spend[name])).alias(name) for name in yearly_spend]
    )
    first_year_spend = col(f"rev_{years[0]}")
    second_year_spend = col(f"rev_{years[1]}")
    report = customers.filter(
        (second_year_spend > 0) & (second_year_spend < first_year_spend)
    ).select(
        "customer_id",
        *[round_to_whole(name).alias(name) for name in yearly_spend],
        percent_change(second_year_spend, first_year_spend).alias("yoy_change_pct"),
    )
    return decimals_as_doubles(report.orderBy("yoy_change_pct", "customer_id").limit(k))


def _known_customer_totals(star: Star) -> DataFrame:
    totals = star.sales.groupBy("customer_id").agg(
        count("*").alias("orders"),
        count("total_amount").alias("billed_orders"),
        F.sum("total_amount").alias("spend"),
    )
    return totals.join(star.customers, "customer_id")
