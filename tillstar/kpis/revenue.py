"""Revenue KPIs and year-on-year headline metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from tillstar.functions.display import format_rupees, format_with_commas
from tillstar.functions.numbers import double, or_zero, percent, percent_change, ratio
from tillstar.functions.rules import gross_line_amount
from tillstar.periods import CURRENT_YEAR

# Maps each headline metric to its (numerator, denominator) fields in the yearly totals.
HEADLINE_METRICS = {
    "total_revenue": ("amount", None),
    "avg_order_value": ("amount", "rows"),
    "revenue_per_customer": ("amount", "customers"),
    "total_orders": ("orders", None),
    "active_customers": ("customers", None),
}


def filter_by_year(sales_df: DataFrame, year: int) -> DataFrame:
    return sales_df.filter(col("order_year") == year)


def aggregate_by_customer_year(sales_df: DataFrame) -> DataFrame:
    """Aggregate sales by customer and year, the grain needed for the headline and customer KPIs.

    Order counts are additive only if each order has a single customer and date, as it does in the warehouse.
    """
    return sales_df.groupBy("customer_id", "order_year").agg(
        F.sum("total_amount").alias("total_amount"),
        count_sales_rows(sales_df).alias("_rows"),
        count_distinct_orders(sales_df).alias("_orders"),
    )


def count_sales_rows(sales_df: DataFrame) -> Column:
    """Return an aggregate counting sales rows, given sales or :func:`aggregate_by_customer_year` output."""
    return F.sum("_rows") if "_rows" in sales_df.columns else count("*")


def count_distinct_orders(sales_df: DataFrame) -> Column:
    """Return an aggregate counting distinct orders, given sales or :func:`aggregate_by_customer_year` output."""
    return (
        F.sum("_orders")
        if "_orders" in sales_df.columns
        else count_distinct("order_id")
    )


def headline_kpis(
    sales_df: DataFrame, year: int = CURRENT_YEAR, prior_year: int = CURRENT_YEAR - 1
) -> DataFrame:
    """Return one row per headline metric with both years' values, the percent change and the display text."""
    sales_by_year = sales_df.filter(col("order_year").isin(year, prior_year)).groupBy(
        "order_year"
    )
    totals = struct(
        F.sum("total_amount").alias("amount"),
        count_sales_rows(sales_df).alias("rows"),
        count_distinct_orders(sales_df).alias("orders"),
        count_distinct("customer_id").alias("customers"),
    )
    pivoted_df = sales_by_year.agg(totals.alias("totals")).agg(
        F.max(when(col("order_year") == year, col("totals"))).alias("now"),
        F.max(when(col("order_year") == prior_year, col("totals"))).alias("before"),
    )

    def get_total(period: str, field: str | None) -> Column:
        return (or_zero(f"{period}.{field}") if field else lit(1)).cast("decimal(28,2)")

    metric_structs = [
        struct(
            lit(metric).alias("metric"),
            lit(numerator == "amount").alias("is_money"),
            get_total("now", numerator).alias("top"),
            get_total("now", denominator).cast("bigint").alias("bottom"),
            get_total("before", numerator).alias("prior_top"),
            get_total("before", denominator).cast("bigint").alias("prior_bottom"),
        )
        for metric, (numerator, denominator) in HEADLINE_METRICS.items()
    ]
    # Cross-multiply to compare the two ratios without rounding either.
    yoy_change = percent_change(
        expr("top * prior_bottom"), expr("prior_top * bottom"), ties_to_even=True
    )
    display_text = when(
        col("is_money"), format_rupees(try_divide("top", "bottom"))
    ).otherwise(format_with_commas("top"))
    return pivoted_df.select(inline(array(*metric_structs))).select(
        "metric",
        ratio("top", "bottom").alias("value"),
        ratio("prior_top", "prior_bottom").alias("prior_value"),
        double(yoy_change).alias("yoy_pct"),
        display_text.alias("display"),
    )


def discount_leakage(sales_df: DataFrame, year: int = CURRENT_YEAR) -> DataFrame:
    """Return the year's gross (list price) and net revenue, their difference, and average monthly net revenue."""
    totals_df = filter_by_year(sales_df, year).agg(
        or_zero(F.sum(gross_line_amount())).alias("gross"),
        or_zero(F.sum("total_amount")).alias("net"),
    )
    leakage = col("gross") - col("net")
    return totals_df.select(
        double("gross").alias("gross_revenue"),
        double("net").alias("net_revenue"),
        double(leakage).alias("discount_leakage"),
        percent(leakage, "gross").alias("leakage_pct"),
        (double("net") / 12).alias("avg_monthly_revenue"),
    )
