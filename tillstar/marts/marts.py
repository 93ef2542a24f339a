"""The four data marts, each built from the raw star schema.

Dimensions are not deduplicated, so a line counts once for every combination of matching dimension rows. Only
the enriched mart produces this join fan-out. The aggregated marts weight each line by the duplicate counts
in each dimension instead, which gives the same results without multiplying rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    lit,
    lpad,
    trunc,
    year,
)

from tillstar.functions.dates import year_month
from tillstar.functions.numbers import double, ratio
from tillstar.functions.rules import gross_line_amount
from tillstar.marts.staging import build_mart_inputs
from tillstar.operators.joins import outer_join_aggregates
from tillstar.operators.rollups import count_distinct_items
from tillstar.star import CUSTOMERS, DIMENSIONS, ORDERS, PRODUCTS, Star

CUSTOMER_ATTRIBUTES = ("city", "tier", "tier_rank", "age_group")
PRODUCT_ATTRIBUTES = ("category", "sub_category")
ORDER_ATTRIBUTES = (
    "channel",
    "status",
    "discount_pct",
    "discount_tier",
    "is_cancelled",
    "is_returned",
)


def sales_enriched(raw: Star) -> DataFrame:
    """Join valid lines to all dimensions. Net revenue is 0 if cancelled and null without an order header."""
    lines = build_mart_inputs(raw).joined(ORDERS, PRODUCTS, CUSTOMERS)
    return lines.select(
        "order_id",
        "order_date",
        *_month_columns("order_date"),
        "customer_id",
        *CUSTOMER_ATTRIBUTES,
        "product_id",
        *PRODUCT_ATTRIBUTES,
        *ORDER_ATTRIBUTES,
        "qty",
        "unit_price",
        "total_amount",
        "is_valid",
        double(F.expr("total_amount * (1 - is_cancelled)")).alias("net_revenue"),
        double(gross_line_amount()).alias("gross_revenue"),
        ratio("total_amount", "qty").alias("avg_unit_revenue"),
    )


def monthly_revenue(raw: Star) -> DataFrame:
    """Aggregate orders, customers, net revenue, average order value and units by month. Null dates form one row.

    Lines are pre-aggregated by month and customer, then joined only to customers that have duplicate rows.
    """
    star = with_duplicate_counts(build_mart_inputs(raw))
    month = trunc("order_date", "month").alias("first_day")
    sum_exprs = {
        "net": "net_amount",
        "billed": "total_amount * weight",
        "lines": "weight",
        "units": "qty * weight",
    }
    by_customer = _with_weights(
        star.joined(ORDERS, PRODUCTS), copies("product")
    ).groupBy(month, "customer_id")
    by_customer = by_customer.agg(
        *[F.sum(F.expr(expr)).alias(name) for name, expr in sum_exprs.items()]
    )
    by_month = by_customer.join(
        star.customers.filter("customer_copies > 1"), "customer_id", "left"
    ).groupBy("first_day")
    totals = [F.sum(col(name) * copies("customer")).alias(name) for name in sum_exprs]
    order_counts = star.sales.groupBy(month).agg(
        count_distinct("order_id").alias("total_orders")
    )
    report = outer_join_aggregates(
        [by_month.agg(count("*").alias("unique_customers"), *totals), order_counts],
        ["first_day"],
    )
    return report.select(
        *_month_columns("first_day"),
        "total_orders",
        "unique_customers",
        double("net").alias("total_revenue"),
        ratio("billed", "lines").alias("avg_order_value"),
        col("units").alias("units_sold"),
    ).orderBy("year_month")


def product_performance(raw: Star) -> DataFrame:
    """Aggregate orders, units, net revenue, average order value and buyers by sub-category, highest revenue first."""
    star = with_duplicate_counts(
        build_mart_inputs(raw), product_labels=PRODUCT_ATTRIBUTES
    )
    lines = _with_weights(
        star.joined(PRODUCTS, ORDERS, CUSTOMERS), copies("customer") * copies("product")
    )
    product_metrics = lines.groupBy(*PRODUCT_ATTRIBUTES).agg(
        count_distinct("order_id").alias("total_orders"),
        _units().alias("total_units"),
        _net_revenue().alias("total_revenue"),
        _mean_amount().alias("avg_order_value"),
        count_distinct("customer_id").alias("unique_buyers"),
    )
    return product_metrics.orderBy(desc("total_revenue"))


def customer_segments(raw: Star) -> DataFrame:
    """Return lifetime metrics per customer, with one row for each distinct set of the customer's attributes."""
    star = with_duplicate_counts(
        build_mart_inputs(raw), customer_labels=CUSTOMER_ATTRIBUTES
    )
    lines = _with_weights(star.joined(ORDERS, PRODUCTS), copies("product"))
    by_customer = star.mark_lone_orders(lines).groupBy("customer_id")
    by_customer = by_customer.agg(
        count_distinct_items().alias("total_orders"),
        F.sum("net_amount").alias("net_amount"),
        _mean_amount().alias("avg_order_value"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )
    return by_customer.join(star.customers, "customer_id", "left").select(
        "customer_id",
        *CUSTOMER_ATTRIBUTES,
        "total_orders",
        double(col("net_amount") * copies("customer")).alias("lifetime_value"),
        "avg_order_value",
        "first_order",
        "last_order",
        datediff("last_order", "first_order").alias("tenure_days"),
    )


def with_duplicate_counts(
    staged: Star,
    customer_labels: Sequence[str] = (),
    product_labels: Sequence[str] = (),
    header_figures: Sequence[Column] = (),
) -> Star:
    """Group each staged dimension by its key and the requested attributes, and count the rows in each group."""

    def make_row_counter(entity: str, attributes: Sequence[str]):
        return lambda df: df.groupBy(f"{entity}_id", *attributes).agg(
            count("*").alias(f"{entity}_copies")
        )

    return staged.gathered(ORDERS).derive(
        DIMENSIONS,
        dim_customers=make_row_counter("customer", customer_labels),
        dim_products=make_row_counter("product", product_labels),
        dim_orders=lambda orders: orders.groupBy("order_id").agg(
            *header_counts(), *header_figures
        ),
    )


def header_counts() -> list[Column]:
    """Return aggregate expressions for the total and non-cancelled counts of staged order headers."""
    return [
        count("*").alias("order_copies"),
        count_if(col("is_cancelled") == 0).alias("live_copies"),
    ]


def copies(entity: str) -> Column:
    """Return the fan-out factor of a left join to the entity's dimension, which is 1 for an unmatched line."""
    return coalesce(f"{entity}_copies", lit(1))


def _with_weights(lines: DataFrame, base_weight: Column) -> DataFrame:
    return lines.withColumns(
        {
            "weight": base_weight * copies("order"),
            "net_amount": col("total_amount") * (base_weight * col("live_copies")),
        }
    )


def _net_revenue() -> Column:
    return double(F.sum("net_amount"))


def _mean_amount() -> Column:
    return ratio(F.sum(F.expr("total_amount * weight")), F.sum("weight"))


def _units() -> Column:
    return F.sum(F.expr("qty * weight"))


def _month_columns(date_col: str) -> list[Column]:
    return [
        lpad(year(date_col).cast("string"), 4, "0").alias("year"),
        lpad(F.month(date_col).cast("string"), 2, "0").alias("month"),
        year_month(date_col).alias("year_month"),
    ]
