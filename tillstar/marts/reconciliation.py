"""Reconciliation reports that explain discrepancies between different definitions of the same metric."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, min_by, when

from tillstar.bi.model import build_model
from tillstar.cleaning.tables import first_lines
from tillstar.functions import rules
from tillstar.functions.dates import year_month
from tillstar.functions.numbers import double, or_zero
from tillstar.marts.marts import copies, with_duplicate_counts
from tillstar.marts.staging import stage_orders
from tillstar.operators.joins import union_by_name
from tillstar.star import CUSTOMERS, ORDERS, PRODUCTS, SALES, Star

REVENUE_DEFINITIONS = ("query_revenue", "kpi_revenue", "mart_revenue", "bi_revenue")


def with_expected_amount(raw: Star) -> DataFrame:
    """Return every sales line with its order discount and the resulting ``expected_amount``, rounded to 2 decimals."""
    lines = build_model(raw).joined(ORDERS)
    return lines.withColumn(
        "expected_amount", F.round(rules.discounted_amount("discount_pct"), 2)
    )


def price_reconciliation(raw: Star) -> DataFrame:
    """Compare the billed and expected amount of every line. ``verdict`` is "unknown" if either is null."""
    lines = with_expected_amount(raw).withColumn(
        "difference", expr("total_amount - expected_amount")
    )
    difference = col("difference")
    return lines.select(
        "line_no",
        "order_id",
        "discount_pct",
        "total_amount",
        double("expected_amount").alias("expected_amount"),
        double(difference).alias("difference"),
        when(difference == 0, "match")
        .when(difference != 0, "mismatch")
        .otherwise("unknown")
        .alias("verdict"),
    )


def revenue_reconciliation(raw: Star) -> DataFrame:
    """Compute monthly revenue under each of the four definitions in use.

    The analyses sum every order's first line. The KPIs sum the valid first lines, once per order header. The
    marts sum all valid lines, once per combination of dimension rows, net of cancellations. The BI model
    reprices every line, ignoring the billed amount.
    """
    first_discount = min_by("discount_pct", "line_no").alias("discount_pct")
    star = with_duplicate_counts(
        raw.derive(dim_orders=stage_orders), header_figures=[first_discount]
    )
    amount = col("total_amount")

    deduplicated_sales = star.derive([SALES], fact_sales=first_lines).joined(ORDERS)
    order_revenue = deduplicated_sales.select(
        "order_date",
        amount.alias("query_revenue"),
        when(rules.is_valid(), amount * copies("order")).alias("kpi_revenue"),
    )
    net_weight = copies("customer") * copies("product") * col("live_copies")
    line_revenue = star.joined(ORDERS, PRODUCTS, CUSTOMERS).select(
        "order_date",
        when(rules.has_required_ids() & rules.is_valid(), amount * net_weight).alias(
            "mart_revenue"
        ),
        rules.discounted_amount(or_zero("discount_pct")).alias("bi_revenue"),
    )
    by_month = union_by_name([order_revenue, line_revenue]).groupBy(
        year_month("order_date").alias("year_month")
    )
    return by_month.agg(
        *[double(or_zero(F.sum(name))).alias(name) for name in REVENUE_DEFINITIONS]
    )
