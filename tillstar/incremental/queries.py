"""Incremental jobs over the exports and change feeds in a directory of Parquet tables.

Each job stores its table at ``target``, defaulting to a scratch directory that lasts for the application's lifetime.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillstar.cleaning.tables import clean_sales, read_clean_star
from tillstar.incremental import customers, orders, sales
from tillstar.incremental.batches import split_by_cutoffs, split_by_update_id
from tillstar.periods import CURRENT_YEAR
from tillstar.sources.parquet import read_export, read_raw_star
from tillstar.sources.scratch import create_scratch_dir

# Three batches: the historical backfill, rows received in November, and everything after.
ARRIVAL_CUTOFFS = (
    datetime(CURRENT_YEAR, 11, 1, tzinfo=UTC),
    datetime(CURRENT_YEAR, 12, 1, tzinfo=UTC),
)


def incremental_fact_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoffs: Sequence[datetime] = ARRIVAL_CUTOFFS,
) -> DataFrame:
    """Load the sales fact table in batches by arrival time and return per-batch load statistics."""
    table = sales.sales_table(spark, target or create_scratch_dir(spark, "sales"))
    return sales.load_sales_batches(
        table,
        split_by_cutoffs(read_raw_star(spark, source).sales, "received_at", cutoffs),
    )


def order_status_upsert(
    spark: SparkSession, source: str, target: str | None = None, batches: int = 3
) -> DataFrame:
    """Return the order dimension after applying all inserts, updates and deletes from its change feed."""
    update_batches = split_by_update_id(
        read_export(spark, source, "order_updates"), batches
    )
    return orders.upsert_orders(
        read_raw_star(spark, source).orders,
        update_batches,
        target or create_scratch_dir(spark, "orders"),
    )


def monthly_revenue_restatement(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return monthly net revenue before and after applying the order change feed."""
    raw_star = read_raw_star(spark, source)
    updates_df = read_export(spark, source, "order_updates")
    target = target or create_scratch_dir(spark, "revenue")
    return orders.restate_monthly_revenue(
        clean_sales(raw_star.sales), raw_star.orders, updates_df, target
    )


def customer_tier_history(
    spark: SparkSession, source: str, target: str | None = None, batches: int = 3
) -> DataFrame:
    """Return each customer's city and tier history, with the validity period of each version."""
    update_batches = split_by_update_id(
        read_export(spark, source, "customer_updates"), batches
    )
    target = target or create_scratch_dir(spark, "history")
    return customers.build_tier_history(
        read_raw_star(spark, source).customers, update_batches, target
    )


def revenue_by_tier_at_sale(spark: SparkSession, source: str) -> DataFrame:
    """Return yearly revenue by the customer's tier at the time of sale rather than at registration."""
    updates_df = read_export(spark, source, "customer_updates")
    return customers.revenue_by_tier_at_sale(read_clean_star(spark, source), updates_df)
