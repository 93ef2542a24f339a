"""Slowly changing dimension (SCD Type 2) history of each customer's city and loyalty tier."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    floor,
    isnull,
    lit,
    struct,
    unix_seconds,
    when,
    year,
)

from tillstar.cleaning.tables import clean_customers
from tillstar.functions.dates import ceil_to_utc_date
from tillstar.functions.numbers import double
from tillstar.functions.text import normalize_label
from tillstar.incremental.orders import latest_first
from tillstar.operators.dedup import first_per_key
from tillstar.operators.joins import union_by_name
from tillstar.operators.sequences import as_of_join, with_lag_lead
from tillstar.operators.skew import hot_keys, null_safe_isin
from tillstar.sources.keyed_table import Batch, KeyedTable
from tillstar.sources.schemas import INSTANT, INT, LONG, TEXT, build_schema
from tillstar.star import Star

_HISTORY_SCHEMA = build_schema(
    customer_id=TEXT,
    valid_from=INSTANT,
    update_id=LONG,
    city=TEXT,
    tier=TEXT,
    version_no=INT,
    valid_to=INSTANT,
)
_SECONDS_PER_BUCKET = 3600


def build_tier_history(
    raw_customers: DataFrame, batches: Mapping[Batch, DataFrame], path: str
) -> DataFrame:
    """Store the exported customers at ``path``, upsert each batch of changes, and return the version history.

    The table keeps every state, including no-op updates, because a late-arriving earlier change can
    turn one into a version. Versions are recomputed only for the customers in each batch.
    """
    table = KeyedTable(
        raw_customers.sparkSession, path, ["customer_id", "valid_from"], _HISTORY_SCHEMA
    )
    snapshot_df = clean_customers(raw_customers.filter("customer_id IS NOT NULL"))
    table.upsert("export", snapshot_df.withColumn("version_no", lit(1)))
    for batch_id, changes_df in batches.items():
        if not table.has_batch(batch_id):
            table.upsert(batch_id, _recompute_versions(table, changes_df))
    return tier_versions(table)


def tier_versions(table: KeyedTable) -> DataFrame:
    """Return one row per version. ``valid_from`` is null for the initial snapshot, and ``valid_to`` is exclusive."""
    versions_df = table.read().filter("version_no IS NOT NULL")
    columns = ["customer_id", "version_no", "city", "tier", "valid_from", "valid_to"]
    return versions_df.select(*columns, isnull("valid_to").alias("is_current"))


def _recompute_versions(table: KeyedTable, changes_df: DataFrame) -> DataFrame:
    incoming_df = changes_df.select(
        "customer_id",
        col("changed_at").alias("valid_from"),
        "update_id",
        normalize_label("city").alias("city"),
        normalize_label("tier").alias("tier"),
    )
    states_df = union_by_name(
        [
            table.rows_matching(changes_df, ["customer_id"]).select(
                *incoming_df.columns
            ),
            incoming_df,
        ]
    )
    time_bucket = None
    if skewed_ids := hot_keys(states_df, "customer_id"):
        time_bucket = when(
            null_safe_isin("customer_id", skewed_ids),
            floor(unix_seconds("valid_from") / _SECONDS_PER_BUCKET),
        )

    states_df = first_per_key(states_df, table.key, [desc("update_id")]).withColumn(
        "state", struct("city", "tier")
    )
    states_df = with_lag_lead(
        states_df, ["customer_id"], "valid_from", "state", time_bucket
    )
    states_df = states_df.select(
        *incoming_df.columns,
        (~col("state").eqNullSafe(col("previous"))).alias("is_version"),
    )
    states_df = with_lag_lead(
        states_df,
        ["customer_id", "is_version"],
        "valid_from",
        "valid_from",
        time_bucket,
    )
    is_version = col("is_version")
    return states_df.withColumns(
        {
            "version_no": when(is_version, col("position")),
            "valid_to": when(is_version, col("following")),
        }
    )


def revenue_by_tier_at_sale(star: Star, updates_df: DataFrame) -> DataFrame:
    """Aggregate valid sales by year and by the customer's tier as of 00:00 UTC on the order date."""
    daily_df = star.sales.filter("is_valid AND order_date IS NOT NULL").groupBy(
        "customer_id", "order_date"
    )
    daily_df = daily_df.agg(
        count("*").alias("orders"), F.sum("total_amount").alias("revenue")
    )
    changes_df = updates_df.withColumn("order_date", ceil_to_utc_date("changed_at"))
    changes_df = first_per_key(
        changes_df, ["customer_id", "order_date"], latest_first()
    )
    tiers_df = union_by_name(
        [
            changes_df.select(
                "customer_id", "order_date", normalize_label("tier").alias("tier")
            ),
            star.customers.select("customer_id", "tier"),
        ]
    )
    joined_df = as_of_join(daily_df, tiers_df, "customer_id", "order_date")
    grouped = joined_df.groupBy(year("order_date").alias("order_year"), "tier")
    return grouped.agg(
        F.sum("orders").alias("orders"),
        count_distinct("customer_id").alias("customers"),
        double(F.sum("revenue")).alias("revenue"),
    )
