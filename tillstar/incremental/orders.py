"""Apply the order change feed to the order dimension and restate previously reported revenue."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, desc, expr, lit, when

from tillstar.functions.dates import year_month
from tillstar.functions.numbers import decimals_as_doubles
from tillstar.functions.rules import CANCELLED, status_flags
from tillstar.functions.text import strip
from tillstar.operators.dedup import first_per_key
from tillstar.operators.joins import union_by_name
from tillstar.sources.keyed_table import Batch, KeyedTable
from tillstar.sources.schemas import ORDER_ATTRIBUTES, SCHEMAS
from tillstar.sources.scratch import settle


def latest_first() -> list[Column]:
    return [desc("changed_at"), desc("update_id")]


def initial_order_states(raw_orders: DataFrame) -> DataFrame:
    """Return each order's first exported header, conformed to the change feed schema."""
    deduped_df = first_per_key(raw_orders.filter("order_id IS NOT NULL"), ["order_id"])
    return deduped_df.select(
        "order_id", lit(False).alias("is_deleted"), *ORDER_ATTRIBUTES
    ).to(SCHEMAS["order_updates"])


def upsert_orders(
    raw_orders: DataFrame, batches: Mapping[Batch, DataFrame], path: str
) -> DataFrame:
    """Store the exported orders at ``path``, upsert each batch of changes, and return the current orders.

    The latest change takes precedence, and any change overrides an exported row, which has no timestamp. Deleted
    orders are kept as tombstones so that an older, late-arriving change cannot reinsert them.
    """
    precedence = {"changed_at": "highest", "update_id": "highest"}
    table = KeyedTable(
        raw_orders.sparkSession,
        path,
        ["order_id"],
        SCHEMAS["order_updates"],
        prefer=precedence,
    )
    table.upsert("export", initial_order_states(raw_orders))
    for batch_id, changes_df in batches.items():
        table.upsert(batch_id, changes_df)
    return current_orders(table)


def current_orders(table: KeyedTable) -> DataFrame:
    orders_df = (
        table.read()
        .filter("NOT is_deleted")
        .withColumns({"channel": strip("channel"), "status": strip("status")})
    )
    flags = status_flags("status")
    return orders_df.withColumns(flags).select(
        "order_id", *ORDER_ATTRIBUTES, *flags, "update_id", "changed_at"
    )


def restate_monthly_revenue(
    sales_df: DataFrame, raw_orders: DataFrame, updates_df: DataFrame, path: str
) -> DataFrame:
    """Store monthly net revenue as first reported, restate it for ``updates_df``, and return both figures.

    ``sales_df`` is the cleaned fact table, and ``updates_df`` is the full change feed to date. A sale contributes no
    revenue if its order is cancelled or has no header, and changes are attributed to the month of the sale. Only months
    that differ from the stored figures are written, so new sales are picked up and an identical rerun writes nothing.
    """
    sales_df = sales_df.filter("is_valid AND order_date IS NOT NULL")
    sales_df = sales_df.select(
        "order_id", year_month("order_date").alias("year_month"), "total_amount"
    )
    joined_df = sales_df.join(
        _flag_revenue_orders(initial_order_states(raw_orders), "earned"),
        "order_id",
        "left",
    )
    joined_df = joined_df.join(
        _flag_revenue_orders(
            first_per_key(updates_df, ["order_id"], latest_first()), "earns"
        ),
        "order_id",
        "left",
    )
    amount_before = when(col("earned"), col("total_amount")).otherwise(0)
    amount_after = when(coalesce("earns", "earned"), col("total_amount")).otherwise(0)
    monthly_df = joined_df.groupBy("year_month").agg(
        F.sum(amount_before).alias("revenue_before"),
        F.sum(amount_after).alias("revenue_after"),
        count_if(amount_after != amount_before).alias("changed_orders"),
    )
    monthly_df = settle(monthly_df)
    table = KeyedTable(sales_df.sparkSession, path, ["year_month"], monthly_df.schema)

    def read_stored() -> DataFrame:
        return table.read().filter("revenue_before IS NOT NULL")

    def upsert_if_nonempty(batch_prefix: str, changed_df: DataFrame) -> None:
        if not (changed_df := settle(changed_df)).isEmpty():
            table.upsert(f"{batch_prefix}_{table.batch_count}", changed_df)

    new_baselines_df = monthly_df.join(
        read_stored(), ["year_month", "revenue_before"], "left_anti"
    )
    baseline_columns = {
        "revenue_after": col("revenue_before"),
        "changed_orders": lit(0),
    }
    # A month with no remaining valid sales is kept as a tombstone: its key with null metrics.
    tombstones_df = (
        read_stored().join(monthly_df, "year_month", "left_anti").select("year_month")
    )
    upsert_if_nonempty(
        "first_report",
        union_by_name([new_baselines_df.withColumns(baseline_columns), tombstones_df]),
    )
    upsert_if_nonempty(
        "restatement", monthly_df.join(read_stored(), monthly_df.columns, "left_anti")
    )

    report_df = read_stored().withColumn(
        "adjustment", expr("revenue_after - revenue_before")
    )
    columns = [
        "year_month",
        "revenue_before",
        "revenue_after",
        "adjustment",
        "changed_orders",
    ]
    return decimals_as_doubles(report_df.select(*columns))


def _flag_revenue_orders(states_df: DataFrame, flag_name: str) -> DataFrame:
    return states_df.select(
        "order_id",
        (~col("is_deleted") & ~strip("status").eqNullSafe(CANCELLED)).alias(flag_name),
    )
