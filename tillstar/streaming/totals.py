"""Running totals of the valid sales lines, using the staging layer's rules.

Each micro-batch is aggregated to partial totals, which are then merged with the stored rows for the same keys.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, datediff
from pyspark.sql.types import DecimalType

from tillstar.functions.dates import year_month
from tillstar.functions.numbers import decimals_as_doubles
from tillstar.marts.marts import copies, header_counts
from tillstar.marts.staging import stage_orders, valid_lines
from tillstar.operators.joins import union_by_name, filter_by_keys
from tillstar.sources.keyed_table import KeyedTable
from tillstar.sources.schemas import DAY, INT, LONG, TEXT, build_schema
from tillstar.sources.scratch import materialize, materialized, settle
from tillstar.streaming.feeds import (
    get_rocksdb_state_conf,
    run_stream,
    get_state_partitions_conf,
)

Aggregates = Mapping[str, Callable[[str], Column]]

_TOTAL_TYPE = DecimalType(38, 2)
_MONTHLY_REVENUE_SCHEMA = build_schema(
    year_month=INT,
    channel=TEXT,
    line_count=LONG,
    units_sold=LONG,
    net_revenue=_TOTAL_TYPE,
)
_CUSTOMER_TOTALS_SCHEMA = build_schema(
    customer_id=TEXT,
    total_orders=LONG,
    spend=_TOTAL_TYPE,
    first_order=DAY,
    last_order=DAY,
)


def stream_monthly_revenue(
    feed: DataFrame, raw_orders: DataFrame, target: str, every: str | None = None
) -> DataFrame:
    """Maintain line count, units sold and net revenue per sale month and channel in ``target/table``.

    ``raw_orders`` is static and as large as the fact table. It is aggregated once, before the stream starts, and
    stored sorted by order ID. Each batch scans only its own order ID range, and a small batch shuffles none of it.
    """
    table = KeyedTable(
        feed.sparkSession,
        f"{target}/table",
        ["year_month", "channel"],
        _MONTHLY_REVENUE_SCHEMA,
    )
    headers = materialize(count_order_headers(raw_orders).sort("order_id", "channel"))

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        per_order = batch_df.groupBy("order_id", "year_month").agg(
            count("*").alias("lines"),
            F.sum("qty").alias("units"),
            F.sum("total_amount").alias("amount"),
        )
        with materialized(per_order) as order_totals:
            monthly_totals = settle(compute_monthly_totals(order_totals, headers))
        table.upsert(
            batch_id,
            _merge_with_stored_totals(
                table,
                monthly_totals,
                dict.fromkeys(_MONTHLY_REVENUE_SCHEMA.names[2:], F.sum),
            ),
        )

    lines = valid_lines(feed).select(
        "order_id", year_month("order_date").alias("year_month"), "qty", "total_amount"
    )
    run_stream(lines, target, on_batch, every)
    return decimals_as_doubles(table.read())


def count_order_headers(raw_orders: DataFrame) -> DataFrame:
    """Count headers per order and channel. Map-side aggregation keeps duplicates from piling up in one task."""
    return (
        stage_orders(raw_orders)
        .filter("order_id IS NOT NULL")
        .groupBy("order_id", "channel")
        .agg(*header_counts())
    )


def compute_monthly_totals(order_totals: DataFrame, headers: DataFrame) -> DataFrame:
    """Aggregate a batch's materialized per-order totals into increments per month and channel."""
    min_id, max_id = order_totals.agg(F.min("order_id"), F.max("order_id")).first()
    batch_headers = filter_by_keys(
        headers.filter(col("order_id").between(min_id, max_id)),
        order_totals,
        ["order_id"],
    )
    grouped = order_totals.join(batch_headers, "order_id", "left").groupBy(
        "year_month", "channel"
    )
    return grouped.agg(
        F.sum(col("lines") * copies("order")).alias("line_count"),
        F.sum(col("units") * copies("order")).alias("units_sold"),
        F.sum(col("amount") * col("live_copies")).alias("net_revenue"),
    )


def keep_customer_lifetime(
    feed: DataFrame,
    target: str,
    every: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Maintain each customer's distinct order count, spend and first and last order dates in ``target/table``.

    An order's lines can arrive months apart. The on-disk state store, with ``partitions`` partitions, tracks the
    batch in which each customer's order was first seen. A batch accesses only the state for its own orders.
    """
    spark = feed.sparkSession
    table = KeyedTable(
        spark, f"{target}/table", ["customer_id"], _CUSTOMER_TOTALS_SCHEMA
    )
    aggregates = {
        "total_orders": F.sum,
        "spend": F.sum,
        "first_order": F.min,
        "last_order": F.max,
    }

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materializing evaluates the batch even if the table has already committed it, which advances the state store.
        with materialized(
            _aggregate_by_key(batch_df, table.key, aggregates)
        ) as customer_totals:
            table.upsert(
                batch_id, _merge_with_stored_totals(table, customer_totals, aggregates)
            )

    lines = valid_lines(feed).withColumn("seen_at", current_timestamp())
    is_new = F.min("seen_at") == F.max("seen_at")
    orders = lines.groupBy("customer_id", "order_id").agg(
        is_new.cast("bigint").alias("total_orders")
    )
    sales = lines.selectExpr(
        "customer_id",
        "total_amount spend",
        "order_date first_order",
        "order_date last_order",
    )
    conf = get_rocksdb_state_conf(spark) | get_state_partitions_conf(partitions)
    run_stream(
        union_by_name([orders.drop("order_id"), sales]),
        target,
        on_batch,
        every,
        "update",
        conf,
    )
    return decimals_as_doubles(table.read()).withColumn(
        "tenure_days", datediff("last_order", "first_order")
    )


def _merge_with_stored_totals(
    table: KeyedTable, partial_totals: DataFrame, aggregates: Aggregates
) -> DataFrame:
    """Merge ``partial_totals`` with the stored totals for the same keys, using each column's aggregate function."""
    return _aggregate_by_key(
        union_by_name([table.rows_matching(partial_totals), partial_totals]),
        table.key,
        aggregates,
    )


def _aggregate_by_key(
    df: DataFrame, key: Sequence[str], aggregates: Aggregates
) -> DataFrame:
    return df.groupBy(*key).agg(
        *[aggregate(name).alias(name) for name, aggregate in aggregates.items()]
    )
