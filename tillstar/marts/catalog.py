"""Staging and mart layers as persistent catalog views that later sessions can query by name.

A catalog stores views as SQL text, so these duplicate :mod:`tillstar.marts.staging` and :mod:`tillstar.marts.marts`.
The views are not materialized, so they reflect every reload of the raw tables. The size of the fact table at
publish time only determines their partition count.

Orders and customers grow with sales but compress so well that Spark underestimates their size, so join hints
prevent broadcasting them. Products are joined after the last shuffle to avoid shuffling their attributes.
"""

from pyspark.sql import SparkSession

from tillstar.functions.rules import (
    CANCELLED,
    DISCOUNT_BANDS,
    NO_DISCOUNT,
    RETURNED,
    TIERS,
)
from tillstar.operators.skew import task_count
from tillstar.sources.files import qualify_path
from tillstar.sources.schemas import SCHEMAS
from tillstar.star import CUSTOMERS, ORDERS, PRODUCTS, SALES

SOURCE_TABLES = (SALES, CUSTOMERS, PRODUCTS, ORDERS)

_TIER_RANK_CASES = " ".join(
    f"WHEN '{tier}' THEN {rank}" for rank, tier in enumerate(TIERS, 1)
)
_DISCOUNT_TIER_CASES = " ".join(
    (
        f"ELSE '{label}'"
        if upper_bound is None
        else f"WHEN discount_pct <= {upper_bound} THEN '{label}'"
    )
    for label, upper_bound in DISCOUNT_BANDS.items()
)
_WEIGHT_SQL = "(copies * coalesce(headers, 1))"
_MEAN_AMOUNT_SQL = f"double(sum(total_amount * {_WEIGHT_SQL})) / sum({_WEIGHT_SQL})"
_NET_AMOUNT_SQL = "sum(total_amount * (copies * live_headers))"

_VALID_LINES_SQL = (
    "(SELECT * FROM {namespace}.stg_fact_sales WHERE total_amount > 0 AND qty > 0)"
)
_ORDER_COUNTS_SQL = """(
    SELECT {by_order} order_id, count(*) AS headers, count_if(is_cancelled = 0) AS live_headers
    FROM {namespace}.stg_dim_orders GROUP BY order_id
) AS orders"""


def _product_counts_sql(*attributes: str) -> str:
    columns = ", ".join(["product_id", *attributes])
    return f"(SELECT {columns}, count(*) AS product_copies FROM {{namespace}}.raw_dim_products GROUP BY {columns})"


def _month_columns_sql(date_col: str) -> str:
    return f"""
        lpad(year({date_col}), 4, '0') AS year, lpad(month({date_col}), 2, '0') AS month,
        year({date_col}) * 100 + month({date_col}) AS year_month
    """


def _totals_by_sql(group_expr: str, *product_attributes: str) -> str:
    """Build SQL for metrics grouped by ``group_expr``, weighting lines by their order and product duplicate counts.

    The last shuffle is by order, so orders are counted within each partition. Buyers are counted separately, by ID
    only. Customers are joined without pre-aggregation, because only then can AQE split a skewed customer key.
    """
    products_sql = _product_counts_sql(*product_attributes)
    return f"""(
        SELECT cell, count(DISTINCT order_id) AS total_orders, double({_NET_AMOUNT_SQL}) AS total_revenue,
               {_MEAN_AMOUNT_SQL} AS avg_order_value, sum(qty * {_WEIGHT_SQL}) AS units
        FROM (
            SELECT /*+ MERGE(customers, orders) */ *, {group_expr} AS cell, coalesce(product_copies, 1) AS copies
            FROM {_VALID_LINES_SQL}
            LEFT JOIN {{namespace}}.stg_dim_customers AS customers USING (customer_id)
            LEFT JOIN {_ORDER_COUNTS_SQL} USING (order_id)
            LEFT JOIN {products_sql} USING (product_id)
        )
        GROUP BY cell
    ) JOIN (
        SELECT {group_expr} AS visited, count(DISTINCT customer_id) AS buyers
        FROM {_VALID_LINES_SQL} LEFT JOIN {products_sql} USING (product_id)
        GROUP BY visited
    ) ON cell <=> visited"""


VIEWS = {
    "stg_fact_sales": """
        SELECT line_no, order_id, customer_id, product_id, order_date, qty, unit_price, total_amount,
               int((total_amount > 0 AND qty > 0) IS TRUE) AS is_valid
        FROM {namespace}.raw_fact_sales
        WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
    """,
    "stg_dim_orders": f"""
        SELECT line_no, order_id, trim(channel) AS channel, trim(status) AS status, discount_pct,
               int(trim(raw.status) <=> '{CANCELLED}') AS is_cancelled,
               int(trim(raw.status) <=> '{RETURNED}') AS is_returned,
               CASE WHEN discount_pct = 0 THEN '{NO_DISCOUNT}' {_DISCOUNT_TIER_CASES} END AS discount_tier
        FROM {{namespace}}.raw_dim_orders AS raw
    """,
    "stg_dim_customers": f"""
        SELECT line_no, customer_id, trim(city) AS city, trim(tier) AS tier, trim(age_group) AS age_group,
               CASE raw.tier {_TIER_RANK_CASES} ELSE 0 END AS tier_rank
        FROM {{namespace}}.raw_dim_customers AS raw
    """,
    "mart_sales_enriched": f"""
        SELECT /*+ MERGE(customers, orders) */ order_id, order_date, {_month_columns_sql("order_date")},
               customer_id, city, tier, tier_rank, age_group, product_id, category, sub_category,
               channel, status, discount_pct, discount_tier, is_cancelled, is_returned,
               qty, unit_price, total_amount, is_valid, double(total_amount * (1 - is_cancelled)) AS net_revenue,
               double(qty * unit_price) AS gross_revenue, double(total_amount) / qty AS avg_unit_revenue
        FROM {_VALID_LINES_SQL}
        LEFT JOIN {{namespace}}.stg_dim_customers AS customers USING (customer_id)
        LEFT JOIN {{namespace}}.stg_dim_orders AS orders USING (order_id)
        LEFT JOIN {{namespace}}.raw_dim_products USING (product_id)
    """,
    "mart_monthly_revenue": f"""
        SELECT {_month_columns_sql("cell")}, total_orders, buyers AS unique_customers, total_revenue, avg_order_value,
               units AS units_sold
        FROM {_totals_by_sql("trunc(order_date, 'month')")}
    """,
    "mart_product_performance": f"""
        SELECT cell.category, cell.sub_category, total_orders, units AS total_units, total_revenue, avg_order_value,
               buyers AS unique_buyers
        FROM {_totals_by_sql("struct(category, sub_category)", "category", "sub_category")}
    """,
    "mart_customer_segments": f"""
        SELECT /*+ MERGE(customers) */ customer_id, city, tier, tier_rank, age_group, total_orders,
               double(net_amount * coalesce(customer_copies, 1)) AS lifetime_value, avg_order_value,
               first_order, last_order, datediff(last_order, first_order) AS tenure_days
        FROM (
            SELECT customer_id, count(DISTINCT order_id) AS total_orders, {_NET_AMOUNT_SQL} AS net_amount,
                   {_MEAN_AMOUNT_SQL} AS avg_order_value, min(order_date) AS first_order, max(order_date) AS last_order
            FROM (
                SELECT /*+ MERGE(orders) */ *, coalesce(product_copies, 1) AS copies
                FROM {_VALID_LINES_SQL}
                LEFT JOIN {_ORDER_COUNTS_SQL} USING (order_id)
                LEFT JOIN {_product_counts_sql()} USING (product_id)
            )
            GROUP BY customer_id
        ) LEFT JOIN (
            SELECT customer_id, city, tier, tier_rank, age_group, count(*) AS customer_copies
            FROM {{namespace}}.stg_dim_customers
            GROUP BY customer_id, city, tier, tier_rank, age_group
        ) AS customers USING (customer_id)
    """,
}


def publish_views(spark: SparkSession, landing_path: str, namespace: str) -> None:
    """Register the raw tables in ``landing_path``, and the :data:`VIEWS` over them, in a catalog namespace."""
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {_location_literal(spark, landing_path)}"
    )
    for name in SOURCE_TABLES:
        table = f"{namespace}.raw_{name}"
        location = _location_literal(spark, f"{landing_path}/raw_{name}")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({SCHEMAS[name].toDDL()}) USING parquet LOCATION {location}"
        )
        spark.sql(f"ALTER TABLE {table} SET LOCATION {location}")
        spark.catalog.refreshTable(table)
    num_partitions = task_count(spark.table(f"{namespace}.raw_{SALES}"))
    repartition_hint = (
        f"/*+ REPARTITION({num_partitions}, order_id) */" if num_partitions else ""
    )
    for name, definition in VIEWS.items():
        query = definition.format(namespace=namespace, by_order=repartition_hint)
        spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{name} AS {query}")


def _location_literal(spark: SparkSession, path: str) -> str:
    """Return the absolute path as a SQL literal. The catalog would resolve a relative one against its own directory."""
    return (
        "'" + qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'") + "'"
    )
