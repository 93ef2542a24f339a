"""Dashboard that combines all KPIs into one long-format report."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, desc, format_number, lit, when

from tillstar.concurrency import run_concurrently
from tillstar.functions.display import format_rupees, format_with_commas
from tillstar.kpis import customers, orders, products, revenue
from tillstar.operators.joins import union_by_name
from tillstar.periods import CURRENT_YEAR
from tillstar.sources.literals import create_literal_df
from tillstar.sources.scratch import settle

# The format of each metric, grouped by section and listed in display order.
METRIC_FORMATS = {
    "revenue": {
        "total_revenue": "money",
        "avg_order_value": "money",
        "revenue_per_customer": "money",
        "gross_revenue": "money",
        "net_revenue": "money",
        "discount_leakage": "money",
        "leakage_pct": "percent",
        "avg_monthly_revenue": "money",
    },
    "order": {
        "total_orders": "count",
        "cancellation_pct": "percent",
        "return_pct": "percent",
        "fulfillment_pct": "percent",
        "channel_orders": "count",
        "channel_revenue": "money",
        "channel_revenue_pct": "percent",
    },
    "customer": {
        "active_customers": "count",
        "new_customers": "count",
        "new_pct": "percent",
        "returning_customers": "count",
        "returning_pct": "percent",
        "customers": "count",
        "avg_ltv": "money",
        "median_ltv": "money",
        "p90_ltv": "money",
        "repeat_pct": "percent",
        "orders_per_customer": "number",
    },
    "product": {
        "category_revenue": "money",
        "category_revenue_pct": "percent",
        "units_per_order": "number",
        "top_sub_category_revenue": "money",
        "avg_order_value_at_discount": "money",
    },
}

INPUT_COLUMNS = (
    *("order_id", "customer_id", "order_year", "qty", "unit_price", "total_amount"),
    *("category", "sub_category", "channel", "status", "discount_pct"),
)

_PRODUCT_METRICS = {
    "category": "category_revenue",
    "top_sub_category": "top_sub_category_revenue",
    "discount": "avg_order_value_at_discount",
}


def kpi_dashboard(
    valid_sales: DataFrame,
    year: int = CURRENT_YEAR,
    prior_year: int = CURRENT_YEAR - 1,
    customer_years: DataFrame | None = None,
) -> DataFrame:
    """Return one row per metric, or per metric and ``label`` for breakdowns, with its value and display text.

    ``valid_sales`` must have the :data:`INPUT_COLUMNS` and is scanned once per KPI group, so materialize it first.
    Pass its materialized ``aggregate_by_customer_year`` as ``customer_years`` to use that for the headline and customer KPIs.
    """
    customer_years = valid_sales if customer_years is None else customer_years
    kpi_queries = [
        lambda: revenue.headline_kpis(customer_years, year, prior_year),
        lambda: _unpivot_metrics(revenue.discount_leakage(valid_sales, year)),
        lambda: _unpivot_metrics(
            orders.order_rates(valid_sales, year).drop("total_orders")
        ),
        lambda: _channel_metric_rows(orders.channel_mix(valid_sales, year)),
        lambda: _unpivot_metrics(
            customers.new_vs_returning(customer_years, year).drop("active_customers")
        ),
        lambda: _unpivot_metrics(customers.customer_lifetime(customer_years)),
        lambda: _product_metric_rows(settle(products.product_mix(valid_sales, year))),
    ]
    spark = valid_sales.sparkSession
    metrics_df = union_by_name(
        run_concurrently(spark, kpi_queries, lambda query: settle(query())).values()
    )

    entries = [
        (section, metric, kind)
        for section, metrics in METRIC_FORMATS.items()
        for metric, kind in metrics.items()
    ]
    layout_df = create_literal_df(
        spark,
        [(position, *entry) for position, entry in enumerate(entries, 1)],
        "position int, section string, metric string, kind string",
    )
    kind, value = col("kind"), col("value")
    display_text = (
        when(kind == "money", format_rupees(value.cast("decimal(38,12)")))
        .when(kind == "count", format_with_commas(value))
        .when(kind == "percent", concat(format_number(value, 1), lit("%")))
        .otherwise(format_number(value, 2))
    )
    report_df = metrics_df.join(layout_df, "metric").withColumn(
        "display", coalesce("display", display_text)
    )
    columns = [
        "position",
        "section",
        "metric",
        "label",
        "value",
        "prior_value",
        "yoy_pct",
        "display",
        "bar",
    ]
    return report_df.select(*columns).orderBy("position", desc("value"), "label")


def _unpivot_metrics(df: DataFrame, *id_columns: str) -> DataFrame:
    metric_columns = [name for name in df.columns if name not in id_columns]
    return df.unpivot(list(id_columns), metric_columns, "metric", "value")


def _channel_metric_rows(channels_df: DataFrame) -> DataFrame:
    return _unpivot_metrics(
        channels_df.toDF(
            "label", *[f"channel_{name}" for name in channels_df.columns[1:]]
        ),
        "label",
    )


def _product_metric_rows(mix_df: DataFrame) -> DataFrame:
    amounts_df = mix_df.replace(_PRODUCT_METRICS, subset=["section"]).selectExpr(
        "section AS metric", "label", "value"
    )
    shares_df = mix_df.filter("section = 'category'")
    return union_by_name(
        [
            amounts_df,
            shares_df.selectExpr(
                "'category_revenue_pct' AS metric", "label", "share_pct AS value", "bar"
            ),
        ]
    )
