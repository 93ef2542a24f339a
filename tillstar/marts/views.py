"""Staging and mart layers as temporary views that ``spark.sql`` can query by name."""

from pyspark.sql import DataFrame

from tillstar.marts import marts, staging
from tillstar.star import TABLES, Star


def register_views(raw: Star) -> dict[str, dict[str, DataFrame]]:
    """Create or replace all twelve temporary views in the star's session, and return them keyed by layer and name."""
    layers = {
        "raw": {f"raw_{name}": raw.table(name) for name in TABLES},
        "staging": {
            "stg_fact_sales": staging.stage_sales(raw.sales),
            "stg_dim_orders": staging.stage_orders(raw.orders),
            "stg_dim_customers": staging.stage_customers(raw.customers),
        },
        "mart": {
            "mart_sales_enriched": marts.sales_enriched(raw),
            "mart_monthly_revenue": marts.monthly_revenue(raw),
            "mart_product_performance": marts.product_performance(raw),
            "mart_customer_segments": marts.customer_segments(raw),
        },
    }
    for views in layers.values():
        for name, view in views.items():
            view.createOrReplaceTempView(name)
    return layers
