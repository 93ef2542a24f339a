"""Entry points that train and apply each model on a directory of Parquet exports."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.cleaning.tables import read_clean_star, filter_valid_sales
from tillstar.models import (
    bundles,
    clusters,
    discount_response,
    forecast,
    lapse,
    order_loss,
    recommendations,
)
from tillstar.operators.dedup import first_per_key
from tillstar.star import ORDERS, PRODUCTS


def frequent_subcategory_sets(spark: SparkSession, source: str) -> DataFrame:
    """Find sets of sub-categories bought by at least 2% of buyers."""
    return bundles.frequent_bundles(_load_examples(spark, source, PRODUCTS))


def customer_value_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster customers into five segments, numbered by ascending mean spend."""
    return clusters.value_clusters(_load_examples(spark, source))


def discount_response_model(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the effect of discounts on units sold in each category."""
    return discount_response.fit_discount_response(
        _load_examples(spark, source, ORDERS, PRODUCTS)
    )


def customer_lapse_model(spark: SparkSession, source: str) -> DataFrame:
    """Predict, as of mid-year, each customer's probability of making no further purchase that year."""
    return lapse.predict_lapse(_load_examples(spark, source))


def order_loss_model(spark: SparkSession, source: str) -> DataFrame:
    """Predict the probability that each of the current year's orders is cancelled or returned."""
    return order_loss.predict_order_loss(
        _load_examples(spark, source, ORDERS, PRODUCTS)
    )


def category_revenue_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Compare forecast and actual category revenue for the last quarter of the current year."""
    return forecast.forecast_category_revenue(_load_examples(spark, source, PRODUCTS))


def cross_sell_recommendations(spark: SparkSession, source: str) -> DataFrame:
    """Recommend five products for each customer as of mid-year."""
    return recommendations.recommend_products(_load_examples(spark, source))


def _load_examples(spark: SparkSession, source: str, *dimensions: str) -> DataFrame:
    """Load valid sales joined to ``dimensions``, keeping only each order's first header to avoid join fan-out."""
    star = filter_valid_sales(read_clean_star(spark, source))
    return star.derive(
        [ORDERS], dim_orders=lambda orders: first_per_key(orders, ["order_id"])
    ).joined(*dimensions)
