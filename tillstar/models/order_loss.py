"""Prediction of order loss, meaning cancellation or return."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, log, lower, when

from tillstar.functions.numbers import or_zero
from tillstar.functions.rules import CANCELLED, DELIVERED, RETURNED
from tillstar.functions.text import strip
from tillstar.models.logistic import fit_logistic_regression
from tillstar.operators.joins import join_group_metrics
from tillstar.periods import CURRENT_YEAR
from tillstar.sources.scratch import materialize, settle

CATEGORICAL_FEATURES = ("channel", "category")
# Pseudo-count of orders used to smooth each categorical value's loss rate towards the overall rate.
_PRIOR_ORDERS = 30


def predict_order_loss(sales: DataFrame, year: int = CURRENT_YEAR) -> DataFrame:
    """Return the outcome and predicted loss probability of each closed order in ``year``, training on prior years.

    ``sales`` must have one row per order, with its header and category. The features are the target-encoded
    channel and category, the discount, the amount and the quantity.
    """
    status = strip("status")
    closed_orders = sales.filter(
        status.isin(DELIVERED, CANCELLED, RETURNED) & (col("order_year") <= year)
    )
    columns = [
        "order_id",
        "order_year",
        "discount_pct",
        "total_amount",
        "qty",
        *CATEGORICAL_FEATURES,
    ]
    orders = materialize(
        closed_orders.select(*columns, (status != DELIVERED).alias("lost"))
    )
    is_training = col("order_year") < year

    encoded_df = orders
    for column in CATEGORICAL_FEATURES:
        encoded_df = join_group_metrics(
            encoded_df,
            settle(_log_odds_effects(orders.filter(is_training), column)),
            [column],
        )
    discount = col("discount_pct")
    features = [
        *[or_zero(f"{column}_risk") for column in CATEGORICAL_FEATURES],
        when(discount.between(0, 100), discount).otherwise(0),
        log("total_amount"),
        log("qty"),
    ]
    probability = fit_logistic_regression(
        encoded_df.filter(is_training), features, col("lost")
    )
    return encoded_df.filter(~is_training).select(
        "order_id", "lost", probability.alias("p_lost")
    )


def _log_odds_effects(training_df: DataFrame, column: str) -> DataFrame:
    """Target-encode ``column`` as its effect on the log-odds of loss. Values differing in case or padding are pooled."""
    counts = training_df.groupBy(column).agg(
        count("*").alias("orders"), count_if("lost").alias("lost")
    )
    global_window = Window.partitionBy()
    value_window = Window.partitionBy(lower(strip(column)))
    overall_rate = (F.sum("lost").over(global_window) + 1) / (
        F.sum("orders").over(global_window) + 2
    )
    smoothed_rate = (
        F.sum("lost").over(value_window) + overall_rate * _PRIOR_ORDERS
    ) / (F.sum("orders").over(value_window) + _PRIOR_ORDERS)
    return counts.select(
        column,
        (_log_odds(smoothed_rate) - _log_odds(overall_rate)).alias(f"{column}_risk"),
    )


def _log_odds(rate: Column) -> Column:
    return log(rate / (1 - rate))
