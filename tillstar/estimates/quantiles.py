"""Approximate quantiles from mergeable sketches, computed in a single pass without sorting."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, percentile_approx

from tillstar.analysis.rfm import rfm_values
from tillstar.functions.numbers import decimals_as_doubles, double
from tillstar.operators.joins import join_group_metrics
from tillstar.operators.quantiles import QUARTILES, with_fences
from tillstar.operators.rollups import aggregate_by_levels
from tillstar.periods import AS_OF
from tillstar.star import PRODUCTS, Star

# The rank error of an estimate is at most the number of values divided by this accuracy.
PERCENTILE_ACCURACY = 5000
AMOUNT_QUANTILES = {**QUARTILES, "p90": 0.9, "p99": 0.99}
QUINTILE_CUTS = (0.2, 0.4, 0.6, 0.8)


def amount_quantiles(star: Star) -> DataFrame:
    """Estimate order amount quantiles and outlier fences, per category and overall."""
    amounts = (
        star.joined(PRODUCTS)
        .select("category", double("total_amount").alias("amount"))
        .dropna(subset="amount")
    )
    aggregated = aggregate_by_levels(
        amounts,
        {"category": ["category"], "total": []},
        count("*").alias("row_count"),
        _approx_percentiles(col("amount"), list(AMOUNT_QUANTILES.values())).alias(
            "estimates"
        ),
    )
    quantiles_df = aggregated.withColumns(
        {name: col("estimates")[i] for i, name in enumerate(AMOUNT_QUANTILES)}
    )
    return with_fences(quantiles_df).drop("estimates", "iqr")


def rfm_scores(star: Star, as_of: date = AS_OF) -> DataFrame:
    """Assign RFM scores from 1 to 5 using approximate quintiles. Unlike exact quintiles, these never split ties."""
    customers = decimals_as_doubles(
        rfm_values(star.sales.dropna(subset=["order_date", "total_amount"]), as_of)
    )
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    cutoffs = customers.agg(
        *[
            _approx_percentiles(value, QUINTILE_CUTS).alias(f"{score}_cuts")
            for score, value in metrics.items()
        ]
    )
    scores = {
        score: sum(
            (
                (value > col(f"{score}_cuts")[i]).cast("int")
                for i in range(len(QUINTILE_CUTS))
            ),
            lit(1),
        )
        for score, value in metrics.items()
    }
    return (
        join_group_metrics(customers, cutoffs, [])
        .withColumns(scores)
        .drop(*cutoffs.columns)
    )


def _approx_percentiles(value: Column, probabilities: Sequence[float]) -> Column:
    return percentile_approx(value, list(probabilities), PERCENTILE_ACCURACY)
