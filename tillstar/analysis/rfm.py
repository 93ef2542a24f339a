"""Customer segmentation by recency, frequency and monetary value (RFM).

Each measure is bucketed into exact quintiles, with ties broken by customer ID so that scores are deterministic.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    lit,
    unix_date,
    when,
)

from tillstar.concurrency import run_concurrently
from tillstar.functions.numbers import double, percent, round_to_whole
from tillstar.operators.ranks import ntile_scores
from tillstar.periods import AS_OF, CURRENT_YEAR
from tillstar.sources.scratch import materialize
from tillstar.star import Star

# Minimum total RFM score for each segment.
SEGMENT_MIN_SCORES = {"Champion": 13, "Loyal": 10, "Potential": 7}
# Customers below those thresholds are "At Risk" up to this recency score, and "Needs Attention" otherwise.
AT_RISK_MAX_RECENCY_SCORE = 2


def rfm_values(sales: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Compute each customer's days since last sale, number of sales and unrounded spend."""
    return sales.groupBy("customer_id").agg(
        datediff(lit(as_of), F.max("order_date")).alias("recency_days"),
        count("*").alias("frequency"),
        F.sum("total_amount").alias("monetary"),
    )


def rfm_segments(star: Star, as_of: date = AS_OF) -> DataFrame:
    """Return each buyer's RFM values, their scores from 1 to 5 and the resulting segment."""
    customers = materialize(rfm_values(star.sales, as_of))
    measures = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    scored = customers.withColumns(ntile_scores(customers, measures, "customer_id"))
    total_score = expr("r_score + f_score + m_score")
    return scored.withColumns(
        {
            "monetary": double(round_to_whole("monetary")),
            "total_rfm_score": total_score,
            "rfm_segment": assign_segment(total_score, col("r_score")),
        }
    )


def segment_migration(
    star: Star, start: date = date(CURRENT_YEAR, 1, 1), end: date = AS_OF
) -> DataFrame:
    """Count customers per segment transition from ``start`` to ``end``, scoring on the sales before each date.

    Customers with no purchases before ``start`` begin in the ``New`` segment.
    """
    cutoffs = {"from": start, "to": end}
    agg_exprs = []
    for snapshot, cutoff in cutoffs.items():
        is_before_cutoff = col("order_date") < cutoff
        agg_exprs += [
            F.max(when(is_before_cutoff, unix_date("order_date"))).alias(
                f"{snapshot}_r"
            ),
            count_if(is_before_cutoff).alias(f"{snapshot}_f"),
            F.sum(when(is_before_cutoff, col("total_amount"))).alias(f"{snapshot}_m"),
        ]
    customers = materialize(
        star.sales.filter(col("order_date") < end)
        .groupBy("customer_id")
        .agg(*agg_exprs)
    )

    def build_segment_column(snapshot: str) -> Column:
        has_purchases = col(f"{snapshot}_f") > 0
        measures = {measure: col(f"{snapshot}_{measure}") for measure in "rfm"}
        scores = ntile_scores(customers.filter(has_purchases), measures, "customer_id")
        segment = assign_segment(scores["r"] + scores["f"] + scores["m"], scores["r"])
        return (
            when(has_purchases, segment).otherwise("New").alias(f"{snapshot}_segment")
        )

    segments = run_concurrently(customers.sparkSession, cutoffs, build_segment_column)
    transitions = customers.select(*segments.values()).groupBy(
        "from_segment", "to_segment"
    )
    from_segment_total = F.sum("customers").over(Window.partitionBy("from_segment"))
    return transitions.agg(count("*").alias("customers")).withColumn(
        "share_pct", percent("customers", from_segment_total)
    )


def assign_segment(total_score: Column, recency_score: Column) -> Column:
    score_cases = [
        when(total_score >= min_score, name)
        for name, min_score in SEGMENT_MIN_SCORES.items()
    ]
    return coalesce(
        *score_cases,
        when(recency_score <= AT_RISK_MAX_RECENCY_SCORE, "At Risk").otherwise(
            "Needs Attention"
        ),
    )
