"""Customer lapse (churn) prediction."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    datediff,
    least,
    lit,
    log1p,
    struct,
    when,
)

from tillstar.models.logistic import fit_logistic_regression
from tillstar.periods import CURRENT_YEAR
from tillstar.sources.scratch import materialize

# Added to the span of a customer's purchases, so that a single purchase gives a low rate, not an undefined one.
_PACE_PRIOR_DAYS = 60
# Cap on days since first purchase. Larger values add no signal, and implausible dates would otherwise dominate.
_MAX_AGE_DAYS = 730


def predict_lapse(
    sales: DataFrame, cutoff: date = date(CURRENT_YEAR, 7, 1), months: int = 6
) -> DataFrame:
    """Return the probability and actual outcome of no sale in the next ``months``, per customer seen before ``cutoff``.

    The model trains on a snapshot from a whole number of years earlier, whose label window ends by the cutoff.
    This prevents leakage from later sales and aligns training and prediction on the same season.
    """
    scoring_date = lit(cutoff)
    training_date = add_months(scoring_date, -12 * ((months + 11) // 12))
    snapshots = [
        _customer_snapshot(scoring_date, months).alias("today"),
        _customer_snapshot(training_date, months).alias("earlier"),
    ]
    customers = materialize(sales.groupBy("customer_id").agg(*snapshots))

    recency = col("recency_days")
    age = col("age_days")
    frequency = col("frequency")
    missed_purchases = recency * frequency / (age - recency + _PACE_PRIOR_DAYS)
    features = [
        recency,
        least(age, lit(_MAX_AGE_DAYS)),
        frequency,
        col("recent_sales"),
        missed_purchases,
    ]
    training_df = customers.select("earlier.*").filter(frequency > 0)
    probability = fit_logistic_regression(
        training_df, [log1p(feature) for feature in features], col("lapsed")
    )

    scoring_df = customers.select("customer_id", "today.*").filter(frequency > 0)
    return scoring_df.select(
        "customer_id",
        "recency_days",
        "frequency",
        "lapsed",
        probability.alias("p_lapse"),
    )


def _customer_snapshot(as_of: Column, months: int) -> Column:
    """Return an aggregate struct of a customer's features before ``as_of`` and whether they then lapsed."""
    order_date = col("order_date")
    prior_order_date = when(order_date < as_of, order_date)
    return struct(
        datediff(as_of, F.max(prior_order_date)).alias("recency_days"),
        datediff(as_of, F.min(prior_order_date)).alias("age_days"),
        count(prior_order_date).alias("frequency"),
        count_if(prior_order_date >= add_months(as_of, -months)).alias("recent_sales"),
        (
            count_if((order_date >= as_of) & (order_date < add_months(as_of, months)))
            == 0
        ).alias("lapsed"),
    )
