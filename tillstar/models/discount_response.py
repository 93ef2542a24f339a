"""Least-squares regression of order quantity on discount and price."""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, covar_pop, expr, when

from tillstar.functions.numbers import all_non_constant

# Predictors are treated as collinear when their squared correlation is within this tolerance of 1.
_COLLINEARITY_TOLERANCE = 1e-10


def fit_discount_response(sales: DataFrame, min_rows: int = 30) -> DataFrame:
    """Fit ``qty = intercept + discount_coef * discount_pct + log_price_coef * ln(price)`` for each category.

    All categories are fitted in one aggregation, using the closed-form solution from means and covariances.
    Estimates are null for a category with too few sales, a constant quantity, or no unique solution.
    """
    training_df = sales.filter(
        "category IS NOT NULL AND unit_price > 0 AND discount_pct BETWEEN 0 AND 100"
    )
    training_df = training_df.selectExpr(
        "category",
        "double(discount_pct) AS d",
        "ln(unit_price) AS p",
        "double(qty) AS q",
    )
    moments = training_df.groupBy("category").agg(
        count("*").alias("row_count"),
        all_non_constant(*"dpq").alias("all_vary"),
        *[avg(a).alias(f"mean_{a}") for a in "dpq"],
        *[
            covar_pop(a, b).alias(a + b)
            for a, b in combinations_with_replacement("dpq", 2)
        ],
    )
    determinant = expr("dd * pp - dp * dp")
    is_solvable = (
        (col("row_count") >= min_rows)
        & col("all_vary")
        & (determinant > expr("dd * pp") * _COLLINEARITY_TOLERANCE)
    )
    coefficients = moments.withColumns(
        {
            "discount_coef": when(is_solvable, expr("dq * pp - pq * dp") / determinant),
            "log_price_coef": when(
                is_solvable, expr("pq * dd - dq * dp") / determinant
            ),
        }
    )
    return coefficients.selectExpr(
        "category",
        "row_count",
        "mean_q - discount_coef * mean_d - log_price_coef * mean_p AS intercept",
        "discount_coef",
        "log_price_coef",
        "try_divide(discount_coef * dq + log_price_coef * pq, qq) AS r_squared",
    )
