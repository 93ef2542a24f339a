"""Logistic regression that returns the fitted model as a column expression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, exp, lit

from tillstar.sources.scratch import materialized

# Light regularization keeps the coefficients finite when a small training set is perfectly separable.
REG_PARAM = 1e-3


def fit_logistic_regression(
    df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit ``label`` on non-null ``features`` and return a probability column for any DataFrame with the same inputs.

    If the training data does not contain both classes, return the Laplace-smoothed positive rate instead.
    """
    feature_array = array(*[feature.cast("double") for feature in features])
    with materialized(
        df.select(feature_array.alias("features"), label.cast("double").alias("label"))
    ) as training_df:
        num_rows, num_positive = training_df.agg(
            count("*"), count_if(col("label") == 1)
        ).first()
        if num_positive in (0, num_rows):
            return lit((num_positive + 1) / (num_rows + 2))
        estimator = LogisticRegression(regParam=REG_PARAM, tol=1e-5, family="binomial")
        model = estimator.fit(
            training_df.withColumn("features", array_to_vector(col("features")))
        )
    logit = model.intercept + sum(
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return 1 / (1 + exp(-logit))
