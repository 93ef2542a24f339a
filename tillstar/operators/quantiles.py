"""Exact quantiles and interquartile fences.

Spark's ``percentile`` collects all distinct values of a group in one buffer. This module counts equal values
first and keeps the distinct values distributed across the cluster. Decimals are interpolated exactly.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, lit, when

from tillstar.operators.ranks import SortedRuns

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
IQR_MULTIPLIER = 1.5


def value_distribution(
    df: DataFrame, column: str, by: Sequence[str] = ()
) -> SortedRuns:
    """Return each group's distinct non-null values of ``column`` as ``value``, with their count as ``weight``."""
    grouped = df.filter(col(column).isNotNull()).groupBy(
        *by, col(column).alias("value")
    )
    return SortedRuns(grouped.agg(count("*").alias("weight")), ["value"], by)


def quantiles(distribution: SortedRuns, fractions: Mapping[str, float]) -> DataFrame:
    """Return one row per group of a :func:`value_distribution`, with a quantile column for each named fraction.

    Fraction p is at position ``p * (n - 1)`` of the n sorted values, with linear interpolation.
    """

    def bounding_positions(group_size: Column) -> list[Column]:
        positions = [
            quantile_position(fraction, lit(0), group_size - 1)
            for fraction in fractions.values()
        ]
        return [
            round_fn(position).cast("bigint")
            for position in positions
            for round_fn in (floor, ceil)
        ]

    last = col("group_size") - 1
    agg_exprs = [
        value_at(quantile_position(fraction, lit(0), last)).alias(name)
        for name, fraction in fractions.items()
    ]
    return distribution.at(bounding_positions).groupBy(*distribution.by).agg(*agg_exprs)


def quantile_position(fraction: float, first: Column, last: Column) -> Column:
    """Return the exact, possibly fractional, position that is ``fraction`` of the way from ``first`` to ``last``."""
    return first + (last - first) * _decimal_literal(fraction)


def value_at(position: Column) -> Column:
    """Return an aggregate that interpolates numbered values at ``position``, which must be constant per group."""

    def value_at_index(index: Column) -> Column:
        contains_index = index.between(col("first_position"), col("last_position"))
        return F.max(when(contains_index, col("value")))

    lower = value_at_index(floor(position))
    upper = value_at_index(ceil(position))
    return lower + (upper - lower) * F.max(position % 1)


def with_fences(quartiles: DataFrame, multiplier: float = IQR_MULTIPLIER) -> DataFrame:
    """Add ``iqr`` and the outlier fences at ``multiplier * iqr`` below ``q1`` and above ``q3``."""
    margin = col("iqr") * _decimal_literal(multiplier)
    return quartiles.withColumn("iqr", col("q3") - col("q1")).withColumns(
        {"lower_fence": col("q1") - margin, "upper_fence": col("q3") + margin}
    )


def inside_fences(column: str = "value") -> Column:
    return col(column).between(col("lower_fence"), col("upper_fence"))


def _decimal_literal(number: float) -> Column:
    return lit(Decimal(str(number)))
