"""Numeric expressions for reports.

Monetary amounts are summed as decimals, so totals do not depend on partitioning, and are cast to double last.
Division by zero or null always returns null.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, nullif, try_divide, when
from pyspark.sql.types import DecimalType

from tillstar.functions.columns import ColumnOrName, as_column


def double(value: ColumnOrName) -> Column:
    return as_column(value).cast("double")


def decimals_as_doubles(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double. Intended as the last step of a report."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: double(name) for name in decimal_columns})


def or_zero(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def round_to_whole(amount: ColumnOrName) -> Column:
    """Round an amount to a whole number, with ties rounding away from zero."""
    return F.round(amount, 0)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    return try_divide(double(numerator), double(denominator))


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    return ratio(as_column(part) * 100, total)


def growth(current: ColumnOrName, base: ColumnOrName) -> Column:
    """Return the change as a fraction of ``base``. A null ``current`` is treated as zero."""
    return ratio(or_zero(current) - as_column(base), base)


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, ties_to_even: bool = False
) -> Column:
    """Divide two decimal or integer values and return a decimal rounded to two places.

    The last digit is rounded based on the remainder. Dividing first would cause double rounding, which
    turns a near tie into a tie when the denominator is a row count in the billions.
    """
    dividend = (as_column(numerator) * 100).cast("decimal(38,2)")
    divisor = nullif(as_column(denominator).cast("decimal(38,2)"), lit(0))
    abs_dividend = F.abs(dividend)
    abs_divisor = F.abs(divisor)
    remainder = abs_dividend % abs_divisor
    hundredths = (abs_dividend - remainder) / abs_divisor
    rounds_up = remainder * 2 >= abs_divisor
    if ties_to_even:
        rounds_up &= (remainder * 2 > abs_divisor) | (hundredths % 2 == 1)
    sign = when((dividend < 0) == (divisor < 0), 1).otherwise(-1)
    return ((hundredths + rounds_up.cast("int")) * sign / 100).cast("decimal(28,2)")


def percent_change(
    current: ColumnOrName, base: ColumnOrName, ties_to_even: bool = False
) -> Column:
    """Return the percentage change from ``base``, rounded to two decimal places."""
    return rounded_ratio(
        (as_column(current) - as_column(base)) * 100, base, ties_to_even
    )


def rounded_mean(value: ColumnOrName) -> Column:
    """Aggregate: return the exact mean of the non-null values, rounded to two decimal places."""
    return rounded_ratio(F.sum(value), count(value))


def mean(value: ColumnOrName) -> Column:
    """Aggregate: return the unrounded mean. ``avg`` would limit the mean of a decimal to six places."""
    return ratio(F.sum(value), count(value))


def all_non_constant(*columns: ColumnOrName) -> Column:
    """Aggregate: check that no column is constant. Variance is unreliable, as merging partials leaves it just above zero."""
    return reduce(and_, [F.min(column) < F.max(column) for column in columns])
