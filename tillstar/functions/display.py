"""Expressions that format numbers for display in reports."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    call_function,
    coalesce,
    concat,
    format_number,
    lit,
    nullif,
    repeat,
    when,
)

from tillstar.functions.columns import ColumnOrName, as_column

# Indian units for large amounts (crore and lakh), keyed by suffix.
RUPEE_UNITS = {" Cr": 10_000_000, " L": 100_000}
BAR_BLOCK = "█"
PERCENT_PER_BLOCK = 2


def format_rupees(amount: ColumnOrName) -> Column:
    """Format a decimal amount as ``₹1234.50 Cr``, ``₹1.50 L`` or ``₹12,345``, rounding half to even."""
    amount = as_column(amount)
    unit_cases = [
        when(amount >= unit, concat(_scale_to_unit(amount, unit), lit(suffix)))
        for suffix, unit in RUPEE_UNITS.items()
    ]
    return concat(
        lit("₹"), coalesce(*unit_cases, format_with_commas(bround(amount, 0)))
    )


def _scale_to_unit(amount: Column, unit: int) -> Column:
    """Format the amount in the given unit, rounding to a hundredth of the unit first so the division is exact."""
    return (
        (bround(amount, 2 - round(math.log10(unit))) / unit)
        .cast("decimal(32,2)")
        .cast("string")
    )


def format_with_commas(count: ColumnOrName) -> Column:
    return format_number(count, 0)


def share_bar(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Render a text bar with one block per full two percent of ``total``. ``part`` must be an integer or decimal."""
    divisor = nullif(as_column(total) * PERCENT_PER_BLOCK, lit(0))
    num_blocks = call_function("div", as_column(part) * 100, divisor)
    return repeat(lit(BAR_BLOCK), num_blocks.cast("int"))
