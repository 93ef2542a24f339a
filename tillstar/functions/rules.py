"""The retailer's business rules as column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, col, expr, lit, when

from tillstar.functions.columns import ColumnOrName, as_column

# Loyalty tiers from the lowest (rank 1) to the highest.
TIERS = ("Bronze", "Silver", "Gold", "Platinum")

# Terminal order statuses.
DELIVERED = "Delivered"
CANCELLED = "Cancelled"
RETURNED = "Returned"

# Band labels mapped to their inclusive upper bounds. The last band is unbounded.
REVENUE_BANDS = {
    "micro": 1000,
    "small": 5000,
    "medium": 20000,
    "large": 50000,
    "mega": None,
}
DISCOUNT_BANDS = {"low": 10, "medium": 20, "high": None}
NO_DISCOUNT = "no_discount"

Bands = Mapping[str, int | None]


def has_required_ids() -> Column:
    """Whether a sales line names its order, customer and product."""
    return expr(
        "order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL"
    )


def is_valid() -> Column:
    """Check that a sales line has a positive amount and quantity. Never null."""
    return expr("(total_amount > 0 AND qty > 0) IS TRUE")


def assign_band(value: ColumnOrName, bands: Bands) -> Column:
    """Return the first band whose upper bound is at least the value. Larger values and nulls get the last band."""
    *bounded_bands, (top_label, _) = bands.items()
    value = as_column(value)
    return coalesce(
        *[when(value <= upper_bound, label) for label, upper_bound in bounded_bands],
        lit(top_label)
    )


def revenue_band(amount: ColumnOrName, bands: Bands = REVENUE_BANDS) -> Column:
    """Return the revenue band of a sale, or null if the amount is not positive."""
    return when(as_column(amount) > 0, assign_band(amount, bands))


def discount_tier(discount_pct: ColumnOrName) -> Column:
    """Return the discount tier. Never null: a negative discount maps to ``low`` and a null one to ``high``."""
    return when(as_column(discount_pct) == 0, NO_DISCOUNT).otherwise(
        assign_band(discount_pct, DISCOUNT_BANDS)
    )


def checked_discount_tier(discount_pct: ColumnOrName) -> Column:
    """Return the discount tier if the discount is between 0 and 100, otherwise null."""
    return when(as_column(discount_pct).between(0, 100), discount_tier(discount_pct))


def tier_rank(tier: ColumnOrName, unknown: int | None = None) -> Column:
    """Return the 1-based position of the tier in :data:`TIERS`, or ``unknown`` if there is no exact match."""
    position = array_position(lit(list(TIERS)), as_column(tier)).cast("int")
    return when(position > 0, position).otherwise(unknown)


def status_flags(status: ColumnOrName) -> dict[str, Column]:
    """Return the 0/1 columns ``is_cancelled`` and ``is_returned``. Both are 0 for a null status."""
    status = as_column(status)
    return {
        "is_cancelled": status.eqNullSafe(CANCELLED).cast("int"),
        "is_returned": status.eqNullSafe(RETURNED).cast("int"),
    }


def gross_line_amount() -> Column:
    """Return the sales line amount before discount."""
    return col("qty") * col("unit_price")


def apply_discount(amount: Column, discount_pct: ColumnOrName) -> Column:
    """Apply a percentage discount to an amount using exact decimal arithmetic, without rounding."""
    return amount * (100 - as_column(discount_pct).cast("bigint")) * expr("0.01BD")


def discounted_amount(discount_pct: ColumnOrName) -> Column:
    """Return the sales line amount after discount. Integers are multiplied first, as integer arithmetic is cheaper."""
    return apply_discount(col("qty"), discount_pct) * col("unit_price")
