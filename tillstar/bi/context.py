"""The filter context of a BI visual: its group-by columns and active slicers."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from tillstar.operators.skew import null_safe_isin
from tillstar.star import CALENDAR, CUSTOMERS, ORDERS, PRODUCTS, SALES

DAY_FIELDS = ("date", "week", "day_name", "is_weekend")
# The columns that can be grouped by or sliced on.
FIELDS = {
    SALES: ("customer_id", "product_id"),
    ORDERS: ("channel", "status", "discount_pct"),
    PRODUCTS: ("category", "sub_category"),
    CALENDAR: (
        "year",
        "quarter",
        "month",
        "month_start",
        "month_name",
        "quarter_label",
        *DAY_FIELDS,
    ),
    CUSTOMERS: ("city", "tier", "tier_rank", "age_group"),
}
GRAINS = {
    "year": ("year",),
    "quarter": ("year", "quarter"),
    "month": ("year", "quarter", "month"),
}


@dataclass(frozen=True)
class FilterContext:
    """The group-by columns and slicers under which measures are evaluated.

    ``slicers`` maps a column to its selected values, where None selects nulls. If ``dated`` is set, sales
    with no match in the calendar dimension are excluded instead of being grouped under a null period.
    """

    by: Sequence[str] = ()
    slicers: Mapping[str, Sequence] = field(default_factory=dict)
    dated: bool = False

    def selects(self) -> Column:
        predicate = col("year").isNotNull() if self.dated else lit(True)
        for column, values in self.slicers.items():
            predicate &= null_safe_isin(column, values)
        return predicate

    def without(self, columns: Collection[str]) -> FilterContext:
        """Return a copy with ``columns`` removed from both the grouping and the slicers."""
        slicers = {
            column: values
            for column, values in self.slicers.items()
            if column not in columns
        }
        group_cols = [column for column in self.by if column not in columns]
        return FilterContext(group_cols, slicers, self.dated and "year" not in columns)

    @property
    def columns(self) -> list[str]:
        return list(dict.fromkeys([*self.by, *self.slicers]))

    @property
    def splits_months(self) -> bool:
        """Whether the context uses a day-level field, so periods may not be whole months."""
        return any(column in DAY_FIELDS for column in self.columns)

    @property
    def period(self) -> FilterContext:
        """The context restricted to calendar columns."""
        return self.without(
            [column for column in self.columns if column not in FIELDS[CALENDAR]]
        )

    @property
    def timeless(self) -> FilterContext:
        return self.without(FIELDS[CALENDAR])
