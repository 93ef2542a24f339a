"""Definitions of the 25 measures and their evaluation for any grouping, slicers and time grain.

Ratios are fractions, and null where the denominator is zero or null. Empty counts are 0 and empty sums are null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from tillstar.bi import figures
from tillstar.bi.context import FIELDS, GRAINS, FilterContext
from tillstar.functions.numbers import double, growth, or_zero, ratio
from tillstar.operators.joins import join_group_metrics, outer_join_aggregates
from tillstar.sources.scratch import materialize
from tillstar.star import PRODUCTS, SALES, Star


def _count_ratio(count: str, total: str) -> Column:
    return ratio(or_zero(count), total)


def _difference(total: str, part: str) -> Column:
    return or_zero(total) - or_zero(part)


def _discount_leakage(gross: str, net: str) -> Column:
    return double(col(gross) - col(net))


# Maps each measure to its formula, followed by the aggregate columns passed to it.
MEASURES = {
    "revenue": (double, "revenue"),
    "orders": (or_zero, "orders"),
    "customers": (or_zero, "customers"),
    "units": (col, "units"),
    "aov": (ratio, "revenue", "orders"),
    "revenue_per_customer": (ratio, "revenue", "customers"),
    "revenue_py": (double, "revenue_py"),
    "revenue_ytd": (double, "revenue_ytd"),
    "revenue_py_ytd": (double, "revenue_py_ytd"),
    "yoy_growth": (growth, "revenue", "revenue_py"),
    "mom_growth": (growth, "revenue", "revenue_pm"),
    "revenue_3m": (double, "revenue_3m"),
    "new_customers": (or_zero, "new_customers"),
    "returning_customers": (_difference, "customers", "new_customers"),
    "retention_rate": (
        lambda total, new: ratio(_difference(total, new), total),
        "customers",
        "new_customers",
    ),
    "repeat_rate": (_count_ratio, "repeat_customers", "customers"),
    "orders_per_customer": (ratio, "orders", "customers"),
    "category_share": (ratio, "revenue", "all_categories"),
    "sub_category_rank": (col, "sub_category_rank"),
    "contribution": (ratio, "revenue", "all_products"),
    "cancellation_rate": (_count_ratio, "cancelled", "orders"),
    "return_rate": (_count_ratio, "returned", "orders"),
    "fulfillment_rate": (_count_ratio, "delivered", "orders"),
    "discount_leakage": (_discount_leakage, "gross_revenue", "revenue"),
    "effective_discount": (
        lambda gross, net: ratio(_discount_leakage(gross, net), gross),
        "gross_revenue",
        "revenue",
    ),
}

# Revenue aggregates computed with these columns removed from the filter context.
_REVENUE_IGNORED_FILTERS = {
    "all_categories": ("category",),
    "all_products": ("product_id", *FIELDS[PRODUCTS]),
}
_REQUIRED_COLUMNS = (
    "order_id",
    "customer_id",
    "order_date",
    "qty",
    "unit_price",
    "discount_pct",
    "status",
    "year",
)


def measure_columns(*names: str) -> list[Column]:
    """Return expressions for the named measures, to select from a DataFrame that has their input aggregates."""
    return [MEASURES[name][0](*MEASURES[name][1:]).alias(name) for name in names]


def evaluate(
    model: Star,
    measures: Sequence[str] = tuple(MEASURES),
    by: Sequence[str] = (),
    slicers: Mapping[str, Sequence] | None = None,
    grain: str | None = None,
) -> DataFrame:
    """Return one row per ``by`` group and ``grain`` period (month, quarter or year), with a column per measure.

    ``slicers`` maps columns to their selected values. Some measures ignore certain slicers: time measures ignore
    calendar slicers to look back, shares and ranks ignore product slicers, and the numerator of a status rate
    ignores the status slicer. A group has a row if it has sales in a window that a time measure could cover.
    """
    validate_names("measure", measures, MEASURES)
    validate_names("grain", [grain] if grain else [], GRAINS)
    context = FilterContext(
        list(dict.fromkeys([*by, *GRAINS.get(grain, ())])),
        slicers or {},
        dated=bool(grain),
    )
    validate_names(
        "column",
        context.columns,
        [column for columns in FIELDS.values() for column in columns],
    )

    required_aggs = {agg_name for name in measures for agg_name in MEASURES[name][1:]}
    df = _build_base_rows(model, context)
    if required_aggs.difference(figures.totals(df, context).columns):
        # Several aggregations read these rows, so materialize them to run the joins only once.
        df = materialize(df)

    report = figures.totals(df, context)
    if required_aggs.intersection(figures.REVENUE_WINDOWS):
        window_revenue = figures.revenue_over_time(df, model.calendar, context)
        report = outer_join_aggregates(
            [report, window_revenue.drop("revenue")], context.by
        )
    if required_aggs & {"new_customers", "repeat_customers"}:
        retention = figures.customer_retention_counts(
            figures.customer_activity(df, context), model.calendar, context
        )
        report = join_group_metrics(report, retention.drop("customers"), context.by)
    if "sub_category_rank" in required_aggs:
        report = join_group_metrics(
            report, figures.sub_category_ranks(df, context), context.by
        )
    if required_aggs.intersection(figures.STATUS_COUNTS):
        all_status_context = context.without(["status"])
        report = join_group_metrics(
            report,
            figures.orders_by_status(df, all_status_context),
            all_status_context.by,
        )
    for agg_name in sorted(required_aggs.intersection(_REVENUE_IGNORED_FILTERS)):
        total_context = context.without(_REVENUE_IGNORED_FILTERS[agg_name])
        report = join_group_metrics(
            report,
            figures.totals(df, total_context).select(
                *total_context.by, col("revenue").alias(agg_name)
            ),
            total_context.by,
        )
    return report.select(*context.by, *measure_columns(*measures))


def _build_base_rows(model: Star, context: FilterContext) -> DataFrame:
    """Join the fact table to only the required dimensions and apply the slicers that no measure ignores."""
    selected_cols = list(dict.fromkeys([*_REQUIRED_COLUMNS, *context.columns]))
    dimensions = [
        table
        for table, columns in FIELDS.items()
        if table != SALES and set(columns) & set(selected_cols)
    ]
    base_context = context.timeless.without(
        ["status", *_REVENUE_IGNORED_FILTERS["all_products"]]
    )
    df = model.joined(*dimensions).withColumn(
        "date", when(col("year").isNotNull(), col("order_date"))
    )
    return df.filter(base_context.selects()).select(*selected_cols)


def validate_names(kind: str, names: Sequence[str], allowed: Sequence[str]) -> None:
    if unknown := [name for name in names if name not in allowed]:
        raise ValueError(
            f"Unknown {kind} {', '.join(unknown)}; choose from {', '.join(allowed)}"
        )
