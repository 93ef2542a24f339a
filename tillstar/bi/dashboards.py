"""The twelve datasets for the executive, customer, product and operations pages, built per bookmarked year."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tillstar.bi import figures
from tillstar.bi.context import FilterContext
from tillstar.bi.executive import prior_year_value
from tillstar.bi.measures import measure_columns, validate_names
from tillstar.functions.numbers import double, growth, ratio
from tillstar.operators.joins import join_group_metrics
from tillstar.operators.rollups import DISTINCT_MARKER_COLUMNS, mark_single_row_items
from tillstar.operators.skew import hot_keys
from tillstar.star import CALENDAR, CUSTOMERS, ORDERS, PRODUCTS, Star

SLICERS = ("quarter", "category", "city", "tier")
# Maps each dataset, named after its grouping columns, to the measure used as its control total for a load.
DATASETS = {
    "total": "discount_leakage",
    "month": "new_customers",
    "category": "revenue",
    "sub_category": "revenue",
    "category,sub_category": "units",
    "tier": "orders",
    "city": "revenue",
    "age_group": "aov",
    "customer_id": "revenue",
    "discount_pct": "aov",
    "channel": "orders",
    "channel,status": "orders",
}
_BASE_MEASURES = ("revenue", "orders", "units", "aov")
_CARD_MEASURES = ("revenue", "orders", "aov")


def dashboard_rows(model: Star, slicers: Mapping[str, Sequence]) -> DataFrame:
    """Build the shared input for all datasets.

    No date filter is applied, because growth and new-customer measures need history outside the sliced period.
    Only multi-line orders keep their ID. Single-line orders are counted with a sum, so no dataset has to shuffle them.
    """
    validate_names("slicer", list(slicers), SLICERS)
    group_cols = {
        column: None for name in DATASETS for column in _grouping_columns(name)
    }
    lines = mark_single_row_items(
        model.joined(ORDERS), "order_id", hot_keys(model.sales, "order_id"), "line_no"
    )
    df = model.derive(fact_sales=lambda _: lines).joined(CUSTOMERS, PRODUCTS, CALENDAR)
    df = df.filter(FilterContext(slicers=slicers).timeless.selects())
    return df.select(
        *DISTINCT_MARKER_COLUMNS,
        "order_date",
        "qty",
        "unit_price",
        "year",
        "quarter",
        *group_cols,
    )


def build_dataset(
    name: str,
    df: DataFrame,
    calendar: DataFrame,
    bookmarks: Sequence[int],
    slicers: Mapping[str, Sequence],
) -> DataFrame:
    """Build the named dataset, with one row per ``bookmark`` and group that has sales matching the slicers."""
    context = FilterContext(
        ["year", *_grouping_columns(name)], {**slicers, "year": list(bookmarks)}
    )
    if name == "total":
        report = _build_total_dataset(df, calendar, context)
    elif name == "month":
        report = _build_monthly_dataset(df, calendar, context)
    else:
        extra_cols = ["last_order"] if name == "customer_id" else []
        report = figures.totals(df, context).select(
            *context.by, *measure_columns(*_BASE_MEASURES), *extra_cols
        )
    return report.withColumnRenamed("year", "bookmark")


def _grouping_columns(name: str) -> list[str]:
    return [] if name == "total" else name.split(",")


def _build_total_dataset(
    df: DataFrame, calendar: DataFrame, context: FilterContext
) -> DataFrame:
    bookmarks = context.slicers["year"]
    yoy_context = FilterContext(
        context.by,
        {**context.slicers, "year": [*bookmarks, *[year - 1 for year in bookmarks]]},
    )
    yearly = figures.totals(df, yoy_context).withColumn(
        "aov", ratio("revenue", "orders")
    )
    yearly = yearly.withColumns(
        {
            f"{measure}_yoy": growth(measure, prior_year_value(measure))
            for measure in _CARD_MEASURES
        }
    )
    yearly = join_group_metrics(
        yearly.filter(yearly["year"].isin(bookmarks)),
        figures.orders_by_status(df, context),
        context.by,
    )
    yearly = join_group_metrics(
        yearly,
        figures.revenue_over_time(df, calendar, context).drop("revenue"),
        context.by,
    )
    return yearly.select(
        "year",
        *measure_columns(*_BASE_MEASURES),
        *[f"{measure}_yoy" for measure in _CARD_MEASURES],
        *measure_columns(
            "revenue_ytd",
            "fulfillment_rate",
            "cancellation_rate",
            "return_rate",
            "discount_leakage",
        ),
        double("gross_revenue").alias("gross_revenue"),
    )


def _build_monthly_dataset(
    df: DataFrame, calendar: DataFrame, context: FilterContext
) -> DataFrame:
    window_revenue = figures.revenue_over_time(df, calendar, context).drop("revenue")
    retention = figures.customer_retention_counts(
        figures.customer_activity(df, context), calendar, context
    ).drop("customers")
    monthly = join_group_metrics(
        join_group_metrics(figures.totals(df, context), window_revenue, context.by),
        retention,
        context.by,
    )
    measures = measure_columns(
        *_BASE_MEASURES, "revenue_py", "new_customers", "returning_customers"
    )
    return monthly.select(*context.by, *measures)
