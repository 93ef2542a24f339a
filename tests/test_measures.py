"""Test the BI measures against a plain Python reference implementation, evaluated for each result cell."""

from calendar import monthrange
from collections import defaultdict
from datetime import date, timedelta

import pytest

from tests.compare import assert_rows_equal, get_query_plan, collect_rows, run_sql
from tests.samples import calendar
from tillstar.bi.context import DAY_FIELDS, GRAINS
from tillstar.bi.measures import MEASURES
from tillstar.bi.queries import bi_measure_query
from tillstar.statements import prepend_shared_ctes

TIME_FIELDS = ("year", "quarter", "month", *DAY_FIELDS)
CALENDAR_ROWS = calendar()


def to_month_index(day) -> int:
    return day.year * 12 + day.month - 1


def subtract_months(day: date, months: int, to_month_end: bool = False) -> date:
    year, month = divmod(to_month_index(day) - months, 12)
    return date(
        year,
        month + 1,
        min(31 if to_month_end else day.day, monthrange(year, month + 1)[1]),
    )


def days_after(start_exclusive: date, end_inclusive: date) -> set[date]:
    return {
        start_exclusive + timedelta(offset + 1)
        for offset in range((end_inclusive - start_exclusive).days)
    }


def apply_filters(rows: list[dict], filters: dict, *ignored_columns: str) -> list[dict]:
    for column in filters.keys() - ignored_columns:
        rows = [row for row in rows if row[column] in filters[column]]
    return rows


def total(rows: list[dict], column: str = "net"):
    values = [row[column] for row in rows if row[column] is not None]
    return sum(values) if values else None


def distinct(rows: list[dict], column: str) -> set:
    return {row[column] for row in rows} - {None}


def safe_divide(numerator, denominator) -> float | None:
    return (
        float(numerator) / float(denominator)
        if numerator is not None and denominator
        else None
    )


def compute_expected_measures(
    rows: list[dict], filters: dict, include_rank: bool
) -> list:
    cell_rows = apply_filters(rows, filters)
    all_time_rows = apply_filters(rows, filters, *TIME_FIELDS)
    revenue = total(cell_rows)
    gross = total(cell_rows, "gross")
    order_count = len(distinct(cell_rows, "order_id"))
    customer_ids = distinct(cell_rows, "customer_id")
    leakage = None if gross is None else gross - revenue
    time_filters = {name: filters[name] for name in TIME_FIELDS if name in filters}
    days = {day["date"] for day in apply_filters(CALENDAR_ROWS, time_filters)}
    last_day = max(days)
    is_whole_months = not filters.keys() & DAY_FIELDS
    three_months_ago = subtract_months(
        last_day, 3, to_month_end=(last_day + timedelta(1)).day == 1
    )

    def get_prior_period(months: int) -> set[date]:
        if is_whole_months:
            month_ends = {
                subtract_months(day, months, to_month_end=True) for day in days
            }
            return {
                end - timedelta(offset)
                for end in month_ends
                for offset in range(end.day)
            }
        return {subtract_months(day, months) for day in days}

    def get_ytd_period(day: date) -> set[date]:
        return days_after(date(day.year - 1, 12, 31), day)

    def sum_revenue(period: set[date]):
        return total([row for row in all_time_rows if row["date"] in period])

    def compute_growth(prior_revenue):
        return (
            safe_divide((revenue or 0) - prior_revenue, prior_revenue)
            if prior_revenue
            else None
        )

    def compute_status_rate(status: str):
        return safe_divide(
            len(
                distinct(
                    apply_filters(rows, {**filters, "status": [status]}), "order_id"
                )
            ),
            order_count,
        )

    prior_rows = [
        row
        for row in all_time_rows
        if row["order_date"] and row["order_date"] < min(days)
    ]
    returning_count = len(customer_ids & distinct(prior_rows, "customer_id"))
    repeat_count = sum(
        len(
            distinct(
                apply_filters(cell_rows, {"customer_id": [customer_id]}), "order_id"
            )
        )
        > 1
        for customer_id in customer_ids
    )
    rows_by_sub_category = defaultdict(list)
    for row in apply_filters(rows, filters, "sub_category"):
        rows_by_sub_category[row["sub_category"]] += [row] * (row["net"] is not None)
    rank = None
    if include_rank and revenue is not None:
        rank = 1 + sum(
            total(group_rows) > revenue
            for group_rows in rows_by_sub_category.values()
            if group_rows
        )
    expected = {
        "revenue": safe_divide(revenue, 1),
        "orders": order_count,
        "customers": len(customer_ids),
        "units": total(cell_rows, "qty"),
        "aov": safe_divide(revenue, order_count),
        "revenue_per_customer": safe_divide(revenue, len(customer_ids)),
        "revenue_py": safe_divide(sum_revenue(get_prior_period(12)), 1),
        "revenue_ytd": safe_divide(sum_revenue(get_ytd_period(last_day)), 1),
        "revenue_py_ytd": safe_divide(
            sum_revenue(get_ytd_period(subtract_months(last_day, 12, is_whole_months))),
            1,
        ),
        "yoy_growth": compute_growth(sum_revenue(get_prior_period(12))),
        "mom_growth": compute_growth(sum_revenue(get_prior_period(1))),
        "revenue_3m": safe_divide(
            sum_revenue(days_after(three_months_ago, last_day)), 1
        ),
        "new_customers": len(customer_ids) - returning_count,
        "returning_customers": returning_count,
        "retention_rate": safe_divide(returning_count, len(customer_ids)),
        "repeat_rate": safe_divide(repeat_count, len(customer_ids)),
        "orders_per_customer": safe_divide(order_count, len(customer_ids)),
        "category_share": safe_divide(
            revenue, total(apply_filters(rows, filters, "category"))
        ),
        "sub_category_rank": rank,
        "contribution": safe_divide(
            revenue,
            total(
                apply_filters(rows, filters, "category", "sub_category", "product_id")
            ),
        ),
        "cancellation_rate": compute_status_rate("Cancelled"),
        "return_rate": compute_status_rate("Returned"),
        "fulfillment_rate": compute_status_rate("Delivered"),
        "discount_leakage": safe_divide(leakage, 1),
        "effective_discount": safe_divide(leakage, gross),
    }
    return [expected[name] for name in MEASURES]


@pytest.fixture(scope="module")
def rows(awkward) -> list[dict]:
    sql = f"SELECT model_rows.*, {', '.join(DAY_FIELDS)} FROM model_rows LEFT JOIN dim_date ON date = order_date"
    return run_sql(awkward, prepend_shared_ctes(sql)).to_pylist()


@pytest.mark.parametrize(
    ("by", "slicers", "grain"),
    [
        ([], {}, None),
        ([], {"year": [2024], "quarter": [2, 4]}, None),
        ([], {"year": [2023], "channel": ["Web", None]}, "month"),
        (["category", "sub_category"], {}, "quarter"),
        (
            ["sub_category"],
            {"category": ["Clothing", "Pantry"], "sub_category": ["Hats", "Spares"]},
            "year",
        ),
        (
            ["status", "tier"],
            {"status": ["Placed", "Returned", None], "month": [3, 10]},
            None,
        ),
        (
            ["customer_id"],
            {"product_id": ["P1", "P2", "P3", "P4"], "city": [None, "Pune"]},
            "year",
        ),
        (["is_weekend", "channel"], {}, "year"),
        (
            ["week"],
            {"day_name": ["Monday", "Thursday", "Sunday"], "year": [2024]},
            None,
        ),
        (["date"], {"year": [2024], "month": [2, 3, 5]}, None),
        ([], {"date": [date(2024, 2, 29), date(2024, 3, 30), date(2024, 3, 31)]}, None),
    ],
)
def test_all_measures_match_reference_implementation(
    spark, awkward, rows, by, slicers, grain
):
    group_keys = [*by, *GRAINS.get(grain, ())]
    result = collect_rows(
        bi_measure_query(spark, awkward, by=by, slicers=slicers, grain=grain)
    )
    groups = {row[: len(group_keys)] for row in result}
    assert groups >= {
        tuple(row[key] for key in group_keys)
        for row in apply_filters(rows, slicers)
        if row["year"] or not grain
    }
    filters_by_group = {
        group: slicers | {key: [value] for key, value in zip(group_keys, group)}
        for group in groups
    }
    assert_rows_equal(
        result,
        [
            (*group, *compute_expected_measures(rows, filters, "sub_category" in by))
            for group, filters in filters_by_group.items()
        ],
    )


def test_simple_query_skips_unused_dimensions_and_distinct_counts(spark, awkward):
    plan = get_query_plan(
        bi_measure_query(spark, awkward, measures=["revenue"], by=["category"])
    )
    assert (
        "dim_products" in plan
        and "dim_customers" not in plan
        and "distinct" not in plan
    )


@pytest.mark.parametrize(
    "mistake", [{"measures": ["profit"]}, {"by": ["hour"]}, {"grain": "week"}]
)
def test_rejects_unknown_measure_field_or_grain(spark, awkward, mistake):
    with pytest.raises(ValueError, match="Unknown"):
        bi_measure_query(spark, awkward, **mistake)
