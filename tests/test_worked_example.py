"""Tests against hand-computed results for nine sales lines, chosen to show where the layers differ."""

from datetime import date

import pytest

from tests.compare import assert_rows_equal, collect_rows
from tests.samples import calendar, customer, frame, header, product, sale
from tillstar import Star
from tillstar.analysis import cohorts, cross_sell, customers, products, revenue
from tillstar.bi.executive import executive_cards
from tillstar.bi.measures import evaluate
from tillstar.bi.model import build_model
from tillstar.cleaning.calendar import build_calendar
from tillstar.cleaning.quality import (
    band_distribution,
    quality_summary,
    row_count_audit,
)
from tillstar.cleaning.tables import clean_star, filter_valid_sales, denormalize_sales
from tillstar.exploration.charts import chart_data
from tillstar.exploration.profile import correlation_matrix
from tillstar.kpis import customers as customer_kpis
from tillstar.kpis import orders as order_kpis
from tillstar.kpis import revenue as revenue_kpis
from tillstar.kpis.dashboard import METRIC_FORMATS, kpi_dashboard
from tillstar.marts import marts, staging


@pytest.fixture(scope="module")
def raw(spark) -> Star:
    tables = {
        "fact_sales": [
            sale("O1", "C1", "P1", "2022-01-01", amount=1000, price=1000),
            sale("O1", "C1", "P2", "2022-01-02", amount=700, price=700),
            sale("O2", None, "P1", "2022-03-10", amount=450, price=500),
            sale("O2", "C1", "P2", "2022-03-10", amount=4500, qty=2, price=2500),
            sale("O3", "C2", "P1", "2023-06-15", amount=20000, price=25000),
            sale("O4", "C2", "P1", "2024-02-29", amount=0, qty=0, price=900),
            sale("O5", "C3", "P2", "2024-12-30", amount=56000, price=80000),
            sale("O6", "C9", "P9", "2024-07-04", amount=50000, qty=5, price=10000),
            sale("O7", "C1", "P1", "2023-03-01", amount=1900, price=2000),
        ],
        "dim_customers": [
            customer("C1", "navi-mumbai", " Gold "),
            customer("C2", tier="silver"),
            customer("C3", tier="Diamond"),
        ],
        "dim_products": [
            product("P1", "Electronics", "Laptops"),
            product("P2", "Clothing", "Footwear"),
        ],
        "dim_orders": [
            header("O1"),
            header("O2", "Shipped", 10),
            header("O3", " Cancelled", 20),
            header("O4", "Pending", None),
            header("O5", "Returned", 30),
            header("O7", discount_pct=5),
        ],
        "dim_date": calendar(),
    }
    return Star.of(**{name: frame(spark, name, rows) for name, rows in tables.items()})


@pytest.fixture(scope="module")
def star(raw) -> Star:
    return clean_star(raw)


@pytest.fixture(scope="module")
def valid(star):
    return denormalize_sales(filter_valid_sales(star))


def test_lines_with_null_ids_are_dropped_before_deduplication(star):
    sales = star.sales.filter("order_id < 'O3'").select(
        "order_id", "product_id", "order_week", "revenue_band"
    )
    assert_rows_equal(sales, [("O1", "P1", 52, "micro"), ("O2", "P2", 10, "small")])


def test_nonstandard_tiers_rank_differently_in_each_layer(raw, star):
    def collect_tier_ranks(df) -> list:
        return [
            rank
            for (rank,) in collect_rows(df.orderBy("customer_id").select("tier_rank"))
        ]

    assert collect_tier_ranks(star.customers) == [3, 2, None]
    assert collect_tier_ranks(staging.stage_customers(raw.customers)) == [0, 0, 0]
    assert collect_tier_ranks(build_model(raw).customers) == [1, 1, 1]


def test_quality_reports(raw, star):
    expected_summary = (
        7,
        6,
        1,
        133400.0,
        133400 / 6,
        date(2022, 1, 1),
        date(2024, 12, 30),
        4,
        3,
    )
    assert_rows_equal(quality_summary(star.sales), [expected_summary])
    assert_rows_equal(
        band_distribution(star.sales),
        [("micro", 1), ("small", 2), ("medium", 1), ("large", 1), ("mega", 1)],
    )
    assert_rows_equal(
        row_count_audit({"raw": raw.sales, "wide": denormalize_sales(star)}),
        [("raw", 9, 9), ("wide", 7, 26)],
    )


def test_mart_keeps_duplicate_order_ids_and_zeroes_cancelled_revenue(raw):
    expected = [
        ("O1", 1000.0),
        ("O1", 700.0),
        ("O2", 4500.0),
        ("O3", 0.0),
        ("O5", 56000.0),
        ("O6", None),
        ("O7", 1900.0),
    ]
    assert_rows_equal(
        marts.sales_enriched(raw).select("order_id", "net_revenue"), expected
    )


def test_analyses_skip_empty_months_but_measures_do_not(raw, star):
    assert (
        revenue.monthly_growth(star)
        .filter("yr = 2022 AND mo = 3")
        .first()
        .mom_growth_pct
        == 350
    )
    assert collect_rows(
        evaluate(
            build_model(raw), ["mom_growth"], slicers={"year": [2022], "month": [3]}
        )
    ) == [(None,)]


def test_analyses(star):
    assert_rows_equal(revenue.sales_overview(star), [(7, 133400.0, 19057.14, 4, 3)])
    assert cohorts.cohort_retention(star).count() == 6
    assert_rows_equal(cross_sell.cross_sell_audience(star), [("C2", True)])
    assert_rows_equal(
        customers.declining_customers(star), [("C1", 5500.0, 1900.0, 0.0, -65.45)]
    )


def test_analyses_accept_custom_parameters(star):
    assert cohorts.cohort_retention(star, max_offset=14).count() == 7
    assert_rows_equal(
        cross_sell.cross_sell_audience(star, "Clothing", "Electronics", preview=0),
        [("C3", False)],
    )
    yoy_report = products.category_yoy(star, (2022, 2023))
    assert yoy_report.columns == ["category", "rev_2022", "rev_2023", "growth_1yr_pct"]
    assert collect_rows(yoy_report) == [
        ("Electronics", 1000, 21900, 2090),
        ("Clothing", 4500, None, None),
    ]


def test_kpis(valid):
    assert collect_rows(revenue_kpis.headline_kpis(valid))[0] == (
        "total_revenue",
        106000,
        21900,
        384.02,
        "₹1.06 L",
    )
    assert_rows_equal(
        revenue_kpis.discount_leakage(valid),
        [(130000.0, 106000.0, 24000.0, 2400 / 130, 106000 / 12)],
    )
    assert_rows_equal(order_kpis.order_rates(valid), [(2, 0.0, 50.0, 0.0, 3.0)])
    assert_rows_equal(order_kpis.channel_mix(valid), [("Web", 1, 56000.0, 5600 / 106)])
    assert_rows_equal(
        customer_kpis.new_vs_returning(valid, 2023), [(2, 1, 1, 50.0, 50.0)]
    )


def test_headline_kpis_when_prior_year_has_no_sales(valid):
    kpis = revenue_kpis.headline_kpis(valid, 2022, 2021).select(
        "metric", "prior_value", "yoy_pct", "display"
    )
    assert collect_rows(kpis) == [
        ("total_revenue", 0, None, "₹5,500"),
        ("avg_order_value", None, None, "₹2,750"),
        ("revenue_per_customer", None, None, "₹5,500"),
        ("total_orders", 0, None, "2"),
        ("active_customers", 0, None, "1"),
    ]


def test_dashboard_includes_every_metric(valid):
    rows = {(row.metric, row.label): row for row in kpi_dashboard(valid).collect()}
    expected_metrics = [
        metric for section in METRIC_FORMATS.values() for metric in section
    ]
    assert list(dict.fromkeys(metric for metric, _ in rows)) == expected_metrics
    assert rows["discount_leakage", None].display == "₹24,000"
    assert rows["median_ltv", None].display == "₹35,000"
    assert rows["channel_revenue_pct", "Web"].display == "52.8%"
    assert rows["category_revenue_pct", "Clothing"].bar == "█" * 26
    assert rows["avg_order_value_at_discount", "30"].display == "₹56,000"
    assert rows["units_per_order", None].display == "3.00"


def test_single_chart_data_and_constant_column_correlation(star):
    denormalized = denormalize_sales(star)
    categories = chart_data(denormalized, ["category"]).select(
        "label", "orders", "revenue"
    )
    assert_rows_equal(
        categories, [("Electronics", 4, 22900.0), ("Clothing", 2, 60500.0)]
    )
    matrix = correlation_matrix(
        denormalized.filter("qty = 1"), ["qty", "total_amount"]
    ).dropna()
    assert_rows_equal(matrix, [("total_amount", "total_amount", 4, 1.0)])


def test_executive_cards_accept_as_of_date_and_targets(raw):
    cards = executive_cards(build_model(raw), as_of=(3, 1), targets={2022: 3400})
    expected = [(2022, 1700.0, 0.5), (2023, 1900.0, 1900 / 6650), (2024, 0.0, 0.0)]
    assert_rows_equal(cards.select("year", "revenue_ytd", "target_progress"), expected)


def test_generated_calendar_matches_exported_calendar(spark, raw):
    assert_rows_equal(
        build_calendar(spark, date(2022, 1, 1), date(2024, 12, 31)), raw.calendar
    )
