"""Test how often jobs scan their tables, and that shared scans do not change results. All data is synthetic."""

import re
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, collect_rows, run_sql
from tests.samples import calendar, customer, header, product, sale, write_tables
from tillstar import star
from tillstar.cleaning.tables import read_clean_star, denormalize_sales
from tillstar.exploration.profile import profile_columns
from tillstar.kpis.dashboard import kpi_dashboard
from tillstar.kpis.revenue import aggregate_by_customer_year
from tillstar.marts.catalog import VIEWS
from tillstar.marts.views import register_views
from tillstar.operators import skew
from tillstar.plans.full_refresh import run_full_refresh
from tillstar.plans.queries import warehouse_catalog_publish
from tillstar.sources.csv import write_csv_star
from tillstar.sources.parquet import read_raw_star
from tillstar.sources.scratch import materialize
from tillstar.statements import statement

ORDER_COUNT = 600


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    ids = range(ORDER_COUNT)
    return write_tables(
        tmp_path_factory.mktemp("shop"),
        fact_sales=[sale(f"O{i}", f"C{i % 20}", f"P{i % 7}") for i in ids],
        dim_orders=[header(f"O{i}") for i in ids],
        dim_customers=[customer(f"C{i}") for i in range(20)],
        dim_products=[product(f"P{i}", "Pantry") for i in range(7)],
        dim_date=calendar(),
    )


@pytest.fixture
def computed(spark, monkeypatch) -> list[DataFrame]:
    """Record every DataFrame that is collected, counted or written during the test."""
    dfs, df_class = [], type(spark.range(0))

    def spy_on(action: Callable) -> Callable:
        return lambda df: dfs.append(df) or action(df)

    for name in ("collect", "count", "toArrow"):
        monkeypatch.setattr(df_class, name, spy_on(getattr(df_class, name)))
    monkeypatch.setattr(df_class, "write", property(spy_on(df_class.write.fget)))
    return dfs


def count_scans(dfs: list[DataFrame], *columns: str) -> int:
    """Count scans of Parquet tables containing all the given columns in the DataFrames' optimized plans."""
    plans = "".join(df._jdf.queryExecution().optimizedPlan().toString() for df in dfs)
    return sum(
        all(f"{name}#" in relation for name in columns)
        for relation in re.findall(r"Relation (.*) parquet", plans)
    )


def test_full_refresh_stages_share_scans(spark, shop, tmp_path, computed):
    write_csv_star(read_raw_star(spark, shop), f"{tmp_path}/exports")
    run_full_refresh(spark, f"{tmp_path}/exports", f"{tmp_path}/target")
    wide_sales_scans = count_scans(computed, "revenue_band", "city")
    cleaned_fact_scans = count_scans(computed, "revenue_band") - wide_sales_scans
    landed_fact_scans = count_scans(computed, "unreadable", "qty")
    assert (wide_sales_scans, cleaned_fact_scans, landed_fact_scans) == (12, 4, 6)


def test_full_refresh_of_empty_exports_reports_zero_totals(spark, tmp_path):
    write_csv_star(
        read_raw_star(spark, write_tables(tmp_path / "empty")), f"{tmp_path}/exports"
    )
    stages = run_full_refresh(spark, f"{tmp_path}/exports", f"{tmp_path}/target")
    assert [row[2:] for row in collect_rows(stages)] == [("completed", 0, 0.0)] * 4


@pytest.mark.parametrize("years", [(2024, 2023), (2030, 2024)])
def test_preaggregating_by_customer_year_preserves_kpis(spark, awkward, years):
    df = materialize(
        denormalize_sales(read_clean_star(spark, awkward)).filter("is_valid")
    )
    assert_rows_equal(
        kpi_dashboard(df, *years, materialize(aggregate_by_customer_year(df))),
        kpi_dashboard(df, *years),
    )


def test_profile_handles_booleans_null_columns_and_multiple_column_batches(spark):
    flags = {
        "never": "id > 9",
        "always": "id < 9",
        "once": "id = 0",
        "unknown": "boolean(null)",
    }
    columns = (
        flags
        | {"blank": "string(null)"}
        | {f"plus_{i}": f"id + {i}" for i in range(20)}
    )
    profile = profile_columns(
        spark.range(4).select(
            *[F.expr(expr).alias(name) for name, expr in columns.items()]
        )
    )
    expected = [
        ("never", 4, 0.0, 0.0, 0.0),
        ("always", 4, 1.0, 1.0, 1.0),
        ("once", 4, 0.25, 0.0, 1.0),
    ]
    expected += [(name, 0, None, None, None) for name in ("unknown", "blank")]
    expected += [(f"plus_{i}", 4, i + 1.5, i + 0.0, i + 3.0) for i in range(20)]
    assert_rows_equal(profile.drop("unique_count", "std_value"), expected)


def test_views_on_large_fact_table_detect_order_header_skew_once(
    spark, shop, as_if_large, monkeypatch
):
    hot_key_calls = []
    monkeypatch.setattr(skew, "TASK_BYTES", 1)
    monkeypatch.setattr(
        star,
        "hot_keys",
        lambda df, key: hot_key_calls.append((*df.inputFiles(), key)) or [],
    )
    register_views(read_raw_star(spark, shop))
    assert hot_key_calls and len(hot_key_calls) == len(set(hot_key_calls))


def test_aggregate_view_checks_share_one_order_header_scan(
    spark, awkward, tmp_path, computed
):
    report = warehouse_catalog_publish(spark, awkward, str(tmp_path), "shared_passes")
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in computed]
    final_plans = "".join(plan.partition("== Initial Plan ==")[0] for plan in plans)
    # One scan each for the staging view and the enriched mart, and one shared by the three aggregate marts.
    assert len(re.findall(r"FileScan parquet \S*raw_dim_orders", final_plans)) == 3
    expected_counts = [
        (name, len(run_sql(awkward, statement("marts", name)))) for name in VIEWS
    ]
    assert (
        list(dict.fromkeys(collect_rows(report.select("view_name", "row_count"))))
        == expected_counts
    )


def test_publish_report_includes_every_column_of_empty_views(spark, tmp_path):
    report = warehouse_catalog_publish(
        spark, write_tables(tmp_path / "empty"), f"{tmp_path}/landing", "empty_views"
    )
    expected = [
        (name, column, 0, 0)
        for name in VIEWS
        for column in spark.table(f"empty_views.{name}").columns
    ]
    assert collect_rows(report.drop("value_total")) == expected
