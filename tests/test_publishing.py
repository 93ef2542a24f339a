"""Test publishing of catalog views and dashboard datasets."""

import pytest

from tests.compare import assert_rows_equal, collect_rows, run_sql
from tests.samples import frame, sale
from tillstar import cli
from tillstar.bi.measures import evaluate
from tillstar.bi.model import build_model
from tillstar.concurrency import run_concurrently
from tillstar.marts import queries as marts
from tillstar.marts.catalog import VIEWS
from tillstar.plans.publish import run_dashboard_publish
from tillstar.plans.queries import warehouse_catalog_publish
from tillstar.sources.loads import replace_load
from tillstar.sources.parquet import read_raw_star, read_stored_table, replace_table
from tillstar.star import TABLES
from tillstar.statements import statement


def test_published_views_are_visible_in_new_session_and_reflect_reload(
    spark, awkward, no_sales, tmp_path
):
    assert {
        row[2:4] for row in collect_rows(warehouse_catalog_publish(spark, no_sales))
    } >= {(0, 0)}
    report = warehouse_catalog_publish(spark, awkward, str(tmp_path))
    expected = []
    for name in VIEWS:
        view = run_sql(awkward, statement("marts", name))
        for column, values in zip(view.column_names, view.columns):
            is_numeric = not str(values.type).startswith(("string", "date"))
            total = float(sum(values.drop_null().to_pylist())) if is_numeric else None
            expected.append((name, column, len(view), values.null_count, total))
    assert_rows_equal(report, expected)

    def assert_view_matches_query(name: str) -> None:
        published_df = spark.newSession().table(f"sales.{name}")
        expected_df = getattr(marts, name)(spark, awkward)
        assert published_df.dtypes == expected_df.dtypes
        assert_rows_equal(published_df, expected_df)

    run_concurrently(spark, VIEWS, assert_view_matches_query)
    cli.main(["publish-views", str(tmp_path)], spark)
    replace_table(
        frame(spark, "fact_sales", [sale("new", "new", "new", qty=3)]),
        f"{tmp_path}/raw_fact_sales",
    )
    assert_rows_equal(
        spark.newSession().sql(
            "SELECT year_month, units_sold FROM sales.mart_monthly_revenue"
        ),
        [(202406, 3)],
    )


def test_sliced_dashboards_match_measures_and_overwrite_previous_output(
    spark, awkward, tmp_path
):
    model = build_model(read_raw_star(spark, awkward))
    slicers = {"quarter": [2, 4], "category": ["Clothing", None]}
    replace_load(
        spark, f"{tmp_path}/model", {name: model.table(name) for name in TABLES}
    )
    publish_args = (spark, f"{tmp_path}/model", f"{tmp_path}/pages")
    run_dashboard_publish(*publish_args, [2022])
    report = run_dashboard_publish(*publish_args, [2024, 2030], slicers)
    assert {row[2:] for row in collect_rows(report.filter("bookmark = 2030"))} == {
        (0, None, None)
    }

    for name, group_cols in {
        "total": [],
        "month": ["month"],
        "channel_status": ["channel", "status"],
    }.items():
        published_df = read_stored_table(
            spark, f"{tmp_path}/pages/{name}"
        ).withColumnRenamed("revenue_yoy", "yoy_growth")
        published_df = published_df.drop(
            "bookmark", "orders_yoy", "aov_yoy", "gross_revenue"
        )
        expected_df = evaluate(
            model,
            published_df.columns[len(group_cols) :],
            group_cols,
            slicers | {"year": [2024]},
        )
        assert_rows_equal(
            published_df, expected_df.filter("orders > 0 OR units IS NOT NULL")
        )
    with pytest.raises(ValueError, match="Unknown slicer"):
        run_dashboard_publish(*publish_args, slicers={"status": ["Placed"]})
