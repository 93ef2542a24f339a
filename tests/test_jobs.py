"""End-to-end tests of the batch jobs, from CSV exports to stored outputs, using the CLI where a command exists."""

import logging
import shutil
from datetime import date
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    get_query_plan,
    collect_rows,
    run_sql,
)
from tillstar import cli
from tillstar.bi.measures import evaluate
from tillstar.bi.model import build_model, read_model
from tillstar.cleaning.tables import read_clean_star
from tillstar.plans import full_refresh
from tillstar.plans.bi_refresh import run_bi_refresh
from tillstar.plans.etl import run_etl
from tillstar.plans.full_refresh import StageFailed, run_full_refresh
from tillstar.plans.reports import ANALYSES, run_analysis_export
from tillstar.sources.csv import write_csv_star
from tillstar.sources.parquet import read_raw_star, read_stored_table
from tillstar.sources.warehouse import (
    read_warehouse,
    filter_trailing_days,
    write_warehouse,
)
from tillstar.star import TABLES
from tillstar.statements import statement, prepend_shared_ctes


@pytest.fixture(scope="module")
def exports(spark, awkward, tmp_path_factory) -> str:
    export_dir = str(tmp_path_factory.mktemp("exports"))
    write_csv_star(read_raw_star(spark, awkward), export_dir)
    return export_dir


@pytest.fixture(scope="module")
def refresh(spark, exports, tmp_path_factory) -> tuple[str, list[tuple]]:
    """Return the target path and result rows of a full refresh that was rerun after failing in its second stage."""
    target_dir = tmp_path_factory.mktemp("refreshed")

    def fail_after_partial_write(*_) -> None:
        (target_dir / "landing/raw_fact_sales").mkdir(parents=True)
        (target_dir / "landing/raw_fact_sales/part-0.parquet").write_text("half a file")
        raise OSError("disk full")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StageFailed, match="'elt'"
    ):
        patch.setattr(full_refresh, "run_elt", fail_after_partial_write)
        run_full_refresh(spark, exports, str(target_dir))
    assert not (target_dir / "eda").exists()
    with pytest.raises(FileNotFoundError, match="no finished table"):
        read_stored_table(spark, f"{target_dir}/landing/raw_fact_sales")
    return str(target_dir), collect_rows(
        run_full_refresh(spark, exports, str(target_dir))
    )


@pytest.fixture(scope="module")
def target(refresh) -> str:
    return refresh[0]


def test_each_stage_reports_sales_control_totals(awkward, refresh):
    stage_sources = {
        "etl": "sales",
        "elt": "enriched",
        "eda": "wide",
        "kpi": "wide WHERE is_valid",
    }
    totals_sql = "SELECT count(*), sum(total_amount)::DOUBLE FROM "
    totals = {
        stage: collect_rows(run_sql(awkward, prepend_shared_ctes(totals_sql + source)))[
            0
        ]
        for stage, source in stage_sources.items()
    }
    assert_rows_equal(
        refresh[1],
        [
            (stage_no, stage, "completed", *totals[stage])
            for stage_no, stage in enumerate(stage_sources, 1)
        ],
    )


@pytest.mark.parametrize("table", TABLES)
def test_warehouse_contains_cleaned_tables(spark, awkward, target, table):
    assert_rows_equal(
        read_warehouse(spark, f"{target}/warehouse").table(table),
        read_clean_star(spark, awkward).table(table),
    )


@pytest.mark.parametrize(
    ("output", "package", "name"),
    [
        ("warehouse/quality/summary", "cleaning", "dq_summary"),
        ("warehouse/quality/revenue_bands", "cleaning", "band_distribution"),
        ("eda/charts", "plans", "eda_report"),
        ("eda/column_profile", "exploration", "profile_columns"),
        ("eda/histograms", "exploration", "amount_histograms"),
        ("eda/city_tier_matrix", "exploration", "city_tier_matrix"),
        ("eda/correlations", "exploration", "correlation_matrix"),
        ("eda/box_statistics", "exploration", "tier_box_stats"),
        ("eda/outlier_summary", "exploration", "outlier_summary"),
    ],
)
def test_stored_reports_match_reference_sql(
    spark, awkward, target, output, package, name
):
    assert_matches_sql(
        read_stored_table(spark, f"{target}/{output}"),
        awkward,
        statement(package, name),
    )


def test_kpi_report_matches_individual_kpi_queries(spark, awkward, target):
    report_rows = read_stored_table(spark, f"{target}/kpi/kpi_report").collect()
    report = {(row.metric, row.label): row.value for row in report_rows}
    for name in (
        "kpi_discount_leakage",
        "kpi_order_rates",
        "kpi_new_vs_returning",
        "kpi_customer_lifetime",
    ):
        (expected,) = run_sql(awkward, statement("kpis", name)).to_pylist()
        assert {metric: report[metric, None] for metric in expected} == pytest.approx(
            expected
        )
    for channel, _, revenue, _ in collect_rows(
        run_sql(awkward, statement("kpis", "kpi_channel_mix"))
    ):
        assert report["channel_revenue", channel] == pytest.approx(revenue)


def test_analysis_export_writes_all_analyses(spark, awkward, target, tmp_path):
    row_counts = {
        name: count
        for name, count, _ in collect_rows(
            run_analysis_export(spark, f"{target}/warehouse", str(tmp_path))
        )
    }
    assert len(row_counts) == 16
    for name, analysis in ANALYSES.items():
        stored_df = read_stored_table(spark, f"{tmp_path}/{name}")
        assert stored_df.count() == row_counts[name]
        assert_matches_sql(stored_df, awkward, statement("analysis", analysis.__name__))
    scores = pq.read_table(tmp_path / "rfm_segments")["total_rfm_score"].to_pylist()
    assert scores == sorted(scores, reverse=True)


def test_warehouse_supports_partition_pruning_pushdown_and_bloom_filters(spark, target):
    sales_df = read_warehouse(spark, f"{target}/warehouse").sales
    one_week_plan = get_query_plan(filter_trailing_days(sales_df, date(2024, 4, 1), 7))
    assert "order_month" in one_week_plan.split("PartitionFilters")[1].splitlines()[0]
    assert "EqualTo(customer_id,C1)" in get_query_plan(
        sales_df.filter("customer_id = 'C1'")
    )
    file_glob = f"{target}/warehouse/fact_sales/*/*/*.parquet"
    bloom_filter_sql = f"SELECT DISTINCT path_in_schema FROM parquet_metadata('{file_glob}') WHERE bloom_filter_offset IS NOT NULL"
    assert ("order_id",) in duckdb.sql(bloom_filter_sql).fetchall()


def test_malformed_export_leaves_stored_tables_unchanged(
    spark, exports, target, tmp_path
):
    source_dir = shutil.copytree(exports, tmp_path / "exports")
    # Add a synthetic file with a non-numeric line_no.
    (source_dir / "dim_products.csv/more.csv").write_text(
        "line_no,product_id,category,sub_category\nfirst,P,A,B\n"
    )
    paths_before = sorted(Path(target).rglob("*"))
    with pytest.raises(StageFailed, match="'etl'") as exc_info:
        run_full_refresh(spark, str(source_dir), target)
    assert "Malformed value in column line_no: first" in str(exc_info.value.__cause__)
    with pytest.raises(Exception, match="Malformed value"):
        run_bi_refresh(spark, str(source_dir), f"{target}/model")
    assert sorted(Path(target).rglob("*")) == paths_before


def test_read_warehouse_rejects_tables_from_different_loads(
    spark, awkward, target, tmp_path
):
    warehouse_dir = str(shutil.copytree(f"{target}/warehouse", tmp_path / "warehouse"))
    write_warehouse(read_clean_star(spark, awkward), warehouse_dir, ["dim_products"])
    with pytest.raises(RuntimeError, match="different loads"):
        read_warehouse(spark, warehouse_dir)


def test_etl_reconciles_row_counts_and_logs_quality_findings(
    spark, awkward, exports, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "tillstar"):
        control_totals = {
            row[0]: row[1:5]
            for row in collect_rows(run_etl(spark, exports, str(tmp_path)))
        }
    audit = dict(collect_rows(run_sql(awkward, statement("cleaning", "dq_audit"))))
    checks = ["rows_read", "dropped_null_id", "duplicates_removed", "rows_kept"]
    assert control_totals["fact_sales"] == tuple(audit[check] for check in checks)
    assert control_totals["dim_orders"] == (1400, 0, 0, 1400)
    non_positive_message = f"{audit['non_positive_amount']} sales have a non-positive"
    for message in (
        f"'qty': {audit['null_qty']}",
        non_positive_message,
        "Quality report",
    ):
        assert message in caplog.text


def test_bi_refresh_quarantines_rows_violating_many_to_one(
    spark, awkward, exports, tmp_path
):
    model_dir = f"{tmp_path}/model"
    checks = {
        row.dimension: row
        for row in run_bi_refresh(spark, exports, model_dir).collect()
    }
    raw_star = read_raw_star(spark, awkward)
    model = read_model(spark, model_dir)
    assert {
        row.null_key_facts + row.orphan_facts + row.matched_facts
        for row in checks.values()
    } == {1500}
    rejected_df = read_stored_table(spark, f"{model_dir}/rejected/dim_orders")
    assert_rows_equal(model.orders.union(rejected_df), raw_star.orders)
    assert checks["dim_orders"].rejected_rows == rejected_df.count()
    assert (
        checks["dim_orders"].model_rows
        == raw_star.orders.select("order_id").dropna().distinct().count()
    )

    cli_args = [
        "--measures",
        "revenue",
        "yoy_growth",
        "--by",
        "tier_rank",
        "--slicers",
        '{"year": [2024]}',
    ]
    cli.main(["measures", model_dir, *cli_args, "--save", f"{tmp_path}/answer"], spark)
    expected = evaluate(
        build_model(raw_star),
        ["revenue", "yoy_growth"],
        ["tier_rank"],
        {"year": [2024]},
    )
    assert_rows_equal(collect_rows(pq.read_table(tmp_path / "answer")), expected)


def test_views_and_tables_are_queryable_by_name_in_new_session(
    spark, awkward, target, tmp_path
):
    path_args = ["--warehouse", f"{target}/warehouse", "--landing", f"{target}/landing"]
    query = "SELECT * FROM mart_monthly_revenue WHERE EXISTS (SELECT * FROM fact_sales)"
    cli.main(
        ["sql", query, *path_args, "--save", f"{tmp_path}/answer"], spark.newSession()
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/answer"),
        awkward,
        statement("marts", "mart_monthly_revenue"),
    )
