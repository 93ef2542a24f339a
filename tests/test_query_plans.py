"""Test the scans and shuffles that queries perform when tables are too large to broadcast."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.compare import get_query_plan, collect_rows
from tests.samples import customer, header, product, sale, write_tables
from tillstar import star
from tillstar.analysis import queries as analysis
from tillstar.bi import queries as bi
from tillstar.cleaning import queries as cleaning
from tillstar.kpis import queries as kpis
from tillstar.marts import queries as marts
from tillstar.marts.views import register_views
from tillstar.sources.parquet import read_raw_star

ORDER_COUNT = 1200


def uniform_tables() -> dict[str, list[dict]]:
    ids = range(ORDER_COUNT)
    return {
        "fact_sales": [sale(f"O{i}", f"C{i}", f"P{i}") for i in ids],
        "dim_orders": [header(f"O{i}") for i in ids],
        "dim_customers": [customer(f"C{i}") for i in ids],
        "dim_products": [product(f"P{i}", "Pantry") for i in ids],
    }


@pytest.fixture(scope="module")
def even(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("even"), **uniform_tables())


def test_scans_use_column_pruning_and_predicate_pushdown(spark, even):
    plan = get_query_plan(analysis.monthly_growth(spark, even))
    (read_schema,) = re.findall(r"ReadSchema: (.*)", plan)
    assert not re.search("qty|unit_price|received_at", read_schema)
    assert "IsNotNull(customer_id)" in plan
    assert "GreaterThan(qty,0)" in get_query_plan(
        marts.mart_monthly_revenue(spark, even)
    )


@pytest.mark.parametrize(
    "query",
    [analysis.channel_status_sales, kpis.kpi_order_rates, bi.bi_discount_analysis],
)
def test_fact_and_orders_tables_are_each_shuffled_once(spark, even, as_if_large, query):
    plan = get_query_plan(query(spark, even))
    assert plan.count("hashpartitioning(order_id") == 2 and "Broadcast" not in plan


def test_monthly_mart_plan_has_no_expand_operator(spark, even, as_if_large):
    assert "Expand" not in get_query_plan(marts.mart_monthly_revenue(spark, even))


def test_views_detect_skew_once_per_table_and_join_key(
    spark, even, as_if_large, monkeypatch
):
    hot_key_calls = []
    monkeypatch.setattr(
        star,
        "hot_keys",
        lambda df, key: hot_key_calls.append((*df.inputFiles(), key)) or [],
    )
    register_views(read_raw_star(spark, even))
    assert hot_key_calls and len(hot_key_calls) == len(set(hot_key_calls))


@pytest.mark.parametrize("query", [cleaning.wide_sales, marts.mart_sales_enriched])
@pytest.mark.parametrize(
    ("table", "crowd"),
    [
        ("fact_sales", [sale(f"extra{i}", "C1", "P1") for i in range(ORDER_COUNT)]),
        ("dim_orders", [header("O1")] * ORDER_COUNT),
    ],
    ids=["one customer and product", "one order header"],
)
def test_skewed_join_key_is_distributed_across_partitions(
    spark, tmp_path, as_if_large, query, table, crowd
):
    tables = uniform_tables()
    tables[table] += crowd
    result = query(spark, write_tables(tmp_path, **tables))
    partition_sizes = [
        row_count
        for _, row_count in collect_rows(result.groupBy(spark_partition_id()).count())
    ]
    assert (
        sum(partition_sizes) == 2 * ORDER_COUNT
        and max(partition_sizes) < ORDER_COUNT / 2
    )
