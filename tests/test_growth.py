"""Tests that disk I/O and per-task memory stay low as the fact table grows. All test data is synthetic."""

import re

import pytest
from pyspark.sql import DataFrame

from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    get_query_plan,
    collect_rows,
)
from tests.samples import calendar, customer, header, product, sale, write_tables
from tillstar.bi import queries as bi
from tillstar.bi.dashboards import dashboard_rows, build_dataset
from tillstar.bi.model import build_model, rejected_rows
from tillstar.marts import queries as marts
from tillstar.marts.catalog import SOURCE_TABLES, publish_views
from tillstar.models import recommendations
from tillstar.operators import joins, skew
from tillstar.operators.rollups import MAX_SMALL_ITEM_ROWS
from tillstar.plans.bi_refresh import run_bi_refresh
from tillstar.plans.full_refresh import run_full_refresh
from tillstar.sources import lines
from tillstar.sources.csv import read_csv, write_csv_star
from tillstar.sources.loads import replace_load
from tillstar.sources.parquet import read_raw_star
from tillstar.sources.schemas import SCHEMAS
from tillstar.sources.scratch import materialize
from tillstar.star import Star
from tillstar.statements import statement

ORDER_COUNT = 600


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    """Write a dataset of single-line orders for 20 customers who each buy 30 products."""
    order_numbers = range(ORDER_COUNT)
    return write_tables(
        tmp_path_factory.mktemp("shop"),
        fact_sales=[sale(f"O{i}", f"C{i % 20}", f"P{i % 41}") for i in order_numbers],
        dim_orders=[header(f"O{i}") for i in order_numbers],
        dim_customers=[customer(f"C{i}") for i in range(20)],
        dim_products=[product(f"P{i}", "Pantry") for i in range(41)],
        dim_date=calendar(),
    )


def test_full_refresh_joins_warehouse_once(spark, shop, tmp_path, monkeypatch):
    original_joined, fact_dfs = Star.joined, []
    monkeypatch.setattr(
        Star,
        "joined",
        lambda star, *names: fact_dfs.append(star.sales)
        or original_joined(star, *names),
    )
    write_csv_star(read_raw_star(spark, shop), f"{tmp_path}/exports")
    stages_df = run_full_refresh(spark, f"{tmp_path}/exports", f"{tmp_path}/target")
    assert [row[3:] for row in collect_rows(stages_df)] == [
        (ORDER_COUNT, 100.0 * ORDER_COUNT)
    ] * 4
    assert sum("revenue_band" in fact_df.columns for fact_df in fact_dfs) == 1


@pytest.mark.parametrize(
    ("content", "expected"),
    [
        (
            "\N{BOM}line_no,{0}\r\n7,P,a,b\r\n\r\n5,Q,a,b",
            [(7, "P", "b"), (5, "Q", "b")],
        ),
        ("\nline_no,{0}\n7,line_no,a,b\n", [(7, "line_no", "b")]),
        ("line_no,{0}\nline_no,{0}\n", [(None, "product_id", "sub_category")]),
        ("{0}\nline_no,a,b\n", [(2, "line_no", "b")]),
        ("old_line_no,{0}\n7,P,a,b\n", [(2, "P", "b")]),
    ],
)
def test_read_csv_treats_only_first_line_as_header(spark, tmp_path, content, expected):
    (tmp_path / "products.csv").write_bytes(
        content.format("product_id,category,sub_category").encode()
    )
    products_df = read_csv(spark, str(tmp_path), SCHEMAS["dim_products"], strict=False)
    assert_rows_equal(
        products_df.select("line_no", "product_id", "sub_category"), expected
    )


@pytest.fixture
def tasks(spark, awkward, as_if_large, monkeypatch) -> int:
    """Force the edge-case fact table to need more tasks than the session has cores or partitions; return that count."""
    fact_bytes = skew.estimated_bytes(read_raw_star(spark, awkward).sales)
    bytes_per_task = fact_bytes // (spark.sparkContext.defaultParallelism + 9)
    monkeypatch.setattr(skew, "TASK_BYTES", bytes_per_task)
    return fact_bytes // bytes_per_task + 1


def is_repartitioned_by(df: DataFrame, key: str, num_partitions: int) -> bool:
    return bool(
        re.search(
            rf"hashpartitioning\({key}#.*, {num_partitions}\), REPARTITION_BY_NUM",
            get_query_plan(df),
        )
    )


def test_product_mart_scales_partitions_with_fact_size(spark, awkward, tasks):
    result = marts.mart_product_performance(spark, awkward)
    assert is_repartitioned_by(result, "order_id", tasks) and is_repartitioned_by(
        result, "customer_id", tasks
    )
    assert_matches_sql(result, awkward, statement("marts", "mart_product_performance"))


def test_build_dataset_does_not_shuffle_single_line_orders(spark, shop):
    model = build_model(read_raw_star(spark, shop))
    result = build_dataset(
        "channel", materialize(dashboard_rows(model, {})), model.calendar, [2024], {}
    )
    assert [row.orders for row in result.collect()] == [ORDER_COUNT]
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([^)]+)", get_query_plan(result)
    )
    assert 0 < sum(map(float, shuffle_row_counts)) < ORDER_COUNT / 10


def test_retention_scales_partitions_with_fact_size(spark, awkward, tasks):
    result = bi.bi_customer_retention(spark, awkward)
    assert is_repartitioned_by(result, "buyer", tasks)
    assert_matches_sql(result, awkward, statement("bi", "bi_customer_retention"))


def test_customer_mart_scales_partitions_with_fact_size(spark, awkward, tasks):
    result = marts.mart_customer_segments(spark, awkward)
    assert is_repartitioned_by(result, "order_id", tasks)
    assert_matches_sql(result, awkward, statement("marts", "mart_customer_segments"))


def test_aggregate_views_exclude_label_columns_from_order_id_shuffle(
    spark, awkward, tasks, tmp_path
):
    raw_star = read_raw_star(spark, awkward)
    replace_load(
        spark,
        str(tmp_path),
        {f"raw_{name}": raw_star.table(name) for name in SOURCE_TABLES},
    )
    publish_views(spark, str(tmp_path), "grown")
    for name in (
        "mart_monthly_revenue",
        "mart_product_performance",
        "mart_customer_segments",
    ):
        view_df = spark.table(f"grown.{name}")
        shuffle_columns = re.findall(
            r"Input .*: (.*)\nArguments: hashpartitioning\(order_id",
            get_query_plan(view_df),
        )
        assert shuffle_columns and not re.search(
            "city|category", "".join(shuffle_columns)
        )
        assert is_repartitioned_by(
            view_df, "order_id", skew.task_count(spark.table("grown.raw_fact_sales"))
        )
        assert_matches_sql(view_df, awkward, statement("marts", name))


def test_time_drill_scales_partitions_and_does_not_expand_customer_ids(
    spark, awkward, tasks
):
    result = bi.bi_time_drill(spark, awkward)
    assert is_repartitioned_by(result, "order_id", tasks) and is_repartitioned_by(
        result, "customer_id", tasks
    )
    assert not re.search(r"Expand.*\nInput .*customer_id", get_query_plan(result))
    assert_matches_sql(result, awkward, statement("bi", "bi_time_drill"))


def test_recommendations_write_each_customer_basket_to_one_file(
    spark, shop, as_if_large, monkeypatch
):
    materialized = []
    monkeypatch.setattr(
        recommendations,
        "materialize",
        lambda df: materialized.append(materialize(df)) or materialized[-1],
    )
    recommendations.recommend_products(read_raw_star(spark, shop).sales)
    assert (
        materialized[0].select("customer_id", "_metadata.file_path").distinct().count()
        == 20
    )


def test_bi_refresh_does_not_materialize_exports_with_line_numbers(
    spark, shop, tmp_path, monkeypatch
):
    write_csv_star(
        read_raw_star(spark, shop), f"{tmp_path}/exports", compression="gzip"
    )
    copied_files = []
    monkeypatch.setattr(
        lines,
        "materialize",
        lambda df: copied_files.extend(df.inputFiles()) or materialize(df),
    )
    checks_df = run_bi_refresh(spark, f"{tmp_path}/exports", f"{tmp_path}/model")
    assert [row.matched_facts for row in checks_df.collect()] == [ORDER_COUNT] * 4
    assert {file.split("/")[-2] for file in copied_files} == {"dim_date.csv"}


def test_executive_cards_scale_partitions_with_fact_size(spark, awkward, tasks):
    result = bi.bi_executive_cards(spark, awkward)
    assert is_repartitioned_by(result, "order_id", tasks)
    assert_matches_sql(result, awkward, statement("bi", "bi_executive_cards"))


def test_customer_table_scales_partitions_with_fact_size(spark, awkward, tasks):
    result = bi.bi_customer_table(spark, awkward)
    assert is_repartitioned_by(result, "order_id", tasks)
    assert_matches_sql(result, awkward, statement("bi", "bi_customer_table"))


@pytest.fixture
def large_shop(spark, tmp_path, as_if_large, monkeypatch) -> str:
    """Write a dataset with duplicate, multi-customer, unmatched and null order IDs, but no hot keys.

    The task size is lowered so that the fact table needs more tasks than the session has cores.
    """
    days = ["2023-03-01", "2024-06-01", "2024-11-02"]
    order_numbers = range(ORDER_COUNT)
    sales = [sale(f"O{i % 550}", f"C{i % 20}", day=days[i % 3]) for i in order_numbers]
    sales += [
        sale("O99", "C19", day=days[0]),
        sale("unknown"),
        sale(None),
        sale("O7", None),
        sale("O8", day=None),
    ]
    headers = [header(f"O{i}", discount_pct=i % 30) for i in order_numbers]
    headers += [
        header("O1", "Cancelled", 50),
        header("O2", "Cancelled", 50, line_no=0),
        header(None),
    ]
    data_dir = write_tables(
        tmp_path / "large_shop",
        fact_sales=sales,
        dim_orders=headers,
        dim_customers=[customer(f"C{i % 18}") for i in range(20)],
        dim_products=[product("P1", "Pantry")],
        dim_date=calendar(),
    )
    fact_bytes = skew.estimated_bytes(read_raw_star(spark, data_dir).sales)
    monkeypatch.setattr(
        skew, "TASK_BYTES", fact_bytes // (spark.sparkContext.defaultParallelism + 9)
    )
    return data_dir


def get_shuffle_columns(df: DataFrame, key: str) -> list[str]:
    """Return the input columns of each shuffle that is hash-partitioned by the key."""
    return re.findall(
        rf"Input .*: (.*)\nArguments: hashpartitioning\({key}", get_query_plan(df)
    )


def count_header_shuffles(df: DataFrame) -> int:
    return sum(
        "order_date" not in columns for columns in get_shuffle_columns(df, "order_id")
    )


def aggregates_by_order_id(df: DataFrame) -> bool:
    return bool(re.search(r"Keys \[2\]: .*order_id", get_query_plan(df)))


def test_customer_mart_shuffles_headers_once_without_grouping_by_order_id(
    spark, large_shop
):
    result = marts.mart_customer_segments(spark, large_shop)
    assert count_header_shuffles(result) == 1 and not aggregates_by_order_id(result)
    assert_matches_sql(result, large_shop, statement("marts", "mart_customer_segments"))


def test_headers_with_hot_key_are_not_repartitioned_by_order_id(spark, awkward, tasks):
    assert not get_shuffle_columns(
        read_raw_star(spark, awkward).gathered("dim_orders").orders, "order_id"
    )


def test_rejected_rows_does_not_shuffle_dimension(spark, large_shop, monkeypatch):
    raw_star = read_raw_star(spark, large_shop)
    monkeypatch.setattr(
        joins, "BROADCAST_BYTES", skew.estimated_bytes(raw_star.orders) - 1
    )
    rejected_df = rejected_rows(
        raw_star.orders, materialize(build_model(raw_star).orders)
    )
    assert (
        "hashpartitioning" not in get_query_plan(rejected_df)
        and rejected_df.columns == raw_star.orders.columns
    )
    assert_rows_equal(
        rejected_df.select("order_id", "discount_pct"),
        [("O1", 50), ("O2", 2), (None, 0)],
    )


def test_executive_cards_shuffle_headers_once_without_grouping_by_order_id(
    spark, large_shop
):
    result = bi.bi_executive_cards(spark, large_shop)
    assert count_header_shuffles(result) == 1 and not aggregates_by_order_id(result)
    assert_matches_sql(result, large_shop, statement("bi", "bi_executive_cards"))


def test_customer_table_shuffles_headers_once_without_grouping_by_order_id(
    spark, large_shop
):
    result = bi.bi_customer_table(spark, large_shop)
    assert count_header_shuffles(result) == 1 and not aggregates_by_order_id(result)
    assert_matches_sql(result, large_shop, statement("bi", "bi_customer_table"))


def write_multi_line_orders(
    output_dir, order_sizes: list[tuple[str | None, int]]
) -> str:
    """Write orders with the given line counts, whose lines share some slicer values and differ or are null in others."""
    days = ["2023-03-01", "2024-03-01", "2024-11-02", None, "2024-11-02"]
    order_ids = [order_id for order_id, size in order_sizes for _ in range(size)]
    return write_tables(
        output_dir,
        fact_sales=[
            sale(order_id, f"C{i % 4}", f"P{i % 3}", days[i % 5])
            for i, order_id in enumerate(order_ids)
        ],
        dim_orders=[header(order_id, discount_pct=10) for order_id, _ in order_sizes],
        dim_customers=[
            customer("C0"),
            customer("C1", tier=None),
            customer("C2", "Agra"),
            customer("C2"),
        ],
        dim_products=[product("P0", "Pantry"), product("P1", "Clothing")],
        dim_date=calendar(),
    )


def test_cube_does_not_expand_ids_of_orders_spanning_multiple_cells(spark, tmp_path):
    data_dir = write_multi_line_orders(
        tmp_path, [(f"O{i}", 3) for i in range(ORDER_COUNT)]
    )
    result = bi.bi_slicer_cube(spark, data_dir)
    assert_matches_sql(result, data_dir, statement("bi", "bi_slicer_cube"))
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([^)]+)", get_query_plan(result)
    )
    assert 0 < max(map(float, shuffle_row_counts)) <= 3 * ORDER_COUNT


def test_cube_counts_are_exact_for_small_large_skewed_and_null_orders(
    spark, tmp_path, as_if_large
):
    order_sizes = [(f"O{size}", size) for size in range(1, MAX_SMALL_ITEM_ROWS + 3)] + [
        ("hot", 150),
        (None, 3),
    ]
    data_dir = write_multi_line_orders(tmp_path, order_sizes)
    assert_matches_sql(
        bi.bi_slicer_cube(spark, data_dir), data_dir, statement("bi", "bi_slicer_cube")
    )


def test_cube_scales_customer_id_partitions_with_fact_size(spark, awkward, tasks):
    result = bi.bi_slicer_cube(spark, awkward)
    pattern = rf"Input .*: (.*)\nArguments: hashpartitioning\(customer_id#\d+, {tasks}\), REPARTITION_BY_NUM"
    assert any(
        "category" in columns and "city" not in columns
        for columns in re.findall(pattern, get_query_plan(result))
    )
    assert_matches_sql(result, awkward, statement("bi", "bi_slicer_cube"))
