"""Streaming jobs that fail mid-batch and restart must match a single batch run over all rows."""

import os
import time
from collections import defaultdict
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import spark_partition_id

from tests.compare import assert_rows_equal, get_query_plan, collect_rows
from tests.samples import NOON, make_arrow_table, edge_case_tables, frame, header, sale
from tillstar.operators import joins
from tillstar.sources.literals import create_literal_df
from tillstar.sources.parquet import read_with_declared_schema, replace_table
from tillstar.sources.schemas import SALE_COLUMNS
from tillstar.sources.scratch import materialize
from tillstar.streaming import matching
from tillstar.streaming.feeds import read_feed
from tillstar.streaming.matching import (
    finalize_order_matches,
    stream_order_matches,
    read_late_arrival_counts,
    join_arrivals,
)
from tillstar.streaming.sales import keep_arrival_quality, keep_clean_sales
from tillstar.streaming.totals import (
    keep_customer_lifetime,
    stream_monthly_revenue,
    compute_monthly_totals,
    count_order_headers,
)

TABLES = edge_case_tables()
LINES = TABLES["fact_sales"]
HEADERS = TABLES["dim_orders"]


def has_ids(line: dict) -> bool:
    return None not in (line["order_id"], line["customer_id"], line["product_id"])


def is_valid(line: dict) -> bool:
    return (line["total_amount"] or 0) > 0 and (line["qty"] or 0) > 0


def group_rows(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def append_to_feed(spark, folder: Path, table: str, *files: list[dict]):
    """Write files with increasing modification times and return a stream that reads one file per micro-batch."""
    folder.mkdir(exist_ok=True)
    for rows in files:
        file_index = len(list(folder.iterdir()))
        pq.write_table(make_arrow_table(table, rows), folder / f"{file_index}.parquet")
        os.utime(
            folder / f"{file_index}.parquet",
            (time.time(), time.time() - 100 + file_index),
        )
    return read_feed(spark, str(folder), table, files_per_batch=1)


@pytest.fixture(params=[False, True], ids=["batch unrecorded", "batch recorded"])
def stopped_and_resumed(spark, tmp_path, stop_at_commit, request):
    def run(job, stop_at: int = 2):
        stop_at_commit(stop_at, recorded=request.param)
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            job(
                append_to_feed(
                    spark, tmp_path / "feed", "fact_sales", LINES[0::3], LINES[1::3]
                ),
                f"{tmp_path}/target",
            )
        return job(
            append_to_feed(spark, tmp_path / "feed", "fact_sales", LINES[2::3]),
            f"{tmp_path}/target",
        )

    return run


def test_clean_sales(spark, tmp_path, stopped_and_resumed):
    lines_by_order = group_rows(filter(has_ids, LINES), lambda line: line["order_id"])
    first_lines = [
        min(lines, key=lambda line: line["line_no"])
        for lines in lines_by_order.values()
    ]
    expected = [
        (*map(line.get, ("line_no", *SALE_COLUMNS)), is_valid(line))
        for line in first_lines
    ]
    assert_rows_equal(stopped_and_resumed(keep_clean_sales), expected)
    quarantined = spark.read.parquet(f"{tmp_path}/target/quarantine").select("line_no")
    assert_rows_equal(
        quarantined, [(line["line_no"],) for line in LINES if not has_ids(line)]
    )


def test_arrival_quality(stopped_and_resumed):
    expected = []
    for day, lines in group_rows(
        LINES, lambda line: line["received_at"].date()
    ).items():
        delays = [
            (day - line["order_date"]).days for line in lines if line["order_date"]
        ]
        failure_counts = [
            sum(not check(line) for line in lines) for check in (has_ids, is_valid)
        ]
        timing_counts = [
            len(lines) - len(delays),
            sum(delay > 1 for delay in delays),
            sum(delay < 0 for delay in delays),
        ]
        amount = sum(
            line["total_amount"] for line in lines if has_ids(line) and is_valid(line)
        )
        expected.append(
            (day, len(lines), *failure_counts, *timing_counts, float(amount))
        )
    assert_rows_equal(stopped_and_resumed(keep_arrival_quality), expected)


def test_monthly_revenue(spark, stopped_and_resumed):
    headers_by_order = group_rows(HEADERS, lambda row: row["order_id"])
    groups = defaultdict(list)
    for line in filter(is_valid, filter(has_ids, LINES)):
        month = (
            line["order_date"]
            and line["order_date"].year * 100 + line["order_date"].month
        )
        for match in headers_by_order[line["order_id"]] or [None]:
            net = match and line["total_amount"] * (
                (match["status"] or "").strip(" ") != "Cancelled"
            )
            groups[
                month, match and match["channel"] and match["channel"].strip(" ")
            ].append((line["qty"], net))
    expected = []
    for group_key, lines in groups.items():
        net_amounts = [net for _, net in lines if net is not None]
        expected.append(
            (
                *group_key,
                len(lines),
                sum(qty for qty, _ in lines),
                float(sum(net_amounts)) if net_amounts else None,
            )
        )
    orders = frame(spark, "dim_orders", HEADERS)
    assert_rows_equal(
        stopped_and_resumed(
            lambda feed, target: stream_monthly_revenue(feed, orders, target)
        ),
        expected,
    )


def test_headers_are_preaggregated_and_pruned_by_small_batch_keys(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 5000)
    headers = count_order_headers(
        frame(spark, "dim_orders", [header(f"O{max(i, 999)}") for i in range(3000)])
    )
    assert get_query_plan(headers).index("partial_count") < get_query_plan(
        headers
    ).index("hashpartitioning")
    schema = "order_id string, year_month int, lines long, units long, amount long"
    batch = materialize(create_literal_df(spark, [("O999", 202406, 1, 2, 3)], schema))
    totals = compute_monthly_totals(batch, materialize(headers))
    assert "BroadcastHashJoin LeftSemi" in get_query_plan(
        totals
    ) and "GreaterThanOrEqual(order_id,O999)" in get_query_plan(totals)
    assert_rows_equal(totals, [(202406, "Web", 1000, 2000, 3000)])


@pytest.mark.parametrize(
    "stop_at", [1, 2], ids=["in its first batch", "in its second batch"]
)
def test_customer_lifetime(stopped_and_resumed, stop_at):
    expected = []
    for customer_id, lines in group_rows(
        filter(is_valid, filter(has_ids, LINES)), lambda line: line["customer_id"]
    ).items():
        dates = sorted(line["order_date"] for line in lines if line["order_date"])
        date_span = (
            (dates[0], dates[-1], (dates[-1] - dates[0]).days)
            if dates
            else (None, None, None)
        )
        spend = float(sum(line["total_amount"] for line in lines))
        expected.append(
            (customer_id, len({line["order_id"] for line in lines}), spend, *date_span)
        )
    assert_rows_equal(stopped_and_resumed(keep_customer_lifetime, stop_at), expected)


def test_empty_feed_returns_empty_table(spark, tmp_path):
    assert keep_clean_sales(
        append_to_feed(spark, tmp_path / "feed", "fact_sales"), f"{tmp_path}/target"
    ).isEmpty()


def test_order_matching(spark, tmp_path, monkeypatch):
    day = timedelta(hours=24)
    microsecond = timedelta(microseconds=1)
    edge_cases = {None: NOON, "unset clock": NOON.replace(1970, 1, 1, 0)}
    sales, headers = (
        [make_row(order_id, received_at=ts) for order_id, ts in edge_cases.items()]
        for make_row in (sale, header)
    )
    for i in range(40):
        ts = NOON + i * day
        sales += [
            sale(order_id, received_at=ts)
            for order_id in (f"O{i}", "recurring", f"lone{i}")
        ]
        offsets = [-day - microsecond, -day, day, day + microsecond][i % 3 :: 2]
        headers += [header(f"O{i}", received_at=ts + offset) for offset in offsets]
        headers += [header("recurring", received_at=ts)] * (i % 4 == 0)
    sales, headers = (
        [
            row | {"line_no": line_no}
            for line_no, row in enumerate(
                sorted(rows, key=lambda row: row["received_at"])
            )
        ]
        for rows in (sales, headers)
    )

    def expected_matches(sales: list[dict], headers: list[dict]) -> list[tuple]:
        expected = []
        for line in (line for line in sales if line["order_id"]):
            order_headers = [
                row for row in headers if row["order_id"] == line["order_id"]
            ]
            header_line_nos = [
                row["line_no"]
                for row in order_headers
                if abs(row["received_at"] - line["received_at"]) <= day
            ]
            expected += [
                (line["line_no"], line_no, line_no is not None)
                for line_no in header_line_nos or [None]
            ]
        return expected

    def run(sales_files: list, header_files: list):
        sales_feed = append_to_feed(
            spark, tmp_path / "sales", "fact_sales", *sales_files
        )
        orders_feed = append_to_feed(
            spark, tmp_path / "orders", "dim_orders", *header_files
        )
        interim_matches = stream_order_matches(
            sales_feed, orders_feed, f"{tmp_path}/target"
        )
        assert interim_matches.filter("order_id = 'lone0' AND NOT matched").count() == 1
        matches = finalize_order_matches(
            read_with_declared_schema(spark, f"{tmp_path}/sales", "fact_sales"),
            f"{tmp_path}/target",
        )
        return matches.select("sale_line_no", "order_line_no", "matched")

    def write_then_fail(*args) -> None:
        replace_table(*args)
        raise OSError("stopped for the test")

    assert_rows_equal(
        run([sales[:50]], [headers[:20]]), expected_matches(sales[:50], headers[:20])
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(matching, "replace_table", write_then_fail)
        run([sales[50:]], [headers[20:40], headers[40:]])
    assert_rows_equal(run([], []), expected_matches(sales, headers))


def test_late_arrivals_are_counted_and_still_matched(spark, tmp_path):
    week_later = NOON + timedelta(7)
    minute = timedelta(minutes=1)
    sales = [
        [
            sale("header late", line_no=1),
            sale("on time", line_no=2, received_at=week_later),
        ],
        [
            sale(order_id, line_no=line_no)
            for line_no, order_id in enumerate(["sale late", "both late", "lone"], 3)
        ],
    ]
    headers = [
        [
            header("sale late", line_no=1),
            header("on time", line_no=2, received_at=week_later),
        ],
        [
            header("header late", line_no=3, received_at=NOON + minute),
            header("both late", line_no=4),
        ],
    ]
    feeds = append_to_feed(spark, tmp_path / "s", "fact_sales", *sales), append_to_feed(
        spark, tmp_path / "o", "dim_orders", *headers
    )
    matches = stream_order_matches(*feeds, f"{tmp_path}/target").select(
        "sale_line_no", "order_line_no", "matched"
    )
    assert_rows_equal(
        matches,
        [(1, 3, True), (2, 2, True), (3, 1, True), (4, 4, True), (5, None, False)],
    )
    assert_rows_equal(
        read_late_arrival_counts(spark, f"{tmp_path}/target"), [(0, 0, 0), (1, 3, 2)]
    )


@pytest.mark.parametrize("burst", ["sales", "headers"])
def test_skewed_order_key_is_spread_across_partitions(spark, as_if_large, burst):
    arrivals = spark.range(1001).selectExpr(
        "id AS line_no",
        f"if((id = 0) = ('{burst}' = 'sales'), 'headers', 'sales') AS feed",
        *(
            "'O1' AS order_id",
            "timestamp_seconds(0) AS received_at",
            "0 AS hour",
            "0 AS batch",
        ),
        *("1 AS total_amount", "'Web' AS channel", "'Placed' AS status"),
    )
    matches = join_arrivals(materialize(arrivals), timedelta(hours=24))
    partition_sizes = [
        row_count
        for _, row_count in collect_rows(matches.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 1000 and max(partition_sizes) < 500
