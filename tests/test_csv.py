"""Tests for reading and writing CSV exports. All file contents are synthetic, and some are deliberately corrupt."""

import random
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.compare import assert_rows_equal, collect_rows
from tests.samples import customer, frame, sale
from tillstar.functions.parsing import MISSING_TOKENS
from tillstar.sources.csv import read_csv, write_csv
from tillstar.sources.schemas import SALE_COLUMNS, SCHEMAS

HEADER = ",".join(SALE_COLUMNS)


def read_sales(spark, folder, *file_contents: str, **options):
    for i, content in enumerate(file_contents):
        (folder / f"part {i}.csv").write_bytes(content.encode())
    return read_csv(spark, str(folder), SCHEMAS["fact_sales"], **options)


def test_arbitrary_text_round_trips(spark, tmp_path):
    # Build synthetic labels from the characters and tokens that need special handling in CSV.
    fragments = [
        '"',
        '""',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "\xa0",
        "#",
        "\0",
        "NA",
        "null",
        "é",
        "😀",
        "\N{BOM}",
    ]
    rng = random.Random(2)
    labels = [
        None,
        "",
        *fragments,
        "x" * 50_000,
        *("".join(rng.choices(fragments, k=4)) for _ in range(600)),
    ]
    df = frame(
        spark,
        "dim_customers",
        [customer(label, label, rng.choice(labels), label) for label in labels],
    )
    for _ in range(2):
        write_csv(df, str(tmp_path))
    assert_rows_equal(read_csv(spark, str(tmp_path), df.schema), df)


def test_extreme_numbers_dates_and_timestamps_round_trip(spark, tmp_path):
    dst_overlap_timestamp = datetime(2024, 11, 3, 9, 30, 0, 123456, tzinfo=UTC)
    rows = [
        sale(
            "A", day="0001-01-01", amount="9999999999999999.99", qty=-(2**31), price=0
        ),
        sale("A", received_at=dst_overlap_timestamp),
        sale(
            "B",
            day="9999-12-31",
            amount=-0.01,
            qty=2**31 - 1,
            price=None,
            line_no=2**63 - 1,
        ),
        sale(None, None, None, None, None, None, None),
    ]
    df = frame(spark, "fact_sales", rows)
    write_csv(df, str(tmp_path))
    assert_rows_equal(read_csv(spark, str(tmp_path), df.schema), df)


def test_resolves_columns_by_name_and_numbers_rows_in_file_order(spark, tmp_path):
    header = "\N{BOM}qty,note,order_id,customer_id,product_id,order_date,unit_price,total_amount\r\n"
    lines = [f"{qty}.0,x,O,C,P,2024-01-31,1.5,3\r\n" for qty in range(90)]
    file_contents = [header + "".join(lines[:3]), header + "".join(lines[3:])]
    df = read_sales(spark, tmp_path, *file_contents).orderBy("line_no")
    assert df.columns == SCHEMAS["fact_sales"].names
    assert [row[1:] for row in collect_rows(df)] == [
        ("O", "C", "P", date(2024, 1, 31), qty, Decimal("1.5"), 3, None)
        for qty in range(90)
    ]


@pytest.mark.parametrize(
    "line",
    [
        "O,C,P,2024-02-30,1,1,1",
        "O,C,P,2024,1,1,1",
        "O,C,P,,two,1,1",
        "O,C,P,,1,1,NaN",
        "O,C,P",
    ],
)
def test_strict_mode_fails_on_malformed_line(spark, tmp_path, line):
    with pytest.raises(Exception, match="(?i)malformed"):
        read_sales(spark, tmp_path, f"{HEADER}\n{line}\n").collect()


def test_lenient_mode_preserves_unparseable_values(spark, tmp_path):
    content = f"{HEADER}\nO,NA,P,,two,N/A,1\nO,C,P,,2,1,1\n"
    df = read_sales(
        spark, tmp_path, content, strict=False, missing_tokens=MISSING_TOKENS
    )
    assert_rows_equal(
        df.select("customer_id", "qty", "unreadable"),
        [(None, None, '{"qty":"two"}'), ("C", 2, None)],
    )


def test_errors_name_missing_files_and_columns(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent"):
        read_csv(spark, f"{tmp_path}/absent", SCHEMAS["fact_sales"])
    with pytest.raises(ValueError, match="total_amount"):
        read_sales(spark, tmp_path, HEADER.replace("total_amount", "amount"))


@pytest.mark.parametrize("order_id", ['"a ""b"""', '"a\nb"'])
def test_splits_file_with_escaped_quotes_or_multiline_fields(
    spark, tmp_path, tiny_splits, as_if_large, order_id
):
    lines = "".join(f'{i},{order_id},"",,2024-01-31,{i},1,1\n' for i in range(500))
    df = read_sales(spark, tmp_path, f"line_no,{HEADER}\n{lines}")
    assert df.select(spark_partition_id()).distinct().count() > 1
    expected = [(order_id[1:-1].replace('""', '"'), "", None, i) for i in range(500)]
    assert_rows_equal(
        df.select("order_id", "customer_id", "product_id", "qty"), expected
    )


def test_preserves_record_values_and_order_across_blocks(spark, tmp_path, tiny_splits):
    addresses = [
        "Pune",
        'flat "7",\r\n\nPune',
        "C9,Goa,Gold,25-34\n" * 150,
        '"\n"',
        '\n","\n',
    ]
    cities = [*addresses, *random.Random(0).choices(addresses, [5, 5, 0, 5, 5], k=80)]
    quoted_cities = ['"' + city.replace('"', '""') + '"' for city in cities]
    lines = [f'C{i},{city},5" screen,\r\n' for i, city in enumerate(quoted_cities)]
    (tmp_path / "dim_customers.csv").write_bytes(
        "".join(["\ncustomer_id,city,tier,age_group\n", *lines]).encode()
    )
    df = read_csv(
        spark, f"{tmp_path}/dim_customers.csv", SCHEMAS["dim_customers"]
    ).orderBy("line_no")
    expected = [(f"C{i}", city, '5" screen', None) for i, city in enumerate(cities)]
    assert collect_rows(df.drop("line_no")) == expected


def test_lenient_mode_preserves_raw_text_on_wrong_field_count_or_precision_loss(
    spark, tmp_path
):
    content = f"{HEADER}\nshort,C\nlong,C,P,,1,1,1,more\ncut,C,P,,1.9,1.005,1.500\n"
    expected = [
        ("short", None, '{"record":"short,C"}'),
        ("long", 1, '{"record":"long,C,P,,1,1,1,more"}'),
        ("cut", 1, '{"qty":"1.9","unit_price":"1.005"}'),
    ]
    assert_rows_equal(
        read_sales(spark, tmp_path, content, strict=False).select(
            "order_id", "qty", "unreadable"
        ),
        expected,
    )


def test_rejects_files_with_different_headers(spark, tmp_path):
    with pytest.raises(ValueError, match="different headers"):
        read_sales(spark, tmp_path, HEADER, ",".join(reversed(SALE_COLUMNS)))


def test_write_does_not_overwrite_non_export_files(spark, tmp_path):
    (tmp_path / "by_hand.csv").write_text("precious")
    for path in (tmp_path, tmp_path / "by_hand.csv"):
        with pytest.raises(FileExistsError):
            write_csv(spark.range(1), str(path))
    assert (tmp_path / "by_hand.csv").read_text() == "precious"
