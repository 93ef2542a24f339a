import random
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_rows_equal, collect_rows
from tests.samples import frame
from tillstar.sources.queries import ingest_sales_files
from tillstar.sources.sales_files import (
    MalformedSalesFilesError,
    ingest_sales_lines,
    parse_sales_lines,
    read_file_lines,
)
from tillstar.sources.schemas import SALE_COLUMNS

HEADER = ",".join(SALE_COLUMNS)
VALID_LINE = "O1,C1,P1,2025-01-31,2,10.00,20.00"


def reference_split(line: str) -> list[str] | None:
    fields, state = [""], "start"
    for char in line:
        if state == "quoted":
            state = "closed" if char == '"' else "quoted"
            fields[-1] += char.strip('"')
        elif char == ",":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state != "plain":
            fields[-1] += '"' * (state == "closed")
            state = "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            fields[-1] += char
            state = "plain"
    return None if state == "quoted" else fields


def reference_cast(column: str, text: str):
    if column.endswith("_id"):
        return text
    text = text.strip(" ")
    if column == "order_date":
        try:
            return (
                date.fromisoformat(text)
                if re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.ASCII)
                else None
            )
        except ValueError:
            return None
    if not re.fullmatch(r"[+-]?\d+(\.\d+)?", text, re.ASCII):
        return None
    with localcontext(prec=50_000):
        number = Decimal(text)
        if column == "qty":
            return int(number) if -(2**31) - 1 < number < 2**31 else None
        amount = number.quantize(Decimal("0.01"), ROUND_HALF_UP)
        return amount + 0 if abs(amount) < 10**16 else None


def reference_parse(lines: list[tuple]) -> list[tuple]:
    headers, rows = {}, []
    for line_no, file_name, text in sorted(line for line in lines if line[2]):
        fields = reference_split(text)
        if file_name not in headers:
            headers[file_name] = fields or []
            continue
        column_names, values = headers[file_name], [None] * 7
        if any(column_names.count(column) != 1 for column in SALE_COLUMNS):
            errors = ["header"]
        elif fields is None or len(fields) != len(column_names):
            errors = ["shape"]
        else:
            null_markers = ("", "NA", "N/A", "NULL", "null", "NaN", "nan")
            non_null = {
                name: text
                for name, text in zip(column_names, fields)
                if text not in null_markers
            }
            values = [
                reference_cast(column, non_null[column]) if column in non_null else None
                for column in SALE_COLUMNS
            ]
            errors = [
                column
                for column, value in zip(SALE_COLUMNS, values)
                if column in non_null and value is None
            ]
        rows.append((line_no, file_name, *values, errors[0] if errors else None))
    return rows


def malformed_files() -> dict[str, list[str]]:
    """Return synthetic CSV files covering each kind of malformed line and header."""
    rng = random.Random(4)
    edge_cases = [
        "",
        " ",
        "NA",
        '"null"',
        " NA",
        "nan",
        '""',
        '"a,b"',
        '"a""b"',
        '""""',
    ]
    edge_cases += ['a"b', '"a"b', '"open', ' "a"', "é😀", "\\"]
    edge_cases += [
        "+3",
        "-0.9",
        "2.999",
        " 7 ",
        "\t7",
        "7\n",
        "1e3",
        ".5",
        "5.",
        "٣",
        '"1,299.00"',
    ]
    edge_cases += ["1.005", "-1.005", "1.00499999"]
    edge_cases += [
        "2147483647.9",
        "2147483648",
        "-2147483648",
        "9999999999999999.994",
        "9999999999999999.995",
    ]
    edge_cases += [
        "0" * 60 + "1",
        "9" * 12_000,
        "0." + "5" * 12_000,
        '"' + 'x""' * 9_000 + '"',
    ]
    edge_cases += [
        "2024-02-29",
        "2025-02-29",
        " 2025-01-05 ",
        "2025-1-5",
        "0000-01-01",
        "2025-01-05 10:00",
        "1582-10-10",
    ]
    fields = VALID_LINE.split(",")
    mutated_lines = [
        ",".join([*fields[:i], value, *fields[i + 1 :]])
        for value in edge_cases
        for i in (0, 3, 4, 6)
    ]
    fuzzed_lines = [",".join(rng.choices(edge_cases[:35], k=7)) for _ in range(200)]
    return {
        "plain": [
            "",
            HEADER,
            VALID_LINE,
            VALID_LINE,
            "",
            HEADER,
            " ",
            ",,,,,,",
            f"{VALID_LINE},",
            VALID_LINE.replace(",", ";"),
        ],
        "odd values": [HEADER, *mutated_lines, *fuzzed_lines],
        "reordered": [
            f'"note",{",".join(reversed(SALE_COLUMNS))},note',
            f'x,{",".join(reversed(fields))},"y,z"',
            VALID_LINE,
        ],
        "misnamed": [HEADER.replace("qty", " qty"), VALID_LINE],
        "doubled": [f"{HEADER},qty", f"{VALID_LINE},1"],
        "broken": [f'{HEADER},"note', f"{VALID_LINE},1"],
        "header only": [HEADER],
    }


def make_lines_df(spark, files: dict[str, list[str]]):
    lines = [
        {"file_name": name, "line_text": text} for name in files for text in files[name]
    ]
    return frame(spark, "sales_file_lines", lines)


def test_parser_matches_reference_on_malformed_lines(spark, as_if_large):
    lines_df = make_lines_df(spark, malformed_files())
    assert_rows_equal(
        parse_sales_lines(lines_df).drop("line_text"),
        reference_parse(collect_rows(lines_df)),
    )


def test_ingestion_is_idempotent(spark, medium_tables, tmp_path):
    expected = reference_parse(
        collect_rows(pq.read_table(f"{medium_tables}/sales_file_lines.parquet"))
    )
    ingest_sales_files(spark, medium_tables, str(tmp_path))
    assert_rows_equal(ingest_sales_files(spark, medium_tables, str(tmp_path)), expected)
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/sales"),
        [row[:-1] for row in expected if not row[-1]],
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine").dropna(
        subset=["line_text", "problem"]
    )
    assert quarantine_df.count() == sum(1 for row in expected if row[-1])


def test_strict_mode_fails_before_writing(spark, tmp_path):
    assert (
        ingest_sales_lines(
            make_lines_df(spark, {"a": [HEADER, VALID_LINE]}),
            str(tmp_path),
            strict=True,
        ).count()
        == 1
    )
    with pytest.raises(MalformedSalesFilesError, match="line 4 in a: shape"):
        ingest_sales_lines(
            make_lines_df(spark, {"a": [HEADER, VALID_LINE, VALID_LINE, "x"]}),
            str(tmp_path),
            strict=True,
        )
    assert spark.read.parquet(f"{tmp_path}/sales").count() == 1


def test_line_order_is_preserved_across_input_splits(spark, tmp_path, tiny_splits):
    files = {"a": [f"a{i}" for i in range(3000)], "b": ["b0", "", "b2"]}
    for name, lines in files.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "sales.csv").write_text("\n".join(lines))
    lines_df = read_file_lines(spark, str(tmp_path))
    assert [text for _, _, text in sorted(collect_rows(lines_df))] == files[
        "a"
    ] + files["b"]
