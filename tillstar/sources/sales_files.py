"""Ingest the sales CSV files sent by outlets.

Spark's CSV reader is not suitable here: column order varies between files, and every malformed line
must be reported rather than repaired or dropped. Lines are split and cast with SQL expressions instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    get,
    isnull,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    substr,
    transform,
    when,
)

from tillstar.concurrency import run_concurrently
from tillstar.functions.parsing import MISSING_TOKENS, parse
from tillstar.operators.dedup import first_per_key
from tillstar.operators.joins import lookup, union_by_name
from tillstar.sources.lines import add_line_numbers
from tillstar.sources.parquet import replace_table
from tillstar.sources.schemas import SALE_COLUMNS, TEXT
from tillstar.sources.scratch import materialize, settle

# Matches a field and its trailing comma, anchored to the previous match. A field is either fully quoted with inner
# quotes doubled, or has no quotes. Possessive quantifiers give linear time and constant stack on very long lines.
_CSV_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^",]*+),'


class MalformedSalesFilesError(ValueError):
    """Raised when strict ingestion encounters a malformed line."""


def read_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read all files in ``folder`` as numbered lines."""
    lines = add_line_numbers(spark.read.text(folder, recursiveFileLookup=True))
    return lines.select("line_no", "file_name", col("value").alias("line_text"))


def ingest_sales_lines(
    lines: DataFrame, target: str, strict: bool = False
) -> DataFrame:
    """Overwrite ``target/sales`` with the valid lines and ``target/quarantine`` with the malformed ones.

    Returns the union of both. With ``strict``, any malformed line fails the job before either table is written.
    """
    parsed = materialize(parse_sales_lines(lines))
    malformed = parsed.filter("problem IS NOT NULL")
    if strict and (first_error := malformed.orderBy("line_no").first()):
        raise MalformedSalesFilesError(
            f"{malformed.count()} lines have a problem; the first is line {first_error.line_no} "
            f"in {first_error.file_name}: {first_error.problem}"
        )
    tables = {
        "sales": parsed.filter("problem IS NULL").drop("problem", "line_text"),
        "quarantine": malformed,
    }
    stored = run_concurrently(
        lines.sparkSession,
        tables,
        lambda name: replace_table(tables[name], f"{target}/{name}"),
    )
    return union_by_name(stored.values()).drop("line_text")


def parse_sales_lines(lines: DataFrame) -> DataFrame:
    """Parse every non-empty line after its file's header into a typed row.

    ``problem`` is ``header`` if the header does not list each sales column exactly once, ``shape`` for
    invalid quoting or a wrong field count, or else the name of the first column that fails to parse.
    Only malformed lines keep their ``line_text``.
    """
    lines = lines.filter("line_text <> ''")
    rows = lookup(lines, "line_no", settle(_parse_headers(lines)), "file_name", "inner")
    rows = rows.filter("line_no > header_line_no").withColumn("fields", _split_fields())
    has_shape_error = ~_is_fully_parsed() | (size("fields") != col("field_count"))
    rows = rows.withColumn(
        "flaw", when(~col("header_ok"), "header").when(has_shape_error, "shape")
    )

    rows = rows.withColumns(
        {
            f"{name}_text": when(isnull("flaw"), get("fields", f"{name}_at"))
            for name in SALE_COLUMNS
        }
    )
    rows = rows.withColumns(
        {f"{name}_text": _unquote(col(f"{name}_text")) for name in SALE_COLUMNS}
    )
    rows = rows.withColumns(
        {f"{name}_text": _null_if_missing(col(f"{name}_text")) for name in SALE_COLUMNS}
    )
    rows = rows.withColumns(
        {
            name: parse(col(f"{name}_text"), dtype)
            for name, dtype in SALE_COLUMNS.items()
        }
    )
    parse_errors = [
        when(col(f"{name}_text").isNotNull() & isnull(name), name)
        for name, dtype in SALE_COLUMNS.items()
        if dtype != TEXT
    ]
    rows = rows.withColumn("problem", coalesce("flaw", *parse_errors))
    malformed_text = when(col("problem").isNotNull(), col("line_text")).alias(
        "line_text"
    )
    return rows.select("line_no", "file_name", *SALE_COLUMNS, "problem", malformed_text)


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return each file's header line number, field count, header validity and the index of each sales column."""
    headers = first_per_key(lines, ["file_name"]).withColumn("fields", _split_fields())
    headers = headers.withColumn("names", transform("fields", _unquote))
    sales_names = sort_array(F.filter("names", lambda name: name.isin(*SALE_COLUMNS)))
    return headers.select(
        "file_name",
        col("line_no").alias("header_line_no"),
        size("names").alias("field_count"),
        (_is_fully_parsed() & (sales_names == lit(sorted(SALE_COLUMNS)))).alias(
            "header_ok"
        ),
        *[
            (array_position("names", name) - 1).cast("int").alias(f"{name}_at")
            for name in SALE_COLUMNS
        ],
    )


def _split_fields() -> Column:
    """Split a line into fields, keeping their quotes and stopping at the first malformed field."""
    return regexp_extract_all(concat("line_text", lit(",")), lit(_CSV_FIELD_PATTERN), 1)


def _is_fully_parsed() -> Column:
    return array_join("fields", ",") == col("line_text")


def _unquote(field: Column) -> Column:
    inner = substr(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def _null_if_missing(value: Column) -> Column:
    return when(~value.isin(*MISSING_TOKENS), value)
