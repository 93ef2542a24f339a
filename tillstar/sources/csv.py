"""Read and write the star schema as CSV exports with a header row.

Files follow RFC 4180. An empty field is null and ``""`` is an empty string, so tables round-trip losslessly.
Uncompressed files are always splittable across tasks, even when quoted fields contain line breaks.
"""

import csv
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_csv,
    isnull,
    lit,
    raise_error,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from tillstar.concurrency import run_concurrently
from tillstar.functions.parsing import exceeds_scale, parse
from tillstar.sources.files import exists, require_replaceable
from tillstar.sources.lines import read_records, read_unordered_records
from tillstar.sources.schemas import SCHEMAS, TEXT, build_schema
from tillstar.star import TABLES, Star

ROWS_PER_FILE = 1_000_000

_CSV_DIALECT_OPTIONS = {
    "escape": '"',
    # Defaults to the NUL character, which would then be dropped from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_DATETIME_OPTIONS = {
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# Spark reads an empty field as nullValue and then converts that string to null. With the default (the empty
# string), a quoted "" would become null too. The sentinel uses Unicode noncharacters so it won't match real data.
_NULL_SENTINEL = "\ufdd0\ufdd1\ufdd2"

# Metadata columns that an export may omit.
OPTIONAL_COLUMNS = ("line_no", "received_at")
# Holds the raw text of a record with too few or too many fields.
CORRUPT_RECORD_COLUMN = "record"


def write_csv(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    rows_per_file: int = ROWS_PER_FILE,
    compression: str = "none",
) -> None:
    """Write ``df`` to ``path`` as CSV files with a header row, overwriting any previous export by default."""
    require_replaceable(df.sparkSession, path)
    writer = df.write.mode(mode).options(
        **_CSV_DIALECT_OPTIONS, **_DATETIME_OPTIONS, maxRecordsPerFile=rows_per_file
    )
    writer.csv(path, header=True, lineSep="\n", compression=compression)


def write_csv_star(
    star: Star,
    target: str,
    rows_per_file: int = ROWS_PER_FILE,
    compression: str = "none",
) -> None:
    """Export each of the five tables to ``target/<table>.csv``."""

    def export_table(name: str) -> None:
        write_csv(
            star.table(name),
            f"{target}/{name}.csv",
            rows_per_file=rows_per_file,
            compression=compression,
        )

    run_concurrently(star.sales.sparkSession, TABLES, export_table)


def read_csv_star(
    spark: SparkSession,
    source: str,
    strict: bool = True,
    missing_tokens: Sequence[str] = (),
) -> Star:
    """Read the five tables from ``source/<table>.csv``, failing fast on a missing file or required column."""

    def read_table(name: str) -> DataFrame:
        return read_csv(
            spark, f"{source}/{name}.csv", SCHEMAS[name], strict, missing_tokens
        )

    return Star.of(**run_concurrently(spark, TABLES, read_table))


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    strict: bool = True,
    missing_tokens: Sequence[str] = (),
) -> DataFrame:
    """Read a CSV file, or a directory of files with identical headers, using ``schema``.

    Columns are matched by name and extra columns are ignored. If ``line_no`` is missing, it is generated in
    file and line order. See :func:`cast_columns` for ``strict`` and ``missing_tokens``.
    """
    if not exists(spark, path):
        raise FileNotFoundError(f"The export {path} does not exist")
    header, records_df = _read_header_and_records(spark, path)
    missing_columns = [name for name in schema.names if name not in header]
    if missing_required := [
        name for name in missing_columns if name not in OPTIONAL_COLUMNS
    ]:
        raise ValueError(
            f"The export {path} lacks the columns {', '.join(missing_required)}"
        )

    positional_schema = build_schema(
        **dict.fromkeys([*map(str, range(len(header))), CORRUPT_RECORD_COLUMN], TEXT)
    )
    options = _CSV_DIALECT_OPTIONS | {
        "nullValue": _NULL_SENTINEL,
        "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    }
    parsed_df = records_df.withColumn(
        "fields", from_csv("value", positional_schema.toDDL(), options)
    )
    defaults = {
        "line_no": col("line_no").cast(TEXT),
        "received_at": lit(None).cast(TEXT),
    }
    fields = defaults | {
        name: col("fields")[str(header.index(name))] for name in header
    }
    raw_df = parsed_df.select(
        *[fields[name].alias(name) for name in schema.names],
        f"fields.{CORRUPT_RECORD_COLUMN}",
    )
    return cast_columns(raw_df, schema, strict, missing_tokens)


def _read_header_and_records(
    spark: SparkSession, path: str
) -> tuple[list[str], DataFrame]:
    """Return the header and records, skipping materialization where possible if the export already has ``line_no``."""
    header_lines, records_df = read_unordered_records(spark, path, "line_no") or (
        set(),
        None,
    )
    if "line_no" not in _parse_header(header_lines, path):
        header_lines, records_df = read_records(spark, path)
    return _parse_header(header_lines, path), records_df


def _parse_header(header_lines: set[str], path: str) -> list[str]:
    headers = {tuple(names) for line in header_lines for names in csv.reader([line])}
    if len(headers) > 1:
        raise ValueError(f"The files of the export {path} have different headers")
    return list(*headers)


def cast_columns(
    raw_df: DataFrame,
    schema: StructType,
    strict: bool = True,
    missing_tokens: Sequence[str] = (),
) -> DataFrame:
    """Cast string columns to the types in ``schema``. Nulls are preserved and ``missing_tokens`` become null.

    If ``strict``, an unparseable value or a record in :data:`CORRUPT_RECORD_COLUMN` fails the job. Otherwise the
    value becomes null, and an added ``unreadable`` column preserves as JSON any raw text that would be lost:
    unparseable values, the corrupt record, and numbers that exceed the scale of their type.
    """
    if missing_tokens:
        raw_df = raw_df.replace(list(missing_tokens), None, subset=schema.names)
    cast_types = {
        field.name: field.dataType for field in schema if field.dataType != TEXT
    }
    typed_df = raw_df.select(
        *[parse(col(field.name), field.dataType).alias(field.name) for field in schema],
        *[col(name).alias(f"_{name}") for name in cast_types],
        (
            CORRUPT_RECORD_COLUMN
            if CORRUPT_RECORD_COLUMN in raw_df.columns
            else lit(None).cast(TEXT).alias(CORRUPT_RECORD_COLUMN)
        ),
    )
    if strict:
        unparsed = {name: when(isnull(name), col(f"_{name}")) for name in cast_types}
        typed_df = typed_df.withColumns(
            {
                name: _column_or_raise(name, unparsed[name], f"value in column {name}")
                for name in cast_types
            }
        )
        return typed_df.select(
            *[
                _column_or_raise(name, col(CORRUPT_RECORD_COLUMN), "record").alias(name)
                for name in schema.names
            ]
        )
    is_lossy = {
        name: isnull(name) | exceeds_scale(col(f"_{name}"), data_type)
        for name, data_type in cast_types.items()
    }
    rescued_values = [
        *[
            when(condition, col(f"_{name}")).alias(name)
            for name, condition in is_lossy.items()
        ],
        col(CORRUPT_RECORD_COLUMN),
    ]
    rescued_json = when(
        coalesce(*rescued_values).isNotNull(), to_json(struct(*rescued_values))
    )
    return typed_df.select(*schema.names, rescued_json.alias("unreadable"))


def _column_or_raise(name: str, malformed_text: Column, description: str) -> Column:
    error = raise_error(concat(lit(f"Malformed {description}: "), malformed_text))
    return when(malformed_text.isNull(), col(name)).otherwise(error)
