"""Number the lines of text files and assemble them into CSV records, while keeping files splittable across tasks."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    bool_or,
    col,
    collect_list,
    concat,
    count,
    expr,
    greatest,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
)

from tillstar.functions.numbers import or_zero
from tillstar.sources.scratch import materialize, settle

_BLOCK_KEY = ["file_name", "_block"]
# Match a line that ends inside quotes: any complete fields, then an unclosed quote. A quote inside an unquoted
# field is literal. Possessive quantifiers avoid backtracking, so long lines match in linear time without stack growth.
_QUOTED_FIELD_PREFIX_PATTERN = r'"(?:[^"]++|"")*+'
_UNCLOSED_QUOTE_PATTERN = rf'\A(?:(?:{_QUOTED_FIELD_PREFIX_PATTERN}"|(?!"))[^,]*+,)*+{_QUOTED_FIELD_PREFIX_PATTERN}\z'


def add_line_numbers(scan_df: DataFrame) -> DataFrame:
    """Add ``file_name`` and a ``line_no`` that is sequential across all files, ordered by file name.

    ``scan_df`` must come directly from a text reader. Tasks read each file block in order, so a line's offset follows
    from the line counts of the preceding blocks. ``first_line`` is the number of the file's first non-empty line.
    """
    return _numbered(*_materialize_with_block_offsets(scan_df))


def read_records(spark: SparkSession, path: str) -> tuple[set[str], DataFrame]:
    """Return the distinct CSV header lines, and the data records as ``value`` with their starting ``line_no``.

    Empty lines are skipped. Quoted fields may contain line breaks and span any number of blocks.
    """
    scan_df = spark.read.text(path, lineSep="\n")
    positioned_df, blocks_df = _materialize_with_block_offsets(
        scan_df, _opens=_has_unclosed_quote()
    )
    lines = _numbered(positioned_df, blocks_df)
    block_summaries = blocks_df.select("header", "_opens").collect()
    records_df = (
        _merge_multiline_records(lines)
        if any(block["_opens"] for block in block_summaries)
        else lines
    )
    records_df = records_df.filter(
        _is_non_empty_line() & expr("line_no > first_line")
    ).select("line_no", _strip_carriage_return())
    return {block["header"] for block in block_summaries} - {None}, records_df


def read_unordered_records(
    spark: SparkSession, path: str, column: str
) -> tuple[set[str], DataFrame] | None:
    """Like :func:`read_records`, but omit ``line_no`` to avoid materializing the lines.

    Returns None unless every record is a single line and the name ``column`` appears in every header and nowhere
    else. Only then can a line be parsed without knowing its position.
    """
    line = col("value")
    scan_df = spark.read.text(path, lineSep="\n")
    has_column_name = line.contains(column)
    line_groups = (
        scan_df.withColumns(_position_columns())
        .filter(_is_non_empty_line())
        .groupBy(*_BLOCK_KEY, when(has_column_name, line).alias("header"))
    )
    line_groups = line_groups.agg(
        count("*").alias("lines"),
        F.min("_row").alias("_row"),
        F.max(_has_unclosed_quote()).alias("_opens"),
    )
    is_simple_file = expr(
        "sum(lines) FILTER (WHERE header IS NOT NULL) = 1 AND NOT max(_opens)"
    )
    first_line_header = min_by("header", struct("_block", "_row"))
    file_headers_df = line_groups.groupBy("file_name").agg(
        when(is_simple_file, first_line_header).alias("header")
    )
    headers = {
        row["header"] for row in file_headers_df.select("header").distinct().collect()
    }
    return (
        None
        if None in headers
        else (
            headers,
            scan_df.filter(_is_non_empty_line() & ~has_column_name).select(
                _strip_carriage_return()
            ),
        )
    )


def _position_columns() -> dict[str, Column]:
    block_columns = {
        "file_name": col("_metadata.file_path"),
        "_block": col("_metadata.file_block_start"),
    }
    return {**block_columns, "_row": monotonically_increasing_id()}


def _materialize_with_block_offsets(
    scan_df: DataFrame, **flags: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized lines, and one row per block with its line offset and whether any line sets each flag."""
    positioned_df = materialize(scan_df.withColumns({**_position_columns(), **flags}))
    blocks_df = positioned_df.groupBy(*_BLOCK_KEY).agg(
        count("*").alias("lines"),
        F.min("_row").alias("first_row"),
        F.min(when(_is_non_empty_line(), struct("_row", "value"))).alias("first_text"),
        *[bool_or(name).alias(name) for name in flags],
    )
    preceding_line_count = F.sum("lines").over(Window.orderBy(*_BLOCK_KEY)) - col(
        "lines"
    )
    blocks_df = blocks_df.withColumn(
        "_offset", preceding_line_count + 1 - col("first_row")
    )
    first_line_no = expr("first_text._row + _offset")
    file_window = Window.partitionBy("file_name")
    header_columns = {
        "first_line": F.min(first_line_no).over(file_window),
        "header": min_by("first_text.value", first_line_no).over(file_window),
    }
    return positioned_df, settle(
        blocks_df.withColumns(header_columns).select(
            *_BLOCK_KEY, "_offset", *header_columns, *flags
        )
    )


def _numbered(positioned_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    lines = positioned_df.join(
        blocks_df.select(*_BLOCK_KEY, "_offset", "first_line"), _BLOCK_KEY
    )
    return lines.withColumn("line_no", expr("_row + _offset")).drop("_row", "_offset")


def _is_non_empty_line() -> Column:
    return ~col("value").isin("", "\r")


def _has_unclosed_quote() -> Column:
    return col("value").contains('"') & col("value").rlike(_UNCLOSED_QUOTE_PATTERN)


def _strip_carriage_return() -> Column:
    line = col("value")
    return (
        when(line.endswith("\r"), left(line, length(line) - 1))
        .otherwise(line)
        .alias("value")
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Concatenate each line that ends inside quotes with the next line.

    Each line's ending quote state is computed for both starting states, outside and inside quotes. If they agree, the
    line resets the state. Otherwise it keeps or toggles it, so the state follows from the toggles since the last reset.
    """
    line = col("value")
    line_no = col("line_no")
    opens_quote = col("_opens")
    stays_open = ~line.contains('"') | concat(lit('"'), line).rlike(
        _UNCLOSED_QUOTE_PATTERN
    )
    lines = lines.withColumn(
        "settles", (opens_quote == stays_open) | (line_no == col("first_line"))
    )
    lines = _add_running_aggregate(
        lines,
        "flips",
        (opens_quote & ~col("settles")).cast("long"),
        F.sum,
        lambda a, b: a + b,
    )
    # The high bits hold the line number so max picks the latest reset; the low bit is its state minus the toggles so far.
    encoded_reset = when(
        col("settles"), 2 * line_no + (opens_quote.cast("long") + col("flips")) % 2
    ).otherwise(0)
    lines = _add_running_aggregate(lines, "settled", encoded_reset, F.max, greatest)
    lines = lines.withColumn("ends", expr("(settled + flips) % 2 = 0"))
    lines = _add_running_aggregate(
        lines, "begun", when(col("ends"), line_no + 1), F.max, greatest, lag=1
    )
    lines = lines.withColumn("begun", greatest("begun", "first_line"))

    is_single_line = col("ends") & (col("begun") == line_no)
    sorted_lines = array_sort(collect_list(struct("line_no", "value")))["value"]
    multiline_df = (
        lines.filter(~is_single_line)
        .groupBy("begun", "first_line")
        .agg(array_join(sorted_lines, "\n"))
    )
    return (
        lines.filter(is_single_line)
        .select("line_no", "first_line", "value")
        .union(multiline_df)
    )


def _add_running_aggregate(
    lines: DataFrame,
    output_column: str,
    value: Column,
    agg_fn: Callable[[Column], Column],
    combine_fn: Callable[[Column, Column], Column],
    lag: int = 0,
) -> DataFrame:
    """Add a running aggregate of a non-negative ``value`` up to ``lag`` lines back, including all preceding blocks."""
    preceding_blocks_window = Window.orderBy(*_BLOCK_KEY).rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_totals_df = lines.groupBy(*_BLOCK_KEY).agg(agg_fn(value).alias("total"))
    prefix_totals_df = settle(
        block_totals_df.select(
            *_BLOCK_KEY,
            agg_fn(col("total")).over(preceding_blocks_window).alias("carried"),
        )
    )
    block_window = (
        Window.partitionBy(*_BLOCK_KEY)
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, -lag)
    )
    running_value = combine_fn(
        or_zero("carried"), or_zero(agg_fn(value).over(block_window))
    )
    return (
        lines.join(prefix_totals_df, _BLOCK_KEY)
        .withColumn(output_column, running_value)
        .drop("carried")
    )
