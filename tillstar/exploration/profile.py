"""Descriptive statistics for the columns of any table."""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    covar_pop,
    floor,
    inline,
    isnull,
    length,
    lit,
    posexplode,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    unix_date,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    StructField,
    TimestampType,
)

from tillstar.functions.numbers import double, or_zero, ratio, all_non_constant
from tillstar.operators.joins import union_by_name
from tillstar.sources.literals import create_literal_df

CORRELATED_COLUMNS = ("qty", "unit_price", "total_amount", "discount_pct")
# Spark skips whole-stage codegen for aggregations with more buffer fields than this.
_MAX_AGG_BUFFERS_PER_SCAN = 100


def profile_columns(table: DataFrame) -> DataFrame:
    """Return one row of summary statistics per column.

    Every column gets a non-null count. Strings get a distinct count, numbers and booleans get mean, standard
    deviation, min and max, and dates get mean, min and max. Booleans are treated as 0 and 1, and dates as days
    since the Unix epoch.

    The table is scanned once per batch of columns, so materialize it first if it is expensive to compute.
    """
    batches, remaining_buffers = [], 0
    for stats, num_buffers in map(_summary_stats, table.schema):
        if num_buffers > remaining_buffers:
            batches.append([])
            remaining_buffers = _MAX_AGG_BUFFERS_PER_SCAN
        batches[-1].append(stats)
        remaining_buffers -= num_buffers
    profile = union_by_name(
        table.agg(array(*batch).alias("columns")) for batch in batches
    ).select(inline("columns"))
    string_cols = [
        field.name for field in table.schema if isinstance(field.dataType, StringType)
    ]
    # Unpivot to narrow (column, value) pairs so that all string columns share one shuffle.
    distinct_values = table.select(
        posexplode(array(*string_cols).cast("array<string>"))
    ).distinct()
    col_names = lit(string_cols).cast("array<string>")
    distinct_counts = distinct_values.groupBy(
        col_names[col("pos")].alias("column_name")
    ).agg(count("col").alias("distinct"))
    return profile.join(distinct_counts, "column_name", "left").select(
        "column_name",
        "non_null_count",
        when(col("column_name").isin(string_cols), or_zero("distinct")).alias(
            "unique_count"
        ),
        "mean_value",
        "std_value",
        "min_value",
        "max_value",
    )


def _summary_stats(field: StructField) -> tuple[Column, int]:
    """Return a struct of statistics for the column and the number of aggregation buffer fields it needs.

    Count, sum, min and max need one field each; standard deviation needs three.
    """
    non_null_count = count(field.name)
    num_buffers = 1
    mean = stddev = min_value = max_value = double(lit(None))
    if isinstance(field.dataType, DateType):
        epoch_day = double(unix_date(field.name))
        mean = ratio(F.sum(epoch_day), non_null_count)
        min_value = F.min(epoch_day)
        max_value = F.max(epoch_day)
        num_buffers = 4
    elif isinstance(field.dataType, (NumericType, BooleanType)):
        value = double(field.name)
        mean = ratio(F.sum(value), non_null_count)
        stddev = stddev_samp(value)
        if isinstance(field.dataType, BooleanType):
            min_value = double(floor(mean))
            max_value = double(ceil(mean))
            num_buffers = 5
        else:
            min_value = F.min(value)
            max_value = F.max(value)
            num_buffers = 7
    stats = struct(
        lit(field.name).alias("column_name"),
        non_null_count.alias("non_null_count"),
        mean.alias("mean_value"),
        stddev.alias("std_value"),
        min_value.alias("min_value"),
        max_value.alias("max_value"),
    )
    return stats, num_buffers


def column_fingerprints(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and distinct counts and total string length per column, to detect corrupted copies."""
    columns, unpivoted_dfs = [], []
    for name, table in tables.items():
        values = table.select(posexplode(array(*map(_as_text, table.schema))))
        unpivoted_dfs.append(
            values.select(
                (col("pos") + len(columns)).alias("column_no"),
                col("col").alias("value"),
            )
        )
        columns += [
            (name, field.name, isinstance(field.dataType, StringType))
            for field in table.schema
        ]
    value_counts = (
        union_by_name(unpivoted_dfs)
        .groupBy("column_no", "value")
        .agg(count("*").alias("rows"))
    )
    stats = value_counts.groupBy("column_no").agg(
        F.sum("rows").alias("row_count"),
        F.sum(when(isnull("value"), col("rows"))).alias("null_count"),
        count("value").alias("distinct_count"),
        F.sum(length("value") * col("rows")).alias("text_length"),
    )
    column_metadata = create_literal_df(
        stats.sparkSession,
        [(index, *column) for index, column in enumerate(columns)],
        "column_no int, table_name string, column_name string, is_text boolean",
    )
    return column_metadata.join(stats, "column_no", "left").select(
        "table_name",
        "column_name",
        *[
            or_zero(name).alias(name)
            for name in ("row_count", "null_count", "distinct_count")
        ],
        when(col("is_text"), or_zero("text_length")).alias("text_length"),
    )


def _as_text(field: StructField) -> Column:
    # Use epoch microseconds: distinct timestamps can format to the same string when daylight saving time ends.
    value = (
        unix_micros(field.name)
        if isinstance(field.dataType, TimestampType)
        else col(field.name)
    )
    return value.cast("string")


def correlation_matrix(
    table: DataFrame, columns: Sequence[str] = CORRELATED_COLUMNS
) -> DataFrame:
    """Compute the Pearson correlation for each ordered pair of columns, over rows with no nulls in ``columns``.

    The correlation is null if either column has zero variance, where Spark's ``corr`` would fail.
    """

    def correlate(a: str, b: str) -> Column:
        coefficient = try_divide(
            covar_pop(a, b), sqrt(covar_pop(a, a) * covar_pop(b, b))
        )
        return struct(
            count("*").alias("row_count"),
            when(all_non_constant(a, b), coefficient).alias("correlation"),
        )

    complete_rows = table.select(
        *[double(name).alias(name) for name in columns]
    ).dropna()
    cells = [
        struct(
            lit(a).alias("column_a"),
            lit(b).alias("column_b"),
            correlate(*sorted((a, b))).alias("cell"),
        )
        for a, b in product(columns, repeat=2)
    ]
    matrix = complete_rows.agg(array(*cells).alias("cells")).select(inline("cells"))
    return matrix.select("column_a", "column_b", "cell.*")
