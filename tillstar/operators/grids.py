"""Densifying reports by adding rows for missing cells."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    collect_list,
    collect_set,
    concat,
    posexplode,
    row_number,
    when,
)


def fill_grid(
    df: DataFrame, keys: Sequence[str], axis: str, axis_values: Column
) -> DataFrame:
    """Densify an aggregate so that every group of ``keys`` has a row for each value in the array ``axis_values``.

    ``df`` has one row per group and ``axis`` value, so a window partition is never larger than one line of the
    final report. The other columns are null in the added rows.
    """
    window = Window.partitionBy(*keys)
    metric_columns = [name for name in df.columns if name not in (*keys, axis)]
    current = array(axis)
    missing = array_except(axis_values, collect_list(axis).over(window))
    is_first = row_number().over(window.orderBy(axis)) == 1
    expanded = df.withColumn(
        "_ticks", when(is_first, concat(current, missing)).otherwise(current)
    )
    expanded = expanded.select(
        *keys, *metric_columns, posexplode("_ticks").alias("_added", axis)
    )
    return expanded.select(
        *keys,
        axis,
        *[when(col("_added") == 0, col(name)).alias(name) for name in metric_columns]
    )


def distinct_axis_values(df: DataFrame, value: Column) -> Column:
    """Return a scalar subquery of the distinct axis values in a small table, such as the calendar's months."""
    return df.agg(collect_set(value)).scalar()
