"""Equal-width histograms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    floor,
    least,
    lit,
    sequence,
    when,
)
from pyspark.sql.types import DecimalType, IntegralType

from tillstar.functions.numbers import double, or_zero
from tillstar.operators.grids import fill_grid
from tillstar.operators.joins import join_group_metrics


def histogram(counts: DataFrame, value: Column, num_bins: int) -> DataFrame:
    """Return ``num_bins`` bins from the minimum to the maximum value, counting each input row ``weight`` times.

    Each bin includes its lower edge, and the last also includes its upper edge. If all values are equal, the range
    is padded by 0.5 on each side. The result is empty if there are no non-null values. ``counts`` is read three times.
    """
    values = counts.select(value.alias("value"), "weight").filter("value IS NOT NULL")
    min_value = F.min("value")
    max_value = F.max("value")
    padding = when(min_value == max_value, expr("0.5BD")).otherwise(0)
    bounds = values.agg(
        (min_value - padding).alias("low"),
        (max_value - min_value + 2 * padding).alias("span"),
    )

    def bin_edge(bin_index: Column) -> Column:
        return double("low") + double("span") * bin_index / num_bins

    scaled = (col("value") - col("low")) * num_bins
    if isinstance(values.schema["value"].dataType, (DecimalType, IntegralType)):
        bin_index = call_function("div", scaled, col("span"))
    else:
        # Add an epsilon, as floating-point rounding can put a value on a bin edge slightly below it.
        bin_index = floor(scaled / col("span") + 1e-12 * num_bins)
    bin_no = least(bin_index + 1, lit(num_bins)).cast("int").alias("bin_no")

    bin_counts = (
        join_group_metrics(values, bounds, [])
        .groupBy(bin_no)
        .agg(F.sum("weight").alias("rows"))
    )
    all_bins = fill_grid(bin_counts, [], "bin_no", sequence(lit(1), lit(num_bins)))
    return join_group_metrics(all_bins, bounds, []).select(
        "bin_no",
        bin_edge(col("bin_no") - 1).alias("lower_edge"),
        bin_edge(col("bin_no")).alias("upper_edge"),
        or_zero("rows").alias("row_count"),
    )
