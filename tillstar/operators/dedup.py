"""Deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.columns import ColumnOrName


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName] = ("line_no",)
) -> DataFrame:
    """Return the first row for each key, sorted by ``order_by``. Null is treated as a regular key value.

    Spark runs this filter as a window group limit before and after the shuffle: each input task emits at most
    one row per key, so a heavily skewed key shuffles no more data than a key with one row in each task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number).filter("_position = 1").drop("_position")
    )
