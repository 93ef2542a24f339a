"""Time-ordered operations within a key: lag, lead and as-of joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, last, lead, struct, when

from tillstar.operators.joins import join_group_metrics, union_by_name
from tillstar.sources.scratch import materialize


def with_lag_lead(
    df: DataFrame,
    key: Sequence[str],
    order_by: str,
    value: str,
    stretch: Column | None = None,
) -> DataFrame:
    """Add each row's one-based ``position`` within its key, and the ``previous`` and ``following`` row's value.

    ``order_by`` must be unique within a key; nulls sort first. If a key may have too many rows for one task,
    ``stretch`` splits them into buckets: it can be any expression that is non-decreasing in ``order_by``.
    Buckets are processed independently and exchange only their row counts and boundary values.
    """
    if stretch is None:
        window = Window.partitionBy(*key).orderBy(order_by)
        return df.withColumns(
            {
                "position": F.row_number().over(window),
                "previous": lag(value).over(window),
                "following": lead(value).over(window),
            }
        )

    df = materialize(df.withColumn("_stretch", stretch))
    ordered_value = struct(col(order_by).alias("place"), col(value).alias("value"))
    buckets = df.groupBy(*key, "_stretch").agg(
        count("*").alias("_size"),
        F.min(ordered_value)["value"].alias("first"),
        F.max(ordered_value)["value"].alias("last"),
    )
    cross_bucket_window = Window.partitionBy(*key).orderBy("_stretch")
    boundary_columns = {
        "_offset": F.sum("_size").over(cross_bucket_window) - col("_size"),
        "_before": lag("last").over(cross_bucket_window),
        "_after": lead("first").over(cross_bucket_window),
    }
    df = join_group_metrics(
        df,
        buckets.withColumns(boundary_columns).drop("first", "last"),
        [*key, "_stretch"],
        "inner",
    )
    window = Window.partitionBy(*key, "_stretch").orderBy(order_by)
    row_number = F.row_number().over(window)
    return df.withColumns(
        {
            "position": col("_offset") + row_number,
            "previous": when(row_number == 1, col("_before")).otherwise(
                lag(value).over(window)
            ),
            "following": when(row_number == col("_size"), col("_after")).otherwise(
                lead(value).over(window)
            ),
        }
    ).drop("_stretch", "_size", *boundary_columns)


def as_of_join(
    events: DataFrame, states: DataFrame, key: str, date_column: str
) -> DataFrame:
    """Add to each event the attributes of its key's latest state effective on or before the event date.

    A state with a null date is effective from the beginning. Both inputs have at most one row per key and date,
    so the number of dates bounds the size of a window partition. A single sort replaces a range join.
    """
    attributes = [name for name in states.columns if name not in (key, date_column)]
    timeline = union_by_name(
        [events, states.select(key, date_column, struct(*attributes).alias("_state"))]
    )
    window = (
        Window.partitionBy(key)
        .orderBy(date_column, col("_state").isNull())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    timeline = timeline.withColumn(
        "_held", last("_state", ignorenulls=True).over(window)
    )
    return timeline.filter(col("_state").isNull()).select(*events.columns, "_held.*")
