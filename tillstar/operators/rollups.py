"""Multi-level aggregation with grouping sets."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    element_at,
    exists,
    grouping_id,
    lit,
    map_from_arrays,
    struct,
    when,
)

from tillstar.operators.dedup import first_per_key
from tillstar.operators.joins import union_by_name
from tillstar.operators.skew import null_safe_isin

GroupingSets = Mapping[str, Sequence[str]]

# Marker columns that replace an item's id once the rows are prepared for distinct counting.
DISTINCT_MARKER_COLUMNS = ("_contained", "_straddler")
# Items with up to this many rows have their rows compared pairwise. Larger items are counted by id.
MAX_SMALL_ITEM_ROWS = 16


def aggregate_by_levels(
    df: DataFrame, levels: GroupingSets, *agg_exprs: Column
) -> DataFrame:
    """Aggregate by each named grouping set. ``level`` holds its name; grouping columns outside the set are null."""
    columns = level_columns(levels)
    names_by_id = {
        _grouping_id(columns, grouping_set): name
        for name, grouping_set in levels.items()
    }
    name_map = map_from_arrays(
        lit(list(names_by_id)).cast("array<bigint>"), lit(list(names_by_id.values()))
    )
    grouped = df.groupingSets(
        [list(grouping_set) for grouping_set in levels.values()], *columns
    )
    report = grouped.agg(element_at(name_map, grouping_id()).alias("level"), *agg_exprs)
    return report.select("level", *[name for name in report.columns if name != "level"])


def _grouping_id(columns: Sequence[str], grouping_set: Sequence[str]) -> int:
    return sum(
        1 << bit
        for bit, column in enumerate(reversed(columns))
        if column not in grouping_set
    )


def aggregate_with_subtotals(
    df: DataFrame, levels: GroupingSets, *agg_exprs: Column
) -> DataFrame:
    """Like :func:`aggregate_by_levels`, but return the grand total row even if the input is empty."""
    (total_level,) = [name for name, grouping_set in levels.items() if not grouping_set]
    fallback_total = (
        df.limit(0)
        .agg(lit(total_level).alias("level"), *agg_exprs)
        .withColumn("_stand_in", lit(True))
    )
    report = union_by_name(
        [aggregate_by_levels(df, levels, *agg_exprs), fallback_total]
    )
    return first_per_key(report, ["level", *level_columns(levels)], ["_stand_in"]).drop(
        "_stand_in"
    )


def level_columns(levels: GroupingSets) -> list[str]:
    return list(
        dict.fromkeys(
            column for grouping_set in levels.values() for column in grouping_set
        )
    )


def cube_levels(columns: Sequence[str]) -> dict[str, tuple[str, ...]]:
    """Return every subset of the columns as a grouping set, keyed by its comma-separated column names."""
    return {
        ",".join(subset): subset
        for size in range(len(columns) + 1)
        for subset in combinations(columns, size)
    }


def preaggregate_cells(
    df: DataFrame, cell_keys: Sequence[str], item_key: str, sums: Mapping[str, Column]
) -> DataFrame:
    """Pre-aggregate per cell so that :func:`count_distinct_items` can count ``item_key`` at any coarser level.

    Counts of items that occur in only one cell are additive, so only the few items that span cells keep
    their id. Without this, a distinct count shuffles every row once per level.
    Rows from :func:`mark_small_items` already carry their markers, so they skip the per-item aggregation.
    """
    if "_repeats_at" in df.columns:
        totals = [
            F.sum(expr).alias(name)
            for name, expr in {"_contained": "_contained", **sums}.items()
        ]
        return df.groupBy(*cell_keys, "_straddler", "_repeats_at").agg(*totals)
    per_item = df.groupBy(item_key, *cell_keys).agg(
        *[F.sum(expr).alias(name) for name, expr in sums.items()]
    )
    # Each item now has at most one row per cell, regardless of how many input rows it had.
    per_item = per_item.withColumn(
        "_straddles", count("*").over(Window.partitionBy(item_key)) > 1
    )
    return per_item.groupBy(
        *cell_keys, when(col("_straddles"), col(item_key)).alias("_straddler")
    ).agg(
        count(when(~col("_straddles"), col(item_key))).alias("_contained"),
        *[F.sum(name).alias(name) for name in sums],
    )


def mark_single_row_items(
    df: DataFrame, item_key: str, hot_items: Sequence, row_id: str
) -> DataFrame:
    """Like :func:`preaggregate_cells` with each row as its own cell: single-row items are counted by summing.

    No shuffle is needed if the rows are partitioned by item. ``hot_items`` keep their id and are not
    gathered into one partition.
    """
    is_hot = null_safe_isin(item_key, hot_items)
    has_id = col(item_key).isNotNull()
    salt = [when(is_hot, col(row_id))] if hot_items else []
    is_single_row = (
        (count("*").over(Window.partitionBy(item_key, *salt)) == 1) & has_id & ~is_hot
    )
    marked = df.withColumn("_contained", is_single_row.cast("int"))
    return marked.withColumn("_straddler", when(col("_contained") == 0, col(item_key)))


def mark_small_items(
    df: DataFrame, item_key: str, hot_items: Sequence, row_id: str, levels: GroupingSets
) -> DataFrame:
    """Like :func:`mark_single_row_items`, but items of up to :data:`MAX_SMALL_ITEM_ROWS` rows also need no id.

    Each of their rows counts as one, except at the levels in ``_repeats_at``, where an earlier row of the item is in
    the same group. The state of :func:`aggregate_by_levels` then scales with the number of groups instead of items.
    """
    columns = level_columns(levels)
    is_hot = null_safe_isin(item_key, hot_items)
    salt = [when(is_hot, col(row_id))] if hot_items else []
    window = Window.partitionBy(item_key, *salt).orderBy(row_id)
    item_size = count("*").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    preceding_rows = collect_list(struct(*columns)).over(
        window.rowsBetween(1 - MAX_SMALL_ITEM_ROWS, -1)
    )
    marked = df.withColumns({"_size": item_size, "_earlier": preceding_rows})
    is_small = (
        (col("_size") <= MAX_SMALL_ITEM_ROWS) & col(item_key).isNotNull() & ~is_hot
    )

    def grouping_id_if_repeated(grouping_set: Sequence[str]) -> Column:
        def in_same_group(other: Column) -> Column:
            return reduce(
                and_,
                [other[column].eqNullSafe(col(column)) for column in grouping_set],
                lit(True),
            )

        return when(
            exists("_earlier", in_same_group), _grouping_id(columns, grouping_set)
        )

    repeated_levels = array_compact(
        array(*map(grouping_id_if_repeated, levels.values()))
    )
    return marked.select(
        *df.columns,
        is_small.cast("int").alias("_contained"),
        when(~is_small, col(item_key)).alias("_straddler"),
        when(is_small & (F.size("_earlier") > 0), repeated_levels).alias("_repeats_at"),
    )


def count_distinct_items() -> Column:
    """Return an aggregate over :data:`DISTINCT_MARKER_COLUMNS` for the exact number of distinct non-null items."""
    return coalesce(F.sum("_contained"), lit(0)) + count_distinct("_straddler")


def count_repeated_items() -> Column:
    """Return an aggregate for the overcount of :func:`count_distinct_items`.

    Use it in :func:`aggregate_by_levels`, on rows from :func:`mark_small_items`.
    """
    is_repeat = array_contains("_repeats_at", grouping_id().cast("int"))
    return F.sum(when(is_repeat, col("_contained")).otherwise(0))
