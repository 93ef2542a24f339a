"""Base measures precomputed for every slicer combination, so that filtering the dashboard only needs a lookup."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, lit, row_number

from tillstar.bi.figures import totals_by_levels
from tillstar.bi.measures import measure_columns
from tillstar.operators.joins import outer_join_aggregates
from tillstar.operators.rollups import cube_levels, aggregate_by_levels
from tillstar.star import CALENDAR, CUSTOMERS, ORDERS, PRODUCTS, Star

SALE_SLICERS = ("year", "quarter", "category")
SLICERS = (*SALE_SLICERS, "city", "tier")
LEVELS = cube_levels(SLICERS)


def slicer_cube(model: Star) -> DataFrame:
    """Compute revenue, units and exact distinct order and customer counts for each of the 32 slicer subsets.

    ``sliced_by`` identifies the subset. A plain cube with two distinct counts would expand every fact row
    96 times, so the fact table is pre-aggregated before expansion, with a separate strategy for each count.
    """
    lines = model.joined(PRODUCTS, CALENDAR, CUSTOMERS, ORDERS)
    totals = totals_by_levels(model.mark_short_orders(lines, LEVELS), LEVELS)
    empty_grand_total = totals.limit(0).agg(lit("").alias("level"))
    cube = outer_join_aggregates(
        [totals, _customer_counts(model), empty_grand_total], ["level", *SLICERS]
    )
    measures = measure_columns("revenue", "units", "orders", "customers")
    return cube.select(col("level").alias("sliced_by"), *SLICERS, *measures)


def _customer_counts(model: Star) -> DataFrame:
    """Count distinct customers by summing flags on each customer's first row in a group.

    A customer has one city and one tier, so their rows differ only in the :data:`SALE_SLICERS`. The rows are
    therefore sorted before those attributes are joined, with a partition count that scales with the fact table.
    """
    activity = (
        model.joined(PRODUCTS, CALENDAR).select("customer_id", *SALE_SLICERS).distinct()
    )
    flags = _first_occurrence_flags()
    activity = model.spread(
        activity.filter("customer_id IS NOT NULL"), "customer_id"
    ).withColumns(flags)
    activity = activity.join(
        model.spread(model.customers, "customer_id"), "customer_id", "left"
    )
    cells = activity.groupBy(*SLICERS).agg(
        *[count_if(flag).alias(flag) for flag in flags]
    )
    cube = aggregate_by_levels(
        cells, LEVELS, *[F.sum(flag).alias(flag) for flag in flags]
    )
    when_clauses = " ".join(
        f"WHEN '{level}' THEN {_flag_name(slicers)}"
        for level, slicers in LEVELS.items()
    )
    return cube.selectExpr(
        "level", *SLICERS, f"CASE level {when_clauses} END AS customers"
    )


def _first_occurrence_flags() -> dict[str, Column]:
    """Build a flag for each subset of the sale slicers, marking a customer's first row with those values.

    Every subset of three columns is a prefix of one of their three rotations, so three sorts are enough.
    """
    flags = {}
    for offset in range(len(SALE_SLICERS)):
        rotation = SALE_SLICERS[offset:] + SALE_SLICERS[:offset]
        window = Window.partitionBy("customer_id").orderBy(*rotation)
        is_first = flags[_flag_name(())] = row_number().over(window) == 1
        for prefix_len, slicer in enumerate(rotation, 1):
            is_first = is_first | ~lag(slicer).over(window).eqNullSafe(col(slicer))
            flags[_flag_name(rotation[:prefix_len])] = is_first
    return flags


def _flag_name(slicers: Sequence[str]) -> str:
    return "_".join(
        ["first", *[slicer for slicer in SALE_SLICERS if slicer in slicers]]
    )
