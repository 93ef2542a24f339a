"""Outlier detection for order amounts, using the interquartile range (IQR) rule with exact quartiles.

``reach`` is the IQR multiplier. Fences are inclusive, so an amount equal to a fence is not an outlier.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit, when

from tillstar.exploration.charts import amount_counts
from tillstar.functions.numbers import decimals_as_doubles, or_zero, percent, ratio
from tillstar.functions.rules import TIERS
from tillstar.operators.joins import join_group_metrics, union_by_name
from tillstar.operators.quantiles import (
    IQR_MULTIPLIER,
    QUARTILES,
    value_distribution,
    inside_fences,
    quantiles,
    quantile_position,
    value_at,
    with_fences,
)
from tillstar.operators.ranks import SortedRuns
from tillstar.sources.schemas import SALE_COLUMNS
from tillstar.sources.scratch import materialize, settle


def iqr_outliers(wide: DataFrame, reach: float = IQR_MULTIPLIER) -> DataFrame:
    """Return the sales outside the IQR fences, with ``side`` set to ``low`` or ``high``."""
    fences = with_fences(
        quantiles(value_distribution(wide, "total_amount"), QUARTILES), reach
    )
    outliers = join_group_metrics(wide, settle(fences), []).filter(
        ~inside_fences("total_amount")
    )
    side = when(col("total_amount") < col("lower_fence"), "low").otherwise("high")
    return outliers.select(*SALE_COLUMNS, side.alias("side"))


def outlier_summary(
    wide: DataFrame, reach: float = IQR_MULTIPLIER, counts: DataFrame | None = None
) -> DataFrame:
    """Return one row with the quartiles, fences, and outlier count, percentage of all rows and revenue.

    Pass ``counts`` to reuse the already materialized :func:`amount_counts` of ``wide``.
    """
    counts = materialize(amount_counts(wide)) if counts is None else counts
    counts = counts.withColumnRenamed("total_amount", "value")
    amounts = SortedRuns(counts.filter("value IS NOT NULL"), ["value"])
    fences = settle(with_fences(quantiles(amounts, QUARTILES), reach).drop("median"))
    outlier_weight = when(~inside_fences(), col("weight"))
    totals = join_group_metrics(counts, fences, []).agg(
        or_zero(F.sum(outlier_weight)).alias("outlier_count"),
        percent(or_zero(F.sum(outlier_weight)), F.sum("weight")).alias("outlier_pct"),
        or_zero(F.sum(outlier_weight * col("value"))).alias("outlier_revenue"),
    )
    return decimals_as_doubles(
        join_group_metrics(totals, fences, []).select(*fences.columns, *totals.columns)
    )


def tier_box_stats(wide: DataFrame, reach: float = IQR_MULTIPLIER) -> DataFrame:
    """Compute box plot statistics per known tier. Whiskers extend to the most extreme amounts within the fences."""
    amounts = value_distribution(
        wide.filter(col("tier").isin(*TIERS)), "total_amount", by=["tier"]
    )
    fences = settle(with_fences(quantiles(amounts, QUARTILES), reach))
    inlier_value = when(inside_fences(), col("value"))
    box_stats = amounts.rows.join(fences, "tier").groupBy("tier")
    box_stats = box_stats.agg(
        F.sum("weight").alias("row_count"),
        *[F.max(name).alias(name) for name in QUARTILES],
        least(F.min(inlier_value), F.max("q1")).alias("whisker_low"),
        greatest(F.max(inlier_value), F.max("q3")).alias("whisker_high"),
        or_zero(F.sum(when(~inside_fences(), col("weight")))).alias("outlier_count"),
    )
    return decimals_as_doubles(box_stats)


def trim_outliers_iteratively(
    wide: DataFrame, by: str = "category", reach: float = IQR_MULTIPLIER
) -> DataFrame:
    """Remove outliers from each group until convergence, then summarize the remaining rows.

    The remaining rows always form a contiguous range of the sorted amounts. Positions are therefore assigned
    once, and each iteration only narrows the bounds of each group's range, without sorting or rewriting the data.
    """
    amounts = materialize(
        value_distribution(
            wide.filter(col(by).isNotNull()), "total_amount", [by]
        ).numbered()
    )
    initial_ranges = amounts.filter("first_position = 0").select(
        by, col("first_position").alias("start"), (col("group_size") - 1).alias("end")
    )
    active_ranges = settle(initial_ranges)
    converged_dfs = []
    iteration = 0
    trim_once = _make_trim_step(amounts, by, reach)
    while True:
        trimmed = settle(trim_once(active_ranges))
        converged_dfs.append(
            trimmed.filter("NOT shrank").withColumn("rounds", lit(iteration))
        )
        active_ranges = trimmed.filter("shrank").select(by, "start", "end")
        if active_ranges.isEmpty():
            break
        iteration += 1
    columns = [
        "rounds",
        "kept_rows",
        "removed_rows",
        "lower_fence",
        "upper_fence",
        "kept_mean",
    ]
    return decimals_as_doubles(union_by_name(converged_dfs).select(by, *columns))


def _make_trim_step(
    amounts: DataFrame, by: str, reach: float
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that runs one iteration, narrowing each group's range to the values within its fences."""
    in_range = expr("first_position BETWEEN start AND end")
    is_inlier = in_range & inside_fences()
    positions = {
        f"{name}_at": quantile_position(QUARTILES[name], col("start"), col("end"))
        for name in ("q1", "q3")
    }
    near_quartile = " OR ".join(
        f"bigint({name}) BETWEEN first_position - 1 AND last_position"
        for name in positions
    )
    quartiles = [value_at(col(f"{name}_at")).alias(name) for name in ("q1", "q3")]
    inlier_count = F.sum("weight")
    agg_exprs = [
        F.min("first_position").alias("start"),
        F.max("last_position").alias("end"),
        (inlier_count <= F.max(col("end") - col("start"))).alias("shrank"),
        inlier_count.alias("kept_rows"),
        (F.max("group_size") - inlier_count).alias("removed_rows"),
        ratio(F.sum(col("value") * col("weight")), inlier_count).alias("kept_mean"),
    ]

    def trim_once(ranges: DataFrame) -> DataFrame:
        quartile_rows = (
            amounts.join(ranges.withColumns(positions), by)
            .filter(in_range)
            .filter(near_quartile)
        )
        fences = settle(
            with_fences(
                quartile_rows.groupBy(by, "start", "end").agg(*quartiles), reach
            )
        )
        return (
            amounts.join(fences, by)
            .filter(is_inlier)
            .groupBy(by, "lower_fence", "upper_fence")
            .agg(*agg_exprs)
        )

    return trim_once
