"""Exact distributed ranking, without sorting an entire group in a single task.

The rows are range-partitioned into runs and materialized. The size of each run gives the starting offsets,
so a row's position is its run's offset plus its position within the run.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    col,
    explode,
    expr,
    least,
    lit,
    spark_partition_id,
    struct,
)

from tillstar.operators.joins import join_group_metrics, union_by_name
from tillstar.sources.scratch import materialize, settle


class SortedRuns:
    """Rows ordered by the ``order`` columns within each group of the ``by`` columns.

    Each row occupies ``weight`` consecutive positions, or one if there is no ``weight`` column.
    Positions are zero-based. The order columns must uniquely identify a row within its group.
    """

    def __init__(self, rows: DataFrame, order: Sequence[str], by: Sequence[str] = ()):
        self.order, self.by = list(order), list(by)
        if "weight" not in rows.columns:
            rows = rows.withColumn("weight", lit(1))
        # Range boundaries come from a sample, so materialize the runs before anything depends on them.
        self.rows = materialize(
            rows.repartitionByRange(*by, *order).withColumn(
                "_run", spark_partition_id()
            )
        )

    def numbered(self) -> DataFrame:
        """Return every row with its ``first_position``, ``last_position`` and ``group_size``."""
        return self._with_positions(self._offsets())

    def at(self, positions_fn: Callable[[Column], Sequence[Column]]) -> DataFrame:
        """Return the rows at ``positions_fn(group_size)``, each with its ``position`` and ``group_size``.

        Only the runs that contain a requested position are sorted.
        """
        requested = array_distinct(array(*positions_fn(col("group_size"))))
        in_run = F.filter(
            requested,
            lambda pos: (pos - col("_offset")).between(0, col("_run_size") - 1),
        )
        rows = self._with_positions(
            self._offsets().withColumn("_wanted", in_run).filter("size(_wanted) > 0")
        )
        rows = rows.withColumn("position", explode("_wanted")).drop("_wanted")
        return rows.filter("position BETWEEN first_position AND last_position")

    def _offsets(self) -> DataFrame:
        group_window = Window.partitionBy(*self.by)
        run_sizes = self.rows.groupBy(*self.by, "_run").agg(
            F.sum("weight").alias("_run_size")
        )
        return run_sizes.withColumns(
            {
                "_offset": F.sum("_run_size").over(group_window.orderBy("_run"))
                - col("_run_size"),
                "group_size": F.sum("_run_size").over(group_window),
            }
        )

    def _with_positions(self, run_offsets: DataFrame) -> DataFrame:
        run_keys = [*self.by, "_run"]
        rows = join_group_metrics(self.rows, settle(run_offsets), run_keys, "inner")
        running_window = (
            Window.partitionBy(*run_keys)
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return (
            rows.withColumn(
                "last_position",
                col("_offset") + F.sum("weight").over(running_window) - 1,
            )
            .withColumn("first_position", expr("last_position - weight + 1"))
            .drop("_run", "_run_size", "_offset")
        )


def ntile_scores(
    rows: DataFrame, measures: Mapping[str, Column], tie_breaker: str, tiles: int = 5
) -> dict[str, Column]:
    """Return, for each measure, an expression equal to ``ntile(tiles)`` over ``rows`` ordered by that measure.

    Nulls sort first, and the unique column ``tie_breaker`` breaks ties. Only the tile boundary rows
    are collected; each score is a comparison against those few rows, so no join is needed.
    """
    values = rows.select(
        tie_breaker, *[measure.alias(name) for name, measure in measures.items()]
    )
    # Stack the measures so they share one sort. Each keeps its own column to preserve its data type.
    stacked = union_by_name(
        values.select(lit(i).alias("_queue"), name, tie_breaker)
        for i, name in enumerate(measures)
    )

    def tile_starts(group_size: Column) -> list[Column]:
        base_size = call_function("div", group_size, lit(tiles))
        remainder = group_size % tiles
        return [
            base_size * tile + least(lit(tile), remainder) for tile in range(1, tiles)
        ]

    def sort_key(name: str, value: Column, row_id: Column) -> Column:
        return struct(value.alias(name), row_id.alias(tie_breaker)).cast(
            values.select(name, tie_breaker).schema
        )

    row_keys = {
        name: sort_key(name, measure, col(tie_breaker))
        for name, measure in measures.items()
    }
    scores = {name: lit(1) for name in measures}
    for boundary in (
        SortedRuns(stacked, [*measures, tie_breaker], by=["_queue"])
        .at(tile_starts)
        .collect()
    ):
        name = list(measures)[boundary["_queue"]]
        scores[name] += (
            row_keys[name]
            >= sort_key(name, lit(boundary[name]), lit(boundary[tie_breaker]))
        ).cast("int")
    return scores
