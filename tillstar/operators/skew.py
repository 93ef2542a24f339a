"""Size estimation and skew detection, which operators use to choose a partitioning strategy."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, desc, grouping, when

# A table up to this size is fast to process even in a single task.
ONE_TASK_BYTES = 8 << 20
# Approximate sample size for hot key detection.
SAMPLE_BYTES = 4 << 20
# Target on-disk input size per join or aggregation task. Processing it takes about 50 times as much memory.
TASK_BYTES = 8 << 20
# Size estimates for computed tables can be far too high, so cap tasks at this multiple of the shuffle partitions.
_MAX_TASKS_PER_PARTITION = 32
_UNKNOWN_BYTES = 1 << 56


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate: the file size for materialized tables, or a very large value if unknown."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def task_count(df: DataFrame) -> int | None:
    """Return how many shuffle tasks keep each within :data:`TASK_BYTES`, or None if one task per core is enough.

    Adaptive query execution coalesces partitions by compressed size, regardless of the memory needed to process them.
    It does not override an explicitly requested partition count.
    """
    size_bytes = estimated_bytes(df)
    num_partitions = shuffle_partitions(df)
    num_tasks = min(
        size_bytes // TASK_BYTES + 1, num_partitions * _MAX_TASKS_PER_PARTITION
    )
    if (
        size_bytes >= _UNKNOWN_BYTES
        or num_tasks <= df.sparkSession.sparkContext.defaultParallelism
    ):
        return None
    # After a groupBy on the same key, Spark would drop a repartition to the session's partition count as redundant.
    return num_tasks + 1 if num_tasks == num_partitions else num_tasks


def hot_keys(df: DataFrame, key: str) -> list:
    """Return the values of ``key``, including null, that each have more rows than an average shuffle partition.

    There are at most as many hot keys as partitions. They are detected from a sample of the key
    column, and only affect how rows are partitioned, never which rows are processed.
    """
    size_bytes = estimated_bytes(df)
    if size_bytes <= ONE_TASK_BYTES:
        return []
    num_partitions = shuffle_partitions(df)
    sample = df.select(key).sample(
        min(1.0, max(SAMPLE_BYTES / size_bytes, 1e-6)), seed=0
    )
    counts = sample.rollup(key).agg(
        count("*").alias("rows"), grouping(key).alias("is_total")
    )
    top_counts = counts.orderBy(desc("is_total"), desc("rows")).take(num_partitions + 1)
    return [
        row[key]
        for row in top_counts[1:]
        if row["rows"] * num_partitions > top_counts[0]["rows"]
    ]


def null_safe_isin(column: str, values: Sequence) -> Column:
    """Return an ``isin`` predicate in which ``None`` matches null. The result is never null."""
    non_null_values = [value for value in values if value is not None]
    return when(col(column).isNull(), len(non_null_values) < len(values)).otherwise(
        col(column).isin(non_null_values)
    )
