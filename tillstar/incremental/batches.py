"""Helpers for splitting a stored feed into batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, xxhash64


def split_by_cutoffs(
    feed_df: DataFrame, column: str, cutoffs: Sequence
) -> dict[int, DataFrame]:
    """Split a feed into batches numbered from 1. Each cutoff starts a new batch, and every row is in exactly one."""
    batches, remaining_df = {}, feed_df
    for batch_no, cutoff in enumerate(cutoffs, 1):
        batches[batch_no] = remaining_df.filter(col(column) < cutoff)
        remaining_df = remaining_df.filter((col(column) >= cutoff) | isnull(column))
    return {**batches, len(cutoffs) + 1: remaining_df}


def split_by_update_id(feed_df: DataFrame, num_batches: int) -> dict[str, DataFrame]:
    """Split a change feed into equal-width ``update_id`` ranges.

    Each batch ID is derived from the batch's content: its ID range, row count and sum of row hashes. It is
    therefore stable when the feed is reread, and changes when a late-arriving update falls within the range.
    """
    min_id, max_id = feed_df.agg(F.min("update_id"), F.max("update_id")).first()
    if min_id is None:
        return {}
    width = (max_id - min_id) // num_batches + 1
    ranges_df = feed_df.groupBy(
        expr(f"(update_id - {min_id}BD) DIV {width}BD").alias("number")
    ).agg(
        F.min("update_id"),
        F.max("update_id"),
        count("*"),
        F.sum(xxhash64(*feed_df.columns).cast("decimal(38,0)")),
    )
    return {
        f"ids_{start}_{end}_{row_count}_{int(checksum) % 2**64:x}": feed_df.filter(
            col("update_id").between(start, end)
        )
        for _, start, end, row_count, checksum in sorted(ranges_df.collect())
    }
