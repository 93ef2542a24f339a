"""Pair each row with its predecessor in a global sort order, without shuffling a key's rows into one partition."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lag
from pyspark.sql.types import StructType

from tillstar.llm.documents import stored


@contextmanager
def adjacent_pairs(
    rows: DataFrame, key: str, order: Sequence[str | Column]
) -> Iterator[DataFrame]:
    """Yield a DataFrame with ``earlier`` and ``later`` structs for consecutive rows with the same non-null ``key``.

    This is like ``lag`` over a window partitioned by ``key``, but uses range partitioning to handle skew: a key with
    a third of all rows is spread over a third of the tasks. The result is only valid inside the ``with`` block.
    """
    row_schema = rows.schema.toNullable()
    schema = (
        StructType()
        .add("earlier", row_schema)
        .add("later", row_schema)
        .add("ends_of", "long")
    )
    sorted_rows = rows.repartitionByRange(key, *order).sortWithinPartitions(key, *order)
    with stored(
        sorted_rows.mapInArrow(partial(_pair_within_partition, key=key), schema)
    ) as pairs:
        # Each partition also emits its first and last row, so that rows can be paired across partition boundaries.
        boundary_rows = pairs.filter(col("ends_of").isNotNull())
        prev_last_row = lag("later").over(Window.orderBy("ends_of"))
        boundary_pairs = boundary_rows.select(
            prev_last_row.alias("last"), "earlier"
        ).toDF("earlier", "later")
        boundary_pairs = boundary_pairs.filter(col("earlier")[key] == col("later")[key])
        yield pairs.filter(col("ends_of").isNull()).drop("ends_of").unionByName(
            boundary_pairs
        )


def _pair_within_partition(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    first_row = last_row = None
    for batch in batches:
        rows = batch.to_struct_array()
        if first_row is None:
            first_row = rows.take([0])
        else:
            rows = pa.concat_arrays([last_row, rows])
        last_row = rows[-1:]
        same_key = pc.equal(rows.field(key)[:-1], rows.field(key)[1:])
        earlier = rows[:-1].filter(same_key)
        later = rows[1:].filter(same_key)
        yield pa.record_batch(
            {
                "earlier": earlier,
                "later": later,
                "ends_of": pa.nulls(len(later), pa.int64()),
            }
        )
    if first_row is not None:
        yield pa.record_batch(
            {
                "earlier": first_row,
                "later": last_row,
                "ends_of": [TaskContext.get().partitionId()],
            }
        )
