"""Helpers for reading file-source streams and running them in micro-batches."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tillstar.session import overridden
from tillstar.sources.schemas import SCHEMAS

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise every state partition preallocates megabytes of disk, however little state it holds.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def read_feed(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder``, oldest first, using the declared schema of ``table``."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def run_stream(
    stream_df: DataFrame,
    target: str,
    on_batch: Callable[[DataFrame, int], object],
    every: str | None = None,
    mode: str = "append",
    conf: Mapping[str, str] | None = None,
) -> None:
    """Call ``on_batch`` with each micro-batch and its batch ID. The last batch may be replayed after a restart.

    ``conf`` applies only to this query, which copies the session configuration when it starts.
    """
    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{target}/checkpoint"
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with overridden(stream_df.sparkSession, conf or {}):
        query = writer.foreachBatch(on_batch).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def get_state_partitions_conf(num_partitions: int | None) -> dict[str, str]:
    """Return the config that sets a new stream's state partition count. ``None`` keeps the session's value."""
    return (
        {"spark.sql.shuffle.partitions": str(num_partitions)} if num_partitions else {}
    )


def get_rocksdb_state_conf(spark: SparkSession) -> dict[str, str]:
    """Return the config for an off-heap RocksDB state store. Values set on the session take precedence."""
    return {
        name: spark.conf.get(name, None) or value
        for name, value in _ROCKSDB_STATE_CONF.items()
    }
