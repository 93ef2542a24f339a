"""Match streaming sales to their order headers.

Each micro-batch is persisted with metadata listing the hours in which its rows were received. It is then joined
only with earlier batches that have hours inside its join window. For in-order feeds this reads one window of rows,
yet arbitrarily late rows are still matched. A stream-stream join would drop those rows, and could not salt an
order ID that becomes a hot key while the query is running.
"""

import logging
from collections.abc import Iterable
from datetime import timedelta
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    unix_seconds,
)

from tillstar.operators.joins import JoinSide, salted_join, union_by_name
from tillstar.operators.skew import hot_keys
from tillstar.sources.files import exists, list_names, read_json, write_record
from tillstar.sources.literals import create_literal_df
from tillstar.sources.parquet import replace_table
from tillstar.sources.schemas import FLAG, LONG, MONEY, TEXT, build_schema
from tillstar.sources.scratch import materialized
from tillstar.streaming.feeds import run_stream

log = logging.getLogger(__name__)

# A match is ``overdue`` if its sale expired in an earlier batch, so the sale may also be stored as unmatched.
MATCHES_SCHEMA = build_schema(
    sale_line_no=LONG,
    order_line_no=LONG,
    order_id=TEXT,
    total_amount=MONEY,
    channel=TEXT,
    status=TEXT,
    matched=FLAG,
    overdue=FLAG,
)
_HOUR = timedelta(hours=1)
_MIN_HOUR_SENTINEL = -(2**40)
_WINDOWS_PER_TIME_BUCKET = 16


def stream_order_matches(
    sales_feed: DataFrame,
    orders_feed: DataFrame,
    target: str,
    every: str | None = None,
    within: timedelta = timedelta(hours=24),
    grace_period: timedelta = _HOUR,
) -> DataFrame:
    """Join each sale to its order headers received up to ``within`` before or after it, appending to ``target/table``.

    A sale with no such header is appended as unmatched once the header feed advances ``grace_period`` past its
    window, or by :func:`finalize_order_matches`. If a header arrives after that, the match supersedes that row.
    """
    spark = sales_feed.sparkSession
    batch_log = _read_batch_metadata(spark, target)

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < len(batch_log):
            return
        stored_batch = replace_table(
            batch_df.withColumn("batch", lit(batch_id)), f"{target}/arrivals/{batch_id}"
        )
        metadata = _build_batch_metadata(
            stored_batch,
            batch_log[-1] if batch_log else {},
            ceil(within / _HOUR),
            ceil(grace_period / _HOUR),
        )
        _write_batch_matches(stored_batch, [*batch_log, metadata], target, within)
        write_record(spark, f"{target}/batches/{batch_id:09d}.json", metadata)
        batch_log.append(metadata)
        if metadata["late_sales"] or metadata["late_headers"]:
            log.warning(
                "Batch %d: %d sales and %d headers came late",
                batch_id,
                metadata["late_sales"],
                metadata["late_headers"],
            )

    common_columns = [
        "line_no",
        "order_id",
        "received_at",
        floor(unix_seconds("received_at") / 3600).alias("hour"),
    ]
    feeds = [
        sales_feed.select(*common_columns, lit("sales").alias("feed"), "total_amount"),
        orders_feed.select(
            *common_columns, lit("headers").alias("feed"), "channel", "status"
        ),
    ]
    run_stream(
        union_by_name(feeds).filter("order_id IS NOT NULL"), target, on_batch, every
    )
    return read_matches(spark, target)


def finalize_order_matches(arrived_sales: DataFrame, target: str) -> DataFrame:
    """Append all pending sales as unmatched once the feeds have ended, and return the table.

    They are written under the stream's next batch ID. If the feeds resume, that batch overwrites them,
    so no sale is duplicated.
    """
    spark = arrived_sales.sparkSession
    next_batch_id = len(list_names(spark, f"{target}/batches"))
    written = read_matches(spark, target, before_batch=next_batch_id)
    pending_sales = _get_unmatched_sales(
        arrived_sales.filter("order_id IS NOT NULL"), written
    )
    replace_table(
        pending_sales.to(MATCHES_SCHEMA), _get_batch_path(target, next_batch_id)
    )
    return read_matches(spark, target)


def read_matches(
    spark: SparkSession, target: str, before_batch: int | None = None
) -> DataFrame:
    if not exists(spark, f"{target}/table"):
        return create_literal_df(spark, [], MATCHES_SCHEMA).drop("overdue")
    rows = spark.read.schema(MATCHES_SCHEMA).parquet(f"{target}/table")
    rows = rows if before_batch is None else rows.filter(col("batch") < before_batch)
    superseded = rows.filter("overdue").select(
        "sale_line_no", lit(False).alias("matched")
    )
    return rows.join(superseded, superseded.columns, "left_anti").select(
        *MATCHES_SCHEMA.names[:-1]
    )


def read_late_arrival_counts(spark: SparkSession, target: str) -> DataFrame:
    """Return per-batch counts of rows lagging their feed's earlier batches by over ``grace_period``, in whole hours."""
    counts = [
        (batch_id, metadata["late_sales"], metadata["late_headers"])
        for batch_id, metadata in enumerate(_read_batch_metadata(spark, target))
    ]
    return create_literal_df(
        spark, counts, "batch int, late_sales bigint, late_headers bigint"
    )


def join_arrivals(arrivals: DataFrame, within: timedelta) -> DataFrame:
    """Join the persisted sales and headers that share an order ID and were received at most ``within`` apart.

    The join key includes a time bucket, so a recurring order ID is compared only with rows close in time. Each
    header is replicated to every bucket that its window overlaps. Hot keys in either feed are salted.
    """
    interval = lit(within)
    received_at = col("received_at")

    def time_bucket(timestamp: Column) -> Column:
        return floor(
            unix_seconds(timestamp)
            / max(within.total_seconds() * _WINDOWS_PER_TIME_BUCKET, 1)
        )

    def build_join_side(feed: str, bucket: Column, *columns: str) -> JoinSide:
        rows = arrivals.filter(col("feed") == feed).withColumn("slot", bucket)
        rows = rows.selectExpr("concat_ws(' ', slot, order_id) AS key", *columns)
        return JoinSide(rows, hot_keys(rows, "key"), rows.columns[1])

    sale_columns = (
        "line_no AS sale_line_no",
        "order_id",
        "total_amount",
        "received_at",
        "hour",
        "batch",
    )
    header_columns = (
        "line_no AS order_line_no",
        "channel",
        "status",
        "received_at AS header_at",
        "batch AS header_batch",
    )
    header_buckets = explode(
        sequence(
            time_bucket(received_at - interval), time_bucket(received_at + interval)
        )
    )
    candidates = salted_join(
        build_join_side("sales", time_bucket(received_at), *sale_columns),
        build_join_side("headers", header_buckets, *header_columns),
        "key",
        "inner",
    )
    matches = candidates.filter(
        col("header_at").between(received_at - interval, received_at + interval)
    )
    return matches.drop("key", "header_at", "received_at")


def _write_batch_matches(
    stored_batch: DataFrame, batch_log: list[dict], target: str, within: timedelta
) -> None:
    """Append the latest batch's new matches and the unmatched sales that expire in it."""
    batch_id = len(batch_log) - 1
    window_hours = ceil(within / _HOUR)
    previous_cutoff = batch_log[-2]["waiting_from"] if batch_id else _MIN_HOUR_SENTINEL
    cutoff = batch_log[-1]["waiting_from"]
    expiring_hours = [
        hour
        for metadata in batch_log
        for hour in metadata["hours"]
        if previous_cutoff <= hour < cutoff
    ]
    hours = _expand_hours([*batch_log[-1]["hours"], *expiring_hours], window_hours)
    paths = [
        f"{target}/arrivals/{batch}"
        for batch, metadata in enumerate(batch_log)
        if hours.intersection(metadata["hours"])
    ]
    arrivals = (
        stored_batch.sparkSession.read.schema(stored_batch.schema).parquet(*paths)
        if paths
        else stored_batch
    )
    arrivals = arrivals.filter(f"hour IN ({', '.join(map(str, hours)) or 'NULL'})")

    already_expired = (col("batch") < batch_id) & (col("hour") < previous_cutoff)
    with materialized(join_arrivals(arrivals, within)) as matches:
        new_matches = matches.filter(greatest("batch", "header_batch") == batch_id)
        new_matches = new_matches.withColumns(
            {"matched": lit(True), "overdue": already_expired}
        )
        expired_sales = _get_unmatched_sales(
            arrivals.filter(
                (col("feed") == "sales") & (col("hour") < cutoff) & ~already_expired
            ),
            matches,
        )
        replace_table(
            union_by_name([new_matches, expired_sales]).to(MATCHES_SCHEMA),
            _get_batch_path(target, batch_id),
        )


def _build_batch_metadata(
    stored_batch: DataFrame, before: dict, window_hours: int, grace_hours: int
) -> dict:
    """Return a batch's hours, each feed's high-water mark and late row count, and the earliest unexpired hour."""
    counts = (
        stored_batch.filter("hour IS NOT NULL")
        .groupBy("feed", "hour")
        .count()
        .toArrow()
        .to_pylist()
    )
    metadata = {"hours": sorted({row["hour"] for row in counts})}
    for feed in ("sales", "headers"):
        feed_counts, previous_max_hour = [
            row for row in counts if row["feed"] == feed
        ], before.get(feed, _MIN_HOUR_SENTINEL)
        metadata[feed] = max([previous_max_hour, *[row["hour"] for row in feed_counts]])
        metadata[f"late_{feed}"] = sum(
            row["count"]
            for row in feed_counts
            if row["hour"] < previous_max_hour - grace_hours
        )
    return metadata | {"waiting_from": metadata["headers"] - grace_hours - window_hours}


def _expand_hours(hours: Iterable[int], window_hours: int) -> set[int]:
    return {
        nearby_hour
        for hour in set(hours)
        for nearby_hour in range(hour - window_hours, hour + window_hours + 1)
    }


def _get_unmatched_sales(sales: DataFrame, matches: DataFrame) -> DataFrame:
    unmatched = sales.withColumnRenamed("line_no", "sale_line_no").join(
        matches, "sale_line_no", "left_anti"
    )
    return unmatched.select(
        "sale_line_no", "order_id", "total_amount", lit(False).alias("matched")
    )


def _read_batch_metadata(spark: SparkSession, target: str) -> list[dict]:
    return [
        read_json(spark, f"{target}/batches/{name}")
        for name in list_names(spark, f"{target}/batches")
    ]


def _get_batch_path(target: str, batch_id: int) -> str:
    return f"{target}/table/batch={batch_id}"
