"""Streaming jobs that clean the sales feed and monitor its data quality.

Rows can arrive months late and must still be processed, so neither job uses a watermark.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, isnull, when

from tillstar.functions.dates import to_utc_date
from tillstar.functions.numbers import double, or_zero
from tillstar.functions.rules import has_required_ids, is_valid
from tillstar.incremental.sales import prepare_sales_for_merge, sales_table
from tillstar.sources.keyed_table import KeyedTable
from tillstar.sources.parquet import replace_table
from tillstar.sources.schemas import SALE_COLUMNS
from tillstar.sources.scratch import settle
from tillstar.streaming.feeds import run_stream, get_state_partitions_conf

# Each task shuffles one partial aggregate per day, so a few partitions are enough for a feed of any size.
_DAILY_STATE_PARTITIONS = 2


def keep_clean_sales(
    feed: DataFrame, target: str, every: str | None = None
) -> DataFrame:
    """Upsert each order's first line into ``target/table`` and write lines with missing IDs to ``target/quarantine``.

    The table deduplicates by keeping the earliest line, so a batch needs neither state nor a read of existing rows.
    """
    table = sales_table(feed.sparkSession, f"{target}/table")

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        replace_table(
            batch_df.filter(~has_required_ids()),
            f"{target}/quarantine/batch={batch_id}",
        )
        table.upsert(batch_id, prepare_sales_for_merge(batch_df))

    run_stream(feed, target, on_batch, every)
    return table.read().select("line_no", *SALE_COLUMNS, "is_valid")


def keep_arrival_quality(
    feed: DataFrame, target: str, every: str | None = None
) -> DataFrame:
    """Maintain :func:`compute_arrival_quality` in ``target/table``. State is one row per day, current day included."""
    daily_metrics = compute_arrival_quality(feed)
    table = KeyedTable(
        feed.sparkSession, f"{target}/table", ["arrival_day"], daily_metrics.schema
    )

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        # settle() evaluates the batch even if the table has already committed it, which advances the state store.
        table.upsert(batch_id, settle(batch_df).coalesce(1))

    run_stream(
        daily_metrics,
        target,
        on_batch,
        every,
        "update",
        get_state_partitions_conf(_DAILY_STATE_PARTITIONS),
    )
    return table.read()


def compute_arrival_quality(lines: DataFrame, grace_days: int = 1) -> DataFrame:
    """Compute the row count, the count of each data quality issue and the valid amount per UTC arrival day."""
    lines = lines.withColumn("arrival_day", to_utc_date("received_at"))
    delay_days = datediff("arrival_day", "order_date")
    return lines.groupBy("arrival_day").agg(
        count("*").alias("rows_received"),
        count_if(~has_required_ids()).alias("null_id_rows"),
        count_if(~is_valid()).alias("invalid_rows"),
        count_if(isnull("order_date")).alias("undated_rows"),
        count_if(delay_days > grace_days).alias("late_rows"),
        count_if(delay_days < 0).alias("future_rows"),
        double(
            or_zero(F.sum(when(has_required_ids() & is_valid(), col("total_amount"))))
        ).alias("valid_amount"),
    )
