"""Upsert new and late-arriving sales into the cleaned fact table. The result matches a full load of all batches."""

from collections.abc import Mapping
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, when

from tillstar.cleaning.tables import enrich_sales
from tillstar.functions.numbers import or_zero
from tillstar.functions.rules import has_required_ids
from tillstar.operators.joins import outer_join_aggregates
from tillstar.sources.keyed_table import KeyedTable
from tillstar.sources.literals import create_literal_df
from tillstar.sources.schemas import (
    INT,
    LONG,
    NUMBER,
    SALE_COLUMNS,
    SCHEMAS,
    build_schema,
)
from tillstar.star import SALES

_BATCH_REPORT_SCHEMA = build_schema(
    batch_no=INT,
    rows_read=LONG,
    null_id_rows=LONG,
    inserted=LONG,
    replaced=LONG,
    ignored=LONG,
    table_rows=LONG,
    table_amount=NUMBER,
)


def sales_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the cleaned fact table at ``path``. It keeps ``line_no`` so an earlier line can still replace an order's row."""
    schema = prepare_sales_for_merge(
        create_literal_df(spark, [], SCHEMAS[SALES])
    ).schema
    return KeyedTable(spark, path, ["order_id"], schema, prefer={"line_no": "lowest"})


def prepare_sales_for_merge(raw_sales: DataFrame) -> DataFrame:
    """Drop raw lines with null IDs and enrich the rest for merging into the :func:`sales_table`."""
    return enrich_sales(
        raw_sales.filter(has_required_ids()).select("line_no", *SALE_COLUMNS)
    )


def load_sales_batches(
    table: KeyedTable, batches: Mapping[int, DataFrame]
) -> DataFrame:
    """Upsert numbered batches in the given order and return one row per batch with merge counts and table totals.

    Raises ``ValueError`` if a merged batch is replayed with a different row count, since skipping it would lose data.
    """
    report_rows = []
    for batch_no, raw_sales in batches.items():
        if (
            table.has_batch(batch_no)
            and table.counts(batch_no)["rows_read"] != raw_sales.count()
        ):
            raise ValueError(
                f"Batch {batch_no} was merged with other rows; give the new rows a new number"
            )
        table.upsert(
            batch_no,
            prepare_sales_for_merge(raw_sales),
            partial(_compute_batch_stats, table, raw_sales),
        )
        counts = table.counts(batch_no)
        report_rows.append(
            (
                batch_no,
                *[counts[name] for name in _BATCH_REPORT_SCHEMA.names[1:-1]],
                float(counts["table_amount"]),
            )
        )
    return create_literal_df(table.spark, report_rows, _BATCH_REPORT_SCHEMA)


def _compute_batch_stats(
    table: KeyedTable,
    raw_sales: DataFrame,
    offered: DataFrame,
    known: DataFrame,
    before: dict,
) -> dict:
    """Compute merge counts from the batch's orders only and update the running totals, with the amount as an exact string."""
    amount = col("total_amount")
    if not before:
        totals_df = table.read().agg(
            count("*").alias("table_rows"), or_zero(F.sum(amount)).alias("table_amount")
        )
        before = totals_df.first()
    stored_df = known.selectExpr(
        "order_id", "line_no AS stored_line_no", "total_amount AS stored_amount"
    )
    is_new = isnull("stored_line_no")
    is_replacement = col("line_no") < col("stored_line_no")
    aggregates = [
        raw_sales.agg(
            count("*").alias("rows_read"),
            count_if(~has_required_ids()).alias("null_id_rows"),
        ),
        offered.join(stored_df, "order_id", "left").agg(
            count_if(is_new).alias("inserted"),
            count_if(is_replacement).alias("replaced"),
            or_zero(
                F.sum(
                    when(
                        is_new | is_replacement,
                        or_zero(amount) - or_zero("stored_amount"),
                    )
                )
            ).alias("gain"),
        ),
    ]
    counts = outer_join_aggregates(aggregates).first().asDict()
    amount_delta = counts.pop("gain")
    return counts | {
        "ignored": counts["rows_read"]
        - counts["null_id_rows"]
        - counts["inserted"]
        - counts["replaced"],
        "table_rows": before["table_rows"] + counts["inserted"],
        "table_amount": str(Decimal(str(before["table_amount"])) + amount_delta),
    }
