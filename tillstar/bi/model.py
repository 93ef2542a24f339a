"""The star schema for BI tools: all fact rows, with many-to-one relationships to the dimensions.

Values are not cleaned, so the dashboards show labels as they were exported.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, trunc

from tillstar.cleaning.calendar import report_labels
from tillstar.functions.numbers import or_zero
from tillstar.functions.rules import tier_rank
from tillstar.operators.dedup import first_per_key
from tillstar.operators.joins import fits_broadcast, union_by_name, filter_by_keys
from tillstar.sources.loads import read_load
from tillstar.sources.scratch import materialize
from tillstar.star import (
    CALENDAR,
    CUSTOMERS,
    DIMENSIONS,
    FACT_KEYS,
    ORDERS,
    TABLES,
    Star,
)


def build_model(raw: Star) -> Star:
    """Keep the first dimension row per non-null key, rank tiers (unknown ones lowest) and add calendar labels."""
    return raw.gathered(ORDERS).derive(
        DIMENSIONS,
        dim_customers=lambda df: _deduplicate_dimension(df, "customer_id").withColumn(
            "tier_rank", tier_rank("tier", 1)
        ),
        dim_products=lambda df: _deduplicate_dimension(df, "product_id"),
        dim_orders=lambda df: _deduplicate_dimension(df, "order_id"),
        dim_date=lambda df: df.withColumns(
            {**report_labels(), "month_start": trunc("date", "month")}
        ),
    )


def read_model(spark: SparkSession, folder: str) -> Star:
    """Read the model that the BI refresh wrote to ``folder``."""
    return Star.of(DIMENSIONS, **read_load(spark, folder, TABLES))


def _deduplicate_dimension(dimension: DataFrame, key: str) -> DataFrame:
    return first_per_key(dimension.filter(col(key).isNotNull()), [key])


def rejected_rows(raw_df: DataFrame, deduplicated_df: DataFrame) -> DataFrame:
    """Return the dimension rows that would break the many-to-one relationship: null keys and later duplicates.

    For a large dimension only the line numbers are shuffled, unless there are too many rejected ones to broadcast.
    """
    if fits_broadcast(raw_df):
        return raw_df.join(deduplicated_df, "line_no", "left_anti")
    rejected_line_nos = raw_df.select("line_no").join(
        deduplicated_df.hint("merge"), "line_no", "left_anti"
    )
    return filter_by_keys(raw_df, materialize(rejected_line_nos), ["line_no"])


def check_relationships(model: Star, rejected: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per dimension with its kept and rejected row counts and referential integrity metrics."""
    return union_by_name(
        _check_relationship(model, name, rejected.get(name)) for name in DIMENSIONS
    )


def _check_relationship(
    model: Star, name: str, rejected: DataFrame | None
) -> DataFrame:
    fact_key = col(FACT_KEYS[name]).alias("key")
    dim_key = col("date").alias("key") if name == CALENDAR else fact_key
    rank = col("tier_rank") if name == CUSTOMERS else lit(0)
    key_dfs = [
        model.sales.select(fact_key, lit(1).alias("facts")),
        model.table(name).select(
            dim_key, lit(1).alias("kept"), lit(0).alias("rejected"), rank.alias("rank")
        ),
    ]
    if rejected is not None:
        key_dfs.append(rejected.select(dim_key, lit(1).alias("rejected")))
    key_aggs = [
        or_zero(F.sum(column)).alias(column)
        for column in ("facts", "kept", "rejected", "rank")
    ]
    key_stats = union_by_name(key_dfs).groupBy("key").agg(*key_aggs)
    metrics = {
        "model_rows": "sum(kept)",
        "rejected_rows": "sum(rejected)",
        "duplicate_keys": "count_if(key IS NOT NULL AND rejected > 0)",
        "null_key_facts": "sum(facts) FILTER (WHERE key IS NULL)",
        "orphan_facts": "sum(facts) FILTER (WHERE key IS NOT NULL AND kept = 0)",
        "matched_facts": "sum(facts) FILTER (WHERE kept > 0)",
        "unused_keys": "count_if(kept > 0 AND facts = 0)",
    }
    if name == CUSTOMERS:
        metrics["tier_rank_sum"] = "sum(rank)"
    metric_aggs = [
        or_zero(expr(sql_expr)).alias(metric) for metric, sql_expr in metrics.items()
    ]
    return key_stats.agg(lit(name).alias("dimension"), *metric_aggs)
