"""Approximate queries over a directory of Parquet exports."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.cleaning.tables import read_clean_star
from tillstar.estimates import distinct, quantiles
from tillstar.marts.staging import valid_lines
from tillstar.sources.parquet import read_raw_star, replace_table
from tillstar.sources.scratch import create_scratch_dir


def approx_distinct_rollup(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write daily summaries under ``target`` and roll them up to longer periods without rescanning the sales."""
    summaries = distinct.daily_summaries(
        valid_lines(read_raw_star(spark, source).sales)
    )
    path = f"{target or create_scratch_dir(spark, 'summaries')}/daily_summaries"
    return distinct.distinct_rollup(replace_table(summaries, path))


def approx_rolling_active_customers(spark: SparkSession, source: str) -> DataFrame:
    """Estimate active customers over the trailing 30, 90 and 365 days for each date."""
    raw = read_raw_star(spark, source)
    return distinct.rolling_active_customers(
        distinct.daily_summaries(valid_lines(raw.sales)), raw.calendar
    )


def approx_amount_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate order amount quantiles and outlier fences, overall and per category."""
    return quantiles.amount_quantiles(read_clean_star(spark, source))


def approx_rfm_scores(spark: SparkSession, source: str) -> DataFrame:
    """Estimate recency, frequency and monetary (RFM) scores without sorting the customers."""
    return quantiles.rfm_scores(read_clean_star(spark, source))
