"""Quality reports. They describe the data and never block a load."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    desc,
    expr,
    isnull,
    lit,
    when,
)

from tillstar.functions import rules
from tillstar.functions.numbers import double, mean, or_zero
from tillstar.operators.joins import outer_join_aggregates, union_by_name
from tillstar.sources.schemas import SALE_COLUMNS


def null_checks(columns: Iterable[str]) -> dict[str, Column]:
    """Return aggregate expressions for the row count and each column's null count."""
    return {"rows_read": F.count("*")} | {
        f"null_{name}": count_if(isnull(name)) for name in columns
    }


def raw_sales_checks() -> dict[str, Column]:
    return null_checks(SALE_COLUMNS) | {
        "dropped_null_id": count_if(~rules.has_required_ids())
    }


def cleaning_audit(raw_sales: DataFrame, sales: DataFrame) -> DataFrame:
    """Reconcile raw and cleaned sales, returning one row per check with its row count."""
    raw_counts = raw_sales.agg(
        *[count.alias(name) for name, count in raw_sales_checks().items()]
    )
    clean_counts = sales.agg(
        F.count("*").alias("rows_kept"),
        count_if(col("total_amount") <= 0).alias("non_positive_amount"),
    )
    counts = outer_join_aggregates([raw_counts, clean_counts])
    counts = counts.withColumn(
        "duplicates_removed", expr("rows_read - dropped_null_id - rows_kept")
    )
    return counts.unpivot([], counts.columns, "check_name", "row_count")


def quality_summary(sales: DataFrame) -> DataFrame:
    """Summarize the cleaned fact table in one row.

    Revenue metrics cover valid sales only; the date range and distinct counts cover all sales.
    """
    is_valid = col("is_valid")
    valid_amount = when(is_valid, col("total_amount"))
    return sales.agg(
        F.count("*").alias("total_orders"),
        count_if(is_valid).alias("valid_orders"),
        count_if(~is_valid).alias("invalid_orders"),
        double(or_zero(F.sum(valid_amount))).alias("total_revenue"),
        mean(valid_amount).alias("avg_order_value"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
        count_distinct("customer_id").alias("unique_customers"),
        count_distinct("product_id").alias("unique_products"),
    )


def band_distribution(sales: DataFrame) -> DataFrame:
    """Count cleaned sales per revenue band, sorted by count descending. Empty bands report 0."""
    counts = sales.agg(
        *[
            count_if(col("revenue_band") == band).alias(band)
            for band in rules.REVENUE_BANDS
        ]
    )
    return counts.unpivot([], counts.columns, "revenue_band", "orders").orderBy(
        desc("orders")
    )


def row_count_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row and column counts of each named table or view, computed in a single job."""
    return union_by_name(
        table.agg(
            lit(name).alias("object_name"),
            F.count("*").alias("row_count"),
            lit(len(table.columns)).alias("column_count"),
        )
        for name, table in tables.items()
    )
