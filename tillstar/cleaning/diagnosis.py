"""Root-cause reports for the data quality metrics, to help data owners fix issues at the source."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    first,
    struct,
    when,
)

from tillstar.cleaning.tables import first_lines
from tillstar.functions.numbers import double, or_zero
from tillstar.functions.rules import has_required_ids, is_valid
from tillstar.functions.text import normalize_label
from tillstar.operators.joins import lookup, union_by_name
from tillstar.sources.schemas import SALE_COLUMNS
from tillstar.star import CUSTOMERS, ORDERS, PRODUCTS, Star

LABEL_COLUMNS = {
    CUSTOMERS: ["city", "tier", "age_group"],
    PRODUCTS: ["category", "sub_category"],
    ORDERS: ["channel", "status"],
}


def duplicate_diagnosis(raw_sales: DataFrame) -> DataFrame:
    """Summarize the lines dropped by deduplication by likely cause, with their total valid amount.

    Compared with the retained line, a ``resent_copy`` has identical values and a ``reused_id`` has a different
    customer or date. Of the rest, a ``correction`` is valid while the retained line is not, and any other is a
    ``further_line`` of the order. Only a ``resent_copy`` is safe to drop.
    """
    line_struct = struct(*SALE_COLUMNS, is_valid().alias("is_valid"))
    retained = first_lines(raw_sales).select(
        "order_id", col("line_no").alias("kept_line_no"), line_struct.alias("kept")
    )
    duplicates = lookup(
        raw_sales.filter(has_required_ids()), "line_no", retained, "order_id", "inner"
    ).filter("line_no > kept_line_no")
    duplicate_type = (
        when(line_struct == col("kept"), "resent_copy")
        .when(
            expr("customer_id <> kept.customer_id OR order_date <> kept.order_date"),
            "reused_id",
        )
        .when(is_valid() & ~col("kept.is_valid"), "correction")
        .otherwise("further_line")
    )
    return duplicates.groupBy(duplicate_type.alias("kind")).agg(
        count("*").alias("dropped_lines"),
        count_distinct("order_id").alias("orders"),
        double(or_zero(F.sum(when(is_valid(), col("total_amount"))))).alias(
            "valid_amount"
        ),
    )


def label_variants(raw: Star) -> DataFrame:
    """Return row counts for spellings that differ from the most frequent (``usual``) one only in case or padding.

    The marts and the BI model show each variant as a separate group.
    """
    unpivoted = union_by_name(
        raw.table(name).unpivot([], columns, "column_name", "spelling")
        for name, columns in LABEL_COLUMNS.items()
    )
    spelling_counts = (
        unpivoted.dropna()
        .groupBy("column_name", "spelling")
        .agg(count("*").alias("row_count"))
    )
    label_window = Window.partitionBy("column_name", normalize_label("spelling"))
    frequency_window = label_window.orderBy(desc("row_count"), "spelling")
    variants = spelling_counts.withColumn(
        "usual", first("spelling").over(frequency_window)
    ).filter("spelling <> usual")
    return variants.select("column_name", "usual", "spelling", "row_count")
