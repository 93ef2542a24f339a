"""Cleaning transformations for the warehouse, one function per table.

Deduplication keeps the first row per id in export order. Ids are never modified.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, month, quarter, weekofyear, year

from tillstar.cleaning.calendar import clean_calendar
from tillstar.functions import rules
from tillstar.functions.text import normalize_label, strip
from tillstar.operators.dedup import first_per_key
from tillstar.sources.parquet import read_raw_star
from tillstar.sources.schemas import SALE_COLUMNS
from tillstar.star import CUSTOMERS, ORDERS, PRODUCTS, SALES, Star

DEDUPLICATED_TABLES = (SALES, CUSTOMERS, PRODUCTS)


def first_lines(raw_sales: DataFrame) -> DataFrame:
    """Keep each order's first line that has all three required ids, even if a later line has better data."""
    return first_per_key(
        raw_sales.filter(rules.has_required_ids()), ["order_id"]
    ).select("line_no", *SALE_COLUMNS)


def enrich_sales(sales: DataFrame) -> DataFrame:
    """Add the validity flag, date parts (including ISO week) and revenue band."""
    return sales.withColumns(
        {
            "is_valid": rules.is_valid(),
            "order_year": year("order_date"),
            "order_month": month("order_date"),
            "order_quarter": quarter("order_date"),
            "order_week": weekofyear("order_date"),
            "revenue_band": rules.revenue_band("total_amount"),
        }
    )


def clean_sales(raw_sales: DataFrame) -> DataFrame:
    """Deduplicate sales to one row per order and enrich them.

    Invalid sales are flagged rather than dropped, so each report can decide whether to include them.
    """
    return enrich_sales(first_lines(raw_sales)).drop("line_no")


def clean_customers(raw_customers: DataFrame) -> DataFrame:
    """Deduplicate customers, normalize city and tier, and add a tier rank (null for unknown tiers)."""
    customers = first_per_key(raw_customers, ["customer_id"]).select(
        "customer_id",
        normalize_label("city").alias("city"),
        normalize_label("tier").alias("tier"),
        "age_group",
    )
    return customers.withColumn("tier_rank", rules.tier_rank("tier"))


def clean_products(raw_products: DataFrame) -> DataFrame:
    """Deduplicate products, trim their labels and add the combined label ``category | sub_category``."""
    products = first_per_key(raw_products, ["product_id"]).select(
        "product_id",
        strip("category").alias("category"),
        strip("sub_category").alias("sub_category"),
    )
    return products.withColumn(
        "product_key", concat("category", lit(" | "), "sub_category")
    )


def clean_orders(raw_orders: DataFrame) -> DataFrame:
    """Trim order header labels and add status flags and a discount tier.

    Headers are not deduplicated, so joining sales to them fans out to one row per matching header.
    """
    orders = raw_orders.select(
        "line_no",
        "order_id",
        strip("channel").alias("channel"),
        "discount_pct",
        strip("status").alias("status"),
    )
    return orders.withColumns(
        {
            **rules.status_flags("status"),
            "discount_tier": rules.checked_discount_tier("discount_pct"),
        }
    )


def clean_star(raw: Star) -> Star:
    return raw.derive(
        DEDUPLICATED_TABLES,
        fact_sales=clean_sales,
        dim_customers=clean_customers,
        dim_products=clean_products,
        dim_orders=clean_orders,
        dim_date=clean_calendar,
    )


def read_clean_star(spark: SparkSession, source: str) -> Star:
    """Read and clean the Parquet exports in ``source``. The result matches the persisted warehouse."""
    return clean_star(read_raw_star(spark, source))


def filter_valid_sales(star: Star) -> Star:
    """Return the cleaned star schema with invalid sales filtered out."""
    return star.derive(fact_sales=lambda sales: sales.filter("is_valid"))


def denormalize_sales(star: Star) -> DataFrame:
    """Join every cleaned sale to its customer, product and order attributes. Duplicate order headers fan out."""
    tables = (star.sales, star.customers, star.products, star.orders.drop("line_no"))
    columns = dict.fromkeys(name for table in tables for name in table.columns)
    return star.joined(ORDERS, CUSTOMERS, PRODUCTS).select(*columns)
