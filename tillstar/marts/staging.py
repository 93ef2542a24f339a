"""The staging layer.

Cleaning is intentionally lighter than in the warehouse: rows are not deduplicated, strings are trimmed of plain
spaces only and keep their case, and unexpected values map to a default category instead of null.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import trim

from tillstar.functions import rules
from tillstar.sources.schemas import CUSTOMER_ATTRIBUTES, SALE_COLUMNS
from tillstar.star import Star


def stage_sales(raw_sales: DataFrame) -> DataFrame:
    """Keep lines that have all three IDs and add a 0/1 ``is_valid`` flag."""
    valid_flag = rules.is_valid().cast("int").alias("is_valid")
    return raw_sales.filter(rules.has_required_ids()).select(
        "line_no", *SALE_COLUMNS, valid_flag
    )


def valid_lines(raw_sales: DataFrame) -> DataFrame:
    """Return the staged lines that feed the marts: those with a positive amount and quantity."""
    return stage_sales(raw_sales.filter("total_amount > 0 AND qty > 0"))


def stage_orders(raw_orders: DataFrame) -> DataFrame:
    orders = raw_orders.select(
        "line_no",
        "order_id",
        trim("channel").alias("channel"),
        trim("status").alias("status"),
        "discount_pct",
    )
    return orders.withColumns(
        {
            **rules.status_flags("status"),
            "discount_tier": rules.discount_tier("discount_pct"),
        }
    )


def stage_customers(raw_customers: DataFrame) -> DataFrame:
    """Trim attributes and add ``tier_rank``. The rank uses the raw value, so a padded tier is trimmed but ranks 0."""
    return raw_customers.select(
        "line_no",
        "customer_id",
        *[trim(attribute).alias(attribute) for attribute in CUSTOMER_ATTRIBUTES],
        rules.tier_rank("tier", unknown=0).alias("tier_rank"),
    )


def build_mart_inputs(raw: Star) -> Star:
    """Return a star schema of the valid staged lines and staged dimensions. Products pass through unchanged."""
    return raw.derive_keeping_keys(
        fact_sales=valid_lines, dim_orders=stage_orders, dim_customers=stage_customers
    )
