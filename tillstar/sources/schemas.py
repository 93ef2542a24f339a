"""Declared schemas of the exports and feeds.

``line_no`` is a row's position in its export and determines row order.
``received_at`` is the time the row arrived in the warehouse.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
FLAG = BooleanType()
MONEY = DecimalType(18, 2)
NUMBER = DoubleType()
DAY = DateType()
INSTANT = TimestampType()


def build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SALE_COLUMNS = {
    "order_id": TEXT,
    "customer_id": TEXT,
    "product_id": TEXT,
    "order_date": DAY,
    "qty": INT,
    "unit_price": MONEY,
    "total_amount": MONEY,
}
ORDER_ATTRIBUTES = {"channel": TEXT, "discount_pct": INT, "status": TEXT}
CUSTOMER_ATTRIBUTES = {"city": TEXT, "tier": TEXT, "age_group": TEXT}

SCHEMAS = {
    "fact_sales": build_schema(line_no=LONG, **SALE_COLUMNS, received_at=INSTANT),
    "dim_customers": build_schema(
        line_no=LONG, customer_id=TEXT, **CUSTOMER_ATTRIBUTES
    ),
    "dim_products": build_schema(
        line_no=LONG, product_id=TEXT, category=TEXT, sub_category=TEXT
    ),
    "dim_orders": build_schema(
        line_no=LONG, order_id=TEXT, **ORDER_ATTRIBUTES, received_at=INSTANT
    ),
    "dim_date": build_schema(
        date=DAY,
        month=INT,
        year=INT,
        quarter=INT,
        week=INT,
        day_name=TEXT,
        is_weekend=FLAG,
    ),
    "sales_file_lines": build_schema(line_no=LONG, file_name=TEXT, line_text=TEXT),
    "order_updates": build_schema(
        update_id=LONG,
        order_id=TEXT,
        changed_at=INSTANT,
        is_deleted=FLAG,
        **ORDER_ATTRIBUTES
    ),
    "customer_updates": build_schema(
        update_id=LONG, customer_id=TEXT, changed_at=INSTANT, **CUSTOMER_ATTRIBUTES
    ),
}
