"""Storage of the cleaned star schema, and lookups on its fact table.

Each lookup key has its own data-skipping mechanism. Months use partition pruning. Within a month, files are
clustered by product, so min/max statistics apply. Orders and customers have too high a cardinality for that
and use Bloom filters.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_sub, desc, expr, lit

from tillstar.cleaning.tables import DEDUPLICATED_TABLES
from tillstar.functions.dates import year_month
from tillstar.operators.joins import union_by_name
from tillstar.sources.loads import read_load, replace_load
from tillstar.sources.parquet import replace_table
from tillstar.sources.schemas import SALE_COLUMNS
from tillstar.star import SALES, TABLES, Star

MONTH_PARTITION_COLUMNS = ("order_year", "order_month")
_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#order_id": "true",
    "parquet.bloom.filter.enabled#customer_id": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
    # A Bloom filter is capped at 1 MB per row group, which keeps false positives near 1% up to this many rows.
    "parquet.block.row.count.limit": "800000",
}


def store_sales(sales: DataFrame, path: str) -> DataFrame:
    """Overwrite the fact table. The sort key ends in ``order_id`` so a skewed month or product spans many files."""
    sort_columns = [*MONTH_PARTITION_COLUMNS, "product_id", "order_id"]
    clustered = sales.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    return replace_table(
        clustered, path, MONTH_PARTITION_COLUMNS, **_BLOOM_FILTER_OPTIONS
    )


def write_warehouse(cleaned: Star, folder: str, tables: Sequence[str] = TABLES) -> Star:
    """Overwrite the warehouse tables in ``folder`` and return them."""
    table_dfs = {name: cleaned.table(name) for name in tables}
    return Star.of(
        DEDUPLICATED_TABLES,
        **replace_load(
            cleaned.sales.sparkSession, folder, table_dfs, {SALES: store_sales}
        ),
    )


def read_warehouse(
    spark: SparkSession, folder: str, tables: Sequence[str] = TABLES
) -> Star:
    return Star.of(DEDUPLICATED_TABLES, **read_load(spark, folder, tables))


def filter_trailing_days(
    stored_sales: DataFrame, last_day: date | None, days: int
) -> DataFrame:
    """Return sales for the ``days`` days ending on ``last_day``, scanning only the matching month partitions."""
    end_date = lit(last_day).cast("date")
    start_date = date_sub(end_date, days - 1)
    partition_filter = expr("order_year * 100 + order_month").between(
        year_month(start_date), year_month(end_date)
    )
    return stored_sales.filter(
        partition_filter & col("order_date").between(start_date, end_date)
    )


def drill_through(stored_sales: DataFrame, days: int = 7) -> DataFrame:
    """Return sales that share the largest sale's order, customer or product, or fall in the ``days`` up to its date."""
    top_sales = (
        stored_sales.filter("total_amount IS NOT NULL")
        .orderBy(desc("total_amount"), "order_id")
        .take(1)
    )
    if not top_sales:
        return stored_sales.limit(0).select(lit("").alias("lookup"), *SALE_COLUMNS)
    # Filter on the top sale's values as literals so that predicate pushdown can skip data.
    (top_sale,) = top_sales
    id_lookups = ("order", "customer", "product")
    results = {
        kind: stored_sales.filter(col(f"{kind}_id") == top_sale[f"{kind}_id"])
        for kind in id_lookups
    }
    results["date"] = filter_trailing_days(stored_sales, top_sale["order_date"], days)
    return union_by_name(
        sales.select(lit(kind).alias("lookup"), *SALE_COLUMNS)
        for kind, sales in results.items()
    )
