"""Frequent itemset mining over the sub-categories that each customer has bought."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, size, sort_array

from tillstar.operators.skew import shuffle_partitions
from tillstar.sources.literals import create_literal_df
from tillstar.sources.scratch import materialize

_BUNDLES_SCHEMA = (
    "sub_categories array<string>, set_size int, customers bigint, support double"
)


def frequent_bundles(
    sales: DataFrame, min_support: float = 0.02, min_customers: int = 10
) -> DataFrame:
    """Find itemsets of any size that meet ``min_support`` and ``min_customers``, using parallel FP-growth.

    A basket holds distinct sub-categories, so its size is bounded by the product catalog, not by purchase volume.
    """
    categorized_sales = sales.filter("sub_category IS NOT NULL")
    baskets = categorized_sales.groupBy("customer_id").agg(
        collect_set("sub_category").alias("items")
    )
    baskets = materialize(baskets.select("items"))
    num_customers = baskets.count()
    min_count = max(
        min_customers, math.ceil(Fraction(str(min_support)) * num_customers), 1
    )
    if min_count > num_customers:
        return create_literal_df(sales.sparkSession, [], _BUNDLES_SCHEMA)
    # FPGrowth rounds its minimum count up again, so subtract 0.5 to guard against floating-point error.
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / num_customers,
        numPartitions=shuffle_partitions(sales),
    )
    return fp_growth.fit(baskets).freqItemsets.select(
        sort_array("items").alias("sub_categories"),
        size("items").alias("set_size"),
        col("freq").alias("customers"),
        (col("freq") / num_customers).alias("support"),
    )
