"""Cross-sell analysis of customers who bought from one category but not another."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    sort_array,
)

from tillstar.functions.numbers import or_zero, ratio
from tillstar.operators.grids import fill_grid, distinct_axis_values
from tillstar.sources.scratch import materialize
from tillstar.star import PRODUCTS, Star


def cross_sell_audience(
    star: Star, has: str = "Electronics", lacks: str = "Clothing", preview: int = 20
) -> DataFrame:
    """Return customers who bought ``has`` but never ``lacks``, flagging the ``preview`` lowest IDs as ``in_preview``."""
    category = col("category")
    category_sales = star.joined(PRODUCTS, how="inner").filter(
        category.isin(has, lacks)
    )
    buyers = category_sales.groupBy("customer_id").agg(
        bool_or(category == lacks).alias("needs_no_offer")
    )
    audience = buyers.filter("NOT needs_no_offer").select("customer_id")
    max_preview_id = (
        audience.orderBy("customer_id")
        .limit(preview)
        .agg(F.max("customer_id"))
        .scalar()
    )
    return audience.withColumn(
        "in_preview", coalesce(col("customer_id") <= max_preview_id, lit(False))
    )


def cross_sell_matrix(star: Star) -> DataFrame:
    """Compute buyers of the first category, buyers of both, audience size and lift for each ordered category pair.

    Customers are first aggregated by the set of categories they bought, so pairs are generated once per
    distinct set. The size and number of those sets are bounded by the catalogue, not by the customer count.
    """
    categorized_sales = star.joined(PRODUCTS, how="inner").filter(
        "category IS NOT NULL"
    )
    baskets = categorized_sales.groupBy("customer_id").agg(
        sort_array(collect_set("category")).alias("basket")
    )
    baskets = materialize(baskets.groupBy("basket").agg(count("*").alias("buyers")))

    exploded_baskets = baskets.withColumn("offer_category", explode("basket"))
    offer_counts = exploded_baskets.groupBy("offer_category").agg(
        F.sum("buyers").alias("offer_buyers")
    )
    pairs = exploded_baskets.withColumn("has_category", explode("basket")).groupBy(
        "has_category", "offer_category"
    )
    pairs = pairs.agg(F.sum("buyers").alias("both_buyers"))
    pairs = fill_grid(
        pairs,
        ["has_category"],
        "offer_category",
        distinct_axis_values(offer_counts, col("offer_category")),
    )
    # The max is the category's total buyer count: its self-pair counts every buyer, and no other pair can exceed that.
    has_buyers = F.max("both_buyers").over(Window.partitionBy("has_category"))
    pairs = pairs.withColumns(
        {"has_buyers": has_buyers, "both_buyers": or_zero("both_buyers")}
    )

    offer_share = ratio("offer_buyers", baskets.agg(F.sum("buyers")).scalar())
    pairs = pairs.filter("has_category <> offer_category").join(
        offer_counts, "offer_category"
    )
    return pairs.select(
        "has_category",
        "offer_category",
        "has_buyers",
        "both_buyers",
        expr("has_buyers - both_buyers").alias("audience"),
        (ratio("both_buyers", "has_buyers") / offer_share).alias("lift"),
    )
