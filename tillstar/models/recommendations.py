"""Which products to offer each customer next.

Tastes are the leading singular vectors of the customer-by-product purchase matrix, found by subspace iteration.
Each step joins the purchases to the products' vectors and back, and never forms pairs of products. All vectors
stay in tables. A customer's score for a product is their basket projected onto the tastes, discounted if the
product has stopped selling. Blocks of customers are scored against blocks of products, so every product competes.
"""

import json
from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_list,
    count,
    datediff,
    desc,
    explode,
    expr,
    from_json,
    lit,
    pmod,
    row_number,
    sequence,
    sqrt,
    transform,
    zip_with,
)

from tillstar.operators.joins import JoinSide, lookup, salted_join
from tillstar.operators.skew import hot_keys
from tillstar.periods import CURRENT_YEAR
from tillstar.sources.scratch import materialize

LATENT_FACTORS = 10
HALF_LIFE_DAYS = 180
PRODUCTS_PER_BLOCK = 4096
CUSTOMERS_PER_BLOCK = 16_384

# Spare directions make the wanted ones converge in a few steps.
_COMPONENT_COLUMNS = [f"direction_{number}" for number in range(LATENT_FACTORS + 22)]
_POWER_ITERATIONS = 4
# The weight of plain popularity, which decides for customers whose basket reveals no taste.
_POPULARITY_WEIGHT = 0.05
_SCORE_BATCH_SIZE = 200_000
_RECOMMENDATIONS_SCHEMA = pa.schema(
    {"customer_id": pa.string(), "product_id": pa.string(), "score": pa.float64()}
)


def recommend_products(
    sales: DataFrame,
    cutoff: date = date(CURRENT_YEAR, 7, 1),
    k: int = 5,
    products_per_block: int = PRODUCTS_PER_BLOCK,
) -> DataFrame:
    """The best ``k`` products that each customer has not bought, learned from the sales before ``cutoff``."""
    freshness = F.pow(0.5, datediff(lit(cutoff), F.max("order_date")) / HALF_LIFE_DAYS)
    purchases = sales.filter(col("order_date") < cutoff).groupBy(
        "customer_id", "product_id"
    )
    purchases = purchases.agg(freshness.alias("freshness"))
    # A basket that is stored in one piece is summed before the shuffle, which then moves a vector per customer.
    purchases = materialize(
        purchases.repartition("customer_id").sortWithinPartitions("customer_id")
    )
    products = purchases.groupBy("product_id").agg(
        count("*").alias("buyers"), avg("freshness").alias("freshness")
    )
    products = materialize(products)
    product_count, purchase_count = products.agg(count("*"), F.sum("buyers")).first()
    # Best sellers are damped, or they alone would make up the tastes.
    damping = sqrt(col("buyers") + (purchase_count or 0) / max(product_count, 1))

    at_random = transform(
        lit(_COMPONENT_COLUMNS),
        lambda direction: F.hash("product_id", direction) / 2.0**31,
    )
    products = products.withColumn("vector", at_random)
    busy = hot_keys(purchases, "customer_id")
    for _ in range(_POWER_ITERATIONS):
        baskets = JoinSide(
            _basket_means(purchases, products, damping, _COMPONENT_COLUMNS)
        )
        stretched = salted_join(
            JoinSide(purchases, busy, "product_id"), baskets, "customer_id"
        ).groupBy("product_id")
        stretched = stretched.agg(
            count("*").alias("buyers"),
            avg("freshness").alias("freshness"),
            array(*map(F.sum, _COMPONENT_COLUMNS)).alias("vector"),
        )
        products = _orthonormalise(
            materialize(
                stretched.withColumn("vector", _scale_vector("vector", 1 / damping))
            )
        )

    tastes = _COMPONENT_COLUMNS[:LATENT_FACTORS]
    customers = _basket_means(purchases, products, damping, tastes)
    customers = materialize(
        customers.select("customer_id", array(*tastes).alias("taste"))
    )
    products = products.select(
        "product_id",
        _scale_vector(
            F.slice("vector", 1, LATENT_FACTORS), damping * col("freshness")
        ).alias("appeal"),
        (expr("buyers * freshness") * _POPULARITY_WEIGHT / (purchase_count or 1)).alias(
            "popularity"
        ),
    )
    return _top_k_per_block(
        customers, products, purchases, product_count // products_per_block + 1, k
    )


def _basket_means(
    purchases: DataFrame, products: DataFrame, damping: Column, directions: list[str]
) -> DataFrame:
    vectors = products.select(
        "product_id", _scale_vector("vector", 1 / damping).alias("vector")
    )
    baskets = lookup(purchases, "customer_id", vectors, "product_id").groupBy(
        "customer_id"
    )
    return baskets.agg(
        *[
            expr(f"avg(vector[{place}]) AS {name}")
            for place, name in enumerate(directions)
        ]
    )


def _scale_vector(vector: str | Column, factor: Column) -> Column:
    return transform(vector, lambda value: value * factor)


def _orthonormalise(products: DataFrame) -> DataFrame:
    """Turn stored vectors into the left singular vectors of their matrix. Only its Gram matrix leaves the cluster."""
    size = len(_COMPONENT_COLUMNS)

    def partial_gram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((size, size))
        for batch in batches:
            vectors = batch["vector"].flatten().to_numpy().reshape(-1, size)
            gram += vectors.T @ vectors
        yield pa.record_batch({"cell": np.arange(gram.size), "value": gram.ravel()})

    cells = products.select("vector").mapInArrow(
        partial_gram, "cell bigint, value double"
    )
    totals = dict(cells.groupBy("cell").sum("value").collect())
    strengths, axes = np.linalg.eigh(
        np.reshape([totals.get(cell, 0.0) for cell in range(size**2)], (size, size))
    )
    # With fewer products than directions, the directions that are left over become zero.
    lengths = np.sqrt(np.where(strengths > 1e-12 * strengths[-1], strengths, np.inf))
    rotation = from_json(
        lit(json.dumps((axes / lengths).T[::-1].tolist())), "array<array<double>>"
    )
    return products.withColumn(
        "vector", transform(rotation, lambda axis: _dot(axis, col("vector")))
    )


def _dot(left: Column, right: Column) -> Column:
    return aggregate(
        zip_with(left, right, lambda a, b: a * b),
        lit(0.0),
        lambda total, term: total + term,
    )


def _top_k_per_block(
    customers: DataFrame,
    products: DataFrame,
    purchases: DataFrame,
    shelves: int,
    k: int,
) -> DataFrame:
    """Each queue of customers meets each shelf of products, and takes no more than ``k`` offers each from it."""
    queues = customers.count() // CUSTOMERS_PER_BLOCK + 1
    shelf = pmod(F.hash("product_id"), lit(shelves))
    queue = pmod(F.hash("customer_id"), lit(queues))
    owned = purchases.groupBy("customer_id", shelf.alias("shelf")).agg(
        collect_list("product_id").alias("owned")
    )
    waiting = customers.withColumns(
        {"queue": queue, "shelf": explode(sequence(lit(0), lit(shelves - 1)))}
    )
    offered = products.withColumns(
        {"shelf": shelf, "queue": explode(sequence(lit(0), lit(queues - 1)))}
    )

    def pick(buyers: pa.Table, goods: pa.Table) -> pa.Table:
        goods = goods.sort_by("product_id")
        appeal = (
            goods["appeal"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, LATENT_FACTORS)
        )
        offers = [_RECOMMENDATIONS_SCHEMA.empty_table()]
        for block in (
            buyers.to_batches(_SCORE_BATCH_SIZE // len(goods) + 1) if len(goods) else ()
        ):
            scores = np.maximum(
                block["taste"].flatten().to_numpy().reshape(-1, LATENT_FACTORS)
                @ appeal.T,
                0,
            )
            scores += goods["popularity"].to_numpy()
            bought = pc.index_in(block["owned"].flatten(), goods["product_id"])
            scores[
                block["owned"].value_parent_indices().to_numpy(), bought.to_numpy()
            ] = -np.inf
            rows = np.arange(len(block))
            for _ in range(k):
                choice = scores.argmax(axis=1)
                score, scores[rows, choice] = scores[rows, choice], -np.inf
                best = pa.table(
                    [block["customer_id"], goods["product_id"].take(choice), score],
                    schema=_RECOMMENDATIONS_SCHEMA,
                )
                offers.append(best.filter(np.isfinite(score)))
        return pa.concat_tables(offers)

    meetings = waiting.join(owned, ["customer_id", "shelf"], "left").groupBy(
        "queue", "shelf"
    )
    meetings = meetings.cogroup(offered.groupBy("queue", "shelf"))
    offers = meetings.applyInArrow(
        pick, "customer_id string, product_id string, score double"
    )
    rank = row_number().over(
        Window.partitionBy("customer_id").orderBy(desc("score"), "product_id")
    )
    return offers.select(
        "customer_id", rank.alias("rank_no"), "product_id", "score"
    ).filter(col("rank_no") <= k)
