"""Customer segmentation with k-means, as an alternative to fixed score thresholds."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    element_at,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tillstar.analysis.rfm import rfm_values
from tillstar.functions.numbers import decimals_as_doubles
from tillstar.periods import AS_OF
from tillstar.sources.scratch import materialize

FEATURES = ("recency_days", "frequency", "monetary")

Centres = Sequence[Sequence[float]]


def value_clusters(
    sales: DataFrame, as_of: date = AS_OF, k: int = 5, seed: int = 1
) -> DataFrame:
    """Return each customer's recency, frequency and spend before ``as_of``, with their assigned cluster.

    Clusters are numbered from 1 by ascending mean spend. The features are heavy-tailed, so they are
    log-transformed and standardised. There are ``k`` clusters unless there are fewer distinct points.
    """
    customers = materialize(
        decimals_as_doubles(
            rfm_values(sales.filter(F.col("order_date") < as_of), as_of)
        )
    )
    log_features = [log1p(name) for name in FEATURES]
    stats = customers.agg(
        *[array(avg(col), stddev_pop(col)) for col in log_features]
    ).first()
    if not any(std for _, std in stats):
        return customers.withColumn("cluster", lit(1))
    point = array(
        *[
            (col - mean) / std if std else lit(0.0)
            for col, (mean, std) in zip(log_features, stats)
        ]
    )
    points = customers.withColumn("point", point)

    vectors = points.select(array_to_vector(F.col("point")).alias("features"))
    # The block solver fails when there are fewer points than clusters.
    model = KMeans(k=k, seed=seed, maxIter=100, tol=0.005, solver="row").fit(vectors)
    centres = _sort_nonempty_centres(
        points, [centre.tolist() for centre in model.clusterCenters()]
    )
    while len(centres) < k:
        # k-means can leave a cluster empty. Reseed it with the point farthest from its nearest centre.
        farthest = points.agg(
            F.max(
                struct(
                    array_min(_squared_distances(centres)).alias("distance"), "point"
                )
            )
        ).first()[0]
        if farthest.distance == 0:
            break
        centres = _sort_nonempty_centres(points, [*centres, farthest.point])
    return points.withColumn("cluster", _nearest_centre(centres)).drop("point")


def _sort_nonempty_centres(points: DataFrame, centres: Centres) -> Centres:
    """Return the centres of non-empty clusters, sorted by ascending mean spend."""
    nonempty = (
        points.groupBy(_nearest_centre(centres).alias("cluster"))
        .agg(avg("monetary").alias("spend"))
        .collect()
    )
    return [
        centres[row.cluster - 1]
        for row in sorted(nonempty, key=lambda row: (row.spend, row.cluster))
    ]


def _nearest_centre(centres: Centres) -> Column:
    """Return the 1-based index of the nearest centre. Tie-breaking does not depend on the order of ``centres``."""
    sorted_indices = sorted(range(len(centres)), key=centres.__getitem__)
    distances = _squared_distances([centres[index] for index in sorted_indices])
    position = array_position(distances, array_min(distances)).cast("int")
    return element_at(lit([index + 1 for index in sorted_indices]), position)


def _squared_distances(centres: Centres) -> Column:
    point = F.col("point")
    return array(
        *[
            sum((point[axis] - value) ** 2 for axis, value in enumerate(centre))
            for centre in centres
        ]
    )
