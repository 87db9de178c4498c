"""User segmentation: community detection on rating overlap, and k-means clustering of genre profiles."""

from fractions import Fraction
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.functions.numeric import dot, squared_distance
from matinee.kernels import similarity as kernels
from matinee.operators.components import connected_components
from matinee.operators.grid import Grid
from matinee.operators.similarity import binary_vectors, route_vectors_to_tiles
from matinee.operators.skew import skew_safe_join
from matinee.sources.scratch import materialize


def find_user_communities(
    cells: DataFrame, threshold: Fraction = Fraction(1, 3)
) -> DataFrame:
    """Return ``(user_id, community_id, community_size)`` from the connected components of the user graph.

    Two users share an edge if their binary cosine similarity is at least ``threshold``, which is a
    fraction so that the comparison is exact. A community's id is its lowest user id.
    """
    vectors = binary_vectors(cells)
    grid = Grid.sparse(vectors, vectors)
    kernel = partial(
        kernels.links, threshold=Fraction(threshold).limit_denominator(1_000)
    )
    edges = grid.run(
        kernel,
        "source bigint, target bigint",
        **route_vectors_to_tiles(grid, vectors, vectors),
    )
    users = (
        vectors.selectExpr("id AS node")
        .distinct()
        .join(connected_components(edges), "node", "left")
    )
    users = materialize(
        users.selectExpr("node AS user_id", "coalesce(component, node) AS component")
    )
    communities = users.groupBy("component").agg(
        F.expr("min(user_id) AS community_id"), F.expr("count(*) AS community_size")
    )
    return skew_safe_join(users, communities, "component").drop("component")


def taste_clusters(
    profiles: DataFrame, width: int, n_segments: int = 8, seed: int = 0
) -> DataFrame:
    """Assign each user a ``segment`` by running k-means on the L2-normalized profiles.

    ``sq_distance`` is the squared distance to the segment centroid and ``sq_distance_all`` that to the
    global centroid, so the ratio of their sums is the fraction of variance left unexplained.
    """
    with_norm = profiles.withColumn("length", F.sqrt(dot("vector", "vector")))
    unit_vector_sql = ", ".join(f"vector[{dim}] / length" for dim in range(width))
    normalized = materialize(
        with_norm.selectExpr("user_id", f"array({unit_vector_sql}) AS taste")
    )
    if normalized.selectExpr("min(xxhash64(taste)) <=> max(xxhash64(taste))").first()[
        0
    ]:
        # Spark ML's k-means fails unless there are at least two distinct points.
        assignments = normalized.withColumn("segment", F.lit(0))
    else:
        features = normalized.withColumn("features", array_to_vector("taste"))
        model = KMeans(
            k=n_segments, seed=seed, maxIter=30, tol=1e-3, predictionCol="segment"
        ).fit(features)
        assignments = model.transform(features)
    centroid = F.expr(
        f"array({', '.join(f'avg(taste[{dim}])' for dim in range(width))})"
    )
    with_centroids = skew_safe_join(
        assignments,
        assignments.groupBy("segment").agg(centroid.alias("center")),
        "segment",
    )
    return with_centroids.withColumn(
        "overall", normalized.agg(centroid).scalar()
    ).select(
        "user_id",
        "segment",
        squared_distance("taste", "center").alias("sq_distance"),
        squared_distance("taste", "overall").alias("sq_distance_all"),
    )
