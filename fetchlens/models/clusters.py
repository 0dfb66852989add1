"""Cluster providers by outcome distribution, so that one fix can apply to a whole cluster."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    broadcast,
    col,
    count,
    count_if,
    lit,
    sqrt,
    struct,
)

from fetchlens.functions.outcomes import OUTCOMES, has_outcome
from fetchlens.report.threads import attempts
from fetchlens.sources.scratch import materialize

MIN_ATTEMPTS = 20
SHARE_COLUMNS = tuple(f"{outcome.name}_share" for outcome in OUTCOMES)

Centroid = Sequence[float | Column]


def build_provider_profiles(events: DataFrame) -> DataFrame:
    """Return the share of each outcome for providers with at least ``MIN_ATTEMPTS`` attempts."""
    shares = [
        (count_if(has_outcome(outcome)) / count("*")).alias(name)
        for name, outcome in zip(SHARE_COLUMNS, OUTCOMES, strict=True)
    ]
    return (
        attempts(events, "provider_id", "status")
        .groupBy("provider_id")
        .agg(count("*").alias("attempts"), *shares)
        .filter(col("attempts") >= MIN_ATTEMPTS)
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Add each profile's k-means ``cluster_no`` and its ``distance`` from the cluster centroid.

    No cluster is empty. There are fewer than ``num_clusters`` only if there are too few distinct
    profiles.
    """
    profiles = materialize(profiles)
    if profiles.isEmpty():
        return profiles.withColumns({"cluster_no": lit(0), "distance": lit(0.0)})
    features = profiles.select(array_to_vector(array(*SHARE_COLUMNS)).alias("features"))
    # The default solver can fail when there are fewer distinct points than clusters.
    model = KMeans(k=num_clusters, seed=seed, solver="row").fit(features)
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    assigned = _assign_nonempty_clusters(profiles, centroids, num_clusters)
    means = assigned.groupBy("cluster_no").agg(
        array(*map(avg, SHARE_COLUMNS)).alias("mean")
    )
    distance = _distance_to_centroid(
        [col("mean")[index] for index in range(len(SHARE_COLUMNS))]
    )
    return assigned.join(broadcast(means), "cluster_no").select(
        *profiles.columns, "cluster_no", distance.alias("distance")
    )


def _distance_to_centroid(centroid: Centroid) -> Column:
    return sqrt(
        sum(
            (col(name) - coord) ** 2
            for name, coord in zip(SHARE_COLUMNS, centroid, strict=True)
        )
    )


def _assign_nonempty_clusters(
    profiles: DataFrame, centroids: list[Centroid], num_clusters: int
) -> DataFrame:
    """Assign profiles to clusters, reseeding missing or empty ones with the farthest profile."""
    while True:
        candidates = [
            struct(
                _distance_to_centroid(centroid).alias("gap"),
                lit(index).alias("cluster_no"),
            )
            for index, centroid in enumerate(centroids)
        ]
        nearest = profiles.withColumn("nearest", array_min(array(*candidates)))
        assigned = nearest.select(*profiles.columns, "nearest.*")
        nonempty_clusters = (
            assigned.groupBy("cluster_no")
            .agg(F.max(struct("gap", *SHARE_COLUMNS)))
            .collect()
        )
        max_distance, *outlier = max(farthest for _, farthest in nonempty_clusters)
        if len(nonempty_clusters) == num_clusters or (
            max_distance == 0 and len(nonempty_clusters) == len(centroids)
        ):
            return assigned
        centroids = [centroids[index] for index, _ in sorted(nonempty_clusters)]
        if max_distance > 0:
            centroids.append(outlier)
