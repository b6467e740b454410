"""Nearest-neighbour search and clustering of locations by pollutant profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, expr, lit

from airlens.functions.sphere import distance_sql
from airlens.operators.conform import nullify_failed_readings
from airlens.operators.neighbour_graph import build_knn_graph
from airlens.schemas import POLLUTANTS
from airlens.session import checkpoint


def compute_mean_levels(gold: DataFrame) -> DataFrame:
    """Compute the mean of each pollutant per location; null if the location never reports it."""
    means = [expr(f"avg({name}) AS {name}") for name in POLLUTANTS]
    return nullify_failed_readings(gold).groupBy("geo_id").agg(*means)


def profiles(gold: DataFrame) -> DataFrame:
    """Return ``ln(1 + mean)`` of each pollutant for the locations that report all pollutants."""
    return (
        compute_mean_levels(gold)
        .dropna()
        .selectExpr("geo_id", *[f"log1p({name}) AS {name}" for name in POLLUTANTS])
    )


def find_similar_locations(
    gold: DataFrame, k: int = 5, min_recall: float = 0.96
) -> DataFrame:
    """Find each location's ``k`` nearest neighbours by profile, with exact distances.

    ``min_recall`` is the minimum measured fraction of peers that are true nearest neighbours. Use 1 for an exact search.
    """
    peers = build_knn_graph(
        profiles(gold).withColumnRenamed("geo_id", "point_id"),
        POLLUTANTS,
        k,
        min_recall,
    )
    return peers.selectExpr(
        "query_id AS geo_id", "position", "point_id AS peer_geo_id", "distance"
    )


def cluster_locations(
    gold: DataFrame, num_clusters: int = 5, num_runs: int = 2
) -> DataFrame:
    """Cluster locations with k-means, keeping the lowest-cost model of ``num_runs`` initialisations.

    Returns each location's ``cluster``, the cluster size and the ``distance`` to its centroid.
    """
    locations = checkpoint(profiles(gold))
    # k-means needs at least two distinct profiles to initialise.
    if not locations.selectExpr(
        " OR ".join(f"min({name}) < max({name})" for name in POLLUTANTS)
    ).first()[0]:
        assignments = locations.withColumn("cluster", lit(0))
    else:
        vectors = VectorAssembler(
            inputCols=list(POLLUTANTS), outputCol="features"
        ).transform(locations)
        k_means = KMeans(k=num_clusters, maxIter=100, predictionCol="cluster")
        models = [k_means.setSeed(seed).fit(vectors) for seed in range(num_runs)]
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        assignments = best_model.transform(vectors).drop("features")
    assignments = checkpoint(assignments)
    centroids = assignments.groupBy("cluster").agg(
        count("*").alias("cluster_size"),
        *[expr(f"avg({name}) AS mean_{name}") for name in POLLUTANTS],
    )
    distance = distance_sql(POLLUTANTS, [f"mean_{name}" for name in POLLUTANTS])
    # Safe to broadcast: there is one centroid per cluster, regardless of the number of locations.
    joined = assignments.join(broadcast(centroids), "cluster")
    return joined.selectExpr(
        "geo_id", "cluster", "cluster_size", f"{distance} AS distance"
    )
