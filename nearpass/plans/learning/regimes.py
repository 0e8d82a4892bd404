"""Cluster the catalog into orbit regimes with k-means."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, sqrt, stddev_pop

from nearpass.plans.catalog.element_sets import get_latest_sets
from nearpass.session import run_concurrently
from nearpass.sources.scratch import checkpoint, checkpoint_with_metrics
from nearpass.sources.tables import read_table

FEATURES = ("mean_motion", "eccentricity", "inclination_deg")


def cluster_orbits(
    catalog: DataFrame, num_clusters: int = 8, num_inits: int = 3
) -> DataFrame:
    """Return each object's cluster ID, cluster size and distance to the centroid in standard deviations.

    Most orbits are low and similar, so one initialisation often wastes centroids on them; the best of several is kept.
    """
    points, count = _standardise_features(
        get_latest_sets(catalog).select("satnum", *FEATURES)
    )
    if count:
        fit_tasks = [
            partial(KMeans(k=num_clusters, seed=seed, maxIter=50, tol=1e-3).fit, points)
            for seed in range(num_inits)
        ]
        best_model = min(
            run_concurrently(catalog.sparkSession, fit_tasks),
            key=lambda model: model.summary.trainingCost,
        )
        assigned = best_model.transform(points).withColumnRenamed(
            "prediction", "cluster_id"
        )
    else:
        assigned = points.withColumn("cluster_id", lit(0))

    means = (avg(name).alias(f"mean_{name}") for name in FEATURES)
    centroids = assigned.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size"), *means
    )
    distance = sqrt(
        sum((col(name) - col(f"mean_{name}")) ** 2 for name in FEATURES)
    ).alias("centre_distance")
    # Safe to broadcast: there are at most num_clusters centroids.
    return assigned.join(broadcast(centroids), "cluster_id").select(
        "satnum", "cluster_id", "cluster_size", distance
    )


def learn_orbit_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each catalogued object to one of at most eight learned orbit regimes."""
    return cluster_orbits(read_table(spark, tables_dir, "tle_catalog"))


def _standardise_features(objects: DataFrame) -> tuple[DataFrame, int]:
    """Return the objects with features scaled to zero mean and unit variance (0 if constant), and the row count."""
    aggs = {
        f"{name}_{aggregate.__name__}": aggregate(name)
        for name in FEATURES
        for aggregate in (avg, stddev_pop)
    }
    objects, metrics = checkpoint_with_metrics(objects, count=F.count("*"), **aggs)
    scaled = {
        name: (
            (col(name) - metrics[f"{name}_avg"]) / stddev
            if (stddev := metrics[f"{name}_stddev_pop"])
            else lit(0.0)
        )
        for name in FEATURES
    }
    points = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        objects.withColumns(scaled)
    )
    return checkpoint(points), metrics["count"]
