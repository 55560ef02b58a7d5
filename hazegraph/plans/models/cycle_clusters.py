"""Clustering of cities by diurnal PM2.5 profile, an indicator of their pollution sources."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazegraph.catalog import query
from hazegraph.concurrency import run_concurrently
from hazegraph.operators.quantiles import compute_quantiles
from hazegraph.plans.reports.patterns import local_readings
from hazegraph.schemas import FEED_CITY_KEY
from hazegraph.sinks.files import write_table
from hazegraph.sources.tables import read_history
from hazegraph.workspace import materialize, new_folder

N_CLUSTERS = 4

_HOURS_PER_DAY = 24
_N_RESTARTS = 5


def build_cycle_profiles(history: DataFrame) -> DataFrame:
    """Build a `profile` of hourly medians divided by their mean for each city.

    Only cities with readings in all 24 local hours are included.
    """
    keys = [*FEED_CITY_KEY, "local_hour"]
    readings = materialize(local_readings(history, "pm25").select(*keys, "value"))
    return (
        compute_quantiles(readings, keys, "value", {"median": 0.5})
        .groupBy(*FEED_CITY_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("local_hour", "median")))[
                "median"
            ].alias("day"),
            F.avg("median").alias("mean"),
        )
        .filter((F.size("day") == _HOURS_PER_DAY) & (F.col("mean") > 0))
        .select(
            *FEED_CITY_KEY,
            F.transform("day", lambda median: median / F.col("mean")).alias("profile")
        )
    )


def cluster_cycles(
    history: DataFrame, centroids_path: str, k: int = N_CLUSTERS
) -> DataFrame:
    """Return each city's k-means `cluster` and `peak_ratio`, and write centroids by local hour."""
    profiles = materialize(build_cycle_profiles(history))
    if profiles.isEmpty():
        clustered = profiles.withColumn("cluster", F.lit(0))
    else:
        vectors = profiles.withColumn("features", array_to_vector("profile"))
        clustered = _fit_best_kmeans(vectors, k).transform(vectors)

    hourly_ratios = clustered.select(
        "cluster", F.posexplode("profile").alias("local_hour", "ratio")
    )
    centroids = hourly_ratios.groupBy("cluster", "local_hour").agg(
        F.avg("ratio").alias("ratio"), F.count("*").alias("n_cities")
    )
    write_table(centroids, centroids_path)
    return clustered.select(
        *FEED_CITY_KEY, F.array_max("profile").alias("peak_ratio"), "cluster"
    )


def _fit_best_kmeans(vectors: DataFrame, k: int) -> KMeansModel:
    """Fit k-means with several seeds and return the model with the lowest training cost.

    One in three initialisations converges to a clearly worse local optimum.
    """
    estimators = [
        KMeans(k=k, seed=seed, predictionCol="cluster") for seed in range(_N_RESTARTS)
    ]
    models = run_concurrently(
        vectors.sparkSession,
        *[partial(estimator.fit, vectors) for estimator in estimators]
    )
    return min(models, key=lambda model: model.summary.trainingCost)


@query
def city_cycle_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cities into four clusters by their diurnal PM2.5 profile."""
    return cluster_cycles(
        read_history(spark, data_dir), new_folder(spark, "cycle-centres")
    )
