"""Microclimate models: clustering of daily temperature profiles and per-zone CO2 regression."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.families import CLIMATE, CO2, GAS, TEMPERATURE
from furrow.functions.clock import hour_of_day
from furrow.operators.regression import fit_least_squares
from furrow.operators.series import hourly_means
from furrow.sources.files import checkpoint_reliably
from furrow.sources.tables import read_history

_HOURS = range(24)
_MAX_SEED_ATTEMPTS = 5


def cluster_daily_profiles(
    spark: SparkSession, data_dir: str, clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster sensors with k-means on their mean temperature at each hour of the day.

    ``distance`` is the Euclidean distance to the sensor's cluster centroid. Sensors
    without readings for all 24 hours of the day are excluded.
    """
    profiles_df = checkpoint_reliably(
        read_history(spark, data_dir, CLIMATE)
        .filter(TEMPERATURE.is_plausible())
        .groupBy("sensor_id", hour_of_day("event_time").alias("hour"))
        .agg(F.avg("temperature").alias("mean"))
        .groupBy("sensor_id")
        .agg(
            F.expr("sort_array(collect_list(struct(hour, mean))).mean AS profile"),
            F.expr("avg(mean) AS profile_mean"),
            F.expr("max(mean) - min(mean) AS profile_range"),
        )
        .filter(f"size(profile) = {len(_HOURS)}")
    )
    clustered_df = _assign_clusters(profiles_df, clusters, seed)
    centroid = F.expr(
        f"array({', '.join(f'avg(profile[{hour}])' for hour in _HOURS)}) AS centre"
    )
    squared_distance = " + ".join(
        f"pow(profile[{hour}] - centre[{hour}], 2)" for hour in _HOURS
    )
    # Safe to broadcast: there is one row per cluster regardless of fleet size.
    centroids_df = F.broadcast(clustered_df.groupBy("cluster_no").agg(centroid))
    return clustered_df.join(centroids_df, "cluster_no").selectExpr(
        "sensor_id",
        "profile_mean",
        "profile_range",
        "cluster_no",
        f"sqrt({squared_distance}) AS distance",
    )


def _assign_clusters(profiles_df: DataFrame, max_clusters: int, seed: int) -> DataFrame:
    """Add ``cluster_no``, retrying with a new seed if k-means produces an empty cluster."""
    num_clusters = profiles_df.select("profile").distinct().limit(max_clusters).count()
    if num_clusters < 2:
        return profiles_df.withColumn("cluster_no", F.lit(0))
    vectors_df = profiles_df.withColumn("features", array_to_vector("profile"))
    k_means = KMeans(k=num_clusters, predictionCol="cluster_no", maxIter=100, tol=1e-3)
    for attempt in range(_MAX_SEED_ATTEMPTS):
        model = (
            k_means.setSeed(seed + attempt).setInitSteps(2 + attempt).fit(vectors_df)
        )
        if all(model.summary.clusterSizes):
            break
    return model.transform(vectors_df).drop("features")


def zone_co2_response(
    spark: SparkSession, data_dir: str, min_hours: int = 48
) -> DataFrame:
    """Regress each zone's hourly CO2 on temperature and daily Fourier terms, to guide ventilation."""
    gas_df = read_history(spark, data_dir, GAS).filter("zone_code IS NOT NULL")
    climate_df = read_history(spark, data_dir, CLIMATE).filter("zone_code IS NOT NULL")
    hourly_df = (
        hourly_means(gas_df, CO2, "zone_code")
        .join(hourly_means(climate_df, TEMPERATURE, "zone_code"), ["zone_code", "hour"])
        .withColumn("angle", F.expr("pmod(hour, 24) * pi() / 12"))
        .selectExpr(
            "zone_code",
            "co2",
            "temperature AS per_degree",
            "sin(angle) AS sin_term",
            "cos(angle) AS cos_term",
        )
    )
    coefficients_df = fit_least_squares(
        hourly_df, "zone_code", ["per_degree", "sin_term", "cos_term"], "co2"
    )
    return coefficients_df.withColumnRenamed("size", "hours").filter(
        F.col("hours") >= min_hours
    )
