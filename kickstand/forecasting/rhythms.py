"""Cluster stations by daily utilization profile, such as filling overnight or during the day."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kickstand.feeds import grains
from kickstand.functions import clock
from kickstand.functions.draws import SEED
from kickstand.functions.measures import weighted_mean
from kickstand.sources.scratch import materialize


def build_daily_profiles(status: DataFrame) -> DataFrame:
    """Return each station's 24 hourly mean utilizations, imputing gaps with its overall mean."""
    valid_reports = grains.compute_report_utilization(status).filter(
        F.col("utilization_rate").isNotNull()
    )
    hourly = valid_reports.groupBy(
        "station_id", clock.utc_hour("last_reported").alias("hour")
    )
    hourly = hourly.agg(
        F.avg("utilization_rate").alias("mean"), F.count("*").alias("reports")
    )
    stations = hourly.groupBy("station_id").agg(
        F.map_from_entries(F.collect_list(F.struct("hour", "mean"))).alias("by_hour"),
        weighted_mean("mean", "reports").alias("overall"),
    )
    profile = F.transform(
        F.sequence(F.lit(0), F.lit(23)),
        lambda hour: F.coalesce(F.try_element_at("by_hour", hour), "overall"),
    )
    return stations.select("station_id", profile.alias("profile"))


def cluster_stations(status: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return each station's daily profile and its k-means `cluster`."""
    profiles = materialize(build_daily_profiles(status), "profiles")
    if profiles.isEmpty():
        return profiles.withColumn("cluster", F.lit(0))
    vectors = profiles.withColumn("features", array_to_vector("profile"))
    # The block solver fails with fewer distinct profiles than clusters. Extra initialization steps
    # find enough initial centroids even when outliers from faulty stations dominate the first ones.
    kmeans = KMeans(
        predictionCol="cluster",
        k=num_clusters,
        seed=SEED,
        solver="row",
        initSteps=4,
        maxIter=50,
    )
    return kmeans.fit(vectors).transform(vectors).drop("features")
