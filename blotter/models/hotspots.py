"""Hot-spot clusters of incident coordinates (k-means until centres settle).

Coordinates come from the latitude and longitude fields; rows missing
either, or set to 0, are left out. MLlib's k-means runs each iteration as
one distributed pass and stops when no centre moves more than `tol`.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, functions as F

from blotter.sources import Tables

DEFAULT_CLUSTERS = 12
# Centres have settled when none moves further than this, about 10 m.
SETTLED_DEGREES = 1e-4
MOST_ITERATIONS = 1_000


def coordinates(incidents: DataFrame) -> DataFrame:
    lat, lon = F.col("latitude").try_cast("double"), F.col("longitude").try_cast("double")
    df = incidents.select("row_no", lat.alias("lat"), lon.alias("lon"))
    return df.where(F.col("lat").isNotNull() & F.col("lon").isNotNull() & (F.col("lat") != 0) & (F.col("lon") != 0))


def cluster(points: DataFrame, k: int = DEFAULT_CLUSTERS, seed: int = 7, tol: float = SETTLED_DEGREES,
            max_iter: int = MOST_ITERATIONS):
    """(model, assigned points, longitude scale). East-west degrees are shorter
    than north-south ones, so longitudes are scaled by the cosine of the mean
    latitude. Centres still moving after `max_iter` passes are an error."""
    middle = points.agg(F.avg("lat")).first()[0] or 0.0
    scale = math.cos(math.radians(middle))
    scaled = points.withColumn("east", F.col("lon") * scale)
    feats = VectorAssembler(inputCols=["lat", "east"], outputCol="features").transform(scaled)
    model = KMeans(k=k, seed=seed, tol=tol, maxIter=max_iter, featuresCol="features",
                   predictionCol="cluster").fit(feats)
    if model.summary.numIter >= max_iter:
        raise RuntimeError(f"cluster centres still moved after {max_iter} passes")
    return model, model.transform(feats), scale


def location_hotspot_clusters(spark: SparkSession, data_dir: str, k: int = DEFAULT_CLUSTERS) -> DataFrame:
    """One row per cluster: centre, incident count and mean distance to the
    centre in degrees of latitude (about 111 km each)."""
    points = coordinates(Tables(spark, data_dir).incidents())
    model, assigned, scale = cluster(points, k)
    centres = spark.createDataFrame(
        [(i, float(c[0]), float(c[1] / scale)) for i, c in enumerate(model.clusterCenters())],
        "cluster INT, centre_lat DOUBLE, centre_lon DOUBLE")
    dist = F.sqrt((F.col("lat") - F.col("centre_lat")) ** 2 + ((F.col("lon") - F.col("centre_lon")) * scale) ** 2)
    return (assigned.join(F.broadcast(centres), "cluster")
            .groupBy("cluster", "centre_lat", "centre_lon")
            .agg(F.count(F.lit(1)).alias("n"), F.avg(dist).alias("mean_distance"))
            .withColumn("iterations", F.lit(model.summary.numIter)))
