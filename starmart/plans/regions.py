"""Delivery regions: k-means clusters of the distinct location points.

Training runs Spark ML's k-means, which iterates distributed passes over the points; only the k centres
travel to the driver. Outlying points are kept and may form regions of their own.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def location_clusters(dim_location: DataFrame, k: int = 27, seed: int = 7, max_iter: int = 40) -> DataFrame:
    """Each location point with its region (cluster id) and the region's centre."""
    points = dim_location.select("geo_sk", "zip", "latitude", "longitude")
    features = VectorAssembler(inputCols=["latitude", "longitude"], outputCol="_xy").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="_xy", predictionCol="region").fit(features)
    centres = model.clusterCenters()
    spark = dim_location.sparkSession
    centre_df = spark.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(centres)],
        "region int, region_latitude double, region_longitude double",
    )
    assigned = model.transform(features).select("geo_sk", "zip", "latitude", "longitude", F.col("region").cast("int"))
    return assigned.join(F.broadcast(centre_df), "region").select(
        "geo_sk", "zip", "latitude", "longitude", "region", "region_latitude", "region_longitude"
    )
