"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import views
from tallyhouse.plans.scratch import materialize_with_metric
from tallyhouse.sources.store import Source, open_store

Centroid = Sequence[float]


def _nearest_centroid(centroids: Sequence[Centroid]) -> Column:
    """Return (distance, segment) for the centroid nearest to a row's `point`, by squared Euclidean distance."""
    distances = [
        F.struct(
            sum(
                (F.col("point")[dim] - value) ** 2 for dim, value in enumerate(centroid)
            ).alias("distance"),
            F.lit(segment).alias("segment"),
        )
        for segment, centroid in enumerate(centroids)
    ]
    return F.array_min(F.array(*distances))


def _reseed_empty_clusters(
    points: DataFrame, centroids: list[Centroid], segments: int
) -> list[Centroid]:
    """Reseed empty clusters with the points farthest from their centroids, stopping early if all distances are 0."""
    while True:
        farthest = F.max(F.struct("nearest.distance", "point"))
        assigned = points.withColumn("nearest", _nearest_centroid(centroids))
        farthest_by_segment = dict(
            assigned.groupBy("nearest.segment").agg(farthest).collect()
        )
        centroids = [centroids[segment] for segment in sorted(farthest_by_segment)]
        distance, point = max(farthest_by_segment.values())
        if len(centroids) == segments or distance == 0:
            return centroids
        centroids.append(point)


def customer_segments(
    spark: SparkSession, source: Source, segments: int = 6
) -> DataFrame:
    """Cluster customers with k-means on their standardized log order count, log spending and recency.

    Segments are numbered in ascending order of their centroids' order counts.
    """
    store = open_store(spark, source)
    features = [
        F.log1p("order_count"),
        F.log1p(F.greatest("amount", F.lit(0.0))),
        F.col("recency_days"),
    ]
    customers, feature_stats = materialize_with_metric(
        views.orders(store)
        .groupBy(F.col("customer").alias("email"))
        .agg(
            F.count("*").alias("order_count"),
            F.sum("amount").alias("amount"),
            F.datediff(views.latest_order_date(store), F.max("date_created")).alias(
                "recency_days"
            ),
        ),
        F.array(
            *[F.array(F.avg(feature), F.stddev_pop(feature)) for feature in features]
        ),
    )
    if customers.isEmpty():
        return customers.withColumn("segment", F.lit(0))
    scaled = [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, feature_stats)
    ]
    points = customers.withColumn("point", F.array(*scaled))
    vectors = points.select(array_to_vector("point").alias("features"))
    model = KMeans(k=segments, seed=0, maxIter=100, tol=5e-3).fit(vectors)
    centroids = _reseed_empty_clusters(
        points, [centroid.tolist() for centroid in model.clusterCenters()], segments
    )
    return points.withColumn(
        "segment", _nearest_centroid(sorted(centroids))["segment"]
    ).drop("point")
