"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.dates import utc_date
from tillstream.operators.customers import aggregate_customer_spend
from tillstream.storage import materialize

Point = tuple[float, ...]

_FEATURES = ("frequency", "value", "idleness")
_SEED = 7
_CONVERGENCE_TOLERANCE = 0.001

# K-means converges in far fewer iterations than this, so reaching the limit is an error.
_MAX_PASSES = 1000


def segment_customers(details: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each customer's row count, total sales, idle days and zero-based ``segment``."""
    latest_date = details.agg(utc_date(F.max("written_at"))).scalar()
    idle_days = F.date_diff(latest_date, utc_date("last_write")).alias("idle_days")
    customers = materialize(
        aggregate_customer_spend(details).select(
            "customer", "row_count", "total_sales", idle_days
        )
    )
    if customers.isEmpty():
        return customers.withColumn("segment", F.lit(0))

    points = _standardize_features(
        customers,
        frequency=F.log("row_count"),
        value=F.log1p(F.greatest("total_sales", F.lit(0.0))),
        idleness=F.col("idle_days").cast("double"),
    )
    kmeans = KMeans(
        k=num_segments, seed=_SEED, maxIter=_MAX_PASSES, tol=_CONVERGENCE_TOLERANCE
    )
    model = kmeans.fit(
        points.select(array_to_vector(F.array(*_FEATURES)).alias("features"))
    )
    centroids = [tuple(centroid.tolist()) for centroid in model.clusterCenters()]
    segment = _nearest_centroid(_refine_centroids(points, centroids, num_segments))[
        "segment"
    ]
    return points.select(*customers.columns, segment.alias("segment"))


def _standardize_features(rows: DataFrame, **features: Column) -> DataFrame:
    stats = rows.agg(
        *(F.struct(F.avg(value), F.stddev_pop(value)) for value in features.values())
    ).first()
    return rows.withColumns(
        {
            name: (value - mean) / stddev if stddev else F.lit(0.0)
            for (name, value), (mean, stddev) in zip(features.items(), stats)
        }
    )


def _nearest_centroid(centroids: list[Point]) -> Column:
    def squared_distance(centroid: Point) -> Column:
        return sum(
            (F.col(name) - value) ** 2 for name, value in zip(_FEATURES, centroid)
        )

    candidates = (
        F.struct(
            squared_distance(centroid).alias("distance"), F.lit(index).alias("segment")
        )
        for index, centroid in enumerate(centroids)
    )
    return F.array_min(F.array(*candidates))


def _refine_centroids(points: DataFrame, centroids: list[Point], k: int) -> list[Point]:
    """Update the centroids until convergence, splitting clusters while there are fewer than ``k``.

    MLlib can return empty or too few clusters when many customers have similar features.
    """
    point = F.struct(*_FEATURES)
    for _ in range(_MAX_PASSES):
        assigned = points.withColumn("nearest", _nearest_centroid(centroids))
        cluster_stats = assigned.groupBy("nearest.segment").agg(
            F.struct(*map(F.avg, _FEATURES)).alias("mean"),
            (
                F.struct(*map(F.min, _FEATURES)) != F.struct(*map(F.max, _FEATURES))
            ).alias("varied"),
        )
        clusters = cluster_stats.collect()
        splittable_ids = [cluster.segment for cluster in clusters if cluster.varied]
        means = sorted(tuple(cluster.mean) for cluster in clusters)
        if len(clusters) < k and splittable_ids:
            candidates = assigned.filter(F.col("nearest.segment").isin(splittable_ids))
            means.append(
                tuple(candidates.agg(F.max_by(point, "nearest.distance")).first()[0])
            )
        elif all(
            math.dist(row.mean, centroids[row.segment]) <= _CONVERGENCE_TOLERANCE
            for row in clusters
        ):
            return centroids
        centroids = means
    raise RuntimeError(f"the segments have not settled after {_MAX_PASSES} passes")
