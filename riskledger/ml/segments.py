"""Behavioural segmentation: unsupervised clustering of clients by their features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from riskledger.functions.sql import exprs
from riskledger.ml.examples import repartition_deterministically
from riskledger.ml.scaling import Scaler, assemble_features, compress
from riskledger.session import materialize

_SEED = 1
# K-means converges once no centroid moves further than this, in standard deviations.
_CONVERGENCE_TOLERANCE = 0.005


def segment_clients(
    matrix: DataFrame, features: Sequence[str], n_segments: int = 5
) -> DataFrame:
    """Assign each client a k-means ``segment`` using log-scaled, standardised features.

    Segments are numbered from 0 by descending size. ``distance`` is the Euclidean distance to the
    segment's centroid, so a large value indicates an outlier that fits no segment well.
    """
    keep = ("id_cliente", "estatus_cli")
    log_df = materialize(compress(matrix, features, keep))
    scaled_df = assemble_features(log_df, Scaler.fit(log_df, features).z_scores)
    points = repartition_deterministically(
        scaled_df.selectExpr(*keep, "features"), log_df.count()
    )
    clustered_df = _with_clusters(points, n_segments)
    clustered_df = clustered_df.withColumn("point", vector_to_array(expr("features")))

    feature_indices = range(len(features))
    segments = clustered_df.groupBy("cluster").agg(
        *exprs(
            f"array({', '.join(f'avg(point[{i}])' for i in feature_indices)}) AS centre",
            "row_number() OVER (ORDER BY count(*) DESC, min(id_cliente)) - 1 AS segment",
        )
    )
    squared_distance = " + ".join(
        f"pow(point[{i}] - centre[{i}], 2)" for i in feature_indices
    )
    segmented_df = clustered_df.join(broadcast(segments), "cluster", "left")
    return segmented_df.selectExpr(
        *keep, "segment", f"sqrt({squared_distance}) AS distance"
    )


def _with_clusters(points: DataFrame, max_clusters: int) -> DataFrame:
    """Add a k-means ``cluster`` column, using at most ``max_clusters`` clusters.

    MLlib fails if k is less than two or greater than the number of distinct points.
    """
    k = points.select("features").distinct().limit(max_clusters).count()
    if k < 2:
        return points.selectExpr("*", "0 AS cluster")
    kmeans = KMeans(
        k=k,
        seed=_SEED,
        tol=_CONVERGENCE_TOLERANCE,
        maxIter=200,
        predictionCol="cluster",
    )
    return kmeans.fit(points).transform(points)
