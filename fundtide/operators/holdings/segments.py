"""Segment clients by portfolio breadth, activity and recency using k-means."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from fundtide.frames import aggregate, with_sql_columns
from fundtide.storage import checkpoint

FEATURE_COLUMNS = ("quantity", "frequency", "recency_months", "inactivity_months")

# K-means can converge to a poor local optimum. Run it up to this many times with different seeds,
# stopping once no cluster is empty and the share of unexplained variance is within the threshold.
_NUM_INITIALIZATIONS = 4
_ACCEPTABLE_COST_THRESHOLD = 0.35


def _standardise_features_sql(weighted_features: DataFrame) -> list[str]:
    """Return SQL that log-transforms and z-score standardises each non-constant feature."""

    def moments_sql(expr: str) -> str:
        mean, mean_square = (
            f"sum(clients * pow({expr}, {power})) / sum(clients)" for power in (1, 2)
        )
        return f"struct({mean}, {mean_square}, min({expr}) < max({expr}))"

    log_exprs = [f"log1p({feature})" for feature in FEATURE_COLUMNS]
    return [
        f"({expr} - {mean!r}D) / {math.sqrt(mean_square - mean**2)!r}D"
        for expr, (mean, mean_square, has_variance) in zip(
            log_exprs,
            weighted_features.selectExpr(*map(moments_sql, log_exprs)).first(),
        )
        if has_variance
    ]


def _fit_centroids(points: DataFrame, num_clusters: int) -> list[list[float]]:
    sample_points = [row.point for row in points.take(num_clusters + 1)]
    if len(sample_points) <= num_clusters:
        return sample_points
    total_sum_of_squares = points.selectExpr("sum(clients * size(point))").first()[0]
    vectors = points.withColumn("features", array_to_vector("point"))
    runs = []
    for seed in range(_NUM_INITIALIZATIONS):
        model = KMeans(k=num_clusters, weightCol="clients", maxIter=100, seed=seed).fit(
            vectors
        )
        num_empty_clusters = num_clusters - sum(
            size > 0 for size in model.summary.clusterSizes
        )
        relative_cost = model.summary.trainingCost / total_sum_of_squares
        runs.append(
            (
                num_empty_clusters,
                relative_cost,
                [c.tolist() for c in model.clusterCenters()],
            )
        )
        if not num_empty_clusters and relative_cost <= _ACCEPTABLE_COST_THRESHOLD:
            break
    return min(runs)[-1]


def _squared_distance_sql(centre: list[float]) -> str:
    return " + ".join(
        f"pow(point[{axis}] - {value!r}D, 2)" for axis, value in enumerate(centre)
    )


def segment_clients(profiles: DataFrame, num_segments: int = 5) -> DataFrame:
    """Assign each `client_profiles` row a 1-based `segment`, ordered by increasing breadth.

    Many clients share the same four feature values, so the model is trained on distinct
    combinations weighted by client count.
    """
    weighted_features = checkpoint(
        aggregate(profiles, FEATURE_COLUMNS, clients="count(*)")
    )
    feature_exprs = _standardise_features_sql(weighted_features)
    if not feature_exprs:
        return profiles.selectExpr("client_id", *FEATURE_COLUMNS, "1 AS segment")
    point_expr = f"array({', '.join(feature_exprs)})"
    centroids = sorted(
        _fit_centroids(
            with_sql_columns(weighted_features, point=point_expr), num_segments
        )
    )
    distances_expr = f"array({', '.join(map(_squared_distance_sql, centroids))})"
    return with_sql_columns(
        with_sql_columns(profiles, point=point_expr), distances=distances_expr
    ).selectExpr(
        "client_id",
        *FEATURE_COLUMNS,
        "int(array_position(distances, array_min(distances))) AS segment",
    )
