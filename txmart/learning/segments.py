"""Behavioural customer segmentation using k-means."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from txmart import rules
from txmart.functions import alias_columns, to_sql_literals
from txmart.functions.measures import safe_divide
from txmart.operators.projection import with_columns
from txmart.scratch import materialize

FEATURE_EXPRESSIONS = (
    "ln(transaction_count)",
    "log1p(avg_abs_amount)",
    "stream_share",
    "essential_share",
)


def summarise_user_behaviour(transactions_df: DataFrame) -> DataFrame:
    """Return each user's transaction count, mean absolute amount, and shares of stream and essential transactions."""
    essential_categories = to_sql_literals(*rules.CATEGORY_GROUPS["essential"])
    by_user = transactions_df.dropna(subset=["user_id", "amount"]).groupBy("user_id")
    return by_user.agg(
        *alias_columns(
            transaction_count="count(*)",
            avg_abs_amount=safe_divide("sum(abs(amount))", "count(*)"),
            stream_share=safe_divide(
                f"count_if(source_system = '{rules.STREAM_SOURCE}')", "count(*)"
            ),
            essential_share=safe_divide(
                f"count_if(category IN ({essential_categories}))", "count(*)"
            ),
        )
    )


def _standardise_features(users_df: DataFrame) -> DataFrame | None:
    """Add `point`, an array of feature z-scores with 0 for constant features. Return None if there are no users."""
    feature_stats = users_df.selectExpr(
        *[f"array(avg({expr}), stddev_pop({expr}))" for expr in FEATURE_EXPRESSIONS]
    ).first()
    if feature_stats[0][0] is None:
        return None
    scaled_exprs = [
        f"({expr} - {mean!r}D) / {stddev!r}D" if stddev else "0D"
        for expr, (mean, stddev) in zip(FEATURE_EXPRESSIONS, feature_stats)
    ]
    return with_columns(users_df, point=f"array({', '.join(scaled_exprs)})")


def _assign_nearest_centroid(
    points_df: DataFrame, centroids: Sequence[Sequence[float]]
) -> DataFrame:
    """Add `segment`, the index of the nearest centroid, and the squared `distance` to it."""
    distance_exprs = [
        " + ".join(
            f"pow(point[{axis}] - {coord!r}D, 2)" for axis, coord in enumerate(centroid)
        )
        for centroid in centroids
    ]
    return with_columns(
        points_df,
        distances=f"array({', '.join(distance_exprs)})",
        distance="array_min(distances)",
        segment="int(array_position(distances, distance) - 1)",
    )


def behaviour_segments(
    transactions_df: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each user's behavioural features and segment.

    When many users have identical features, k-means can leave a cluster empty. Empty clusters are reseeded with the
    point farthest from its nearest centroid, until none is empty or every point coincides with its centroid.
    """
    users_df = materialize(summarise_user_behaviour(transactions_df))
    points_df = _standardise_features(users_df)
    if points_df is None:
        return with_columns(users_df, segment="0")
    vectors_df = points_df.select(array_to_vector(col("point")).alias("features"))
    model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01).fit(vectors_df)
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    while True:
        assignments_df = _assign_nearest_centroid(points_df, centroids)
        non_empty_clusters = (
            assignments_df.groupBy("segment")
            .agg(*alias_columns(farthest="max(struct(distance, point))"))
            .collect()
        )
        max_distance, farthest_point = max(
            cluster.farthest for cluster in non_empty_clusters
        )
        if len(non_empty_clusters) == num_segments or max_distance == 0:
            return assignments_df.select(*users_df.columns, "segment")
        centroids = [centroids[cluster.segment] for cluster in non_empty_clusters] + [
            farthest_point
        ]
