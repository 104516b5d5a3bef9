"""Recommend merchants that a user hasn't paid yet but similar users have.

Users are clustered by spherical k-means on their merchant interactions. Each cluster ranks all merchants,
and each user gets the top-ranked ones they haven't paid. Every step is linear in the number of
user-merchant interactions: no merchant-merchant or user-user pairs are computed.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, desc, expr
from pyspark.sql.types import ArrayType, DoubleType

from txmart.functions import alias_columns
from txmart.functions.times import timestamp_literal
from txmart.operators.dedup import first_per_key, top_n_per_key
from txmart.operators.joins import lookup_join
from txmart.operators.ordered import assign_ordered_slices, with_running_totals
from txmart.schemas import TEXT, make_schema
from txmart.scratch import materialize, workspace
from txmart.session import create_local_df


def _init_centroids(interactions_df: DataFrame, num_clusters: int) -> DataFrame:
    """Initialise one-hot centroids from the merchants that are most often a user's most frequent merchant."""
    top_merchants_df = (
        first_per_key(interactions_df, ["user_id"], ["payments DESC", "merchant"])
        .groupBy("merchant")
        .count()
    )
    seeds = top_merchants_df.orderBy(desc("count"), "merchant").take(num_clusters)
    rows = [
        (
            seed.merchant,
            [float(cluster == seed_index) for cluster in range(num_clusters)],
        )
        for seed_index, seed in enumerate(seeds)
    ]
    return create_local_df(
        interactions_df.sparkSession,
        rows,
        make_schema(merchant=TEXT, weights=ArrayType(DoubleType())),
    )


def _compute_centroid_norms(centroids_df: DataFrame, num_clusters: int) -> list[float]:
    """Return the L2 norm of each centroid over all merchants, or 1 for an empty cluster."""
    norms = centroids_df.selectExpr(
        *[f"sqrt(sum(pow(weights[{cluster}], 2)))" for cluster in range(num_clusters)]
    ).first()
    return [norm or 1.0 for norm in norms]


def _assign_clusters(
    interactions_df: DataFrame, centroids_df: DataFrame, norms: Sequence[float]
) -> DataFrame:
    """Return each user's merchant count and nearest cluster (`taste`) by cosine similarity."""
    similarities = [
        expr(f"sum(sqrt(payments) * weights[{cluster}]) / {norm!r}D")
        for cluster, norm in enumerate(norms)
    ]
    by_user = lookup_join(
        interactions_df, centroids_df, ["merchant"], ["user_id"]
    ).groupBy("user_id")
    similarities_df = by_user.agg(
        *alias_columns(merchants="count(*)", fits=array(*similarities))
    )
    nearest_cluster = "int(array_position(fits, array_max(fits))) - 1"
    return similarities_df.selectExpr(
        "user_id", "merchants", f"coalesce({nearest_cluster}, 0) AS taste"
    )


def _update_centroids(
    interactions_df: DataFrame, assignments_df: DataFrame, num_clusters: int
) -> DataFrame:
    """Compute each merchant's user count and weight per cluster. Users with many merchants are down-weighted."""
    weight_exprs = ", ".join(
        f"sum(if(taste = {cluster}, 1 / sqrt(merchants), 0))"
        for cluster in range(num_clusters)
    )
    by_merchant = lookup_join(
        interactions_df, assignments_df, ["user_id"], ["merchant"], "inner"
    ).groupBy("merchant")
    return by_merchant.agg(
        *alias_columns(users="count(*)", weights=f"array({weight_exprs})")
    )


def _rank_merchants(centroids_df: DataFrame) -> DataFrame:
    """Rank all merchants by weight in each cluster (`place`, from 1). Zero-weight merchants come last, by popularity."""
    sort_cols = ["coldness", "rarity", "merchant"]
    weights_df = centroids_df.selectExpr(
        "merchant", "users", "posexplode(weights) AS (taste, weight)"
    )
    sortable_df = weights_df.selectExpr(
        "taste", "-weight AS coldness", "-users AS rarity", "merchant", "1L AS entry"
    )
    ranked_df = with_running_totals(
        assign_ordered_slices(sortable_df, ["taste"], sort_cols),
        ["taste"],
        sort_cols,
        ["entry"],
    )
    return ranked_df.selectExpr("taste", "merchant", "running_entry AS place")


def _find_unseen_ranks(
    interactions_df: DataFrame,
    assignments_df: DataFrame,
    rankings_df: DataFrame,
    top_n: int,
) -> DataFrame:
    """Return the first `top_n` ranks in each user's cluster, excluding those of merchants the user has paid.

    Each such rank is within `top_n` positions after the start or a paid merchant, so only those candidates are generated.
    """
    clustered_df = lookup_join(
        interactions_df, assignments_df, ["user_id"], ["merchant"], "inner"
    )
    seen_df = lookup_join(
        clustered_df, rankings_df, ["taste", "merchant"], ["user_id"], "inner"
    ).where(f"place <= merchants + {top_n}")
    excluded_ranks_df = seen_df.select("user_id", "taste", "place").union(
        assignments_df.selectExpr("user_id", "taste", "0L")
    )
    offsets_df = excluded_ranks_df.selectExpr(
        "*", f"explode(sequence(0, {top_n})) AS step"
    )
    candidates_df = offsets_df.groupBy(
        "user_id", "taste", *alias_columns(place="place + step")
    ).agg(*alias_columns(is_free="min(step) > 0"))
    return top_n_per_key(
        candidates_df.where("is_free"), ["user_id"], ["place"], top_n, "suggestion_rank"
    )


def suggest_merchants(
    transactions_df: DataFrame,
    as_of: datetime,
    top_n: int = 5,
    num_clusters: int = 12,
    num_iterations: int = 3,
) -> DataFrame:
    """Recommend up to `top_n` unseen merchants per user, ranked best first, using only transactions before `as_of`."""
    history_df = transactions_df.dropna(subset=["user_id", "merchant"]).where(
        col("tx_timestamp") < timestamp_literal(as_of)
    )
    with workspace(transactions_df.sparkSession) as scratch:
        interactions_df = scratch.store(
            history_df.groupBy("user_id", "merchant").agg(
                *alias_columns(payments="count(*)")
            )
        )
        centroids_df = _init_centroids(interactions_df, num_clusters)
        for _ in range(max(num_iterations, 1)):
            assignments_df = scratch.store(
                _assign_clusters(
                    interactions_df,
                    centroids_df,
                    _compute_centroid_norms(centroids_df, num_clusters),
                )
            )
            centroids_df = scratch.store(
                _update_centroids(interactions_df, assignments_df, num_clusters)
            )
        rankings_df = materialize(_rank_merchants(centroids_df))
        unseen_ranks_df = materialize(
            _find_unseen_ranks(interactions_df, assignments_df, rankings_df, top_n)
        )
    suggestions_df = lookup_join(
        unseen_ranks_df, rankings_df, ["taste", "place"], ["user_id"], "inner"
    )
    return suggestions_df.select("user_id", "suggestion_rank", "merchant")
