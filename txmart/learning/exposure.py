"""Score each user's and merchant's proximity to confirmed fraud in the user-merchant transaction graph."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from txmart.functions import alias_columns
from txmart.operators.joins import Salting
from txmart.scratch import materialize, workspace
from txmart.session import cached, estimate_num_partitions

# The weight of a user's own fraud flag; the remainder goes to the mean score of their merchants.
RESTART_WEIGHT = 0.15
# Checkpoint scores at this interval to keep query plans short and recovery from executor loss cheap.
ITERATIONS_PER_PLAN = 4

_USER_FRAUD_FLAG = "double(max(had_fraud))"
_MERCHANT_SCORE = "avg(exposure)"
_USER_SCORE = (
    f"{RESTART_WEIGHT} * {_USER_FRAUD_FLAG} + {1 - RESTART_WEIGHT} * avg(exposure)"
)


@contextmanager
def _score_propagator(
    links: DataFrame, source: str, target: str, score: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that propagates scores from `source` to `target` nodes and aggregates them with `score`.

    The edges are shuffled, sorted and cached once, so each iteration shuffles only scores. Skewed keys, such as
    chain merchants or very active users, are salted across tasks.
    """
    salting = Salting.of(links, [source])
    partitioned_df = salting.spread(links, [target]).repartition(
        estimate_num_partitions(links), *salting.key
    )
    with cached(partitioned_df.sortWithinPartitions(*salting.key)) as edges_df:

        def propagate(scores_df: DataFrame) -> DataFrame:
            messages_df = edges_df.join(
                salting.repeat(scores_df.select(source, "exposure")).hint("merge"),
                salting.key,
            )
            return messages_df.groupBy(target).agg(
                *alias_columns(
                    neighbour_count="count(*)", exposure=f"least({score}, 1)"
                )
            )

        yield propagate


def fraud_exposure(
    transactions_df: DataFrame, labels_df: DataFrame, num_iterations: int = 10
) -> DataFrame:
    """Propagate exposure from users with confirmed fraud, using an averaging variant of personalised PageRank.

    Each iteration sets a merchant's score to the mean of its users' scores, then a user's score to a weighted
    average of their own fraud flag and their merchants' mean score.
    """
    if num_iterations < 1:
        raise ValueError("merchants get their first score in the first pass")
    labelled_df = transactions_df.dropna(subset=["user_id", "merchant"]).join(
        labels_df.where("is_fraud"), "tx_id", "left"
    )
    with workspace(transactions_df.sparkSession) as scratch:
        edges_df = scratch.store(
            labelled_df.groupBy("user_id", "merchant").agg(
                *alias_columns(had_fraud="max(is_fraud IS TRUE)")
            )
        )
        user_scores_df = edges_df.groupBy("user_id").agg(
            *alias_columns(exposure=_USER_FRAUD_FLAG)
        )
        with (
            _score_propagator(
                edges_df, "user_id", "merchant", _MERCHANT_SCORE
            ) as propagate_to_merchants,
            _score_propagator(
                edges_df, "merchant", "user_id", _USER_SCORE
            ) as propagate_to_users,
        ):
            for remaining_iterations in reversed(range(num_iterations)):
                merchant_scores_df = propagate_to_merchants(user_scores_df)
                if remaining_iterations % ITERATIONS_PER_PLAN == 0:
                    merchant_scores_df = scratch.store(merchant_scores_df)
                user_scores_df = propagate_to_users(merchant_scores_df)

            metric_cols = ["neighbour_count", "exposure"]
            user_nodes_df = user_scores_df.selectExpr(
                "'user' AS node_type", "user_id AS node_id", *metric_cols
            )
            return materialize(
                user_nodes_df.union(
                    merchant_scores_df.selectExpr(
                        "'merchant'", "merchant", *metric_cols
                    )
                )
            )
