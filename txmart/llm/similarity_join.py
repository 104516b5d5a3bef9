"""Jaccard similarity self-join of documents that avoids materializing all pairs in a cluster.

A `Similarity` converts texts to sets and assigns *buckets* so that similar texts share at least one.

1. Identical texts are counted and deduplicated.
2. Texts that share a bucket are grouped into *blocks* of bounded size; neighbours usually get the same block.
3. Each text is compared with every block that occurs in one of its buckets. Each pair of blocks forms one *tile*, so
   a candidate pair is verified exactly once, however many buckets it shares, and a skewed bucket is split into many
   small tasks.
4. Each tile returns one row per linked text, with its link count in that tile and the smallest node connected to it.
   Connected components then merges these results into clusters.

Counting links requires comparing all pairs in a group of near-duplicates, albeit as matrix products. Clustering alone
does not: `deduplicate_by_similarity` first connects the blocks of a group along a tree, then verifies only the
candidates that are still in different clusters.
"""

from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, octet_length

from txmart.functions import alias_columns
from txmart.llm.arrays import Ragged
from txmart.llm.frames import (
    stored,
    make_text_udf,
    unnest_extra_columns,
    nest_extra_columns,
)
from txmart.operators.graph import find_connected_components
from txmart.operators.joins import Salting, lookup_join, apply_bloom_filter
from txmart.operators.projection import with_columns

BLOCK_BYTES = 2**20

# Per-text overhead added when sizing blocks, which bounds the number of texts in a block.
_BYTES_PER_TEXT = 512
_COLUMN_BATCH_SIZE = 2048
_MAX_ID = 2**63 - 1
_NODE_COLUMNS = ["id", "digest"]
_VERIFIED_SCHEMA = (
    "id long, digest binary, root_id long, root_digest binary, links long"
)


class Similarity(Protocol):
    """Similarity measure that links two texts if their sets have a Jaccard similarity of at least `threshold`."""

    threshold: float

    def buckets(self, texts: Ragged) -> Ragged:
        """Return the distinct 64-bit bucket ids of each text."""

    def sets(self, texts: Ragged) -> Ragged:
        """Return each text's set of element ids, which only need to be comparable within this batch."""


def cluster_by_similarity(
    docs: DataFrame, similarity: Similarity, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Cluster documents by similarity and return `doc_id`, `class_id` and `n_links` for each row.

    A cluster is a connected component of the link graph, and `class_id` is its smallest doc_id. `n_links` counts the
    other rows linked to this one. Identical texts are always linked; texts with empty sets link only to identical
    texts. Null text is treated as empty, repeated rows count as ordinary duplicates, and null doc_ids sort last.
    """
    keyed_docs = _with_node_key(docs.select("doc_id", "text"))
    candidates = _Candidates.of(keyed_docs, similarity, block_bytes)
    verified = candidates.verified(
        candidates.visits(candidates.members, candidates.members)
    )
    link_counts = verified.groupBy(*_NODE_COLUMNS).agg(F.sum("links").alias("links"))
    clusters = candidates.texts.join(link_counts, _NODE_COLUMNS, "left").join(
        _find_non_root_nodes(verified), _NODE_COLUMNS, "left"
    )
    clusters = clusters.selectExpr(
        "digest",
        "coalesce(root_id, id) AS least",
        "copies - 1 + coalesce(links, 0) AS n",
    )
    return lookup_join(
        keyed_docs.drop("text"), stored(clusters.where("n > 0")), ["digest"], ["id"]
    ).selectExpr(
        "doc_id",
        f"nullif(coalesce(least, id), {_MAX_ID}) AS class_id",
        "coalesce(n, 0) AS n_links",
    )


def deduplicate_by_similarity(
    docs: DataFrame, similarity: Similarity, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Keep exactly one row per `cluster_by_similarity` cluster, with the smallest doc_id and all its columns."""
    keyed_docs = _with_node_key(nest_extra_columns(docs))
    candidates = _Candidates.of(keyed_docs, similarity, block_bytes)
    non_roots = _find_non_root_nodes(
        candidates.verified(candidates.visits_along_trees())
    )
    non_roots = _find_non_root_nodes(
        non_roots.union(
            candidates.verified(candidates.visits_between_classes(non_roots)).drop(
                "links"
            )
        )
    )
    root_docs = keyed_docs.join(
        candidates.texts.join(non_roots, _NODE_COLUMNS, "left_anti"),
        _NODE_COLUMNS,
        "left_semi",
    )
    row_number = expr(
        "row_number() OVER (PARTITION BY id, digest ORDER BY text IS NULL, string(others))"
    )
    return unnest_extra_columns(
        root_docs.withColumn("place", row_number).where("place = 1")
    )


def assign_cluster_ids(
    docs: DataFrame, similarity: Similarity, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return `doc_id` and `class_id` as in `cluster_by_similarity`, without the cost of counting links."""
    keyed_docs = _with_node_key(docs.select("doc_id", "text"))
    candidates = _Candidates.of(keyed_docs, similarity, block_bytes)
    non_roots = _find_non_root_nodes(
        candidates.verified(candidates.visits_along_trees())
    )
    non_roots = _find_non_root_nodes(
        non_roots.union(
            candidates.verified(candidates.visits_between_classes(non_roots)).drop(
                "links"
            )
        )
    )
    clusters = candidates.texts.join(non_roots, _NODE_COLUMNS, "left").where(
        "copies > 1 OR root_id IS NOT NULL"
    )
    clusters = stored(clusters.selectExpr("digest", "coalesce(root_id, id) AS least"))
    return lookup_join(
        keyed_docs.drop("text"), clusters, ["digest"], ["id"]
    ).selectExpr("doc_id", f"nullif(coalesce(least, id), {_MAX_ID}) AS class_id")


def _with_node_key(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(
        "*",
        f"coalesce(bigint(doc_id), {_MAX_ID}) AS id",
        "unhex(left(sha2(coalesce(text, ''), 256), 32)) AS digest",
    )


def _find_non_root_nodes(edges: DataFrame) -> DataFrame:
    """Return each non-root node (a distinct text) with its root, the smallest node in its connected component."""
    parent_expr = "struct(root_id AS id, root_digest AS digest) AS parent"
    components = find_connected_components(
        edges.selectExpr("struct(id, digest) AS child", parent_expr)
    )
    return components.selectExpr(
        "child.*", "parent.id AS root_id", "parent.digest AS root_digest"
    )


def _block_key(slot_column: str) -> str:
    return f"xxhash64(leader, bigint({slot_column}))"


@dataclass(frozen=True)
class _Candidates:
    """Candidate generation and verification for the similarity join.

    `texts` holds the distinct texts and their occurrence counts; `placed` assigns a block to those that share a bucket.
    A text's `leader` is the minimum hash among its bucket neighbours. Texts with the same leader are hash-partitioned
    into slots, one per block needed. A *visit* is a comparison request: a row with a text's `digest`, its `block`, and
    the `host` block to compare it with.
    """

    rows: DataFrame
    similarity: Similarity
    texts: DataFrame
    placed: DataFrame
    of_buckets: Salting

    @classmethod
    def of(
        cls, keyed_docs: DataFrame, similarity: Similarity, block_bytes: int
    ) -> "_Candidates":
        buckets_udf = make_text_udf(
            lambda texts: similarity.buckets(texts).to_lists(), "array<long>"
        )
        bucketed = keyed_docs.select(
            *_NODE_COLUMNS,
            octet_length("text").alias("bytes"),
            buckets_udf("text").alias("buckets"),
        )
        agg_exprs = (
            "min(id) AS id",
            "count(*) AS copies",
            "max(bytes) AS bytes",
            "first(buckets) AS buckets",
        )
        texts = stored(bucketed.groupBy("digest").agg(*map(expr, agg_exprs)))

        members = texts.selectExpr("digest", "explode(buckets) AS bucket")
        bucket_stats = members.groupBy("bucket").agg(
            *alias_columns(count="count(*)", leader="min(xxhash64(digest))")
        )
        shared_buckets = stored(bucket_stats.where("count > 1"))
        salting = Salting.counted(
            shared_buckets.selectExpr("xxhash64(bucket) AS hash", "count"), ["bucket"]
        )
        shared_members = salting.join(
            apply_bloom_filter(members, shared_buckets.select("bucket")),
            shared_buckets,
            ["digest"],
        )
        with_leader = shared_members.groupBy("digest").agg(
            *alias_columns(leader="min(leader)", buckets="collect_list(bucket)")
        )
        with_leader = stored(
            with_leader.join(texts.select("digest", "bytes"), "digest")
        )

        slot_counts = with_leader.groupBy("leader").agg(
            *alias_columns(
                slots=f"ceil(sum(bytes + {_BYTES_PER_TEXT}L) / {block_bytes})"
            )
        )
        assignments = lookup_join(
            with_leader, stored(slot_counts.where("slots > 1")), ["leader"], ["digest"]
        ).fillna(1, ["slots"])
        assignments = with_columns(
            assignments, slot="pmod(hash(digest), slots)", block=_block_key("slot")
        )
        return cls(
            keyed_docs,
            similarity,
            texts.select(*_NODE_COLUMNS, "copies"),
            assignments,
            salting,
        )

    @property
    def members(self) -> DataFrame:
        return self.placed.selectExpr("digest", "block", "explode(buckets) AS bucket")

    def visits(self, probes: DataFrame, targets: DataFrame) -> DataFrame:
        """Pair each probe with the blocks of the targets in its bucket. Both inputs are subsets of `members`."""
        target_blocks = targets.selectExpr("bucket", "block AS host").distinct()
        return self.of_buckets.join(probes, target_blocks, ["digest"]).select(
            "digest", "block", "host"
        )

    def visits_along_trees(self) -> DataFrame:
        """Pair each text with its own block and the adjacent blocks in a binary tree over its leader's slots."""
        adjacent = self.placed.selectExpr(
            "*",
            "explode(array(slot, (slot - 1) div 2, 2 * slot + 1, 2 * slot + 2)) AS near",
        )
        return adjacent.where("near < slots").selectExpr(
            "digest", "block", f"{_block_key('near')} AS host"
        )

    def visits_between_classes(self, non_roots: DataFrame) -> DataFrame:
        """Return comparison requests covering all pairs in each bucket, except those within its largest cluster."""
        clustered = self.members.join(
            non_roots.select("digest", "root_digest"), "digest", "left"
        )
        clustered = clustered.withColumn(
            "root_digest", coalesce("root_digest", "digest")
        )
        cluster_sizes = (
            clustered.groupBy("bucket", "root_digest").count().groupBy("bucket")
        )
        bucket_stats = cluster_sizes.agg(
            *alias_columns(
                classes="count(*)",
                largest="max(struct(count, root_digest)).root_digest",
            )
        )
        multi_cluster_members = stored(
            self.of_buckets.join(
                clustered, bucket_stats.where("classes > 1"), ["digest"]
            )
        )
        minority_members = multi_cluster_members.where("root_digest <> largest")
        return self.visits(multi_cluster_members, minority_members).union(
            self.visits(minority_members, multi_cluster_members)
        )

    def verified(self, comparisons: DataFrame) -> DataFrame:
        """Group comparison requests into tiles and verify each tile. Only the texts involved are shuffled."""
        similarity = self.similarity
        plan = comparisons.groupBy("digest", "block").agg(
            *alias_columns(hosts="collect_set(host)")
        )
        plan = stored(plan.join(self.texts, "digest"))
        probes = apply_bloom_filter(
            self.rows.select(*_NODE_COLUMNS, "text"), plan.select(*_NODE_COLUMNS)
        ).join(plan, _NODE_COLUMNS)
        tiles = probes.dropDuplicates(_NODE_COLUMNS).selectExpr(
            "* EXCEPT (hosts)", "explode(hosts) AS host"
        )
        tiles = tiles.selectExpr(
            "* EXCEPT (host)",
            "least(block, host) AS low",
            "greatest(block, host) AS high",
        )
        return stored(
            tiles.groupBy("low", "high").applyInArrow(
                lambda tile: _verify_tile(tile, similarity), _VERIFIED_SCHEMA
            )
        )


def _verify_tile(tile: pa.Table, similarity: Similarity) -> pa.Table:
    """Compare texts across a tile's two blocks, which may be the same block."""
    tile = tile.sort_by([(name, "ascending") for name in _NODE_COLUMNS])
    blocks = tile["block"].to_numpy()
    copies = tile["copies"].to_numpy()
    low_block = tile["low"][0].as_py()
    high_block = tile["high"][0].as_py()
    left = np.flatnonzero(blocks == low_block)
    right = np.flatnonzero(blocks == high_block)
    src, dst = find_similar_pairs(
        similarity.sets(Ragged.of_bytes(tile["text"])),
        left,
        right,
        similarity.threshold,
    )
    if low_block != high_block:
        src, dst = np.concatenate([src, dst]), np.concatenate([dst, src])
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    np.add.at(link_counts, src, copies[dst])
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, roots[src], roots[dst])
        roots = roots[roots]
    linked_rows = np.flatnonzero(link_counts)
    nodes = tile.select(_NODE_COLUMNS)
    columns = [
        *nodes.take(linked_rows).columns,
        *nodes.take(roots[linked_rows]).columns,
        link_counts[linked_rows],
    ]
    return pa.table(columns, names=[*_NODE_COLUMNS, "root_id", "root_digest", "links"])


def find_similar_pairs(
    sets: Ragged, left: np.ndarray, right: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (`left`, `right`) row pairs with a Jaccard similarity of at least `threshold`, excluding self-pairs.

    All intersection sizes are computed at once, by multiplying indicator matrices of the elements in multiple sets.
    """
    _, element_ids, counts = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_shared = counts[element_ids] > 1
    rows = sets.rows()[is_shared]
    columns = (np.cumsum(counts > 1) - 1)[element_ids[is_shared]]
    intersection_sizes = np.zeros((len(left), len(right)))
    num_columns = np.count_nonzero(counts > 1)
    for start in range(0, num_columns, _COLUMN_BATCH_SIZE):
        indicators = np.zeros(
            (len(sets), min(_COLUMN_BATCH_SIZE, num_columns - start)), np.float32
        )
        in_batch = (columns >= start) & (columns < start + _COLUMN_BATCH_SIZE)
        indicators[rows[in_batch], columns[in_batch] - start] = 1
        intersection_sizes += indicators[left] @ indicators[right].T
    union_sizes = np.maximum(
        sets.sizes[left, None] + sets.sizes[right] - intersection_sizes, 1
    )
    left_indices, right_indices = np.nonzero(
        (intersection_sizes / union_sizes >= threshold) & (left[:, None] != right)
    )
    return left[left_indices], right[right_indices]
