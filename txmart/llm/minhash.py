"""N-gram Jaccard similarity join: MinHash LSH generates candidate pairs, verified on their full word n-gram sets."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from txmart.llm.arrays import Ragged, sizes_to_offsets
from txmart.llm.similarity_join import deduplicate_by_similarity, cluster_by_similarity
from txmart.llm.words import (
    Words,
    combine_hashes,
    mix64,
    hash_ngrams,
    find_ngram_starts,
)


def choose_banding(threshold: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Return LSH (bands, rows) such that a pair at the threshold shares a band with probability at least `recall`.

    That probability is 1 - (1 - threshold ** rows) ** bands. More rows per band produce fewer false-positive
    candidates, so this picks the most rows that `max_hashes` allows.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")
    for rows in range(max_hashes, 0, -1):
        collision_prob = threshold**rows
        if (1 - collision_prob) ** (max_hashes // rows) <= 1 - recall:
            return (
                math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))
                if collision_prob < 1
                else 1
            ), rows
    raise ValueError(
        f"{max_hashes} hashes can't reach a recall of {recall} at a similarity of {threshold}"
    )


@dataclass(frozen=True)
class NgramSimilarity:
    """Jaccard similarity over sets of word n-grams. A text with fewer than `ngram` words is a single n-gram.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. `recall` is the probability
    of finding a pair exactly at the threshold and rises steeply above it. There are no false positives.
    """

    threshold: float = 0.8
    ngram: int = 5
    recall: float = 0.9999
    most_hashes: int = 320

    def __post_init__(self):
        choose_banding(self.threshold, self.recall, self.most_hashes)

    def buckets(self, texts: Ragged) -> Ragged:
        """Return the LSH band hashes of each text. Texts with no words get none."""
        bands, rows = choose_banding(self.threshold, self.recall, self.most_hashes)
        ngrams = hash_ngrams(Words.of(texts).hashes(), self.ngram)
        non_empty = ngrams.sizes > 0
        values = ngrams.values.astype(np.uint32) | 1
        starts = ngrams.bounds[:-1][non_empty]
        permuted = np.empty_like(values)
        factors = (
            mix64(np.arange(1, bands * rows + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        minhashes = [
            np.minimum.reduceat(np.multiply(values, factor, out=permuted), starts)
            for factor in factors
        ]
        band_hashes = np.arange(bands, dtype=np.uint64)[:, None]
        for row in np.array(minhashes, np.uint64).reshape(rows, bands, len(starts)):
            band_hashes = combine_hashes(band_hashes, row)
        return Ragged(
            band_hashes.T.ravel().view(np.int64), sizes_to_offsets(non_empty * bands)
        )

    def sets(self, texts: Ragged) -> Ragged:
        """Return the distinct n-grams of each text, dictionary-encoded rather than hashed so ids cannot collide."""
        words = Words.of(texts)
        word_ids = (
            words.spellings().to_binary().dictionary_encode().indices.to_numpy() + 1
        )
        starts = find_ngram_starts(words.starts, self.ngram)
        ends = np.repeat(words.starts.bounds[1:], starts.sizes)
        ngram_ids = np.zeros(len(ends), np.int64)
        for offset in range(self.ngram):
            next_ids = np.where(
                starts.values + offset < ends,
                word_ids.take(starts.values + offset, mode="clip"),
                0,
            )
            ngram_ids = (
                pa.array(ngram_ids << 32 | next_ids)
                .dictionary_encode()
                .indices.to_numpy()
                .astype(np.int64)
            )
        return Ragged(ngram_ids, starts.bounds).distinct()


def jaccard_join(
    docs: DataFrame, similarity: NgramSimilarity = NgramSimilarity()
) -> DataFrame:
    """Return `doc_id`, `class_id` and `n_links` per row. See `cluster_by_similarity` for definitions and edge cases."""
    return cluster_by_similarity(docs, similarity)


def drop_near_duplicates(
    docs: DataFrame, similarity: NgramSimilarity = NgramSimilarity()
) -> DataFrame:
    """Keep one row with the lowest doc_id from each `jaccard_join` cluster, unchanged."""
    return deduplicate_by_similarity(docs, similarity)
