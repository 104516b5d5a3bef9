"""SpotSigs fingerprints for near-duplicate detection (Theobald, Siddharth and Paepcke, 2008).

A spot signature is a common word, the *anchor*, plus the chain of content words that follows it. Anchors are frequent
in prose and rare in page boilerplate, so two pages containing the same article share most of their signatures.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    floor,
    greatest,
    least,
    log,
    octet_length,
    size,
    split,
    when,
)

from txmart.llm.arrays import Ragged, sizes_to_offsets, run_start_mask, concat_ranges
from txmart.llm.common_words import ARTICLES_AND_AUXILIARIES, STOP_WORDS
from txmart.llm.frames import make_text_udf
from txmart.llm.similarity_join import cluster_by_similarity
from txmart.llm.words import Words, isin_sorted, combine_hashes, hash_distinct_words

# After this many words without an anchor, one word in eight is sampled by hash as a fallback anchor.
_MAX_ANCHOR_GAP = 24


@dataclass(frozen=True)
class SpotSigs:
    """SpotSigs signature extraction and matching. `threshold` is the minimum Jaccard similarity for a match.

    A chain takes every `distance`-th non-stop word after its anchor, up to `chain` words.
    The first word of a text is always an anchor, and fallback anchors fill long gaps, so short texts, tables and
    other languages can also be distinguished. Only null texts and texts without words have no signatures.
    """

    threshold: float = 0.44
    chain: int = 2
    distance: int = 1
    anchors: str = ARTICLES_AND_AUXILIARIES
    stop_words: str = STOP_WORDS

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be in (0, 1]")

    def sets(self, texts: Ragged) -> Ragged:
        """Return the distinct signatures of each text as sorted 32-bit hashes."""
        words = Words.of(texts).hashes()
        hashes = words.values
        positions = np.arange(len(words.values))
        is_anchor = isin_sorted(hashes, hash_distinct_words(self.anchors))
        is_anchor[words.bounds[:-1][words.sizes > 0]] = True
        needs_fallback = (
            positions - np.maximum.accumulate(positions * is_anchor) > _MAX_ANCHOR_GAP
        )
        anchor_pos = np.flatnonzero(is_anchor | (needs_fallback & (hashes & 7 == 0)))
        content_pos = np.append(
            np.flatnonzero(~isin_sorted(hashes, hash_distinct_words(self.stop_words))),
            len(hashes),
        )
        row_ids = words.row_at(anchor_pos)
        chain_starts = np.searchsorted(content_pos, anchor_pos, "right")
        signatures = hashes[anchor_pos]
        for step in range(1, self.chain + 1):
            word_pos = content_pos.take(
                chain_starts + step * self.distance - 1, mode="clip"
            )
            signatures = combine_hashes(
                signatures,
                hashes.take(word_pos, mode="clip")
                * (word_pos < words.bounds[row_ids + 1]),
            )
        pairs = np.sort(row_ids << 32 | (signatures >> 32).view(np.int64))
        pairs = pairs[run_start_mask(pairs)]
        return Ragged.grouped(pairs.astype(np.uint32), pairs >> 32, len(texts))

    def buckets(self, texts: Ragged) -> Ragged:
        """Return each text's bucket keys in an inverted index partitioned by signature set size.

        Matching sets fall in the same or adjacent partitions. The threshold limits how many signatures can differ,
        so they must also share one of their first signatures. Only that prefix is indexed (prefix filtering).
        """
        sets = self.sets(texts)
        sizes = sets.sizes
        prefix_sizes = np.minimum(
            sizes - np.floor(self.threshold * sizes).astype(np.int64) + 1, sizes
        )
        partitions = np.repeat(
            np.log(np.maximum(sizes, 1)) // self._partition_width, prefix_sizes
        ).astype(np.uint64)
        signatures = sets.values[concat_ranges(sets.bounds[:-1], prefix_sizes)].astype(
            np.uint64
        )
        bucket_keys = np.column_stack(
            [
                combine_hashes(signatures, partitions),
                combine_hashes(signatures, partitions + 1),
            ]
        )
        return Ragged(
            bucket_keys.ravel().view(np.int64), sizes_to_offsets(2 * prefix_sizes)
        )

    def fingerprint(self, text: Column | str) -> Column:
        """Return a text's signatures as a space-separated hex string. The result is independent of other rows."""

        def encode_signatures(texts: Ragged) -> pa.Array:
            sets = self.sets(texts)
            return pa.array(
                [
                    sets[row].astype(">u4").tobytes().hex(" ", 4)
                    for row in range(len(sets))
                ],
                pa.string(),
            )

        return make_text_udf(encode_signatures, "string")(text)

    def length_partition(self, fingerprint: Column | str) -> Column:
        """Return the partition of a fingerprint, based on its signature count."""
        return floor(log(_count_signatures(fingerprint)) / self._partition_width)

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Return the Jaccard similarity of two fingerprints, short-circuiting to 0 if their lengths rule out a match.

        Identical fingerprints score 1, including empty ones.
        """
        sizes = _count_signatures(left), _count_signatures(right)
        within_one_partition = (
            F.abs(self.length_partition(left) - self.length_partition(right)) <= 1
        )
        may_match = within_one_partition & (
            least(*sizes) / greatest(*sizes) >= self.threshold
        )
        union_size = size(array_union(split(left, " "), split(right, " ")))
        return when(may_match, (sizes[0] + sizes[1]) / union_size - 1).otherwise(0.0)

    @property
    def _partition_width(self) -> float:
        """The log of the largest length ratio that can still match, plus an epsilon for rounding error."""
        return 1e-9 - math.log(self.threshold)


def _count_signatures(fingerprint: Column | str) -> Column:
    """Count the signatures in a fingerprint. An empty fingerprint counts as one."""
    return floor(octet_length(fingerprint) / 9) + 1


def match_fingerprints(docs: DataFrame, spot_sigs: SpotSigs = SpotSigs()) -> DataFrame:
    """Return `doc_id`, `class_id` and `n_links` per row, as in `cluster_by_similarity`. Pruning drops no matches."""
    return cluster_by_similarity(docs, spot_sigs)
