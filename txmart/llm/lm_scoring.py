"""Score documents with a language model that is too large for a single machine.

The model is a hash-partitioned table of unigram and bigram weights, and a text's log probability is the sum of the
weights of its unigrams and bigrams. A bounded number of the most frequent entries are broadcast and summed map-side,
as are keys that are hot only in the corpus being scored. Only the remaining keys are sent to their partitions as
lookup requests, so no partition is overloaded by skew, however often a word, passage or whole document repeats in
either corpus.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, log2, xxhash64

from txmart.llm.arrays import Ragged, sizes_to_offsets, run_start_mask, portions, totals
from txmart.llm.frames import BATCH_BYTES, broadcast, select_id_and_text
from txmart.llm.parcels import (
    PARCEL_SCHEMA,
    Post,
    get_partition_id,
    filter_by_kind,
    records,
)
from txmart.llm.words import NOT_SPACE, Words, combine_hashes

# `count` is the token count for a unigram and 0 for a bigram; `seen` is the occurrence count for either.
WEIGHT_DTYPE = np.dtype([("mark", "u8"), ("weight", "i4"), ("count", "i8")])
FREQUENT_DTYPE = np.dtype(
    [("key", "i8"), ("weight", "i4"), ("count", "i8"), ("seen", "i8")]
)

# Logarithms are summed as fixed-point integers in these units, so results don't depend on summation order.
_WEIGHT_UNIT = 2**-20
_COUNT_UNIT = 2**-32

_END_TOKEN_HASH = np.uint64(1)
_DOCUMENT_DTYPE = np.dtype([("check", "<u4"), ("id", "<i8"), ("has_id", "?")])
_ENTRY_FIELDS = ["key", "weight", "count"]
_SUM_FIELDS = ("copies", "tokens", "known", "log_counts", "weight")
_RECORD_DTYPES = {
    "weight": WEIGHT_DTYPE,
    "question": np.dtype(
        [("mark", "u8"), ("document", f"S{_DOCUMENT_DTYPE.itemsize}")]
    ),
    "sum": np.dtype(
        [
            ("document", f"S{_DOCUMENT_DTYPE.itemsize}"),
            *((name, "i8") for name in _SUM_FIELDS),
        ]
    ),
}
_LOOKUP_BATCH_SIZE = 2**22
# A key is considered hot if it occurs at least this many times in a sample of the corpus being scored.
_SAMPLE_HITS = 32


def hash_bigrams(texts: Ragged) -> tuple[np.ndarray, Ragged]:
    """Return the context hash of every token, and the token hashes of each text (its words plus an end token)."""
    hashes = [
        Words.of(chunk, NOT_SPACE).hashes() for chunk in texts.portions(BATCH_BYTES)
    ]
    tokens = np.concatenate(
        [np.insert(words.values, words.bounds[1:], _END_TOKEN_HASH) for words in hashes]
    )
    return np.roll(tokens, 1), Ragged(
        tokens, sizes_to_offsets(np.concatenate([words.sizes + 1 for words in hashes]))
    )


def bigram_fingerprints(keys: np.ndarray) -> np.ndarray:
    """Return 48-bit fingerprints, enough to distinguish the roughly one million bigrams in a partition."""
    return keys >> 16


def quantize_weights(factors: np.ndarray) -> np.ndarray:
    """Convert probability factors to fixed-point log10 weights."""
    return np.rint(np.log10(factors) / _WEIGHT_UNIT).astype(np.int32)


@dataclass(frozen=True)
class LanguageModel:
    """A partitioned bigram language model.

    `weights` holds the entries as parcels (packed record batches), and `frequent` repeats the frequent ones as rows.
    `tokens` and `words` are the training corpus's token count and vocabulary size. `unknown` is the probability that
    the root distribution assigns to an out-of-vocabulary word.
    """

    weights: DataFrame
    frequent: DataFrame
    post: Post
    tokens: int
    words: int
    unknown: float

    def score(
        self, docs: DataFrame, most_broadcast: int = 2**20, most_questions: int = 2**18
    ) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `score` (log10 probability), `perplexity` and `base_score` per row.

        `base_score` comes from a baseline unigram model with add-one smoothing. Known tokens are those seen in
        training. Null text has only the end token. Every row gets a result, even with a null or duplicate doc_id.
        `most_broadcast` and `most_questions` are passed to `questions` and don't affect the result.
        """
        router = self._scoring_post
        lookup_input = self.questions(docs, most_broadcast, most_questions).union(
            self.weights
        )
        partial_sums = router.delivered(lookup_input).applyInArrow(
            lambda parcels: _answer(parcels, router), PARCEL_SCHEMA
        )
        schema = "doc_id long, tokens long, known long, log_counts long, weight long"
        doc_totals = router.delivered(partial_sums).applyInArrow(
            lambda parcels: _sum_by_document(parcels, router), schema
        )
        tokens, known = col("tokens"), col("known")
        score = col("weight") * _WEIGHT_UNIT + (tokens - known) * math.log10(
            self.unknown
        )
        return doc_totals.select(
            "doc_id",
            tokens.alias("n_tokens"),
            known.alias("n_known"),
            (
                col("log_counts") * _COUNT_UNIT
                - tokens * math.log10(self.tokens + self.words + 1)
            ).alias("base_score"),
            score.alias("score"),
            F.pow(10.0, -score / tokens).alias("perplexity"),
        )

    def questions(
        self, docs: DataFrame, most_broadcast: int, most_questions: int
    ) -> DataFrame:
        """Build the parcels to shuffle: each text's sums of broadcast weights, and a lookup request per remaining key.

        Broadcasts up to `most_broadcast` entries that are frequent in training, plus up to as many hot keys that
        would otherwise be requested more than about `most_questions` times.
        """
        spark = docs.sparkSession
        router = self._scoring_post
        frequent = self._most_frequent(most_broadcast)
        weights_bc = broadcast(spark, _Weights.of(frequent))
        hot_keys = (
            _find_hot_keys(docs, weights_bc, most_questions)
            .limit(most_broadcast)
            .toArrow()
        )
        if len(hot_keys):
            weights_bc = broadcast(
                spark, _Weights.of(frequent, self._looked_up(hot_keys))
            )
        df = select_id_and_text(docs).withColumn("check", xxhash64("doc_id", "text"))
        return df.mapInArrow(
            lambda batches: _request_weights(batches, weights_bc.value, router),
            PARCEL_SCHEMA,
        )

    @property
    def _scoring_post(self) -> Post:
        return replace(self.post, kinds=_RECORD_DTYPES)

    def _most_frequent(self, max_entries: int) -> pa.Table:
        """Return all entries above a frequency cutoff, chosen so that there are at most `max_entries`."""
        entries = self.frequent.withColumn("level", floor(4 * log2("seen")))
        levels, running_count = [], 0
        for level, level_count in sorted(
            entries.groupBy("level").count().collect(), reverse=True
        ):
            if (running_count := running_count + level_count) <= max_entries:
                levels.append(level)
        return entries.where(col("level").isin(levels)).select(*_ENTRY_FIELDS).toArrow()

    def _looked_up(self, lookup_keys: pa.Table) -> pa.Table:
        """Look up entries by key and fingerprint in a single scan of the model. Missing keys get zero weight."""
        router = self._scoring_post
        keys = lookup_keys["key"].to_numpy()
        fingerprints = lookup_keys["mark"].to_numpy()
        by_partition = pd.DataFrame(
            {"key": keys, "mark": fingerprints.view(np.uint64)},
            router.part_of(keys.view(np.uint64)),
        )
        keys_bc = broadcast(self.weights.sparkSession, by_partition.sort_index())

        def look_up_entries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row, partition_id in enumerate(batch["part"].to_pylist()):
                    if len(
                        partition_keys := keys_bc.value.loc[partition_id:partition_id]
                    ):
                        entries = pd.DataFrame(
                            router.open(
                                "weight", pa.Table.from_batches([batch.slice(row, 1)])
                            )
                        )
                        yield pa.record_batch(
                            dict(
                                partition_keys.merge(entries, on="mark")[
                                    _ENTRY_FIELDS
                                ].astype(np.int64)
                            )
                        )

        matches = self.weights.mapInArrow(
            look_up_entries, "key long, weight long, count long"
        ).toArrow()
        return pa.concat_tables(
            [
                matches,
                pa.table(
                    [keys, np.zeros_like(keys), np.zeros_like(keys)], matches.schema
                ),
            ]
        )


@dataclass(frozen=True)
class _Weights:
    """A hash-indexed lookup table of model entries."""

    keys: np.ndarray
    weights: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, *entries: pa.Table) -> "_Weights":
        return cls(*(column.to_numpy() for column in pa.concat_tables(entries).columns))

    @cached_property
    def _indexed(self) -> tuple[pd.Index, np.ndarray, np.ndarray]:
        keys, codes = np.unique(self.keys.view(np.uint64), return_inverse=True)
        weights, counts = (
            totals(codes, values, len(keys) + 1)
            for values in (self.weights, self.counts)
        )
        return (
            pd.Index(keys),
            weights,
            np.rint(np.log10(counts + 1) / _COUNT_UNIT).astype(np.int64),
        )

    def lacks(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask of the keys missing from this table."""
        return self._indexed[0].get_indexer(keys) < 0

    def sums(self, keys: Ragged, doc_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return per-document sums over the keys found in this table, and a mask of the missing keys."""
        index, weights, log_counts = self._indexed
        positions = index.get_indexer(keys.values)
        key_log_counts = log_counts.take(positions)
        sums = {
            "weight": keys.sums(weights.take(positions)),
            "log_counts": keys.sums(key_log_counts),
            "known": keys.sums(key_log_counts > 0),
        }
        return records(_RECORD_DTYPES["sum"], document=doc_keys, **sums), positions < 0


def _send_to_documents(
    sums: np.ndarray, source_partition: int, router: Post
) -> pa.Table:
    return router.send(
        "sum",
        sums,
        source_partition,
        router.part_of(sums["document"].copy().view(_DOCUMENT_DTYPE)["check"]),
    )


def _build_lookup_keys(texts: Ragged) -> Ragged:
    """Return the unigram key followed by the bigram key for each token of each text."""
    contexts, tokens = hash_bigrams(texts)
    return Ragged(
        np.column_stack(
            [tokens.values, combine_hashes(contexts, tokens.values)]
        ).ravel(),
        2 * tokens.bounds,
    )


def _key_fingerprints(keys: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Return the within-partition fingerprints of the keys from `_build_lookup_keys` selected by `mask`."""
    return np.where(
        np.flatnonzero(mask) & 1, bigram_fingerprints(keys[mask]), keys[mask]
    )


def _find_hot_keys(
    docs: DataFrame, weights_bc: Broadcast, most_questions: int
) -> DataFrame:
    """Return `key` and `mark` for keys estimated by sampling to exceed `most_questions` requests, hottest first."""

    def find_missing_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in Ragged.of_bytes(batch["text"]).portions(_LOOKUP_BATCH_SIZE):
                keys = _build_lookup_keys(texts).values
                is_missing = weights_bc.value.lacks(keys)
                yield pa.record_batch(
                    {
                        "key": keys[is_missing].view(np.int64),
                        "mark": _key_fingerprints(keys, is_missing).view(np.int64),
                    }
                )

    sample = docs.select("text").sample(min(_SAMPLE_HITS / most_questions, 1.0), seed=0)
    counts = (
        sample.mapInArrow(find_missing_keys, "key long, mark long")
        .groupBy("key", "mark")
        .count()
    )
    return counts.where(col("count") >= _SAMPLE_HITS).orderBy(desc("count"), "key")


def _request_weights(
    batches: Iterator[pa.RecordBatch], broadcast_weights: _Weights, router: Post
) -> Iterator[pa.RecordBatch]:
    """Sum the broadcast weights for each text and emit lookup requests for the remaining keys."""
    source_partition = router.part_of_task()
    for batch in batches:
        ids = {
            "id": batch["doc_id"].fill_null(0),
            "has_id": batch["doc_id"].is_valid().to_numpy(False),
        }
        pending = records(_DOCUMENT_DTYPE, check=batch["check"].to_numpy(), **ids).view(
            _RECORD_DTYPES["sum"]["document"]
        )
        for texts in Ragged.of_bytes(batch["text"]).portions(_LOOKUP_BATCH_SIZE):
            doc_keys, pending = np.split(pending, [len(texts)])
            keys = _build_lookup_keys(texts)
            sums, is_missing = broadcast_weights.sums(keys, doc_keys)
            sums["copies"], sums["tokens"] = 1, keys.sizes // 2
            missing_keys = keys.where(is_missing)
            fingerprints = _key_fingerprints(keys.values, is_missing)
            requests = records(
                _RECORD_DTYPES["question"],
                mark=fingerprints,
                document=np.repeat(doc_keys, missing_keys.sizes),
            )
            yield from router.send(
                "question",
                requests,
                source_partition,
                router.part_of(missing_keys.values),
            ).to_batches()
            yield from _send_to_documents(sums, source_partition, router).to_batches()


def _answer(parcels: pa.Table, router: Post) -> pa.Table:
    """Resolve this partition's lookup requests in chunks, emitting partial sums for each requesting document."""
    entries = router.open("weight", parcels)
    weights = _Weights(entries["mark"].copy(), entries["weight"], entries["count"])
    request_parcels = filter_by_kind(parcels, "question")
    partial_sums = [filter_by_kind(parcels, "sum")]
    for start, end in portions(
        sizes_to_offsets(request_parcels["size"].to_numpy()), 2**19
    ):
        requests = router.open("question", request_parcels[start:end])
        doc_starts = np.flatnonzero(run_start_mask(requests["document"]))
        fingerprints = Ragged(
            requests["mark"].copy(), np.append(doc_starts, len(requests))
        )
        partial_sums.append(
            _send_to_documents(
                weights.sums(fingerprints, requests["document"][doc_starts])[0],
                get_partition_id(parcels),
                router,
            )
        )
    return pa.concat_tables(partial_sums)


def _sum_by_document(parcels: pa.Table, router: Post) -> pa.Table:
    """Aggregate partial sums by document. Duplicate rows are summed together, then split back into one row each."""
    sums = router.open("sum", parcels)
    doc_keys, codes = np.unique(sums["document"], return_inverse=True)
    copies, *field_totals = (
        totals(codes, sums[name], len(doc_keys)) for name in _SUM_FIELDS
    )
    doc_keys = np.repeat(doc_keys, copies).view(_DOCUMENT_DTYPE)
    ids = pa.array(doc_keys["id"].copy(), mask=~doc_keys["has_id"])
    return pa.table(
        [ids, *(np.repeat(total // copies, copies) for total in field_totals)],
        names=["doc_id", *_SUM_FIELDS[1:]],
    )
