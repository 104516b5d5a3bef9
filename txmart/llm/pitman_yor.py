"""Train a hierarchical Pitman-Yor word bigram model (Teh, 2006) on a full corpus.

In Chinese restaurant franchise terms, each context word has a restaurant whose customers are the words that follow
it. Each of its tables is a customer of the shared *root* restaurant, whose base distribution is uniform over the
vocabulary plus one unknown word. End-of-text is an ordinary word and is also the context of a text's first word.

Each (context, word) bigram is a *dish*. Bigrams are partitioned by their own hash, so even the most frequent context
causes no skew. Word counts are partitioned by word hash. A Gibbs sweep resamples the table counts of all bigrams in
parallel, conditioned on the previous sweep's counts, and then resamples the root. A bigram with a single customer
always has exactly one table and is skipped.

Predictions average over the sampled seating arrangements of the contexts and the root, using the mean of each term
in `(own(context, word) + new(context) * root(word)) / (strength + count(context))`. The log probability decomposes
into a weight for each of the two words plus, for observed bigrams only, a bigram weight.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from statistics import fmean

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from txmart.llm.arrays import Ragged, totals
from txmart.llm.frames import estimate_num_partitions, stored
from txmart.llm.lm_scoring import (
    FREQUENT_DTYPE,
    WEIGHT_DTYPE,
    LanguageModel,
    quantize_weights,
    bigram_fingerprints,
    hash_bigrams,
)
from txmart.llm.parcels import (
    PARCEL_SCHEMA,
    Post,
    get_partition_id,
    rebatch,
    filter_by_kind,
    records,
)
from txmart.llm.seating import PitmanYorProcess, hash_to_uniform
from txmart.llm.words import combine_hashes
from txmart.scratch import ScratchDirectory, workspace

# A bigram references its words by index into its partition's sorted word keys. The keys aren't stored because every
# reply includes them. Per word, `tokens` is its corpus frequency, `guests` and `root_tables` are its customer and table
# counts in the root, and `tables` is its table count as a context. Sums and means are taken over the Gibbs samples.
_COUNT_FIELDS = [("tokens", "i8"), ("guests", "i8"), ("tables", "i8")]
_RECORD_DTYPES = {
    "pair": np.dtype([("context", "S8"), ("word", "S8"), ("count", "u4")]),
    "dish": np.dtype([("context", "i4"), ("word", "i4"), ("customers", "i8")]),
    "seated": np.dtype(
        [
            ("context", "i4"),
            ("word", "i4"),
            ("customers", "i8"),
            ("tables", "i8"),
            ("summed", "i8"),
        ]
    ),
    "report": np.dtype([("key", "u8"), ("home", "i4"), *_COUNT_FIELDS]),
    "census": np.dtype([("key", "u8"), ("home", "i4"), *_COUNT_FIELDS]),
    "root": np.dtype(
        [
            ("key", "u8"),
            *_COUNT_FIELDS,
            ("root_tables", "i8"),
            ("summed", "i8"),
            ("mean_probability", "f8"),
        ]
    ),
    "reply": np.dtype(
        [("key", "u8"), ("guests", "i8"), ("root_tables", "i8"), ("tables", "i8")]
    ),
    "means": np.dtype([("key", "u8"), ("probability", "f4"), ("new_weight", "f4")]),
    "totals": np.dtype(
        [("words", "i8"), ("tokens", "i8"), ("guests", "i8"), ("root_tables", "i8")]
    ),
    "weight": WEIGHT_DTYPE,
    "frequent": FREQUENT_DTYPE,
}
_COUNT_BATCH_SIZE = 2**23
_SUM_BATCH_SIZE = 2**21
# A word or bigram may be replicated for scoring if it accounts for at least this fraction of all tokens.
_FREQUENT_SHARE = 2**-24


@dataclass(frozen=True)
class SamplerConfig:
    """Priors for both levels of the hierarchy, and the Gibbs schedule: `burn_in` discarded sweeps, then `samples`."""

    contexts: PitmanYorProcess = PitmanYorProcess(discount=0.9, strength=100.0)
    root: PitmanYorProcess = PitmanYorProcess(discount=0.6, strength=1.0)
    burn_in: int = 3
    samples: int = 3
    seed: int = 0

    def __post_init__(self):
        if self.samples < 1 or self.burn_in < 0:
            raise ValueError("there must be at least one sample")


def fit_language_model(
    docs: DataFrame,
    sampler: SamplerConfig = SamplerConfig(),
    part_bytes: int = 12 * 2**20,
    fan_out: int = 256,
) -> LanguageModel:
    """Fit the model on every row of `docs`, including duplicates. A null text contributes only end-of-text.

    Words are split on ASCII whitespace, have A-Z lowercased, and are identified by a 64-bit hash.
    No word or bigram is pruned. If `docs` is empty, every token maps to the unknown word with probability 1.
    Each task holds the bigrams of about `part_bytes` of text.
    """
    spark = docs.sparkSession
    franchise = _RestaurantFranchise(
        sampler,
        Post.between(
            estimate_num_partitions(docs, part_bytes, for_all_cores=True),
            _RECORD_DTYPES,
            fan_out,
        ),
    )
    shuffle = franchise.post

    def run_stage(
        blocks: DataFrame, func: Callable[..., list[pa.Table]], *args
    ) -> DataFrame:
        return shuffle.delivered(blocks).applyInArrow(
            lambda group: pa.concat_tables(func(group, *args)), PARCEL_SCHEMA
        )

    def initialize_tables(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from pa.concat_tables(
            franchise.lay_tables(rebatch(batches, _SUM_BATCH_SIZE))
        ).to_batches()

    def select_kinds(blocks: DataFrame, *kinds: str) -> DataFrame:
        return blocks.where(col("kind").isin(*kinds))

    with workspace(spark) as counts_dir:
        partial_counts = docs.select("text").mapInArrow(
            lambda batches: franchise.count_pairs(batches), PARCEL_SCHEMA
        )
        counts = stored(
            shuffle.delivered(partial_counts).applyInArrow(
                initialize_tables, PARCEL_SCHEMA
            ),
            counts_dir,
        )
        state_dir = ScratchDirectory(spark, "seating")
        initial_blocks = select_kinds(counts, "census", "report", "seated")
        state, unknown_probs = (
            stored(run_stage(initial_blocks, franchise.open_root), state_dir),
            [],
        )
        for sweep in range(sampler.burn_in + sampler.samples):
            global_totals = _Totals.of(shuffle.rows("totals", state))
            unknown_probs.append(franchise.root_probability(0, 0, global_totals))
            next_state = run_stage(
                run_stage(state, franchise.seat_contexts, global_totals, sweep),
                franchise.seat_root,
                global_totals,
                sweep,
            )
            previous_dir, state_dir = state_dir, ScratchDirectory(spark, "seating")
            state = stored(next_state, state_dir)
            previous_dir.discard()
        word_weights = run_stage(
            select_kinds(state, "root").union(select_kinds(counts, "census")),
            franchise.weigh_words,
            global_totals,
        )
        # Materialize the data still needed, so the "census" word counts can be deleted before the model is written.
        previous_dir, state_dir = state_dir, ScratchDirectory(spark, "seating")
        state = stored(
            word_weights.union(select_kinds(counts, "dish")).union(
                select_kinds(state, "seated")
            ),
            state_dir,
        )
        previous_dir.discard()
    weights = stored(run_stage(state, franchise.weigh_pairs, global_totals))
    state_dir.discard()
    model_tables = select_kinds(weights, "weight"), shuffle.rows("frequent", weights)
    return LanguageModel(
        *model_tables,
        shuffle,
        global_totals.tokens,
        global_totals.words,
        fmean(unknown_probs[sampler.burn_in :]),
    )


@dataclass(frozen=True)
class _Totals:
    """Counts summed over the whole vocabulary."""

    words: int
    tokens: int
    guests: int
    root_tables: int

    @classmethod
    def of(cls, partition_totals: DataFrame) -> "_Totals":
        return cls(*(total or 0 for total in partition_totals.groupBy().sum().first()))


@dataclass(frozen=True)
class _RestaurantFranchise:
    """Executor-side training stages. Each takes the shuffle blocks of one partition and returns new blocks."""

    sampler: SamplerConfig
    post: Post

    def count_pairs(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Count bigrams a few megabytes of text at a time and partition the partial counts by bigram hash."""
        for batch in batches:
            for texts in Ragged.of_bytes(batch["text"]).portions(_COUNT_BATCH_SIZE):
                contexts, words = hash_bigrams(texts)
                keys, indices, counts = _sum_by_key(
                    combine_hashes(contexts, words.values),
                    np.ones(len(contexts), np.int64),
                )
                # Sort by context so the blocks compress better.
                order = np.argsort(contexts[indices])
                keys = keys[order]
                indices = indices[order]
                counts = counts[order]
                hash_columns = {
                    "context": contexts[indices].view("S8"),
                    "word": words.values[indices].view("S8"),
                }
                partial_counts = records(
                    _RECORD_DTYPES["pair"], count=counts, **hash_columns
                )
                yield from self.post.send(
                    "pair",
                    partial_counts,
                    self.post.part_of_task(),
                    self.post.part_of(keys),
                ).to_batches()

    def lay_tables(self, batches: Iterator[pa.Table]) -> list[pa.Table]:
        """Aggregate a partition's bigram counts, initialize their table counts and emit per-word counts.

        Every chunk of the corpus emits a partial count for a common bigram, so counts are merged batch by batch.
        """
        contexts = np.empty(0, np.uint64)
        words = np.empty(0, np.uint64)
        customers = np.empty(0, np.int64)
        for blocks in batches:
            partition = get_partition_id(blocks)
            partial_counts = self.post.open("pair", blocks)
            contexts = np.append(contexts, partial_counts["context"].view(np.uint64))
            words = np.append(words, partial_counts["word"].view(np.uint64))
            _, indices, customers = _sum_by_key(
                combine_hashes(contexts, words),
                np.append(customers, partial_counts["count"]),
            )
            contexts = contexts[indices]
            words = words[indices]
        keys, bigrams = _assign_word_slots("dish", contexts, words, customers)
        tables = self.sampler.contexts.first_tables(bigrams["customers"])
        repeated = bigrams[bigrams["customers"] > 1]
        contexts = keys[repeated["context"]]
        words = keys[repeated["word"]]
        seating_keys, seating = _assign_word_slots(
            "seated", contexts, words, repeated["customers"]
        )
        seating["tables"] = self.sampler.contexts.first_tables(seating["customers"])
        return [
            self.post.keep("dish", bigrams, partition),
            self._tell(
                "census", partition, keys, bigrams, bigrams["customers"], tables
            ),
            self.post.keep("seated", seating, partition),
            self._tell(
                "report", partition, seating_keys, seating[:0], tables[:0], tables[:0]
            ),
        ]

    def open_root(self, blocks: pa.Table) -> list[pa.Table]:
        """Aggregate a partition's word counts and initialize their root table counts."""
        partial_counts = self.post.open("census", blocks)
        keys, indices = np.unique(partial_counts["key"], return_inverse=True)
        counts = {
            name: totals(indices, partial_counts[name], len(keys))
            for name, _ in _COUNT_FIELDS
        }
        root = records(_RECORD_DTYPES["root"], key=keys, **counts)
        root["root_tables"] = self.sampler.root.first_tables(root["guests"])
        return self._answer(
            get_partition_id(blocks), root, self.post.open("report", blocks), blocks
        )

    def seat_contexts(
        self, blocks: pa.Table, global_totals: _Totals, sweep: int
    ) -> list[pa.Table]:
        """Resample the table counts of a partition's bigrams and send the deltas to their words' partitions."""
        partition = get_partition_id(blocks)
        seating = self._dishes("seated", blocks)
        replies = self._words("reply", blocks)
        old_tables = seating["tables"].copy()
        word_counts = replies.take(seating["word"])
        keys = replies["key"]
        other_customers = np.maximum(
            word_counts["guests"] - old_tables, word_counts["root_tables"] - 1
        )
        seating["tables"] = self.sampler.contexts.sample_tables(
            seating["customers"],
            replies["tables"][seating["context"]] - old_tables,
            self.root_probability(
                other_customers, word_counts["root_tables"], global_totals
            ),
            1 / (self.sampler.root.strength + global_totals.guests),
            hash_to_uniform(
                combine_hashes(keys[seating["context"]], keys[seating["word"]]),
                self.sampler.seed << 20 | sweep,
            ),
        )
        seating["summed"] += seating["tables"] * (sweep >= self.sampler.burn_in)
        return [
            self.post.keep("seated", seating, partition),
            self._tell(
                "report",
                partition,
                keys,
                seating,
                np.zeros_like(old_tables),
                seating["tables"] - old_tables,
            ),
            filter_by_kind(blocks, "root"),
        ]

    def seat_root(
        self, blocks: pa.Table, global_totals: _Totals, sweep: int
    ) -> list[pa.Table]:
        """Apply the count deltas and resample the root table counts of a partition's words."""
        root = self._words("root", blocks)
        deltas = self.post.open("report", blocks)
        if past_burn_in := sweep >= self.sampler.burn_in:
            probability = self.root_probability(
                root["guests"], root["root_tables"], global_totals
            )
            root["mean_probability"] += probability / self.sampler.samples
        indices = np.searchsorted(root["key"], deltas["key"])
        for name in ("guests", "tables"):
            root[name] += totals(indices, deltas[name], len(root))
        root["summed"] += root["tables"] * past_burn_in
        root["root_tables"] = self.sampler.root.sample_tables(
            root["guests"],
            global_totals.root_tables - root["root_tables"],
            np.full(len(root), 1 / (global_totals.words + 1)),
            0.0,
            hash_to_uniform(root["key"], self.sampler.seed << 20 | sweep),
        )
        return self._answer(get_partition_id(blocks), root, deltas, blocks)

    def weigh_words(self, blocks: pa.Table, global_totals: _Totals) -> list[pa.Table]:
        """Compute each word's weight: its root probability times its backoff weight as a context."""
        partition = get_partition_id(blocks)
        root = self._words("root", blocks)
        partial_counts = self.post.open("census", blocks)
        new_weight = self.sampler.contexts.new_weight(
            root["summed"] / self.sampler.samples
        )
        weights = quantize_weights(
            root["mean_probability"]
            * new_weight
            / (self.sampler.contexts.strength + root["tokens"])
        )
        indices = np.searchsorted(root["key"], partial_counts["key"])
        means = {
            "probability": root["mean_probability"][indices],
            "new_weight": new_weight[indices],
        }
        return [
            self.post.send(
                "means",
                records(_RECORD_DTYPES["means"], key=partial_counts["key"], **means),
                partition,
                partial_counts["home"],
            ),
            self.post.keep(
                "weight",
                records(
                    WEIGHT_DTYPE, mark=root["key"], weight=weights, count=root["tokens"]
                ),
                partition,
            ),
            self._frequent(
                partition,
                global_totals,
                key=root["key"],
                weight=weights,
                count=root["tokens"],
                seen=root["tokens"],
            ),
        ]

    def weigh_pairs(self, blocks: pa.Table, global_totals: _Totals) -> list[pa.Table]:
        """Compute each bigram's weight: the ratio of its probability to the backoff probability it would get if unseen."""
        partition = get_partition_id(blocks)
        bigrams = self._dishes("dish", blocks)
        means = self._words("means", blocks)
        word_keys = means["key"]
        tables = np.ones(len(bigrams))
        tables[bigrams["customers"] > 1] = (
            self._dishes("seated", blocks)["summed"] / self.sampler.samples
        )
        backoff_mass = (
            means["new_weight"][bigrams["context"]].astype(float)
            * means["probability"][bigrams["word"]]
        )
        weights = quantize_weights(
            1
            + self.sampler.contexts.own_weight(bigrams["customers"], tables)
            / backoff_mass
        )
        keys = combine_hashes(word_keys[bigrams["context"]], word_keys[bigrams["word"]])
        order = np.argsort(keys)
        return [
            self.post.keep(
                "weight",
                records(
                    WEIGHT_DTYPE,
                    mark=bigram_fingerprints(keys[order]),
                    weight=weights[order],
                ),
                partition,
            ),
            self._frequent(
                partition,
                global_totals,
                key=keys,
                weight=weights,
                seen=bigrams["customers"],
            ),
            filter_by_kind(blocks, "weight", "frequent"),
        ]

    def root_probability(self, customers, tables, global_totals: _Totals):
        """Return a word's root probability, given its customer and table counts in the root."""
        root = self.sampler.root
        base_mass = root.new_weight(global_totals.root_tables) / (
            global_totals.words + 1
        )
        return (root.own_weight(customers, tables) + base_mass) / (
            root.strength + global_totals.guests
        )

    def _tell(self, kind, partition, keys, bigrams, tokens, tables) -> pa.Table:
        """Aggregate a partition's bigram counts by word and send them to each word's partition."""
        updates = records(_RECORD_DTYPES[kind], key=keys, home=partition)
        updates["tokens"], updates["guests"] = (
            totals(bigrams["word"], counts, len(keys)) for counts in (tokens, tables)
        )
        updates["tables"] = totals(bigrams["context"], tables, len(keys))
        return self.post.send(kind, updates, partition, self.post.part_of(keys))

    def _answer(
        self, partition: int, root: np.ndarray, deltas: np.ndarray, blocks: pa.Table
    ) -> list[pa.Table]:
        """Build the state for the next sweep, replying to each delta's sender with the word's current counts."""
        matched = root.take(np.searchsorted(root["key"], deltas["key"]))
        counts = {name: matched[name] for name in ("guests", "root_tables", "tables")}
        sums = {name: root[name].sum() for name in ("tokens", "guests", "root_tables")}
        return [
            self.post.send(
                "reply",
                records(_RECORD_DTYPES["reply"], key=deltas["key"], **counts),
                partition,
                deltas["home"],
            ),
            self.post.keep("root", root, partition),
            self.post.keep(
                "totals",
                records(_RECORD_DTYPES["totals"], words=[len(root)], **sums),
                partition,
            ),
            filter_by_kind(blocks, "seated"),
        ]

    def _frequent(
        self, partition: int, global_totals: _Totals, **columns: np.ndarray
    ) -> pa.Table:
        is_frequent = columns["seen"] > max(global_totals.tokens * _FREQUENT_SHARE, 1)
        entries = records(
            FREQUENT_DTYPE,
            **{name: values[is_frequent] for name, values in columns.items()},
        )
        return self.post.keep("frequent", entries, partition)

    # Block order is not guaranteed after a shuffle, so both of these readers re-sort their records.

    def _words(self, kind: str, blocks: pa.Table) -> np.ndarray:
        words = self.post.open(kind, blocks)
        return words.take(np.argsort(words["key"], kind="stable"))

    def _dishes(self, kind: str, blocks: pa.Table) -> np.ndarray:
        return _sort_dishes(self.post.open(kind, blocks))


def _sum_by_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, the index of one occurrence of each, and the total count per key."""
    distinct_keys, inverse = np.unique(keys, return_inverse=True)
    indices = np.empty(len(distinct_keys), np.int64)
    indices[inverse] = np.arange(len(keys))
    return distinct_keys, indices, totals(inverse, counts, len(distinct_keys))


def _assign_word_slots(
    kind: str, contexts: np.ndarray, words: np.ndarray, customers: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct word keys, and the bigrams with their words encoded as indices into those keys."""
    keys, indices = np.unique(np.concatenate([contexts, words]), return_inverse=True)
    bigrams = records(
        _RECORD_DTYPES[kind],
        customers=customers,
        context=indices[: len(words)],
        word=indices[len(words) :],
    )
    return keys, _sort_dishes(bigrams)


def _sort_dishes(bigrams: np.ndarray) -> np.ndarray:
    return bigrams.take(
        np.argsort(bigrams["context"].astype(np.int64) << 32 | bigrams["word"])
    )
