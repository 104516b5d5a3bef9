"""Detect and remove benchmark contamination in training documents.

The benchmark's word n-grams (*windows*) are broadcast as a hash set. Each task scans its documents with a sliding
window and verifies every hash match word by word. No shuffle is needed if the benchmark fits in one broadcast.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    arrow_udf,
    col,
    expr,
    lit,
    pmod,
    sha2,
    size,
    sort_array,
    when,
    xxhash64,
)

from txmart.functions import alias_columns
from txmart.llm.arrays import (
    Ragged,
    sizes_to_offsets,
    run_start_mask,
    span_mask,
    concat_ranges,
    struct_array,
    merge_spans,
)
from txmart.llm.frames import (
    broadcast,
    fields,
    select_id_and_text,
    estimate_num_partitions,
    stored,
    make_text_udf,
    unnest_extra_columns,
    nest_extra_columns,
)
from txmart.llm.words import Words, hash_ngrams, find_ngram_starts, hash_windows
from txmart.operators.joins import lookup_join
from txmart.scratch import workspace

_HITS_SCHEMA = "struct<n_words: long, hit_words: array<long>, items: array<string>>"
_PREFILTER_BITS = 23


@dataclass(frozen=True)
class ContaminationRule:
    """Settings for n-gram contamination detection.

    A window is `window` consecutive words of a benchmark item, or the whole item if it is shorter. A document is
    contaminated if matching windows cover at least `1 / one_in` of its words.
    A benchmark larger than `broadcast_bytes` is split into shards of that size, and the documents are
    scanned once per shard; only the hits are kept between scans.
    """

    window: int = 13
    one_in: int = 20
    broadcast_bytes: int = 2**23


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return `doc_id`, `n_words`, `hit_words` (word positions), `items` (string ids) and `contaminated` for each row.

    `benchmark` has `item_id` and `text`. Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
    lowercased. Null text has no words. Rows with the same item_id count as one item; an item with a null id produces
    hits but is omitted from `items`. Document rows are evaluated independently, so duplicates get the same result.
    """
    return _with_hits(select_id_and_text(docs), benchmark, rule).drop("text")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the documents that `find_contamination` flags as contaminated, leaving the rest unchanged."""
    return unnest_extra_columns(
        _with_hits(nest_extra_columns(docs), benchmark, rule).where("NOT contaminated")
    )


def remove_benchmark_spans(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Remove each span of matched words from `text`. All documents are kept, and those without hits are unchanged."""
    cleaned_text = arrow_udf(_remove_words, "binary")("text", "hit_words").cast(
        "string"
    )
    text = when(size("hit_words") > 0, cleaned_text).otherwise(col("text"))
    return unnest_extra_columns(
        _with_hits(nest_extra_columns(docs), benchmark, rule).withColumn("text", text)
    )


def _with_hits(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    items = benchmark.select(col("item_id").cast("string"), "text")
    num_shards = estimate_num_partitions(items, rule.broadcast_bytes)

    def build_scan(shard: int) -> Column:
        table = (
            items.where(pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard)
            .distinct()
            .toArrow()
        )
        windows_bc = broadcast(docs.sparkSession, _WindowSet.of(table, rule.window))
        return fields(
            make_text_udf(lambda texts: windows_bc.value.scan(texts), _HITS_SCHEMA)(
                "text"
            )
        )

    hits = docs.select("*", build_scan(0))
    if num_shards > 1:
        digest = sha2("text", 256).alias("digest")
        extra_hits = _find_hits_by_digest(
            docs.select(digest, "text"), map(build_scan, range(1, num_shards))
        )
        hits = lookup_join(
            hits.select("*", digest),
            extra_hits,
            ["digest"],
            ["doc_id"],
            count_in=docs.select(digest),
        )
        merge_exprs = (
            f"array_union({name}, coalesce(more_{name}, array())) AS {name}"
            for name in ("hit_words", "items")
        )
        hits = hits.selectExpr(*docs.columns, "n_words", *merge_exprs)
    return hits.withColumns(
        {
            "hit_words": sort_array("hit_words"),
            "items": sort_array(array_distinct(array_compact("items"))),
            "contaminated": expr(
                f"size(hit_words) > 0 AND bigint(size(hit_words)) * {rule.one_in} >= n_words"
            ),
        }
    )


def _find_hits_by_digest(texts: DataFrame, scans: Iterable[Column]) -> DataFrame:
    """Return one row per distinct text with a hit in any scan. Scans run sequentially, each with its own broadcast."""
    with workspace(texts.sparkSession) as scratch_dir:
        shard_hits = (
            texts.select("digest", scan)
            .where("size(hit_words) > 0")
            .dropDuplicates(["digest"])
            for scan in scans
        )
        by_digest = reduce(
            DataFrame.union, [stored(df, scratch_dir) for df in shard_hits]
        ).groupBy("digest")
        agg_exprs = alias_columns(
            more_hit_words="flatten(collect_list(hit_words))",
            more_items="flatten(collect_list(items))",
        )
        return stored(by_digest.agg(*agg_exprs))


@dataclass(frozen=True)
class _WindowSet:
    """An index of distinct benchmark windows, sorted by hash. Each window is a slice of the items' word `codes`."""

    vocabulary: dict[bytes, int]
    codes: np.ndarray
    sieve: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    distinct_lengths: list[int]
    holders: Ragged
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, window_size: int) -> "_WindowSet":
        words = Words.of(Ragged.of_bytes(items["text"]))
        encoded = words.spellings().to_binary().dictionary_encode()
        codes = encoded.indices.to_numpy()
        windows = find_ngram_starts(words.starts, window_size)
        hashes = hash_ngrams(words.hashes(), window_size).values
        order = np.argsort(hashes)
        hashes = hashes[order]
        starts = windows.values[order]
        row_ids = windows.rows()[order]
        lengths = np.minimum(words.starts.sizes, window_size)[row_ids]
        is_first = run_start_mask(hashes) | run_start_mask(lengths)
        for step in range(window_size):
            is_first |= run_start_mask(codes[starts + np.minimum(step, lengths - 1)])
        prefilter = np.zeros(2**_PREFILTER_BITS, bool)
        prefilter[hashes >> 64 - _PREFILTER_BITS] = True
        return cls(
            {word: code for code, word in enumerate(encoded.dictionary.to_pylist())},
            codes,
            prefilter,
            hashes[is_first],
            starts[is_first],
            lengths[is_first],
            np.unique(lengths).tolist(),
            Ragged(row_ids, np.append(np.flatnonzero(is_first), len(row_ids))),
            items["item_id"].combine_chunks(),
        )

    def scan(self, texts: Ragged) -> pa.Array:
        """Return the word count, matched word positions and matched item ids for each text."""
        words = Words.of(texts)
        word_starts = words.starts
        positions, window_ids = self._verified(words, *self._candidates(words.hashes()))
        hits = np.flatnonzero(
            span_mask(
                positions, positions + self.lengths[window_ids], len(word_starts.values)
            )
        )
        hit_words = Ragged.grouped(
            hits - word_starts.bounds[word_starts.row_at(hits)],
            word_starts.row_at(hits),
            len(texts),
        )
        matched = Ragged.grouped(
            window_ids, word_starts.row_at(positions), len(texts)
        ).distinct()
        offsets = self.holders.bounds[matched.values]
        counts = self.holders.bounds[matched.values + 1] - offsets
        items = Ragged(
            self.holders.values[concat_ranges(offsets, counts)],
            sizes_to_offsets(counts)[matched.bounds],
        ).distinct()
        item_ids = items.to_lists(self.item_ids.take(items.values))
        return struct_array(
            n_words=word_starts.sizes, hit_words=hit_words.to_lists(), items=item_ids
        )

    def _candidates(self, hashes: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted positions of n-grams whose hash matches a window, and the ids of those windows."""
        pairs = [np.empty((2, 0), np.int64)]
        for length in self.distinct_lengths:
            ngram_hashes = hash_windows(hashes.values, length)
            positions = np.flatnonzero(
                self.sieve.take((ngram_hashes >> 64 - _PREFILTER_BITS).view(np.int64))
            )
            positions = positions[
                hashes.row_at(positions) == hashes.row_at(positions + length - 1)
            ]
            low, high = (
                np.searchsorted(self.hashes, ngram_hashes[positions], side)
                for side in ("left", "right")
            )
            window_ids = concat_ranges(low, high - low)
            pairs.append(
                np.stack([np.repeat(positions, high - low), window_ids])[
                    :, self.lengths[window_ids] == length
                ]
            )
        positions, window_ids = np.concatenate(pairs, axis=1)
        order = np.argsort(positions)
        return positions[order], window_ids[order]

    def _verified(
        self, words: Words, positions: np.ndarray, window_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Keep the candidates that match their window word for word, discarding hash collisions."""
        starts = self.starts[window_ids]
        lengths = self.lengths[window_ids]
        covered = np.flatnonzero(
            span_mask(positions, positions + lengths, len(words.ends))
        )
        codes = np.full(len(words.ends), -1)
        codes[covered] = [
            self.vocabulary.get(word, -1)
            for word in words.spellings(covered).to_binary().to_pylist()
        ]
        is_match = np.ones(len(positions), bool)
        for step in range(lengths.max(initial=0)):
            offsets = np.minimum(step, lengths - 1)
            is_match &= codes[positions + offsets] == self.codes[starts + offsets]
        return positions[is_match], window_ids[is_match]


def _remove_words(column: pa.Array, hit_words: pa.Array) -> pa.Array:
    """Remove the spans of words at the `hit_words` positions from each text. Return null for texts without hits."""
    hits = Ragged.of_lists(hit_words)
    cleaned = [None] * len(column)
    for row in np.flatnonzero(hits.sizes):
        text = Ragged.of_bytes(column.slice(row, 1))
        words, (starts, ends) = Words.of(text), merge_spans(hits[row], hits[row] + 1)
        cleaned[row] = text.values[
            ~span_mask(
                words.starts.values[starts], words.ends[ends - 1], len(text.values)
            )
        ].tobytes()
    return pa.array(cleaned, pa.binary())
