"""Vectorised word splitting, and 64-bit hashing of words and word n-grams."""

from dataclasses import dataclass

import numpy as np

from txmart.llm.arrays import Ragged, sizes_to_offsets, find, concat_ranges

# Lookup tables of word bytes: ASCII letters, digits and all non-ASCII bytes; or everything except ASCII whitespace.
ALPHANUMERIC = bytes(byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256))
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hashes into one order-dependent hash."""
    return mix64(first * _GOLDEN_GAMMA + second + _GOLDEN_GAMMA)


def read_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read a zero-padded little-endian uint64 at every byte offset, including the end offset."""
    return np.ndarray(
        len(data) + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash each byte span. Spans must not be empty."""
    block_counts = (sizes + 7) // 8
    block_offsets = 8 * concat_ranges(0, block_counts)
    remaining = np.repeat(sizes, block_counts) - block_offsets
    content = read_uint64_windows(data)[
        np.repeat(starts, block_counts) + block_offsets
    ] & _LOW_BYTE_MASKS.take(remaining, mode="clip")
    return np.add.reduceat(
        combine_hashes(remaining.view(np.uint64), mix64(content)),
        sizes_to_offsets(block_counts)[:-1],
    )


def match_byte_class(data: np.ndarray, table: bytes) -> np.ndarray:
    """Return a mask of the bytes selected by `table`, a 256-entry lookup table of zeros and ones."""
    return np.frombuffer(data.tobytes().translate(table), bool)


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of texts, with A-Z lowercased. `starts` has one row per text; offsets index into `data`."""

    data: np.ndarray
    starts: Ragged
    ends: np.ndarray

    @classmethod
    def of(cls, texts: Ragged, word_bytes: bytes = ALPHANUMERIC) -> "Words":
        in_word = match_byte_class(texts.values, word_bytes)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[texts.bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        lowercased = np.frombuffer(texts.values.tobytes().lower(), np.uint8)
        return cls(
            lowercased, Ragged(starts, np.searchsorted(starts, texts.bounds)), ends
        )

    @property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts.values

    def hashes(self, prefix_length: int | None = None) -> Ragged:
        """Hash the words of each text, or only their first `prefix_length` bytes."""
        lengths = (
            self.lengths
            if prefix_length is None
            else np.minimum(self.lengths, prefix_length)
        )
        return Ragged(
            hash_spans(self.data, self.starts.values, lengths), self.starts.bounds
        )

    def spellings(self, selection: np.ndarray | slice = slice(None)) -> Ragged:
        """Return the bytes of the selected words, one row per word."""
        starts = self.starts.values[selection]
        lengths = self.ends[selection] - starts
        return Ragged(
            self.data[concat_ranges(starts, lengths)], sizes_to_offsets(lengths)
        )


def hash_distinct_words(text: str) -> np.ndarray:
    """Return the distinct word hashes of a string in ascending order."""
    data = np.frombuffer(text.encode(), np.uint8)
    return np.unique(Words.of(Ragged(data, np.array([0, len(data)]))).hashes().values)


def isin_sorted(hashes: np.ndarray, sorted_hashes: np.ndarray) -> np.ndarray:
    """Test membership in a few thousand ascending hashes. A prefilter on the top bits avoids most searches."""
    prefilter = np.zeros(2**16, bool)
    prefilter[sorted_hashes >> 48] = True
    found = prefilter.take((hashes >> 48).view(np.int64))
    found[found] = find(sorted_hashes, hashes[found])[0]
    return found


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every sliding window of `window_size` consecutive hashes."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    window_hashes = hashes[:num_windows].copy()
    for offset in range(1, window_size):
        window_hashes *= _GOLDEN_GAMMA
        window_hashes += hashes[offset : offset + num_windows]
    return mix64(window_hashes)


def find_ngram_starts(words: Ragged, ngram_size: int) -> Ragged:
    """Return each row's n-gram start offsets. A row shorter than `ngram_size` is one n-gram; an empty row has none."""
    counts = np.maximum(words.sizes - ngram_size + 1, words.sizes > 0)
    return Ragged(concat_ranges(words.bounds[:-1], counts), sizes_to_offsets(counts))


def hash_ngrams(words: Ragged, ngram_size: int) -> Ragged:
    """Hash the n-grams in each row of word hashes with `hash_windows`."""
    starts = find_ngram_starts(words, ngram_size)
    row_lengths = np.minimum(words.sizes, ngram_size)
    lengths = np.repeat(row_lengths, starts.sizes)
    hashes = np.zeros(len(lengths), np.uint64)
    for size in np.unique(row_lengths[row_lengths > 0]):
        hashes[lengths == size] = hash_windows(words.values, size)[
            starts.values[lengths == size]
        ]
    return Ragged(hashes, starts.bounds)
