"""Chunk-level caching, so that each distinct word is tokenized once.

A BPE tokenizer never merges across the boundaries set by its split pattern. Texts are split at a subset of those
boundaries into *chunks* of roughly one word, and each worker caches its results per chunk. The chunk boundaries
are valid for the split patterns of the GPT-2 and CLIP tokenizers.
"""

import json
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from txmart.llm.arrays import Ragged
from txmart.llm.words import match_byte_class

# Larger than usual, so that a batch contains many duplicate chunks.
BATCH_BYTES = 2**21

_MAX_CACHE_BYTES = 2**24

_WHITESPACE = bytes(byte in b" \t\n\r" for byte in range(256))
_VISIBLE = bytes(0x20 < byte < 0x7F for byte in range(256))
_ASCII_ALPHANUMERIC = bytes(bytes([byte]).isalnum() for byte in range(256))
_PERIOD_OR_COMMA = bytes(byte in b".," for byte in range(256))
# Lead bytes of characters that are neither whitespace nor the start of a special token.
_SAFE_BOUNDARY = bytes(
    0x20 < byte < 0x7F and byte != ord("<") or 0xC3 <= byte <= 0xE0 or byte >= 0xE4
    for byte in range(256)
)


def read_tokenizer(filename: str, directory: str | None = None) -> dict:
    """Load a `tokenizers` JSON file from `directory` (default: TOKENIZER_DIR). Executors do not need the file."""
    return json.loads(
        Path(directory or os.environ["TOKENIZER_DIR"], filename).read_text(
            encoding="utf-8"
        )
    )


def find_chunk_offsets(texts: Ragged) -> np.ndarray:
    """Return the start offset of every chunk in `texts`, followed by the end offset of the last chunk."""
    data = texts.values
    is_safe_start = np.append(match_byte_class(data, _SAFE_BOUNDARY), False)
    is_safe_start[texts.bounds] = False
    is_boundary = np.append((data == ord(" ")) & is_safe_start[1:], True)
    is_boundary[1:-1] |= (
        match_byte_class(data, _VISIBLE)[:-1] & match_byte_class(data, _WHITESPACE)[1:]
    )
    is_boundary[1:-1] |= (
        match_byte_class(data, _ASCII_ALPHANUMERIC)[:-1]
        & match_byte_class(data, _PERIOD_OR_COMMA)[1:]
    )
    is_boundary[texts.bounds] = True
    return np.flatnonzero(is_boundary)


class ChunkCache:
    """Caches results per chunk and concatenates them per text. `compute` receives the cache misses in sorted order."""

    def __init__(self, compute: Callable[[list[str]], Ragged]):
        self._compute = compute
        self._forget()

    def __call__(self, texts: Ragged) -> Ragged:
        if self._chunks.nbytes + self._numbers.nbytes // 4 > _MAX_CACHE_BYTES:
            self._forget()
        offsets = find_chunk_offsets(texts)
        chunks = Ragged(texts.values, offsets).to_binary().dictionary_encode()
        cache_indices = self._places(chunks.dictionary)
        results = Ragged.of_lists(
            self._numbers.take(cache_indices).take(chunks.indices)
        )
        return Ragged(
            results.values, results.bounds[np.searchsorted(offsets, texts.bounds)]
        )

    def _forget(self) -> None:
        self._chunks, self._numbers = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.int32())
        )

    def _places(self, unique_chunks: pa.Array) -> np.ndarray:
        """Return the cache index of each chunk, computing and inserting any that are missing."""
        input_indices = (
            pc.index_in(self._chunks, unique_chunks).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(unique_chunks), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            misses = misses[pc.sort_indices(unique_chunks.take(misses))]
            cache_indices[misses] = len(self._chunks) + np.arange(len(misses))
            results = self._compute(
                [
                    chunk.decode(errors="replace")
                    for chunk in unique_chunks.take(misses).to_pylist()
                ]
            )
            self._chunks = pa.concat_arrays([self._chunks, unique_chunks.take(misses)])
            self._numbers = pa.concat_arrays([self._numbers, results.to_lists()])
        return cache_indices
