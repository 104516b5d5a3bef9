"""Pack tokenized documents into fixed-length training sequences with balanced compute cost.

With attention masked per document, a piece of n tokens costs n in the dense layers plus a multiple of n^2 in
attention. A training step waits for its most expensive sequence, so pieces are assigned longest first, each to the
lowest-cost sequence with enough free space. Pieces are hash-partitioned into bins of a few million tokens, and each
bin is packed by one task, so no source, id or long document can cause skew.
"""

import heapq
import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, xxhash64
from tokenizers import Tokenizer

from txmart.llm.arrays import Ragged, sizes_to_offsets, concat_ranges
from txmart.llm.frames import broadcast, select_id_and_text, estimate_num_partitions
from txmart.llm.tokenizing import BATCH_BYTES, ChunkCache
from txmart.llm.words import combine_hashes

_PIECE_SCHEMA = (
    "bin long, doc_id long, seed long, start long, doc_tokens long, ids binary"
)
_PLACEMENT_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, cost double, ids binary"
_SEQUENCE_SCHEMA = (
    "sequence_id long, input_ids array<int>, piece_lengths array<long>, cost double"
)


@dataclass(frozen=True)
class PackingConfig:
    """Settings for packing sequences of `capacity` tokens, with `end_id` appended to each document.

    A piece of n tokens costs n + n^2 / `attention_parity`. For a transformer, `attention_parity` is about 12 times
    the hidden size. Each bin holds the tokens of about `bin_bytes` of text.
    """

    capacity: int = 2048
    end_id: int = 1
    attention_parity: float = 12 * 768
    bin_bytes: int = 2**23

    def cost(self, length):
        return length + length * length / self.attention_parity


class Encoder:
    """Byte-level BPE encoder whose token ids match the `tokenizers` library's, with no special tokens added."""

    def __init__(self, definition: dict):
        pre_tokenizer = definition["pre_tokenizer"] or {}
        if (
            definition["normalizer"]
            or not pre_tokenizer.get("use_regex")
            or pre_tokenizer.get("add_prefix_space")
        ):
            raise ValueError(
                "expected a byte-level BPE tokenizer that splits like GPT-2 and doesn't normalise"
            )
        self._definition = json.dumps(
            definition | {"truncation": None, "padding": None}
        )
        self.last_id = max(
            *definition["model"]["vocab"].values(),
            *(t["id"] for t in definition["added_tokens"])
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    @cached_property
    def encode(self) -> ChunkCache:
        return ChunkCache(self._encode_chunks)

    def _encode_chunks(self, chunks: list[str]) -> Ragged:
        ids, sizes = [], []
        for batch in batched(chunks, 256):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            sizes.append(np.bincount(encoding.word_ids, minlength=len(batch)))
        return Ragged(np.array(ids, np.int32), sizes_to_offsets(np.concatenate(sizes)))


def pack_documents(
    docs: DataFrame, tokenizer: dict, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize and pack documents, returning one row per document piece with its position in a sequence.

    `start` and `length` select a slice of the document's `doc_tokens` tokens. `ids` holds that slice as little-endian
    32-bit integers, placed at `offset` in sequence `sequence_id`. Every token belongs to exactly one piece, and the
    unused space in a bin totals less than one sequence.

    A null or empty text yields only the end id. Every row is packed, including those with a duplicate or null doc_id.
    The result is independent of input order and partitioning.
    """
    num_bins = estimate_num_partitions(docs, config.bin_bytes)
    encoder = Encoder(tokenizer)
    id_dtype = np.dtype("<u2" if max(encoder.last_id, config.end_id) < 2**16 else "<u4")
    broadcast_encoder = broadcast(docs.sparkSession, encoder)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in Ragged.of_bytes(batch["text"]).portions(BATCH_BYTES):
                tokens = broadcast_encoder.value.encode(texts)
                ids = np.insert(
                    tokens.values.astype(id_dtype), tokens.bounds[1:], config.end_id
                )
                yield _split_documents(
                    batch.slice(0, len(texts)),
                    Ragged(ids, sizes_to_offsets(tokens.sizes + 1)),
                    config,
                    num_bins,
                )
                batch = batch.slice(len(texts))

    pieces = (
        select_id_and_text(docs)
        .withColumn("seed", xxhash64("doc_id", "text"))
        .mapInArrow(tokenize_and_split, _PIECE_SCHEMA)
    )
    return pieces.groupBy("bin").applyInArrow(
        lambda group: _pack_bin(group, config, id_dtype), _PLACEMENT_SCHEMA
    )


def to_sequences(
    pieces: DataFrame, config: PackingConfig = PackingConfig(), pad_id: int = 0
) -> DataFrame:
    """Aggregate `pack_documents` output into one row per sequence: padded `input_ids`, `piece_lengths` and `cost`."""

    def pad_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            id_bytes = Ragged.of_bytes(batch["ids"])
            ids = np.full((len(batch), config.capacity), pad_id, np.int32)
            ids[np.arange(config.capacity) < id_bytes.sizes[:, None] // 4] = (
                id_bytes.values.view("<u4")
            )
            sequences = Ragged(ids.ravel(), np.arange(len(batch) + 1) * config.capacity)
            yield batch.set_column(1, "input_ids", sequences.to_lists())

    grouped = pieces.groupBy("sequence_id").agg(
        expr("sort_array(collect_list(struct(offset, length, ids))) AS pieces"),
        F.sum("cost").alias("cost"),
    )
    ids_expr = "aggregate(pieces.ids, binary(''), (joined, more) -> concat(joined, more)) AS ids"
    concatenated = grouped.selectExpr(
        "sequence_id", ids_expr, "pieces.length AS piece_lengths", "cost"
    )
    return concatenated.mapInArrow(pad_sequences, _SEQUENCE_SCHEMA)


def balance_pieces(
    lengths: list[int], config: PackingConfig
) -> Iterator[tuple[int, int, int, int, int]]:
    """Pack pieces into the minimum number of sequences, assigning each to the lowest-cost sequence it fits in.

    `lengths` must be sorted in descending order. Pieces that fit nowhere are deferred, then split to fill the largest
    remaining gaps. Yields (piece index, offset in piece, tokens placed, sequence index, offset in sequence).
    """
    num_sequences = -(-sum(lengths) // config.capacity)
    free_space = [config.capacity] * num_sequences
    costs = [0.0] * num_sequences
    cost_heap = [(0.0, sequence) for sequence in range(num_sequences)]
    space_heap = []
    deferred = []
    for piece, length in enumerate(lengths):
        while space_heap and -space_heap[0][0] >= length:
            sequence = heapq.heappop(space_heap)[1]
            heapq.heappush(cost_heap, (costs[sequence], sequence))
        if not cost_heap:
            deferred.append(piece)
            continue
        sequence = heapq.heappop(cost_heap)[1]
        yield piece, 0, length, sequence, config.capacity - free_space[sequence]
        free_space[sequence] -= length
        costs[sequence] += config.cost(length)
        heapq.heappush(space_heap, (-free_space[sequence], sequence))
    gaps = sorted((-free, sequence) for sequence, free in enumerate(free_space))
    for piece in deferred:
        num_placed = 0
        while num_placed < lengths[piece]:
            sequence = gaps[0][1]
            length = min(free_space[sequence], lengths[piece] - num_placed)
            yield piece, num_placed, length, sequence, config.capacity - free_space[
                sequence
            ]
            free_space[sequence], num_placed = (
                free_space[sequence] - length,
                num_placed + length,
            )
            heapq.heapreplace(gaps, (-free_space[sequence], sequence))


def _split_documents(
    docs: pa.RecordBatch, ids: Ragged, config: PackingConfig, num_bins: int
) -> pa.RecordBatch:
    """Split documents into pieces no longer than a sequence and hash each piece to a bin."""
    piece_counts = -(-ids.sizes // config.capacity)
    rows = np.repeat(np.arange(len(ids)), piece_counts)
    starts = concat_ranges(0, piece_counts) * config.capacity
    seeds = docs["seed"].to_numpy()[rows]
    return pa.record_batch(
        {
            "bin": (
                combine_hashes(seeds.view(np.uint64), starts.view(np.uint64)) % num_bins
            ).view(np.int64),
            "doc_id": docs["doc_id"].take(rows),
            "seed": seeds,
            "start": starts,
            "doc_tokens": ids.sizes[rows],
            "ids": Ragged(
                ids.values, np.append(ids.bounds[rows] + starts, len(ids.values))
            ).to_binary(),
        }
    )


def _pack_bin(pieces: pa.Table, config: PackingConfig, id_dtype: np.dtype) -> pa.Table:
    id_bytes = Ragged.of_bytes(pieces["ids"])
    starts = pieces["start"].to_numpy()
    ids = Ragged(id_bytes.values.view(id_dtype), id_bytes.bounds // id_dtype.itemsize)
    order = np.lexsort((starts, pieces["seed"].to_numpy(), -ids.sizes))
    placements = np.array(
        sorted(
            balance_pieces(ids.sizes[order].tolist(), config),
            key=lambda placement: placement[3:],
        )
    )
    rows, (piece_offsets, lengths, sequences, offsets) = (
        order[placements[:, 0]],
        placements[:, 1:].T,
    )
    packed_ids = ids.values[
        concat_ranges(ids.bounds[rows] + piece_offsets, lengths)
    ].astype("<u4")
    return pa.table(
        {
            "doc_id": pieces["doc_id"].take(rows),
            "start": starts[rows] + piece_offsets,
            "length": lengths,
            "doc_tokens": pieces["doc_tokens"].take(rows),
            "sequence_id": pieces["bin"][0].as_py() << 32 | sequences,
            "offset": offsets,
            "cost": config.cost(lengths),
            "ids": Ragged(packed_ids, sizes_to_offsets(lengths)).to_binary(),
        }
    )
