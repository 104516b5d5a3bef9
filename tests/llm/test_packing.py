"""Packing preserves the tokenizer's ids exactly, needs little padding, and balances cost across sequences."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    counted,
    documents,
    load_reference_tokenizer,
    make_edge_case_rows,
    generate_text,
)
from txmart.llm.arrays import Ragged
from txmart.llm.packing import (
    Encoder,
    PackingConfig,
    balance_pieces,
    pack_documents,
    to_sequences,
)
from txmart.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER
from txmart.llm.tokenizing import read_tokenizer

DEFINITION = read_tokenizer(PACKING_TOKENIZER)
LIBRARY = load_reference_tokenizer(PACKING_TOKENIZER)
ENCODER = Encoder(DEFINITION)
EDGE_CASE_FRAGMENTS = [
    *"  \n\n\t\r\x0b\x1c\x85\xa0 　.,'<|é雲😀a1",
    "'s",
    "the",
    "<|endoftext|>",
]


def library_ids(text: str | None) -> list[int]:
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join)
        | st.text(),
        min_size=1,
        max_size=6,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(texts):
    ids = ENCODER.encode(Ragged.of_bytes(pa.array(texts)))
    assert [ids[row].tolist() for row in range(len(texts))] == list(
        map(library_ids, texts)
    )


def test_encoder_rejects_unsupported_pre_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Encoder(read_tokenizer(COUNTING_TOKENIZER))


def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity():
    placements = list(
        balance_pieces(
            [7, 4, 4, 2, 2, 1], PackingConfig(capacity=10, attention_parity=1)
        )
    )
    assert [sequence_id for *_, sequence_id, _ in placements] == [0, 1, 1, 1, 0, 0]


def test_splits_piece_when_no_sequence_has_enough_capacity():
    assert list(balance_pieces([6, 6, 6], PackingConfig(capacity=10)))[2:] == [
        (2, 0, 4, 0, 6),
        (2, 4, 2, 1, 6),
    ]


def test_sequence_costs_are_balanced():
    config = PackingConfig(attention_parity=256)
    costs = defaultdict(float)
    lengths = sorted(random.Random(0).choices(range(1, 600), k=3000), reverse=True)
    for _, _, length, sequence_id, _ in balance_pieces(lengths, config):
        costs[sequence_id] += config.cost(length)
    assert max(costs.values()) < 1.02 * np.mean(list(costs.values()))


def test_packs_every_token_exactly_once_without_gaps(spark):
    rows = [
        *make_edge_case_rows(),
        *((100 + seed, generate_text(seed, 3 * seed)) for seed in range(80)),
    ]
    config = PackingConfig(capacity=256, bin_bytes=60_000)
    docs = documents(spark, rows)
    packed_df = pack_documents(docs, DEFINITION, config)
    pieces = packed_df.collect()
    tokens = []
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        assert (
            piece.offset == len(sequences[piece.sequence_id])
            and piece.length == len(ids) > 0
        )
        sequences[piece.sequence_id] += ids
        tokens += [
            (piece.doc_id, piece.doc_tokens, *token)
            for token in enumerate(ids, piece.start)
        ]
    expected = [(doc_id, [*library_ids(text), 1]) for doc_id, text in rows]
    assert counted(tokens) == counted(
        (doc_id, len(ids), *token)
        for doc_id, ids in expected
        for token in enumerate(ids)
    )
    assert max(map(len, sequences.values())) == 256 and len(tokens) > 0.99 * 256 * len(
        sequences
    )

    padded = dict(
        to_sequences(packed_df, config, pad_id=-1)
        .select("sequence_id", "input_ids")
        .collect()
    )
    assert padded == {
        sequence_id: ids + [-1] * (256 - len(ids))
        for sequence_id, ids in sequences.items()
    }
    assert counted(pack_documents(docs.repartition(5), DEFINITION, config)) == counted(
        pieces
    )


def test_empty_input_produces_no_sequences(spark):
    assert to_sequences(pack_documents(documents(spark, []), DEFINITION)).count() == 0
