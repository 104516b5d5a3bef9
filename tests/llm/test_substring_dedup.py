"""Test suffix arrays against a naive suffix sort, and substring deduplication against a brute-force window index."""

import os.path
import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    counted,
    documents,
    replace_words,
    id_order,
    make_edge_case_rows,
    generate_text,
)
from txmart.llm.substring_dedup import (
    ShardingConfig,
    find_duplicate_spans,
    remove_duplicate_spans,
)
from txmart.llm.suffix_array import build_lcp_array, build_suffix_array

SMALL_SHARDS = ShardingConfig(
    part_bytes=20_000, shard_bytes=3000, frequent=8, fan_out=3
)


def brute_force_duplicate_spans(rows, min_length: int) -> list[tuple]:
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, data in sorted(encoded_docs, key=lambda row: id_order(row[0])):
        for start in range(len(data) - min_length + 1):
            first_doc_by_window.setdefault(
                data[start : start + min_length], id_order(doc_id)
            )
    expected = []
    for doc_id, data in encoded_docs:
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - min_length + 1):
            if first_doc_by_window[data[start : start + min_length]] < id_order(doc_id):
                duplicate_mask[start : start + min_length] = True
        spans = [
            list(span)
            for is_duplicate, span in groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        retained_bytes = np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()
        expected.append(
            (doc_id, tuple((span[0], len(span)) for span in spans), retained_bytes)
        )
    return expected


def found(spark, rows, min_length: int, sharding: ShardingConfig) -> list[tuple]:
    result = find_duplicate_spans(
        documents(spark, rows), min_length, sharding
    ).collect()
    return [
        (row.doc_id, tuple(map(tuple, row.removed)), bytes(row.kept)) for row in result
    ]


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([b"\x00", b"\xff", b"a", b"ab" * 20]), max_size=60).map(
        b"".join
    )
)
def test_suffix_and_lcp_arrays_match_brute_force(text):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    suffixes = [text[start:] for start in suffix_array]
    assert suffixes == sorted(text[start:] for start in range(len(text)))
    expected_lcp = [
        min(len(os.path.commonprefix(pair)), 30)
        for pair in zip([b"", *suffixes], suffixes)
    ]
    assert build_lcp_array(data, suffix_array, 30).tolist() == expected_lcp


@pytest.mark.parametrize("sharding", [ShardingConfig(), SMALL_SHARDS])
def test_duplicate_spans_match_brute_force_regardless_of_sharding(spark, sharding):
    passage = generate_text(0, 60)
    rows = [
        *make_edge_case_rows(),
        *(
            (
                100 + seed,
                f"{generate_text(seed, 20)} {passage} {generate_text(-seed, 9)}",
            )
            for seed in range(20, 60)
        ),
        *((200 + seed, replace_words(generate_text(1), seed, 3)) for seed in range(20)),
        *(
            (300 + size, f"<{size}>{generate_text(2)[:size]}#{size}")
            for size in range(35, 60)
        ),
        (400, "z" * 49),
        (401, "z" * 9000),
        (402, generate_text(3) * 9),
    ]
    assert counted(found(spark, rows, 50, sharding)) == counted(
        brute_force_duplicate_spans(rows, 50)
    )


@pytest.mark.parametrize("length", [8, 13])
def test_distinguishes_heavily_overlapping_windows(spark, length):
    rng = random.Random(length)
    rows = [
        (rng.randrange(60), "".join(rng.choices("a\0", k=rng.randrange(70))))
        for _ in range(90)
    ]
    sharding = ShardingConfig(part_bytes=900, shard_bytes=100, frequent=12)
    assert counted(found(spark, rows, length, sharding)) == counted(
        brute_force_duplicate_spans(rows, length)
    )


def test_span_removal_respects_character_boundaries_and_preserves_other_columns(spark):
    shared = "x" * 50
    docs = documents(
        spark,
        [(1, f"é{shared}é"), (2, f"ab©{shared}ècd"), (3, shared), (4, None), (5, "")],
    )
    deduplicated_df = remove_duplicate_spans(docs)
    assert deduplicated_df.dtypes == docs.dtypes and counted(
        deduplicated_df.select("removed", "kept")
    ) == {("extra", "extra"): 4}
    assert dict(deduplicated_df.select("doc_id", "text").collect()) == {
        1: f"é{shared}é",
        2: "abcd",
        4: None,
        5: "",
    }


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "short"), (2, "short")]])
def test_removes_nothing_when_no_document_reaches_min_length(spark, rows):
    assert counted(found(spark, rows, 50, ShardingConfig())) == counted(
        brute_force_duplicate_spans(rows, 50)
    )
