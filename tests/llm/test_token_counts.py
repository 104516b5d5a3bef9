"""The token count of every prefix matches the result of encoding that prefix with the reference tokenizer."""

import unicodedata

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    counted,
    documents,
    load_reference_tokenizer,
    make_edge_case_rows,
    generate_text,
)
from txmart.llm.arrays import Ragged
from txmart.llm.queries import COUNTING_TOKENIZER
from txmart.llm.token_counts import (
    PrefixTokenCounter,
    token_count,
    truncated,
    with_prefix_counts,
)
from txmart.llm.tokenizing import read_tokenizer

DEFINITION = read_tokenizer(COUNTING_TOKENIZER)
LIBRARY = load_reference_tokenizer(COUNTING_TOKENIZER)
COUNTER = PrefixTokenCounter(DEFINITION)
EDGE_CASE_FRAGMENTS = [
    *"  \n\t\x1c\x85\xa0　.,'!<|éİΣßẞ雲😀aa1",
    "'re",
    "'LL",
    "ing",
    "</w>",
    "<|endoftext|>",
    "<|STARTOFTEXT|>",
]
COMBINING_CHARS = [*"ẹ́각Å "]


def count_reference_tokens(text: str | None) -> int:
    return len(LIBRARY.encode(text or "", add_special_tokens=False))


def count_prefix_tokens(*texts: str) -> list[list[int]]:
    return COUNTER.count(Ragged.of_bytes(pa.array(texts))).to_pylist()


def text_strategy(fragments: list[str]):
    return st.lists(st.sampled_from(fragments), max_size=20).map("".join)


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        text_strategy(EDGE_CASE_FRAGMENTS)
        | text_strategy([*"aeinst"])
        | st.integers().map(lambda seed: generate_text(seed, 6)),
        min_size=1,
    )
)
def test_prefix_counts_match_reference_tokenizer(texts):
    assert count_prefix_tokens(*texts) == [
        [count_reference_tokens(text[:end]) for end in range(len(text) + 1)]
        for text in texts
    ]


@settings(deadline=None, max_examples=1000)
@given(
    text_strategy(EDGE_CASE_FRAGMENTS + COMBINING_CHARS)
    | text_strategy([*COMBINING_CHARS, "'re", "'", "=", "\u0338", "international"])
    | st.text()
)
def test_prefix_counts_are_exact_within_combining_sequences(text):
    variants = text, unicodedata.normalize("NFD", text)
    assert count_prefix_tokens(*variants) == [
        [count_reference_tokens(variant[:end]) for end in range(len(variant) + 1)]
        for variant in variants
    ]


def test_counts_very_long_decomposed_words_and_combining_sequences():
    for text in (
        unicodedata.normalize("NFD", "việt각" * 3000),
        "e" + "\u0301\u0323" * 10_000,
    ):
        (counts,) = count_prefix_tokens(text)
        assert all(
            counts[end] == count_reference_tokens(text[:end])
            for end in [*range(32), len(text)]
        )


def test_counts_tokens_for_edge_case_rows(spark):
    counts_df = with_prefix_counts(
        documents(spark, make_edge_case_rows()).withColumn("prefix_tokens", lit(0)),
        DEFINITION,
    )
    expected = [
        (doc_id, count_reference_tokens(text), count_reference_tokens((text or "")[:9]))
        for doc_id, text in make_edge_case_rows()
    ]
    assert counted(
        counts_df.select("doc_id", token_count(), token_count(lit(9)))
    ) == counted(expected)
    assert with_prefix_counts(documents(spark, []), DEFINITION).collect() == []


def test_truncation_keeps_longest_prefix_within_token_budget(spark):
    text = "Internationally photographers<|endoftext|> aren't 12 kalomi."
    counts_df = with_prefix_counts(documents(spark, [(1, text)]), DEFINITION)
    budgets = range(14)
    prefixes_by_budget = [
        [
            text[:end]
            for end in range(len(text) + 1)
            if count_reference_tokens(text[:end]) <= budget
        ]
        for budget in budgets
    ]
    assert list(counts_df.select(*map(truncated, budgets)).first()) == [
        prefixes[-1] for prefixes in prefixes_by_budget
    ]
