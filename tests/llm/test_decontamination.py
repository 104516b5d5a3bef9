"""Test benchmark decontamination against brute-force n-gram matching."""

import re
from collections import defaultdict

import pytest

from tests.building import make_df
from tests.llm.corpus import counted, documents, make_edge_case_rows, generate_text
from txmart.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
    remove_benchmark_spans,
)

BENCHMARK_ITEMS = [
    (1, generate_text(101, 40)),
    (1, generate_text(101, 40)),
    (2, generate_text(101, 13)),
    (10, "Wer hat's erfunden?"),
    (10, "ÉCLAIR"),
    (11, None),
    (12, "..."),
    (None, generate_text(9, 20)),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return make_df(spark, "item_id long, text string", items)


def split_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(doc_id, text) -> tuple:
    item_ids_by_ngram = defaultdict(set)
    for item_id, item_text in BENCHMARK_ITEMS:
        for start in range(max(len(split_words(item_text)) - 12, 1)):
            item_ids_by_ngram[split_words(item_text)[start : start + 13]].add(item_id)
    words = split_words(text)
    hits = set()
    item_ids = set()
    for ngram in filter(None, item_ids_by_ngram):
        for start in range(len(words)):
            if words[start : start + len(ngram)] == ngram:
                hits |= set(range(start, start + len(ngram)))
                item_ids |= item_ids_by_ngram[ngram] - {None}
    return (
        doc_id,
        len(words),
        tuple(sorted(hits)),
        tuple(sorted(map(str, item_ids))),
        20 * len(hits) >= len(words) > 0,
    )


@pytest.mark.parametrize(
    "rule", [ContaminationRule(), ContaminationRule(broadcast_bytes=400)]
)
def test_hits_match_brute_force_with_single_or_multiple_scans(spark, rule):
    rows = [
        *make_edge_case_rows(),
        (
            20,
            f"{generate_text(20)} {generate_text(101, 40).upper().replace(' ', ', ')} {generate_text(21)}",
        ),
        (21, f"{generate_text(101, 12)} stop"),
        (22, f"{generate_text(101, 14)} gap {generate_text(101, 13)}"),
        (23, "WER HAT-S ERFUNDEN, éclair"),
        (24, "Éclair"),
        *((30 + i, text) for i in range(6) for text in ("wer hat", "s erfunden")),
    ]
    result = find_contamination(
        documents(spark, rows), benchmark(spark), rule
    ).collect()
    found = [
        (doc_id, n_words, tuple(hits), tuple(items), contaminated)
        for doc_id, n_words, hits, items, contaminated in result
    ]
    assert counted(found) == counted(brute_force_contamination(*row) for row in rows)


def test_drops_documents_at_five_percent_contamination_threshold(spark):
    docs = documents(
        spark, [(1, "Éclair" + " word" * 19), (2, "Éclair" + " word" * 20), (3, None)]
    )
    assert counted(drop_contaminated(docs, benchmark(spark))) == counted(
        docs.where("doc_id > 1")
    )


def test_removes_only_benchmark_spans(spark):
    docs = documents(
        spark,
        [
            (1, "So: wer hat's erfunden? Éclair! Nobody, Éclair."),
            (2, "Clean."),
            (3, None),
        ],
    )
    cleaned_docs = remove_benchmark_spans(docs, benchmark(spark))
    assert cleaned_docs.columns == docs.columns
    assert dict(cleaned_docs.select("doc_id", "text").collect()) == {
        1: "So: ! Nobody, .",
        2: "Clean.",
        3: None,
    }


def test_empty_tables_have_no_hits(spark):
    assert find_contamination(documents(spark, []), benchmark(spark)).count() == 0
    assert drop_contaminated(
        documents(spark, make_edge_case_rows()), benchmark(spark, [])
    ).count() == len(make_edge_case_rows())
