"""Each stage of the corpus pipeline is applied to the output of the previous stage."""

import numpy as np
import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from tests.building import write_parquet
from tests.llm.corpus import (
    documents,
    replace_words,
    load_reference_tokenizer,
    make_edge_case_rows,
    generate_text,
)
from txmart.llm.frames import stored
from txmart.llm.queries import PACKING_TOKENIZER

PASSAGE = generate_text(1, 60)
QUESTION = generate_text(2, 30)
CLEAN_DOCS = {
    seed: generate_text(seed, 100 + seed % 90) for seed in range(100, 180)
} | {180: f"{PASSAGE} {generate_text(180)}"}
JUNK_DOCS = {seed: "$$$ ".join(generate_text(seed).split()) for seed in range(200, 230)}
DUPLICATE_DOCS = {300: CLEAN_DOCS[100], 301: replace_words(CLEAN_DOCS[101], 0, 1)}
OVERLAPPING_DOCS = {
    400: f"{generate_text(400)} {PASSAGE}",
    500: f"{generate_text(500)} {QUESTION}",
}


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    tables = {
        "documents": (
            "doc_id long, text string",
            (CLEAN_DOCS | JUNK_DOCS | DUPLICATE_DOCS | OVERLAPPING_DOCS).items(),
        ),
        "labels": (
            "doc_id long, quality int",
            [
                (doc_id, int(doc_id in CLEAN_DOCS))
                for doc_id in [*CLEAN_DOCS, *JUNK_DOCS][::2]
            ],
        ),
        "benchmark": ("item_id long, text string", [(1, QUESTION)]),
    }
    for name, (ddl, rows) in tables.items():
        schema = StructType.fromDDL(ddl)
        write_parquet(
            tmp_path / f"{name}.parquet",
            schema,
            [dict(zip(schema.names, row)) for row in rows],
        )
    return str(tmp_path)


def test_packed_sequences_contain_exactly_the_clean_text(spark, data_dir):
    ids_by_doc = {}
    decode = load_reference_tokenizer(PACKING_TOKENIZER).decode
    for piece in corpus_pipeline.run(spark, data_dir).orderBy("start").collect():
        ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    assert {
        doc_id: decode(ids[:-1]) for doc_id, ids in ids_by_doc.items()
    } == CLEAN_DOCS | {400: f"{generate_text(400)} "}


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_filter_stages_preserve_input_schema(spark, data_dir, rows):
    input_docs = docs = documents(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    *filters, (_, pack) = corpus_pipeline.PIPELINE_STAGES
    for _, stage in filters:
        docs = stored(stage(spark, docs, data_dir))
        assert (
            docs.dtypes == input_docs.dtypes
            and docs.where("NOT n_chars <=> length(text)").isEmpty()
        )
    assert pack(spark, docs, data_dir).isEmpty() == (not rows)
