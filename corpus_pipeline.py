"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the dataset containing the labels and the benchmark, and
processes the full output of the previous stage. All stages but the last preserve the input columns. Null text is
treated as empty, empty input produces empty output, and each operator documents how it handles duplicate and null ids.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from txmart.llm.decontamination import drop_contaminated
from txmart.llm.frames import stored
from txmart.llm.minhash import drop_near_duplicates
from txmart.llm.queries import (
    read_corpus_table,
    build_packed_pieces,
    train_quality_model,
)
from txmart.llm.substring_dedup import remove_duplicate_spans
from txmart.scratch import ScratchDirectory


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and filter out the documents it rejects."""
    return train_quality_model(docs, sf_dir).accepted(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate spans of 50+ bytes from all but the first document containing them, and recompute `n_chars`."""
    deduped = remove_duplicate_spans(docs)
    return (
        deduped.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in deduped.columns
        else deduped
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and assign their pieces to sequences; `packing.to_sequences` pads and concatenates them."""
    return build_packed_pieces(docs)


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_documents),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's documents, materializing each stage's output in the shared scratch directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    stage_dir = None
    for name, stage in PIPELINE_STAGES:
        previous_dir = stage_dir
        stage_dir = ScratchDirectory(spark, name)
        docs = stored(stage(spark, docs, sf_dir), stage_dir)
        if previous_dir:
            previous_dir.discard()
    return docs
